"""Default query settings."""

from datetime import date

from pyspark.sql import SparkSession

from healthfeeds.plans.directory import Directory
from healthfeeds.plans.rates import ModifierPolicy
from healthfeeds.scratch import new_scratch_folder
from healthfeeds.workspace import Run, Workspace

RUN_DATE = date(2024, 6, 30)
ORGANIZATION = "Home Plan"
DIRECTORY = Directory(tag="west")
MODIFIER_POLICIES = {"west": ModifierPolicy.BLANK_ALL}


def run_for_date(run_date: date = RUN_DATE) -> Run:
    """Return a `Run` for the given date, identified by its ISO date string."""
    return Run(run_date.isoformat(), run_date)


def get_workspace(spark: SparkSession, folder: str | None) -> Workspace:
    """Return a workspace for query output, in ``folder`` or a new shared scratch subfolder."""
    return Workspace(spark, folder or new_scratch_folder(spark, "workspace"))
