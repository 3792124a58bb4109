"""Queries over the broker's coverage and plan files.

`healthfeeds.jobs.broker.load_broker_files` runs the same steps from an inbox to the store.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from healthfeeds.functions.text import to_column
from healthfeeds.jobs.broker import keep_outcomes, relink_coverages
from healthfeeds.jobs.exchange import stock_store
from healthfeeds.operators import validation
from healthfeeds.operators.casting import cast_columns
from healthfeeds.operators.mapping import map_values_by_feed, parse_mapping_rules
from healthfeeds.plans import broker
from healthfeeds.queries.defaults import RUN_DATE, run_for_date, get_workspace
from healthfeeds.sources.tables import read_table, read_tables
from healthfeeds.workspace import files_of


def broker_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast broker columns to explicit types and list the columns that fail to cast in each row."""
    parsers = broker.COLUMN_PARSERS | {"zip": to_column}
    typed_df = cast_columns(read_table(spark, data_dir, "broker_rows"), parsers)
    return typed_df.select("row_id", *parsers, "bad_columns")


def map_by_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row to target fields and values using its feed's mapping sheet.

    `healthfeeds.jobs.broker.load_intake` overwrites each feed's ``mapped`` stage with the result.
    """
    broker_df, sheets_df = read_tables(spark, data_dir, "broker_rows", "control_sheets")
    return map_values_by_feed(broker_df, parse_mapping_rules(sheets_df))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every rule in a feed's rule sheet against each daily batch of that feed.

    `healthfeeds.jobs.broker.gate_rows` stores the report for every load.
    """
    broker_df, sheets_df = read_tables(spark, data_dir, "broker_rows", "control_sheets")
    return validation.evaluate_expectations(
        broker_df, validation.expectation_rules(sheets_df)
    )


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's validation route. A batch passes or fails as a whole.

    `healthfeeds.jobs.broker.gate_rows` writes each batch to the directory for its route.
    """
    broker_df = read_table(spark, data_dir, "broker_rows")
    routed_df = validation.gate_batches(broker_df, validation_report(spark, data_dir))
    return routed_df.select("row_id", "feed", "batch_day", "failed_rules", "route")


def match_broker_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match coverage rows to patients by ID or by name and contact, defaulting to the placeholder.

    `healthfeeds.jobs.broker.load_intake` stores a warning for each link to the placeholder.
    """
    return _get_validated_coverages(spark, data_dir).select(
        "row_id", "patient_id", "match_method"
    )


def broker_coverage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Coverage resource from each accepted coverage row, linked to its patient."""
    return broker.coverages(_get_validated_coverages(spark, data_dir))


def broker_plan_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an InsurancePlan resource from each plan row."""
    broker_df, sheets_df = read_tables(spark, data_dir, "broker_rows", "control_sheets")
    return broker.build_insurance_plans(broker_df, parse_mapping_rules(sheets_df))


def broker_outcome_summary(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Count processed and unprocessed rows by file and reason.

    The source rows are archived by outcome and run in the workspace at ``folder``.
    """
    broker_df = read_table(spark, data_dir, "broker_rows")
    run = run_for_date(run_date)
    outcomes_df = broker.get_row_outcomes(
        broker_df, _get_validated_coverages(spark, data_dir)
    )
    load_name = run.load_name("outcomes", files_of(broker_df))
    return keep_outcomes(
        get_workspace(spark, folder), broker_df, outcomes_df, run.id, load_name
    )


def coverage_patient_relink(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Repair placeholder and dangling patient references on Coverages, and return all links.

    Updates are written to the store in the workspace at ``folder``. An empty store is first
    seeded from ``stored_resources``.
    """
    broker_df, sheets_df, resources_df = read_tables(
        spark, data_dir, "broker_rows", "control_sheets", "stored_resources"
    )
    workspace = get_workspace(spark, folder)
    stock_store(workspace, resources_df)
    return relink_coverages(workspace, broker_df, sheets_df, run_for_date(run_date))


def _get_validated_coverages(spark: SparkSession, data_dir: str) -> DataFrame:
    broker_df, sheets_df, resources_df = read_tables(
        spark, data_dir, "broker_rows", "control_sheets", "stored_resources"
    )
    return broker.validate_coverages(
        broker_df, parse_mapping_rules(sheets_df), broker.PatientIndex.of(resources_df)
    )
