"""Test the jobs that sync a zipped roster into the stored provider directory."""

import re

import pytest
from healthfeeds.jobs.directory import sync_directory
from healthfeeds.queries.defaults import DIRECTORY
from healthfeeds.queries.directory import directory_full_sync
from healthfeeds.queries.directory_sql import DIRECTORY_FULL_SYNC
from healthfeeds.schemas import CONTROL_SHEETS, ROSTER_COLUMNS
from healthfeeds.scratch import local_table
from healthfeeds.sources.tables import read_table
from tests import partner_files
from tests.support import (
    RUN,
    plan_text,
    read_output,
    values,
)


def test_single_step_sync_with_custom_mapping(spark, workspace, tmp_path):
    rows = [{"prov_name": "A&B"}, {"prov_name": " AandB "}, {"serv_name": "Unmapped"}]
    lines = (
        "\t".join(row.get(column, "") for column in ROSTER_COLUMNS) for row in rows
    )
    partner_files.write_zip(tmp_path / "in" / "june.zip", june="\n".join(lines))
    rule = {
        "row_id": 1,
        "sheet": "roster_mapping",
        "src": "prov_name",
        "tgt": "organization",
    }
    sheets_df = local_table(spark, [rule], CONTROL_SHEETS)
    sync_directory(
        workspace,
        f"{tmp_path}/in",
        DIRECTORY,
        RUN,
        steps=["Organization"],
        sheets=sheets_df,
    )

    inserted = values(workspace.store.index(), "name", "active", "identifiers[1].use")
    assert inserted == [("AandB", True, "secondary")]
    quarantined_df = read_output(
        spark, workspace.path("quarantine", "roster_organization")
    )
    assert values(quarantined_df, "serv_name", "reason") == [("Unmapped", "no_name")]


def test_full_sync_limits_source_scans(spark, small_dir):
    plan = plan_text(directory_full_sync(spark, small_dir))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert sum("tenant#" in columns for columns in scans) <= 4
    assert sum("file_name#" in columns for columns in scans) == 1
