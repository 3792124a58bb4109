"""Test jobs that sync a workspace with files, exports and databases. All data is synthetic."""

import json
from pathlib import Path

import pytest
from healthfeeds.queries import broker, broker_sql, store
from healthfeeds.scratch import local_table
from healthfeeds.sinks.tables import Table
from healthfeeds.sources.tables import read_table
from tests.partner_files import write_csv
from tests.support import (
    assert_matches_sql,
    read_landed_rows,
    read_output,
    values,
    run_with_injected_failures,
)


def test_relinking_changes_only_the_repaired_coverages(spark, workspace, sample_dir):
    links_df = run_with_injected_failures(
        lambda: broker.coverage_patient_relink(
            spark, sample_dir, folder=workspace.root
        ),
        2,
    )
    assert_matches_sql(links_df, broker_sql.COVERAGE_PATIENT_RELINK, sample_dir)
    before_df = read_table(spark, sample_dir, "stored_resources")
    after_df = workspace.store.index().select(*before_df.columns)
    repaired = values(
        links_df.dropna(subset="source_row_id"), "coverage_id", "beneficiary"
    )
    assert (
        values(after_df.exceptAll(before_df), "resource_id", "beneficiary")
        == repaired
        != []
    )
    assert after_df.count() == before_df.count()
    beneficiary_expr = "get_json_object(document, '$.beneficiary.reference')"
    assert (
        values(workspace.store.changes(), "resource_id", beneficiary_expr) == repaired
    )


def test_write_queries_are_idempotent(spark, workspace, small_dir):
    def run_all():
        for query in (
            store.member_registry_append,
            store.resource_json_export,
            broker.broker_outcome_summary,
        ):
            query(spark, small_dir, folder=workspace.root)
        return set(Path(workspace.root).rglob("*"))

    first_run_paths = run_all()
    assert run_all() == first_run_paths

    resources = read_landed_rows(small_dir, "stored_resources")
    patient_ids = [
        row["resource_id"] for row in resources if row["resource_type"] == "Patient"
    ]
    assert values(workspace.tenant_members.read(), "patient_id") == sorted(patient_ids)
    exported_df = read_output(spark, workspace.path("output", "resources"), "text")
    assert exported_df.count() == len(resources)
    outcomes_df = read_output(spark, workspace.path("outcomes", "broker", "coverage"))
    coverages = [
        row
        for row in read_landed_rows(small_dir, "broker_rows")
        if row["feed"] == "coverage"
    ]
    assert outcomes_df.count() == len(coverages)
