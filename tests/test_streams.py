"""Tests that streams produce the same final table regardless of arrival order or restarts."""

import os
import time
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from healthfeeds import filesystem
from healthfeeds.queries import streams, streams_sql
from healthfeeds.sinks.tables import Table
from healthfeeds.sources.tables import stream_table
from tests.support import (
    assert_matches_sql,
    land,
    read_landed_rows,
    values,
    write_tables,
)

STREAMED_TABLES = {
    "stream_allowed_amounts": "claim_lines",
    "stream_broker_inbox": "broker_rows",
    "stream_broker_links": "broker_rows stored_resources",
    "stream_enrollment_updates": "stored_resources",
    "stream_enrollment_transactions": "edi_lines",
    "stream_deductible_updates": "accumulators",
    "stream_clinical_links": "clinical_rows stored_resources",
    "stream_hourly_arrivals": "clinical_rows",
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_batches_with_replay(
    spark, odd_dir, workspace, tmp_path, monkeypatch, name
):
    query = getattr(streams, name)
    tables = {
        table: pq.read_table(Path(odd_dir, f"{table}.parquet"))
        for table in STREAMED_TABLES[name].split()
    }
    if "edi_lines" in tables:
        tables["edi_lines"] = tables["edi_lines"].sort_by("line_id")

    def stream_test_table(_, data_dir, table):
        return stream_table(spark, tmp_path if table in tables else data_dir, table)

    monkeypatch.setattr(streams, "stream_table", stream_test_table)

    original_reveal = filesystem.reveal
    commit_counter = count()

    def fail_after_first_commit(*args):
        original_reveal(*args)
        if next(commit_counter) == 0:
            raise InterruptedError

    for batch_id in range(3):
        for table, rows in tables.items():
            path = tmp_path / f"{table}.parquet" / f"{batch_id}.parquet"
            path.parent.mkdir(exist_ok=True)
            pq.write_table(
                rows[batch_id * len(rows) // 3 : (batch_id + 1) * len(rows) // 3], path
            )
            # Backdate each file's modification time to a month before the previous file's.
            os.utime(path, (0, time.time() - batch_id * 30 * 86_400))
        if batch_id == 1:
            monkeypatch.setattr(filesystem, "reveal", fail_after_first_commit)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                query(spark, odd_dir, workspace.root)
        else:
            result_df = query(spark, odd_dir, workspace.root)
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), odd_dir)


@pytest.mark.parametrize(
    "order", [("InsurancePlan", "Coverage"), ("Coverage", "InsurancePlan")]
)
def test_plans_and_coverages_can_arrive_in_either_order(
    spark, small_dir, workspace, tmp_path, order
):
    data_dir = write_tables(
        tmp_path / "data", enrollments=read_landed_rows(small_dir, "enrollments")
    )
    stored_rows = read_landed_rows(small_dir, "stored_resources")
    for batch_id, resource_type in enumerate(order):
        batch_rows = [
            row for row in stored_rows if row["resource_type"] == resource_type
        ]
        land(tmp_path / "data", batch_id, stored_resources=batch_rows)
        updates_df = streams.stream_enrollment_updates(spark, data_dir, workspace.root)
    assert_matches_sql(updates_df, streams_sql.STREAM_ENROLLMENT_UPDATES, small_dir)

    quarantine = Table(
        spark, f"{workspace.root}/quarantine", ["coverage_id", "last_updated"]
    )
    rejected_ids = set(values(quarantine.read(), "coverage_id"))
    assert rejected_ids and rejected_ids.isdisjoint(values(updates_df, "coverage_id"))


def test_pending_coverage_is_relinked_as_better_matches_arrive(
    spark, small_dir, workspace, tmp_path
):
    # Patients and plans are synthetic test data.
    def make_patient(resource_id: int, given: list[str], family: str = "Lee") -> dict:
        names = [{"given": given, "family": family}]
        telecoms = [{"value": "A@b.test"}]
        key_fields = {
            "resource_id": resource_id,
            "tenant": "DEFAULT",
            "resource_type": "Patient",
        }
        return key_fields | {"person_names": names, "telecoms": telecoms}

    common_fields = {
        "plan_type": "IFP",
        "plan_id": "p",
        "carrier_id": "c",
        "birth_date": "1970-01-01",
    }
    coverage = common_fields | {
        "feed": "coverage",
        "first_name": "Ann",
        "last_name": "Lee",
        "email": "a@b.test",
    }
    plan = {"resource_id": 90, "tenant": "broker", "resource_type": "InsurancePlan"}
    plan["identifiers"] = [{"value": "c"}, {"value": "p"}]
    many_names = ["Ann", *map(str, range(300))]
    batches = [
        ([coverage | {"row_id": 1}], [], ("waiting", None, "placeholder", None, None)),
        (
            [common_fields | {"row_id": 2, "feed": "plan"}],
            [make_patient(9, ["Broker"], "Unmatched Patients")],
            ("waiting", 9, "placeholder", "feed", 2),
        ),
        ([], [make_patient(8, ["Ann"]), plan], ("linked", 8, "name", "stored", 90)),
        ([], [make_patient(7, many_names)], ("linked", 7, "name", "stored", 90)),
    ]
    data_dir = write_tables(
        tmp_path / "data", control_sheets=read_landed_rows(small_dir, "control_sheets")
    )
    for batch_id, (rows, resources, expected) in enumerate(batches):
        land(tmp_path / "data", batch_id, broker_rows=rows, stored_resources=resources)
        links_df = streams.stream_broker_links(spark, data_dir, workspace.root)
        assert values(links_df) == [(1, *expected)]
