"""Test that incremental batches read and rewrite only affected data, regardless of history size."""

import random
from datetime import UTC, datetime

from healthfeeds.queries import streams
from healthfeeds.scratch import local_table
from healthfeeds.sinks.tables import Table
from healthfeeds.sources.tables import stream_table
from healthfeeds.streaming.clinical import maintain_links
from tests.stores import commit
from tests.support import land, values


def get_last_load_values(table: Table, *columns: str) -> list:
    return values(table.written_by(table.loads()[-1]), *columns)


def test_late_file_rewrites_only_affected_hour(spark, workspace, tmp_path):
    def ingest_batch(batch_id: int, *files: tuple[str, int]) -> list:
        common_fields = {"tenant": "a", "feed": "vitals"}
        rows = [
            common_fields
            | {"file_name": name, "modified_at": datetime(2024, 6, 1, hour, tzinfo=UTC)}
            for name, hour in files
        ]
        land(tmp_path / "data", batch_id, clinical_rows=rows)
        streams.stream_hourly_arrivals(spark, str(tmp_path / "data"), workspace.root)
        hourly_table = Table(spark, workspace.path("hours"))
        return get_last_load_values(
            hourly_table, "arrival_hour", "row_count", "file_count"
        )

    assert len(ingest_batch(0, *((f"{n}.csv", n % 24) for n in range(240)))) == 24
    assert ingest_batch(1, ("3.csv", 3), ("late.csv", 3), ("late.csv", 3)) == [
        (3, 13, 11)
    ]


def test_clinical_links_track_store_changes_and_rewrite_only_affected_rows(
    spark, workspace, tmp_path
):
    # Synthetic patients.
    def make_patient(*identifiers: object) -> dict:
        return {
            "identifier": [{"value": str(identifier)} for identifier in identifiers]
        }

    def ingest_batch(batch_id: int, *rows: tuple[int, str, str]) -> list:
        common_fields = {"tenant": "clinic", "dob": "01/02/1970"}
        records = [
            dict(zip(("row_id", "feed", "patient_id"), row, strict=True))
            for row in rows
        ]
        land(
            tmp_path / "data",
            batch_id,
            clinical_rows=[common_fields | row for row in records],
        )
        stream_df = stream_table(spark, str(tmp_path / "data"), "clinical_rows")
        maintain_links(stream_df, workspace.store.stream(), str(tmp_path / "stream"))
        links_table = Table(spark, str(tmp_path / "stream" / "links"))
        return get_last_load_values(links_table, "row_id", "link", "patient_ref")

    def get_resource_id(text_id: str) -> int:
        return dict(values(workspace.store.index(), "text_id", "resource_id"))[text_id]

    commit(
        workspace,
        "start",
        {"Patient/ann": make_patient("001", *range(100, 400))},
        "clinic",
    )
    ann_id = get_resource_id("ann")
    vitals_rows = [
        (1, "vitals", "1"),
        (2, "vitals", " 2.0"),
        (3, "vitals", "3"),
        (4, "vitals", "x"),
    ]
    assert ingest_batch(
        0, *vitals_rows, (5, "vitals", "100"), (10, "patient", "2")
    ) == [
        (1, "stored", ann_id),
        (2, "feed", 10),
        (3, "waiting", None),
        (4, "rejected", None),
        (5, "stored", ann_id),
    ]

    duplicate_patients = [(11, "patient", "1"), (12, "patient", "2")]
    assert ingest_batch(1, *duplicate_patients, (13, "patient", "3")) == [
        (3, "feed", 13)
    ]

    commit(
        workspace,
        "more",
        {"Patient/ann": make_patient(100), "Patient/bo": make_patient(2)},
        "clinic",
    )
    assert ingest_batch(2) == [(1, "feed", 11), (2, "stored", get_resource_id("bo"))]

    commit(workspace, "less", {"Patient/ann": None}, "clinic")
    assert ingest_batch(3) == [(5, "waiting", None)]
