"""Test persistent indexes: lookups after inserts and deletes, and the cost of small batches."""

import random
from pathlib import Path

from healthfeeds.scratch import local_table, materialize
from healthfeeds.streaming.broker import watch_coverage_inbox
from tests.partner_files import write_csv
from tests.stores import commit
from tests.support import RUN, read_output, values

PAYLOAD_SCHEMA = "holder bigint, resource_id bigint"
LOOKUP_KEY_SCHEMA = "tenant string, a string, b string"


def test_file_backlog_is_processed_in_bounded_batches(workspace, sheets, tmp_path):
    placeholder_patient = {
        "name": [{"given": ["broker"], "family": "unmatched patients"}]
    }
    commit(workspace, "start", {"Patient/nobody": placeholder_patient}, "DEFAULT")
    for i in range(3):
        rows = [["policy_number", "birth_date"], [i, "1970-01-01"]]
        write_csv(tmp_path / "in" / "coverage" / f"{i}.csv", rows)
    watch_coverage_inbox(
        workspace, f"{tmp_path}/in", sheets, lambda: RUN.date, batch_files=2
    )
    coverages_df = workspace.store.history().filter("resource_type = 'Coverage'")
    assert values(coverages_df.groupBy("run_no").count(), "count") == [1, 2]


def test_inbox_stream_updates_patient_index_incrementally(workspace, sheets, tmp_path):
    # Synthetic patients.
    def make_patient(given: str, family: str = "Lee") -> dict:
        return {
            "name": [{"given": [given], "family": family}],
            "telecom": [{"value": "a@b.test"}],
        }

    def ingest_batch(batch_id: int) -> None:
        header = ["policy_number", "first_name", "last_name", "email", "birth_date"]
        rows = [
            [batch_id, given, "LEE", "a@b.test", "1970-01-01"]
            for given in ("ann", "bo")
        ]
        write_csv(tmp_path / "in" / "coverage" / f"{batch_id}.csv", [header, *rows])
        watch_coverage_inbox(workspace, f"{tmp_path}/in", sheets, lambda: RUN.date)

    unrelated_patients = {f"Patient/{i}": make_patient(f"n{i}") for i in range(50)}
    target_patients = {
        "Patient/nobody": make_patient("broker", "unmatched patients"),
        "Patient/ann": make_patient("Ann"),
    }
    commit(workspace, "start", unrelated_patients | target_patients, "DEFAULT")
    ingest_batch(1)
    commit(
        workspace,
        "more",
        {"Patient/bo": make_patient("Bo"), "Patient/ann": None},
        "DEFAULT",
    )
    ingest_batch(2)

    beneficiaries = values(
        workspace.store.loaded("Coverage"), "row_id", "beneficiary.reference"
    )
    assert [ref[len("Patient/") :] for _, ref in beneficiaries] == [
        "ann",
        "nobody",
        "nobody",
        "bo",
    ]
    _, latest_commit_dir = sorted(
        Path(workspace.path("indexes")).glob("*/entries/commit=*")
    )
    entries_df = read_output(workspace.spark, str(latest_commit_dir), "parquet")
    assert values(entries_df, "text_id", "sign") == [("ann", -1), ("bo", 1)]
