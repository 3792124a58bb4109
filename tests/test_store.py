"""Tests for the resource store shared by imports, loads, repairs, merges and exports.

All people and servers are fictional.
"""

import gzip
import json

import pytest
from healthfeeds.jobs.directory import sync_directory
from healthfeeds.jobs.server_load import load_onto_export
from healthfeeds.schemas import ROSTER_COLUMNS
from tests.partner_files import write_csv, write_zip
from tests.stores import commit, resource, to, write_lines
from tests.support import LATER_RUN, RUN, plan_text, values

PLACEHOLDER_PATIENT = {"name": [{"given": ["Broker"], "family": "Unmatched Patients"}]}


def test_index_lookup_prunes_document_column_and_avoids_shuffle(workspace):
    commit(workspace, "one", {"Patient/a": {}, "Patient/b": {}})
    commit(workspace, "two", {"Patient/a": {"gender": "other"}})
    index_df = workspace.store.index()
    assert "document" not in plan_text(
        index_df
    ) and "hashpartitioning" not in plan_text(index_df)
    assert values(index_df, "text_id", "gender") == [("a", "other"), ("b", None)]


def test_loads_reference_imported_resources_by_text_id(workspace, sheets, tmp_path):
    identifier = {"identifier": [{"value": "007"}]}
    resources_by_tenant = {
        "a": [
            resource("Patient/res-8", **identifier),
            resource("Patient/res-7", **identifier),
        ],
        "b": [resource("Organization/o", name="Clinic")],
        "broker": [
            resource("Patient/07"),
            resource("Patient/7"),
            resource("Patient/res-1"),
        ],
        "DEFAULT": [resource("Patient/7", **PLACEHOLDER_PATIENT)],
    }
    for tenant, resources in resources_by_tenant.items():
        write_lines(tmp_path / f"export/tenant={tenant}/all", resources)
    write_csv(tmp_path / "clinics/a/condition/1.csv", [["patient_id"], ["7.0"], ["8"]])
    write_csv(
        tmp_path / "clinics/b/invoice/1.csv", [["organization_name"], [" clinic"]]
    )
    coverage_rows = [[pid, "1970-01-01"] for pid in ("07", "7", "RES-1", "007")]
    write_csv(
        tmp_path / "broker/coverage/1.csv", [["pid", "birth_date"], *coverage_rows]
    )

    inboxes = {
        "clinical_inbox": f"{tmp_path}/clinics",
        "broker_inbox": f"{tmp_path}/broker",
    }
    for run in (RUN, LATER_RUN):
        links_df = load_onto_export(
            workspace, f"{tmp_path}/export", sheets, run, **inboxes
        )
        assert values(
            links_df.filter("target_origin = 'import'"), "target_tenant", "target"
        ) == [
            *[("DEFAULT", "Patient/7")] * 2,
            ("a", "Patient/res-7"),
            ("b", "Organization/o"),
            ("broker", "Patient/07"),
            ("broker", "Patient/7"),
        ]
    assert workspace.store.last_run() == 3
