"""Test that the CLI forwards its arguments to the jobs and queries."""

import json
from unittest.mock import patch

import pytest

from healthfeeds import cli
from healthfeeds.queries.claims_sql import ALLOWED_AMOUNTS
from tests import partner_files
from tests.support import assert_matches_sql, read_landed_rows

PLAN_FIELDS = "plan_id plan_name plan_id_type entity_name entity_type affiliate_id last_updated_on"

JOBS = {
    "publish-rates w west in s {plan} --modifiers blank-all --search {site}": "rates.publish_rates",
    "rebuild-members w in s Plan": "members.rebuild_members",
    "update-deductibles w in --run-date 2024-06-30": "members.update_deductibles",
    "register-members w --run-id a": "members.register_members",
    "collect w partner in --feeds plan": "collect_inbox",
    "load-broker w in s --validate": "broker.load_broker_files",
    "settle-enrollments w --bundles in": "broker.settle_enrollments",
    "broker-day w in s": "broker.run_broker_day",
    "watch-coverages w in s": "watch_coverage_inbox",
    "sync-directory w in west --steps Location phones --remote {site}": "directory.sync_directory",
    "load-clinical w in --tenants a b": "clinical.load_clinical_feeds",
    "onboard w --line-of-business dental": "onboarding.onboard_partners",
    "refresh-batches w": "onboarding.refresh_batch_status",
    "pull-table w enrollments {site} query": "exchange.pull_table",
    "push-table w members {site}": "exchange.push_table",
    "push-updates w enrollments {site} --columns status --guard true": "exchange.push_updates",
    "push-new-rows w member_registry {site}": "exchange.push_new_rows",
    "import-bundles w in --layout flat --tenant a": "exchange.import_bundles",
    "land-files w claims in clm_id rev_allowed_amt": "intake.land_partner_files",
    "rebuild-ledger w": "claims.rebuild_ledger",
    "rebuild-master-index w": "members.rebuild_master_index",
    "relink-coverages w s": "broker.relink_coverages",
    "export-resources w out": "exchange.export_resources",
    "export-changes w out --after 3": "exchange.export_changes",
    "export-records w out --page-size 10": "exchange.export_patient_records",
    "import-and-load w in s --clinical-inbox c --serial-ids": "load_onto_export",
    "deliver-resources w {site} --connections 2": "delivery.deliver_resources",
}


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("line", JOBS, ids=lambda line: line.split()[0])
def test_each_command_calls_its_job(tmp_path, line):
    files = {
        "plan": dict.fromkeys(PLAN_FIELDS.split(), "x"),
        "site": {"url": "https://a.example"},
    }
    for name, fields in files.items():
        (tmp_path / name).write_text(json.dumps(fields))
    argv = [
        arg.format(plan=tmp_path / "plan", site=tmp_path / "site")
        for arg in line.split()
    ]
    with (
        patch(f"healthfeeds.cli.{JOBS[line]}", autospec=True) as mock_job,
        patch.object(cli, "read_sheets"),
    ):
        assert cli.main(argv) == 0
    mock_job.assert_called_once()


@pytest.mark.usefixtures("spark")
def test_list_queries_prints_description_for_each_query(capsys):
    assert cli.main(["list-queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_writes_results_to_output_dir(spark, small_dir, tmp_path):
    assert (
        cli.main(["query", "allowed_amounts", small_dir, "--output", f"{tmp_path}/out"])
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), ALLOWED_AMOUNTS, small_dir
    )


def test_publish_reads_sheet_files_and_rejects_duplicate_version(
    workspace, small_dir, tmp_path, capsys
):
    extracts = partner_files.claim_extracts(small_dir, tmp_path / "extracts")
    sheets = partner_files.write_sheet_files(small_dir, tmp_path / "sheets")
    argv = [
        "publish-allowed-amounts",
        workspace.root,
        extracts,
        sheets,
        "--aliases",
        "public",
    ]
    assert [cli.main(argv), cli.main(argv)] == [0, 1]
    assert "already has version 2024-06-30" in capsys.readouterr().err
    published_df = (
        workspace.publication("allowed_amounts").read_alias("public").drop("version")
    )
    assert_matches_sql(published_df, ALLOWED_AMOUNTS, small_dir)


def test_imported_resources_are_exported_by_tenant_and_type(
    workspace, small_dir, tmp_path
):
    assert cli.main(["import-tables", workspace.root, small_dir]) == 0
    assert cli.main(["export-index", workspace.root, f"{tmp_path}/out"]) == 0
    files = (tmp_path / "out" / "tenant=directory" / "resource_type=Location").glob(
        "part-*"
    )
    exported_ids = [
        int(json.loads(line)["id"])
        for file in files
        for line in file.read_bytes().splitlines()
    ]
    stored_resources = read_landed_rows(small_dir, "stored_resources")
    assert sorted(exported_ids) == sorted(
        r["resource_id"] for r in stored_resources if r["resource_type"] == "Location"
    )
