"""Tests for publishing versions from claim extracts and price files, including failure recovery."""

import json

import pytest

from healthfeeds.errors import MalformedFileError, VersionExistsError
from healthfeeds.jobs.claims import publish_allowed_amounts
from healthfeeds.jobs.rates import publish_rates
from healthfeeds.plans.rates import ModifierPolicy, PlanStamp
from healthfeeds.queries.claims import allowed_amounts, publish_allowed_amount_versions
from healthfeeds.queries.claims_sql import ALLOWED_AMOUNTS
from healthfeeds.queries.rates_sql import NEGOTIATED_RATE_DOCUMENTS
from healthfeeds.scratch import local_table
from tests import partner_files
from tests.support import (
    RUN,
    assert_matches_sql,
    read_output,
    values,
    run_with_injected_failures,
)

PLAN = PlanStamp(
    "12", "Example Plan", "EIN", "Example Inc", "administrator", "3", "2024-06-01"
)


def test_undated_extract_raises(workspace, sheets, tmp_path):
    extract_path = partner_files.write_csv(
        tmp_path / "extracts" / "backlog.txt", [["1"]]
    )
    with pytest.raises(MalformedFileError):
        publish_allowed_amounts(workspace, str(extract_path.parent), sheets)


def test_version_publishing_resumes_after_interruption(spark, workspace, small_dir):
    baseline_df = publish_allowed_amount_versions(spark, small_dir)
    resumed_df = run_with_injected_failures(
        lambda: publish_allowed_amount_versions(spark, small_dir, workspace.root), 2
    )
    assert values(resumed_df, "outcome") == ["published"] * 2 + ["refused"] * 3 + [
        "undated"
    ]
    assert values(resumed_df)[-1] == values(baseline_df)[-1]


@pytest.mark.parametrize(
    ("network", "policy"),
    [
        ("north", ModifierPolicy.FILL_MISSING),
        ("west", ModifierPolicy.BLANK_ALL),
    ],
)
def test_rates_are_published_exactly_once(
    spark, workspace, sheets, sample_dir, tmp_path, network, policy
):
    input_dir = (
        f"{partner_files.write_price_files(sample_dir, tmp_path / 'prices')}/{network}"
    )

    def run_job():
        return publish_rates(
            workspace, network, input_dir, sheets, PLAN, RUN, policy=policy
        )

    published_df = run_with_injected_failures(run_job, every=4)
    sql = f"""
        SELECT * EXCLUDE (item_id) FROM ({NEGOTIATED_RATE_DOCUMENTS}) WHERE network = '{network}'"""
    assert_matches_sql(published_df.drop("item_id", *vars(PLAN)), sql, sample_dir)
    documents_df = read_output(
        spark, workspace.path("output", "rates", network), "json"
    )
    assert values(documents_df, "plan_name") == [PLAN.plan_name] * published_df.count()
    quarantined_df = read_output(spark, workspace.path("quarantine", "rates"))
    assert "unknown_reference" in values(quarantined_df, "reason")
    with pytest.raises(VersionExistsError):
        run_job()
