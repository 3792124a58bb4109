"""Test approximate aggregates and trained models against exact values and held-out claim lines."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, ln

from healthfeeds.plans import amount_model
from healthfeeds.queries import claims, rates
from healthfeeds.queries.claims_sql import BILLING_CODE
from healthfeeds.queries.forms_sql import as_id, as_money
from healthfeeds.queries.rates_sql import DOCUMENT_PROVIDERS, NEGOTIATED_RATE_DOCUMENTS
from healthfeeds.sinks.tables import Table
from healthfeeds.sources.tables import read_table
from tests.support import collect_records, run_sql, values, write_tables

CODED_LINES_SQL = f"""(
    SELECT *, {BILLING_CODE} AS billing_code, {as_id("prv_npi")} AS npi,
        {as_money("rev_allowed_amt")} AS allowed, {as_money("rev_billed_amt")} AS billed
    FROM claim_lines WHERE billing_code IS NOT NULL
)"""
LATEST_FILE_SQL = "(SELECT max(file_name) FROM claim_lines)"


def line(file_name, claim_id, allowed, billed="100", code="A"):
    amounts = {"rev_allowed_amt": allowed, "rev_billed_amt": billed}
    return {
        "file_name": file_name,
        "clm_id": claim_id,
        "svc_hcpcs_code": code,
        "prv_npi": "1",
    } | amounts


def test_approximate_percentiles_are_within_rank_tolerance(spark, any_dir):
    sql = f"SELECT billing_code, list(allowed) AS amounts FROM {CODED_LINES_SQL} WHERE allowed >= 0"
    amounts_by_code = {
        r["billing_code"]: r["amounts"]
        for r in collect_records(run_sql(f"{sql} GROUP BY 1", any_dir))
    }
    actual = claims.allowed_amount_percentiles(spark, any_dir).collect()

    assert sorted(row.billing_code for row in actual) == sorted(amounts_by_code)
    for row in actual:
        amounts = sorted(amounts_by_code[row.billing_code])
        count = len(amounts)
        assert (row.line_count, row.min_amount, row.max_amount) == (
            count,
            amounts[0],
            amounts[-1],
        )
        assert row.p50 <= row.p80 <= row.p95
        for value, quantile in ((row.p50, 0.5), (row.p80, 0.8), (row.p95, 0.95)):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_approximate_provider_counts_are_within_tolerance(spark, any_dir):
    sql = f"""
        SELECT network, billing_code, count(DISTINCT (item_id, rate_index)), count(DISTINCT npi)
        FROM ({NEGOTIATED_RATE_DOCUMENTS})
        LEFT JOIN ({DOCUMENT_PROVIDERS}) USING (item_id, rate_index)
        GROUP BY ALL ORDER BY ALL"""
    expected = [tuple(row.values()) for row in collect_records(run_sql(sql, any_dir))]
    actual = values(rates.network_provider_counts(spark, any_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(actual, expected, strict=True):
        assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_segments_have_exact_features_and_low_within_cluster_variance(spark, any_dir):
    sql = f"""
        SELECT npi, count(*) AS line_count, exp(avg(above_norm)) AS price_index,
            exp(avg(ln(billed) - ln(allowed))) AS markup
        FROM (
            SELECT *, ln(allowed) - avg(ln(allowed)) OVER (PARTITION BY billing_code) AS above_norm
            FROM {CODED_LINES_SQL} WHERE allowed > 0 AND billed > 0 AND npi IS NOT NULL
        )
        GROUP BY ALL ORDER BY npi"""
    expected = run_sql(sql, any_dir).to_pandas()
    actual = claims.provider_price_segments(spark, any_dir).orderBy("npi").toPandas()
    assert actual[["npi", "line_count"]].equals(expected[["npi", "line_count"]])
    feature_cols = ["price_index", "markup"]
    np.testing.assert_allclose(actual[feature_cols], expected[feature_cols], rtol=1e-9)

    points = np.log(actual[feature_cols].to_numpy())
    segments = actual["segment"].to_numpy()
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.6 * (
        (points - points.mean(0)) ** 2
    ).sum()


@pytest.mark.parametrize("providers", [1, 2])
def test_fewer_providers_than_segments(spark, tmp_path, providers):
    lines = (line("a", "1", f"5{i}") | {"prv_npi": str(i)} for i in range(providers))
    segments_df = claims.provider_price_segments(
        spark, write_tables(tmp_path, claim_lines=lines)
    )
    assert values(segments_df, "segment") == list(range(providers))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_model_outperforms_baselines_on_held_out_extract(spark, data_root, scale):
    data_dir = str(data_root / scale)
    sql = f"""
        SELECT median(allowed::DOUBLE) AS amount, median(allowed / billed) AS share,
            count(*) AS lines
        FROM {CODED_LINES_SQL} WHERE allowed > 0 AND billed > 0 AND file_name < {LATEST_FILE_SQL}"""
    [train_stats] = collect_records(run_sql(sql, data_dir))

    def mean_abs_log_error(prediction):
        return avg(F.abs(ln(prediction) - ln("allowed_amount")))

    predictions = (
        "predicted_amount",
        lit(train_stats["amount"]),
        col("billed_amount") * train_stats["share"],
    )
    scored_df = claims.allowed_amount_model(spark, data_dir)
    model_error, constant_error, ratio_error = scored_df.agg(
        *map(mean_abs_log_error, predictions)
    ).first()
    assert model_error <= constant_error / 2
    assert model_error < ratio_error or train_stats["lines"] < 50_000


def test_repeated_claim_does_not_leak_into_training_data(spark, tmp_path):
    lines = [line("a", "1", "10"), line("a", "2", "0"), line("a", "3", "5", code="")]
    data_dir = write_tables(
        tmp_path, claim_lines=[*lines, line("b", "1", "10"), line("b", "4", "x")]
    )
    assert values(claims.allowed_amount_model(spark, data_dir), "predicted_amount") == [
        100.0
    ]


def test_persisted_model_scores_new_lines(spark, tmp_path):
    lines = [
        line("a", "", "40"),
        line("a", None, "40"),
        line("b", "", "7", "200", "unseen"),
    ]
    data_dir = write_tables(tmp_path, claim_lines=lines)
    model_dir = str(tmp_path / "model")
    claims.allowed_amount_model(spark, data_dir, model_dir)
    scored_df = amount_model.score(
        read_table(spark, data_dir, "claim_lines"), Table(spark, model_dir).read()
    )
    assert values(scored_df, "predicted_amount") == pytest.approx([40, 40, 80])
