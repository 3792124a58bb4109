"""Test per-source mixing targets and the rounding of fractional copy counts."""

from collections import defaultdict

import numpy as np
import pytest

from healthfeeds.llm import queries
from healthfeeds.llm.arrays import mix64
from healthfeeds.llm.mixing import pivotal_sample, plan_mix
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, make_documents
from tests.support import read_landed_rows


def assert_near_targets(rows_by_source: dict, targets: dict) -> None:
    for source, rows in rows_by_source.items():
        sizes = [row["size"] for row in rows]
        assert (
            abs(sum(row["taken"] for row in rows) - targets[source])
            <= max(sizes) / 2 + 1e-6
        )
        for row in rows:
            assert row["source_size"] == sum(sizes)
            assert row["target"] == pytest.approx(targets[source])
            assert (
                row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 2
            )


def test_pivotal_sample_preserves_totals_and_expected_values():
    trials = 20_000
    sizes = np.array([1, 5, 20, 7, 100])
    probs = np.array([0.1, 0.5, 0.9, 0.3, 0.2])
    groups = np.repeat(np.arange(trials), 5)
    draws = mix64(np.arange(len(groups), dtype=np.uint64))
    samples = pivotal_sample(
        groups, np.tile(sizes, trials), np.tile(probs, trials), draws
    ).reshape(-1, 5)
    assert samples @ sizes == pytest.approx(probs @ sizes)
    assert samples.mean(axis=0) == pytest.approx(probs, abs=0.01)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() == 1


def test_mix_redistributes_excess_from_capped_sources_regardless_of_partitioning(spark):
    rows = [{"source": "hot", "text": "w " * (1 + n % 19)} for n in range(950)]
    rows += [{"source": "Big", "text": "w " * 500}, {"source": "", "text": "w " * 3000}]
    rows += [{"source": None, "text": "w " * 700} for _ in range(10)]
    rows += [{"source": "é", "text": text} for text in EDGE_CASE_TEXTS[:3]]
    documents_df = make_documents(spark, rows)
    actual = by_id(plan_mix(documents_df, (3, 1, 2), budget=1.5, fanout=16))

    by_source = defaultdict(list)
    for doc_id, row in enumerate(rows):
        by_source[row["source"]].append(actual[doc_id])
    targets = {"": 6000, "Big": 1000, "hot": 46_000 / 3, "é": 0, None: 23_000 / 3}
    assert_near_targets(by_source, targets)
    weights = {"": 3, "Big": 1, "hot": 2, None: 1}
    assert (
        by_id(plan_mix(documents_df.repartition(5), weights, budget=1.5, fanout=16))
        == actual
    )


def test_mix_query_meets_reference_water_filling_targets(spark, sample_dir):
    actual = by_id(queries.source_mix(spark, sample_dir))
    by_source = defaultdict(list)
    for document in read_landed_rows(sample_dir, "documents"):
        assert actual[document["doc_id"]]["size"] == len(
            document["text"].encode().split()
        )
        by_source[document["source"]].append(actual[document["doc_id"]])
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted(sizes))}

    low, high = 0.0, 2.0 * max(sizes.values())
    for _ in range(80):
        level = (low + high) / 2
        targets = {
            source: min(2 * sizes[source], level * weights[source]) for source in sizes
        }
        under_budget = sum(targets.values()) < 1.5 * sum(sizes.values())
        low, high = (level, high) if under_budget else (low, level)
    assert_near_targets(by_source, targets)
