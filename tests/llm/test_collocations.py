"""Test phrase counts and collocations against brute-force n-gram counting."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from healthfeeds.llm import collocations, queries, queries_sql
from healthfeeds.llm.collocations import top_per_language, mine_collocations
from healthfeeds.llm.corpus import encode_documents
from healthfeeds.llm.phrase_counts import TaskBudget, count_phrases, plan_groups
from healthfeeds.scratch import local_table
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import assert_matches_sql, values

ROWS = [
    *(
        {"text": generate_text(seed, 150, lang), "lang": lang}
        for lang in ("aa", "cc")
        for seed in range(9)
    ),
    *(
        {"text": text, "lang": lang}
        for text in EDGE_CASE_TEXTS
        for lang in (None, "und", "")
    ),
    *[{"text": "New York, new\tYORK new york city!new\nyork É é", "lang": "en"}] * 3,
    {"text": "la " * 3000 + generate_text(1, 20_000), "lang": "aa"},
    {"text": "... !", "lang": "silent"},
]


def brute_force_ngram_counts(rows: list[dict], max_words: int) -> Counter:
    counts = Counter()
    for row in rows:
        lang = "und" if row["lang"] is None else row["lang"]
        for segment in re.split(
            "[.,;:!?\n-\r]", (row["text"] or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for size in range(min(max_words, len(words) - start) + 1):
                    counts[lang, " ".join(words[start : start + size]), size] += 1
    return counts


@pytest.mark.parametrize(
    ("max_words", "min_count", "budget"),
    [
        (3, 1, TaskBudget()),
        (3, 3, TaskBudget(leaves=200, block_bytes=4000)),
        (4, 2, TaskBudget(leaves=400, block_bytes=4000, fan_out=5)),
        (1, 2, TaskBudget(leaves=40)),
    ],
)
def test_counts_are_exact_under_any_budget(spark, max_words, min_count, budget):
    counts_df = count_phrases(make_documents(spark, ROWS), max_words, min_count, budget)
    expected = [
        (*key, n)
        for key, n in brute_force_ngram_counts(ROWS, max_words).items()
        if n >= min_count
    ]
    assert values(counts_df) == sorted(expected)


def test_groups_stay_within_budget_with_skewed_prefix(spark):
    text = " ".join(f"of the w{i}" for i in range(6000))
    texts_df = encode_documents(
        make_documents(spark, [{"text": text, "lang": "en"}]), "lang"
    )
    texts_df = texts_df.filter("length(text) > 0").drop("doc_id").distinct()
    plan = plan_groups(texts_df, 3, TaskBudget(leaves=1000))
    groups = plan.deal_texts(
        1, pa.record_batch({"text": [text.encode()], "lang": ["en"]})
    )
    leaf_counts = np.array(
        [len(words.split(b" ")) // 3 for words in groups["words"].to_pylist()]
    )
    assert len(plan.sizes) == 3
    assert leaf_counts.sum() == 18_000 and leaf_counts.max() <= 1000


def test_score_uses_weakest_split_and_longer_phrases_subsume_shorter(spark):
    texts = ["a b c"] * 2 + ["b c"] * 3 + ["a b"] * 2 + ["x y z"] * 2 + ["rare pair"]
    collocations_df = mine_collocations(make_documents(spark, texts), min_count=2)
    columns = (
        "rank",
        "phrase",
        "count",
        "cut",
        "left_count",
        "right_count",
        "score",
        "total_words",
    )
    assert values(top_per_language(collocations_df, 3), *columns) == [
        (1, "x y z", 2, 1, 2, 2, 1_000_000, 24),
        (2, "b c", 5, 1, 7, 5, 714_285, 24),
        (3, "a b c", 2, 1, 4, 5, 200_000, 24),
    ]


def test_score_ties_break_by_count_then_byte_order(spark):
    texts = ["😀 1", "￮ 2", "z 3", "z 3", "b 4"]
    top_df = top_per_language(
        mine_collocations(make_documents(spark, texts), min_count=1), 3
    )
    assert values(top_df, "rank", "phrase") == [(1, "z 3"), (2, "b 4"), (3, "￮ 2")]


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    pair_count = 3 * 10**14
    left_count = 3 * 10**14
    right_count = 6 * 10**14 + 1
    counts = [
        ("", 0, 10**15),
        ("a", 1, left_count),
        ("b", 1, right_count),
        ("a b", 2, pair_count),
    ]
    rows = ({"lang": "en", "phrase": p, "words": w, "count": n} for p, w, n in counts)
    counts_df = local_table(
        spark, rows, "lang string, phrase string, words int, count bigint"
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    assert values(mine_collocations(counts_df), "score") == [499_999]


def test_collocation_query_matches_sql(spark, sample_dir):
    result_df = queries.phrase_collocations(spark, sample_dir)
    assert_matches_sql(result_df, queries_sql.PHRASE_COLLOCATIONS, sample_dir)
