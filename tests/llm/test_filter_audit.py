"""Test the filter order audit against applying the filters sequentially."""

import re
from itertools import permutations, product

import pytest

from healthfeeds.llm import queries, queries_sql
from healthfeeds.llm.filter_audit import (
    COUNT_COLUMNS,
    Filter,
    audit_filters,
    matches,
    too_short,
)
from healthfeeds.scratch import local_table
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import assert_matches_sql, plan_text, values

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int, mask string"


def get_failed_filters(texts: list[str]) -> list[set[str]]:
    failures = []
    for i, text in enumerate(texts):
        words = text.encode().split()
        filter_results = {
            "A": len(words) < 200,
            "B": 2 * len(set(words)) < len(words),
            "C": 50 * len(re.findall("[A-Z]", text)) > len(text),
            "D": re.search("[#$%&*|]", text),
            "E": text in texts[:i],
        }
        failures.append({letter for letter, fails in filter_results.items() if fails})
    return failures


def test_audit_matches_sequential_filtering_for_every_order(spark):
    bodies = [
        generate_text(1, 199),
        generate_text(2, 200),
        "la li " * 150,
        "a a b b",
        "a a a",
        generate_text(3, 40_000),
    ]
    texts = [
        case(body) + end
        for body, case, end in product(bodies, (str, str.upper), ("", "|"))
    ]
    texts = [*texts, *EDGE_CASE_TEXTS, "A" + "😀" * 49, "A" + "😀" * 48, *texts[::2]]
    sources = [("web", None, "", "books", "web")[i % 5] for i in range(len(texts))]
    rows = [
        {"text": text, "source": source}
        for text, source in zip(texts, sources, strict=True)
    ]
    good_ids = set(range(0, 99, 2))
    toxic_ids = set(range(0, 99, 3))
    label_rows = [{"doc_id": n, "quality": 1} for n in [*good_ids, *good_ids, None]]
    label_rows += [{"doc_id": n, "quality": 0, "toxic": 1} for n in toxic_ids]

    failures = get_failed_filters([text or "" for text in texts])
    expected = []
    for part, order in product(("", "books", "web"), permutations("ABCDE")):
        doc_ids = remaining = {
            i for i, source in enumerate(sources) if (source or "") == part
        }
        for step, letter in enumerate(order, 1):
            failing = {i for i in doc_ids if letter in failures[i]}
            removed = failing & remaining
            remaining = remaining - failing
            exclusive = {i for i in failing if len(failures[i]) == 1}
            groups = (
                remaining,
                removed,
                failing - removed,
                exclusive,
                removed & good_ids,
                removed & toxic_ids,
            )
            expected.append((part, "".join(order), step, *map(len, groups)))

    labels_df = local_table(spark, label_rows, LABELS_SCHEMA)
    audit_df = audit_filters(
        make_documents(spark, rows), labels_df, queries.AUDITED_FILTERS
    )
    assert values(audit_df, "part", "filter_order", "step", *COUNT_COLUMNS) == expected
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan_text(audit_df))


def test_shapley_values_split_credit_equally_among_failed_filters(spark):
    filters = [too_short("s", 2), matches("x", "x"), Filter("c")]
    documents_df = make_documents(spark, ["x", "x", "x y", "y", "y z"])
    audit_df = audit_filters(
        documents_df, local_table(spark, [], LABELS_SCHEMA), filters, by="lang"
    )
    shapley_values = values(audit_df.filter("filter_order = 'sxc'"), "step", "shapley")
    assert shapley_values == [(1, 3 + 2 + 6), (2, 3 + 2 + 6), (3, 2)]


@pytest.mark.parametrize("letters", ["", "aa", "abcdefg"])
def test_rejects_invalid_filter_sets(spark, letters):
    with pytest.raises(ValueError, match="different letters"):
        audit_filters(
            make_documents(spark, []), None, [Filter(letter) for letter in letters]
        )


def test_audit_query_matches_sql(spark, sample_dir):
    audit_df = queries.filter_interactions(spark, sample_dir)
    assert_matches_sql(audit_df, queries_sql.FILTER_INTERACTIONS, sample_dir)
