"""Test URL rules and the URL model. All URLs are synthetic."""

import re

import numpy as np
import pytest

from healthfeeds.llm import queries, urls
from healthfeeds.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    fit_url_model,
    classify_urls,
)
from healthfeeds.scratch import local_table
from tests.llm.corpora import generate_text
from tests.support import read_landed_rows, plan_text, values

RULES = [
    Rule(BLOCK, "test", "/"),
    Rule(ALLOW, "good.test", "/en/"),
    Rule(ALLOW, "test", "/"),
]
PAGES_SCHEMA = "page_id bigint, url string, blocked boolean, host int, buckets int"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Good.TEST/en/x?q=/#f": (
            "a.good.test",
            "/en/x",
            "good.test/en/",
            ALLOW,
        ),
        "http://good.test/EN/": ("good.test", "/EN/", "test/", BLOCK),
        "http://notgood.test/en/": ("notgood.test", "/en/", "test/", BLOCK),
        "x://test/a://b": ("test", "/a://b", "test/", BLOCK),
        "http://contest/": ("contest", "/", None, ALLOW),
        "http://É.test?to=/en/": ("É.test", "", None, ALLOW),
        "http://a/" + "b\n" * 50_000: ("a", "/" + "b\n" * 50_000, None, ALLOW),
        "good.test/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = local_table(
        spark, ({"page_id": n, "url": url} for n, url in enumerate(cases)), PAGES_SCHEMA
    )
    classified = classify_urls(pages, UrlModel([0.0]), RULES)
    actual = values(classified, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == list(cases.values())
    assert not re.search("Python|Arrow|Exchange", plan_text(classified))


def test_model_generalizes_to_unseen_urls(spark):
    templates = {
        "{}-casino.test/{}": True,
        "{}.test/pills/{}": True,
        "{}-news.test/{}": False,
    }
    templates["{}.test/library/{}"] = False
    rows = [
        {
            "page_id": n,
            "url": "http://" + template.format(*generate_text(n, 2).split()),
            "blocked": blocked,
        }
        for n, (template, blocked) in enumerate(list(templates.items()) * 40)
    ]
    incomplete_rows = [
        {"url": None, "blocked": False},
        {"url": "http://unlabelled.test/"},
    ]
    model = fit_url_model(
        local_table(spark, rows[:120] + incomplete_rows, PAGES_SCHEMA)
    )
    classified = classify_urls(local_table(spark, rows[120:], PAGES_SCHEMA), model)
    assert values(classified, "page_id", "verdict = 'block'") == [
        (row["page_id"], row["blocked"]) for row in rows[120:]
    ]


def test_fit_matches_newtons_method(spark, monkeypatch):
    rows = [
        {"url": f"http://s{n}.test/{generate_text(n, 1)}", "blocked": n % 3 == 0}
        for n in range(200)
    ]
    labelled = local_table(spark, rows, PAGES_SCHEMA)
    monkeypatch.setattr(urls, "_WEIGHT_DECAY", 0.01)
    model = fit_url_model(labelled, buckets=64, steps=20)

    features = urls._with_buckets(
        labelled.select("blocked", *urls._host_and_path()), 64
    )
    blocked, buckets = zip(*values(features, "blocked", "buckets"), strict=True)
    design = np.array(
        [
            [*np.bincount(indices, minlength=64) / len(indices) ** 0.5, 1]
            for indices in buckets
        ]
    )
    weights = np.zeros(65)
    for _ in range(10):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * probs * (1 - probs) @ design / 200 + 0.01 * np.eye(65)
        weights -= np.linalg.solve(
            hessian, (probs - blocked) @ design / 200 + 0.01 * weights
        )
    assert [*model.weights, model.bias] == pytest.approx(weights, abs=0.005)


def test_query_applies_rules_then_falls_back_to_trained_model(
    spark, sample_dir, tmp_path
):
    pages = read_landed_rows(sample_dir, "pages")
    label_rows = [
        {"url": page["url"], "blocked": "/es/" in page["url"]} for page in pages[::2]
    ]
    local_table(spark, label_rows, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "url_labels.parquet")
    )
    (tmp_path / "pages.parquet").symlink_to(f"{sample_dir}/pages.parquet")

    verdicts = {
        "example.net/en/": ALLOW,
        "example.com/de/": BLOCK,
        "org/fr/": ALLOW,
        "net/": BLOCK,
    }
    expected = []
    for page in pages:
        host, path = re.match(r".*?://([^/?#]*)([^?#]*)", page["url"]).groups()
        suffixes = [
            host.split(".", maxsplit)[-1] + path
            for maxsplit in range(host.count(".") + 1)
        ]
        rule = next(
            (rule for rule in verdicts if any(s.startswith(rule) for s in suffixes)),
            None,
        )
        verdict = verdicts.get(rule, BLOCK if "/es/" in path else ALLOW)
        expected.append((page["page_id"], host, path, rule, verdict))
    classified = queries.url_verdicts(spark, str(tmp_path))
    assert values(classified.drop("block_probability")) == sorted(expected)


def test_gradient_computation_is_distributed_across_partitions(spark, monkeypatch):
    log_loss, partition_counts = urls._log_loss, []

    def log_loss_spy(terms, weights):
        partition_counts.append(
            terms.selectExpr("spark_partition_id()").distinct().count()
        )
        distributed, coalesced = (
            log_loss(df, weights) for df in (terms, terms.coalesce(1))
        )
        assert [distributed[0], *distributed[1]] == pytest.approx(
            [coalesced[0], *coalesced[1]]
        )
        return distributed

    monkeypatch.setattr(urls, "_log_loss", log_loss_spy)
    rows = ({"url": f"http://site{n}.test/", "blocked": n % 3 == 0} for n in range(100))
    fit_url_model(local_table(spark, rows, PAGES_SCHEMA), steps=2)
    assert min(partition_counts) >= min(spark.sparkContext.defaultParallelism, 2)


def test_model_without_labels_allows_all_rows_including_duplicate_and_null_ids(spark):
    empty = local_table(spark, [], PAGES_SCHEMA)
    model = fit_url_model(empty)
    pages = local_table(
        spark, [{"page_id": n, "url": "a://b"} for n in (1, 1, None)], PAGES_SCHEMA
    )
    assert values(classify_urls(pages, model), "verdict") == [ALLOW] * 3
    assert classify_urls(empty, model).isEmpty()
