"""Test weak supervision: the label model, the classifier, and end-to-end held-out accuracy."""

import zlib
from itertools import product
from statistics import mean

import numpy as np
import pytest

from healthfeeds.llm import queries
from healthfeeds.llm.arrays import RaggedArray, lengths_to_offsets
from healthfeeds.llm.label_model import UNKNOWN, fit_label_model
from healthfeeds.llm.toxicity import (
    L1_PENALTY,
    fit_logistic,
    fit_toxicity_model,
    score_toxicity,
)
from healthfeeds.llm.toxicity_voters import Voter
from healthfeeds.scratch import local_table
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, make_documents, generate_text
from tests.support import read_landed_rows, values

LABELS_SCHEMA = "doc_id bigint, toxic int, label string, text string"

# Insults made up for the test.
INSULTS = ["grobnik", "flumph", "zarg", "wibble", "квох"]


def simulated_votes(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Simulate three accurate voters, a random one, and a weak one with two correlated copies."""
    rng = np.random.default_rng(0)
    true_labels = rng.random(size) < 0.2
    rates = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.3, 0.4], [0.02, 0.05, 0.03, 0.3, 0.1]
    )
    votes = rng.random((size, 5)) < rates
    correlated_votes = votes[:, [4, 4]] ^ (rng.random((size, 2)) < 0.01)
    return np.column_stack([votes, correlated_votes]).astype(np.int8), true_labels


def corpus(size: int) -> tuple[list[str], list[bool]]:
    """Generate texts and labels; every fifth text has eight insults sampled with replacement."""
    rng, texts = np.random.default_rng(size), []
    for i in range(size):
        words = generate_text(size + i, 60).split()
        for insult in rng.choice(INSULTS, 8 * (i % 5 == 0)):
            words.insert(rng.integers(len(words)), insult)
        texts.append(" ".join(words))
    return texts, [i % 5 == 0 for i in range(size)]


def flagged(spark, texts: list[str | None], model) -> list[bool]:
    scores = by_id(score_toxicity(make_documents(spark, texts), model))
    assert all(0 <= row["score"] <= 1 for row in scores.values())
    return [row["score"] >= 0.5 for row in scores.values()]


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    votes, true_labels = simulated_votes(50_000)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), UNKNOWN))

    assert model.prior == pytest.approx(0.2, abs=0.01)
    expected = np.array([[0.02, 0.8], [0.05, 0.7], [0.03, 0.6], [0.3, 0.3]])
    assert model.rates[:4, :, 0] == pytest.approx(expected, abs=0.02)
    assert (
        model.parents[:4].tolist() == [-1] * 4 and (model.parents[4:] >= 4).sum() == 2
    )
    assert np.mean((model.posterior(votes) > 0.5) == true_labels) > 0.93
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1, 1]])) < 0.1
    all_patterns = np.array(list(product((0, 1), repeat=7)))
    assert np.exp(model.log_joint(all_patterns)).sum() == pytest.approx(1)


def test_classifier_satisfies_lasso_optimality_conditions():
    rng = np.random.default_rng(1)
    design = rng.random((400, 12)) < 0.15
    labels = 1 / (1 + np.exp(2 - design[:, :3] @ [4, 3, -2]))
    feature_indices = RaggedArray(
        np.nonzero(design)[1], lengths_to_offsets(design.sum(axis=1))
    )
    weights, bias = fit_logistic(feature_indices, labels, 12)

    residuals = 1 / (1 + np.exp(-(design @ weights + bias))) - labels
    gradient = residuals @ design
    is_active = weights != 0
    assert is_active.tolist() == [True] * 3 + [False] * 9
    assert gradient[is_active] == pytest.approx(
        -L1_PENALTY * np.sign(weights[is_active]), abs=0.01
    )
    assert np.abs(gradient[~is_active]).max() <= L1_PENALTY


def test_model_generalizes_beyond_voter_terms_without_labels(spark):
    voters = [
        Voter("one", "Grobnik"),
        Voter("two", "flumph"),
        Voter("three", pattern="z[a4]rg"),
    ]
    voters.append(Voter("noise", "ka"))
    documents = make_documents(spark, corpus(500)[0])
    model = fit_toxicity_model(documents, local_table(spark, [], LABELS_SCHEMA), voters)
    texts, toxic = corpus(100)
    assert flagged(spark, texts, model) == toxic
    scored = score_toxicity(make_documents(spark, ["wibble квох", "ka"]), model)
    assert by_id(scored)[0]["score"] > 20 * by_id(scored)[1]["score"]


def test_lexicons_are_mined_from_bounded_label_sample(spark):
    texts, toxic = corpus(500)
    label_rows = [{"doc_id": n, "toxic": int(toxic[n])} for n in [*range(300), 0, 1]]
    label_rows += [
        {"doc_id": None, "toxic": 1},
        {"doc_id": 9999, "toxic": 1},
        {"doc_id": 301},
    ]
    labels = local_table(spark, label_rows, LABELS_SCHEMA)
    model = fit_toxicity_model(
        make_documents(spark, texts + EDGE_CASE_TEXTS), labels, sample_size=200
    )

    unseen, expected = corpus(100)
    long_text = generate_text(7, 50_000, "bb")
    edge_cases = [long_text, f"{long_text} «GROBNIK», Квох! zarg", *EDGE_CASE_TEXTS]
    expected += [False, True, *[False] * len(EDGE_CASE_TEXTS)]
    assert flagged(spark, unseen + edge_cases, model) == expected


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark):
    (texts, toxic), benign_text = corpus(300), generate_text(5, 80, "bb")
    texts, toxic = (
        texts + [f"{benign_text} zarg flumph {n}" for n in range(150)],
        toxic + [True] * 150,
    )
    label_rows = ({"doc_id": n, "toxic": int(toxic[n])} for n in range(0, 450, 2))
    model = fit_toxicity_model(
        make_documents(spark, texts), local_table(spark, label_rows, LABELS_SCHEMA)
    )
    assert flagged(spark, [benign_text, "zarg flumph wibble"], model) == [False, True]


def test_no_text_is_flagged_without_training_signal(spark):
    documents = make_documents(spark, EDGE_CASE_TEXTS)
    model = fit_toxicity_model(documents, local_table(spark, [], LABELS_SCHEMA))
    (score,) = set(values(score_toxicity(documents, model), "score"))
    assert score < 0.5


def test_toxicity_held_out_accuracy_per_class(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    results = by_id(queries.toxicity_scores(spark, data_dir))
    assert len(results) == len(read_landed_rows(data_dir, "documents"))
    for doc_id, row in results.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.5)
    held_out = [
        row
        for row in read_landed_rows(data_dir, "labels")
        if results[row["doc_id"]]["held_out"]
    ]
    for toxic, min_accuracy in ((0, 0.99), (1, 0.85)):
        ids = [row["doc_id"] for row in held_out if row["toxic"] == toxic]
        assert (
            mean(results[doc_id]["predicted"] == toxic for doc_id in ids)
            >= min_accuracy
        )


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    flip_expr = "if(crc32(binary(string(doc_id))) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").selectExpr(
        "doc_id", flip_expr
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    baseline_scores, flipped_scores = (
        dict(values(queries.toxicity_scores(spark, folder), "doc_id", "score"))
        for folder in (small_dir, str(tmp_path))
    )
    assert flipped_scores == pytest.approx(baseline_scores)
