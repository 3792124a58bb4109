"""Quality, language and cross-entropy models: held-out accuracy and reference implementations."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import product
from statistics import mean

import numpy as np
import pytest

from healthfeeds.errors import FeedError
from healthfeeds.llm import quality, queries
from healthfeeds.llm.cross_entropy import score_cross_entropy_difference
from healthfeeds.llm.kneser_ney import CharacterModel, build_levels
from healthfeeds.llm.language import fit_language_identifier, identify_languages
from healthfeeds.llm.quality import (
    FEATURES,
    build_trusted_ngram_bitmap,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from healthfeeds.scratch import local_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    by_id,
    make_documents,
    numbered_texts,
    generate_text,
)
from tests.support import read_landed_rows, values


def make_doc_ids(spark, ids):
    return local_table(spark, ({"doc_id": doc_id} for doc_id in ids), "doc_id bigint")


def test_quality_held_out_accuracy_per_class(spark, sample_dir):
    results = by_id(queries.quality_scores(spark, sample_dir))
    assert len(results) == len(read_landed_rows(sample_dir, "documents"))
    for doc_id, row in results.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held_out = [
        row
        for row in read_landed_rows(sample_dir, "labels")
        if results[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        ids = [row["doc_id"] for row in held_out if row["quality"] == label]
        assert mean(results[doc_id]["predicted"] == label for doc_id in ids) >= 0.9


def test_quality_estimates_prior_and_detects_junk_without_negative_labels(spark):
    good = [generate_text(seed, 80 + seed) for seed in range(300)]
    # Synthetic, deliberately corrupted text.
    junk = [text.upper().replace(" ", "!! ") for text in good[:100]]
    junk += ["buy now " * size for size in range(30, 130)]
    documents = make_documents(spark, [*good, *junk])
    trusted = make_doc_ids(spark, range(0, 300, 2))
    ngram_bitmap = build_trusted_ngram_bitmap(
        documents, make_doc_ids(spark, range(1, 40, 2)), 400
    )
    features = extract_text_features(documents, ngram_bitmap)
    model = fit_quality_model(features, trusted, sample_size=400)
    passed = values(features.filter(model.margin() > 0), "doc_id")
    assert model.prior == pytest.approx(0.6, abs=0.05)
    assert len(passed) >= 295 and max(passed) < 300


def test_quality_rejects_well_formed_gibberish_and_accepts_long_good_text(
    spark, sample_dir
):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    good_ids = [
        row["doc_id"]
        for row in read_landed_rows(sample_dir, "labels")
        if row["quality"] == 1
    ]
    ngram_bitmap = build_trusted_ngram_bitmap(
        documents, make_doc_ids(spark, good_ids[50::2]), 1000
    )
    model = fit_quality_model(
        extract_text_features(documents, ngram_bitmap),
        make_doc_ids(spark, good_ids[51::2]),
        1000,
    )

    unseen = values(documents.filter(documents.doc_id.isin(good_ids[:50])), "text")
    rng = random.Random(0)
    # Synthetic, deliberately corrupted text.
    gibberish = [
        re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), t) for t in unseen
    ]
    longest = max(
        values(documents.filter(documents.doc_id.isin(good_ids)), "text"), key=len
    )
    features = extract_text_features(
        make_documents(spark, [longest, *unseen, *gibberish]), ngram_bitmap
    )
    passed = values(features.filter(model.margin() > 0), "doc_id")
    assert passed[0] == 0 and len(passed) >= 48 and passed[-1] <= 50


@pytest.mark.parametrize(("prior", "is_negative"), [(0.3, False), (0.95, True)])
def test_non_negative_risk_gradient_matches_finite_differences(prior, is_negative):
    rng = np.random.default_rng(0)
    positives = rng.normal(1, 1, (40, 3))
    unlabelled = rng.normal(0, 1, (60, 3))
    weights = np.ones(3)

    def loss(rows, w, label):
        return mean(1 / (1 + math.exp(label * (row @ w))) for row in rows)

    def negative_class_risk(w):
        return loss(unlabelled, w, -1) - prior * loss(positives, w, -1)

    def objective(w):
        return (
            -negative_class_risk(w)
            if is_negative
            else prior * loss(positives, w, 1) + negative_class_risk(w)
        )

    expected = [
        (objective(weights + d) - objective(weights - d)) / 2e-6
        for d in 1e-6 * np.eye(3)
    ]
    actual = quality._risk_gradient(
        positives, quality._sigmoid_loss(unlabelled, weights, -1), prior, weights
    )
    assert (negative_class_risk(weights) < 0) == is_negative
    assert actual == pytest.approx(expected, abs=1e-7)


def test_quality_fit_uses_unlabelled_rows_outside_sample(spark, monkeypatch):
    matrix = np.random.default_rng(0).normal(0.4, 0.1, (8000, len(FEATURES)))
    matrix[5000:, :4] += 0.2
    rows = (
        {"doc_id": n, "words": 9, **dict(zip(FEATURES, row, strict=True))}
        for n, row in enumerate(matrix.tolist())
    )
    schema = "doc_id bigint, words bigint, " + ", ".join(
        f"{name} double" for name in FEATURES
    )
    features = local_table(spark, rows, schema)
    trusted = make_doc_ids(spark, range(1500))
    sampled_model, full_model = (
        fit_quality_model(features, trusted, size) for size in (2000, 8000)
    )
    assert sampled_model.prior == pytest.approx(full_model.prior, abs=0.001)
    margins = [
        matrix @ model.weights + model.bias for model in (sampled_model, full_model)
    ]
    assert np.abs(margins[0] - margins[1]).max() < 0.05

    monkeypatch.setattr(quality, "_MOST_PASSES", 1)
    with pytest.raises(FeedError, match="not settled"):
        fit_quality_model(features, trusted, 200)


def test_quality_score_is_neutral_without_trusted_texts(spark):
    documents = make_documents(spark, [generate_text(0, 50_000), *EDGE_CASE_TEXTS])
    results = by_id(score_quality(documents, make_doc_ids(spark, [None, 1, 1, 999])))
    assert [row["score"] for row in results.values()] == [
        0.5,
        0,
        0,
        0,
        0.5,
        0.5,
        0.5,
        0.5,
    ]


def kneser_ney(ngram: str, counts: Counter) -> float:
    lower_order_prob = 1 / 0x110000
    if len(ngram) > 1:
        lower_order_prob = kneser_ney(ngram[1:], Counter(other[1:] for other in counts))
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    discounted = max(counts[ngram] - discount, 0)
    return (
        (discounted + discount * len(context_counts) * lower_order_prob)
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def test_kneser_ney_matches_reference_implementation():
    text = "  abracadabra abra cadabra barbara "
    counts = Counter(text[i : i + 3] for i in range(len(text) - 2))

    def to_code_points(ngrams) -> np.ndarray:
        return np.array(
            [[ord(character) for character in ngram] for ngram in ngrams], np.uint32
        )

    model = CharacterModel.estimate(
        to_code_points(counts), np.array(list(counts.values()))
    )
    query_ngrams = ["".join(ngram) for ngram in product(" abcdrz", repeat=3)]
    actual = np.exp2(-model.surprisal(build_levels(to_code_points(query_ngrams))))
    assert actual == pytest.approx(
        [kneser_ney(ngram, counts) for ngram in query_ngrams], rel=1e-4
    )
    assert actual.reshape(-1, 7).sum(axis=1) == pytest.approx(1, abs=0.2)


def test_language_id_matches_reference_implementation(spark):
    def extract_ngrams(text: str) -> list[str]:
        padded = "    " + "".join(
            f"{word} " for word in re.findall(r"[^\W\d]+", text.lower())
        )
        return [padded[i : i + 5] for i in range(len(padded) - 4)]

    train_texts = {
        "aa": generate_text(1, 40),
        "bb": generate_text(2, 40, "bb"),
        "tied": generate_text(1, 40),
    }
    rows = [{"text": text, "lang": lang} for lang, text in train_texts.items()]
    identifier = fit_language_identifier(make_documents(spark, rows))
    texts = [generate_text(3, 5), generate_text(4, 5, "bb"), "7 A, ber-ka"]
    results = by_id(identify_languages(make_documents(spark, texts), identifier))

    for text, row in zip(texts, results.values(), strict=True):
        likelihoods = {
            lang: math.prod(
                kneser_ney(ngram, Counter(extract_ngrams(train_text)))
                for ngram in extract_ngrams(text)
            )
            for lang, train_text in train_texts.items()
        }
        best_lang = max(likelihoods, key=likelihoods.get)
        cross_entropy = -math.log2(likelihoods[best_lang]) / len(extract_ngrams(text))
        assert row["lang_pred"] == best_lang != "tied"
        expected = likelihoods[best_lang] / sum(likelihoods.values()), cross_entropy
        assert (row["score"], row["cross_entropy"]) == pytest.approx(expected, rel=1e-4)
    with pytest.raises(FeedError, match="lower sample_size"):
        fit_language_identifier(make_documents(spark, rows), max_ngrams=10)


def test_language_id_held_out_accuracy(spark, sample_dir):
    results = by_id(queries.language_id(spark, sample_dir))
    correct = []
    for document in read_landed_rows(sample_dir, "documents"):
        row = results[document["doc_id"]]
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1
        correct += [row["lang_pred"] == document["lang"]] * row["held_out"]
    assert mean(correct) >= 0.98
    assert mean(row["rejected"] for row in results.values()) <= 0.005


def test_language_id_rejects_unknown_languages_and_texts_without_letters(spark):
    labelled = [
        {"text": generate_text(n, 99, lang), "lang": lang}
        for lang in SYLLABLES
        for n in range(30)
    ]
    invalid = [
        {"text": "123", "lang": "dd"},
        {"text": None, "lang": "dd"},
        {"text": "no label"},
    ]
    identifier = fit_language_identifier(make_documents(spark, labelled + invalid))
    unknown_lang_texts = [
        "the quick brown fox jumps over the lazy dog " * 9,
        "καλημέρα κόσμε " * 9,
    ]
    texts = [
        *(generate_text(1000, 30_000, lang).upper() for lang in SYLLABLES),
        *unknown_lang_texts,
        *EDGE_CASE_TEXTS,
    ]
    results = list(
        by_id(identify_languages(make_documents(spark, texts), identifier)).values()
    )

    assert [(row["lang_pred"], row["rejected"]) for row in results[:3]] == [
        (lang, False) for lang in SYLLABLES
    ]
    assert all(
        row["rejected"] and row["lang_pred"] in SYLLABLES for row in results[3:5]
    )
    for text, row in zip(EDGE_CASE_TEXTS, results[5:], strict=True):
        has_no_letters = not any(map(str.isalpha, text or ""))
        assert (
            row["lang_pred"] == "und" and row["rejected"] and row["score"] == 0
        ) == has_no_letters


def test_language_id_without_labels_rejects_only_texts_without_letters(spark):
    documents = make_documents(spark, ["some words", "42"])
    results = identify_languages(documents, fit_language_identifier(documents))
    assert values(results, "doc_id", "lang_pred", "rejected") == [
        (0, "und", False),
        (1, "und", True),
    ]


@pytest.mark.parametrize(("order", "more_words"), [(2, 0), (3, 0), (2, 70_000)])
def test_cross_entropy_matches_reference_implementation(spark, order, more_words):
    texts = [
        *(generate_text(n, 60, lang) for lang in ("aa", "bb") for n in range(15)),
        *EDGE_CASE_TEXTS,
    ]
    texts += [texts[0], generate_text(99, 9000)]
    for doc_id in (1, 20):
        texts[doc_id] += "".join(f" w{n}" for n in range(more_words))
    target_ids = [*range(10), 31]
    words = {doc_id: text.split() for doc_id, text in numbered_texts(texts).items()}
    word_counts = Counter(word for text in words.values() for word in text)
    vocab_size = 257 + sum(count > 1 for count in word_counts.values())

    def extract_ngrams(text: list[bytes]) -> list[tuple]:
        padding = [None] * (order - 1)
        tokens = [
            *padding,
            *(word if word_counts[word] > 1 else word[-1] for word in text),
            *padding,
        ]
        return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]

    doc_counts = {
        doc_id: Counter(
            ngram[start:]
            for ngram in extract_ngrams(text)
            for start in range(order + 1)
        )
        for doc_id, text in words.items()
    }
    target_counts, corpus_counts = (
        sum((doc_counts[n] for n in ids), Counter()) for ids in (target_ids, words)
    )

    def loss(doc_id: int, counts: Counter, scale: float) -> float:
        surprisals = []
        for ngram in extract_ngrams(words[doc_id]):
            prob, prior = 1 / vocab_size, vocab_size
            for suffix in (ngram[start:] for start in reversed(range(order))):
                prob = (counts[suffix] * scale + prior * prob) / (
                    counts[suffix[:-1]] * scale + prior
                )
                prior = 3.0
            surprisals.append(-math.log2(prob))
        return mean(surprisals)

    scored = score_cross_entropy_difference(
        make_documents(spark, texts),
        make_doc_ids(spark, [*target_ids, 0, None]),
        order=order,
        smoothing=3.0,
        block_bytes=1000,
    )
    results = by_id(scored)
    assert list(results) == list(words)
    for doc_id, row in results.items():
        target_loss = loss(
            doc_id,
            (
                target_counts - doc_counts[doc_id]
                if doc_id in target_ids
                else target_counts
            ),
            1,
        )
        corpus_loss = loss(
            doc_id,
            corpus_counts - doc_counts[doc_id],
            target_counts[()] / corpus_counts[()],
        )
        assert (row["target_loss"], row["score"]) == pytest.approx(
            (target_loss, target_loss - corpus_loss)
        )


def test_cross_entropy_ranks_good_documents_before_bad_ones(spark, sample_dir):
    results = by_id(queries.cross_entropy_scores(spark, sample_dir))
    labels = read_landed_rows(sample_dir, "labels")
    bad_scores, good_scores = (
        [results[r["doc_id"]]["score"] for r in labels if r["quality"] == q]
        for q in (0, 1)
    )
    assert mean(a < b for a, b in product(good_scores, bad_scores)) >= 0.9
