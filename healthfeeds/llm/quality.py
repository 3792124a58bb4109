"""A document quality classifier trained with positive-unlabelled (PU) learning.

It trains on trusted documents and the unlabelled corpus by minimising the non-negative
unbiased risk (Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative
risk estimator", 2017). The class prior that this risk requires is obtained by best-bin
estimation (Garg et al., "Mixture proportion estimation and PU learning", 2021).

Most features are structural: character class ratios, word length and repetition. The rest are
lexical: the fraction of a text's hashed character n-grams that are rare in trusted texts.
"""

import math
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    count_if,
    exp,
    lit,
    pmod,
    stddev_pop,
    tanh,
    when,
    xxhash64,
)

from healthfeeds.errors import FeedError
from healthfeeds.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    changes,
    mix64,
    lengths_to_offsets,
)
from healthfeeds.llm.corpus import encode_documents, deduplicate_by_id
from healthfeeds.llm.slabs import Columns, map_slabs
from healthfeeds.llm.storage import store
from healthfeeds.llm.texts import WordSpans, code_points, map_code_points

CHARACTER_KINDS = (
    "letters",
    "capitals",
    "digits",
    "spaces",
    "breaks",
    "punctuation",
    "symbols",
)
GRAM_SIZES = (2, 3, 4)
FEATURES = (
    *CHARACTER_KINDS,
    "letterless_words",
    "long_words",
    "top_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_lines",
    *(f"strange_{size}grams" for size in GRAM_SIZES),
)

# Punctuation used in ordinary prose. Other punctuation counts as symbols.
_PROSE_MARKS = frozenset(".,;:?'\"-()¿«»‘’“”„–—。，、")
_LONG_WORD = 20

# N-gram hash width, and the minimum fraction of trusted texts that contain a familiar n-gram.
_GRAM_BITS, _FAMILIAR_SHARE = 22, 0.005

# When structural and lexical features explain the same low-quality text, prefer the lexical ones,
# which also detect noise not seen in the corpus. Scaling them up reduces their weight decay.
_EMPHASIS = np.array([2 if name.startswith("strange") else 1 for name in FEATURES])

_STEPS, _STEP_SIZE, _WEIGHT_DECAY = 600, 0.1, 1e-3
_PRIOR_BINS, _PRIOR_RISK = 50, 0.1
_MOST_PASSES, _SETTLED = 60, 3e-4

# A mean loss and its gradient.
_Loss = tuple[float, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A linear model over `FEATURES`, with the positive class prior used to train it."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    bias: float = 0.0
    prior: float = 0.5

    def margin(self) -> Column:
        """Return the positive class log-odds for a row of `extract_text_features`."""
        terms = (
            F.col(name) * weight
            for name, weight in zip(FEATURES, self.weights, strict=True)
        )
        return sum(terms, lit(self.bias))


def score_quality(
    documents: DataFrame, trusted: DataFrame, sample_size: int = 20_000
) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that a document is of trusted quality.

    ``trusted`` lists ids in ``doc_id``; null, duplicate and unknown ids are ignored. A text
    without words scores 0. With no trusted text to train on, all others score 0.5.

    Half of the trusted texts define the familiar n-grams, and the other half are the positives.
    This avoids leakage: a text used for both would look more familiar than any good unlabelled one.
    """
    is_positive = pmod(xxhash64(F.col("doc_id").cast("bigint")), lit(2)) == 0
    familiar = build_trusted_ngram_bitmap(
        documents, trusted.filter(~is_positive), sample_size
    )
    features = extract_text_features(documents, familiar)
    model = fit_quality_model(features, trusted.filter(is_positive), sample_size)
    score = when(F.col("words") > 0, 1 / (1 + exp(-model.margin()))).otherwise(0.0)
    return features.select("doc_id", score.alias("score"))


def build_trusted_ngram_bitmap(
    documents: DataFrame, trusted: DataFrame, sample_size: int
) -> np.ndarray:
    """Build a bitmap of the hashed n-grams common in up to ``sample_size`` trusted texts."""
    ids = trusted.select("doc_id").distinct().orderBy(xxhash64("doc_id"), "doc_id")
    sample = store(ids.limit(sample_size), "trusted")
    min_doc_freq = _FAMILIAR_SHARE * sample.count()
    texts = encode_documents(deduplicate_by_id(documents)).join(
        broadcast(sample), "doc_id", "left_semi"
    )
    counts = map_slabs(texts, _count_ngrams, "gram int, texts bigint", 2 << 20).groupBy(
        "gram"
    )
    common = counts.agg(F.sum("texts").alias("texts")).filter(
        F.col("texts") >= min_doc_freq
    )
    familiar = np.zeros(1 << _GRAM_BITS, bool)
    familiar[common.select("gram").toArrow()["gram"].to_numpy()] = True
    return np.packbits(familiar)


def extract_text_features(documents: DataFrame, familiar: np.ndarray) -> DataFrame:
    """Return ``doc_id``, the ``words`` count and the `FEATURES` computed over each full text."""
    schema = "doc_id bigint, words bigint, " + ", ".join(
        f"{name} double" for name in FEATURES
    )
    features = map_slabs(
        encode_documents(deduplicate_by_id(documents)),
        partial(_compute_batch_features, familiar),
        schema,
    )
    return store(features, "features")


def fit_quality_model(
    features: DataFrame, trusted: DataFrame, sample_size: int
) -> QualityModel:
    """Fit a PU model on the output of `extract_text_features`.

    Up to ``sample_size`` trusted rows are the positives, and all rows form the unlabelled set.

    Scanning the corpus at every step would be slow. Each step instead uses the sample loss,
    corrected by its difference from the corpus loss at the previous solution, until convergence
    (Jordan, Lee and Yang, "Communication-efficient distributed statistical inference", 2019).
    At that point the loss and gradient match those of the full corpus. If the solution oscillates,
    the proximal penalty is increased. Raises `FeedError` if the scores do not converge.
    """
    corpus = features.filter(F.col("words") > 0)
    positives = _sample_feature_matrix(
        corpus.join(trusted.select("doc_id"), "doc_id", "left_semi"), sample_size
    )
    if not len(positives):
        return QualityModel()
    unlabelled = _sample_feature_matrix(corpus, sample_size)
    moments = (array(*map(moment, FEATURES)) for moment in (avg, stddev_pop))
    count, means, stddevs = corpus.agg(F.count("*"), *moments).first()
    centre = np.array(means)
    scale = (np.array(stddevs) + 0.05) / _EMPHASIS
    x_positive, x_unlabelled = (
        np.column_stack([(rows - centre) / scale, np.ones(len(rows))])
        for rows in (positives, unlabelled)
    )

    def to_model(params: np.ndarray, prior: float) -> QualityModel:
        weights = params[:-1] / scale
        return QualityModel(
            tuple(weights.tolist()), float(params[-1] - weights @ centre), prior
        )

    def compute_corpus_loss(params: np.ndarray) -> _Loss:
        """Compute `_sigmoid_loss` over the full corpus, with every row labelled -1."""
        margin = to_model(params, 0.5).margin()
        loss = F.col("loss")
        losses = corpus.withColumn("loss", (1 + tanh(margin / 2)) / 2)
        grad_exprs = (
            avg(loss * (1 - loss) * col) for col in (*map(F.col, FEATURES), lit(1))
        )
        mean_loss, *raw_grad, bias_grad = losses.agg(avg(loss), *grad_exprs).first()
        return mean_loss, np.append(
            (np.array(raw_grad) - centre * bias_grad) / scale, bias_grad
        )

    def fit(grad_fn: Callable[[np.ndarray, _Loss], np.ndarray]) -> np.ndarray:
        params = _minimise_with_adam(
            lambda w: grad_fn(w, _sigmoid_loss(x_unlabelled, w, -1))
        )
        if count == len(x_unlabelled):
            return params
        penalty, last_delta = 0.0, np.zeros_like(params)
        for _ in range(_MOST_PASSES):
            delta = (
                _refit(
                    grad_fn, x_unlabelled, params, compute_corpus_loss(params), penalty
                )
                - params
            )
            last_scores = np.tanh(x_unlabelled @ params / 2)
            params = params + delta
            # Check convergence on scores: weights can keep drifting without affecting them.
            if (
                np.abs(np.tanh(x_unlabelled @ params / 2) - last_scores).mean()
                < _SETTLED
            ):
                return params
            if delta @ last_delta < -0.3 * (last_delta @ last_delta):
                penalty = 3 * (penalty + _WEIGHT_DECAY)
            last_delta = delta
        raise FeedError(
            f"the fit has not settled in {_MOST_PASSES} passes; raise sample_size"
        )

    ranking_params = fit(
        lambda w, corpus_loss: _sigmoid_loss(x_positive, w, 1)[1] + corpus_loss[1]
    )
    prior = _estimate_prior(
        corpus, to_model(ranking_params, 0.5).margin(), x_positive @ ranking_params
    )
    return to_model(
        fit(lambda w, corpus_loss: _risk_gradient(x_positive, corpus_loss, prior, w)),
        prior,
    )


def _refit(
    grad_fn: Callable[[np.ndarray, _Loss], np.ndarray],
    x_unlabelled: np.ndarray,
    last: np.ndarray,
    corpus_loss: _Loss,
    penalty: float,
) -> np.ndarray:
    """Refit with a surrogate loss: the sample loss corrected to ``corpus_loss`` at ``last``."""
    loss_gap, grad_gap = (
        a - b
        for a, b in zip(corpus_loss, _sigmoid_loss(x_unlabelled, last, -1), strict=True)
    )

    def surrogate_gradient(weights: np.ndarray) -> np.ndarray:
        (loss, grad), delta = _sigmoid_loss(x_unlabelled, weights, -1), weights - last
        return (
            grad_fn(weights, (loss + loss_gap + grad_gap @ delta, grad + grad_gap))
            + penalty * delta
        )

    return _minimise_with_adam(surrogate_gradient)


def _risk_gradient(
    x_positive: np.ndarray, corpus_loss: _Loss, prior: float, weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk.

    The negative class risk is the unlabelled risk minus the positives' contribution. It can only
    fall below zero through overfitting, in which case the step switches to gradient ascent on it.
    """
    (unlabelled_loss, unlabelled_grad), (pos_loss, pos_grad) = (
        corpus_loss,
        _sigmoid_loss(x_positive, weights, -1),
    )
    neg_grad = unlabelled_grad - prior * pos_grad
    if unlabelled_loss - prior * pos_loss < 0:
        return -neg_grad
    return prior * _sigmoid_loss(x_positive, weights, 1)[1] + neg_grad


def _sigmoid_loss(
    rows: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean sigmoid loss and its gradient when all ``rows`` have ``label`` (1 or -1)."""
    losses = (1 - np.tanh(label * (rows @ weights) / 2)) / 2
    return losses.mean(), -label * (losses * (1 - losses)) @ rows / len(rows)


def _minimise_with_adam(grad_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Run Adam with weight decay and a learning rate that decays linearly to zero."""
    weights, avg_grad, avg_sq_grad = np.zeros((3, len(FEATURES) + 1))
    for step in range(1, _STEPS + 1):
        grad = grad_fn(weights) + _WEIGHT_DECAY * np.append(weights[:-1], 0)
        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.99 * avg_sq_grad + 0.01 * grad**2
        direction = (
            avg_grad
            / (1 - 0.9**step)
            / (np.sqrt(avg_sq_grad / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _STEP_SIZE * (1 - step / _STEPS) * direction
    return weights


def _estimate_prior(
    corpus: DataFrame, margin: Column, pos_margins: np.ndarray
) -> float:
    """Estimate the positive class prior by best-bin estimation.

    At a threshold that only positives pass, the prior is the corpus pass rate divided by the
    trusted pass rate. Uses the threshold with the lowest upper confidence bound on that ratio.
    """
    thresholds = (
        np.quantile(pos_margins, np.arange(_PRIOR_BINS) / _PRIOR_BINS, method="lower")
        - 1e-9
    )
    count_exprs = (
        count_if(F.col("margin") >= threshold) for threshold in thresholds.tolist()
    )
    total, *pass_counts = (
        corpus.select(margin.alias("margin")).agg(F.count("*"), *count_exprs).first()
    )
    corpus_rates = np.array(pass_counts) / total
    trusted_rates = (pos_margins >= thresholds[:, None]).mean(axis=1)
    error_bound = sum(
        math.sqrt(math.log(4 / _PRIOR_RISK) / (2 * n))
        for n in (total, len(pos_margins))
    )
    best_bin = np.argmin((corpus_rates + error_bound) / trusted_rates)
    return min(float(corpus_rates[best_bin] / trusted_rates[best_bin]), 1.0)


def _sample_feature_matrix(features: DataFrame, size: int) -> np.ndarray:
    sample = features.orderBy(xxhash64("doc_id"), "doc_id").limit(size).toArrow()
    return np.column_stack([sample[name].to_numpy() for name in FEATURES])


def _compute_batch_features(familiar: np.ndarray, slab: pa.RecordBatch) -> Columns:
    """Compute each feature as the square root of a ratio, which stabilises its variance."""
    texts = code_points(slab["text"])
    kinds = map_code_points(
        texts.values, lambda c: CHARACTER_KINDS.index(_kind(c)), np.uint8
    )
    masks = {name: kinds == index for index, name in enumerate(CHARACTER_KINDS)}
    ratios = {
        name: _safe_ratio(texts.sums(mask), texts.lengths)
        for name, mask in masks.items()
    }

    words = WordSpans.marked(texts, ~(masks["spaces"] | masks["breaks"]))
    hashes = words.hashes()
    letter_cumsum = lengths_to_offsets(masks["letters"] | masks["capitals"])
    is_letterless = letter_cumsum[words.ends] == letter_cumsum[words.begins]
    starts = hashes.window_starts(2)
    bigrams = RaggedArray(
        mix64(mix64(hashes.values[starts]) + hashes.values[starts + 1]),
        np.searchsorted(starts, hashes.offsets),
    )
    ratios["letterless_words"] = _safe_ratio(hashes.sums(is_letterless), words.counts)
    ratios["long_words"] = _safe_ratio(
        hashes.sums(words.ends - words.begins > _LONG_WORD), words.counts
    )
    ratios["repeated_words"], ratios["top_word"] = _repetition_ratios(hashes)
    ratios["repeated_pairs"], _ = _repetition_ratios(bigrams)
    ratios["repeated_lines"], _ = _repetition_ratios(
        WordSpans.marked(texts, ~masks["breaks"]).hashes()
    )
    is_rare = np.unpackbits(~familiar)
    for size, ngrams in zip(GRAM_SIZES, _hash_ngrams(texts), strict=True):
        ratios[f"strange_{size}grams"] = _safe_ratio(
            texts.sums(is_rare.take(ngrams)), texts.lengths
        )
    features = {name: np.sqrt(ratios[name]) for name in FEATURES}
    return {"doc_id": slab["doc_id"], "words": words.counts, **features}


def _hash_ngrams(texts: RaggedArray) -> Iterator[np.ndarray]:
    """For each of the `GRAM_SIZES`, yield the hashes of the n-grams ending at each character."""
    hashes = np.zeros_like(texts.values)
    text_starts = texts.offsets[:-1][texts.lengths > 0]
    for size in range(1, GRAM_SIZES[-1] + 1):
        prefix_hashes = np.roll(hashes ^ hashes >> 15, 1)
        prefix_hashes[text_starts] = size
        hashes = (prefix_hashes + texts.values) * np.uint32(GOLDEN_RATIO_64 >> 32)
        if size in GRAM_SIZES:
            yield hashes >> (32 - _GRAM_BITS)


def _count_ngrams(slab: pa.RecordBatch) -> Columns:
    texts = code_points(slab["text"])
    counts = np.zeros(1 << _GRAM_BITS, np.int64)
    row_bits = texts.owners << 32
    for ngrams in _hash_ngrams(texts):
        keys = np.sort(row_bits | ngrams)
        np.add.at(counts, keys[changes(keys)].astype(np.int32), 1)
    observed = np.flatnonzero(counts)
    return {"gram": observed, "texts": counts[observed]}


def _repetition_ratios(hashes: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's duplicate ratio, overall and for its most frequent value alone."""
    keys = np.sort((hashes.owners.view(np.uint64) << 40) | (hashes.values >> 24))
    starts = np.flatnonzero(changes(keys))
    repeats = np.diff(starts, append=len(keys)) - 1
    rows = (keys[starts] >> 40).view(np.int64)
    max_repeats = np.zeros(len(hashes), np.int64)
    np.maximum.at(max_repeats, rows, repeats)
    total_repeats = np.bincount(rows, repeats, len(hashes))
    return _safe_ratio(total_repeats, hashes.lengths), _safe_ratio(
        max_repeats, hashes.lengths
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _kind(character: str) -> str:
    if character.isspace():
        return "breaks" if character in "\r\n" else "spaces"
    if unicodedata.category(character)[0] in "LM":
        return "capitals" if character.isupper() else "letters"
    if character.isnumeric():
        return "digits"
    return "punctuation" if character in _PROSE_MARKS else "symbols"
