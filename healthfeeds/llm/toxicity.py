"""A toxicity classifier trained with weak supervision.

Lexicons and patterns act as labelling functions (voters) on every document. Some are handwritten
and others are mined from any available labels. A `LabelModel` estimates voter accuracies and
correlations from the votes on the whole corpus. Its posteriors are the soft labels for a sparse
bag-of-words logistic regression, which can also learn words that no voter covers. Scoring uses
only this classifier, with the text as its sole input.

Duplicates of one toxic text would make all of its words look toxic. Every training stage therefore
deduplicates by *family*: the texts that share the same MinHash of their word bigrams.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    log,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from healthfeeds.llm.arrays import (
    RaggedArray,
    changes,
    hash_spans,
    mix64,
    lengths_to_offsets,
)
from healthfeeds.llm.corpus import encode_documents, deduplicate_by_id
from healthfeeds.llm.label_model import (
    UNKNOWN,
    LabelModel,
    fit_label_model,
    unpack_votes,
)
from healthfeeds.llm.slabs import Columns, map_slabs, to_numpy_columns
from healthfeeds.llm.storage import store
from healthfeeds.llm.texts import tokenise_words
from healthfeeds.llm.toxicity_voters import ENGLISH_VOTERS, Voter

# Limits the number of distinct vote patterns, which are all that is collected for the label model.
MAX_VOTERS = 20

# Mined words are graded by log-likelihood ratio, in nats. Each grade is split into two voters.
_GRADES = (4, 6, 10, 25)
MINED_VOTERS = tuple(f"mined_{grade}{half}" for grade in _GRADES for half in "ab")
_MINED_PRECISION = 0.7

# L1 regularisation strength, in nats of total loss per unit of weight.
L1_PENALTY = 0.7

_STEPS = 1000
_COUNTED_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for a vocabulary of word hashes, a bias, and the label model used to train them."""

    words: np.ndarray
    weights: np.ndarray
    bias: float
    voters: tuple[str, ...]
    teacher: LabelModel


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id`` and ``score``, the probability that it is toxic.

    Features record only word presence, so a long text does not dilute an insult. A text with no
    vocabulary words, such as a null or empty one, is scored from the bias alone.
    """

    def score_batch(slab: pa.RecordBatch) -> Columns:
        word_indices = _texts_to_word_indices(slab["text"], model.words)
        margins = model.bias + word_indices.sums(model.weights[word_indices.values])
        return {"doc_id": slab["doc_id"], "score": _sigmoid(margins)}

    return map_slabs(
        encode_documents(deduplicate_by_id(documents)),
        score_batch,
        "doc_id bigint, score double",
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = ENGLISH_VOTERS,
    sample_size: int = 20_000,
    max_words: int = 4096,
) -> ToxicityModel:
    """Fit a model from ``voters`` and ``labels`` (``doc_id``, ``toxic``), which may have no rows.

    Lexicons are mined from at most ``sample_size`` labelled documents. The classifier is fitted on
    those plus at most ``sample_size`` others, and has at most ``max_words`` weights. The votes, and
    therefore the label model, cover every document.

    A document is toxic if any of its labels is 1. Null labels and unknown ids are ignored. With
    no training signal, every text gets the same score, below 0.5.
    """
    voter_names = (*(voter.name for voter in voters), *MINED_VOTERS)
    if len(voter_names) > MAX_VOTERS:
        raise ValueError(
            f"at most {MAX_VOTERS - len(MINED_VOTERS)} voters can be given"
        )
    texts = encode_documents(deduplicate_by_id(documents))
    known_labels = (
        labels.filter(isnotnull("toxic"))
        .groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.max(col("toxic") == 1).cast("int").alias("label"))
        .join(texts.select("doc_id").hint("merge"), "doc_id", "left_semi")
    )
    known_labels = store(_sample(known_labels, sample_size), "toxic-labels")
    labelled = _join_texts(
        _deduplicate_by_family(_join_texts(known_labels, texts), (), _NO_LEXICONS),
        texts,
    )
    mined = _mine_lexicons(_word_counts(labelled), _base_rate(labelled), max_words)

    texts_with_labels = _join_texts(known_labels, texts, "left").fillna(
        {"label": UNKNOWN}
    )
    votes_df = _deduplicate_by_family(texts_with_labels, voters, mined)
    patterns = votes_df.groupBy("votes", "label").count().toArrow()
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes, counts, pattern_labels = (
        patterns[name].to_numpy() for name in ("votes", "count", "label")
    )
    teacher = fit_label_model(
        unpack_votes(votes, len(voter_names)), counts, pattern_labels
    )

    is_labelled = col("label") != UNKNOWN
    training_votes = votes_df.filter(is_labelled).union(
        _sample(votes_df.filter(~is_labelled), sample_size)
    )
    soft_labels = map_slabs(
        training_votes, partial(_soft_labels, teacher), "doc_id bigint, label double"
    )
    soft_labels = store(soft_labels, "soft-labels")
    examples = _join_texts(soft_labels, texts)
    vocabulary = _select_predictive_words(
        _word_counts(examples), _base_rate(soft_labels), max_words
    )
    weights, bias = fit_logistic(
        *_build_design_matrix(examples, vocabulary), len(vocabulary)
    )
    return ToxicityModel(vocabulary, weights, bias, voter_names, teacher)


def fit_logistic(
    features: RaggedArray, labels: np.ndarray, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit an L1-regularised logistic regression on soft ``labels``; return the weights and bias.

    ``features`` lists each example's feature indices. Uses accelerated proximal gradient descent
    with per-weight step sizes derived from a curvature bound. A synthetic non-toxic example with
    no features keeps the bias negative when the training set is empty.
    """
    lengths = np.append(features.lengths, 0) + 1
    labels = np.append(labels, 0)
    terms = RaggedArray(
        np.insert(features.values, features.offsets, num_features),
        lengths_to_offsets(lengths),
    )
    row_indices = terms.owners
    penalties = np.append(np.full(num_features, L1_PENALTY), 0)
    step_sizes = 4 / np.maximum(np.bincount(terms.values, lengths[row_indices]), 1)
    weights = lookahead = np.zeros(num_features + 1)
    for iteration in range(_STEPS):
        errors = _sigmoid(terms.sums(lookahead[terms.values])) - labels
        updated = lookahead - step_sizes * np.bincount(
            terms.values, errors[row_indices]
        )
        previous = weights
        weights = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * penalties, 0
        )
        lookahead = weights + iteration / (iteration + 3) * (weights - previous)
    return weights[:-1], float(weights[-1])


@dataclass(frozen=True)
class _Lexicons:
    """Sorted word hashes and their vote bitmasks for texts labelled 0, 1 or `UNKNOWN`."""

    words: np.ndarray
    votes: np.ndarray


_NO_LEXICONS = _Lexicons(np.empty(0, np.int64), np.empty((0, 3), np.int64))


def _join_texts(sample: DataFrame, texts: DataFrame, how: str = "inner") -> DataFrame:
    """Join labels to texts, broadcasting the size-bounded sample to avoid a shuffle."""
    return texts.join(broadcast(sample.select("doc_id", "label")), "doc_id", how)


def _deduplicate_by_family(
    texts: DataFrame, voters: Sequence[Voter], mined: _Lexicons
) -> DataFrame:
    """Apply the voters and keep the lowest ``doc_id`` per family, ``label`` and ``votes``."""
    schema = "doc_id bigint, family bigint, label int, votes bigint"
    votes_df = map_slabs(texts, partial(_apply_voters, voters, mined), schema)
    deduplicated = votes_df.groupBy("family", "label", "votes").agg(
        F.min("doc_id").alias("doc_id")
    )
    return store(deduplicated.drop("family"), "votes")


def _mine_lexicons(counts: DataFrame, base_rate: float, max_words: int) -> _Lexicons:
    """Mine toxic words, using leave-one-out counts on labelled texts to avoid label leakage."""

    def vote_mask(num_toxic: Column, num_texts: Column) -> Column:
        evidence = when(
            num_toxic >= _MINED_PRECISION * num_texts,
            _log_likelihood_ratio(num_toxic, num_texts, base_rate),
        )
        grade_bits = (
            when(evidence >= threshold, 4**grade)
            for grade, threshold in enumerate(_GRADES)
        )
        return greatest(*grade_bits, lit(0)) * (1 + pmod("word", lit(2)))

    num_toxic = col("toxic")
    num_texts = col("texts")
    masks = array(
        vote_mask(num_toxic, num_texts - 1),
        vote_mask(num_toxic - 1, num_texts - 1),
        vote_mask(num_toxic, num_texts),
    )
    candidates = counts.withColumn("votes", masks).filter(array_max("votes") > 0)
    top_words = _top_words_by_evidence(candidates, base_rate, max_words)
    votes_by_label = pc.list_flatten(top_words["votes"]).to_numpy().reshape(-1, 3)
    return _Lexicons(top_words["word"].to_numpy(), votes_by_label)


def _select_predictive_words(
    counts: DataFrame, base_rate: float, max_words: int
) -> np.ndarray:
    candidates = counts.filter(
        _log_likelihood_ratio(col("toxic"), col("texts"), base_rate) >= _GRADES[1]
    )
    return _top_words_by_evidence(candidates, base_rate, max_words)["word"].to_numpy()


def _top_words_by_evidence(
    counts: DataFrame, base_rate: float, max_words: int
) -> pa.Table:
    evidence = F.round(_log_likelihood_ratio(col("toxic"), col("texts"), base_rate), 6)
    return (
        counts.orderBy(evidence.desc(), "word")
        .limit(max_words)
        .toArrow()
        .sort_by("word")
    )


def _log_likelihood_ratio(
    num_toxic: Column, num_texts: Column, base_rate: float
) -> Column:
    """Return the log-likelihood ratio of a word's toxic rate, or null unless above ``base_rate``."""

    def term(observed: Column, rate: float) -> Column:
        return when(
            observed > 0, observed * log(try_divide(observed, num_texts * rate))
        ).otherwise(0.0)

    ratio = term(num_toxic, base_rate) + term(num_texts - num_toxic, 1 - base_rate)
    return when(num_toxic > base_rate * num_texts, ratio)


def _sample(df: DataFrame, size: int) -> DataFrame:
    return df.orderBy(xxhash64("doc_id"), "doc_id").limit(size)


def _base_rate(labelled: DataFrame) -> float:
    num_toxic, num_texts = labelled.agg(F.sum("label"), count("*")).first()
    return ((num_toxic or 0) + 0.5) / (num_texts + 1)


def _word_counts(labelled: DataFrame) -> DataFrame:
    """Return the document frequency (``texts``) and label sum (``toxic``) for each ``word``."""

    def count_batch(slab: pa.RecordBatch) -> Columns:
        hashes = _word_hashes(slab["text"])
        encoded = pa.array(hashes.values).dictionary_encode()
        word_indices = _distinct_per_row(
            hashes.owners, encoded.indices.to_numpy(), len(hashes)
        )
        labels = np.repeat(*to_numpy_columns(slab, "label"), word_indices.lengths)
        return {
            "word": encoded.dictionary,
            "texts": np.bincount(word_indices.values),
            "toxic": np.bincount(word_indices.values, labels),
        }

    counts = map_slabs(
        labelled, count_batch, "word bigint, texts bigint, toxic double", _COUNTED_BYTES
    )
    return counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("texts", "toxic"))
    )


def _apply_voters(
    voters: Sequence[Voter], mined: _Lexicons, slab: pa.RecordBatch
) -> Columns:
    hashes, (labels,) = _word_hashes(slab["text"]), to_numpy_columns(slab, "label")
    voter_words = _word_hashes(
        pa.array([voter.words.encode() for voter in voters], pa.binary())
    )
    vocabulary, inverse = np.unique(
        np.append(voter_words.values, mined.words), return_inverse=True
    )
    manual_votes = np.repeat(1 << voter_words.owners[:, None], 3, axis=1)
    votes_by_word = np.zeros((len(vocabulary), 3), np.int64)
    np.bitwise_or.at(
        votes_by_word,
        inverse,
        np.concatenate([manual_votes, mined.votes << len(voters)]),
    )

    word_indices = _hashes_to_word_indices(hashes, vocabulary)
    votes = np.zeros(len(slab), np.int64)
    np.bitwise_or.at(
        votes,
        word_indices.owners,
        votes_by_word[word_indices.values, labels[word_indices.owners]],
    )
    for bit, voter in enumerate(voters):
        if voter.pattern:
            matches = pc.match_substring_regex(slab["text"], voter.pattern)
            votes[matches.to_numpy(zero_copy_only=False)] |= 1 << bit
    return {
        "doc_id": slab["doc_id"],
        "family": _family_keys(hashes),
        "label": labels,
        "votes": votes,
    }


def _family_keys(hashes: RaggedArray) -> np.ndarray:
    words = hashes.values.view(np.uint64)
    non_empty = hashes.lengths > 0
    previous_words = np.roll(words, 1)
    previous_words[hashes.offsets[:-1][non_empty]] = 0
    min_hashes = np.zeros(len(hashes), np.uint64)
    min_hashes[non_empty] = np.minimum.reduceat(
        mix64(mix64(previous_words) + words), hashes.offsets[:-1][non_empty]
    )
    return min_hashes.view(np.int64)


def _soft_labels(teacher: LabelModel, slab: pa.RecordBatch) -> Columns:
    votes, labels = to_numpy_columns(slab, "votes", "label")
    posteriors = teacher.posterior(unpack_votes(votes, len(teacher.parents)))
    return {
        "doc_id": slab["doc_id"],
        "label": np.where(labels == UNKNOWN, posteriors, labels),
    }


def _build_design_matrix(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Collect each example's ``vocabulary`` indices and label to the driver."""

    def extract_features(slab: pa.RecordBatch) -> Columns:
        word_indices = _texts_to_word_indices(slab["text"], vocabulary).to_arrow()
        return {"doc_id": slab["doc_id"], "label": slab["label"], "held": word_indices}

    features_df = map_slabs(
        examples, extract_features, "doc_id bigint, label double, held binary"
    )
    table = features_df.toArrow().sort_by("doc_id")
    return (
        RaggedArray.of(table["held"].combine_chunks(), np.int32),
        table["label"].to_numpy(),
    )


def _word_hashes(texts: pa.Array) -> RaggedArray:
    words = tokenise_words(texts)
    points = words.texts.values
    # Two bytes are enough to distinguish characters within a script, and halve the data to hash.
    hashes = hash_spans(
        points.astype(np.uint16).view(np.uint8), 2 * words.begins, 2 * words.ends
    )
    return RaggedArray(hashes.view(np.int64), words.offsets)


def _texts_to_word_indices(texts: pa.Array, vocabulary: np.ndarray) -> RaggedArray:
    return _hashes_to_word_indices(_word_hashes(texts), vocabulary)


def _hashes_to_word_indices(hashes: RaggedArray, vocabulary: np.ndarray) -> RaggedArray:
    """Return the distinct indices of the ``vocabulary`` words present in each text."""
    indices = pc.index_in(hashes.values, pa.array(vocabulary)).fill_null(-1).to_numpy()
    positions = np.flatnonzero(indices >= 0)
    return _distinct_per_row(
        hashes.owner_of(positions), indices[positions], len(hashes)
    )


def _distinct_per_row(
    row_indices: np.ndarray, values: np.ndarray, row_count: int
) -> RaggedArray:
    pairs = np.sort(row_indices << 32 | values)
    pairs = pairs[changes(pairs)]
    return RaggedArray(
        pairs.astype(np.int32), np.searchsorted(pairs >> 32, np.arange(row_count + 1))
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
