"""Score documents by how much better a target model predicts them than a background model.

This is cross-entropy difference (Moore and Lewis, "Intelligent selection of language model
training data", 2010). Both n-gram models have the same vocabulary, order and Dirichlet smoothing,
and the background counts are scaled to the size of the target, so both are smoothed equally.
Every n-gram in the corpus is counted, and the counts stay distributed across the cluster.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnotnull, isnull, lit, when

from healthfeeds.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    changes,
    dense_ranks,
    mix64,
    lengths_to_offsets,
    argsort_uniform,
)
from healthfeeds.llm.census import BLOCK_BYTES, CountAggregation, Lookup, take_census
from healthfeeds.llm.corpus import encode_documents, deduplicate_by_id
from healthfeeds.llm.slabs import Columns, map_slabs, to_numpy_columns
from healthfeeds.llm.storage import store
from healthfeeds.llm.texts import WordSpans

# A word's token is its 64-bit hash. A word that occurs only once would have a zero count under
# leave-one-out scoring, so it is bucketed by its last byte into one of 256 rare-word tokens.
BOUNDARY, FIRST_RARE, RARE_TOKENS = 1, 2, 256

# The n-gram keys take more space than the text, so only half of them are shuffled per pass.
_AGGREGATION_PASSES = 2


def score_cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    order: int = 2,
    smoothing: float = 500.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` for each document.

    The target model is trained on the documents whose ``doc_id`` is in ``target``, and the
    background model on all documents. Losses are in bits per token. ``score`` is the target loss
    minus the background loss, so lower means more like the target. A document's own n-grams are
    subtracted from both models before it is scored. The end of a text counts as a token, so empty
    texts are scored too. If the target is empty, all scores are 0.

    The vocabulary is every word that occurs more than once in the corpus, with no size limit.
    ``smoothing`` is the pseudo-count given to the next lower-order model.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    texts = encode_documents(deduplicate_by_id(documents))
    words = _distinct_words(texts)
    encoder = _NgramEncoder(
        order, 1 + RARE_TOKENS + words.filter(isnull("doc_id")).count()
    )
    singletons = words.filter(isnotnull("doc_id"))
    rare_words = singletons.groupBy("doc_id").agg(collect_list("at").alias("rare"))

    # The target and the rare words grow with the corpus, so they are never broadcast.
    target_ids = (
        target.select("doc_id", lit(True).alias("in_target")).distinct().hint("merge")
    )
    lengths = map_slabs(texts, encoder.measure, "doc_id bigint, size bigint")
    lengths = lengths.join(target_ids, "doc_id", "left")
    sizes = lengths.agg(
        F.sum(when(col("in_target"), col("size"))), F.sum("size")
    ).first()
    models = _NgramModels(encoder, np.array([size or 0 for size in sizes]), smoothing)
    annotated = texts.join(rare_words.hint("merge"), "doc_id", "left").join(
        target_ids, "doc_id", "left"
    )
    annotated = annotated.fillna({"in_target": False})

    aggregation = CountAggregation(
        models.tally, np.add.reduceat, np.dtype(np.uint64), np.dtype((np.int64, 2))
    )
    schema = (
        "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
    )
    losses = take_census(
        aggregation, annotated, models.losses, schema, block_bytes, _AGGREGATION_PASSES
    )
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


def _distinct_words(texts: DataFrame) -> DataFrame:
    """Return one row per word: its ``doc_id`` and position ``at`` if it occurs once, else nulls."""

    def count_words(batch: pa.RecordBatch) -> Columns:
        hashes = WordSpans.of(batch["text"]).hashes()
        order = argsort_uniform(hashes.values)
        starts = np.flatnonzero(changes(hashes.values[order]))
        first_indices = order[starts]
        rows = hashes.owners[first_indices]
        return {
            "word": hashes.values[first_indices].view(np.int64),
            "count": np.diff(starts, append=len(order)),
            "doc_id": batch["doc_id"].take(rows),
            "at": first_indices - hashes.offsets[rows],
        }

    schema = "word bigint, count bigint, doc_id bigint, at bigint"
    counts = map_slabs(texts, count_words, schema, slab_bytes=4 << 20)
    location = (
        when(F.sum("count") == 1, F.min(name)).alias(name) for name in ("doc_id", "at")
    )
    return store(counts.groupBy("word").agg(*location).drop("word"), "words")


@dataclass(frozen=True)
class _NgramEncoder:
    """Encodes texts as tokens and n-grams as 64-bit keys. ``tokens`` is the vocabulary size."""

    order: int
    tokens: int

    def measure(self, batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "size": WordSpans.of(batch["text"]).counts + self.order - 1,
        }

    def encode(self, batch: pa.RecordBatch) -> RaggedArray:
        """Tokenise each ``text``, using rare-word tokens at the positions listed in ``rare``."""
        words = WordSpans.of(batch["text"])
        rare_positions = batch["rare"]
        rare_indices = np.repeat(
            words.offsets[:-1], rare_positions.value_lengths().fill_null(0).to_numpy()
        )
        rare_indices += rare_positions.flatten().to_numpy()
        tokens = words.hashes().values
        tokens[rare_indices] = FIRST_RARE + words.texts.values[
            words.ends[rare_indices] - 1
        ].astype(np.uint64)
        padded = np.insert(
            tokens, np.repeat(words.offsets[1:], self.order - 1), BOUNDARY
        )
        return RaggedArray(padded, lengths_to_offsets(words.counts + self.order - 1))

    def ngrams(self, tokens: RaggedArray) -> np.ndarray:
        """Return the key of the n-gram ending at each token, for each n from 1 to ``order``."""
        previous = _previous_positions(tokens)
        keys = [mix64(tokens.values)]
        while len(keys) < self.order:
            keys.append(mix64(keys[-1][previous] * GOLDEN_RATIO_64 + tokens.values))
        return np.array(keys)


@dataclass(frozen=True)
class _NgramModels:
    """The target and background n-gram models. Every count is a (target, background) pair."""

    coding: _NgramEncoder
    sizes: np.ndarray
    smoothing: float

    def tally(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        tokens, membership = self._read(batch)
        return self.coding.ngrams(tokens).ravel(), np.tile(
            membership, (self.coding.order, 1)
        )

    def losses(self, batch: pa.RecordBatch, lookup: Lookup) -> Columns:
        tokens, membership = self._read(batch)
        keys = self.coding.ngrams(tokens)
        previous = _previous_positions(tokens)
        totals = lookup(keys.ravel()).reshape(*keys.shape, 2)
        doc_salts = np.repeat(
            mix64(np.arange(len(tokens), dtype=np.uint64)), tokens.lengths
        )
        ranks = [dense_ranks(ngrams * GOLDEN_RATIO_64 + doc_salts) for ngrams in keys]
        doc_counts_by_order = [np.bincount(rank)[rank] for rank in ranks]

        def compute_loss(model: int) -> np.ndarray:
            scale = self.sizes[0] / max(self.sizes[model], 1)
            in_model = membership[:, model]
            context_counts = (
                self.sizes[model] - np.repeat(tokens.lengths, tokens.lengths) * in_model
            )
            # Unigrams use add-one (Laplace) smoothing.
            prior = self.coding.tokens
            probability = 1 / prior
            for doc_counts, corpus_counts in zip(
                doc_counts_by_order, totals[:, :, model], strict=True
            ):
                counts = corpus_counts - doc_counts * in_model
                probability = (counts * scale + prior * probability) / (
                    context_counts * scale + prior
                )
                context_counts = counts[previous]
                prior = self.smoothing
            return tokens.sums(-np.log2(probability)) / tokens.lengths

        return {
            "doc_id": batch["doc_id"],
            "n_tokens": tokens.lengths,
            "target_loss": compute_loss(0),
            "background_loss": compute_loss(1),
        }

    def _read(self, batch: pa.RecordBatch) -> tuple[RaggedArray, np.ndarray]:
        """Return the tokens and each token's (target, background) membership flags."""
        tokens = self.coding.encode(batch)
        membership = np.column_stack(
            [*to_numpy_columns(batch, "in_target"), np.ones(len(batch), np.int8)]
        )
        return tokens, np.repeat(membership, tokens.lengths, axis=0)


def _previous_positions(tokens: RaggedArray) -> np.ndarray:
    """Return the position before each token, wrapping around to the text's trailing boundaries."""
    previous = np.arange(len(tokens.values)) - 1
    previous[tokens.offsets[:-1]] = tokens.offsets[1:] - 1
    return previous
