"""Language identification using one Kneser-Ney character model per language.

Text is normalised to lower-case alphabetic words separated by single spaces. The predicted language
is the one whose model has the lowest cross-entropy (bits per character). A text is rejected if even
that cross-entropy is an outlier compared with the held-out calibration texts.
"""

import math
import unicodedata
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, lit, pmod, xxhash64

from healthfeeds.errors import FeedError
from healthfeeds.llm.arrays import RaggedArray, lengths_to_offsets
from healthfeeds.llm.corpus import encode_documents, deduplicate_by_id, text_or_empty
from healthfeeds.llm.kneser_ney import CharacterModel, NgramLevel, build_levels
from healthfeeds.llm.sampling import sample_per_group
from healthfeeds.llm.slabs import Columns, map_slabs
from healthfeeds.llm.storage import store
from healthfeeds.llm.texts import code_points, map_code_points

UNDETERMINED = "und"
ORDER = 5

_SPACE = ord(" ")

# Above this length, cross-entropy varies more with topic than with sampling noise.
_SETTLED_LENGTH = 200

# Minimum rejection threshold in excess bits per character, however uniform the calibration set is.
_MIN_TOLERANCE = 1.0

_PREDICTION_SCHEMA = (
    "doc_id bigint, lang_pred string, score double, cross_entropy double, characters bigint, "
    "rejected boolean"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, their baseline cross-entropies, and the rejection threshold."""

    models: dict[str, CharacterModel]
    usual_bits: dict[str, float]
    tolerance: float = _MIN_TOLERANCE


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Predict the language of each document.

    Returns ``lang_pred``, ``score``, ``cross_entropy``, ``characters`` and ``rejected`` per
    document. ``score`` is the posterior under a uniform prior; ties are broken alphabetically.
    Rejected texts still report their closest language. Texts without letters are `UNDETERMINED`
    with score 0 and are rejected. If there are no models, all other texts are also `UNDETERMINED`
    with score 0, but are accepted.
    """
    return _predict_languages(
        encode_documents(deduplicate_by_id(documents)), identifier
    )


def fit_language_identifier(
    labelled_df: DataFrame,
    sample_size: int = 1000,
    max_ngrams: int = 10_000_000,
    false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Fit a language identifier on the documents with a non-null ``lang``.

    For each language, up to ``sample_size`` full texts are used for training and up to as many
    held-out texts calibrate the rejection threshold. N-grams are not pruned. The models are sent to
    every task, so more than ``max_ngrams`` distinct n-grams raises `FeedError`; reduce
    ``sample_size`` if that happens.
    """
    sample_df = _sample_and_split(
        deduplicate_by_id(labelled_df).where(isnotnull("lang")), sample_size
    )
    models = _fit_character_models(sample_df.where(~col("calibrates")), max_ngrams)
    default_baselines = {
        lang: math.log2(model.alphabet_size) for lang, model in models.items()
    }
    identifier = LanguageIdentifier(models, default_baselines)

    predictions = _predict_languages(sample_df.where("calibrates"), identifier)
    predictions = predictions.where(isnotnull("cross_entropy")).toArrow().to_pandas()
    if predictions.empty:
        return identifier
    baselines = (
        default_baselines
        | predictions.groupby("lang_pred")["cross_entropy"].median().to_dict()
    )
    excess_bits = _normalised_excess_bits(
        predictions["cross_entropy"] - predictions["lang_pred"].map(baselines),
        predictions["characters"],
    )
    tolerance = float(
        np.quantile(excess_bits, 1 - false_rejection_rate, method="higher")
    )
    return replace(
        identifier, usual_bits=baselines, tolerance=max(tolerance, _MIN_TOLERANCE)
    )


def _sample_and_split(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample training and calibration sets for each language.

    About a third of the documents are eligible for calibration, unless holding them out would
    leave a language with no training data.
    """
    is_calibration = pmod(xxhash64("doc_id"), lit(3)) == 0
    ids_df = labelled_df.select("doc_id", "lang", is_calibration.alias("calibrates"))
    has_training_data = bool_or(~col("calibrates")).over(Window.partitionBy("lang"))
    sampled_ids_df = sample_per_group(ids_df, ["lang", "calibrates"], sample_size)
    sampled_ids_df = sampled_ids_df.select(
        "doc_id", (col("calibrates") & has_training_data).alias("calibrates")
    )
    texts_df = labelled_df.select(
        "doc_id",
        col("lang").cast("string"),
        text_or_empty().cast("binary").alias("text"),
    )
    sample_df = texts_df.join(store(sampled_ids_df, "language-sample-ids"), "doc_id")
    return store(
        sample_df.sortWithinPartitions("calibrates", "lang"), "language-sample"
    )


def _fit_character_models(
    train_df: DataFrame, max_ngrams: int
) -> dict[str, CharacterModel]:
    counts = (
        map_slabs(
            encode_documents(train_df, "lang"),
            _count_ngrams,
            "lang string, gram binary, count bigint",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .transform(store, "ngrams")
    )
    if (num_ngrams := counts.count()) > max_ngrams:
        raise FeedError(
            f"the sample has {num_ngrams} n-grams, over {max_ngrams}; lower sample_size"
        )
    counts = counts.toArrow()
    return {
        lang: CharacterModel.estimate(
            RaggedArray.of(rows["gram"].combine_chunks(), (np.uint32, ORDER)).values,
            rows["count"].to_numpy(),
        )
        for lang, rows in _split_by_language(counts).items()
    }


def _count_ngrams(slab: pa.RecordBatch) -> Columns:
    languages, ngrams, counts = [], [], []
    for lang, rows in _split_by_language(pa.table(slab)).items():
        level = NgramLevel.of(_ngrams(rows["text"]).values)
        languages += [lang] * len(level.grams)
        ngrams.append(level.grams)
        counts.append(np.bincount(level.of_longer))
    packed_ngrams = RaggedArray(
        np.concatenate(ngrams), np.arange(len(languages) + 1)
    ).to_arrow()
    return {"lang": languages, "gram": packed_ngrams, "count": np.concatenate(counts)}


def _split_by_language(table: pa.Table) -> dict[str, pa.Table]:
    encoded = table["lang"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    lang_code_pairs = sorted(
        (lang, code) for code, lang in enumerate(encoded.dictionary.to_pylist())
    )
    return {lang: table.filter(codes == code) for lang, code in lang_code_pairs}


def _predict_languages(
    texts_df: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    return map_slabs(
        texts_df, lambda slab: _predict_batch(slab, identifier), _PREDICTION_SCHEMA
    )


def _predict_batch(slab: pa.RecordBatch, identifier: LanguageIdentifier) -> Columns:
    ngrams = _ngrams(slab["text"])
    levels = build_levels(ngrams.values)
    lengths = np.maximum(ngrams.lengths, 1)
    languages = np.array([UNDETERMINED, *identifier.models], object)
    baselines = np.array(
        [np.inf, *(identifier.usual_bits[lang] for lang in identifier.models)]
    )

    # Row 0 is UNDETERMINED. It is selected only if the text has no letters or there are no models.
    bits = np.array(
        [
            np.where(ngrams.lengths > 0, np.finfo(np.float32).max, 0),
            *(
                ngrams.sums(model.surprisal(levels))
                for model in identifier.models.values()
            ),
        ]
    )
    best_idx = bits.argmin(axis=0)
    min_bits = bits.min(axis=0)
    is_outlier = (
        _normalised_excess_bits(min_bits / lengths - baselines[best_idx], lengths)
        > identifier.tolerance
    )
    return {
        "doc_id": slab["doc_id"],
        "lang_pred": languages[best_idx],
        "score": np.where(best_idx > 0, 1 / np.exp2(min_bits - bits).sum(axis=0), 0),
        "cross_entropy": pa.array(min_bits / lengths, mask=best_idx == 0),
        "characters": ngrams.lengths,
        "rejected": is_outlier | (ngrams.lengths == 0),
    }


def _normalised_excess_bits(excess_bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Scale excess bits per character to account for the higher variance of short texts."""
    return excess_bits / np.sqrt(1 + _SETTLED_LENGTH / lengths)


def _ngrams(column: pa.Array) -> RaggedArray:
    """Normalise each text and return the n-gram ending at each character, left-padded by spaces."""
    texts = code_points(column, lambda text: text.lower() + " ")
    categories = map_code_points(
        texts.values, lambda c: ord(unicodedata.category(c)[0]), np.uint8
    )
    is_letter = categories == ord("L")
    is_mark = (categories == ord("M")) & np.repeat(
        texts.sums(is_letter) > 0, texts.lengths
    )
    in_word = is_letter | is_mark
    symbol_indices = np.flatnonzero(in_word | np.roll(in_word, 1))
    symbols = np.where(in_word, texts.values, _SPACE).take(symbol_indices)
    lengths = np.diff(np.searchsorted(symbol_indices, texts.offsets))

    offsets = lengths_to_offsets(lengths)
    padded = np.insert(symbols, np.repeat(offsets, ORDER - 1), _SPACE)
    starts = RaggedArray(padded, lengths_to_offsets(lengths + ORDER - 1)).window_starts(
        ORDER
    )
    return RaggedArray(
        sliding_window_view(padded, ORDER).T.take(starts, axis=1).T, offsets
    )
