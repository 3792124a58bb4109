"""Find near-duplicate short texts using MinHash LSH over character trigrams.

Texts are deduplicated before the search. Those that match on all hashes of any band are verified by
exact Jaccard similarity: the false negative rate is at most `MISS_RATE`, with no false positives.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    xxhash64,
)

from healthfeeds.functions.text import ColumnOrName
from healthfeeds.operators.columns import with_computed
from healthfeeds.operators.components import connected_components
from healthfeeds.operators.joins import lookup_join
from healthfeeds.scratch import materialize_with_count, materialize

MISS_RATE = 0.001

# Approximate upper bound on the similarity of unrelated names that share words such as "clinic".
UNRELATED_SIMILARITY = 0.3

# Large buckets are compared in tiles of about this many rows per side.
TILE_ROWS = 512

# Each text expands into dozens of bucket rows, so tasks are sized by row count rather than bytes.
TEXTS_PER_TASK = 5000


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct trigrams (three consecutive code points) in ``text``."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def find_similar_pairs(
    df: DataFrame, scope: Sequence[str], threshold: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Pair rows (``id``, ``text``) in the same scope with trigram similarity >= ``threshold``.

    Returns ``left_id`` < ``right_id``, the scope and the exact ``similarity``. Duplicate texts are
    always paired, so the output is quadratic in their count; `build_similarity_edges` avoids this.
    """
    texts_df, buckets_df = _build_lsh_index(df, scope, threshold)
    singletons_df = buckets_df.withColumn("component", col("text_id"))
    similar_df = _filter_by_similarity(
        _candidates(singletons_df, tile_rows), texts_df, scope, threshold
    )
    tile_count = ceil(col("copies") / tile_rows)
    row_ids_df = lookup_join(df, texts_df, [*scope, "text"], "inner").select(
        "text_id", pmod(xxhash64("id"), tile_count).alias("tile"), "id"
    )
    duplicates_df = texts_df.filter(col("copies") > 1).select(
        *scope, "text_id", "copies", "text_id", "copies", lit(1.0)
    )
    pairs_df = similar_df.union(duplicates_df)
    for side in ("left", "right"):
        tiled_df = pairs_df.withColumn(
            "tile", _explode_tile_indices(ceil(col(f"{side}_copies") / tile_rows))
        )
        pairs_df = _join_tiles(
            tiled_df, row_ids_df.toDF(side, "tile", f"{side}_id"), [side, "tile"]
        )
    is_canonical_pair = (col("left") != col("right")) | (
        col("left_id") < col("right_id")
    )
    return pairs_df.filter(is_canonical_pair).select(
        least("left_id", "right_id").alias("left_id"),
        greatest("left_id", "right_id").alias("right_id"),
        *scope,
        "similarity",
    )


def build_similarity_edges(
    df: DataFrame, scope: Sequence[str], threshold: float
) -> DataFrame:
    """Build edges (``source``, ``target``) with the same connectivity as `find_similar_pairs`.

    Duplicates link only to the first row with the same text. Each text is compared with the first
    text in its bucket, and then only with those it is not yet connected to. A chain of stores with
    numbered names therefore needs only a few comparisons per name.
    """
    texts_df, buckets_df = _build_lsh_index(df, scope, threshold)
    representatives_df = buckets_df.groupBy("bucket").agg(
        F.min("text_id").alias("left")
    )
    initial_pairs_df = lookup_join(
        buckets_df, representatives_df, ["bucket"]
    ).selectExpr("left", "text_id AS right")

    def build_edges(pairs_df: DataFrame) -> DataFrame:
        similar_df = _filter_by_similarity(pairs_df, texts_df, scope, threshold)
        return similar_df.selectExpr("left AS source", "right AS target")

    initial_edges_df = materialize(
        build_edges(initial_pairs_df.filter(col("left") < col("right")).distinct()),
        "links",
    )
    labels_df = connected_components(initial_edges_df).withColumnRenamed(
        "node", "text_id"
    )
    labelled_df = lookup_join(buckets_df, materialize(labels_df, "labels"), ["text_id"])
    labelled_df = labelled_df.withColumn("component", coalesce("component", "text_id"))
    duplicate_edges_df = lookup_join(df, texts_df, [*scope, "text"], "inner").select(
        "id", "text_id"
    )
    return initial_edges_df.union(
        build_edges(_candidates(labelled_df, TILE_ROWS))
    ).union(duplicate_edges_df)


def compute_lsh_params(text_count: int, threshold: float) -> tuple[int, int]:
    """Return the number of bands and the number of hashes per band.

    Band size grows with the text count, so a text collides with about one unrelated text per band
    at any scale. The number of bands is then derived from `MISS_RATE`.
    """
    band_size = math.ceil(math.log(max(text_count, 2), 1 / UNRELATED_SIMILARITY))
    return math.ceil(-math.log(MISS_RATE) / threshold**band_size), band_size


def _build_lsh_index(
    df: DataFrame, scope: Sequence[str], threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts, keyed by their lowest ID, and the buckets with multiple texts."""
    texts_df, text_count = materialize_with_count(
        df.filter(length("text") >= 3)
        .groupBy(*scope, "text")
        .agg(F.min("id").alias("text_id"), count("*").alias("copies"))
        .withColumn("grams", trigrams("text")),
        "texts",
    )
    buckets_df = materialize(
        _assign_buckets(texts_df, scope, text_count, threshold), "buckets"
    )
    collisions_df = buckets_df.groupBy("bucket").count().filter(col("count") > 1)
    return texts_df, materialize(
        lookup_join(buckets_df, collisions_df, ["bucket"], "left_semi"), "buckets"
    )


def _filter_by_similarity(
    pairs_df: DataFrame, texts_df: DataFrame, scope: Sequence[str], threshold: float
) -> DataFrame:
    """Keep the text pairs whose exact Jaccard similarity is at least ``threshold``."""
    for side in ("left", "right"):
        features_df = texts_df.select(*scope, "text_id", "copies", "grams")
        features_df = features_df.toDF(*scope, side, f"{side}_copies", f"{side}_grams")
        pairs_df = lookup_join(pairs_df.drop(*scope), features_df, [side], "inner")
    intersection_size = array_size(array_intersect("left_grams", "right_grams"))
    union_size = (
        array_size("left_grams") + array_size("right_grams") - intersection_size
    )
    scored_df = with_computed(pairs_df, {"similarity": intersection_size / union_size})
    scored_df = scored_df.filter(col("similarity") >= threshold)
    return scored_df.select(
        *scope, "left", "left_copies", "right", "right_copies", "similarity"
    )


def _assign_buckets(
    texts_df: DataFrame, scope: Sequence[str], text_count: int, threshold: float
) -> DataFrame:
    """Assign each ``text_id`` to one LSH ``bucket`` per band."""
    band_count, band_size = compute_lsh_params(text_count, threshold)
    odd_factors = (
        np.random.default_rng(0).integers(
            2**64, size=(band_count, band_size), dtype=np.uint64
        )
        | 1
    )

    def hash_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram_hashes = batch["grams"].values.to_numpy().view(np.uint64)
            starts = batch["grams"].offsets.to_numpy()[:-1]
            for factors in odd_factors:
                bucket = sum(
                    np.minimum.reduceat(gram_hashes * f, starts) * f for f in factors
                )
                yield pa.record_batch(
                    {"text_id": batch["text_id"], "bucket": bucket.view(np.int64)}
                )

    # Include the scope in each trigram hash so that different scopes get separate buckets.
    gram_hashes = transform("grams", lambda gram: xxhash64(*scope, gram))
    return (
        texts_df.repartition(text_count // TEXTS_PER_TASK + 1, "text_id")
        .select("text_id", gram_hashes.alias("grams"))
        .mapInArrow(hash_bands, "text_id bigint, bucket bigint")
    )


def _candidates(buckets_df: DataFrame, tile_rows: int) -> DataFrame:
    """Return distinct pairs (``left`` < ``right``) that share a bucket but not a ``component``.

    Only texts outside a bucket's largest component probe for matches.
    """
    bucket_stats_df = (
        buckets_df.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(struct("count", "component")).alias("largest"),
        )
        .withColumn("seekers", col("size") - col("largest.count"))
        .filter(col("seekers") > 0)
    )
    members_df = lookup_join(buckets_df, bucket_stats_df, ["bucket"], "inner")
    left_tiles, right_tiles = (
        ceil(col(count_col) / tile_rows) for count_col in ("seekers", "size")
    )
    member = struct("text_id", "component")
    id_hash = xxhash64("text_id")
    probe_df = members_df.filter(col("component") != col("largest.component"))
    left_df = probe_df.select(
        "bucket", pmod(id_hash, left_tiles), _explode_tile_indices(right_tiles), member
    )
    right_df = members_df.select(
        "bucket", _explode_tile_indices(left_tiles), pmod(id_hash, right_tiles), member
    )
    join_keys = ["bucket", "left_tile", "right_tile"]
    id_cols = ["a.text_id", "b.text_id"]
    return (
        _join_tiles(
            left_df.toDF(*join_keys, "a"), right_df.toDF(*join_keys, "b"), join_keys
        )
        .filter(col("a.component") != col("b.component"))
        .select(least(*id_cols).alias("left"), greatest(*id_cols).alias("right"))
        .distinct()
    )


def _join_tiles(left_df: DataFrame, right_df: DataFrame, keys: list[str]) -> DataFrame:
    """Join tiles without partition coalescing, since small inputs produce many output pairs."""
    cores = left_df.sparkSession.sparkContext.defaultParallelism
    return left_df.repartition(cores, *keys).join(right_df, keys)


def _explode_tile_indices(tile_count: Column) -> Column:
    return explode(sequence(lit(0), tile_count - 1))
