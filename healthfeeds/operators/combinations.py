"""Look up rows by several array columns at once, such as given name, family name and contact."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from math import prod
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    posexplode,
    size,
    struct,
)

from healthfeeds.functions.arrays import length
from healthfeeds.operators.joins import lookup_join
from healthfeeds.scratch import materialize_with_count

# Rows with more combinations than this go into an inverted index of individual values instead.
MAX_COMBINATIONS = 256


def exceeds_max_combinations(keys: Sequence[str]) -> Column:
    """Check whether the Cartesian product of a row's arrays exceeds `MAX_COMBINATIONS`."""
    return prod(length(key).cast("double") for key in keys) > MAX_COMBINATIONS


@dataclass(frozen=True)
class CombinationIndex:
    """Index for finding the records (``holders``) whose ``keys`` arrays each contain a query value.

    Joining on one key and filtering on the rest would pair all records that share a common value,
    so records with short arrays are exploded into all their combinations. Long arrays would yield
    too many rows, so they go into an inverted index, which each query probes by its rarest value.
    Queries only match records in the same ``scope``.
    """

    holders: DataFrame
    keys: Sequence[str]
    scope: Sequence[str]
    has_postings: bool

    @classmethod
    def of(
        cls, records_df: DataFrame, keys: Sequence[str], scope: Sequence[str] = ()
    ) -> Self:
        """Index rows with a unique, sortable ``holder`` ID. Key arrays must have no duplicates."""
        flagged_df = records_df.withColumn("_wide", exceeds_max_combinations(keys))
        materialized_df, wide_count = materialize_with_count(
            flagged_df, "holders", col("_wide")
        )
        return cls(materialized_df, keys, scope, wide_count > 0)

    @cached_property
    def postings(self) -> DataFrame:
        """Inverted index of wide records: one row per ``holder``, ``_key`` and ``_value``."""
        arrays_df = self._with_terms(self.holders.filter("_wide"))
        return arrays_df.select(
            *self.scope, "holder", "_key", explode("_value").alias("_value")
        )

    def look_up(self, queries_df: DataFrame) -> DataFrame:
        """Add ``holder_count`` and ``first_holder``, both null if no record matches the keys."""
        join_keys = [*self.scope, *self.keys]
        combinations_df = self.holders.filter(~col("_wide")).select(
            *join_keys, "holder"
        )
        for key in self.keys:
            combinations_df = combinations_df.withColumn(key, explode_outer(key))
        if self.has_postings:
            combinations_df = combinations_df.unionByName(
                self._verified(self.candidates(queries_df))
            )
        lookup_df = combinations_df.groupBy(*join_keys).agg(
            count("*").alias("holder_count"), F.min("holder").alias("first_holder")
        )
        return lookup_join(queries_df, lookup_df, join_keys)

    def candidates(self, queries_df: DataFrame) -> DataFrame:
        """Pair each distinct query with every ``holder`` in its rarest value's posting list."""
        query_keys = [*self.scope, *self.keys]
        term_keys = [*self.scope, "_key", "_value"]
        terms_df = self._with_terms(queries_df.select(*query_keys).dropna())
        rarest_df = (
            lookup_join(
                terms_df, self.postings.groupBy(*term_keys).count(), term_keys, "inner"
            )
            .groupBy(*query_keys)
            .agg(collect_set(struct("count", "_key", "_value")).alias("_terms"))
            .filter(size("_terms") == len(self.keys))
            .withColumn("_rarest", array_min("_terms"))
            .select(*query_keys, "_rarest._key", "_rarest._value")
        )
        return lookup_join(rarest_df, self.postings, term_keys, "inner").select(
            *query_keys, "holder"
        )

    def _verified(self, candidates_df: DataFrame) -> DataFrame:
        join_keys = self.postings.columns
        matched_df = lookup_join(
            self._with_terms(candidates_df), self.postings, join_keys, "left_semi"
        )
        counts_df = matched_df.groupBy(*candidates_df.columns).count()
        return counts_df.filter(col("count") == len(self.keys)).drop("count")

    def _with_terms(self, rows: DataFrame) -> DataFrame:
        return rows.select("*", posexplode(array(*self.keys)).alias("_key", "_value"))
