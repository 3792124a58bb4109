"""Helpers shared by all operators for reading corpus tables and normalizing documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    max_by,
    struct,
    to_json,
)

from healthfeeds import filesystem
from healthfeeds.llm.storage import store
from healthfeeds.sources.tables import ensure_parallelism


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(
        filesystem.escape_glob(filesystem.join(data_dir, f"{name}.parquet"))
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last and dropping null ids.

    The ids are checked first to avoid shuffling the text when there are no duplicates.
    """
    valid_docs = documents.filter(isnotnull("doc_id"))
    if valid_docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return valid_docs
    rows = valid_docs.select(
        "doc_id", text_or_empty().alias("text"), struct("*").alias("row")
    )
    max_row = max_by("row", struct("text", to_json("row")))
    return rows.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def encode_documents(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes and ``extra_cols``, partitioned for all cores."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return ensure_parallelism(
        documents.select(
            doc_id, text_or_empty().cast("binary").alias("text"), *extra_cols
        )
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return all columns of the deduplicated documents whose ``doc_id`` is not in ``excluded``.

    The ids are materialized first so that Spark knows their size and can broadcast a small set.
    """
    deduped = deduplicate_by_id(documents)
    excluded_ids = store(excluded.select("doc_id"), "dropped")
    return deduped.join(
        excluded_ids, deduped["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def in_fold(fold: int, folds: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of its id modulo ``folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % folds == fold
