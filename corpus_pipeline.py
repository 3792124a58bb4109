"""Pipeline that turns raw documents into a training data mix.

Each stage takes a Spark session, the previous stage's output, and the directory of the corpus
tables, and returns documents with the same columns as its input. Rows with a null ``doc_id`` are
dropped, duplicate ``doc_id`` rows count once, and null text is treated as an empty string. Text is
never truncated before evaluation, and empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from healthfeeds.llm.corpus import in_fold, read_corpus_table, exclude_documents
from healthfeeds.llm.decontamination import find_benchmark_leaks
from healthfeeds.llm.exact_copies import find_exact_duplicates
from healthfeeds.llm.language import fit_language_identifier, identify_languages
from healthfeeds.llm.mixing import apply_mix, plan_mix
from healthfeeds.llm.near_copies import find_near_duplicates
from healthfeeds.llm.queries import LANGUAGE_HOLDOUT, MIX_PARAMS, NEAR_DEDUP_PARAMS
from healthfeeds.llm.storage import store_and_clean_up


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages.

    Documents with a null ``lang`` are excluded from training but are still classified.
    """
    language_model = fit_language_identifier(docs.filter(~in_fold(**LANGUAGE_HOLDOUT)))
    return exclude_documents(
        docs, identify_languages(docs, language_model).filter("rejected")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    return exclude_documents(docs, find_exact_duplicates(docs).filter(~col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the smallest id in each cluster."""
    clusters = find_near_duplicates(docs, **NEAR_DEDUP_PARAMS)
    return exclude_documents(
        docs, clusters.filter(col("doc_id") != col("component_id"))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return exclude_documents(
        docs, find_benchmark_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source supplies its target share of words.

    Documents with a null ``source`` are treated as a single source, which ranks last.
    """
    return apply_mix(docs, plan_mix(docs, **MIX_PARAMS))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``, materializing each stage as Parquet.

    A stage's input and intermediate tables are deleted once it is written, so only the mix remains.
    """
    return _run_stages(STAGES, spark, sf_dir)


def _run_stages(
    stages: Sequence[tuple[str, Callable[..., DataFrame]]],
    spark: SparkSession,
    sf_dir: str,
) -> DataFrame:
    if not stages:
        return read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (name, stage) = stages
    return store_and_clean_up(
        spark,
        lambda: stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir),
        name,
    )
