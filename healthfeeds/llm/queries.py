"""Queries that run the corpus operators with production settings on a data directory.

The input tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels``
(``doc_id``, ``quality``, ``toxic``) and ``benchmark`` (``item_id``, ``text``). Reports contain
digests instead of full texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, lower, lpad, sha2, size

from healthfeeds.llm import filter_audit
from healthfeeds.llm.collocations import top_per_language, mine_collocations
from healthfeeds.llm.corpus import in_fold, read_corpus_table
from healthfeeds.llm.cross_entropy import score_cross_entropy_difference
from healthfeeds.llm.decontamination import find_benchmark_leaks
from healthfeeds.llm.exact_copies import find_exact_duplicates, without_whitespace
from healthfeeds.llm.language import fit_language_identifier, identify_languages
from healthfeeds.llm.mixing import plan_mix
from healthfeeds.llm.near_copies import find_near_duplicates
from healthfeeds.llm.quality import score_quality
from healthfeeds.llm.repeated_bytes import remove_repeated_bytes
from healthfeeds.llm.repeated_words import remove_repeated_words
from healthfeeds.llm.toxicity import fit_toxicity_model, score_toxicity
from healthfeeds.llm.urls import ALLOW, BLOCK, Rule, fit_url_model, classify_urls

# The fold held out of each model's training labels for evaluation.
QUALITY_HOLDOUT = {"fold": 1, "folds": 3}
LANGUAGE_HOLDOUT = {"fold": 2, "folds": 4}
TOXICITY_HOLDOUT = {"fold": 0, "folds": 5}

NEAR_DEDUP_PARAMS = {"shingle_words": 4, "radius": 4}
MIX_PARAMS = {"weights": (3, 1, 2), "budget": 1.5, "max_copies": 2}

# Fifty words at five bytes each, including the space. Shorter passages repeat too often by chance.
PASSAGE_BYTES = 250

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
AUDITED_FILTERS = (
    filter_audit.too_short("A", min_words=200),
    filter_audit.too_repetitive("B", min_distinct_percent=50),
    filter_audit.too_many_capitals("C", max_percent=2),
    filter_audit.matches("D", "[#$%&*|]"),
    filter_audit.Filter("E"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training only on positive labels outside the holdout fold."""
    held_out = in_fold(**QUALITY_HOLDOUT)
    trusted = _read_good_quality_labels(spark, data_dir).filter(~held_out)
    scores = score_quality(_read_documents(spark, data_dir), trusted)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag unknown ones, training outside the holdout fold."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(**LANGUAGE_HOLDOUT)
    predictions = identify_languages(
        documents, fit_language_identifier(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cross-entropy difference against the corpus; lower is closer to those labelled good."""
    target = _read_good_quality_labels(spark, data_dir)
    return score_cross_entropy_difference(_read_documents(spark, data_dir), target)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    digest = sha2(without_whitespace(), 256)
    return find_exact_duplicates(
        _read_documents(spark, data_dir), also={"text_sha256": digest}
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing every occurrence of repeated 400-byte substrings.

    ``n_removed_later`` counts the bytes that would be removed if first occurrences were kept. A
    50-word passage may be under 400 bytes, so ``n_repeated`` counts the bytes in later occurrences
    of at least `PASSAGE_BYTES` bytes.
    """
    documents = _read_documents(spark, data_dir)
    cleaned = remove_repeated_bytes(
        documents, 400, keep_first=False, flag_length=PASSAGE_BYTES
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        _kept_digest(),
        _total_span_length("later").alias("n_removed_later"),
        _total_span_length("flagged").alias("n_repeated"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contaminated documents, returning one row per document and matched benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_leaks(_read_documents(spark, data_dir), benchmark)


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(_read_documents(spark, data_dir), **NEAR_DEDUP_PARAMS)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Classify each ``url`` in ``pages`` by the longest matching rule, falling back to the model.

    The model trains on rows of ``url`` and ``blocked``, by default the ``url_labels`` table.
    """
    labelled = (
        read_corpus_table(spark, data_dir, "url_labels")
        if labelled is None
        else labelled
    )
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, fit_url_model(labelled), URL_RULES)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after deduplicating 20-word sequences, keeping first occurrences."""
    cleaned = remove_repeated_words(_read_documents(spark, data_dir), length=20)
    n_removed = _total_span_length("removed").alias("n_removed")
    return cleaned.select("doc_id", "n_words", n_removed, _kept_digest())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many times to sample each document for a mix 1.5 times the corpus size."""
    return plan_mix(_read_documents(spark, data_dir), **MIX_PARAMS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity, training on weak supervision votes and labels outside the holdout fold."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(**TOXICITY_HOLDOUT)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scores = score_toxicity(documents, fit_toxicity_model(documents, labels))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the two sides of its lowest-scoring
    split, and ``n`` is the total word count.
    """
    top_phrases = top_per_language(
        mine_collocations(_read_documents(spark, data_dir)), 2000
    )
    counts = ["count AS a", "left_count AS l", "right_count AS r", "total_words AS n"]
    return top_phrases.selectExpr("lang", "rank", "phrase", *counts, "score")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the `AUDITED_FILTERS` removes per source, for all 120 orderings."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return filter_audit.audit_filters(
        _read_documents(spark, data_dir), labels, AUDITED_FILTERS
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_good_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(col("quality") == 1)


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _kept_digest() -> Column:
    return sha2("kept", 256).alias("kept_sha256")
