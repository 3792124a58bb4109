"""URL filtering with rules and logistic regression, using only built-in DataFrame functions.

The features are hashed character n-grams of the host and path. Classifying a DataFrame is a single
projection, with no shuffle or join.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    explode,
    from_json,
    get,
    greatest,
    isnotnull,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sqrt,
    transform,
    translate,
    when,
    xxhash64,
)

from healthfeeds.llm.quasi_newton import Vector, dot, minimise, add_scaled
from healthfeeds.llm.storage import store

ALLOW, BLOCK = "allow", "block"
GRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

_WEIGHT_DECAY = 1e-5

# The sample and model sizes are bounded, so the task count need not scale with the cluster.
_TASKS_PER_STEP = 8


@dataclass(frozen=True)
class Rule:
    """A verdict for a lower-case host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = col("host")
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & col("path").startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket, plus a bias."""

    weights: Sequence[float]
    bias: float = 0.0

    def block_probability(self) -> Column:
        """Return the block probability, computed from a row's n-gram ``buckets`` column."""
        weights = from_json(lit(json.dumps(list(self.weights))), "array<double>")
        return _sigmoid(_margin(weights, self.bias))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule applies, with ties broken by list order. If no rule matches, the model
    blocks URLs with a probability above 0.5. A ``url`` that is null or has no ``://`` gets an empty
    host and path. Rows are classified independently, so null and duplicate ids are preserved.
    """
    features_df = _with_buckets(
        pages.select("page_id", *_host_and_path()), len(model.weights)
    )
    rule_matches = (
        when(rule.fits(), array(lit(rule.name), lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    scored = features_df.withColumns(
        {
            "ruling": coalesce(*rule_matches, lit(None).cast("array<string>")),
            "block_probability": model.block_probability(),
        }
    )
    model_verdict = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    rule = col("ruling")[0]
    verdict = coalesce(col("ruling")[1], model_verdict)
    return scored.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        verdict.alias("verdict"),
        "block_probability",
    )


def fit_url_model(
    labelled: DataFrame,
    buckets: int = 1 << 15,
    steps: int = 30,
    sample_size: int = 50_000,
) -> UrlModel:
    """Fit a model with L-BFGS on at most ``sample_size`` rows of ``url`` and boolean ``blocked``.

    Each step runs one aggregation that returns at most one row per bucket. Unlabelled rows are
    ignored. If there are no labelled rows, the model allows every URL.
    """
    sample = labelled.select("url", "blocked").filter(isnotnull("blocked"))
    sample = sample.orderBy(xxhash64("url"), "url", "blocked").limit(sample_size)
    examples = sample.repartition(_TASKS_PER_STEP).select("blocked", *_host_and_path())
    examples = store(
        _with_buckets(examples, buckets).select("blocked", "buckets"), "urls"
    )
    if not (num_examples := examples.count()):
        return UrlModel([0.0])

    def objective(weights: Vector) -> tuple[float, Vector]:
        loss, gradient = _log_loss(examples, weights)
        decay = _WEIGHT_DECAY * num_examples
        return loss + decay / 2 * dot(weights, weights), add_scaled(
            gradient, decay, weights
        )

    *weights, bias = minimise(objective, [0.0] * (buckets + 1), steps)
    return UrlModel([round(weight, 6) for weight in weights], bias)


def _log_loss(examples: DataFrame, weights: Vector) -> tuple[float, Vector]:
    """Return the total log loss and its gradient. The last element of ``weights`` is the bias.

    Each margin is computed within its row, so only per-bucket partial sums are shuffled.
    """
    # With one weight per bucket, the weights fit in a single-row scalar subquery. A literal would
    # be printed in full in every query plan description.
    weights_df = examples.sparkSession.sql(
        "VALUES (?) AS model(weights)", [json.dumps(weights)]
    )
    weights_subquery = weights_df.select(from_json("weights", "array<double>")).scalar()
    weights_col = col("weights")
    bias_index = len(weights) - 1
    scored = examples.withColumn("weights", weights_subquery).select(
        "blocked", "buckets", _margin(weights_col, weights[bias_index]).alias("margin")
    )
    margin = col("margin")
    label = col("blocked").cast("double")
    loss = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - label * margin
    scored = scored.withColumns(
        {"loss": loss, "error": _sigmoid(margin) - label, "value": _bucket_value()}
    )
    terms = scored.withColumn("at", explode(array_append("buckets", bias_index)))
    gradient_term = col("error") * when(col("at") == bias_index, 1.0).otherwise(
        col("value")
    )
    totals = terms.groupBy("at").agg(F.sum("loss"), F.sum(gradient_term))

    losses = [0.0] * len(weights)
    gradient = [0.0] * len(weights)
    for index, *sums in totals.coalesce(_TASKS_PER_STEP).collect():
        losses[index], gradient[index] = sums
    return losses[bias_index], gradient


def _margin(weights: Column, bias: float) -> Column:
    total = aggregate(
        "buckets", lit(0.0), lambda acc, bucket: acc + get(weights, bucket)
    )
    return bias + total * _bucket_value()


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _host_and_path() -> tuple[Column, Column]:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    lower_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return lower_host.alias("host"), path.alias("path")


def _with_buckets(df: DataFrame, buckets: int) -> DataFrame:
    def hash_ngrams(column: str, size: int) -> Column:
        padded = concat(lit("."), lower(column), lit("."))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))"), 1)
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(column), ngram), lit(buckets))
        )

    bucket_arrays = (
        hash_ngrams(column, size) for column in ("host", "path") for size in GRAM_SIZES
    )
    return df.withColumn("buckets", array_distinct(concat(*bucket_arrays)))


def _bucket_value() -> Column:
    """Return the per-bucket feature value that gives each row a unit L2 norm."""
    return 1 / sqrt(greatest(F.size("buckets"), lit(1)))
