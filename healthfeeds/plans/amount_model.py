"""Predict the allowed amount of each claim line to help detect anomalous payments.

The log of the allowed-to-billed ratio is modeled as an intercept plus additive effects for the
line's setting, provider and service. Each effect is the mean residual after the preceding
factors, shrunk towards zero for levels with few lines. Training therefore needs only aggregations
and joins, and the model remains a DataFrame regardless of the number of providers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    exp,
    isnotnull,
    lit,
    ln,
    zeroifnull,
)

from healthfeeds.functions.text import as_id
from healthfeeds.operators.joins import lookup_join, union_by_name
from healthfeeds.operators.selection import get_latest_file_name
from healthfeeds.plans.claim_statistics import filter_paid_lines
from healthfeeds.scratch import materialize

# Factors in fitting order. The mean of a level with n lines is scaled by n / (n + prior).
PRIOR_LINES = {"base": 0, "setting": 5, "provider": 1, "service": 10}

SETTING_COLUMNS = (
    "prv_in_network_flag",
    "rev_claim_type_flag",
    "svc_pos_code",
    "svc_modifier_code",
)


def split_train_test(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split claim lines into training and test sets, holding out the latest extract for testing.

    Claims that reappear in the latest extract are excluded from training, since their earlier
    copies would leak the target amounts.
    """
    is_latest = col("file_name") == get_latest_file_name(lines)
    test_lines = lines.filter(is_latest)
    test_claim_ids = test_lines.filter(col("clm_id") != "").select("clm_id").distinct()
    return (
        lookup_join(lines.filter(~is_latest), test_claim_ids, ["clm_id"], "left_anti"),
        test_lines,
    )


def train(lines: DataFrame) -> DataFrame:
    """Fit the model on paid lines and return one ``effect`` per ``factor`` and ``level``."""
    group_stats = (
        filter_paid_lines(lines)
        .withColumns(_factor_levels())
        .groupBy(*PRIOR_LINES)
        .agg(
            count("*").alias("lines"),
            F.sum(ln("allowed_amount") - ln("billed_amount")).alias("log_shares"),
        )
    )
    group_stats = materialize(group_stats, "training").withColumn("explained", lit(0.0))
    residual = col("log_shares") - col("lines") * col("explained")
    fitted_effects = []
    for factor, prior in PRIOR_LINES.items():
        effects = (
            group_stats.filter(isnotnull(factor))
            .groupBy(lit(factor).alias("factor"), col(factor).alias("level"))
            .agg((F.sum(residual) / (F.sum("lines") + prior)).alias("effect"))
        )
        fitted_effects.append(materialize(effects, "effects"))
        group_stats = _add_effect(group_stats, factor, fitted_effects[-1])
    return union_by_name(fitted_effects)


def score(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Return paid lines with their ``predicted_amount``. Unseen levels have zero effect."""
    scored = filter_paid_lines(lines).withColumns(
        _factor_levels() | {"explained": lit(0.0)}
    )
    for factor in PRIOR_LINES:
        scored = _add_effect(scored, factor, model)
    return scored.select(
        "clm_id",
        "clm_line_no",
        "billing_code",
        "billed_amount",
        "allowed_amount",
        (col("billed_amount").cast("double") * exp("explained")).alias(
            "predicted_amount"
        ),
    )


def _factor_levels() -> dict[str, Column]:
    return {
        "base": lit("all"),
        "setting": array_join(array(*SETTING_COLUMNS), "|", null_replacement=""),
        "provider": as_id("prv_npi"),
        "service": col("billing_code"),
    }


def _add_effect(df: DataFrame, factor: str, model: DataFrame) -> DataFrame:
    effects = model.filter(col("factor") == factor).select(
        col("level").alias(factor), "effect"
    )
    explained = col("explained") + zeroifnull("effect")
    return (
        lookup_join(df, effects, [factor])
        .withColumn("explained", explained)
        .drop("effect")
    )
