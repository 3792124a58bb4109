"""Collocations: phrases whose parts rarely occur without each other."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from healthfeeds.llm.phrase_counts import TaskBudget, count_phrases
from healthfeeds.operators.joins import lookup_join

# A score is a share, in millionths.
SCORE_UNIT = 1_000_000

# A language's candidates are first ranked in this many parts, and only their winners together.
_HEATS = 256


def mine_collocations(
    documents: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    absorbed_percent: int = 50,
    budget: TaskBudget = TaskBudget(),
) -> DataFrame:
    """Each language's phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    Phrases are read as in `count_phrases`. A phrase is cut in two where it holds together least:
    ``score`` is the lowest ``count`` squared over ``left_count`` times ``right_count``, in whole
    millionths, and the earliest cut wins a tie. ``total_words`` counts the whole language.

    A phrase is left out if one longer frequent phrase accounts for at least ``absorbed_percent``
    of its occurrences. Null and empty texts add nothing, and copies of a text all count.
    """
    counts = count_phrases(documents, max_words, min_count, budget)
    phrases = counts.filter(col("words") >= 2)

    # Counts only fall as a phrase grows, so the longer phrase that matters has just one more word.
    inner = explode(array(_phrase_prefix(col("words") - 1), _phrase_suffix(lit(1))))
    longer = phrases.filter(col("words") > 2).select(
        "lang", inner.alias("phrase"), "count"
    )
    longer = longer.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    stands_alone = isnull("longer") | (
        100 * _wide("longer") < absorbed_percent * _wide("count")
    )
    kept = _join_counts(phrases, longer, "phrase", "left").filter(stands_alone)

    cut = col("cut")
    cuts = kept.withColumn("cut", explode(sequence(lit(1), col("words") - 1)))
    for side, part in {
        "left_count": _phrase_prefix(cut),
        "right_count": _phrase_suffix(cut),
    }.items():
        of_parts = counts.filter(col("words").between(1, max_words - 1))
        of_parts = of_parts.selectExpr("lang", "phrase AS part", f"count AS {side}")
        cuts = _join_counts(cuts.withColumn("part", part), of_parts, "part", "inner")
    score = call_function(
        "div",
        _wide("count") * _wide("count") * SCORE_UNIT,
        _wide("left_count") * _wide("right_count"),
    )
    weakest = F.min(struct(score.alias("score"), "cut", "left_count", "right_count"))
    scored = cuts.groupBy("lang", "phrase", "count").agg(weakest.alias("weakest"))
    totals = counts.filter(col("words") == 0).selectExpr("lang", "count AS total_words")
    return lookup_join(scored, totals, ["lang"]).select(
        "lang", "phrase", "count", "weakest.*", "total_words"
    )


def top_per_language(collocations: DataFrame, size: int) -> DataFrame:
    """Each language's first ``size`` rows, with ``rank`` from 1: by score, count and then bytes."""

    def leaders(rows: DataFrame, *among: Column | str) -> DataFrame:
        order = Window.partitionBy(*among).orderBy(
            desc("score"), desc("count"), "phrase"
        )
        rank = row_number().over(order).cast("bigint")
        return rows.withColumn("rank", rank).filter(col("rank") <= size)

    heat = pmod(xxhash64("phrase"), lit(_HEATS))
    return leaders(leaders(collocations, "lang", heat), "lang")


def _phrase_prefix(words: Column) -> Column:
    return call_function("substring_index", col("phrase"), lit(" "), words)


def _phrase_suffix(skipped: Column) -> Column:
    return _phrase_prefix(skipped - col("words"))


def _wide(count: str) -> Column:
    return col(count).cast("decimal(19,0)")


def _join_counts(
    rows: DataFrame, counts: DataFrame, phrase: str, how: str
) -> DataFrame:
    """The counts grow with the corpus, so they are never broadcast."""
    return lookup_join(rows, counts.hint("merge"), ["lang", phrase], how)
