"""Map a partner's columns to target columns in a single projection, using a mapping sheet."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    isnotnull,
    lit,
    posexplode_outer,
)

from healthfeeds.functions.text import (
    NULL_TOKENS,
    WHITE_SPACE,
    ColumnOrName,
    named,
    null_string,
    switch,
    without_tokens,
)
from healthfeeds.operators.sheets import collect_sheets
from healthfeeds.schemas import LINEAGE_COLUMNS


@dataclass(frozen=True)
class MappingRule:
    """Rule for deriving one target column.

    ``constant`` takes precedence over ``source``. The source ``a+b`` concatenates columns with
    spaces and is null if any value is missing, ``a/b`` coalesces columns, and ``a`` copies one.
    Sources always refer to input columns, never to other targets.
    """

    source: str = ""
    constant: str = ""

    def value(self, source_cols: Collection[str], null_tokens: Sequence[str]) -> Column:
        """Build the rule's column expression. Names not in ``source_cols`` evaluate to null."""
        if self.constant:
            return lit(self.constant)
        is_concat = "+" in self.source
        names = (
            name.strip(WHITE_SPACE)
            for name in self.source.split("+" if is_concat else "/")
        )
        first, *rest = (
            (
                without_tokens(named(name), null_tokens)
                if name in source_cols
                else null_string()
            )
            for name in names
        )
        if is_concat:
            return concat(first, *(concat(lit(" "), col) for col in rest))
        return coalesce(first, *rest)


MappingRules = Mapping[str, MappingRule]


def parse_mapping_rules(sheets: DataFrame) -> dict[str, MappingRules]:
    """Parse the ``<feed>_mapping`` sheets by feed and target. The last rule for a target wins."""
    return {
        feed: {
            row.tgt: MappingRule(row.src or "", row.fixed_values or "")
            for row in rows
            if row.tgt and (row.src or row.fixed_values)
        }
        for feed, rows in collect_sheets(sheets, "_mapping").items()
    }


def get_source_columns(df: DataFrame) -> list[str]:
    """Return the columns from the partner's file, excluding lineage columns."""
    return [name for name in df.columns if name not in LINEAGE_COLUMNS]


def apply_mapping(
    df: DataFrame,
    rules: MappingRules,
    *,
    targets: Iterable[str] | None = None,
    keep: Sequence[ColumnOrName] = ("row_id",),
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Select the ``keep`` columns and one column per target. Targets without a rule are null."""
    source_cols = get_source_columns(df)
    return df.select(
        *keep,
        *(
            rules.get(target, MappingRule())
            .value(source_cols, null_tokens)
            .alias(target)
            for target in (rules if targets is None else targets)
        ),
    )


def map_values_by_feed(
    df: DataFrame, rules_by_feed: Mapping[str, MappingRules]
) -> DataFrame:
    """Apply each feed's rules to its rows and unpivot to ``row_id``, ``target``, ``value``."""
    source_cols = get_source_columns(df)
    exprs_by_feed = {
        feed: {
            target: rule.value(source_cols, NULL_TOKENS)
            for target, rule in rules.items()
        }
        for feed, rules in rules_by_feed.items()
    }
    return unpivot_by_feed(df, exprs_by_feed, ["row_id"], "target")


def unpivot_by_feed(
    df: DataFrame,
    exprs_by_feed: Mapping[str, Mapping[str, Column]],
    keep: Sequence[str],
    name_col: str,
) -> DataFrame:
    """Unpivot each row into one (``name_col``, ``value``) row per expression of its feed."""
    empty_array = array().cast("array<string>")
    names = switch(
        "feed",
        {feed: lit(list(exprs)) for feed, exprs in exprs_by_feed.items()},
        empty_array,
    )
    values = switch(
        "feed",
        {feed: array(*exprs.values()) for feed, exprs in exprs_by_feed.items()},
        empty_array,
    )
    # With a non-outer explode, Spark would evaluate every value again to filter out empty arrays.
    return (
        df.withColumns({"_names": names, "_texts": values})
        .select(*keep, "_names", posexplode_outer("_texts").alias("_at", "value"))
        .filter(isnotnull("_at"))
        .select(*keep, get("_names", "_at").alias(name_col), "value")
    )
