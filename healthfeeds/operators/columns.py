"""Optimizer barriers that keep expensive columns from being evaluated more than once per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, struct


def pinned(rows: DataFrame, *names: str) -> DataFrame:
    """Evaluate the named columns once at this point in the plan and move them to the end.

    Spark inlines a projected expression into every filter and join condition that uses it, so a
    date would be reparsed for each comparison. Generator output (here a single-element explode)
    is never inlined. Filters on the other columns are still pushed down to the scan.
    """
    exploded_df = rows.select("*", explode(array(struct(*names))).alias("_pinned"))
    return exploded_df.selectExpr(
        f"* EXCEPT ({', '.join(names)}, _pinned)", "_pinned.*"
    )


def with_computed(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each only once; see `pinned`."""
    return pinned(rows.withColumns(dict(columns)), *columns)
