"""Running aggregates, row numbers and pagination without a single-partition sort."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    zeroifnull,
)

from healthfeeds.functions.text import ColumnOrName
from healthfeeds.operators.joins import lookup_join
from healthfeeds.scratch import local_table, materialize

# Rows are grouped into blocks of 2**13 sort key values, and those into parent blocks of 2**20.
BLOCK_BITS = (13, 20)

# `monotonically_increasing_id` puts the row index in the low bits and the partition ID above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly preceding or strictly following the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over preceding rows; 0 if there are none."""
    return RunningAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over preceding rows; null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Define a running minimum over following rows; null if there are none."""
    return RunningAggregate(value, F.min, least, backwards=True)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    aggregates: Mapping[str, RunningAggregate],
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Add running aggregates ordered by ``order_col``, an integer that is unique within a group.

    A window over the group would put a whole file in one task. Instead, each window covers one
    block of consecutive values, whose size is bounded because the values are unique. The carry-over
    from other blocks is computed recursively from one row of totals per block.
    """
    if not block_bits:
        return df.withColumns(
            {
                name: agg.combine(lit(None), _apply_window(agg, group_cols, order_col))
                for name, agg in aggregates.items()
            }
        )

    level = len(block_bits)
    block_col = f"_block{level}"
    carry_cols = {name: f"_{name}{level}" for name in aggregates}
    blocked_df = df.withColumn(block_col, shiftright(order_col, block_bits[0]))
    totals_df = blocked_df.groupBy(*group_cols, block_col).agg(
        *(
            agg.aggregate(agg.value).alias(carry_cols[name])
            for name, agg in aggregates.items()
        )
    )
    block_aggregates = {
        carry_cols[name]: replace(agg, value=col(carry_cols[name]))
        for name, agg in aggregates.items()
    }
    carry_df = with_running_aggregates(
        totals_df, group_cols, block_col, block_aggregates, block_bits[1:]
    )
    result_cols = {
        name: agg.combine(
            col(carry_cols[name]),
            _apply_window(agg, [*group_cols, block_col], order_col),
        )
        for name, agg in aggregates.items()
    }
    return (
        blocked_df.join(carry_df, [*group_cols, block_col], "left")
        .withColumns(result_cols)
        .drop(block_col, *carry_cols.values())
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers. ``order_by`` must define a total order.

    Rows are range-partitioned, sorted and materialized, so their numbers are stable across task
    retries. Only one count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id()), "numbered"
    )
    materialized_df = materialized_df.withColumn(
        "_range", shiftright(output_col, _ROW_BITS)
    )
    partition_sizes = sorted(materialized_df.groupBy("_range").count().collect())
    starts = accumulate((size for _, size in partition_sizes), initial=0)
    offset_rows = (
        {"_range": partition_id, "_shift": start - (partition_id << _ROW_BITS)}
        for (partition_id, _), start in zip(partition_sizes, starts, strict=False)
    )
    offsets_df = local_table(
        df.sparkSession, offset_rows, "_range bigint, _shift bigint"
    )
    joined_df = lookup_join(materialized_df, offsets_df, ["_range"], "inner")
    return joined_df.select(
        *df.columns, (col(output_col) + col("_shift")).alias(output_col)
    )


def with_pagination(
    df: DataFrame, order_by: Sequence[ColumnOrName], page_size: int
) -> DataFrame:
    """Add zero-based ``page`` and ``page_position`` columns."""
    rank = col("_rank")
    page_cols = {
        "page": call_function("div", rank, lit(page_size)),
        "page_position": pmod(rank, lit(page_size)).cast("int"),
    }
    return with_row_numbers(df, order_by, "_rank").withColumns(page_cols).drop("_rank")


def get_page(
    df: DataFrame, order_by: Sequence[ColumnOrName], offset: int, limit: int
) -> DataFrame:
    """Return up to ``limit`` sorted rows starting at ``offset``; empty if that is past the end.

    Unlike ``offset().limit()``, a large offset does not pull all preceding rows into one task.
    """
    on_page = col("_rank").between(offset, offset + limit - 1)
    return (
        with_row_numbers(df, order_by, "_rank")
        .filter(on_page)
        .orderBy("_rank")
        .drop("_rank")
    )


def _apply_window(
    agg: RunningAggregate, group_cols: Sequence[str], order_col: str
) -> Column:
    window = Window.partitionBy(*group_cols).orderBy(
        desc(order_col) if agg.backwards else order_col
    )
    return agg.aggregate(agg.value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
