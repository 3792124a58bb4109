"""Test that large loads are partitioned into tasks of bounded size. All data is synthetic."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from healthfeeds.operators import dealing
from tests.stores import commit, to
from tests.support import assert_same_rows, plan_text, values

ROWS_PER_TASK = 50


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(dealing, "TASK_SIZE", ROWS_PER_TASK)


def get_max_rows_per_task(output_dir: str) -> int:
    """Return the maximum number of rows written by a single task under a directory.

    Files from the same task share a name up to the first dot.
    """
    rows_by_task = Counter()
    for path in Path(output_dir).rglob("part-*.parquet"):
        rows_by_task[path.name.partition(".")[0]] += pq.read_metadata(path).num_rows
    return max(rows_by_task.values())


def test_partitioned_lookup_uses_hash_join_and_balances_skewed_and_null_keys(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    input_df = spark.range(600).selectExpr(
        "nullif(id div 4, 5) AS row_id", key_expr, "id AS cell"
    )
    lookup_df = spark.range(300).selectExpr("nullif(id, 1) AS key", "-id AS found")
    joined_df = dealing.partitioned_lookup(input_df, 600, lookup_df, ["key"], "row_id")
    assert "ShuffledHashJoin" in plan_text(joined_df)
    assert_same_rows(joined_df, input_df.join(lookup_df, "key", "left"))
    assert (
        max(Counter(values(joined_df.select(spark_partition_id()))).values())
        < 2 * ROWS_PER_TASK
    )
