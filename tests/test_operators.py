"""Tests for the generic operators against plain Python on small data with skewed and null keys."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from healthfeeds.errors import ControlSheetError
from healthfeeds.functions.dates import as_us_date
from healthfeeds.operators import combinations, ordering, selection, sheets
from healthfeeds.operators.columns import with_computed
from healthfeeds.operators.joins import lookup_join, update_from
from healthfeeds.operators.mapping import apply_mapping, parse_mapping_rules
from healthfeeds.operators.medians import compute_lower_medians
from healthfeeds.schemas import CONTROL_SHEETS
from healthfeeds.scratch import local_table, materialize_summary
from healthfeeds.sources.tables import read_table
from tests.support import assert_same_rows, plan_text, collect_records, settings, values


def sheet(spark, name, *rows, schema=CONTROL_SHEETS):
    numbered_rows = ({"row_id": i, "sheet": name} | row for i, row in enumerate(rows))
    return local_table(spark, numbered_rows, schema)


def test_mapping_rules(spark):
    rules_df = sheet(
        spark,
        "plan_mapping",
        {"src": "last", "tgt": "first"},
        {"src": " first + last ", "tgt": "joined"},
        {"src": "first+mobile", "tgt": "incomplete"},
        {"src": "mobile / nowhere / Org. Name", "tgt": "chosen"},
        {"src": "first+mobile/last", "tgt": "plus_outranks_slash"},
        {"src": "first", "tgt": "fixed", "fixed_values": "NA"},
        {"src": "first", "tgt": "repeated"},
        {"src": "last", "tgt": "repeated"},
        {"src": "", "tgt": "repeated"},
        {"src": "row_id", "tgt": "not_a_cell"},
        {"tgt": "unused"},
    )
    row = {
        "row_id": 1,
        "first": "Ann",
        "last": " Lee",
        "mobile": "N/A",
        "Org. Name": "Clinic",
    }
    schema = (
        "row_id bigint, first string, last string, mobile string, `Org. Name` string"
    )
    mapped_df = apply_mapping(
        local_table(spark, [row], schema), parse_mapping_rules(rules_df)["plan"]
    )
    assert collect_records(mapped_df) == [
        {
            "row_id": 1,
            "first": " Lee",
            "joined": "Ann  Lee",
            "incomplete": None,
            "chosen": "Clinic",
            "plus_outranks_slash": None,
            "fixed": "NA",
            "repeated": " Lee",
            "not_a_cell": None,
        }
    ]


def test_layout_rejects_duplicate_columns(spark):
    layout_df = sheet(
        spark, "claims_layout", {"column_name": "a"}, {"column_name": " a"}
    )
    with pytest.raises(ControlSheetError):
        sheets.get_layout_columns(layout_df, "claims")


def test_oversized_sheet_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(sheets, "MAX_SHEET_ROWS", 1)
    with pytest.raises(ControlSheetError):
        parse_mapping_rules(sheet(spark, "plan_mapping", {}, {}))


def test_first_and_last_row_per_key(spark):
    rows = [
        ("a", None, 1),
        ("a", "y", 2),
        ("a", "y", 3),
        (None, "z", 4),
        (None, "x", 5),
    ]
    rows = spark.createDataFrame(rows, "key string, rank string, id int")
    order_by = [*selection.nulls_last("rank"), "id"]
    assert values(selection.keep_first(rows, ["key"], order_by), "id") == [2, 5]
    assert values(selection.keep_last(rows, ["key"], order_by), "id") == [1, 4]


def test_update_from_sets_nulls_and_does_not_insert(spark):
    schema = "key int, value string"
    target_df = spark.createDataFrame(
        [(1, "open"), (2, "shut"), (3, "open"), (None, "open")], schema
    )
    updates_df = spark.createDataFrame(
        [(1, None), (2, "new"), (4, "new"), (None, "new")], schema
    )
    updated_df = update_from(
        target_df, updates_df, ["key"], where=col("value") == "open"
    )
    expected = [
        (1, None, True),
        (2, "shut", False),
        (3, "open", False),
        (None, "open", False),
    ]
    assert values(updated_df) == expected


def test_lookup_join_splits_skewed_key_across_tasks(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        max_df = joined_df.groupBy("key").agg(
            F.max(col("count") + col("id")).alias("top")
        )
        assert max(row.top for row in max_df.collect()) == 15_000 + 29_998
        assert "skew=true" in plan_text(max_df)


@pytest.mark.parametrize("limit", [0, 4, 100])
def test_combination_lookup_is_independent_of_max_combinations(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(combinations, "MAX_COMBINATIONS", limit)
    rows = [(1, [1, 2], [1]), (2, [1, 2, 3], [1, 2, 3]), (3, [1], []), (4, None, [1])]
    arrays_df = spark.createDataFrame(rows, "holder int, a array<int>, b array<int>")
    keys_df = spark.createDataFrame(
        [(1, 1), (1, 1), (3, 2), (1, 4), (1, None)], "a int, b int"
    )
    index = combinations.CombinationIndex.of(arrays_df, ["a", "b"])
    expected = [
        (1, 1, 2, 1),
        (1, 1, 2, 1),
        (1, 4, None, None),
        (1, None, None, None),
        (3, 2, 1, 2),
    ]
    assert values(index.look_up(keys_df)) == expected


def test_hot_value_in_large_arrays_does_not_cause_join_explosion(spark):
    array_expr = "array_append(sequence(id * 100 + 1, id * 100 + 20), 0L)"
    arrays_df = spark.range(300).selectExpr(
        "id holder", "id % 2 tenant", f"{array_expr} a", f"{array_expr} b"
    )
    keys_df = spark.range(1, 3001).selectExpr("0L AS tenant", "0L AS a", "id AS b")
    index = combinations.CombinationIndex.of(arrays_df, ["a", "b"], ["tenant"])
    assert (
        index.candidates(keys_df).count()
        == index.look_up(keys_df).dropna().count()
        == 15 * 20
    )


def test_computed_column_is_not_inlined_into_filters(spark, small_dir):
    lines_df = read_table(spark, small_dir, "claim_lines")
    dated_df = with_computed(lines_df, {"day": as_us_date("svc_service_frm_date")})
    filtered_df = dated_df.filter(
        "day > '2024-01-01' AND day < '2024-03-01' AND prv_tin = '1'"
    )
    plan = plan_text(filtered_df.select("day"))
    assert plan.count("RLIKE") == 1
    assert "EqualTo(prv_tin,1)" in plan
    assert "ReadSchema: struct<prv_tin:string,svc_service_frm_date:string>" in plan


@pytest.mark.parametrize("block_bits", [(), (2,), (1, 2)])
def test_running_aggregates_are_independent_of_block_size(spark, block_bits):
    rng = random.Random(3)
    positions = sorted(rng.sample(range(-100, 300), 120))
    amounts = [rng.randrange(100) for _ in positions]
    df = spark.createDataFrame(
        zip(positions, amounts, strict=True), "place long, amount long"
    )
    amount = col("amount")
    aggregates = {
        "total": ordering.sum_before(amount),
        "highest": ordering.max_before(amount),
        "lowest": ordering.min_after(amount),
    }
    running_df = ordering.with_running_aggregates(
        df.selectExpr("*", "'f' AS f"), ["f"], "place", aggregates, block_bits
    )
    totals = list(accumulate(amounts, initial=0))
    assert values(running_df, "place", *aggregates) == [
        (
            position,
            totals[i],
            max(amounts[:i], default=None),
            min(amounts[i + 1 :], default=None),
        )
        for i, position in enumerate(positions)
    ]


def test_pagination_has_no_overlaps_or_gaps(spark):
    df = spark.range(23, numPartitions=4).selectExpr("22 - id AS id")
    paginated_df = ordering.with_pagination(df, ["id"], 5)
    assert values(paginated_df) == [(i, *divmod(i, 5)) for i in range(23)]
    assert [row.id for row in ordering.get_page(df, ["id"], 20, 5).collect()] == [
        20,
        21,
        22,
    ]
    assert ordering.get_page(df, ["id"], 23, 5).isEmpty()


def test_medians_are_exact_in_small_and_large_groups(spark):
    rng = random.Random(5)
    groups = {
        size: [rng.lognormvariate(0, 2) for _ in range(size)]
        for size in (1, 2, 3, 4, 60_001)
    }
    groups[0] = [1.0] * 500 + [2.0] * 500
    rows = (
        {"key": key, "value": value} for key, group in groups.items() for value in group
    )
    medians_df = compute_lower_medians(
        local_table(spark, rows, "key int, value double"), ["key"], "value"
    )
    expected = (
        {
            "key": key,
            "value_count": len(group),
            "median": sorted(group)[(len(group) - 1) // 2],
        }
        for key, group in groups.items()
    )
    assert_same_rows(medians_df, expected)


def test_summary_over_local_row_limit_is_materialized_in_full(spark):
    small_df, large_df = (
        materialize_summary(spark.range(size), max_held_rows=5) for size in (5, 6)
    )
    assert (small_df.isLocal(), small_df.count()) == (True, 5)
    assert (large_df.isLocal(), large_df.count()) == (False, 6)
