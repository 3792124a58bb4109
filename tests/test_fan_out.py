"""Test skew handling for large provider groups referenced by many rates. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from healthfeeds.operators.joins import fan_out_join, can_broadcast, find_skewed_keys
from healthfeeds.plans.pricing import (
    compute_partial_price_ranges,
    compute_provider_prices,
)
from healthfeeds.plans.rates import PriceFiles, build_rate_documents
from healthfeeds.queries import rates_sql
from healthfeeds.queries.defaults import MODIFIER_POLICIES
from healthfeeds.queries.rates import read_current_prices
from healthfeeds.schemas import TABLES
from healthfeeds.scratch import local_table
from tests.support import assert_matches_sql, numbered, settings, values

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_fan_out_join_distributes_skewed_key_across_partitions(spark):
    input_df = spark.range(900).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    members_expr = (
        "transform(sequence(1, if(id = 0, 200000, 2)), n -> xxhash64(n)) AS members"
    )
    lookup_df = spark.range(800).selectExpr("id AS key", members_expr)
    with settings(spark, NO_BROADCAST_CONF):
        skewed_keys = find_skewed_keys(
            input_df,
            lookup_df.withColumn("weight", F.size("members")),
            ["key"],
            2_000_000,
        )
        joined_df = fan_out_join(input_df, lookup_df, ["key"], skewed_keys, ["id"])
        actual = values(joined_df, "id", "array_size(members)", "spark_partition_id()")

    expected_sizes = [
        200_000 if n % 3 == 0 else 2 if 1 < n < 800 else None for n in range(900)
    ]
    assert [size for _, size, _ in actual] == expected_sizes
    partitions = [partition for _, size, partition in actual if size == 200_000]
    assert (
        len(set(partitions)) >= 4
        and max(map(partitions.count, set(partitions))) < len(partitions) / 2
    )


def test_rate_documents_do_not_depend_on_group_split_size(spark, odd_dir):
    with settings(spark, NO_BROADCAST_CONF):
        price_files = read_current_prices(spark, odd_dir)
        documents_df = build_rate_documents(
            price_files, MODIFIER_POLICIES, task_providers=20
        )
        assert "_copy" in documents_df._jdf.queryExecution().analyzed().toString()
        assert_matches_sql(documents_df, rates_sql.NEGOTIATED_RATE_DOCUMENTS, odd_dir)


def test_can_broadcast_requires_known_size_within_threshold(spark):
    assert can_broadcast(spark.range(1000))
    assert not can_broadcast(spark.range(10**12))
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id bigint"
    )
    assert not can_broadcast(unknown_size_df)
    assert not can_broadcast(unknown_size_df.join(unknown_size_df, "id"))
    with settings(spark, NO_BROADCAST_CONF):
        assert not can_broadcast(spark.range(1000))


@pytest.mark.parametrize("large_group", [0, 4])
def test_prices_do_not_depend_on_large_group_threshold(spark, odd_dir, large_group):
    prices_df = compute_provider_prices(
        read_current_prices(spark, odd_dir), large_group
    )
    assert_matches_sql(prices_df, rates_sql.PROVIDER_PRICE_LOOKUP, odd_dir)


def test_large_groups_shared_by_many_rates_are_exploded_once(spark):
    npis = {"a": range(1000), "b": range(500, 1500)} | {
        str(n): [n, -n] for n in range(1, 201)
    }
    groups = [
        {
            "provider_group_id": group_id,
            "provider_groups": [{"npi": list(map(str, members))}],
        }
        for group_id, members in npis.items()
    ]
    rates = [
        {
            "provider_references": ["a", str(n), "b"][:: 1 if n % 2 else -1],
            "negotiated_prices": [
                {"negotiated_rate": n, "negotiated_type": "negotiated"}
            ],
        }
        for n in range(1, 201)
    ]
    file_metadata = {"network": "north", "file_name": "1"}
    items = numbered(
        "item_id", [{"billing_code": "x", "negotiated_rates": rates}], **file_metadata
    )
    price_files = PriceFiles(
        local_table(spark, items, TABLES["rate_items"]),
        local_table(
            spark, numbered("ref_id", groups, **file_metadata), TABLES["provider_refs"]
        ),
    )
    assert compute_partial_price_ranges(price_files).count() == 2 * 1000 + 2 * 200
    prices_df = compute_provider_prices(price_files).filter("npi IN ('-7', '7', '700')")
    assert values(prices_df, "npi", "min_rate", "max_rate", "document_count") == [
        ("-7", 7, 7, 1),
        ("7", 1, 200, 200),
        ("700", 1, 200, 200),
    ]
