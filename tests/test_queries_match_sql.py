"""Tests that every query expressible in SQL returns exactly the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from healthfeeds.queries.catalog import QUERIES
from tests.support import assert_matches_sql, assert_scalable, settings

SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}

# Disable automatic broadcast joins to mimic cluster-scale data, and use a time zone far from UTC.
NON_DEFAULT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}


def compare_with_sql(request, spark, data_dir):
    """Yield a function that checks a query against its reference SQL and returns its result.

    A single small query leaves most cores idle, so the selected batch queries run concurrently.
    """

    def compare(name):
        result_df = QUERIES[name](spark, data_dir)
        assert_matches_sql(result_df, SQL_BY_QUERY[name], data_dir)
        return result_df

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(compare, name)
            for name in query_names
            if not name.startswith("stream")
        }
        yield lambda name: futures[name].result() if name in futures else compare(name)
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def on_sample_tables(request, spark, sample_dir):
    yield from compare_with_sql(request, spark, sample_dir)


@pytest.fixture(scope="class")
def on_odd_tables(request, spark, odd_dir):
    with settings(spark, NON_DEFAULT_CONF):
        yield from compare_with_sql(request, spark, odd_dir)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
class TestSampleTables:
    def test_matches_sql(self, on_sample_tables, name):
        on_sample_tables(name)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
class TestOddTablesWithoutBroadcasts:
    def test_matches_sql_with_scalable_plan(self, on_odd_tables, name):
        assert_scalable(on_odd_tables(name))
