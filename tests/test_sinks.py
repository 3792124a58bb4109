"""Tests that sink writes are atomic and idempotent."""

import io
import json
from datetime import date
from pathlib import Path
from urllib import request

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnull

from healthfeeds import scratch
from healthfeeds.errors import EmptyInputError, VersionExistsError
from healthfeeds.queries.directory import resource_store_delivery
from healthfeeds.queries.rates import search_bulk_load
from healthfeeds.sinks.tables import Table
from tests.support import values

SCHEMA = "key int, value string"


def rows(spark, *pairs):
    return scratch.local_table(
        spark, ({"key": key, "value": value} for key, value in pairs), SCHEMA
    )


def make_failing_df(spark):
    return spark.range(9).selectExpr(
        "int(id) AS key", "if(id = 8, raise_error('lost'), '') AS value"
    )


def test_table_upserts_deletes_and_compacts(spark, workspace):
    table = Table(spark, workspace.path("t"), ["key"], SCHEMA, max_deltas=2)
    assert values(table.read()) == []
    table.replace(rows(spark, (1, "a"), (2, "a"), (None, "a")), "start")
    table.upsert(
        rows(spark, (1, None), (3, "b"), (None, "b")), "1/2", deleted=isnull("value")
    )
    after_first_upsert = [(2, "a"), (3, "b"), (None, "b")]
    assert values(table.read()) == after_first_upsert

    table.upsert(rows(spark, (1, "c"), (3, "c")), "second")
    table.upsert(rows(spark, (2, "repeated load")), "1/2")
    assert table.loads() == ["start", "1/2", "second", "second-compacted"]
    assert values(table.read()) == [(1, "c"), (2, "a"), (3, "c"), (None, "b")]
    assert values(table.read(before="second")) == after_first_upsert


def test_failed_replace_preserves_existing_table(spark, workspace):
    table = Table(spark, workspace.path("t"))
    table.replace(rows(spark, (1, "a")), "good")
    with pytest.raises(PySparkException):
        table.replace(make_failing_df(spark), "bad")
    assert values(table.read()) == [(1, "a")]


def test_versions_are_immutable_and_aliases_are_append_only(spark, workspace):
    publication = workspace.publication("prices")
    publication.publish(rows(spark, (1, "a")), "may", ["all", "spring"])
    with pytest.raises(PySparkException):
        publication.publish(make_failing_df(spark), "june", ["all"])
    with pytest.raises(EmptyInputError):
        publication.read_version("june")

    publication.publish(rows(spark, (1, "a")), "june", ["all"])
    with pytest.raises(VersionExistsError):
        publication.publish(rows(spark, (2, "b")), "june", ["spring"])
    assert values(publication.read_alias("all")) == [(1, "a", "june"), (1, "a", "may")]
    assert publication.versions("spring") == ["may"]


def test_reserve_ids_is_idempotent_per_load(workspace):
    reserve = workspace.store.reserve_ids
    assert [reserve("a", 10), reserve("b", 5), reserve("a", 10), reserve("c", 1)] == [
        1,
        11,
        1,
        16,
    ]


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3), "kept")
    with scratch.scope(spark):
        [inner_file] = scratch.materialize(
            spark.range(1).coalesce(1), "inner"
        ).inputFiles()
        assert scratch.get_checkpoint_folder(spark) in inner_file
    assert not Path(inner_file.removeprefix("file://")).exists()
    assert outer_df.count() == 3


@pytest.fixture
def service(monkeypatch):
    """Mock ``urlopen`` to record each request and return the next item in ``responses``."""
    sent_requests, responses = [], []

    def fake_urlopen(http_request, timeout):
        sent_requests.append(http_request)
        return io.BytesIO(json.dumps(responses.pop(0)).encode())

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    return sent_requests, responses
