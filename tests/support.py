"""Test helpers for building small inputs and comparing results regardless of row order."""

import io
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from healthfeeds import filesystem
from healthfeeds.queries.defaults import RUN_DATE
from healthfeeds.schemas import TABLES
from healthfeeds.sources.files import read_files
from healthfeeds.workspace import Run

RUN, LATER_RUN = Run("first", RUN_DATE), Run("later", RUN_DATE)
MAX_RESTARTS = 20

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


def collect_records(rows: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    """Collect rows as plain dictionaries, converting nested values recursively."""
    if isinstance(rows, DataFrame):
        return [row.asDict(recursive=True) for row in rows.collect()]
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    selected_df = rows.selectExpr(*columns) if columns else rows
    result = sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )
    return [row[0] for row in result] if len(selected_df.columns) == 1 else result


def assert_same_rows(actual, expected) -> None:
    """Assert rows match in any order, counting duplicates. Doubles use 10 significant digits."""
    actual_counts, expected_counts = (
        Counter(map(_hashable, collect_records(rows))) for rows in (actual, expected)
    )
    extra, missing = (
        sorted(rows, key=repr)[:3]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not extra and not missing, f"surplus rows: {extra}\nmissing rows: {missing}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the landed tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame is non-empty and matches the SQL result's columns and rows."""
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.column_names
    assert len(expected) > 0
    assert_same_rows(actual, expected)


def plan_text(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain()
    return stdout.getvalue()


def assert_scalable(rows: DataFrame) -> None:
    """Assert the plan has no broadcast, Cartesian product, non-Arrow UDF or single-partition sort."""
    plan = plan_text(rows)
    assert not re.search("Broadcast|CartesianProduct|BatchEvalPython", plan), plan
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan), plan


def read_landed_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a landed table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def numbered(column: str, rows: Iterable[dict], **defaults: object) -> list[dict]:
    """Assign sequential IDs from 1 to ``column`` and fill missing fields from ``defaults``."""
    return [defaults | row | {column: row_id} for row_id, row in enumerate(rows, 1)]


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write each table as a Parquet file. Columns missing from a row are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLES[name]))
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def land(folder: Path, batch_id: int, **tables: list[dict]) -> None:
    """Append one Parquet file to each given table's directory."""
    staging_dir = Path(write_tables(folder.parent / f"arrival-{batch_id}", **tables))
    for name in tables:
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        (folder / f"{name}.parquet" / f"{batch_id}.parquet").symlink_to(
            staging_dir / f"{name}.parquet"
        )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_with_injected_failures[T](job: Callable[[], T], every: int = 1) -> T:
    """Retry a job to completion, failing its first commit and allowing ``every`` per retry."""
    real_commit, remaining_commits = filesystem.reveal, 0

    def commit_or_fail(*args) -> None:
        nonlocal remaining_commits
        if not remaining_commits:
            remaining_commits = every
            raise InterruptedError(_INJECTED_FAILURE_MESSAGE)
        remaining_commits -= 1
        real_commit(*args)

    with patch.object(filesystem, "reveal", commit_or_fail):
        for _ in range(MAX_RESTARTS):
            try:
                return job()
            except (InterruptedError, StreamingQueryException) as error:
                if _INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
    raise AssertionError("the job makes no progress between stops")


def read_output(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """Read a job's output directory into a DataFrame."""
    return read_files(spark, path, file_format=file_format)


def _hashable(value: object) -> object:
    if isinstance(value, dict):
        return tuple(sorted((name, _hashable(field)) for name, field in value.items()))
    if isinstance(value, list):
        return tuple(map(_hashable, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    return value
