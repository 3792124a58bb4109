"""Materialise the large intermediate tables of corpus jobs while limiting disk usage."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from healthfeeds import filesystem, scratch

# A single row can hold megabytes, so limit row groups by byte size.
_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

# Spark only supports these settings at session level, so override them for the duration of a write.
_WRITE_CONF = {
    # A materialised table is never recomputed, so its shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def store(rows: DataFrame, purpose: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``rows`` to the session's shared checkpoint directory and read them back.

    A task reads a bounded number of files, so ``rows_per_file`` limits the rows per task
    regardless of the compression ratio.
    """
    return _write_and_reload(
        rows, scratch.new_scratch_folder(rows.sparkSession, purpose), rows_per_file
    )


def store_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialise the result of ``build``, then delete any intermediate tables it stored."""
    path = scratch.new_scratch_folder(spark, purpose)
    with scratch.scope(spark):
        return _write_and_reload(build(), path, 0)


def _write_and_reload(rows: DataFrame, path: str, rows_per_file: int) -> DataFrame:
    with _override_conf(rows.sparkSession, _WRITE_CONF):
        rows.write.options(**_WRITER_OPTIONS, maxRecordsPerFile=rows_per_file).parquet(
            path
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(
        filesystem.escape_glob(path)
    )


@contextmanager
def _override_conf(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
