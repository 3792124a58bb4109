"""Helpers for running Python steps per file or byte range and Spark jobs concurrently."""

import math
import shutil
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from contextvars import copy_context
from typing import BinaryIO

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from healthfeeds.errors import MalformedFileError
from healthfeeds.filesystem import FileInfo
from healthfeeds.scratch import local_table
from healthfeeds.task_files import COPY_BYTES, open_input, open_output

# Minimum and maximum bytes per task when a file is split into ranges.
MIN_RANGE_BYTES = 2 << 20
MAX_RANGE_BYTES = 32 << 20

# A step takes the columns of one row as keyword arguments and returns columnar output.
Step = Callable[..., Mapping[str, Sequence]]
Opener = Callable[[str], AbstractContextManager[BinaryIO]]


def write_concurrently(
    spark: SparkSession, *writes: Callable[[], object], max_workers: int = 6
) -> None:
    """Run independent writes concurrently so small jobs share the cluster, and wait for all."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(write))
            for write in writes
        ]
    for future in futures:
        future.result()


def run_step(tasks_df: DataFrame, step: Step, schema: str) -> DataFrame:
    """Apply ``step`` to each row of ``tasks_df`` and return the combined output rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from pa.Table.from_pydict(step(**row), arrow_schema).to_batches()

    return tasks_df.mapInArrow(process_batches, spark_schema)


def range_size(spark: SparkSession, files: Sequence[FileInfo]) -> int:
    """Return a range size that spreads the files across all cores, clamped to the size limits."""
    bytes_per_core = (
        sum(file.size for file in files) // spark.sparkContext.defaultParallelism
    )
    return min(max(bytes_per_core, MIN_RANGE_BYTES), MAX_RANGE_BYTES)


def byte_ranges(
    spark: SparkSession, files: Sequence[FileInfo], range_bytes: int
) -> DataFrame:
    """Split files into byte ranges with ``path``, ``start``, ``end`` and file ``size`` columns."""
    file_rows = ({"path": file.path, "size": file.size} for file in files if file.size)
    start = explode(sequence(lit(0), col("size") - 1, lit(range_bytes)))
    return (
        local_table(spark, file_rows, "path string, size bigint")
        .withColumn("start", start)
        .withColumn("end", least(col("start") + range_bytes, "size"))
        .transform(spread_ranges, files, range_bytes)
    )


def spread_ranges(
    ranges: DataFrame, files: Sequence[FileInfo], range_bytes: int
) -> DataFrame:
    """Repartition `byte_ranges` output to one task per range, letting small files share a task."""
    num_ranges = sum(math.ceil(file.size / range_bytes) for file in files)
    full_ranges = sum(file.size for file in files) // range_bytes
    num_tasks = min(
        num_ranges, full_ranges + ranges.sparkSession.sparkContext.defaultParallelism
    )
    return ranges.repartitionByRange(max(num_tasks, 1), "path", "start")


def copy_files(
    spark: SparkSession, targets: Mapping[str, str], opener: Opener = open_input
) -> None:
    """Stream each source path to its target. ``opener`` may decompress the source as it reads."""

    def copy_file(source: str, target: str) -> dict[str, list[str]]:
        try:
            with opener(source) as input_stream, open_output(target) as output_stream:
                shutil.copyfileobj(input_stream, output_stream, COPY_BYTES)
        except MalformedFileError as error:
            return {"problem": [str(error)]}
        return {"problem": []}

    path_pairs = (
        {"source": source, "target": target} for source, target in targets.items()
    )
    tasks_df = local_table(spark, path_pairs, "source string, target string")
    if errors := run_step(tasks_df, copy_file, "problem string").collect():
        raise MalformedFileError(min(errors).problem)
