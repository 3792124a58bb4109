"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is kept here outlives any executor, so cutting a plan never costs fault tolerance.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from healthfeeds import filesystem
from healthfeeds.errors import FeedError
from healthfeeds.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which must be configured unless the session is local."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise FeedError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="healthfeeds-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint folder."""
    root = _scope_folder.get() or get_checkpoint_folder(spark)
    return filesystem.qualify_path(
        spark, filesystem.join(root, f"{prefix}-{uuid.uuid4().hex}")
    )


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Store this thread's intermediate tables in a temporary folder that is deleted on exit.

    Lazy results built inside the scope must be consumed before it exits.
    """
    with filesystem.private_folder(
        spark, get_checkpoint_folder(spark), "healthfeeds"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a scratch folder as Parquet and read it back.

    This truncates lineage, freezes partition-dependent values, and gives the optimizer accurate
    size statistics for choosing broadcast joins.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, prefix)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(filesystem.escape_glob(path))


def materialize_with_count(
    df: DataFrame, prefix: str, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows, or those matching ``condition``, in one pass."""
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    materialized_df = materialize(
        df.observe(observation, count_expr.alias("rows")), prefix
    )
    return materialized_df, observation.get["rows"]


def materialize_summary(df: DataFrame, max_held_rows: int = 10_000) -> DataFrame:
    """Materialize a narrow summary in memory, or on disk if it exceeds ``max_held_rows``."""
    arrow_table = df.limit(max_held_rows + 1).toArrow()
    if len(arrow_table) > max_held_rows:
        return materialize(df, "summary")
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def local_table(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of known size from driver-side rows, such as a file listing."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )
