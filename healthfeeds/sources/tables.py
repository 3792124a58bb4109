"""Read the landing tables, which hold rows from partner files along with their source metadata.

Tables are read either from a folder with one Parquet file or folder per table, named
``<table>.parquet``, or from a workspace maintained by the jobs.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from healthfeeds import filesystem
from healthfeeds.schemas import TABLES
from healthfeeds.sources.files import stream_files
from healthfeeds.workspace import Workspace

BATCH_BYTES = 64 << 30


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a landing table. A narrower ``schema`` skips deeply nested fields Spark cannot prune."""
    if (workspace := Workspace(spark, data_dir)).exists():
        if name == "stored_resources":
            return workspace.store.index()
        table = workspace.table(name)
        return replace(table, schema=schema or table.schema).read()
    path = filesystem.escape_glob(filesystem.join(data_dir, f"{name}.parquet"))
    return spark.read.schema(schema or TABLES[name]).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named landing tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a landing table as a stream of appended rows.

    Any backlog is fully processed, in micro-batches of about ``batch_bytes`` of input files.
    """
    options = {"maxBytesPerTrigger": str(batch_bytes)}
    if (workspace := Workspace(spark, data_dir)).exists():
        source = (
            workspace.store if name == "stored_resources" else workspace.table(name)
        )
        return source.stream(**options)
    # A glob pattern lets the table be a single file; a plain path would have to be a folder.
    pattern = filesystem.join(
        filesystem.escape_glob(str(data_dir)), f"{{{name}.parquet}}"
    )
    return stream_files(spark, pattern, TABLES[name], **options)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores if there are too few splits. Large tables are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df
