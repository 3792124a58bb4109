"""Write-once folders of Parquet, CSV, JSON or text files."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType

from healthfeeds import filesystem
from healthfeeds.functions.documents import to_json_document
from healthfeeds.functions.text import named
from healthfeeds.sources.files import FORMAT_OPTIONS, read_files
from healthfeeds.tasks import copy_files


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to a new folder. For CSV output, nested columns are serialized as JSON."""
    if file_format == "csv":
        nested_cols = (
            field.name
            for field in df.schema
            if not isinstance(field.dataType, AtomicType)
        )
        df = df.withColumns(
            {name: to_json_document(named(name)) for name in nested_cols}
        )
    writer = df.write.format(file_format).options(**FORMAT_OPTIONS[file_format])
    writer.partitionBy(*partition_by).save(path)


def write_once(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` atomically with `write_files`. Do nothing if ``path`` already exists."""
    if not filesystem.exists(df.sparkSession, path):
        with staged(df.sparkSession, path) as staging_path:
            write_files(df, staging_path, file_format, partition_by)


def write_once_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet with `write_once` and read back the stored data."""
    write_once(df, path)
    return read_files(df.sparkSession, path, schema=df.schema)


def copy_once(spark: SparkSession, target_names: Mapping[str, str], path: str) -> None:
    """Copy files into a new folder. ``target_names`` maps source paths to target file names."""
    if target_names and not filesystem.exists(spark, path):
        with staged(spark, path) as staging_path:
            copy_files(
                spark,
                {
                    src: filesystem.join(staging_path, name)
                    for src, name in target_names.items()
                },
            )


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` if the block succeeds."""
    parent = filesystem.qualify_path(spark, path).rpartition("/")[0]
    with filesystem.private_folder(spark, parent) as temp_folder:
        staging_path = filesystem.join(temp_folder, "content")
        yield staging_path
        filesystem.reveal(spark, staging_path, path)
