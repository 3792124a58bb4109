"""Readers for the folders of Parquet, CSV, JSON or text files that the jobs write."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from healthfeeds import filesystem

FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": {"ignoreNullFields": "true", "timeZone": "UTC"},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timeZone": "UTC",
    },
}


def read_files(
    spark: SparkSession,
    root: str,
    folders: Sequence[str] = ("",),
    file_format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read the given folders under ``root``. ``name=value`` folders become partition columns."""
    root = filesystem.qualify_path(spark, root)
    paths = [
        filesystem.escape_glob(filesystem.join(root, folder)) for folder in folders
    ]
    options = FORMAT_OPTIONS[file_format] | {"basePath": root}
    if schema is None and file_format == "csv":
        # Disable multiLine to read the header; otherwise Spark treats the paths as glob patterns.
        schema = spark.read.load(
            paths, file_format, **options | {"multiLine": "false"}
        ).schema
    return spark.read.load(paths, file_format, schema, **options)


def stream_files(
    spark: SparkSession,
    pattern: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream files matching ``pattern`` as they arrive.

    Overrides ``maxFileAge`` because by default Spark skips files that are over a week late.
    """
    return spark.readStream.load(
        pattern, file_format, schema, maxFileAge="36500d", **options
    )
