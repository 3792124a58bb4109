"""Read a folder of control sheets. Each is a CSV file with a header, named after the sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from healthfeeds.errors import ControlSheetError
from healthfeeds.functions.text import named
from healthfeeds.operators.joins import union_by_name
from healthfeeds.schemas import CONTROL_SHEETS
from healthfeeds.scratch import local_table, materialize
from healthfeeds.sources.csv_records import UTF_8
from healthfeeds.sources.headed_csv import read_headed_csv
from healthfeeds.sources.headers import SHEET_HEADERS, make_header_mapper
from healthfeeds.sources.listing import csv_files


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Union all sheets into the ``control_sheets`` schema, preserving any extra columns."""
    batch = read_headed_csv(
        spark,
        csv_files(spark, folder),
        reserved=["row_id", "sheet"],
        rename=lambda _, header: make_header_mapper(SHEET_HEADERS)(header),
        encoding=UTF_8,
    )
    if bad_row := batch.overlong.first():
        raise ControlSheetError(
            f"{bad_row.file_name} has too many cells in {bad_row.record!r}"
        )
    rows = batch.rows.select(
        col("batch_index").alias("row_id"),
        col("file_stem").alias("sheet"),
        *map(named, batch.cells),
    )
    return materialize(
        union_by_name([local_table(spark, [], CONTROL_SHEETS), rows]), "sheets"
    )
