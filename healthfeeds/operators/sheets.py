"""Control sheets: small, manually maintained tables that configure the jobs.

All sheets are unioned into one DataFrame, with the sheet name in ``sheet`` and the row order in
``row_id``. Lookup sheets remain DataFrames. Sheets that describe columns are needed to build the
query, so they are collected to the driver, subject to a row limit.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, max_by

from healthfeeds.errors import ControlSheetError
from healthfeeds.functions.text import WHITE_SPACE

MAX_SHEET_ROWS = 100_000


def collect_sheets(sheets: DataFrame, suffix: str) -> dict[str, list[Row]]:
    """Collect the ordered rows of sheets ending in ``suffix``, keyed by name without the suffix."""
    rows = (
        sheets.filter(col("sheet").endswith(suffix)).limit(MAX_SHEET_ROWS + 1).collect()
    )
    if len(rows) > MAX_SHEET_ROWS:
        raise ControlSheetError(
            f"the {suffix} sheets describe more than {MAX_SHEET_ROWS} columns"
        )
    rows_by_sheet = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.row_id):
        rows_by_sheet[row.sheet.removesuffix(suffix)].append(row)
    return dict(rows_by_sheet)


def get_layout_columns(sheets: DataFrame, feed: str) -> list[str]:
    """Return the column names from the ``<feed>_layout`` sheet, in file order."""
    rows = collect_sheets(sheets, "_layout").get(feed, [])
    names = [(row.column_name or "").strip(WHITE_SPACE) for row in rows]
    if not names or not all(names) or len(set(names)) < len(names):
        raise ControlSheetError(
            f"sheet {feed}_layout must name each column of the file once"
        )
    return names


def get_allowed_billing_codes(sheets: DataFrame) -> DataFrame:
    """Return the distinct allowed ``billing_code`` values from the ``billing_codes`` sheet."""
    is_allowed = (col("sheet") == "billing_codes") & (col("code") != "")
    return (
        sheets.filter(is_allowed).select(col("code").alias("billing_code")).distinct()
    )


def get_network_codes(sheets: DataFrame) -> DataFrame:
    """Map each enrollment ``network_code`` to a ``network``, using the code's last complete row."""
    is_complete = (col("sheet") == "networks") & (col("src") != "") & (col("tgt") != "")
    return (
        sheets.filter(is_complete)
        .groupBy(col("src").alias("network_code"))
        .agg(max_by("tgt", "row_id").alias("network"))
    )
