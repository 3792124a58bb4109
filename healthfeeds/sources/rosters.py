"""Provider rosters: zipped, headerless, unquoted, tab-separated UTF-8 files."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, get, isnotnull, isnull, lit, size, split, when

from healthfeeds.filesystem import FileInfo
from healthfeeds.functions.text import trim_to_null
from healthfeeds.schemas import ROSTER_COLUMNS
from healthfeeds.sources.archives import open_text_member, unpack
from healthfeeds.sources.csv_records import TOO_MANY_CELLS
from healthfeeds.sources.delimited import Records
from healthfeeds.sources.positions import read_lines


def read_rosters(spark: SparkSession, archives: Sequence[FileInfo]) -> Records:
    """Read each line as a row of ``file_name``, ``batch_index`` (its position) and trimmed fields.

    Lines with more fields than the roster schema are returned separately, as raw text.
    """
    lines = (
        read_lines(spark, unpack(spark, archives, open_text_member))
        .withColumn("cells", split("line", "\t"))
        .select(
            "file_name",
            col("position").alias("batch_index"),
            *(
                trim_to_null(get("cells", i)).alias(name)
                for i, name in enumerate(ROSTER_COLUMNS)
            ),
            when(size("cells") > len(ROSTER_COLUMNS), col("line")).alias("record"),
        )
    )
    rejected_rows = lines.filter(isnotnull("record")).drop(*ROSTER_COLUMNS)
    valid_rows = lines.filter(isnull("record")).drop("record")
    return Records(valid_rows, rejected_rows.withColumn("reason", lit(TOO_MANY_CELLS)))
