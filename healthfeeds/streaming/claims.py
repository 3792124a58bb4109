"""Incrementally build allowed-amount price rows as claim lines arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from healthfeeds import filesystem
from healthfeeds.plans.claims import EligibilityCriteria, price_rows
from healthfeeds.scratch import materialize
from healthfeeds.sinks.tables import Table
from healthfeeds.streaming.runner import run_stream


def maintain_price_rows(
    lines: DataFrame,
    codes: DataFrame,
    folder: str,
    *,
    eligibility: EligibilityCriteria = EligibilityCriteria(),
    every: str | None = None,
) -> DataFrame:
    """Append price rows, deduplicated within each ``file_date``, and return the table.

    Duplicates can arrive arbitrarily late, so deduplication state can never expire. The table
    itself serves as that state, and each micro-batch reads only the date partitions it affects.
    """
    schema = price_rows(lines, codes, eligibility).schema
    table_folder = filesystem.join(folder, "price_rows")
    table = Table(
        lines.sparkSession, table_folder, schema=schema, partition_by=["file_date"]
    )

    def append_new_prices(batch: DataFrame, load_id: str) -> None:
        prices = price_rows(batch, codes, eligibility)
        if table.loads():
            prices = materialize(prices, "prices")
            dates = [day for (day,) in prices.select("file_date").distinct().collect()]
            prices = prices.subtract(
                table.read(before=load_id).filter(col("file_date").isin(dates))
            )
        table.append(prices, load_id)

    run_stream(lines, folder, append_new_prices, every)
    return table.read()
