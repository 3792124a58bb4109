"""Aggregate the amounts in JSON objects whose keys are not known in advance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, count, lit, zeroifnull

from healthfeeds.functions.documents import extract_json_amounts, parse_json_members


def sum_json_amounts(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the number of JSON objects and the count and sum of their amounts."""
    amounts = df.select(parse_json_members(column).alias("members")).select(
        extract_json_amounts("members").alias("amounts")
    )
    object_total = aggregate("amounts", lit(0.0), lambda total, amount: total + amount)
    return amounts.agg(
        count("amounts").alias("object_count"),
        zeroifnull(F.sum(array_size("amounts"))).alias("amount_count"),
        zeroifnull(F.sum(object_total)).alias("total_amount"),
    )
