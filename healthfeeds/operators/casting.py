"""Cast string columns to explicit types and track values that fail to parse."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, when

from healthfeeds.functions.arrays import compact
from healthfeeds.functions.text import NULL_TOKENS, named, without_tokens


def cast_columns(
    df: DataFrame,
    parsers: Mapping[str, Callable[[Column], Column]],
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Cast each column named in ``parsers`` using its parser.

    Blanks and ``null_tokens`` are treated as null. Values that fail to parse also become null,
    and their column names are listed in the sorted ``bad_columns`` array.
    """
    cleaned_cols = {
        name: without_tokens(named(name), null_tokens) for name in sorted(parsers)
    }
    typed_df = df.withColumns(
        {name: parsers[name](col) for name, col in cleaned_cols.items()}
        | {"_present": array(*(col.isNotNull() for col in cleaned_cols.values()))}
    )
    was_present = F.col("_present")
    failed_cols = (
        when(was_present[i] & named(name).isNull(), name)
        for i, name in enumerate(cleaned_cols)
    )
    return typed_df.withColumn("bad_columns", compact(*failed_cols)).drop("_present")
