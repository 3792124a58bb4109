"""Parsers for composite string fields: doses, amounts with a currency, and reference ranges."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    regexp_extract,
    right,
    split_part,
    when,
)

from healthfeeds.functions.elements import quantity, record
from healthfeeds.functions.text import (
    UNSIGNED_NUMBER,
    WHITE_SPACE,
    ColumnOrName,
    as_money,
    as_number,
    non_blank,
    to_column,
)

# Units allowed on the bounds of a vital sign's reference range.
VITAL_UNITS = ("°F", "F", "cm", "KG")


def split_quantity(text: ColumnOrName) -> Column:
    """Parse text like ``'0.5 mL'`` into a value and optional unit, or null if it has no number."""
    return quantity(
        as_number(_split_part(text, " ", 1)), non_blank(_split_part(text, " ", 2))
    )


def split_money(text: ColumnOrName) -> tuple[Column, Column]:
    """Split text like ``'120.50$'`` into an amount and a one-character currency symbol."""
    return as_money(left(text, length(text) - 1)), right(text, lit(1))


def lab_range(text: ColumnOrName) -> Column:
    """Parse text like ``'70-99 mg/dL'`` into low and high quantities with the same unit."""
    bound_pattern = rf"[\t\r\n]*+({UNSIGNED_NUMBER})[\t\r\n]*+"
    pattern = rf"^{bound_pattern}-{bound_pattern}(?: ([^ ]*+)|\z)"
    low, high = (_parse_bound(text, pattern, value_group, 3) for value_group in (1, 2))
    return when(to_column(text).rlike(pattern), record(low=low, high=high))


def vital_range(text: ColumnOrName) -> Column:
    """Parse text like ``'150cm - 190cm'`` into low, high and raw text, with a unit per bound."""
    bound_pattern = f"[{WHITE_SPACE}]*+({UNSIGNED_NUMBER}) *+({'|'.join(VITAL_UNITS)})?[{WHITE_SPACE}]*+"
    pattern = rf"^{bound_pattern}-{bound_pattern}(?:-|\z)"
    low, high = (
        _parse_bound(text, pattern, value_group, value_group + 1)
        for value_group in (1, 3)
    )
    return when(to_column(text).rlike(pattern), record(low=low, high=high, text=text))


def _parse_bound(
    text: ColumnOrName, pattern: str, value_group: int, unit_group: int
) -> Column:
    value, unit = (
        regexp_extract(text, pattern, group) for group in (value_group, unit_group)
    )
    return record(value=value.try_cast("double"), unit=non_blank(unit))


def _split_part(text: ColumnOrName, separator: str, part_number: int) -> Column:
    return split_part(text, lit(separator), lit(part_number))
