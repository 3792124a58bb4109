"""Helpers for array columns. Null arrays are treated as empty."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    lit,
    sort_array,
    try_element_at,
)

from healthfeeds.functions.text import ColumnOrName, to_column


def or_empty(items: ColumnOrName) -> Column:
    """Coalesce a null array to an empty array."""
    return coalesce(items, array())


def length(items: ColumnOrName) -> Column:
    """Return the number of elements, including nulls."""
    return coalesce(array_size(items), lit(0))


def total(numbers: ColumnOrName) -> Column:
    """Sum an array of integers."""
    return aggregate(or_empty(numbers), lit(0).cast("bigint"), lambda acc, x: acc + x)


def compact(*values: ColumnOrName) -> Column:
    """Build an array of the non-null values, preserving order."""
    return array_compact(array(*values))


def distinct_non_null(items: ColumnOrName) -> Column:
    """Return the distinct non-null elements."""
    return array_distinct(array_compact(or_empty(items)))


def sorted_field(entries: ColumnOrName, field: str) -> Column:
    """Sort an array of structs and extract ``field`` from each."""
    return sort_array(entries)[field]


def field_values(entries: ColumnOrName, field: str = "value") -> Column:
    """Extract ``field`` from each entry, preserving order, nulls and duplicates."""
    return or_empty(to_column(entries)[field])


def has_value(entries: ColumnOrName, value: str | Column) -> Column:
    """Check whether any entry's ``value`` field equals ``value``. Never returns null."""
    return coalesce(array_contains(to_column(entries)["value"], value), lit(False))


def last_value(entries: ColumnOrName, field: str, match_value: str) -> Column:
    """Return the value of the last entry where ``field`` is ``match_value``, e.g. the last email."""
    matching = F.filter(entries, lambda entry: entry[field] == match_value)
    return try_element_at(matching, lit(-1))["value"]
