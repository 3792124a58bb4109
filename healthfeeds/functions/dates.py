"""Strict date parsing and UTC date arithmetic, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_seconds,
    unix_seconds,
)

from healthfeeds.functions.text import ColumnOrName, full_match_or_null, non_blank

_YEAR = "(?!0000)[0-9]{4}"
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def as_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return full_match_or_null(text, f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}").try_cast("date")


def as_us_date(text: ColumnOrName) -> Column:
    """Parse a strict ``MM/dd/yyyy`` date, returning null if it is invalid."""
    date_str = full_match_or_null(text, f"[0-9]{{2}}/[0-9]{{2}}/{_YEAR}")
    return regexp_replace(date_str, "(..)/(..)/(....)", "$3-$1-$2").try_cast("date")


def date_from_file_name(file_name: ColumnOrName, token: int = 4) -> Column:
    """Parse a ``yyyyMMdd`` date from a file name, returning null if it is missing or invalid.

    ``token`` is the date's 1-based position among the ``_``-separated tokens before the first dot.
    """
    pattern = rf"^(?:[^._]*+_){{{token - 1}}}({_YEAR}[0-9]{{4}})(?:[._]|\z)"
    digits = non_blank(regexp_extract(file_name, pattern, 1))
    return regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")


def format_month_first(date_col: Column) -> Column:
    """Format a date as ``MM-dd-yyyy``."""
    return regexp_replace(date_col.cast("string"), "(....)-(.....)", "$2-$1")


def format_utc_midnight(date_col: ColumnOrName) -> Column:
    """Format a date as a timestamp string at midnight UTC. The input is not validated."""
    return concat(date_col, lit("T00:00:00Z"))


def start_of_day(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return timestamp_seconds(lit(int(datetime.combine(day, time(), UTC).timestamp())))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR), lit(24)).cast("int")
