"""DuckDB SQL helpers for parsing raw values. Each takes a SQL expression and returns another."""

from collections.abc import Iterable

RUN_DAY_START = "TIMESTAMPTZ '2024-06-30 00:00:00+00'"
UNSIGNED_DECIMAL_PATTERN = r"[0-9]{1,12}(?:\.[0-9]{1,12})?"


def trimmed(text: str) -> str:
    """Trim leading and trailing spaces, tabs and line endings."""
    return f"trim({text}, ' ' || chr(9) || chr(13) || chr(10))"


def trim_to_null(text: str) -> str:
    """Trim whitespace and convert empty strings to null."""
    return f"nullif({trimmed(text)}, '')"


def normalize_text(text: str) -> str:
    """Trim and lowercase the text, converting empty strings to null."""
    return f"lower({trim_to_null(text)})"


def null_if_missing(text: str) -> str:
    """Convert empty strings and null tokens in broker data to null."""
    null_tokens = "'', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan'"
    return f"CASE WHEN {text} NOT IN ({null_tokens}) THEN {text} END"


def as_id(text: str) -> str:
    """Normalize a numeric ID by removing leading zeros and any ``.0`` suffix."""
    digits = f"ltrim(split_part({trimmed(text)}, '.', 1), '0')"
    return _if_matches(text, r"[0-9]+(\.0+)?", f"coalesce(nullif({digits}, ''), '0')")


def as_integer(text: str) -> str:
    """Parse an integer of up to nine digits."""
    return _if_matches(text, "-?[0-9]{1,9}", f"TRY_CAST({trimmed(text)} AS INTEGER)")


def as_number(text: str) -> str:
    """Parse a plain decimal number as a double."""
    return _if_matches(
        text, f"-?{UNSIGNED_DECIMAL_PATTERN}", f"TRY_CAST({trimmed(text)} AS DOUBLE)"
    )


def as_money(text: str) -> str:
    """Parse a plain decimal number and round it to the nearest cent."""
    unrounded = f"TRY_CAST({trimmed(text)} AS DECIMAL(30, 12))"
    return _if_matches(
        text, f"-?{UNSIGNED_DECIMAL_PATTERN}", f"CAST({unrounded} AS DECIMAL(18, 2))"
    )


def as_iso_date(text: str) -> str:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return _if_matches(
        text, "[0-9]{4}-[0-9]{2}-[0-9]{2}", _parse_date(trimmed(text), "%Y-%m-%d")
    )


def as_us_date(text: str) -> str:
    """Parse an ``MM/dd/yyyy`` date, returning null if it is invalid."""
    return _if_matches(
        text, "[0-9]{2}/[0-9]{2}/[0-9]{4}", _parse_date(trimmed(text), "%m/%d/%Y")
    )


def date_from_file_name(file_name: str, position: int = 4) -> str:
    """Parse the date in the ``_``-delimited token at 1-based ``position`` before the first dot."""
    token = f"split_part(split_part({file_name}, '.', 1), '_', {position})"
    return f"CASE WHEN regexp_full_match({token}, '[0-9]{{8}}') THEN {_parse_date(token, '%Y%m%d')} END"


def to_utc(timestamp: str) -> str:
    """Convert a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def values_of(entries: str, field: str = "value") -> str:
    """Extract a field from each struct in a list, returning an empty list for null input."""
    return f"coalesce([entry.{field} FOR entry IN {entries}], [])"


def format_each(template: str, names: Iterable[str]) -> str:
    """Render the template for each name and join the results with commas."""
    return ", ".join(template.replace("{name}", name) for name in names)


def _if_matches(text: str, pattern: str, value: str) -> str:
    return f"CASE WHEN regexp_full_match({trimmed(text)}, '{pattern}') THEN {value} END"


def _parse_date(text: str, date_format: str) -> str:
    parsed_date = f"CAST(try_strptime({text}, '{date_format}') AS DATE)"
    return f"CASE WHEN year({parsed_date}) > 0 THEN {parsed_date} END"
