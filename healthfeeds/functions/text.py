"""Column functions for parsing feed values: blanks, ids, numbers and small code mappings.

Values that do not match the expected format parse to null. Surrounding whitespace is allowed.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    create_map,
    expr,
    greatest,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    rpad,
    try_element_at,
    when,
)

ColumnOrName = Column | str

WHITE_SPACE = " \t\r\n"

# Placeholders that spreadsheet and DataFrame exports write for missing values.
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "nan")

UNSIGNED_NUMBER = r"[0-9]{1,12}(?:\.[0-9]{1,12})?"


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots, spaces or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def null_string() -> Column:
    """Return a null literal of type string."""
    return expr("CAST(NULL AS STRING)")


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITE_SPACE))


def non_blank(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def blank_to_default(text: ColumnOrName, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return coalesce(non_blank(text), lit(default))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return non_blank(trim_whitespace(text))


def folded(text: ColumnOrName) -> Column:
    """Trim and lowercase text for name and address matching, returning null if it is empty."""
    return lower(trim_to_null(text))


def without_tokens(text: ColumnOrName, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Convert empty strings and exact matches of ``tokens`` to null."""
    text = to_column(text)
    return when(~text.isin("", *tokens), text)


def full_match_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Return the text if its trimmed value fully matches ``pattern``, otherwise null."""
    text = to_column(text)
    return when(text.rlike(_full_match_pattern(pattern)), text)


def extract_group(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Return a capture group if the trimmed text fully matches ``pattern``, otherwise null."""
    return non_blank(regexp_extract(text, _full_match_pattern(pattern), group))


def as_id(text: ColumnOrName) -> Column:
    """Normalize a numeric id to its digits without leading zeros: ``' 007.0'`` becomes ``'7'``.

    The id is never cast to a number, so long ids do not lose precision.
    """
    return extract_group(text, r"(?>0*([0-9]+))(?:\.0++)?")


def as_integer(text: ColumnOrName) -> Column:
    """Parse an integer of up to nine digits."""
    return full_match_or_null(text, "-?[0-9]{1,9}").cast("int")


def as_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal number as a double."""
    return full_match_or_null(text, f"-?{UNSIGNED_NUMBER}").cast("double")


def as_money(text: ColumnOrName) -> Column:
    """Parse a plain decimal number to the nearest cent, rounding half away from zero."""
    return full_match_or_null(text, f"-?{UNSIGNED_NUMBER}").cast("decimal(18,2)")


def recode(
    text: ColumnOrName,
    mapping: Mapping[str, object],
    default: ColumnOrName | None = None,
) -> Column:
    """Look up the exact text in ``mapping``, falling back to the ``default`` column or null."""
    map_col = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    mapped = try_element_at(map_col, text)
    return mapped if default is None else coalesce(mapped, default)


def pad_left(text: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros to ``width`` without truncating longer values."""
    return lpad(text, greatest(length(text), lit(width)), "0")


def pad_right(text: ColumnOrName, width: int) -> Column:
    """Right-pad with zeros to ``width`` without truncating longer values."""
    return rpad(text, greatest(length(text), lit(width)), "0")


def first_matching_reason(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the key of the first true condition, or ``otherwise`` if none is true."""
    reasons = (when(condition, reason) for reason, condition in conditions.items())
    return coalesce(*reasons, null_string() if otherwise is None else lit(otherwise))


def switch(
    selector: ColumnOrName, cases: Mapping[str, Column], default: Column
) -> Column:
    """Build a CASE expression on ``selector``. Only the matching branch is evaluated."""
    selector = to_column(selector)
    case_expr = when(lit(False), default)
    for name, value in cases.items():
        case_expr = case_expr.when(selector == name, value)
    return case_expr.otherwise(default)


def _full_match_pattern(pattern: str) -> str:
    return rf"^[{WHITE_SPACE}]*+{pattern}[{WHITE_SPACE}]*+\z"
