"""Helpers to extract and rewrite FHIR references anywhere in a JSON document.

Only relative references of the form ``Type/id`` are matched. Absolute URLs and references to
contained resources do not resolve to the store and are left unchanged.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    try_element_at,
    when,
)

from healthfeeds.functions.text import ColumnOrName

# Quotes inside JSON strings are escaped, so free text that mentions a reference never matches.
_REFERENCE_PATTERN = (
    r'("(?<!\\")(?:reference|beneficiary)"\s*+:\s*+")([A-Za-z]++\\?/[^"\\/]++)'
)

# Safe as a delimiter because this control character only appears escaped in JSON.
_SPLIT_MARKER = "\x01"


def resource_reference(id_column: str = "id") -> Column:
    """Build the ``Type/id`` reference for each row's resource."""
    return concat_ws("/", "resource_type", id_column)


def references(document: ColumnOrName) -> Column:
    """Extract the sorted, distinct ``Type/id`` references from a document."""
    matches = regexp_extract_all(document, lit(_REFERENCE_PATTERN), 2)
    return sort_array(array_distinct(transform(matches, _unescape)))


def remap_references(document: ColumnOrName, reference_map: ColumnOrName) -> Column:
    """Rewrite a document's references using ``reference_map``, leaving unmapped ones unchanged."""

    def remap_part(part: Column, i: Column) -> Column:
        return coalesce(
            when(i % 2 == 1, try_element_at(reference_map, _unescape(part))), part
        )

    parts = split(
        regexp_replace(
            document, _REFERENCE_PATTERN, f"$1{_SPLIT_MARKER}$2{_SPLIT_MARKER}"
        ),
        _SPLIT_MARKER,
    )
    return array_join(transform(parts, remap_part), "")


def unlink_references(document: ColumnOrName) -> Column:
    """Convert each reference in a document to a display-only reference."""
    return regexp_replace(document, _REFERENCE_PATTERN, '"display":"$2')


def _unescape(cited: Column) -> Column:
    return replace(cited, lit("\\"))
