"""Column builders for the nested elements of FHIR resources.

An element with no content is null rather than empty, so it is not serialized as ``{}`` or ``[]``.
Arguments are columns or column names, with blank values already converted to null.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    format_string,
    isnotnull,
    lit,
    named_struct,
    when,
)

from healthfeeds.functions.arrays import compact
from healthfeeds.functions.text import ColumnOrName, null_string

# Generates a resource id from a resource type and a source row id.
IdScheme = Callable[[str, ColumnOrName], Column]


def landing_id(resource_type: str, row_id: ColumnOrName) -> Column:
    """Build an id such as ``location-17``, which cannot collide with the store's numeric ids."""
    return concat(lit(f"{resource_type.lower()}-"), format_string("%s", row_id))


def record(**fields: ColumnOrName | None) -> Column:
    """Build a struct that is non-null even if all fields are null. ``None`` is a null string."""
    struct_args = []
    for name, value in fields.items():
        struct_args += [lit(name), null_string() if value is None else value]
    return named_struct(*struct_args)


def given(required: ColumnOrName, value: Column) -> Column:
    """Return ``value`` if ``required`` is not null, otherwise null."""
    return when(isnotnull(required), value)


def any_not_null(*values: ColumnOrName) -> Column:
    """Check whether at least one of the values is not null."""
    return reduce(or_, map(isnotnull, values))


def element(**fields: ColumnOrName | None) -> Column:
    """Build a struct from the fields, or return null if all of them are null."""
    values = (value for value in fields.values() if value is not None)
    return when(any_not_null(*values), record(**fields))


def listed(*entries: ColumnOrName) -> Column:
    """Build an array of the non-null entries, or return null if all of them are null."""
    if len(entries) == 1:
        return given(entries[0], array(*entries))
    return when(any_not_null(*entries), compact(*entries))


def coding(code: ColumnOrName | None, display: ColumnOrName | None) -> Column:
    """Build an array containing a single Coding."""
    return array(record(code=code, display=display))


def codeable_concept(text: ColumnOrName) -> Column:
    """Build a CodeableConcept that uses ``text`` as its text, code and display."""
    return concept_from_text(text, text)


def concept_from_text(text: ColumnOrName, code: ColumnOrName | None) -> Column:
    """Build a CodeableConcept with an optional code, or return null if ``text`` is null."""
    return given(text, record(text=text, coding=coding(code, text)))


def concept_from_code(code: ColumnOrName, name: ColumnOrName) -> Column:
    """Build a CodeableConcept with an optional name, or return null if ``code`` is null."""
    return given(code, record(text=name, coding=coding(code, name)))


def concept_without_display(code: ColumnOrName) -> Column:
    """Build a CodeableConcept whose coding has no display."""
    return given(code, record(text=code, coding=coding(code, None)))


def display(text: ColumnOrName) -> Column:
    """Build a display-only Reference."""
    return element(display=text)


def link(resource_type: str, resource_id: ColumnOrName) -> Column:
    """Build a relative reference string of the form ``Type/id``."""
    return concat(lit(f"{resource_type}/"), resource_id)


def reference(resource_type: str, resource_id: ColumnOrName) -> Column:
    """Build a Reference to another resource in the same tenant."""
    return given(resource_id, record(reference=link(resource_type, resource_id)))


def period(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Build a Period, or return null if both ``start`` and ``end`` are null."""
    return element(start=start, end=end)


def period_if_started(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Build a Period, or return null if ``start`` is null."""
    return given(start, record(start=start, end=end))


def texts(text: ColumnOrName) -> Column:
    """Build an array with a single text-only element, such as a note or an unparsed name."""
    return given(text, array(record(text=text)))


def system_value(system: str, value: ColumnOrName, **extra_fields: Column) -> Column:
    """Build an Identifier or ContactPoint, or return null if ``value`` is null."""
    return given(value, record(system=lit(system), value=value, **extra_fields))


def extension(url: str, value: ColumnOrName) -> Column:
    """Build an Extension, or return null if ``value`` is null."""
    return given(value, record(url=lit(url), value=value))


def quantity(value: ColumnOrName, unit: ColumnOrName) -> Column:
    """Build a Quantity, or return null if ``value`` is null."""
    return given(value, record(value=value, unit=unit))


def identifier(
    value: ColumnOrName,
    *,
    use: ColumnOrName | None = None,
    system: ColumnOrName | None = None,
    type_text: ColumnOrName | None = None,
) -> Column:
    """Build an identifier struct with all the fields used in resource store lookups."""
    return record(use=use, system=system, type_text=type_text, value=value)


def address_text(*parts: ColumnOrName) -> Column:
    """Join address parts with single spaces. Null parts become empty and keep their separator."""
    return array_join(array(*parts), " ", null_replacement="")
