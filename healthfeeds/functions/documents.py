"""Helpers to serialize nested values as JSON and extract amounts from JSON strings."""

import re
from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from healthfeeds.functions.arrays import total
from healthfeeds.functions.elements import element, record
from healthfeeds.functions.text import WHITE_SPACE, ColumnOrName, to_column

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def to_json_document(value: ColumnOrName) -> Column:
    """Serialize to single-line JSON, omitting null fields regardless of the session config."""
    return to_json(value, {"ignoreNullFields": "true", "timeZone": "UTC"})


def prune_empty(value: Column, data_type: DataType) -> Column:
    """Recursively set empty strings, arrays and structs to null, and drop nulls from arrays."""
    match data_type:
        case StructType():
            return element(
                **{f.name: prune_empty(value[f.name], f.dataType) for f in data_type}
            )
        case ArrayType(elementType=element_type):
            pruned = array_compact(
                transform(value, lambda item: prune_empty(item, element_type))
            )
            # Wrapping `pruned` in an array binds it to a lambda variable, so it is evaluated once.
            return get(F.filter(array(pruned), lambda items: array_size(items) > 0), 0)
        case StringType():
            return when(value != "", value)
        case _:
            return value


def leaf_count(value: Column, data_type: DataType) -> Column:
    """Count the non-null, non-empty scalars in ``value`` at any nesting depth."""
    match data_type:
        case StructType():
            return reduce(
                add, (leaf_count(value[f.name], f.dataType) for f in data_type)
            )
        case ArrayType(elementType=element_type):
            return total(transform(value, lambda item: leaf_count(item, element_type)))
        case _:
            return prune_empty(value, data_type).isNotNull().cast("int")


def to_camel_case_schema(data_type: DataType) -> DataType:
    """Convert a schema's field names to FHIR camelCase. Cast to the result to rename the fields."""
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(_camel_case(f.name), to_camel_case_schema(f.dataType))
                    for f in data_type
                ]
            )
        case ArrayType(elementType=element_type):
            return ArrayType(to_camel_case_schema(element_type))
        case _:
            return data_type


def resource_document(
    df: DataFrame, resource_type: str, fields: Mapping[str, ColumnOrName]
) -> Column:
    """Serialize a resource as FHIR JSON from nested ``fields`` resolved against ``df``."""
    body = record(resource_type=lit(resource_type), **fields)
    return to_json_document(
        body.cast(
            to_camel_case_schema(df.select(body.alias("body")).schema[0].dataType)
        )
    )


def parse_json_members(text: ColumnOrName) -> Column:
    """Parse a strict JSON object into a string map, returning null for any other input.

    Keys and string values are prefixed with an apostrophe to distinguish ``"5"`` from ``5``.
    """
    text = to_column(text)
    prefixed = regexp_replace(text, r'"((?:[^"\\]++|\\.)*+"?)', "\"'$1")
    return when(
        is_single_json_value(text),
        from_json(prefixed, "map<string,string>", STRICT_JSON),
    )


def extract_json_amounts(members: ColumnOrName) -> Column:
    """Extract the numbers from a `parse_json_members` map, using each key's last value."""
    keys = map_keys(members)
    values = map_values(members)
    key_count = array_size(keys)
    last_values = F.filter(
        values,
        lambda _, i: array_position(reverse(keys), get(keys, i)) == key_count - i,
    )
    deduplicated = when(
        array_size(array_distinct(keys)) < key_count, last_values
    ).otherwise(values)
    return array_compact(
        transform(deduplicated, lambda value: value.try_cast("double"))
    )


def is_single_json_value(text: Column) -> Column:
    """Check that nothing follows the first JSON value; Spark's parser ignores trailing content."""
    ends_at_first_brace = text.rlike(rf"^[^}}]*+\}}[{WHITE_SPACE}]*+\z")
    wrapped_length, padded_length = (
        json_array_length(concat(lit("["), text, lit(suffix)))
        for suffix in ("]", ",0]")
    )
    return ends_at_first_brace | ((wrapped_length == 1) & (padded_length == 2))


def _camel_case(name: str) -> str:
    return re.sub("_([a-z])", lambda match: match[1].upper(), name)
