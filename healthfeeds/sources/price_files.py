"""Read price files: single JSON objects, plain or gzipped, that may not fit on one machine."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    col,
    exists,
    from_json,
    get_json_object,
    isnull,
    transform,
    when,
)

from healthfeeds.filesystem import FileInfo
from healthfeeds.functions.documents import to_json_document
from healthfeeds.functions.elements import record
from healthfeeds.functions.text import full_match_or_null
from healthfeeds.operators.joins import lookup_join
from healthfeeds.schemas import (
    ITEMS_ARRAY,
    PRICE_FIELDS,
    PROVIDER_FIELDS,
    REFERENCES_ARRAY,
    provider_reference_ddl,
    rate_item_ddl,
    typed_columns,
)
from healthfeeds.scratch import local_table
from healthfeeds.sources.archives import plain_files
from healthfeeds.sources.json_arrays import split_json_arrays

_PRICE = r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|NaN|-?Infinity"


@dataclass(frozen=True)
class FurtherFields:
    """A partner's non-standard fields, as mappings from field name to SQL type.

    Attributes:
        item: Billing item fields. Documents store them in the ``item_fields`` struct.
        price: Price fields, such as ``{"expiration_date": "string"}``.
        provider: Provider group fields. May also override the type of ``tin``.
    """

    item: Mapping[str, str] = field(default_factory=dict)
    price: Mapping[str, str] = field(default_factory=dict)
    provider: Mapping[str, str] = field(default_factory=dict)


def read_price_arrays(
    spark: SparkSession,
    files_by_network: Mapping[str, Sequence[FileInfo]],
    extra_fields: FurtherFields = FurtherFields(),
) -> dict[str, DataFrame]:
    """Read each network's price files and return one DataFrame per array name.

    Rows have ``network``, ``file_name``, ``position``, a ``number`` that is unique across files,
    and the element's fields. An element that does not match its schema keeps its raw text in
    ``malformed`` and has null rates and group ID, so partially parsed data is never used.

    Prices may be quoted. A rate with a non-numeric price is set to null and listed with its text
    in ``unreadable_rates``. With extra provider fields, ``provider_groups`` keeps the standard
    schema that all queries expect, and ``declared_groups`` holds the full groups.
    """
    decompressed = plain_files(
        spark, [file for files in files_by_network.values() for file in files]
    )
    metadata = {
        decompressed[file]: {"network": network, "file_name": file.name}
        for network, files in files_by_network.items()
        for file in files
    }
    # A file has fewer elements than bytes, so cumulative sizes keep numbers unique across files.
    offsets = accumulate((file.size for file in metadata), initial=0)
    file_lookup = local_table(
        spark,
        (
            {"path": file.path, "offset": next(offsets)} | metadata[file]
            for file in metadata
        ),
        "path string, offset bigint, network string, file_name string",
    )
    elements = lookup_join(
        split_json_arrays(spark, list(metadata)), file_lookup, ["path"]
    )
    return {
        ITEMS_ARRAY: _items(elements, extra_fields),
        REFERENCES_ARRAY: _parse_provider_groups(elements, extra_fields),
    }


def _items(elements: DataFrame, extra_fields: FurtherFields) -> DataFrame:
    def parse_amount(price: Column) -> Column:
        return full_match_or_null(price["negotiated_rate"], _PRICE).try_cast("double")

    def has_invalid_price(rate: Column) -> Column:
        prices = rate["negotiated_prices"]
        any_invalid = exists(
            prices,
            lambda p: p["negotiated_rate"].isNotNull() & parse_amount(p).isNull(),
        )
        return any_invalid.eqNullSafe(True)

    def parse_rate(rate: Column) -> Column:
        prices = transform(
            rate["negotiated_prices"],
            lambda p: p.withField("negotiated_rate", parse_amount(p)),
        )
        return when(
            ~has_invalid_price(rate), rate.withField("negotiated_prices", prices)
        )

    def to_error_record(rate: Column, index: Column) -> Column:
        return when(
            has_invalid_price(rate),
            record(rate_index=index, rate_text=to_json_document(rate)),
        )

    schema = rate_item_ddl(
        {**PRICE_FIELDS, **extra_fields.price, "negotiated_rate": "string"}
    )
    items = _parse_elements(elements, ITEMS_ARRAY, schema)
    if extra_fields.item:
        items = items.withColumn(
            "item_fields", from_json("text", typed_columns(extra_fields.item))
        )
    rates = when(isnull("malformed"), col("negotiated_rates"))
    parsed_columns = {
        "negotiated_rates": transform(rates, parse_rate),
        "unreadable_rates": array_compact(transform(rates, to_error_record)),
    }
    return items.withColumns(parsed_columns).drop("text")


def _parse_provider_groups(
    elements: DataFrame, extra_fields: FurtherFields
) -> DataFrame:
    def normalize_tin(group: Column) -> Column:
        tin_value = when(
            group["tin"].startswith("{"), get_json_object(group["tin"], "$.value")
        )
        return group.withField("tin", tin_value.otherwise(group["tin"]))

    schema = provider_reference_ddl({**PROVIDER_FIELDS, **extra_fields.provider})
    references = _parse_elements(elements, REFERENCES_ARRAY, schema)
    groups = col("provider_groups")
    if extra_fields.provider:
        references = references.withColumn("declared_groups", groups)
        groups = from_json("text", provider_reference_ddl(PROVIDER_FIELDS))[
            "provider_groups"
        ]
    parsed_columns = {
        "provider_group_id": when(isnull("malformed"), col("provider_group_id")),
        "provider_groups": transform(groups, normalize_tin),
    }
    return references.withColumns(parsed_columns).drop("text")


def _parse_elements(elements: DataFrame, array_name: str, schema: str) -> DataFrame:
    options = {"columnNameOfCorruptRecord": "malformed"}
    parsed = from_json("text", f"{schema}, malformed string", options)
    return (
        elements.filter(col("array_name") == array_name)
        .withColumns({"element": parsed, "number": col("offset") + col("position")})
        .select("number", "network", "file_name", "position", "element.*", "text")
    )
