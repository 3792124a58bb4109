"""Look up, flatten and export stored resources.

When several stored resources match, the one with the smallest ``resource_id`` is used. A table of
stored resources may have a ``text_id`` column, which references use instead of the numeric id.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    lit,
    min_by,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from healthfeeds.functions.arrays import distinct_non_null, last_value, length
from healthfeeds.functions.dates import as_iso_date
from healthfeeds.functions.documents import leaf_count, prune_empty, to_json_document
from healthfeeds.functions.elements import element, listed, period, record
from healthfeeds.functions.text import ColumnOrName, as_id, to_column, without_tokens
from healthfeeds.operators.columns import with_computed
from healthfeeds.operators.joins import lookup_join
from healthfeeds.schemas import RESOURCE_CONTENT, STORED_RESOURCES


def filter_by_type(
    stored: DataFrame, resource_type: str, tenant: str | None = None
) -> DataFrame:
    """Filter resources by type and, optionally, by tenant."""
    matches_type = col("resource_type") == resource_type
    return stored.filter(
        matches_type if tenant is None else matches_type & (col("tenant") == tenant)
    )


def cited_id(stored: DataFrame) -> Column:
    """Return the id used in references: ``text_id`` if present, otherwise ``resource_id``."""
    resource_id = col("resource_id").cast("string")
    return (
        coalesce("text_id", resource_id) if "text_id" in stored.columns else resource_id
    )


def to_stored_schema(rows: DataFrame, **fields: ColumnOrName) -> DataFrame:
    """Conform rows to the store's schema. Missing fields, including nested ones, are set to null."""
    projected = rows.select(
        *(to_column(value).alias(name) for name, value in fields.items())
    )
    return projected.to(StructType.fromDDL(STORED_RESOURCES))


def clean_stored_text(text: ColumnOrName) -> Column:
    """Replace '' and 'nan', which earlier loaders wrote for missing values, with null."""
    return without_tokens(text, ["nan"])


def distinct_ids(values: ColumnOrName) -> Column:
    """Return the distinct numeric ids in an array of strings."""
    return distinct_non_null(transform(values, as_id))


def identifier_ids() -> Column:
    """Return the distinct numeric ids among a resource's identifier values, regardless of system."""
    return distinct_ids("identifiers.value")


def first_name_entry() -> Column:
    """Return the first entry of ``person_names``, or null if there is none."""
    return get("person_names", 0)


def build_identifier_index(resources: DataFrame) -> DataFrame:
    """Return the smallest ``resource_id`` per tenant, resource type and numeric ``link_key``."""
    values = resources.withColumn("value", explode("identifiers.value"))
    text_id_aggs = [min_by("text_id", "resource_id").alias("text_id")] * (
        "text_id" in values.columns
    )
    return (
        with_computed(values, {"link_key": as_id("value")})
        .groupBy("tenant", "resource_type", "link_key")
        .agg(F.min("resource_id").alias("resource_id"), *text_id_aggs)
    )


def personal_details() -> dict[str, Column]:
    """Return a Patient's name, contact details and birth date as flat columns."""
    name = first_name_entry()
    return {
        "first_name": get(name["given"], 0),
        "last_name": name["family"],
        "email": last_value("telecoms", "system", "email"),
        "phone": last_value("telecoms", "system", "phone"),
        "birth_date": as_iso_date("birth_date"),
    }


def member_registry(
    patients: DataFrame, affiliates: DataFrame, run_date: date
) -> DataFrame:
    """Build one flat member row per Patient, stamped with ``run_date``.

    ``affiliates`` maps each ``tenant`` to an ``affiliate_id``.
    """
    return lookup_join(patients, affiliates, ["tenant"]).select(
        col("resource_id").alias("patient_id"),
        "tenant",
        "affiliate_id",
        *(value.alias(name) for name, value in personal_details().items()),
        lit(run_date).alias("created_on"),
        lit(run_date).alias("updated_on"),
    )


def nested_identifiers(identifiers: ColumnOrName = "identifiers") -> Column:
    """Return ``identifiers`` with ``type_text`` moved to FHIR's nested ``type.text`` field."""
    return transform(
        identifiers,
        lambda x: x.withField("type", element(text=x["type_text"])).dropFields(
            "type_text"
        ),
    )


def fhir_document(
    resource_id: ColumnOrName, plain_name: ColumnOrName | None = None
) -> Column:
    """Serialize a stored resource to the JSON format that a FHIR server accepts and returns.

    FHIR uses the same field for a plain string name and for structured name entries. ``plain_name``
    is used when it is not null. It defaults to ``name``, except for a person who has name entries.
    """
    resource_type = col("resource_type")
    if plain_name is None:
        has_name_entries = resource_type.isin("Patient", "Practitioner") & (
            length("person_names") > 0
        )
        plain_name = when(~has_name_entries, col("name"))
    common_fields = record(
        resourceType=resource_type,
        id=resource_id,
        meta=element(lastUpdated="last_updated"),
        identifier=nested_identifiers(),
        extension=transform(
            "extensions", lambda e: record(url=e["url"], valueString=e["value"])
        ),
        active=when(resource_type != "Location", col("active")),
        status="status",
        telecom="telecoms",
        gender="gender",
        birthDate="birth_date",
        period=period("period_start", "period_end"),
        beneficiary=element(reference="beneficiary"),
        name=plain_name,
    )
    address = element(
        line=listed("address.line"),
        city="address.city",
        state="address.state",
        postalCode="address.postal_code",
    )

    def serialize(**extra_fields: Column) -> Column:
        return to_json_document(
            reduce(
                lambda acc, f: acc.withField(*f), extra_fields.items(), common_fields
            )
        )

    plan_type = element(coding=listed(element(code="type_code")))
    plan_class = {"class": listed(element(value="class_value"))}
    array_fields = {"address": listed(address), "type": listed(plan_type)}
    return (
        when(resource_type == "Location", serialize(address=address))
        .when(resource_type == "Coverage", serialize(type=plan_type, **plan_class))
        .when(isnotnull(plain_name), serialize(**array_fields))
        .otherwise(serialize(**array_fields, name=col("person_names")))
    )


def with_document(resources: DataFrame, id_column: str | None = None) -> DataFrame:
    """Add each resource's JSON ``document``, with empty fields omitted, and its ``leaf_count``."""
    body = struct(
        col("resource_type").alias("resourceType"),
        (col(id_column) if id_column else cited_id(resources)).alias("id"),
        *StructType.fromDDL(RESOURCE_CONTENT).names,
    )
    resources = resources.withColumn("_body", body)
    body = col("_body")
    body_type = resources.schema["_body"].dataType
    return resources.withColumns(
        {
            "document": to_json_document(prune_empty(body, body_type)),
            "leaf_count": leaf_count(body, body_type).cast("int"),
        }
    ).drop("_body")
