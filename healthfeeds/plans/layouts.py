"""Serialize, parse and patch resource JSON documents in the FHIR and flat layouts."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    get_json_object,
    lit,
    schema_of_variant,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from healthfeeds.functions.arrays import length, or_empty
from healthfeeds.functions.documents import STRICT_JSON, to_json_document
from healthfeeds.functions.elements import element, identifier, record
from healthfeeds.functions.patches import appending, json_text, setting
from healthfeeds.functions.text import ColumnOrName
from healthfeeds.operators.columns import with_computed
from healthfeeds.plans.stored import fhir_document, nested_identifiers, with_document
from healthfeeds.schemas import PERSON_NAMES, RESOURCE_CONTENT

# The schema of some FHIR fields varies by resource type, so they are read as raw JSON first.
_FHIR_SCHEMA = """
    resourceType string, id string, meta struct<lastUpdated string>,
    extension array<struct<url string, valueString string>>,
    telecom array<struct<system string, value string>>,
    active boolean, status string, gender string, birthDate string,
    period struct<start string, end string>, beneficiary struct<reference string>,
    name variant, identifier string, address string, type string, class string"""
_FLAT_SCHEMA = f"""
    resourceType string, resource_type string, id string, resource_id string, tenant string,
    last_updated string, {RESOURCE_CONTENT}"""

_IDENTIFIERS_SCHEMA = (
    "array<struct<use string, system string, type struct<text string>, value string>>"
)
_ADDRESS_SCHEMA = "line array<string>, city string, state string, postalCode string"
_CONCEPT_SCHEMA = "text string, coding array<struct<code string>>"


class Layout(StrEnum):
    """A document's JSON layout: nested FHIR, or the flat schema of the ``stored_resources`` table."""

    FHIR = "fhir"
    FLAT = "flat"


def with_serialized_document(resources: DataFrame, layout: Layout) -> DataFrame:
    """Add ``document`` and ``layout`` columns to rows that have an ``id`` and the search fields."""
    if layout is Layout.FLAT:
        serialized = with_document(resources, "id").drop("leaf_count")
    else:
        serialized = resources.withColumn("document", fhir_document("id"))
    return serialized.withColumn("layout", lit(layout.value))


def with_parsed_document(
    df: DataFrame, document: ColumnOrName, layout: Layout
) -> DataFrame:
    """Parse a document, adding its search fields and a ``states`` struct of its metadata.

    The struct has ``tenant``, ``resource_type``, ``id`` and ``last_updated`` where present, and an
    ``unreadable`` flag for text that is not a JSON object or has a search field of the wrong type.
    """
    schema = (
        f"{_FLAT_SCHEMA if layout is Layout.FLAT else _FHIR_SCHEMA}, _unread string"
    )
    options = STRICT_JSON | {"columnNameOfCorruptRecord": "_unread"}
    parsed = with_computed(df, {"_parsed": from_json(document, schema, options)})
    body = col("_parsed")
    metadata, fields = _parse_flat(body) if layout is Layout.FLAT else _parse_fhir(body)
    metadata_struct = record(**metadata, unreadable=body["_unread"].isNotNull())
    new_columns = fields | {"states": metadata_struct, "layout": lit(layout.value)}
    return parsed.withColumns(new_columns).drop("_parsed")


def build_document_edits(updated: Column) -> list[Column]:
    """Build the edits that sync a stored resource's document with the ``updated`` search fields.

    The edits cover the changes that jobs make: appending identifiers and telecoms, backfilling the
    given names of the first name entry, and replacing the beneficiary. Subscriber and policy holder
    references to the old beneficiary are updated to the new one.
    """
    is_flat = col("layout") == Layout.FLAT.value

    def get_appended_json(name: str, entries: Column | None = None) -> Column:
        entries = or_empty(updated[name] if entries is None else entries)
        stored_count = length(name)
        tail = F.slice(entries, stored_count + 1, length(entries))
        return when(length(entries) > stored_count, to_json_document(tail))

    def get_changed_value(old: Column, new: Column) -> Column:
        return when(~old.eqNullSafe(new), new)

    given_names = (
        get(entries, 0)["given"]
        for entries in (col("person_names"), updated["person_names"])
    )
    given_json = to_json_document(get_changed_value(*given_names))
    beneficiary_json = json_text(
        get_changed_value(col("beneficiary"), updated["beneficiary"])
    )

    def build_role_edit(role: str) -> Column:
        is_old_beneficiary = get_json_object("document", f"$.{role}.reference") == col(
            "beneficiary"
        )
        return setting(
            f"{role}/reference",
            when(beneficiary_json.isNotNull() & is_old_beneficiary, beneficiary_json),
        )

    flat_edits = [
        appending("identifiers", get_appended_json("identifiers")),
        appending("telecoms", get_appended_json("telecoms")),
        setting("person_names/0/given", given_json),
        setting("beneficiary", beneficiary_json),
    ]
    fhir_edits = [
        appending(
            "identifier",
            get_appended_json(
                "identifiers", nested_identifiers(updated["identifiers"])
            ),
        ),
        appending("telecom", get_appended_json("telecoms")),
        setting("name/0/given", given_json),
        setting("beneficiary/reference", beneficiary_json),
        *map(build_role_edit, ("subscriber", "policyHolder")),
    ]
    return [when(is_flat, edit) for edit in flat_edits] + [
        when(~is_flat, edit) for edit in fhir_edits
    ]


def _parse_flat(body: Column) -> tuple[dict[str, Column], dict[str, Column]]:
    metadata = {
        "tenant": body["tenant"],
        "resource_type": coalesce(body["resourceType"], body["resource_type"]),
        "id": coalesce(body["id"], body["resource_id"]),
        "last_updated": body["last_updated"].try_cast("timestamp"),
    }
    return metadata, {
        name: body[name] for name in StructType.fromDDL(RESOURCE_CONTENT).names
    }


def _parse_fhir(body: Column) -> tuple[dict[str, Column | None], dict[str, Column]]:
    def flatten_identifier(entry: Column) -> Column:
        return identifier(
            entry.value, use=entry.use, system=entry.system, type_text=entry.type.text
        )

    address = _parse_first_object(body["address"], _ADDRESS_SCHEMA)
    type_concept = _parse_first_object(body["type"], _CONCEPT_SCHEMA)
    metadata = {
        "tenant": None,
        "resource_type": body["resourceType"],
        "id": body["id"],
        "last_updated": body["meta"]["lastUpdated"].try_cast("timestamp"),
    }
    return metadata, {
        "identifiers": transform(
            from_json(body["identifier"], _IDENTIFIERS_SCHEMA), flatten_identifier
        ),
        "person_names": try_variant_get(body["name"], "$", PERSON_NAMES),
        "telecoms": body["telecom"],
        "address": element(
            line=get(address.line, 0),
            city=address.city,
            state=address.state,
            postal_code=address.postalCode,
        ),
        "extensions": transform(
            body.extension, lambda e: record(url=e.url, value=e.valueString)
        ),
        "active": body["active"],
        "name": when(
            schema_of_variant(body["name"]) == "STRING", body["name"].cast("string")
        ),
        "status": body["status"],
        "gender": body["gender"],
        "birth_date": body["birthDate"],
        "type_code": coalesce(get(type_concept.coding, 0).code, type_concept.text),
        "class_value": _parse_first_object(body["class"], "value string").value,
        "period_start": body["period"]["start"],
        "period_end": body["period"]["end"],
        "beneficiary": body["beneficiary"]["reference"],
    }


def _parse_first_object(raw_json: Column, schema: str) -> Column:
    """Parse a JSON object, or the first object of a JSON array."""
    return get(from_json(raw_json, f"array<struct<{schema}>>"), 0)
