"""Resources in the store's row format: the full document plus its search fields.

Builds the rows that `healthfeeds.sinks.store.ResourceStore.commit` accepts, and resolves the
references between them.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    when,
)
from pyspark.sql.types import StructType

from healthfeeds.functions.arrays import compact
from healthfeeds.functions.dates import start_of_day
from healthfeeds.functions.patches import json_text, patched, setting
from healthfeeds.functions.references import (
    resource_reference,
    remap_references,
    references,
)
from healthfeeds.operators.dealing import range_partition
from healthfeeds.operators.joins import lookup_join
from healthfeeds.plans.layouts import (
    Layout,
    build_document_edits,
    with_parsed_document,
    with_serialized_document,
)
from healthfeeds.plans.stored import cited_id
from healthfeeds.schemas import (
    RESOURCE_CONTENT,
    RESOURCE_KEY,
    RESOURCE_ID_KEY,
    SHARED_TENANT,
)

# Resource origins: a table of stored resources, a server export, or partner rows.
STORED = "stored"
IMPORTED = "import"
FEED = "feed"
BROKER = "broker"
ROSTER = "roster"

# Resource roles. A child exists only as part of its row's main resource; invoices share an issuer.
MAIN, CHILD, ISSUER = "main", "child", "issuer"

# For partition sizing, a document with its search fields counts as this many plain rows.
RESOURCE_WEIGHT = 2


def cites() -> Column:
    """Return a resource's ``Type/id`` references. In the flat layout, only a Coverage has one."""
    flat_refs = compact(when(col("resource_type") == "Coverage", col("beneficiary")))
    return when(col("layout") == Layout.FLAT.value, flat_refs).otherwise(
        references("document")
    )


def explode_references(resources: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per reference, with ``columns``, ``target_tenant`` and ``target``."""
    target_tenant = coalesce("cited_tenant", "tenant").alias("target_tenant")
    return resources.select(*columns, target_tenant, explode("cites").alias("target"))


def join_reference_targets(
    refs: DataFrame, resources: DataFrame, *columns: Column | str
) -> DataFrame:
    """Inner join `explode_references` rows to their target resources, adding the targets' ``columns``."""
    join_key = col("tenant").alias("target_tenant"), resource_reference().alias(
        "target"
    )
    return lookup_join(
        refs,
        resources.select(*join_key, *columns),
        ["target_tenant", "target"],
        "inner",
    )


def repartition_for_store(resources: DataFrame, max_count: int) -> DataFrame:
    """Range partition resources into bounded-size partitions that follow the store's directory layout.

    ``max_count`` is an upper bound on the number of resources.
    """
    sort_columns = ["resource_type", "tenant", "resource_id"]
    return range_partition(resources, max_count * RESOURCE_WEIGHT, *sort_columns)


def from_stored(stored: DataFrame, layout: Layout = Layout.FHIR) -> DataFrame:
    """Convert a ``stored_resources`` table to resource rows, each with its serialized document."""
    metadata = {
        "id": cited_id(stored),
        "origin": lit(STORED),
        "origin_id": col("resource_id"),
    }
    return with_serialized_document(stored.withColumns(metadata), layout)


def from_documents(
    documents: DataFrame, origin: str, resource_id: Column, run_date: date
) -> DataFrame:
    """Convert new FHIR documents built from partner rows to resources with the given ``resource_id``.

    Search fields are parsed only from the documents marked ``searchable``.
    """
    parsed = with_parsed_document(
        documents, when(col("searchable"), col("document")), Layout.FHIR
    )
    return parsed.withColumns(
        {
            "resource_id": resource_id,
            "origin": lit(origin),
            "origin_id": col("row_id"),
            "last_updated": start_of_day(run_date),
        }
    )


def apply_resource_changes(
    existing: DataFrame, changes: DataFrame, run_date: date, *extra_columns: str
) -> DataFrame:
    """Apply the search fields and ``action`` in ``changes`` to ``existing``, returning only matched rows.

    Documents are patched in place to preserve content outside the search fields. The 'delete' action
    nulls both the document and the fields. Any ``extra_columns`` are also copied from ``changes``.
    """
    field_names = StructType.fromDDL(RESOURCE_CONTENT).names
    is_retained = col("action") != "delete"
    new_fields = when(is_retained, struct(*field_names)).alias("new")
    patched_document = patched(
        when(is_retained, col("document")), *build_document_edits(col("new"))
    )
    return (
        existing.drop("action", *extra_columns)
        .join(
            changes.select(*RESOURCE_ID_KEY, "action", *extra_columns, new_fields),
            list(RESOURCE_ID_KEY),
        )
        .withColumn("document", patched_document)
        .withColumn("last_updated", greatest("last_updated", start_of_day(run_date)))
        .withColumns({name: col("new")[name] for name in field_names})
        .drop("new")
    )


def remap_ids(resources: DataFrame, id_mapping: DataFrame, key: list[str]) -> DataFrame:
    """Remap resource ids and update the references between the resources to match.

    ``id_mapping`` maps a tenant, type and id to an ``other_id``; unmapped ids are unchanged. ``key``
    uniquely identifies a row. Adds a ``targets`` map of the references replaced in each row.
    """
    return (
        remap_keys_and_references(resources, id_mapping, key)
        .withColumn("document", patched("document", setting("id", col("stated_id"))))
        .drop("stated_id")
    )


def remap_keys_and_references(
    resources: DataFrame, id_mapping: DataFrame, key: list[str]
) -> DataFrame:
    """Remap as in `remap_ids`, but leave each document's own id field unchanged.

    For remapped resources, ``stated_id`` holds the new id as JSON.
    """
    new_reference = resource_reference("other_id").alias("other")
    targets = join_reference_targets(
        explode_references(resources, *key), id_mapping, new_reference
    ).groupBy(*key)
    targets = targets.agg(map_from_entries(collect_list(struct("target", "other"))))
    # Look up the new ids using only the key columns, so that documents are shuffled only once.
    new_ids = resources.select(*dict.fromkeys([*key, *RESOURCE_KEY])).join(
        id_mapping, list(RESOURCE_KEY)
    )
    remapped_document = when(
        isnotnull("targets"), remap_references("document", "targets")
    )
    return (
        resources.join(targets.toDF(*key, "targets"), key, "left")
        .join(new_ids.select(*key, "other_id"), key, "left")
        .withColumn("document", coalesce(remapped_document, "document"))
        .withColumn("stated_id", json_text("other_id"))
        .withColumn("id", coalesce("other_id", "id"))
        .drop("other_id")
    )


def get_row_links(resources: DataFrame) -> DataFrame:
    """Return the references from each partner row's main resource to non-child resources.

    The result has the row's ``origin`` and ``origin_id``, plus ``target_tenant``, ``target`` and
    ``target_origin``.
    """
    main_resources = resources.filter(
        col("origin").isin(FEED, BROKER) & (col("role") == MAIN)
    )
    non_child_resources = resources.filter(col("role") != CHILD)
    refs = explode_references(main_resources, "origin", "origin_id")
    return join_reference_targets(
        refs, non_child_resources, col("origin").alias("target_origin")
    )


def find_dangling_references(
    resources: DataFrame, shared_tenant: str = SHARED_TENANT
) -> DataFrame:
    """Find references whose ``target`` exists in neither the target tenant nor the shared tenant."""
    targets = resources.select(
        col("tenant").alias("target_tenant"), resource_reference().alias("target")
    )
    shared_targets = targets.filter(col("target_tenant") == shared_tenant).select(
        "target"
    )
    unmatched = lookup_join(
        explode_references(resources, *RESOURCE_KEY),
        targets,
        targets.columns,
        "left_anti",
    )
    return lookup_join(unmatched, shared_targets, ["target"], "left_anti").select(
        *RESOURCE_KEY, "target"
    )
