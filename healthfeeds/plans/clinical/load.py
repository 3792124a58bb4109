"""Validate clinical rows, resolve their links and build FHIR resources.

Rows have ``row_id``, ``tenant`` and ``feed`` in addition to their feed columns. Any number of feeds
and tenants may be unioned into one DataFrame; they are then validated in one scan and one join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    when,
)

from healthfeeds.functions.documents import resource_document
from healthfeeds.functions.elements import record
from healthfeeds.functions.text import (
    as_id,
    first_matching_reason,
    non_blank,
    null_string,
    recode,
    switch,
    to_column,
)
from healthfeeds.operators.dealing import range_partition, partitioned_lookup
from healthfeeds.operators.joins import union_by_name
from healthfeeds.plans.clinical.feed import Feed, Fields, ResourceLink, Source
from healthfeeds.plans.resources import CHILD, ISSUER, MAIN
from healthfeeds.plans.stored import cited_id, build_identifier_index

LINK_KEY = ("tenant", "resource_type", "link_key")


def normalize_feed_columns(df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add missing feed columns as nulls and convert blank values to null."""
    existing_columns = set(df.columns)
    feed_columns = dict.fromkeys(name for feed in feeds for name in feed.cells)
    return df.withColumns(
        {
            name: non_blank(name) if name in existing_columns else null_string()
            for name in feed_columns
        }
    )


def index_batch_links(df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the ``first_row_id`` per link key among accepted rows that provide a link target."""
    provider_feeds = [feed for feed in feeds if feed.provides]
    accepted_df = normalize_feed_columns(df, provider_feeds).filter(
        col("feed").isin([feed.name for feed in provider_feeds])
        & _feed_rejection_reason(provider_feeds).isNull()
    )
    keyed_df = _with_link_key(
        accepted_df, {feed.name: feed.provides for feed in provider_feeds}
    )
    return keyed_df.groupBy(*LINK_KEY).agg(F.min("row_id").alias("first_row_id"))


def validate_rows(
    df: DataFrame,
    feeds: Sequence[Feed],
    stored_df: DataFrame | None,
    source: Source = Source(),
    count: int = 0,
) -> DataFrame:
    """Add a ``rejection`` reason to each row (null if accepted) and resolve its link.

    ``linked_id`` identifies the stored resource matching the row's link key, falling back to one
    provided by another of these feeds; ``linked_new`` flags the fallback. ``stored_df`` is required
    only for feeds with links. Pass the row ``count`` to join large inputs in bounded partitions.
    """
    validated_df = normalize_feed_columns(df, feeds).withColumn(
        "rejection", _feed_rejection_reason(feeds)
    )
    links = {feed.name: feed.links_to for feed in feeds if feed.links_to}
    if not links:
        return validated_df.withColumns(
            {"linked_id": null_string(), "linked_new": lit(False)}
        )

    resource_types = sorted({link.resource_type for link in links.values()})
    index_df = build_identifier_index(
        stored_df.filter(col("resource_type").isin(resource_types))
    )
    new_id = null_string()
    if any(feed.provides in links.values() for feed in feeds):
        index_df = index_df.join(index_batch_links(df, feeds), list(LINK_KEY), "full")
        ids_by_type = {
            name: source.ids(name, "first_row_id") for name in resource_types
        }
        new_id = switch("resource_type", ids_by_type, new_id)
    targets_df = index_df.select(
        *LINK_KEY,
        coalesce(cited_id(index_df), new_id).alias("linked_id"),
        isnull("resource_id").alias("linked_new"),
    )
    reasons_by_type = {name: f"unknown_{name.lower()}" for name in resource_types}
    unmatched_reason = when(
        isnull("linked_id"), recode("resource_type", reasons_by_type)
    )
    result_columns = {
        "rejection": coalesce("rejection", unmatched_reason),
        "linked_new": col("linked_new").eqNullSafe(True),
    }
    linked_df = partitioned_lookup(
        _with_link_key(validated_df, links), count, targets_df, LINK_KEY, "row_id"
    )
    return linked_df.withColumns(result_columns).drop("resource_type", "link_key")


def prepare_accepted_rows(
    validated_df: DataFrame,
    feed: Feed,
    stored_df: DataFrame | None,
    source: Source = Source(),
) -> DataFrame:
    """Filter `validate_rows` output to a feed's accepted rows and run its prepare step, if any."""
    accepted_df = validated_df.filter((col("feed") == feed.name) & isnull("rejection"))
    return feed.prepare(accepted_df, stored_df, source) if feed.prepare else accepted_df


def build_records(
    df: DataFrame, feed: Feed, stored_df: DataFrame | None, source: Source = Source()
) -> DataFrame:
    """Validate a single feed in isolation and build one record per accepted row."""
    validated_df = validate_rows(
        df.filter(col("feed") == feed.name), [feed], stored_df, source
    )
    return _select_fields(
        prepare_accepted_rows(validated_df, feed, stored_df, source),
        _record_fields(feed, source),
    )


def resource_fields(feed: Feed, source: Source = Source()) -> dict[str, Fields]:
    """Return a feed's field expressions by resource type, with the main resource first."""
    main_fields = _record_fields(feed, source)
    main_fields.setdefault("identifier", array(source.identifier()))
    children = feed.split(main_fields)
    return {feed.resource_type: main_fields, **children}


def resources(
    accepted_df: DataFrame, feed: Feed, source: Source = Source()
) -> dict[str, DataFrame]:
    """Build nested resources from one feed's `prepare_accepted_rows` output, keyed by type."""
    return {
        resource_type: _select_fields(accepted_df, fields).filter(isnotnull("id"))
        for resource_type, fields in resource_fields(feed, source).items()
    }


def documents(
    validated_df: DataFrame,
    feeds: Sequence[Feed],
    stored_df: DataFrame | None,
    source: Source = Source(),
    count: int = 0,
) -> DataFrame:
    """Build one FHIR JSON document per resource, including children, from the accepted rows.

    ``role`` is 'main', 'child', or 'issuer' for an Organization that invoices share. Feeds that
    need no further store lookups share a single pass over the rows. Pass the row ``count`` to range
    partition that pass, so each task builds a bounded number of documents of few types and tenants.
    """
    simple_feeds = [feed for feed in feeds if not feed.prepare]
    max_documents = count * (
        1 + max((feed.children_per_row for feed in simple_feeds), default=0)
    )
    accepted_df = validated_df.filter(isnull("rejection"))
    passes = [
        (
            range_partition(accepted_df, max_documents, "feed", "tenant", "row_id"),
            simple_feeds,
        )
    ]
    passes += [
        (prepare_accepted_rows(validated_df, f, stored_df, source), [f])
        for f in feeds
        if f.prepare
    ]
    return union_by_name(
        _build_documents(df, pass_feeds, source)
        for df, pass_feeds in passes
        if pass_feeds
    )


def summarize_load(validated_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Aggregate load counts per tenant and feed. Created invoice issuers are not counted."""
    is_accepted = isnull("rejection")
    resources_per_row = {feed.name: 1 + feed.children_per_row for feed in feeds}
    return validated_df.groupBy("tenant", "feed").agg(
        F.count("*").alias("total_rows"),
        count_if(is_accepted).alias("processed"),
        count_if(~is_accepted).alias("unprocessed"),
        count_if(is_accepted & col("linked_new")).alias("linked_new"),
        (count_if(is_accepted) * recode("feed", resources_per_row, lit(0))).alias(
            "resources_written"
        ),
    )


def _build_documents(
    accepted_df: DataFrame, feeds: Sequence[Feed], source: Source
) -> DataFrame:
    def build_entry(feed: Feed, resource_type: str, fields: Fields) -> Column:
        role = (
            MAIN
            if resource_type == feed.resource_type
            else CHILD if feed.children_per_row else ISSUER
        )
        metadata = {
            "resource_type": lit(resource_type),
            "role": lit(role),
            "id": fields["id"],
        }
        return record(
            **metadata, document=resource_document(accepted_df, resource_type, fields)
        )

    entries_by_feed = {
        feed.name: array(
            *(
                build_entry(feed, *resource)
                for resource in resource_fields(feed, source).items()
            )
        )
        for feed in feeds
    }
    return (
        accepted_df.withColumn("made", switch("feed", entries_by_feed, array()))
        .select("tenant", "feed", "row_id", inline_outer("made"))
        .filter(isnotnull("id"))
    )


def _with_link_key(df: DataFrame, links: Mapping[str, ResourceLink]) -> DataFrame:
    """Add the ``resource_type`` and numeric ``link_key`` join keys for each feed's link."""
    types_by_feed = {feed: link.resource_type for feed, link in links.items()}
    key_columns = {link.resource_type: col(link.cell) for link in links.values()}
    return df.withColumn("resource_type", recode("feed", types_by_feed)).withColumn(
        "link_key", as_id(switch("resource_type", key_columns, null_string()))
    )


def _feed_rejection_reason(feeds: Sequence[Feed]) -> Column:
    reasons = {feed.name: first_matching_reason(feed.rejections()) for feed in feeds}
    return switch("feed", reasons, lit("unknown_feed"))


def _record_fields(feed: Feed, source: Source) -> Fields:
    return {"id": source.new_id(feed.resource_type), **feed.record(source)}


def _select_fields(df: DataFrame, fields: Fields) -> DataFrame:
    columns = (to_column(value).alias(name) for name, value in fields.items())
    return df.select("row_id", "tenant", *columns)
