"""Merge a network's provider roster into the provider directory.

A roster row is one provider at one office. It is matched to Practitioners by NPI, to Organizations
by name and to Locations by address. A resource is *tagged* when one of its identifier values
names the roster that lists it.

Each merge takes the result of `match_keys`, and returns every resource of its type in the store's
schema, with ``origin`` ('stored' or 'roster') and ``action``. An insert's ``resource_id`` is the
``row_id`` of its roster row.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    replace,
    struct,
    transform,
    when,
    zeroifnull,
)

from healthfeeds.functions.arrays import (
    has_value,
    length,
    or_empty,
    sorted_field,
    field_values,
)
from healthfeeds.functions.elements import (
    IdScheme,
    element,
    identifier,
    landing_id,
    listed,
    record,
    system_value,
)
from healthfeeds.functions.text import (
    ColumnOrName,
    as_id,
    folded,
    non_blank,
    recode,
    switch,
    trim_whitespace,
)
from healthfeeds.operators.columns import pinned
from healthfeeds.operators.joins import lookup_join, union_by_name
from healthfeeds.operators.mapping import (
    MappingRule,
    MappingRules,
    apply_mapping,
    get_source_columns,
)
from healthfeeds.operators.selection import keep_first
from healthfeeds.plans.resources import ROSTER, STORED
from healthfeeds.plans.stored import (
    to_stored_schema,
    cited_id,
    fhir_document,
    first_name_entry,
    identifier_ids,
    filter_by_type,
)
from healthfeeds.scratch import materialize

LOCATION = ("origin", "resource_id")

# Default mapping of roster columns to resource fields. Pass custom rules for other roster schemas.
ROSTER_MAPPING: MappingRules = {
    "npi": MappingRule("prov_npi"),
    "name_text": MappingRule("prov_name"),
    "name_family": MappingRule("prov_last_name"),
    "name_given": MappingRule("prov_first_name"),
    "name_prefix": MappingRule("prov_title"),
    "organization": MappingRule("serv_name"),
    "line": MappingRule("serv_addr_line_1"),
    "city": MappingRule("serv_city"),
    "state": MappingRule("serv_state"),
    "postal_code": MappingRule("serv_zip_cd"),
    "phone": MappingRule("appt_phone_area_cd + appt_phone_no"),
}

# Characters that the directory does not allow in organization names, and their replacements.
NAME_REPLACEMENTS = {"&": "and", "+": "plus", ",": " "}


@dataclass(frozen=True)
class Directory:
    """The directory's tenant, and the tag and source identifiers that a roster adds to resources."""

    tag: str
    tenant: str = "directory"
    source: str = "roster"

    def is_tagged(self) -> Column:
        """Return whether a resource has this roster's tag."""
        return has_value("identifiers", self.tag)

    def tag_identifier(self) -> Column:
        """Build the secondary identifier that tags a resource."""
        system = lit("directory-partner")
        return identifier(lit(self.tag), use=lit("secondary"), system=system)

    def new_identifiers(self, *resource_identifiers: Column) -> Column:
        """Build a new resource's identifiers: the given ones, then the source, then the tag."""
        source = identifier(lit(self.source), system=lit("data_source"))
        return array(*resource_identifiers, source, self.tag_identifier())


@dataclass(frozen=True)
class MatchConfig:
    """Configuration for matching roster rows to stored resources of one type."""

    roster_key: str
    roster_fields: tuple[str, ...]
    stored_keys: Callable[[], Column]
    missing_reason: str


MATCH_CONFIGS = {
    "Practitioner": MatchConfig(
        roster_key="npi",
        roster_fields=("name_text", "name_family", "name_given", "name_prefix"),
        stored_keys=identifier_ids,
        missing_reason="no_npi",
    ),
    "Organization": MatchConfig(
        roster_key="organization",
        roster_fields=(),
        stored_keys=lambda: listed(non_blank("name")),
        missing_reason="no_name",
    ),
    "Location": MatchConfig(
        roster_key="address_key",
        roster_fields=("line", "city", "state", "postal_code", "phone"),
        stored_keys=lambda: listed(folded("address.line")),
        missing_reason="no_address",
    ),
}


def clean_organization_name(name: ColumnOrName) -> Column:
    """Apply `NAME_REPLACEMENTS` to a name, without trimming or case folding."""
    for char, replacement in NAME_REPLACEMENTS.items():
        name = replace(name, lit(char), lit(replacement))
    return name


def map_roster_offices(
    roster: DataFrame, mapping: MappingRules = ROSTER_MAPPING
) -> DataFrame:
    """Trim roster columns, map them to resource fields and derive the three match keys."""
    trimmed = roster.withColumns(
        {name: trim_whitespace(name) for name in get_source_columns(roster)}
    )
    mapped = apply_mapping(
        trimmed,
        mapping,
        targets=ROSTER_MAPPING,
        keep=["row_id", "file_name"],
        null_tokens=(),
    )
    return mapped.withColumns(
        {
            "npi": as_id("npi"),
            "organization": clean_organization_name("organization"),
            "address_key": folded("line"),
        }
    )


def get_rejected_offices(offices: DataFrame, resource_type: str) -> DataFrame:
    """Return the `map_roster_offices` rows with a null match key for this type, with a ``reason``."""
    config = MATCH_CONFIGS[resource_type]
    rejected = offices.filter(isnull(config.roster_key))
    return rejected.withColumn("reason", lit(config.missing_reason))


def get_stored_match_keys(stored: DataFrame, directory: Directory) -> DataFrame:
    """Explode the directory's resources into one row per resource and ``match_key``."""
    keys_by_type = {
        name: config.stored_keys() for name, config in MATCH_CONFIGS.items()
    }
    keys = explode(switch("resource_type", keys_by_type, array()))
    return stored.filter(col("tenant") == directory.tenant).withColumn(
        "match_key", keys
    )


def match_keys(
    offices: DataFrame,
    stored: DataFrame,
    directory: Directory,
    resource_types: Collection[str],
) -> DataFrame:
    """Left-join the first roster row per resource type and ``match_key`` to its stored matches.

    Each side is read once for all ``resource_types`` and reduced to one row per key before the
    join, so a hot key causes no fan-out. ``chosen_id`` is the smallest id among the tagged matches,
    or among all matches if none is tagged.
    """
    join_keys = ["resource_type", "match_key"]
    fields = [
        name for kind in resource_types for name in MATCH_CONFIGS[kind].roster_fields
    ]

    def build_match_struct(kind: str) -> Column:
        type_fields = {
            name: name if name in MATCH_CONFIGS[kind].roster_fields else None
            for name in fields
        }
        return record(
            resource_type=lit(kind),
            match_key=MATCH_CONFIGS[kind].roster_key,
            **type_fields,
        )

    keyed = offices.select(
        "row_id", inline(array(*map(build_match_struct, resource_types)))
    )
    tagged_id = when(directory.is_tagged(), col("resource_id"))
    stored_by_key = (
        get_stored_match_keys(
            stored.filter(col("resource_type").isin(*resource_types)), directory
        )
        .groupBy(*join_keys)
        .agg(
            coalesce(F.min(tagged_id), F.min("resource_id")).alias("chosen_id"),
            count(tagged_id).alias("tagged_count"),
        )
    )
    incoming = keep_first(keyed.dropna(subset="match_key"), join_keys, ["row_id"])
    return materialize(incoming.join(stored_by_key, join_keys, "left"), "matches")


def merge_practitioners(
    matches: DataFrame, stored: DataFrame, directory: Directory
) -> DataFrame:
    """Insert unmatched NPIs, tag matched ones, and backfill missing given names.

    A name is backfilled only where exactly one tagged Practitioner has the NPI.
    """
    merge = _MergeContext(matches, stored, "Practitioner", directory)
    name = element(
        text="name_text",
        family="name_family",
        given=listed("name_given"),
        prefix=listed("name_prefix"),
    )
    npi = identifier("npi", system=lit("npi"), type_text=lit("NPI"))
    inserts = merge.inserts(
        identifiers=directory.new_identifiers(npi),
        person_names=listed(name),
        active=lit(True),
    )

    # A Practitioner may have several NPIs, so aggregate its matches to one row before joining.
    is_name_source = (col("tagged_count") == 1) & isnotnull("name_given")
    updates = merge.matches.groupBy(col("chosen_id").alias("resource_id")).agg(
        bool_or(col("tagged_count") == 0).alias("needs_tag"),
        min_by("name_given", when(is_name_source, col("row_id"))).alias("new_given"),
    )
    entry = first_name_entry()
    needs_backfill = (
        isnotnull("new_given") & entry.isNotNull() & (length(entry["given"]) == 0)
    )
    new_entry = entry.withField("given", array("new_given"))
    new_names = transform(
        "person_names", lambda x, i: when(i == 0, new_entry).otherwise(x)
    )
    tagged = merge.tag(
        merge.existing.join(updates, "resource_id", "left"), col("needs_tag")
    )
    return merge.result(
        _apply_action(tagged, "backfill", needs_backfill, person_names=new_names),
        inserts,
    )


def merge_organizations(
    matches: DataFrame, stored: DataFrame, directory: Directory
) -> DataFrame:
    """Insert unmatched names and tag matched ones. Stored names must equal the cleaned name exactly."""
    merge = _MergeContext(matches, stored, "Organization", directory)
    inserts = merge.inserts(
        identifiers=directory.new_identifiers(), name="organization", active=lit(True)
    )
    return merge.result(merge.tag_by_key(col("name")), inserts)


def merge_locations(
    matches: DataFrame, stored: DataFrame, directory: Directory
) -> DataFrame:
    """Insert unmatched addresses, tag matched ones, and delete all but the first tagged duplicate."""
    merge = _MergeContext(matches, stored, "Location", directory)
    inserts = merge.inserts(
        identifiers=directory.new_identifiers(),
        address=record(
            line="line", city="city", state="state", postal_code="postal_code"
        ),
        telecoms=listed(system_value("phone", "phone")),
        status=lit("active"),
        active=lit(True),
    )
    tagged = merge.tag_by_key(folded("address.line"))
    is_duplicate = directory.is_tagged() & (col("resource_id") != col("chosen_id"))
    return merge.result(_apply_action(tagged, "delete", is_duplicate), inserts)


def build_noop_merge(
    stored: DataFrame, resource_type: str, directory: Directory
) -> DataFrame:
    """Return the directory's resources of one type as a merge result with no changes."""
    resources = filter_by_type(stored, resource_type, directory.tenant)
    return resources.withColumns({"origin": lit(STORED), "action": lit("keep")})


def get_phone_targets(locations: DataFrame, directory: Directory) -> DataFrame:
    """Return the first tagged Location per ``address_key``, which receives that address's phones.

    ``locations`` is a merge result, keyed by ``origin`` and ``resource_id``.
    """
    tagged = locations.filter(directory.is_tagged()).select(
        folded("address.line").alias("address_key"), *LOCATION
    )
    return keep_first(tagged, ["address_key"], ["resource_id"])


def get_matched_phone_targets(matches: DataFrame) -> DataFrame:
    """Derive the phone targets for the roster's addresses directly from ``matches``.

    For these addresses, this equals `get_phone_targets` after `merge_locations`. Each target is
    the matched or newly inserted Location, so the merge need not be recomputed.
    """
    return filter_by_type(matches, "Location").select(
        col("match_key").alias("address_key"),
        when(isnull("chosen_id"), ROSTER).otherwise(STORED).alias("origin"),
        coalesce("chosen_id", "row_id").alias("resource_id"),
    )


def get_roster_phones(offices: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each distinct roster ``phone`` per target Location, with its first ``row_id``."""
    phones = (
        pinned(offices, "address_key", "phone")
        .filter(isnotnull("phone"))
        .groupBy("address_key", "phone")
        .agg(F.min("row_id").alias("row_id"))
    )
    return lookup_join(phones, targets, ["address_key"], "inner").drop("address_key")


def find_new_phones(
    offices: DataFrame, locations: DataFrame, directory: Directory
) -> DataFrame:
    """Return one row per roster phone missing from its Location. `merge_phones` appends these."""
    existing_phones = locations.select(
        *LOCATION, explode("telecoms.value").alias("phone")
    )
    roster_phones = get_roster_phones(offices, get_phone_targets(locations, directory))
    return roster_phones.join(existing_phones, existing_phones.columns, "left_anti")


def merge_phones(
    offices: DataFrame,
    locations: DataFrame,
    directory: Directory,
    targets: DataFrame | None = None,
) -> DataFrame:
    """Append new roster phones to the first tagged Location at their address.

    ``locations`` is a merge result; ``phones_added`` is added to it. Duplicates and addresses
    without a target are dropped before ``collect_list``, so it only collects phones that end up in
    the Location's telecoms. Pass ``targets`` (see `get_phone_targets`) if already computed.
    """
    roster_phones = (
        get_roster_phones(offices, targets or get_phone_targets(locations, directory))
        .groupBy(*LOCATION)
        .agg(
            sorted_field(collect_list(struct("row_id", "phone")), "phone").alias(
                "phones"
            )
        )
    )
    new_phones = array_except(or_empty("phones"), field_values("telecoms"))
    appended = concat(
        or_empty("telecoms"),
        transform("phones", lambda phone: system_value("phone", phone)),
    )
    telecoms = when(col("phones_added") > 0, appended).otherwise(col("telecoms"))
    return (
        locations.join(roster_phones, list(LOCATION), "left")
        .withColumn("phones", new_phones)
        .withColumn("phones_added", array_size("phones"))
        .withColumn("telecoms", telecoms)
        .drop("phones")
    )


MERGE_FUNCTIONS = {
    "Practitioner": merge_practitioners,
    "Organization": merge_organizations,
    "Location": merge_locations,
}
PHONES_STEP = "phones"
MERGE_STEPS = (*MERGE_FUNCTIONS, PHONES_STEP)


def merge_all(
    offices: DataFrame,
    stored: DataFrame,
    directory: Directory,
    steps: Collection[str] = MERGE_STEPS,
) -> DataFrame:
    """Run the selected merge steps, with phones last so new and newly tagged Locations get theirs.

    Deleted Locations remain in the result, with action 'delete'.
    """
    resource_types = [name for name in steps if name != PHONES_STEP]
    matches = (
        match_keys(offices, stored, directory, resource_types)
        if resource_types
        else None
    )
    merged = {
        name: MERGE_FUNCTIONS[name](matches, stored, directory)
        for name in resource_types
    }
    if PHONES_STEP in steps:
        locations = merged.get("Location") or build_noop_merge(
            stored, "Location", directory
        )
        targets = get_matched_phone_targets(matches) if "Location" in merged else None
        merged["Location"] = merge_phones(offices, locations, directory, targets)
    phones_added = zeroifnull("phones_added") if PHONES_STEP in steps else lit(0)
    return union_by_name(merged.values()).withColumn("phones_added", phones_added)


def changed(merged: DataFrame) -> DataFrame:
    """Filter the result of `merge_all` to inserted, updated and deleted resources."""
    return merged.filter((col("action") != "keep") | (col("phones_added") > 0))


def build_remote_changes(
    merged: DataFrame, id_scheme: IdScheme = landing_id
) -> DataFrame:
    """Convert the `changed` resources to creates, updates and deletes for a remote store."""
    stored_id = cited_id(merged)
    new_id = switch(
        "resource_type",
        {name: id_scheme(name, "resource_id") for name in MERGE_FUNCTIONS},
        stored_id,
    )
    method = recode("action", {"insert": "create", "delete": "delete"}, lit("update"))
    return (
        changed(merged)
        .withColumn("id", when(col("origin") == ROSTER, new_id).otherwise(stored_id))
        .select(
            "origin",
            col("resource_id").alias("origin_id"),
            "tenant",
            "resource_type",
            method.alias("method"),
            "id",
            when(col("action") != "delete", fhir_document("id")).alias("document"),
        )
    )


class _MergeContext:
    """Shared merge state and helpers: the stored resources of one type and their roster matches."""

    def __init__(
        self, matches: DataFrame, stored: DataFrame, kind: str, directory: Directory
    ):
        self._kind = kind
        self._key = MATCH_CONFIGS[kind].roster_key
        self._directory = directory
        self.existing = build_noop_merge(stored, kind, directory)
        self.matches = filter_by_type(matches, kind).withColumnRenamed(
            "match_key", self._key
        )

    def inserts(self, **fields: ColumnOrName) -> DataFrame:
        """Build a new resource for each unmatched roster key."""
        return to_stored_schema(
            self.matches.filter(isnull("chosen_id")),
            resource_id="row_id",
            tenant=lit(self._directory.tenant),
            resource_type=lit(self._kind),
            **fields,
        ).withColumns({"origin": lit(ROSTER), "action": lit("insert")})

    def tag(self, resources: DataFrame, condition: Column) -> DataFrame:
        """Append the roster's tag to the resources that satisfy ``condition``."""
        with_tag = concat(
            or_empty("identifiers"), array(self._directory.tag_identifier())
        )
        return _apply_action(resources, "tag", condition, identifiers=with_tag)

    def tag_by_key(self, join_key: Column) -> DataFrame:
        """Join single-key resources to their ``chosen_id`` and tag the chosen one if untagged."""
        lookup = self.matches.select(self._key, "chosen_id", "tagged_count")
        matched = lookup_join(
            self.existing.withColumn(self._key, join_key), lookup, [self._key]
        )
        is_chosen = col("resource_id") == col("chosen_id")
        return self.tag(matched, is_chosen & (col("tagged_count") == 0))

    def result(self, updated: DataFrame, inserts: DataFrame) -> DataFrame:
        """Drop temporary columns from the stored resources and union them with the inserts."""
        return union_by_name([updated.select(*self.existing.columns), inserts])


def _apply_action(
    resources: DataFrame, action: str, condition: Column, **updates: Column
) -> DataFrame:
    """Set ``action`` and apply ``updates`` on the resources that satisfy ``condition``."""
    updates["action"] = lit(action)
    return resources.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )
