"""Transform a broker's coverage and plan files into Coverage and InsurancePlan resources.

A mapping sheet is applied to the files first, and the target names below come from that sheet.
A numeric suffix gives the index of the identifier or extension to populate; index 0 has no suffix.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    flatten,
    isnotnull,
    isnull,
    lit,
    nvl,
    transform,
    when,
)

from healthfeeds.functions.arrays import compact, distinct_non_null
from healthfeeds.functions.dates import as_iso_date, format_month_first, start_of_day
from healthfeeds.functions.documents import resource_document
from healthfeeds.functions.elements import (
    IdScheme,
    element,
    identifier,
    landing_id,
    link,
    listed,
    period,
    record,
    texts,
)
from healthfeeds.functions.text import (
    ColumnOrName,
    as_id,
    as_integer,
    as_money,
    first_matching_reason,
    folded,
    recode,
)
from healthfeeds.operators.combinations import CombinationIndex
from healthfeeds.operators.joins import lookup_join, union_by_name
from healthfeeds.operators.mapping import MappingRules, apply_mapping
from healthfeeds.plans.stored import (
    to_stored_schema,
    nested_identifiers,
    filter_by_type,
)
from healthfeeds.schemas import SHARED_TENANT

COVERAGE_FEED = "coverage"
PLAN_FEED = "plan"
PROCESSED = "processed"
UNPROCESSED = "unprocessed"

# Maps the broker's application statuses to FHIR statuses. Unmapped values pass through unchanged.
COVERAGE_STATUSES = {
    "Active": "active",
    "Approved": "active",
    "Cancelled": "cancelled",
    "Draft": "draft",
    "Pending": "draft",
    "pending": "draft",
    "Entered-in-error": "entered-in-error",
    "Declined": "entered-in-error",
    "declined": "entered-in-error",
}

# Medicare Advantage and Medicare drug plans are identified by their CMS plan id.
MEDICARE_ADVANTAGE = "MA"
MEDICARE_PLAN_TYPES = (MEDICARE_ADVANTAGE, "MD")

# Parsers for the columns of the broker's files that are not plain text.
COLUMN_PARSERS = {
    "transaction_id": as_id,
    "pid": as_id,
    "csr_tier": as_integer,
    "premium": as_money,
    "birth_date": as_iso_date,
    "effective_date": as_iso_date,
    "end_date": as_iso_date,
}

# Patient array columns used for name matching. A row must match one value in each.
NAME_KEYS = ("_contact", "_family", "_given")

# Target columns used to match a coverage row to its patient.
PERSON_TARGETS = ("pid", "first_name", "last_name", "email", "phone")

_LINEAGE_COLUMNS = ("row_id", "feed", "file_name")
_EXTENSION_SUFFIXES = ("", *"1234567")
_BIRTH_DATE_TARGET = "extension_valueString1"

COVERAGE_TARGETS = (
    *(f"identifier_type_text{suffix}" for suffix in ("", *"124")),
    *(f"identifier_value{suffix}" for suffix in ("", *"1234")),
    *(f"extension_url{suffix}" for suffix in _EXTENSION_SUFFIXES),
    *(f"extension_valueString{suffix}" for suffix in _EXTENSION_SUFFIXES),
    *"""
    identifier_use3 identifier_system3 status type_coding_code type_coding_display period_start
    period_end class_type_text class_name cms_plan_id plan_id
    """.split(),
    *PERSON_TARGETS,
)

PLAN_TARGETS = tuple("""
    identifier_type_text identifier_type_text1 identifier_value1 identifier_use2
    identifier_system2 identifier_value2 type_text cms_plan_id plan_id name extension_url
    extension_valueString period_start plan_identifier_value
    """.split())


@dataclass(frozen=True)
class Broker:
    """Tenant and tagging configuration for a broker's resources.

    Attributes:
        tenant: The tenant that holds the broker's patients, plans and coverages.
        source_tag: The identifier value that tags a coverage as coming from the broker.
        insurer: The insurer name recorded on a finalized enrollment.
        quote_site: The base URL for quote links.
        person_tenant: The shared tenant in which applicants without an id are looked up by name.
        placeholder_given: With ``placeholder_family``, the name of the placeholder Patient in
            ``person_tenant`` that unmatched rows are linked to.
    """

    tenant: str = "broker"
    source_tag: str = "BROKER"
    insurer: str = "broker"
    quote_site: str = "https://quotes.example"
    person_tenant: str = SHARED_TENANT
    placeholder_given: str = "broker"
    placeholder_family: str = "unmatched patients"


def filter_by_feed(df: DataFrame, feed: str) -> DataFrame:
    """Return the rows that belong to the given feed."""
    return df.filter(col("feed") == feed)


def patient_name_keys() -> dict[str, Column]:
    """Return a stored Patient's `NAME_KEYS`: normalized contacts, family names and given names."""
    arrays = {
        "_contact": "telecoms.value",
        "_family": "person_names.family",
        "_given": flatten(array_compact("person_names.given")),
    }
    return {
        name: distinct_non_null(transform(values, folded))
        for name, values in arrays.items()
    }


def row_name_keys() -> dict[str, Column]:
    """Return the lookup value for each of the `NAME_KEYS` of a mapped row without a ``pid``."""
    return {
        "_contact": folded(coalesce("email", "phone")),
        "_family": folded("last_name"),
        "_given": when(isnull("pid"), folded("first_name")),
    }


def row_patient_number() -> Column:
    """Parse a mapped row's ``pid`` as a numeric Patient id."""
    return as_id("pid").try_cast("bigint")


def is_placeholder(broker: Broker) -> Column:
    """Check whether a stored Patient is a placeholder for unmatched rows."""
    name_keys = patient_name_keys()
    return (
        (col("tenant") == broker.person_tenant)
        & array_contains(name_keys["_family"], folded(lit(broker.placeholder_family)))
        & array_contains(name_keys["_given"], folded(lit(broker.placeholder_given)))
    )


@dataclass(frozen=True)
class PatientIndex:
    """An index for matching a broker's rows to Patients by name or id, with a placeholder fallback.

    ``own`` holds the numeric Patient ids (``holder``) in the broker's tenant. The ``text_id``
    column is present in both ``by_name`` and ``own``, or in neither.
    """

    by_name: CombinationIndex
    own: DataFrame

    @classmethod
    def of(cls, stored: DataFrame, broker: Broker = Broker()) -> Self:
        """Build the index from the store. Names and contacts are normalized once and reused."""
        id_columns = [
            col("resource_id").alias("holder"),
            *{"text_id"}.intersection(stored.columns),
        ]
        shared_patients = filter_by_type(
            stored, "Patient", broker.person_tenant
        ).select(
            *id_columns,
            is_placeholder(broker).alias("is_placeholder"),
            *(values.alias(name) for name, values in patient_name_keys().items()),
        )
        broker_patients = filter_by_type(stored, "Patient", broker.tenant).select(
            *id_columns
        )
        return cls(CombinationIndex.of(shared_patients, NAME_KEYS), broker_patients)

    def with_own(self, df: DataFrame) -> DataFrame:
        """Add ``_own``, the id of the Patient matching ``pid``. Text ids must match exactly."""
        numeric_ids = (
            self.own.filter(isnull("text_id")) if self._has_text_ids else self.own
        )
        by_numeric_id = numeric_ids.selectExpr("holder AS _pid", "holder AS _own")
        joined = lookup_join(
            df.withColumn("_pid", row_patient_number()), by_numeric_id, ["_pid"]
        )
        if not self._has_text_ids:
            return joined
        by_text_id = self.own.selectExpr("text_id AS pid", "holder AS _spelled")
        return lookup_join(joined, by_text_id, ["pid"]).withColumn(
            "_own", nvl("_spelled", "_own")
        )

    def with_cited_ids(self, matched: DataFrame) -> DataFrame:
        """Add ``cited_id``, the id used in references to the Patient with a row's ``patient_id``."""
        patient_id = col("patient_id").cast("string")
        if not self._has_text_ids:
            return matched.withColumn("cited_id", patient_id)
        text_ids = union_by_name([self.by_name.holders, self.own]).selectExpr(
            "holder AS patient_id", "text_id"
        )
        joined = lookup_join(matched, text_ids.dropna().distinct(), ["patient_id"])
        return joined.withColumn("cited_id", coalesce("text_id", patient_id)).drop(
            "text_id"
        )

    def placeholder(self) -> Column:
        """Return the lowest placeholder id as a scalar subquery, or null if there is none."""
        return (
            self.by_name.holders.filter("is_placeholder").agg(F.min("holder")).scalar()
        )

    @property
    def _has_text_ids(self) -> bool:
        return "text_id" in self.own.columns


def match_patients(df: DataFrame, patients: PatientIndex) -> DataFrame:
    """Add ``patient_id``, its ``cited_id`` and the ``match_method`` to mapped coverage rows.

    Rows with a ``pid`` are matched on it alone. Other rows are matched on given name, family name
    and contact (email, falling back to phone). Unmatched rows are linked to the placeholder.
    """
    joined = patients.with_own(
        patients.by_name.look_up(df.withColumns(row_name_keys()))
    )
    match_methods = {"pid": isnotnull("_own"), "name": isnotnull("first_holder")}
    matched = joined.select(
        *df.columns,
        coalesce("_own", "first_holder", patients.placeholder()).alias("patient_id"),
        first_matching_reason(match_methods, "placeholder").alias("match_method"),
    )
    return patients.with_cited_ids(matched)


def map_coverage_rows(df: DataFrame, rules: Mapping[str, MappingRules]) -> DataFrame:
    """Filter to coverage rows and map them to all `COVERAGE_TARGETS`."""
    return _map_feed_rows(df, rules, COVERAGE_FEED, COVERAGE_TARGETS)


def has_bad_birth_date() -> Column:
    """Check for a missing or invalid birth date, which rejects a row regardless of its patient."""
    return as_iso_date(_BIRTH_DATE_TARGET).isNull()


def validate_coverages(
    df: DataFrame, rules: Mapping[str, MappingRules], patients: PatientIndex
) -> DataFrame:
    """Map and match the coverage rows, and assign each exactly one ``outcome`` and ``reason``.

    A link to the placeholder is only a warning: the row is processed, with reason 'placeholder'.
    """
    failures = {
        "bad_birth_date": has_bad_birth_date(),
        "no_patient": isnull("patient_id"),
    }
    warnings = {"placeholder": col("match_method") == "placeholder"}
    outcome = when(col("reason").isin(*failures), UNPROCESSED).otherwise(PROCESSED)
    return (
        match_patients(map_coverage_rows(df, rules), patients)
        .withColumn("reason", first_matching_reason(failures | warnings, "ok"))
        .withColumn("outcome", outcome)
    )


def coverage_fields(id_scheme: IdScheme = landing_id) -> dict[str, Column]:
    """Return the Coverage field expressions for a row from `validate_coverages`."""
    return {
        "id": id_scheme("Coverage", "row_id"),
        "identifiers": _coverage_identifiers(),
        "status": recode("status", COVERAGE_STATUSES, "status"),
        "extensions": array(*map(_coverage_extension, _EXTENSION_SUFFIXES)),
        "type_coding_code": col("type_coding_code"),
        "type_coding_display": col("type_coding_display"),
        "period_start": col("period_start"),
        "period_end": col("period_end"),
        "class_value": _plan_id("class_type_text"),
        "class_name": col("class_name"),
        "class_type_text": col("class_type_text"),
        "beneficiary": link("Patient", "cited_id"),
    }


def coverages(
    validated: DataFrame, id_scheme: IdScheme = landing_id, *extra_columns: Column
) -> DataFrame:
    """Build one Coverage per processed row from `validate_coverages`, plus any ``extra_columns``."""
    return validated.filter(col("outcome") == PROCESSED).select(
        "row_id",
        *(value.alias(name) for name, value in coverage_fields(id_scheme).items()),
        *extra_columns,
    )


def build_insurance_plans(
    df: DataFrame, rules: Mapping[str, MappingRules], id_scheme: IdScheme = landing_id
) -> DataFrame:
    """Build one InsurancePlan per plan row. No rows are rejected."""
    identifiers = array(
        identifier(_plan_id("type_text"), type_text="identifier_type_text"),
        _typed_identifier("1"),
        _source_identifier("2"),
    )
    return _map_feed_rows(df, rules, PLAN_FEED, PLAN_TARGETS).select(
        "row_id",
        id_scheme("InsurancePlan", "row_id").alias("id"),
        identifiers.alias("identifiers"),
        col("type_text").alias("plan_type"),
        "name",
        array(record(url="extension_url", value="extension_valueString")).alias(
            "extensions"
        ),
        "period_start",
        col("plan_identifier_value").alias("plan_identifier"),
    )


def searchable(
    new_plans: DataFrame,
    new_coverages: DataFrame,
    run_date: date,
    broker: Broker = Broker(),
) -> DataFrame:
    """Convert `build_insurance_plans` and `coverages` output to the stored schema, keyed by ``row_id``."""
    common_fields = {
        "resource_id": "row_id",
        "tenant": lit(broker.tenant),
        "last_updated": start_of_day(run_date),
        "identifiers": "identifiers",
        "extensions": "extensions",
        "period_start": "period_start",
    }
    plan_resources = to_stored_schema(
        new_plans,
        **common_fields,
        resource_type=lit("InsurancePlan"),
        name="name",
        type_code="plan_type",
    )
    coverage_resources = to_stored_schema(
        new_coverages,
        **common_fields,
        resource_type=lit("Coverage"),
        status="status",
        type_code="type_coding_code",
        class_value="class_value",
        period_end="period_end",
        beneficiary="beneficiary",
    )
    return plan_resources.unionByName(coverage_resources)


def to_fhir_coverages(
    flat_coverages: DataFrame, broker: Broker = Broker(), *extra_columns: str
) -> DataFrame:
    """Nest `coverages` output as FHIR. The patient is beneficiary, subscriber and policy holder."""
    patient = record(reference="beneficiary")
    plan_type = element(code="type_coding_code", display="type_coding_display")
    plan = element(
        name="class_name", type=element(text="class_type_text"), value="class_value"
    )
    return flat_coverages.select(
        *_common_fhir_fields(broker),
        *(
            patient.alias(role)
            for role in ("beneficiary", "subscriber", "policy_holder")
        ),
        "status",
        element(coding=listed(plan_type)).alias("type"),
        period("period_start", "period_end").alias("period"),
        listed(plan).alias("class"),
        *extra_columns,
    )


def to_fhir_plans(flat_plans: DataFrame, broker: Broker = Broker()) -> DataFrame:
    """Nest `build_insurance_plans` output as FHIR."""
    return flat_plans.select(
        *_common_fhir_fields(broker),
        texts("plan_type").alias("type"),
        "name",
        element(start="period_start").alias("period"),
        listed(element(identifier=listed(element(value="plan_identifier")))).alias(
            "plan"
        ),
    )


def documents(
    validated: DataFrame,
    plans: DataFrame,
    id_scheme: IdScheme,
    broker: Broker = Broker(),
) -> DataFrame:
    """Build FHIR documents from the output of `validate_coverages` and `build_insurance_plans`.

    A Coverage whose patient was not matched by id references a Patient in the shared tenant.
    """
    referenced_tenant = when(col("match_method") != "pid", broker.person_tenant)
    flat_coverages = coverages(
        validated, id_scheme, referenced_tenant.alias("cited_tenant")
    )
    resources = {
        "Coverage": to_fhir_coverages(flat_coverages, broker, "cited_tenant"),
        "InsurancePlan": to_fhir_plans(plans, broker),
    }

    def serialize(resource_type: str, df: DataFrame) -> DataFrame:
        fields = {
            name: name for name in df.drop("row_id", "tenant", "cited_tenant").columns
        }
        document = resource_document(df, resource_type, fields).alias("document")
        metadata_columns = df.drop(*fields).columns
        return df.select(
            *metadata_columns, "id", lit(resource_type).alias("resource_type"), document
        )

    return union_by_name(serialize(*item) for item in resources.items()).withColumn(
        "searchable", lit(True)
    )


def get_row_outcomes(df: DataFrame, validated: DataFrame) -> DataFrame:
    """Return ``outcome`` and ``reason`` for rows of any feed, given their `validate_coverages` output."""
    is_plan = col("feed") == PLAN_FEED
    other_outcomes = df.filter(col("feed") != COVERAGE_FEED).select(
        *_LINEAGE_COLUMNS,
        when(is_plan, PROCESSED).otherwise(UNPROCESSED).alias("outcome"),
        when(is_plan, "ok").otherwise("unknown_feed").alias("reason"),
    )
    return validated.select(*other_outcomes.columns).unionByName(other_outcomes)


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count each file's rows by outcome and reason, and add the file's total row count."""
    counts = outcomes.groupBy("feed", "file_name", "outcome", "reason").agg(
        count("*").alias("row_count")
    )
    file_window = Window.partitionBy("feed", "file_name")
    return counts.withColumn("file_rows", F.sum("row_count").over(file_window))


def _map_feed_rows(
    df: DataFrame, rules: Mapping[str, MappingRules], feed: str, targets: Sequence[str]
) -> DataFrame:
    return apply_mapping(
        filter_by_feed(df, feed),
        rules.get(feed, {}),
        targets=targets,
        keep=_LINEAGE_COLUMNS,
    )


def _plan_id(plan_type_column: str) -> Column:
    is_medicare = col(plan_type_column).isin(*MEDICARE_PLAN_TYPES)
    return when(is_medicare, col("cms_plan_id")).otherwise(col("plan_id"))


def _typed_identifier(suffix: str) -> Column:
    return identifier(
        f"identifier_value{suffix}", type_text=f"identifier_type_text{suffix}"
    )


def _source_identifier(suffix: str) -> Column:
    return identifier(
        f"identifier_value{suffix}",
        use=f"identifier_use{suffix}",
        system=f"identifier_system{suffix}",
    )


def _coverage_identifiers() -> Column:
    """Build the identifiers. Medicare Advantage adds a Medicare id, replacing a missing policy number."""
    transaction, policy, carrier, medicare = map(_typed_identifier, ("", "1", "2", "4"))
    source = _source_identifier("3")
    is_advantage = col("type_coding_code") == MEDICARE_ADVANTAGE
    has_policy = isnotnull("identifier_value1")
    policy_or_medicare = when(is_advantage & ~has_policy, medicare).otherwise(policy)
    return compact(
        transaction,
        policy_or_medicare,
        carrier,
        source,
        when(is_advantage & has_policy, medicare),
    )


def _coverage_extension(suffix: str) -> Column:
    value = f"extension_valueString{suffix}"
    if value == _BIRTH_DATE_TARGET:
        value = format_month_first(as_iso_date(value))
    return record(url=f"extension_url{suffix}", value=value)


def _common_fhir_fields(broker: Broker) -> list[ColumnOrName]:
    def to_fhir_extension(entry: Column) -> Column:
        return record(url=entry["url"], value_string=entry["value"])

    return [
        "row_id",
        lit(broker.tenant).alias("tenant"),
        "id",
        nested_identifiers().alias("identifier"),
        transform("extensions", to_fhir_extension).alias("extension"),
    ]
