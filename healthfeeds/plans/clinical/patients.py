"""Patient-level views of clinical rows: record summaries and dangling patient references."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from healthfeeds.functions.arrays import or_empty
from healthfeeds.functions.dates import as_iso_date
from healthfeeds.functions.elements import given, record
from healthfeeds.functions.text import as_id, non_blank
from healthfeeds.operators.joins import lookup_join
from healthfeeds.plans.clinical import FEEDS
from healthfeeds.plans.clinical.feed import PATIENT_LINK
from healthfeeds.plans.clinical.people import PATIENT
from healthfeeds.plans.stored import build_identifier_index, filter_by_type

PATIENT_LINKED_FEEDS = tuple(
    name for name, feed in FEEDS.items() if feed.links_to == PATIENT_LINK
)
PATIENT_KEY = ("tenant", "link_key")


def build_patient_index(stored_df: DataFrame) -> DataFrame:
    """Index the first stored Patient (``resource_id``) by tenant and patient number (``link_key``)."""
    return build_identifier_index(filter_by_type(stored_df, "Patient")).drop(
        "resource_type"
    )


def get_patient_linked_rows(df: DataFrame) -> DataFrame:
    """Return the rows of patient-linked feeds, with the patient number as ``link_key``."""
    linked_df = df.filter(col("feed").isin(*PATIENT_LINKED_FEEDS))
    return linked_df.withColumn("link_key", as_id(PATIENT_LINK.cell))


def find_dangling_links(df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Find referenced patient numbers missing from the store; invalid ones are grouped as ''."""
    is_reference = col("feed") != PATIENT.name
    references_df = (
        df.filter(col("feed").isin(PATIENT.name, *PATIENT_LINKED_FEEDS))
        .withColumn("link_key", as_id(PATIENT_LINK.cell))
        .groupBy(*PATIENT_KEY)
        .agg(
            count_if(is_reference).alias("row_count"),
            _collect_sorted_set(when(is_reference, col("feed"))).alias("feeds"),
            F.min(when(is_reference, col("row_id"))).alias("first_row_id"),
            bool_or(~is_reference & isnotnull("link_key")).alias("in_patient_feed"),
        )
        .filter(col("row_count") > 0)
    )
    return references_df.join(
        build_patient_index(stored_df), list(PATIENT_KEY), "left_anti"
    ).select(
        "tenant",
        coalesce("link_key", lit("")).alias("patient_key"),
        "row_count",
        "feeds",
        "first_row_id",
        "in_patient_feed",
    )


def summarize_patient_records(df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Summarize record counts, active clinical codes and latest vitals for each stored Patient.

    Rows are partially aggregated map-side, and the arrays hold only distinct feed names and
    clinical codes, so a skewed patient key adds little to the shuffle.
    """

    def when_feed(name: str, value: Column) -> Column:
        return when(col("feed") == name, value)

    active_code = when(col("status") == "active", non_blank("code"))
    vitals_date = when_feed("vitals", as_iso_date("recorded_on"))
    count_aggs = {
        "record_count": count("*"),
        "encounter_count": count_if(col("feed") == "encounter"),
    }
    array_aggs = {
        "feeds": _collect_sorted_set(col("feed")),
        "active_conditions": _collect_sorted_set(when_feed("condition", active_code)),
        "active_medications": _collect_sorted_set(when_feed("medication", active_code)),
    }
    summaries_df = (
        lookup_join(
            get_patient_linked_rows(df),
            build_patient_index(stored_df),
            PATIENT_KEY,
            "inner",
        )
        .groupBy("resource_id")
        .agg(
            *(value.alias(name) for name, value in (count_aggs | array_aggs).items()),
            F.max(given(vitals_date, record(day=vitals_date, row="row_id"))).alias(
                "vitals"
            ),
        )
    )
    patients_df = filter_by_type(stored_df, "Patient").select("resource_id", "tenant")
    return patients_df.join(summaries_df, "resource_id", "left").select(
        "resource_id",
        "tenant",
        *(zeroifnull(name).alias(name) for name in count_aggs),
        *(or_empty(name).alias(name) for name in array_aggs),
        col("vitals.day").alias("last_vitals_on"),
        col("vitals.row").alias("last_vitals_row"),
    )


def _collect_sorted_set(value: Column) -> Column:
    return sort_array(collect_set(value))
