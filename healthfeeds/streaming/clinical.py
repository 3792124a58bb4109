"""Incrementally update patient links and arrival counts as clinical rows arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from healthfeeds import filesystem
from healthfeeds.functions.dates import utc_day, utc_hour
from healthfeeds.functions.text import first_matching_reason
from healthfeeds.jobs.lookups import PatientNumbers
from healthfeeds.operators.joins import union_by_name
from healthfeeds.plans.clinical.load import index_batch_links
from healthfeeds.plans.clinical.patients import (
    PATIENT_LINKED_FEEDS,
    get_patient_linked_rows,
)
from healthfeeds.plans.clinical.people import PATIENT
from healthfeeds.plans.resources import FEED, STORED
from healthfeeds.plans.stored import filter_by_type
from healthfeeds.sinks.indexes import HashedTable, Rollup
from healthfeeds.sinks.tables import Table
from healthfeeds.streaming.runner import run_stream, run_streams
from healthfeeds.tasks import write_concurrently

HOURLY_KEY = ("tenant", "feed", "arrival_day", "arrival_hour")

_REFERENCING_SCHEMA = "row_id bigint, tenant string, feed string, link_key string"
_LINKS_SCHEMA = f"{_REFERENCING_SCHEMA}, link string, patient_ref bigint"
_HOURLY_KEY_SCHEMA = "tenant string, feed string, arrival_day date, arrival_hour int"
_FILE_COUNTS_SCHEMA = f"{_HOURLY_KEY_SCHEMA}, file_name string, row_count bigint"
_HOURLY_COUNTS_SCHEMA = f"{_HOURLY_KEY_SCHEMA}, row_count bigint, file_count bigint"


def maintain_links(
    rows: DataFrame, resources: DataFrame, folder: str, *, every: str | None = None
) -> DataFrame:
    """Maintain the ``link`` of every row that references a patient, and return the table.

    A row links to the first matching Patient in the ``resources`` stream ('stored'), falling back
    to the first accepted patient feed row ('feed'). Unmatched rows stay 'waiting' indefinitely,
    and rows without a valid patient number are 'rejected'. When a Patient is deleted or
    renumbered, its rows are relinked to the next best match.

    Patients and rows are both indexed by patient number hash. New rows probe the patient index,
    and earlier rows are probed only for numbers whose first patient has changed. Earlier rows are
    stored in a table rather than in task state, so any number of them can wait for one patient.
    """
    spark = rows.sparkSession
    path = partial(filesystem.join, folder)
    patients = PatientNumbers(spark, path("patient_numbers"))
    reference_index = HashedTable(spark, path("citing_rows"), _REFERENCING_SCHEMA)
    links = Table(spark, path("links"), ["row_id"], _LINKS_SCHEMA)

    def update_links(
        batch: DataFrame, patient_changes: DataFrame, load_id: str
    ) -> None:
        new_rows = get_patient_linked_rows(batch).select(
            "row_id", "tenant", "feed", "link_key"
        )
        valid_rows = new_rows.dropna(subset="link_key").withColumn(
            "key_hash", patients.index.key_hash()
        )
        feed_patients = index_batch_links(batch, [PATIENT])
        update_index = partial(reference_index.append, valid_rows, load_id)
        write_concurrently(
            spark,
            update_index,
            partial(patients.update, patient_changes, load_id, feed_patients),
        )

        affected = [
            new_rows.filter(isnull("link_key")),
            patients.look_up(reference_index.written_by(load_id)),
        ]
        if not reference_index.starts_with(load_id):
            changed_keys = patients.moved_by(load_id)
            affected.append(
                patients.look_up(
                    reference_index.probe(changed_keys, before=load_id),
                    among=changed_keys,
                )
            )
        links.upsert(_with_link(union_by_name(affected)), load_id)

    relevant_rows = rows.filter(col("feed").isin(PATIENT.name, *PATIENT_LINKED_FEEDS))
    inputs = [
        relevant_rows.select("row_id", "tenant", "feed", "patient_id", "dob"),
        filter_by_type(resources, "Patient").drop(
            "person_names", "telecoms", "address", "extensions"
        ),
    ]
    run_streams(inputs, folder, update_links, every)
    return links.read().drop("link_key")


def maintain_hourly_counts(
    rows: DataFrame, folder: str, *, every: str | None = None
) -> DataFrame:
    """Maintain row and file counts per tenant, feed and UTC hour, and return the table.

    A file can arrive arbitrarily late or span micro-batches, so counts are stored for every file.
    Each micro-batch reads only its own files' counts and applies the deltas to the hourly totals,
    without rereading the other files in that hour. The streaming query itself is stateless.
    """
    spark = rows.sparkSession
    path = partial(filesystem.join, folder)
    arrival_columns = {
        "arrival_day": utc_day("modified_at"),
        "arrival_hour": utc_hour("modified_at"),
    }
    file_totals = Rollup.of_sums(
        spark, path("file_totals"), _FILE_COUNTS_SCHEMA, [*HOURLY_KEY, "file_name"]
    )
    hourly_totals = Rollup.of_sums(
        spark, path("hour_totals"), _HOURLY_COUNTS_SCHEMA, HOURLY_KEY
    )
    table = Table(spark, path("hours"), HOURLY_KEY, _HOURLY_COUNTS_SCHEMA)

    def to_deltas(file_counts: DataFrame, sign: int) -> DataFrame:
        signed_counts = {"row_count": sign * col("row_count"), "file_count": lit(sign)}
        return file_counts.withColumns(signed_counts).drop("file_name")

    def upsert_counts(batch: DataFrame, load_id: str) -> None:
        file_totals.add(batch.withColumn("row_count", lit(1)), load_id)
        hourly_totals.add(
            union_by_name(
                [
                    to_deltas(file_totals.after(load_id), 1),
                    to_deltas(file_totals.before(load_id), -1),
                ]
            ),
            load_id,
        )
        table.upsert(hourly_totals.after(load_id), load_id)

    run_stream(
        rows.withColumns(arrival_columns).select(*HOURLY_KEY, "file_name"),
        folder,
        upsert_counts,
        every,
    )
    return table.read()


def _with_link(lookup_results: DataFrame) -> DataFrame:
    patient = col("first_holder")
    conditions = {
        "rejected": isnull("link_key"),
        STORED: ~patient["is_new"],
        FEED: patient["is_new"],
    }
    link_columns = {
        "link": first_matching_reason(conditions, "waiting"),
        "patient_ref": patient["number"],
    }
    return lookup_results.withColumns(link_columns)
