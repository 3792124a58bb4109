"""Incrementally load coverages and settle enrollments as broker files and coverages arrive."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    unix_millis,
    when,
)

from healthfeeds import filesystem
from healthfeeds.errors import EmptyInputError
from healthfeeds.filesystem import FileInfo
from healthfeeds.jobs.broker import broker_inbox, load_intake
from healthfeeds.jobs.inbox import Pickup
from healthfeeds.jobs.lookups import StoredPatients, StoredPlans
from healthfeeds.operators.joins import union_by_name
from healthfeeds.operators.mapping import MappingRules
from healthfeeds.operators.selection import keep_first
from healthfeeds.plans import settlement
from healthfeeds.plans.broker import (
    COVERAGE_FEED,
    PROCESSED,
    Broker,
    coverage_fields,
    validate_coverages,
    map_coverage_rows,
)
from healthfeeds.schemas import BROKER_COLUMNS, ENROLLMENTS
from healthfeeds.scratch import local_table, materialize
from healthfeeds.sinks.indexes import Seekers
from healthfeeds.sinks.tables import Table
from healthfeeds.sources.files import stream_files
from healthfeeds.streaming.runner import run_stream
from healthfeeds.tasks import write_concurrently
from healthfeeds.workspace import Run, Workspace

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Each range of 2**16 enrollment IDs shares a partition, so a day's applications touch only a few.
_RUN_BITS, _BUCKETS = 16, 1024

# Columns stored for each coverage so that it can be settled again when another plan arrives.
_APPLICATION = """
    resource_id tenant last_updated identifiers extensions status type_code class_value period_start
""".split()


def watch_coverage_inbox(
    workspace: Workspace,
    inbox_dir: str,
    sheets: DataFrame,
    today: Callable[[], date],
    *,
    columns: tuple[str, ...] = BROKER_COLUMNS,
    broker: Broker = Broker(),
    batch_files: int = 10_000,
    every: str | None = None,
) -> None:
    """Load each new CSV file in the inbox's ``coverage`` folder once, then archive it.

    The stream carries only file names. Each micro-batch of files is read using the declared
    ``columns``, regardless of header order, and loaded the same way as in the batch job.
    It therefore sees any patients added to the store since the previous micro-batch.
    Any backlog is fully processed, ``batch_files`` at a time, to limit the file names in memory.
    Use either this stream or the batch jobs on an inbox, not both: they track files separately.
    """
    spark = workspace.spark
    inbox = broker_inbox(workspace, inbox_dir, broker)
    pattern = filesystem.join(
        filesystem.escape_glob(inbox_dir), COVERAGE_FEED, "*.csv*"
    )
    options = {"maxFilesPerTrigger": str(batch_files)}
    file_stream = stream_files(
        spark, pattern, _FILE_SCHEMA, "binaryFile", **options
    ).select("path", "_metadata.file_path", "length", unix_millis("modificationTime"))

    def load_files(listing: DataFrame, load_id: str) -> None:
        new_files = sorted(
            (FileInfo(*file) for file in listing.collect()), key=lambda f: f.path
        )
        try:
            intake = inbox.read(Pickup(load_id, load_id, new_files), columns)
        except EmptyInputError:
            pass
        else:
            load_intake(
                workspace, intake, sheets, Run(load_id, today()), broker, validate=False
            )
        inbox.archive(new_files, load_id)

    run_stream(
        file_stream,
        workspace.path("streams", broker.tenant, COVERAGE_FEED),
        load_files,
        every,
    )


def maintain_coverages(
    rows: DataFrame,
    rules: Mapping[str, MappingRules],
    resources: DataFrame,
    folder: str,
    *,
    broker: Broker = Broker(),
    every: str | None = None,
) -> DataFrame:
    """Append each landed coverage row's outcome and Coverage resource, and return the table.

    Both are stored in one row, so they are written atomically. The Coverage fields are null for
    unprocessed rows. Before each micro-batch, the patient index is updated with all new records
    from the ``resources`` stream.
    """
    spark = rows.sparkSession
    patients_dir = filesystem.join(folder, "patients")
    patients = StoredPatients(spark, filesystem.join(patients_dir, "index"), broker)
    is_processed = col("outcome") == PROCESSED
    resource_columns = [
        when(is_processed, value).alias(name)
        for name, value in coverage_fields().items()
    ]

    def build_coverages(batch: DataFrame) -> DataFrame:
        run_stream(resources, patients_dir, patients.update)
        validated = validate_coverages(
            batch, rules, patients.narrowed_to(map_coverage_rows(batch, rules))
        )
        return validated.select(
            "row_id", "file_name", "outcome", "reason", *resource_columns
        )

    table = Table(spark, filesystem.join(folder, "coverages"))
    run_stream(
        rows,
        folder,
        lambda batch, load_id: table.append(build_coverages(batch), load_id),
        every,
    )
    return (
        table.read()
        if table.loads()
        else build_coverages(local_table(spark, [], rows.schema))
    )


def maintain_enrollments(
    resources: DataFrame,
    enrollments: DataFrame,
    folder: str,
    *,
    broker: Broker = Broker(),
    every: str | None = None,
) -> DataFrame:
    """Settle enrollments from a stream of coverages and plans, and return the table.

    ``enrollments`` seeds the table on the first run. A pending enrollment is settled by its
    earliest coverage: the table records the coverage used, and an earlier one that arrives late
    replaces it. A rejected coverage is quarantined, and released when its plan arrives.

    Plans and coverages are indexed by join key hash, and new rows on each side probe the other.
    Each micro-batch reads only the enrollment partitions that its coverages reference.
    """
    spark = resources.sparkSession
    path = partial(filesystem.join, folder)
    schema = f"{ENROLLMENTS}, coverage_id bigint, last_updated timestamp, bucket bigint"
    table = Table(
        spark, path("enrollments"), ["sid", "bucket"], schema, partition_by=["bucket"]
    )
    quarantine = Table(spark, path("quarantine"), ["coverage_id", "last_updated"])
    bucket = pmod(shiftright("sid", _RUN_BITS), lit(_BUCKETS))
    seed_table = partial(
        table.replace, enrollments.withColumn("bucket", bucket), "start"
    )
    sort_key = struct("last_updated", "coverage_id")
    is_valid = isnull("reason")

    def select_applications(batch: DataFrame) -> DataFrame:
        coverages = settlement.broker_coverages(batch, broker).select(*_APPLICATION)
        return coverages.withColumns(settlement.plan_keys())

    plans = StoredPlans(spark, path("plans"), broker.tenant)
    hashes = plans.filed_hashes(), plans.asked_hashes()
    coverage_index = Seekers.like(
        select_applications(resources), path("coverages"), *hashes
    )

    def settle_enrollments(candidates: DataFrame, load_id: str) -> None:
        partition_filter = col("bucket").isin(
            candidates.agg(collect_set(bucket)).first()[0]
        )
        was_pending = isnotnull("coverage_id") | (col("status") == settlement.PENDING)
        eligible_rows = table.read(before=load_id).filter(
            partition_filter & was_pending
        )
        eligible_rows = eligible_rows.select("sid", "bucket", sort_key.alias("held"))
        earliest = keep_first(candidates.filter(is_valid), ["sid"], [sort_key])
        should_update = isnull("held.coverage_id") | (sort_key <= col("held"))
        table.upsert(earliest.join(eligible_rows, "sid").filter(should_update), load_id)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        update_index = partial(coverage_index.add, select_applications(batch), load_id)
        write_concurrently(
            spark, seed_table, update_index, partial(plans.update, batch, load_id)
        )
        affected = coverage_index.added_by(load_id)
        quarantine_filter = ~is_valid
        if (
            to_reprocess := coverage_index.concerned_by(
                plans.changed_by(load_id), load_id
            )
        ) is not None:
            affected = materialize(union_by_name([affected, to_reprocess]), "due")
            quarantine_filter = lit(True)
        candidates = materialize(
            settlement.offers(affected, plans.narrowed_to(affected), broker), "offers"
        )
        update_quarantine = partial(
            quarantine.upsert,
            candidates.filter(quarantine_filter),
            load_id,
            deleted=is_valid,
        )
        write_concurrently(
            spark, update_quarantine, partial(settle_enrollments, candidates, load_id)
        )

    broker_resources = resources.filter(col("tenant") == broker.tenant)
    coverages_and_plans = broker_resources.filter(
        col("resource_type").isin("Coverage", "InsurancePlan")
    )
    run_stream(
        coverages_and_plans.drop("person_names", "telecoms", "address"),
        folder,
        process_batch,
        every,
    )
    seed_table()
    return table.read().drop("last_updated", "bucket")
