"""Storage layout for the jobs' tables and outputs."""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from healthfeeds import filesystem
from healthfeeds.filesystem import FileInfo
from healthfeeds.schemas import (
    REGISTERED_MEMBERS,
    SERVER_IDS,
    TABLES,
    UNDELIVERED_CHANGES,
)
from healthfeeds.sinks.files import copy_once, write_once_and_read, write_once
from healthfeeds.sinks.store import ResourceStore
from healthfeeds.sinks.tables import Table
from healthfeeds.sinks.versions import Publication

# Key columns of the landing tables that jobs update in place.
_TABLE_KEYS = {"enrollments": ["sid"], "load_control": ["record_id"]}

# Each load into a landing table reserves its own range of 2**44 row IDs.
_LANDING_BITS = 44


@dataclass(frozen=True)
class Run:
    """A scheduled run. ``id`` is stable across restarts; ``date`` is the logical run date."""

    id: str
    date: date

    def load_name(self, *inputs: object) -> str:
        """Return the load ID under which this run commits the given inputs at most once."""
        return load_name(self.id, *inputs)


def load_name(prefix: str, *inputs: object) -> str:
    """Build a readable, deterministic load ID that is unique to the prefix and inputs."""
    digest = hashlib.sha256(repr((prefix, inputs)).encode()).hexdigest()[:12]
    return f"{re.sub('[^A-Za-z0-9]+', '-', prefix)}-{digest}"


def file_load(file: FileInfo) -> str:
    """Return a run-independent load ID, so that a file is processed only once."""
    return load_name(file.name, file)


def files_of(table: DataFrame) -> list[str]:
    """Return the table's sorted input files, which identify its snapshot in a load ID."""
    return sorted(table.inputFiles())


@dataclass(frozen=True)
class Workspace:
    """Job storage under ``root``, which must be on a file system accessible to every executor."""

    spark: SparkSession
    root: str

    def path(self, *names: str, **partitions: str) -> str:
        """Build a workspace path from directory names followed by ``name=value`` partitions."""
        base_path = filesystem.join(self.root, *map(filesystem.segment, names))
        return filesystem.partition(base_path, **partitions)

    def exists(self) -> bool:
        """Return whether any job has stored tables or resources in this workspace."""
        return any(
            filesystem.exists(self.spark, self.path(name))
            for name in ("tables", "store")
        )

    def table(self, name: str) -> Table:
        """Return a landing table read by the queries. For stored resources, use `store`."""
        # Without a schema, missing sheets are an error rather than an empty allow-list.
        schema = None if name == "control_sheets" else TABLES[name]
        return Table(
            self.spark, self.path("tables", name), _TABLE_KEYS.get(name, ()), schema
        )

    def land(
        self, name: str, df: DataFrame, load_id: str, id_col: str | None = None
    ) -> DataFrame:
        """Append rows from partner files to a landing table and return them as stored.

        ``id_col`` must be unique within the load and is offset to be unique across the table.
        """
        table = replace(self.table(name), schema=df.schema)
        if id_col:
            df = df.withColumn(
                id_col, df[id_col] + (len(table.loads()) << _LANDING_BITS)
            )
        table.append(df, load_id)
        return table.written_by(load_id)

    @property
    def store(self) -> ResourceStore:
        """The FHIR resource store for all tenants."""
        return ResourceStore(self.spark, self.path("store"))

    @property
    def server_ids(self) -> Table:
        """The FHIR server's ID for each delivered resource."""
        return Table(self.spark, self.path("tables", "server_ids"), schema=SERVER_IDS)

    @property
    def undelivered(self) -> Table:
        """Changes that were deferred or rejected by the server in the last delivery."""
        return Table(
            self.spark, self.path("tables", "undelivered"), schema=UNDELIVERED_CHANGES
        )

    @property
    def members(self) -> Table:
        """Plan members, with their network and remaining deductible."""
        return Table(self.spark, self.path("tables", "members"), ["start_line_id"])

    @property
    def enrollments(self) -> Table:
        """Plan enrollment applications, which are resolved by coverage records."""
        return self.table("enrollments")

    @property
    def load_control(self) -> Table:
        """Organizations, affiliates, load batches and their feeds."""
        return self.table("load_control")

    @property
    def member_registry(self) -> Table:
        """All loaded patients across tenants."""
        return Table(
            self.spark,
            self.path("tables", "member_registry"),
            schema=REGISTERED_MEMBERS,
        )

    @property
    def tenant_members(self) -> Table:
        """The member registry partitioned by tenant, so access can be granted per tenant."""
        table_path = self.path("tables", "tenant_members")
        return Table(
            self.spark, table_path, schema=REGISTERED_MEMBERS, partition_by=["tenant"]
        )

    @property
    def master_members(self) -> Table:
        """One current record per person."""
        return Table(self.spark, self.path("tables", "master_members"))

    @property
    def member_crosswalk(self) -> Table:
        """The mapping from each stored Patient to its master member."""
        return Table(self.spark, self.path("tables", "member_crosswalk"))

    @property
    def claim_ledger(self) -> Table:
        """Deduplicated claim lines with member eligibility."""
        return Table(self.spark, self.path("tables", "claim_ledger"))

    def stage(self, *names: str) -> Table:
        """Return a staging table (CSV with a header) for inspection. Each load overwrites it."""
        return Table(self.spark, self.path("stages", *names), file_format="csv")

    def publication(self, *names: str) -> Publication:
        """Return a published dataset that is versioned by date."""
        return Publication(self.spark, self.path("published", *names))

    def quarantine(self, name: str, load_id: str, rejected_df: DataFrame) -> None:
        """Quarantine a load's rejected rows as CSV with a header."""
        write_once(rejected_df, self.path("quarantine", name, load=load_id), "csv")

    def quarantine_records(self, name: str, load_id: str, df: DataFrame) -> DataFrame:
        """Quarantine unparseable records verbatim and return them."""
        return write_once_and_read(
            df, self.path("quarantine", f"{name}_records", load=load_id)
        )

    def report(self, name: str, load_id: str, df: DataFrame) -> DataFrame:
        """Write a load's report and return it as stored."""
        return write_once_and_read(df, self.path("reports", name, load=load_id))

    def write_outcomes(
        self, names: Sequence[str], run_id: str, load_id: str, df: DataFrame
    ) -> None:
        """Write source rows partitioned by ``load_outcome``. Empty outcomes get no partition."""
        output_path = self.path("outcomes", *names, run_id=run_id, load=load_id)
        write_once(df, output_path, "csv", ["load_outcome"])

    def keep_copy(self, zone: str, name: str, load_id: str, file: FileInfo) -> None:
        """Copy a loaded file to the ``archive`` or ``processed`` zone."""
        copy_once(
            self.spark, {file.path: file.name}, self.path(zone, name, load=load_id)
        )
