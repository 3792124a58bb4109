"""The FHIR resource store: a single table holding the version history of all resources."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from healthfeeds import filesystem
from healthfeeds.functions.documents import to_camel_case_schema
from healthfeeds.functions.text import first_matching_reason
from healthfeeds.plans.resource_schemas import resource_schemas
from healthfeeds.plans.resources import BROKER, FEED, IMPORTED, MAIN, cites
from healthfeeds.plans.stored import filter_by_type
from healthfeeds.schemas import RESOURCE_ID_KEY, RESOURCE_VERSIONS, STORED_RESOURCES
from healthfeeds.scratch import materialize_summary
from healthfeeds.sinks.tables import Table

_START_PREFIX = "start."


@dataclass(frozen=True)
class ResourceStore:
    """Versioned resource store at ``root``, shared by all loads, merges, exports and deliveries.

    Each *run* appends its new versions in a single commit, partitioned by type and tenant. The
    table doubles as a change feed, and the current state is the latest version of each resource.
    Each version stores the full document alongside its search fields, so the two stay consistent
    and lookups do not need to read the document.

    Resources are referenced by their string ``id``. Each also has a numeric ``resource_id`` that
    increases across runs, so the lowest ID among several matches is the oldest.
    """

    spark: SparkSession
    root: str

    def start(self, resources_df: DataFrame, load_name: str) -> None:
        """Reset the store from a server snapshot. Rows get version 1 and don't count as changes."""
        self.claim_ids(resources_df.agg(F.max("resource_id")).first()[0], load_name)
        versions_df = self._versioned(resources_df, self.last_run(), from_server=True)
        self._table.replace(
            versions_df.withColumn("method", lit("start")), _START_PREFIX + load_name
        )

    def commit(
        self, resources_df: DataFrame, load_name: str, from_server: bool = False
    ) -> DataFrame:
        """Commit a run's changes, at most one per resource, and return the stored rows.

        A row read from the store still has its ``version`` and is written as the next version: an
        update, or a delete if its document is null. Any other row is a create. Repeating a load is
        a no-op. Changes marked ``from_server`` are never delivered back to the server.
        """
        self._table.append(
            self._versioned(resources_df, self.run_number(load_name), from_server),
            load_name,
        )
        return self.made_by(load_name)

    def made_by(self, load_name: str) -> DataFrame | None:
        """Return the changes written by a load, or None if it has not been committed."""
        return (
            _fill_null_partition_values(self._table.written_by(load_name))
            if load_name in self.runs()
            else None
        )

    def runs(self) -> list[str]:
        """Return the load name of each run, in order. Run numbers start at 1."""
        return [
            name for name in self._table.loads() if not name.startswith(_START_PREFIX)
        ]

    def last_run(self) -> int:
        """Return the latest run number, or 0 if there are no runs."""
        return len(self.runs())

    def run_number(self, load_name: str) -> int:
        """Return a load's run number, or the next run number if it has not been committed."""
        return [*self.runs(), load_name].index(load_name) + 1

    def last_start(self) -> str | None:
        """Return the name of the load that last reset the store, if any."""
        return next(
            (
                name
                for name in self._table.loads()[::-1]
                if name.startswith(_START_PREFIX)
            ),
            None,
        )

    def state(self) -> list[str]:
        """Return a state token that changes with every commit and is empty before the first."""
        return self._table.loads()[-1:]

    def changes(self, after_run: int = 0) -> DataFrame:
        """Return all creates, updates and deletes from runs later than ``after_run``."""
        return self.history().filter(
            (col("run_no") > after_run) & (col("method") != "start")
        )

    def history(self, before: str | None = None) -> DataFrame:
        """Return all versions since the last reset, optionally as of just ``before`` a load."""
        return _fill_null_partition_values(self._table.read(before))

    def latest(self, before: str | None = None) -> DataFrame:
        """Return the latest version of each resource, including tombstones.

        Only the keys of updates and deletes are materialized, so the anti join avoids a shuffle
        when there are few of them.
        """
        versions_df = self.history(before)
        if len(self._table.loads()) < 2:
            return versions_df
        previous_version = (col("version") - 1).alias("version")
        superseded_df = materialize_summary(
            versions_df.filter("version > 1").select(*RESOURCE_ID_KEY, previous_version)
        )
        return versions_df.join(
            superseded_df, superseded_df.columns, "left_anti"
        ).select(*versions_df.columns)

    def read(self, before: str | None = None) -> DataFrame:
        """Return non-deleted resources in the `healthfeeds.schemas.RESOURCE_VERSIONS` schema."""
        return self.latest(before).filter(col("method") != "delete")

    def index(self, before: str | None = None) -> DataFrame:
        """Return the resources that loads can look up and merge. See `searchable`."""
        return searchable(self.read(before))

    def stream(self, **options: str) -> DataFrame:
        """Stream versions of `searchable` resources, including ``version`` and ``method``."""
        return searchable(
            _fill_null_partition_values(self._table.stream(**options)),
            "version",
            "method",
        )

    def loaded(self, resource_type: str) -> DataFrame:
        """Return feed-generated resources of one type, parsed into that type's nested schema."""
        schema = resource_schemas(self.spark)[resource_type]
        body_schema = StructType(
            [field for field in schema if field.name not in ("row_id", "tenant")]
        )
        resources_df = filter_by_type(self.read(), resource_type).filter(
            col("origin").isin(FEED, BROKER)
        )
        parsed_df = resources_df.withColumn(
            "body",
            from_json("document", to_camel_case_schema(body_schema)).cast(body_schema),
        )
        return parsed_df.select(col("origin_id").alias("row_id"), "tenant", "body.*")

    def reserve_ids(self, load_name: str, count: int) -> int:
        """Reserve ``count`` unused IDs and return the first. A repeated load gets the same IDs."""
        next_id = 1
        for entry in filesystem.list_folders(
            self.spark, filesystem.join(self.root, "ids")
        ):
            start_id, end_id, owner = entry.split("-", 2)
            if owner == filesystem.segment(load_name):
                return int(start_id)
            next_id = max(next_id, int(end_id))
        self._record_ids(next_id, next_id + count, load_name)
        return next_id

    def claim_ids(self, max_id: int | None, load_name: str) -> None:
        """Mark IDs up to ``max_id`` as used by a load so that `reserve_ids` skips them."""
        self._record_ids(0, max(max_id or 0, 0) + 1, load_name)

    @property
    def _table(self) -> Table:
        folder = filesystem.join(self.root, "versions")
        partition_cols = ["run_no", "resource_type", "tenant"]
        return Table(
            self.spark, folder, schema=RESOURCE_VERSIONS, partition_by=partition_cols
        )

    def _record_ids(self, start_id: int, end_id: int, load_name: str) -> None:
        entry = f"{start_id}-{end_id}-{filesystem.segment(load_name)}"
        filesystem.make_folder(self.spark, filesystem.join(self.root, "ids", entry))

    @staticmethod
    def _versioned(
        resources_df: DataFrame, run_no: int, from_server: bool
    ) -> DataFrame:
        method_conditions = {
            "delete": isnotnull("version") & isnull("document"),
            "update": col("method") != "delete",
        }
        return resources_df.to(StructType.fromDDL(RESOURCE_VERSIONS)).withColumns(
            {
                "run_no": lit(run_no),
                "version": zeroifnull("version") + 1,
                "method": first_matching_reason(method_conditions, "create"),
                "from_server": lit(from_server),
                "cites": cites(),
                "role": coalesce("role", lit(MAIN)),
                "searchable": coalesce("searchable", lit(True)),
            }
        )


def searchable(versions_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return searchable versions in the ``stored_resources`` schema, plus a ``text_id`` column.

    ``text_id`` is null for resources that are referenced by their numeric ID.
    """
    has_text_id = (col("origin") == IMPORTED) | (
        col("id") != col("resource_id").cast("string")
    )
    text_id = when(has_text_id, col("id")).alias("text_id")
    columns = StructType.fromDDL(STORED_RESOURCES).names
    return versions_df.filter("searchable").select(*columns, text_id, *extra_cols)


def _fill_null_partition_values(versions_df: DataFrame) -> DataFrame:
    """Restore empty tenant and resource type partition values, which Spark reads back as null."""
    return versions_df.fillna("", ["tenant", "resource_type"])
