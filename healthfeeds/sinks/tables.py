"""File-based tables that support replace, append and upsert while preserving history.

A table is a folder of numbered, immutable commits. A *full* commit is a complete snapshot; a
*delta* holds subsequent inserts, updates and deletes. Each commit records its load name, so
repeated loads are detected and skipped. Concurrent writers are not supported. Commits older than
the latest full commit are never read again and may be expired by the storage retention policy.

This is the minimal table format that the jobs need. To migrate to Delta Lake or Iceberg, only
`Table` needs to be replaced.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from healthfeeds import filesystem
from healthfeeds.errors import EmptyInputError
from healthfeeds.operators.selection import keep_last
from healthfeeds.scratch import local_table
from healthfeeds.sinks.files import write_once
from healthfeeds.sources.files import read_files, stream_files

_FULL = "full"
_DELTA = "delta"
_DELETED = "is_deleted"
_COMPACTED = "-compacted"


@dataclass(frozen=True)
class _Commit:
    folder: str
    number: int
    kind: str
    load: str


@dataclass(frozen=True)
class Table:
    """A file-based table stored at ``root``.

    Attributes:
        keys: Key columns for `upsert`, compared with null-safe equality. A table without keys
            only supports append and replace.
        schema: Allows reading the table before its first commit. Required with ``partition_by``.
        max_deltas: Number of upserts after which the table is compacted into a full commit.
    """

    spark: SparkSession
    root: str
    keys: Sequence[str] = ()
    schema: StructType | str | None = None
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    max_deltas: int = 32

    def loads(self) -> list[str]:
        """Return the names of the committed loads, oldest first."""
        return [unquote(commit.load) for commit in self._commits()]

    def base_load(self) -> str | None:
        """Return the oldest active load's name, which changes whenever the table is replaced."""
        return next(
            (unquote(commit.load) for commit in _active_commits(self._commits())), None
        )

    def replace(self, df: DataFrame, load_name: str) -> None:
        """Atomically replace the table with ``df``. Readers see the old data until it commits."""
        self._commit(df, _FULL, load_name)

    def append(self, df: DataFrame, load_name: str) -> None:
        """Append rows to a table that has no keys."""
        self._commit(df, _DELTA, load_name)

    def upsert(
        self, df: DataFrame, load_name: str, deleted: Column | None = None
    ) -> None:
        """Upsert rows by key, and delete the keys of rows where ``deleted`` is true.

        Keys must be unique in ``df``. Only these rows are written, regardless of table size.
        """
        columns = self._struct().names if self.schema else df.columns
        is_deleted = (lit(False) if deleted is None else deleted).alias(_DELETED)
        self._commit(df.select(*columns, is_deleted), _DELTA, load_name)
        if len(_active_commits(self._commits())) > self.max_deltas:
            self._commit(self.read(), _FULL, load_name + _COMPACTED)

    def written_by(self, load_name: str) -> DataFrame:
        """Return the rows committed by the given load."""
        load_commits = [
            commit
            for commit in self._commits()
            if commit.load == filesystem.segment(load_name)
        ]
        return self._load(load_commits).drop("commit", _DELETED)

    def as_replaced(self) -> DataFrame:
        """Return the snapshot written by the last `replace`, ignoring later upserts."""
        replace_commits = [
            c
            for c in self._commits()
            if c.kind == _FULL and not c.load.endswith(_COMPACTED)
        ]
        return (
            self._load(replace_commits[-1:]).drop("commit", _DELETED)
            if replace_commits
            else self.read().limit(0)
        )

    def stream(self, **options: str) -> DataFrame:
        """Stream inserted and updated rows. Compaction re-emits the table's rows."""
        root = filesystem.qualify_path(self.spark, self.root)
        filesystem.make_folder(self.spark, root)
        pattern = filesystem.escape_glob(root)
        stream_df = stream_files(
            self.spark, pattern, self._file_schema(), basePath=root, **options
        )
        return stream_df.filter(~col(_DELETED).eqNullSafe(True)).to(self._struct())

    def read(self, before: str | None = None) -> DataFrame:
        """Read the table, optionally as of just ``before`` the given load first committed."""
        cutoff_load = before and filesystem.segment(before)
        commits = _active_commits(
            list(takewhile(lambda c: c.load != cutoff_load, self._commits()))
        )
        if not commits:
            if self.schema is None:
                raise EmptyInputError(f"the table {self.root} has not been loaded yet")
            return local_table(self.spark, [], self.schema)
        deltas = [commit for commit in commits if commit.kind == _DELTA]
        if not self.keys or not deltas:
            return self._load(commits).drop("commit", _DELETED)

        changes_df = self._load(deltas)
        columns = changes_df.drop("commit", _DELETED).columns
        latest_df = (
            keep_last(changes_df, self.keys, ["commit"])
            if len(deltas) > 1
            else changes_df
        )
        upserts_df = latest_df.filter(~col(_DELETED)).select(*columns)
        if commits[0].kind == _DELTA:
            return upserts_df
        join_key = struct(*self.keys).alias("_key")
        base_df = self._load(commits[:1]).select(*columns, join_key)
        return (
            base_df.join(changes_df.select(join_key), "_key", "left_anti")
            .drop("_key")
            .unionByName(upserts_df)
        )

    def _struct(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def _file_schema(self) -> StructType:
        """Return the read schema: data columns followed by partition columns."""
        fields = self._struct().toNullable()
        file_schema = StructType(
            [field for field in fields if field.name not in self.partition_by]
        )
        file_schema.add(_DELETED, "boolean").add("commit", "string")
        return StructType([*file_schema, *(fields[name] for name in self.partition_by)])

    def _load(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = self._file_schema() if self.schema else None
        folders = [commit.folder for commit in commits]
        df = read_files(self.spark, self.root, folders, self.file_format, schema)
        return (
            df.select(*self._struct().names, _DELETED, "commit")
            if self.partition_by
            else df
        )

    def _commits(self) -> list[_Commit]:
        commits = []
        for folder in filesystem.list_folders(self.spark, self.root):
            number, kind, encoded_name = folder.removeprefix("commit=").split("-", 2)
            commits.append(_Commit(folder, int(number), kind, encoded_name))
        return commits

    def _commit(self, df: DataFrame, kind: str, load_name: str) -> None:
        commits = self._commits()
        encoded_name = filesystem.segment(load_name)
        if all(commit.load != encoded_name for commit in commits):
            number = commits[-1].number + 1 if commits else 1
            folder = filesystem.join(
                self.root, f"commit={number:09d}-{kind}-{encoded_name}"
            )
            write_once(df, folder, self.file_format, self.partition_by)


def _active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits from the latest full commit onward, or all of them if none is full."""
    return commits[
        max((i for i, c in enumerate(commits) if c.kind == _FULL), default=0) :
    ]
