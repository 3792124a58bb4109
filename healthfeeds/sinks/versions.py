"""Datasets published as immutable versions and read by version or alias."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from healthfeeds import filesystem
from healthfeeds.errors import EmptyInputError, VersionExistsError
from healthfeeds.sinks.files import write_files, write_once
from healthfeeds.sources.files import read_files


@dataclass(frozen=True)
class Publication:
    """A versioned dataset stored at ``root``.

    Each version is written atomically, added to its aliases, and then marked as published. Aliases
    are append-only, and reading one returns all of its versions. Republishing a version resumes an
    interrupted publish, or raises an error if the version is already published.
    """

    spark: SparkSession
    root: str

    def versions(self, alias: str | None = None) -> list[str]:
        """List the published versions, or the versions of ``alias``, in ascending order."""
        return filesystem.list_folders(self.spark, self._marks(alias))

    def require_new(self, *versions: str) -> None:
        """Raise `VersionExistsError` if any of the versions has been published."""
        if existing_versions := sorted(set(versions).intersection(self.versions())):
            raise VersionExistsError(
                f"{self.root} already has version {existing_versions[0]}"
            )

    def publish(self, df: DataFrame, version: str, aliases: Sequence[str] = ()) -> None:
        """Publish ``df`` as ``version``, which must be a date or another path-safe name."""
        self.require_new(version)
        write_once(df, self._folder(version))
        for alias in (*aliases, None):
            filesystem.make_folder(
                self.spark, filesystem.join(self._marks(alias), version)
            )

    def publish_each(
        self, df: DataFrame, versions: Sequence[str], aliases: Sequence[str] = ()
    ) -> None:
        """Publish multiple versions in one pass, partitioning ``df`` by its ``version`` column."""
        self.require_new(*versions)
        with filesystem.private_folder(self.spark, self.root) as temp_folder:
            staging_path = filesystem.join(temp_folder, "content")
            write_files(df, staging_path, partition_by=["version"])
            for version in versions:
                partition_path = filesystem.partition(staging_path, version=version)
                is_written = filesystem.exists(self.spark, self._folder(version))
                if filesystem.exists(self.spark, partition_path) and not is_written:
                    filesystem.reveal(self.spark, partition_path, self._folder(version))
                self.publish(df.drop("version").filter(lit(False)), version, aliases)

    def read_version(self, version: str) -> DataFrame:
        """Read a single published version."""
        return self._read([version] if version in self.versions() else []).drop(
            "version"
        )

    def read_alias(self, alias: str) -> DataFrame:
        """Read all versions of an alias, including the ``version`` column."""
        return self._read(self.versions(alias))

    def _read(self, versions: Sequence[str]) -> DataFrame:
        if not versions:
            raise EmptyInputError(f"{self.root} has no such version or alias")
        folders = [self._folder(version).rpartition("/")[2] for version in versions]
        return read_files(self.spark, self.root, folders)

    def _folder(self, version: str) -> str:
        return filesystem.partition(self.root, version=version)

    def _marks(self, alias: str | None) -> str:
        if alias is None:
            return filesystem.join(self.root, "_published")
        return filesystem.join(self.root, "_aliases", filesystem.segment(alias))
