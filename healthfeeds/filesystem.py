"""Path, listing and rename helpers for any file system available to the Spark session.

This module handles only paths and metadata. File contents are read and written by Spark tasks.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

# Marker files, checksums and partial copies that tools leave alongside a partner's data files.
_NOT_DATA = re.compile(
    r"_SUCCESS|\.DS_Store|\..*\.crc|\.partial-[0-9a-f]{32}|.*\._COPYING_"
)

# Internal directories of this library and Spark. Any other name may be a partner's directory.
_WORKING_FOLDER = re.compile(r"_staging-[0-9a-f]{32}|_temporary|_spark_metadata")


@dataclass(frozen=True)
class FileInfo:
    """Metadata for a file. ``uri`` is the URI-encoded ``path``, as reported by Spark's scans."""

    path: str
    uri: str
    size: int
    modified_ms: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def folder(self) -> str:
        return self.path.rpartition("/")[0]

    @property
    def folder_name(self) -> str:
        return self.folder.rpartition("/")[2]


def join(root: str, *names: str) -> str:
    """Join ``root`` and ``names`` into a single path."""
    return "/".join([str(root).rstrip("/"), *names])


def segment(value: object) -> str:
    """Convert a value to a single path segment, escaped the way Spark escapes partition values."""
    return re.sub(
        r"^[._]|[^\w.\-\x80-\U0010ffff]",
        lambda match: f"%{ord(match[0]):02X}",
        str(value),
    )


def partition(root: str, **values: object) -> str:
    """Build a ``name=value`` partition path under ``root``, which Spark reads back as columns."""
    return join(root, *(f"{name}={segment(value)}" for name, value in values.items()))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme so that it resolves to the same location on executors."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def list_files(spark: SparkSession, folder: str) -> list[FileInfo]:
    """List data files directly in ``folder``, sorted by name, including those hidden from Spark."""
    files, path_class = [], _path_class(spark)
    for status in _list_statuses(spark, folder):
        if status.isFile():
            path = status.getPath().toString()
            uri = path_class(path).toUri().toString()
            files.append(
                FileInfo(path, uri, status.getLen(), status.getModificationTime())
            )
    return sorted(
        (f for f in files if not _NOT_DATA.fullmatch(f.name)), key=lambda f: f.name
    )


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of directories directly in ``folder``, excluding internal ones."""
    names = (
        status.getPath().getName()
        for status in _list_statuses(spark, folder)
        if status.isDirectory()
    )
    return sorted(name for name in names if not _WORKING_FOLDER.fullmatch(name))


def reveal(spark: SparkSession, staged: str, target: str) -> None:
    """Commit a completed staging directory by renaming it to ``target``, which must not exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, staged)[1], target_path
    ):
        raise FileExistsError(f"cannot move {staged} to {target}")


@contextmanager
def private_folder(
    spark: SparkSession, parent: str, prefix: str = "_staging"
) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it on exit if it still exists.

    The default prefix hides the directory from Spark's readers and from this module's listings.
    """
    path = qualify_path(spark, join(parent, f"{prefix}-{uuid.uuid4().hex}"))
    make_folder(spark, path)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def _list_statuses(spark: SparkSession, folder: str) -> list:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = _path_class(spark)(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")
