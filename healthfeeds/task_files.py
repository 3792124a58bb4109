"""Byte-level access to shared files from executor tasks, for formats Spark has no reader for."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

COPY_BYTES = 4 << 20

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow filesystem and the path within it."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )


def open_input(path: str) -> pa.NativeFile:
    """Open a file for random-access reads, without decompressing it."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def open_output(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it into place when complete, so task retries are safe."""
    filesystem, fs_path = resolve_filesystem(path)
    parent_dir = posixpath.dirname(fs_path)
    filesystem.create_dir(parent_dir)
    temp_path = posixpath.join(parent_dir, f".partial-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(temp_path, compression=None) as output:
        yield output
    filesystem.move(temp_path, fs_path)


def read_range(path: str, start: int, end: int) -> bytes:
    """Read the byte range ``[start, end)``, stopping early at end of file."""
    with open_input(path) as file:
        return file.read_at(end - start, start)


def iter_file_buffers(folder: str) -> Iterator[pa.Buffer]:
    """Yield the contents of each data file that Spark wrote to a folder.

    Local files are memory-mapped, so only accessed pages are read. Remote files are read in full.
    """
    filesystem, fs_path = resolve_filesystem(folder)
    opener = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    for file_info in filesystem.get_file_info(fs.FileSelector(fs_path)):
        if file_info.size and not file_info.base_name.startswith(("_", ".")):
            with opener(file_info.path) as file:
                yield file.read_buffer()
