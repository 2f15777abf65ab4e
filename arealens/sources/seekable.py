"""Random-access file reads on executors, for formats that Spark's built-in readers cannot split.

Files are opened with PyArrow, which supports local or mounted paths, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

BUFFER_BYTES = 1 << 18


class StorageError(Exception):
    """A file system failure. It does not imply a corrupt file, so the task must be retried."""


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark URI to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


@contextmanager
def open_seekable(filesystem: FileSystem, path: str) -> Iterator[BinaryIO]:
    """Open a buffered reader that seeks like an in-memory file but fetches bytes on demand."""
    with filesystem.open_input_file(path) as file:
        yield io.BufferedReader(_BoundedReader(file), BUFFER_BYTES)


class _BoundedReader(io.RawIOBase):
    """Clamps reads so that invalid offsets in a corrupt file are not reported as storage errors."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._place = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_SET and offset < 0:
            raise ValueError(f"negative seek value {offset}")
        self._place = max((0, self._place, self._size)[whence] + offset, 0)
        return self._place

    def readinto(self, buffer: memoryview) -> int:
        if (size := min(len(buffer), self._size - self._place)) <= 0:
            return 0
        try:
            data = self._file.read_at(size, self._place)
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._place += len(data)
        return len(data)
