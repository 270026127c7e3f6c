"""Direct file access on any storage Spark can read, from both the application and executors."""

from __future__ import annotations

import io
import os
import re
from collections.abc import Callable
from functools import lru_cache
from typing import Any, BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

_SCHEME = re.compile(r"([A-Za-z][A-Za-z0-9+.-]+):(/.*)", re.DOTALL)

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` with a URI scheme, so Spark and Arrow resolve it to the same location."""
    path = os.fspath(path)
    if _SCHEME.fullmatch(path):
        return path.rstrip("/")
    default_fs = _default_filesystem(spark)
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(path)}"
    return f"{default_fs.rstrip('/')}/{path.strip('/')}"


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for a qualified path, and the path within it."""
    scheme, rest = _SCHEME.fullmatch(path).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )


class StorageError(RuntimeError):
    """A read failed in the storage layer. This does not imply that the file is corrupt."""


def open_file(filesystem: fs.FileSystem, path: str) -> BinaryIO:
    """Open a file for parsing. Storage failures, and only those, raise `StorageError`.

    OSError is unsuitable because parsers both raise it for corrupt files and swallow it.
    """
    return io.BufferedReader(_StorageReader(filesystem, path), 1 << 16)


class _StorageReader(io.RawIOBase):
    def __init__(self, filesystem: fs.FileSystem, path: str):
        self._path = path
        self._position = 0
        self._file = None
        self._file = self._guarded(filesystem.open_input_file, path)
        self._size = self._guarded(self._file.size)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (0, self._position, self._size)[whence] + offset
        if position < 0:
            raise OSError("seek before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._size:
            return 0
        content = self._guarded(self._file.read_at, len(buffer), self._position)
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()

    def _guarded(self, func: Callable[..., Any], *args: Any) -> Any:
        try:
            return func(*args)
        except Exception as error:
            raise StorageError(f"Could not read {self._path}: {error}") from error


@lru_cache(maxsize=4)
def _default_filesystem(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first()["value"]
