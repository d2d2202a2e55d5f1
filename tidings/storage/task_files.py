"""PyArrow file I/O for Python tasks, for cases that Spark's built-in readers and writers don't support."""

from __future__ import annotations

import io
import sys
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO, TypeVar
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHARACTERS_PER_RUN = 8 << 20
_RETRY_DELAYS_SECS = (0, 0.2, 1, 3)
_Result = TypeVar("_Result")


class TransferError(Exception):
    """Raised when a file cannot be fetched. This does not imply that the file is corrupt.

    Not an ``OSError`` subclass, because decoders raise those for corrupt data and some wrap them in their own errors.
    """


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped, fully qualified Hadoop path to a PyArrow file system and a path within it."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )


def open_resumable(uri: str) -> BinaryIO:
    """Open a seekable stream that reconnects and resumes after errors, raising ``TransferError`` if retries fail."""
    return io.BufferedReader(_ResumableReader(uri), 64 << 10)


@contextmanager
def create_whole(uri: str) -> Iterator[BinaryIO]:
    """Open a stream to a temporary file that is renamed on success, so that any task attempt can safely write it."""
    file_system, path = open_file_system(uri)
    folder = path.rpartition("/")[0]
    file_system.create_dir(folder)
    temp_path = f"{folder}/{uuid.uuid4().hex}._COPYING_"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)


def iter_line_chunks(data: BinaryIO, encoding: str) -> Iterator[str]:
    """Yield chunks of complete lines, normalizing CR and CRLF to LF and adding a trailing LF if it is missing."""
    with io.TextIOWrapper(data, encoding, "replace", newline=None) as stream:
        while chunk := stream.read(_CHARACTERS_PER_RUN):
            chunk += stream.readline()
            yield chunk if chunk.endswith("\n") else chunk + "\n"


def _connect(uri: str) -> BinaryIO:
    file_system, path = open_file_system(uri)
    return file_system.open_input_file(path)


class _ResumableReader(io.RawIOBase):
    def __init__(self, uri: str):
        self._uri = uri
        self._file = None
        self._position = 0
        self._size = self._retrying(lambda file: file.seek(0, io.SEEK_END))

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("a seek leads before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = max(min(len(buffer), self._size - self._position), 0)

        def read(file: BinaryIO) -> bytes:
            file.seek(self._position)
            if data := file.read(bytes_to_read):
                return data
            raise OSError("the stream ended before the file")

        data = self._retrying(read) if bytes_to_read else b""
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()

    def _retrying(self, action: Callable[[BinaryIO], _Result]) -> _Result:
        for delay in _RETRY_DELAYS_SECS:
            time.sleep(delay)
            try:
                self._file = self._file or _connect(self._uri)
                return action(self._file)
            except OSError as error:
                self._file, last_error = None, error
        raise TransferError(f"cannot read {self._uri}: {last_error}") from last_error
