"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class FolderEntry(NamedTuple):
    name: str
    is_folder: bool
    size: int
    modified_millis: int


class Folder:
    """A folder on HDFS, an object store or a local disk, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = self._java("org.apache.hadoop.fs.Path")
        self._location = self._to_path(self.path)
        self._files = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(self / name))

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._location).isFile()

    def create(self, subfolder: str = "") -> None:
        self._files.mkdirs(self._to_path(self / subfolder))

    def remove(self, name: str = "") -> None:
        """Recursively delete the folder or one entry. Use only on paths that the calling job created."""
        self._files.delete(self._to_path(self / name), True)

    def names(self) -> list[str]:
        """Return the names of the ``entries``, using a constant number of JVM calls."""
        if not self.has(""):
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        joined_paths = (
            self._java("scala.runtime.ScalaRunTime")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def entries(self, subfolder: str = "") -> list[FolderEntry]:
        """List the direct children of the folder or a subfolder, sorted by name. Empty if the path doesn't exist."""
        if not self.has(subfolder):
            return []
        statuses = self._files.listStatus(self._to_path(self / subfolder))
        return sorted(
            FolderEntry(
                status.getPath().getName(),
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in statuses
        )

    def extent(self) -> tuple[int, int]:
        """Return the file count and total size in bytes, including subfolders."""
        summary = self._files.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()

    def data_bytes(self) -> int:
        """Return the size in bytes of Spark's output in the folder, excluding the success marker."""
        marker_bytes = self._files.getFileStatus(
            self._to_path(self / SUCCESS_MARKER)
        ).getLen()
        return self._files.getContentSummary(self._location).getLength() - marker_bytes

    def move(self, name: str, new_name: str, into: Folder | None = None) -> None:
        """Rename an entry, optionally moving it ``into`` another folder. Atomic on HDFS and local disks.

        The destination must not already exist.
        """
        target = into or self
        if target.has(new_name) or not self._files.rename(
            self._to_path(self / name), self._to_path(target / new_name)
        ):
            raise FileExistsError(f"cannot move {self / name} to {target / new_name}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small file under a temporary name, then rename it so that readers never see a partial write."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._to_path(self / temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)

    def qualified(self) -> str:
        """Return the fully qualified path, such as ``file:/data`` for ``/data``."""
        return self._files.makeQualified(self._location).toString()

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
