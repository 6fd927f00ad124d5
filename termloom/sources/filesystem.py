"""File operations missing from the DataFrame API, for any storage that Spark supports."""

from __future__ import annotations

import re
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """An entry in a directory listing."""

    name: str
    is_folder: bool


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(self._configuration)

    def is_folder(self, path: str) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, so that the path resolves the same way on every node."""
        path = self._path(path)
        return (
            path.getFileSystem(self._configuration)
            .makeQualified(path)
            .toUri()
            .toASCIIString()
        )

    def entries(self, folder: str) -> list[FileEntry]:
        """What lies directly in a folder, by name; nothing if the folder does not exist."""
        if not self.is_folder(folder):
            return []
        statuses = self._files.listStatus(self._path(folder))
        return sorted(
            FileEntry(s.getPath().getName(), s.isDirectory()) for s in statuses
        )

    def first_line(self, path: str) -> str:
        """Read a UTF-8 file up to its first line feed."""
        line = getattr(self._jvm, "org.apache.hadoop.io.Text")()
        stream = self._files.open(self._path(path))
        try:
            getattr(self._jvm, "org.apache.hadoop.util.LineReader")(
                stream, b"\n"
            ).readLine(line)
        finally:
            stream.close()
        return bytes(line.copyBytes()).decode("utf-8-sig", errors="replace")

    def write_line(self, folder: str, name: str, line: str) -> None:
        """Atomically write a single-line file."""
        temp_path = self._path(f"{folder}/.{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(f"{folder}/{name}")):
            raise OSError(f"could not create {folder}/{name}")

    def copy(self, source: str, target: str) -> None:
        """Copy a file or directory to a new path, which may be on another file system."""
        target = self._path(target)
        target_fs = target.getFileSystem(self._configuration)
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            self._files,
            self._path(source),
            target_fs,
            target,
            False,
            self._configuration,
        )

    def make_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self._files.exists(self._path(path)):
            raise FileExistsError(path)
        self._files.mkdirs(self._path(path))
        self._files.deleteOnExit(self._path(path))

    def remove(self, path: str) -> None:
        """Recursively delete a scratch table written by this application."""
        self._files.delete(self._path(path), True)
