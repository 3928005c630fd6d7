"""Basic file operations on any file system that Spark can access."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        unqualified_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._spark = spark
        self._files = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, which resolves the same way on every node."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Yield (name, modification time in microseconds, size) for each file in this directory."""
        if self._path.toUri().getScheme() == "file":
            # Hadoop lists local directories eagerly and fails on file names that contain a colon.
            with os.scandir(self._path.toUri().getPath()) as entries:
                for entry in filter(os.DirEntry.is_file, entries):
                    yield entry.name, entry.stat().st_mtime_ns // 1000, entry.stat().st_size
            return
        statuses = self._files.listFiles(self._path, False)
        while statuses.hasNext():
            status = statuses.next()
            yield status.getPath().getName(), status.getModificationTime() * 1000, status.getLen()

    def fingerprint(self) -> list[int]:
        """Return the total size, file count and modification time, used to detect new input data."""
        summary = self._files.getContentSummary(self._path)
        modification_time = self._files.getFileStatus(self._path).getModificationTime()
        return [summary.getLength(), summary.getFileCount(), modification_time]

    def read_bytes(self) -> bytes:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a new file in this directory."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self / name)

    def new_temporary_folder(self) -> HadoopPath:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self / f"temporary-{uuid.uuid4().hex}"
        self._files.mkdirs(temp_dir._path)
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def working_folder(self) -> Iterator[HadoopPath]:
        """Create a temporary subdirectory that is deleted when the context exits."""
        temp_dir = self.new_temporary_folder()
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._path, True)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to `target`, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"Cannot create {target}")
