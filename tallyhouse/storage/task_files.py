"""File access from executor tasks, where Spark's Hadoop FileSystem API is unavailable."""

from __future__ import annotations

import errno
import os
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem

DRAFTS_DIR = "_drafts"

# Non-retryable errors caused by an invalid file name or a conflicting entry at that path.
_INVALID_NAME_ERRNOS = {
    errno.ENAMETOOLONG,
    errno.EISDIR,
    errno.ENOTEMPTY,
    errno.EINVAL,
    errno.EILSEQ,
    errno.EPERM,
}


class InvalidFileNameError(Exception):
    """Raised when a file was written but cannot be renamed to its target name."""


class TaskFolder:
    """A directory on local or shared disk, HDFS, S3 or GCS, identified by its absolute URI."""

    def __init__(self, uri: str):
        self._files, self._path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        self._known_folders: set[str] = set()

    def sizes(self, names: Sequence[str]) -> list[int | None]:
        """Return the size of each named file, or None for files that do not exist."""
        return [
            info.size
            for info in self._files.get_file_info(
                [f"{self._path}/{name}" for name in names]
            )
        ]

    def open(self, name: str) -> pa.NativeFile:
        return self._files.open_input_file(f"{self._path}/{name}")

    def _place_for(self, name: str) -> str:
        path = f"{self._path}/{name}"
        if posixpath.dirname(path) not in self._known_folders:
            self._files.create_dir(posixpath.dirname(path))
            self._known_folders.add(posixpath.dirname(path))
        return path

    def move(self, name: str, new_name: str) -> None:
        self._files.move(f"{self._path}/{name}", self._place_for(new_name))

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it to `name` on completion, or raise `InvalidFileNameError`.

        This ensures that a failed or retried task never leaves a partial file at the target path.
        """
        temp_name = f"{DRAFTS_DIR}/{uuid.uuid4().hex}"
        with self._files.open_output_stream(self._place_for(temp_name)) as stream:
            yield stream
        try:
            self.move(temp_name, name)
        except (OSError, pa.ArrowInvalid) as error:
            error_code = getattr(error, "errno", errno.EINVAL)
            if error_code not in _INVALID_NAME_ERRNOS:
                raise
            self._files.delete_file(f"{self._path}/{temp_name}")
            raise InvalidFileNameError(os.strerror(error_code)) from error
