"""A durable, append-only log of small JSON entries."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from tallyhouse.storage.paths import HadoopPath

_ENTRY_NAME_FORMAT = "{:010d}.json"


class Journal:
    """A log with one file per entry, numbered from 1. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = HadoopPath(spark, folder)

    def _file(self, sequence_number: int) -> HadoopPath:
        return self._folder / _ENTRY_NAME_FORMAT.format(sequence_number)

    def _count(self) -> int:
        """Count entries by binary search to avoid listing a large directory."""
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._file(n).exists(),
        )

    def notes(self) -> list[dict[str, Any]]:
        """Return all entries, oldest first."""
        return [
            json.loads(self._file(index + 1).read_bytes())
            for index in range(self._count())
        ]

    def latest(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if the journal is empty."""
        count = self._count()
        return json.loads(self._file(count).read_bytes()) if count else {}

    def add(self, entry: Mapping[str, Any]) -> int:
        """Append an entry and return its sequence number."""
        sequence_number = self._count() + 1
        self._folder.add_file(
            _ENTRY_NAME_FORMAT.format(sequence_number), json.dumps(entry, indent=1)
        )
        return sequence_number
