"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested value from a single literal; `F.lit` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def map_sliding_windows(
    values: Column, width: int, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(window, start)` to each sliding window of `width` array elements; `start` is zero-based."""

    def map_windows(array: Column) -> Column:
        starts = F.slice(array, 1, F.greatest(F.size(array) - width + 1, F.lit(0)))
        return F.transform(
            starts, lambda _, start: func(F.slice(array, start + 1, width), start)
        )

    return let(values, map_windows)
