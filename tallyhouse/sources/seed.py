"""Manually maintained seed data, such as the candidate register, where an entry's position is its id."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import SCHEMAS, read_table, table_path
from tallyhouse.storage.paths import HadoopPath


def create_seed_table(
    spark: SparkSession, entries: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from an ordered list, with each entry's 1-based position as the first column.

    Missing fields are null. Unknown fields, most likely typos, raise ValueError.
    """
    fields = StructType.fromDDL(schema).names[1:]
    unknown_fields = sorted({name for entry in entries for name in entry} - set(fields))
    if unknown_fields:
        raise ValueError(f"Unknown fields {unknown_fields}; expected some of {fields}")
    rows = [
        (position, *map(entry.get, fields))
        for position, entry in enumerate(entries, start=1)
    ]
    return spark.createDataFrame(rows, schema)


def resolve_seed_path(spark: SparkSession, source: str, name: str) -> str:
    """Return the seed's Parquet path, or `<name>.json` if only the JSON file exists."""
    parquet_path = table_path(source, name)
    json_path = f"{source}/{name}.json"
    if (
        not HadoopPath(spark, parquet_path).exists()
        and HadoopPath(spark, json_path).exists()
    ):
        return json_path
    return parquet_path


def read_seed(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a seed table (the register, the overrides or a manifest) from Parquet or a JSON array."""
    path = resolve_seed_path(spark, source, name)
    if path.endswith(".json"):
        return create_seed_table(
            spark, json.loads(HadoopPath(spark, path).read_bytes()), SCHEMAS[name]
        )
    return read_table(spark, source, name)
