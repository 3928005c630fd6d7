"""Parquet tables with staged writes and atomic commits.

Each write goes to its own directory, and a JSON journal entry lists the directories that make up
each table. Publishing appends a single entry. As a result, readers never see a partial load,
multiple tables can be committed atomically, and no job has to delete or overwrite data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.runtime import run_concurrently
from tallyhouse.storage.journal import Journal
from tallyhouse.storage.paths import HadoopPath
from tallyhouse.storage.scratch import new_scratch_folder

_PARTITION_COLUMN = "table_part"
# The path `a/b/0..2` expands to `a/b/0`, `a/b/1` and `a/b/2`, so journal entries stay small across appends.
_SERIES_MARKER = "/0.."


@dataclass(frozen=True)
class Table:
    """Table metadata: the schema as DDL and the directory of each named partition."""

    columns: str
    parts: Mapping[str, str]

    def only(self, names: Collection[str]) -> Table:
        return Table(
            self.columns,
            {name: self.parts[name] for name in names if name in self.parts},
        )

    def without(self, names: Collection[str]) -> Table:
        return self.only([name for name in self.parts if name not in names])

    def plus(self, other: Table) -> Table:
        """Return a table with the partitions of `other` added, replacing any with the same name."""
        return Table(other.columns, {**self.parts, **other.parts})


def _nullable_schema_ddl(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()


class TableStore:
    """Versioned tables under `root`, or a new scratch directory by default. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_folder(spark)
        self._versions = Journal(spark, f"{self.root}/_versions")

    def tables(self) -> dict[str, Table]:
        """Return the published tables, keyed by name."""
        published = self._versions.latest().get("tables", {})
        return {name: Table(**metadata) for name, metadata in published.items()}

    def table_like(self, name: str, df: DataFrame) -> Table:
        """Return the published table, or an empty table with the schema of `df` if there is none."""
        return self.tables().get(name) or Table(_nullable_schema_ddl(df), {})

    def last_batch(self) -> int:
        """Return the ID of the last published micro-batch, or -1 if there is none."""
        return self._versions.latest().get("batch", -1)

    def folders(self, table: Table) -> list[str]:
        """Return a table's Parquet directories, which external readers can load directly."""
        paths = []
        for path in table.parts.values():
            series_dir, _, last_index = path.partition(_SERIES_MARKER)
            paths += (
                [f"{series_dir}/{index}" for index in range(int(last_index) + 1)]
                if last_index
                else [path]
            )
        return [f"{self.root}/{path}" for path in paths]

    def new_folder(self, artifact_type: str) -> str:
        """Allocate an unused path, such as `models/3`, for a non-table artifact."""
        sequence_number = Journal(
            self.spark, f"{self.root}/{artifact_type}/_issued"
        ).add({})
        return f"{self.root}/{artifact_type}/{sequence_number}"

    def load(self, table: Table) -> DataFrame:
        """Load a staged or published table as a DataFrame."""
        return self.spark.read.schema(table.columns).parquet(*self.folders(table))

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a published table. Later writes do not affect the returned DataFrame."""
        tables = self.tables()
        if name not in tables:
            raise LookupError(f"No table {name!r} has been published in {self.root}")
        return self.load(tables[name])

    def stage(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Table:
        """Write `df` to a new directory that is not visible to readers until published."""
        part_id = uuid.uuid4().hex
        df.write.partitionBy(*partition_by).parquet(f"{self.root}/{name}/{part_id}")
        return Table(_nullable_schema_ddl(df), {part_id: f"{name}/{part_id}"})

    def stage_parts(self, name: str, df: DataFrame, partition_col: Column) -> Table:
        """Stage one independently replaceable partition per `partition_col` value. Values must be path-safe."""
        path = f"{name}/{uuid.uuid4().hex}"
        df.withColumn(_PARTITION_COLUMN, partition_col).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(f"{self.root}/{path}")
        partitions = {
            subdir.removeprefix(f"{_PARTITION_COLUMN}="): f"{path}/{subdir}"
            for subdir in HadoopPath(self.spark, f"{self.root}/{path}").names()
            if subdir.startswith(f"{_PARTITION_COLUMN}=")
        }
        return Table(_nullable_schema_ddl(df), partitions)

    def touched_parts(
        self, name: str, df: DataFrame, partition_col: Column
    ) -> DataFrame:
        """Load the published partitions affected by `df`. Only partition names are collected to the driver."""
        partition_names = [
            value for (value,) in df.select(partition_col).distinct().collect()
        ]
        return self.load(self.table_like(name, df).only(partition_names))

    def stage_merge(
        self,
        name: str,
        df: DataFrame,
        partition_col: Column,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> Table:
        """Stage a merge, rewriting only the partitions affected by `df` with `merge_fn(existing_df, df)`."""
        merged_df = merge_fn(self.touched_parts(name, df, partition_col), df)
        return self.table_like(name, df).plus(
            self.stage_parts(name, merged_df, partition_col)
        )

    def publish(self, tables: Mapping[str, Table], batch_id: int | None = None) -> None:
        """Atomically commit `tables`, leaving all other tables unchanged."""
        version = self._versions.latest()
        version.setdefault("tables", {}).update(
            {name: asdict(t) for name, t in tables.items()}
        )
        if batch_id is not None:
            version["batch"] = batch_id
        self._versions.add(version)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with `df` and return the table as read back from storage."""
        table = self.stage(name, df, partition_by)
        self.publish({name: table})
        return self.load(table)

    def start_with(
        self, name: str, df: DataFrame, partition_col: Column | None = None
    ) -> None:
        """Initialize the table with `df` if it does not already exist."""
        if name not in self.tables():
            table = (
                self.stage(name, df)
                if partition_col is None
                else self.stage_parts(name, df, partition_col)
            )
            self.publish({name: table})

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace multiple tables, writing them concurrently and publishing them in one commit."""
        write_tasks = [partial(self.stage, name, df) for name, df in tables.items()]
        self.publish(dict(zip(tables, run_concurrently(self.spark, *write_tasks))))

    def stage_append(self, name: str, df: DataFrame) -> Table:
        """Stage an append of `df` to the published table, matching columns by name. Missing columns are null."""
        table = self.table_like(name, df)
        schema = self.load(table.only([])).schema
        unknown_columns = [
            column for column in df.columns if column not in schema.names
        ]
        if unknown_columns:
            raise ValueError(f"Table {name!r} has no columns {unknown_columns}")
        part_id, path = next(reversed(table.parts.items()), ("", ""))
        series_dir, _, last_index = path.partition(_SERIES_MARKER)
        next_index = int(last_index or -1) + 1
        # A failed append leaves its directory behind, so start a new series if the next path already exists.
        if (
            not last_index
            or HadoopPath(self.spark, f"{self.root}/{series_dir}/{next_index}").exists()
        ):
            part_id, next_index = uuid.uuid4().hex, 0
            series_dir = f"{name}/{part_id}"
        df.to(schema).write.parquet(f"{self.root}/{series_dir}/{next_index}")
        return table.plus(
            Table(table.columns, {part_id: f"{series_dir}{_SERIES_MARKER}{next_index}"})
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append and publish `df` without rewriting existing data, and return the full table."""
        table = self.stage_append(name, df)
        self.publish({name: table})
        return self.load(table)
