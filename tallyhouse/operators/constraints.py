"""Schema, primary key and foreign key constraints for storage that does not enforce them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, StructType

from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.operators.columns import column
from tallyhouse.operators.rows import union_batches
from tallyhouse.runtime import repartition_by_row_count

_MAX_VIOLATIONS_SHOWN = 10


@dataclass(frozen=True)
class TableSpec:
    """A table's DDL schema and the parent table of each foreign key. The primary key is `id`."""

    name: str
    columns: str
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


class KeyViolationError(ValueError):
    """Raised when a primary or foreign key constraint is violated."""


def _coerce(
    name: str, source_type: DataType, target_type: DataType, strict: bool
) -> Column:
    value = column(name)
    if source_type == target_type:
        return value
    if isinstance(source_type, NumericType):
        value = nan_to_null(value)
    needs_rounding = isinstance(target_type, IntegralType) and not isinstance(
        source_type, IntegralType
    )
    coerced = (value.try_cast("decimal(38,0)") if needs_rounding else value).try_cast(
        target_type
    )
    if not strict:
        return coerced
    error_message = F.concat(
        F.lit(f"{name} is not {target_type.simpleString()}: "), value.cast("string")
    )
    return F.when(value.isNotNull(), F.coalesce(coerced, F.raise_error(error_message)))


def conform_to_schema(
    df: DataFrame, schema: StructType | str, strict: bool = True
) -> DataFrame:
    """Select and cast columns to match `schema` exactly, as a database insert would.

    Columns are matched by name, and missing ones are filled with null. Decimal values, including
    strings such as `230.0`, are rounded half away from zero for integer columns. A value that cannot
    be cast fails the job, or becomes null if `strict` is False.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    source_types = {
        source_field.name: source_field.dataType for source_field in df.schema
    }

    def conform_column(name: str, data_type: DataType) -> Column:
        if name not in source_types:
            return F.lit(None).cast(data_type).alias(name)
        return _coerce(name, source_types[name], data_type, strict).alias(name)

    return df.select(
        *[
            conform_column(target_field.name, target_field.dataType)
            for target_field in target_schema
        ]
    )


def _filter_violations(counts: DataFrame, key: str) -> DataFrame:
    is_null = F.col(key).isNull()
    violation = F.when(is_null, "null").otherwise("duplicate").alias("violation")
    return counts.filter(is_null | (F.col("n_rows") > 1)).select(
        key, violation, *counts.columns[1:]
    )


def find_primary_key_violations(df: DataFrame, key: str = "id") -> DataFrame:
    """Return null or duplicate key values. Reads only the key column."""
    key_values = repartition_by_row_count(df.select(key), df.count(), key)
    return _filter_violations(
        key_values.groupBy(key).agg(F.count("*").alias("n_rows")), key
    )


def explain_primary_key_violations(df: DataFrame, key: str = "id") -> DataFrame:
    """Return the violations with the distinct row count for each key; 1 means the rows are identical."""
    distinct_rows = df.groupBy(*map(column, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    counts = distinct_rows.groupBy(key).agg(
        F.sum("_copies").alias("n_rows"), F.count("*").alias("n_variants")
    )
    return _filter_violations(counts, key)


def find_foreign_key_violations(
    child: DataFrame, foreign_key: str, parent: DataFrame, key: str = "id"
) -> DataFrame:
    """Return the non-null foreign key values with no parent row, as (missing_key, n_rows).

    Both sides are deduplicated before the join, so hot keys cause no skew.
    """
    parent_count = parent.count()
    references = child.filter(F.col(foreign_key).isNotNull()).groupBy(
        F.col(foreign_key).alias("missing_key")
    )
    child_keys = repartition_by_row_count(
        references.agg(F.count("*").alias("n_rows")), parent_count, "missing_key"
    )
    parent_keys = repartition_by_row_count(
        parent.select(F.col(key).alias("missing_key")).distinct(),
        parent_count,
        "missing_key",
    )
    # Avoid an anti join: Spark may push it below the aggregation and sort all rows of a hot key in one task.
    joined = child_keys.join(
        parent_keys.withColumn("_found", F.lit(True)).hint("merge"),
        "missing_key",
        "left",
    )
    return joined.filter("_found IS NULL").select(
        F.col("missing_key").cast("string"), "n_rows"
    )


def validate_key_constraints(
    specs: Sequence[TableSpec], tables: Mapping[str, DataFrame]
) -> None:
    """Check all keys in one query and raise `KeyViolationError`, with examples, on any violation.

    A foreign key is checked only if its parent table is in `tables`.
    """
    violations = []
    for spec in specs:
        df = tables[spec.name]
        message = F.format_string(f"{spec.name}.id %s: %s", "id", "violation")
        violations.append(
            find_primary_key_violations(df).select(message.alias("finding"))
        )
        for key, parent in spec.foreign_keys.items():
            if parent in tables:
                message = F.format_string(
                    f"{spec.name}.{key} %s: not in {parent}", "missing_key"
                )
                orphans = find_foreign_key_violations(df, key, tables[parent])
                violations.append(orphans.select(message.alias("finding")))
    examples = (
        union_batches(violations)
        .orderBy("finding")
        .limit(_MAX_VIOLATIONS_SHOWN)
        .collect()
    )
    if examples:
        raise KeyViolationError("; ".join(example.finding for example in examples))
