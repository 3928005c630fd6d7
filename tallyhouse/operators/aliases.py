"""Resolve candidate names in source files to ids using exact, case-insensitive matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import spaces_to_underscores
from tallyhouse.operators.joins import SkewAwareLookup, count_keys
from tallyhouse.operators.rows import drop_null_keys, get_latest_by_key


def explode_entry_aliases(entries: DataFrame) -> DataFrame:
    """Explode each register entry into one row per distinct `alias`: label, underscored label, full name."""
    label = F.upper("libelle")
    full_name = F.upper(F.concat("prenom", F.lit(" "), "nom"))
    aliases = F.array_distinct(F.array(label, spaces_to_underscores(label), full_name))
    return entries.withColumn("alias", F.explode(aliases)).filter(
        F.col("alias").isNotNull()
    )


def generate_aliases(entries: DataFrame) -> DataFrame:
    """Return one (alias, candidat_id) row per alias, using the latest matching register entry."""
    return (
        explode_entry_aliases(entries)
        .groupBy("alias")
        .agg(F.max("entry_no").alias("candidat_id"))
    )


def get_latest_overrides(overrides: DataFrame) -> DataFrame:
    """Return the latest (variante, cible) override for each spelling variant."""
    return get_latest_by_key(overrides, ["variante"], ["override_no"]).select(
        "variante", "cible"
    )


def alias_table(entries: DataFrame, overrides: DataFrame) -> DataFrame:
    """Build a lookup table with one (alias, candidat_id, origin) row per known spelling.

    An override resolves to the id of the generated alias it targets, or null; overrides do not
    chain. It takes precedence over a generated alias even when its id is null. Aliases are unique,
    so joining on them never duplicates rows.
    """
    generated_lookup = SkewAwareLookup(generate_aliases(entries), ["alias"])
    override_targets = get_latest_overrides(overrides).withColumnRenamed(
        "cible", "alias"
    )
    resolved_overrides = generated_lookup.join(override_targets, "left").selectExpr(
        "variante AS alias", "candidat_id AS manual_id", "true AS manual"
    )
    is_manual = F.max("manual")
    return (
        generated_lookup.table.unionByName(resolved_overrides, allowMissingColumns=True)
        .groupBy("alias")
        .agg(
            F.when(is_manual, F.max("manual_id"))
            .otherwise(F.max("candidat_id"))
            .alias("candidat_id"),
            F.when(is_manual, "override").otherwise("generated").alias("origin"),
        )
    )


def resolve_headers(
    headers: DataFrame, label: Column, aliases: DataFrame, weight: str | None = None
) -> SkewAwareLookup:
    """Build a lookup by left-joining the distinct rows of `headers` to `aliases` on `label`.

    A header repeats on every line of its file. Deduplicating first computes each label once, and
    leaves only the aliases in use to be joined to the cells. `headers` must have either one row per
    cell or a `weight` column with the cell count.
    """
    join_keys = [name for name in headers.columns if name != weight]
    header_counts = count_keys(headers, join_keys, weight).withColumn("alias", label)
    return SkewAwareLookup(
        header_counts.join(aliases, "alias", "left").drop("alias"), join_keys
    )


def join_by_header(
    cells: DataFrame, headers: DataFrame, label: Column, aliases: SkewAwareLookup
) -> DataFrame:
    """Join `cells` to `aliases` on `label`, keeping only those that resolve to a candidate.

    `headers` holds the header of every cell. It is read only if `aliases` is too large to
    broadcast, to find the aliases in use and the hot keys.
    """
    if aliases.is_small:
        resolved = aliases.join(cells.withColumn("alias", label)).drop("alias")
    else:
        resolved = resolve_headers(headers, label, aliases.table).join(cells)
    return drop_null_keys(resolved, ["candidat_id"])


def resolve_aliases(df: DataFrame, label_column: str, aliases: DataFrame) -> DataFrame:
    """Add `candidat_id` by looking up the upper-cased `label_column`. Unmatched rows are kept with null."""
    id_lookup = resolve_headers(
        df.select(label_column),
        F.upper(label_column),
        aliases.select("alias", "candidat_id"),
    )
    return id_lookup.join(df, "left").select(*df.columns, "candidat_id")
