"""Reports for maintaining the register of ballot labels and the manual alias overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.labels import normalize_list_name
from tallyhouse.operators.aliases import (
    explode_entry_aliases,
    generate_aliases,
    get_latest_overrides,
)
from tallyhouse.operators.graph import resolve_link_chains, with_connected_component
from tallyhouse.operators.joins import SkewAwareLookup, join_lookup
from tallyhouse.operators.similarity import find_fuzzy_matches
from tallyhouse.plans.lines import explode_headers
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.seed import read_seed
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import materialize

SUGGESTIONS_PER_LABEL = 3


def alias_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Report aliases that could misattribute votes: shared by several entries, redirected, or dangling."""
    by_person = explode_entry_aliases(
        read_seed(spark, source, "candidate_entries")
    ).groupBy("alias", "prenom", "nom")
    alias_stats = (
        by_person.agg(F.count("*").alias("n"), F.max("entry_no").alias("last"))
        .groupBy("alias")
        .agg(
            F.sum("n").alias("n_entries"),
            F.count("*").alias("n_people"),
            F.max("last").alias("own_id"),
        )
    )
    generated_lookup = SkewAwareLookup(alias_stats, ["alias"])
    overrides = get_latest_overrides(read_seed(spark, source, "alias_overrides"))
    manual_aliases = generated_lookup.join(
        overrides.withColumnRenamed("cible", "alias"), "left"
    ).selectExpr("variante AS alias", "own_id AS manual_id", "true AS is_manual")
    problems = F.array(
        F.when(F.col("n_entries") > 1, "contested"),
        F.when(F.col("manual_id") != F.col("own_id"), "redirected"),
        F.when(F.col("is_manual") & F.col("manual_id").isNull(), "dangling"),
    )
    resolved_id = F.when(F.col("is_manual"), F.col("manual_id")).otherwise(
        F.col("own_id")
    )
    return (
        generated_lookup.table.join(manual_aliases, "alias", "full")
        .withColumn("problem", F.explode(problems))
        .filter("problem IS NOT NULL")
        .select(
            "alias",
            "problem",
            "n_entries",
            "n_people",
            resolved_id.alias("candidat_id"),
        )
        .fillna(0, ["n_entries", "n_people"])
    )


def alias_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """Suggest the three closest register labels within edit distance 2 for each unmatched municipal header."""
    entries = read_seed(spark, source, "candidate_entries")
    targets = entries.groupBy(normalize_list_name("libelle").alias("target")).agg(
        F.max("entry_no").alias("candidat_id")
    )
    headers = (
        explode_headers(read_table(spark, source, "municipal_lines"))
        .dropna()
        .distinct()
    )
    labels = headers.select(normalize_list_name("colonne").alias("label")).distinct()
    unmatched = labels.join(targets, F.col("label") == F.col("target"), "left_anti")
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy("distance", "target")
    )
    return (
        find_fuzzy_matches(unmatched, "label", targets, "target", SUGGESTIONS_PER_LABEL)
        .select("label", rank.alias("rank"), "target", "distance", "candidat_id")
        .filter(F.col("rank") <= SUGGESTIONS_PER_LABEL)
    )


def candidate_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group register entries into connected components, linked by a shared label or leader.

    A group that spans several parties usually indicates a false match between unrelated people.
    """
    entries = read_seed(spark, source, "candidate_entries")
    entry_aliases = explode_entry_aliases(entries).selectExpr("alias", "entry_no AS a")
    # Link each entry to the first entry with the same alias: n edges instead of n² for all pairs.
    first_entries = entry_aliases.groupBy("alias").agg(
        F.min("a").alias("b"), F.count("*").alias("n")
    )
    edges = join_lookup(entry_aliases, first_entries.filter("n > 1"), ["alias"]).select(
        "a", "b"
    )
    components = materialize(
        with_connected_component(
            entries.select("entry_no", "parti"), "entry_no", edges, "group_id"
        )
    )
    group_stats = components.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.count_distinct("parti").alias("n_parties")
    )
    return join_lookup(components, group_stats, ["group_id"]).select(
        "entry_no", *group_stats.columns
    )


def alias_override_chains(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each override transitively to its final alias.

    The load follows only one hop, so a chained override should point directly at its final alias.
    """
    overrides = get_latest_overrides(read_seed(spark, source, "alias_overrides"))
    generated_aliases = generate_aliases(read_seed(spark, source, "candidate_entries"))
    chains, target_lookup = run_concurrently(
        spark,
        lambda: resolve_link_chains(
            overrides.selectExpr("variante AS node", "cible AS next")
        ),
        lambda: SkewAwareLookup(
            generated_aliases.withColumnRenamed("alias", "end"), ["end"]
        ),
    )
    status = F.when(F.col("end").isNull(), "cycle").when(
        F.col("candidat_id").isNull(), "dangling"
    )
    return target_lookup.join(chains, "left").select(
        F.col("node").alias("variante"),
        status.otherwise("resolved").alias("status"),
        F.col("end").alias("final_alias"),
        F.col("hops").cast("int"),
        "candidat_id",
    )
