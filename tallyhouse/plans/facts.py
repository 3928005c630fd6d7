"""Vote facts: one row per station and candidate for every result file declared in the manifest.

The station is not stored, so facts that differ only by id are expected and never deduplicated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import round_to_int
from tallyhouse.operators.aliases import resolve_headers
from tallyhouse.operators.constraints import conform_to_schema
from tallyhouse.operators.joins import SkewAwareLookup, count_keys
from tallyhouse.operators.keys import compute_range_count, add_surrogate_key_by_counts
from tallyhouse.operators.rows import drop_null_keys
from tallyhouse.plans.dimensions import NAME_COLUMNS, read_candidate_aliases
from tallyhouse.plans.layouts import (
    MUNICIPAL,
    PRESIDENTIAL,
    ElectionType,
    is_vote_column,
    load_rank,
    vote_label,
    with_layout,
)
from tallyhouse.plans.lines import (
    explode_headers,
    count_cells,
    deduplicate_lines,
    explode_columns,
    cells_per_line,
)
from tallyhouse.runtime import run_concurrently, repartition_by_row_count
from tallyhouse.sources.seed import read_seed
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.store import TableStore, Table

# Fact ids are assigned file by file, and column by column within each file.
LOAD_ORDER = ("load_no", "load_rank", "line_id", "col_no")


def build_manifest_lookup(
    spark: SparkSession, source: str, *elections: ElectionType
) -> SkewAwareLookup:
    """Build a lookup of manifest rows keyed by `fichier`. A file declared twice has two rows."""
    manifest = with_layout(read_seed(spark, source, "election_manifest"))
    declared = manifest.filter(
        F.col("scrutin").isin([election.scrutin for election in elections])
    )
    return SkewAwareLookup(
        declared.withColumnRenamed("tour", "num_tour").drop("ville"), ["fichier"]
    )


def build_header_candidate_lookup(
    lines: DataFrame, election: ElectionType, aliases: DataFrame
) -> SkewAwareLookup:
    """Build a lookup from each `colonne` header, under each possible `layout`, to its candidate."""
    headers = explode_headers(lines).withColumn(
        "layout", F.explode(F.lit(list(election.layouts)))
    )
    return resolve_headers(headers, vote_label("colonne"), aliases)


def convert_lines_to_facts(
    declared_lines: DataFrame, candidate_lookup: SkewAwareLookup
) -> DataFrame:
    """Convert deduplicated lines, already joined to `build_manifest_lookup`, into facts.

    The facts have `LOAD_ORDER` columns instead of an id. Non-vote columns and unknown labels are dropped.
    """
    votes = (
        explode_columns(declared_lines)
        .filter(is_vote_column("colonne"))
        .withColumns(
            {
                "load_rank": load_rank("colonne"),
                "nb_voix": round_to_int(F.col("valeur")),
            }
        )
    )
    resolved = candidate_lookup.join(
        votes.select(*candidate_lookup.on, *LOAD_ORDER, "nb_voix", "num_tour", "annee")
    )
    return drop_null_keys(resolved, ["candidat_id"]).drop(*candidate_lookup.on)


def _make_fact_converter(
    lines: DataFrame,
    source: str,
    election: ElectionType,
    aliases: DataFrame | None = None,
) -> Callable[[DataFrame, int], DataFrame]:
    """Build the lookups once and return a function that maps a subset of `lines` and its cell count to facts."""
    spark = lines.sparkSession
    if aliases is None:
        aliases = read_candidate_aliases(spark, source, *NAME_COLUMNS)
    manifest_lookup, candidate_lookup = run_concurrently(
        spark,
        lambda: build_manifest_lookup(spark, source, election),
        lambda: build_header_candidate_lookup(lines, election, aliases),
    )

    def to_facts(subset: DataFrame, cell_count: int) -> DataFrame:
        deduplicated = deduplicate_lines(
            repartition_by_row_count(subset, cell_count, "line_id"),
            "fichier",
            "colonnes",
        )
        # The join sorts entire lines, so size its tasks by cell count too.
        key_counts = count_keys(
            subset.withColumn("_cells", cells_per_line()), ["fichier"], weight="_cells"
        )
        return convert_lines_to_facts(
            manifest_lookup.join(deduplicated, usage=key_counts), candidate_lookup
        )

    return to_facts


def read_facts(spark: SparkSession, source: str, election: ElectionType) -> DataFrame:
    """Read the facts for one election type from the source tables, without assigning ids."""
    lines = read_table(spark, source, election.lines)
    return _make_fact_converter(lines, source, election)(lines, count_cells(lines))


def build_facts_with_ids(
    spark: SparkSession,
    source: str,
    election: ElectionType,
    aliases: DataFrame | None = None,
) -> DataFrame:
    """Build the facts with an `id` in `LOAD_ORDER`. The result is not materialized, so write it before reuse."""
    lines = read_table(spark, source, election.lines)
    to_facts, line_count, cell_count = run_concurrently(
        spark,
        lambda: _make_fact_converter(lines, source, election, aliases),
        lines.count,
        lambda: count_cells(lines),
    )
    sample_fraction = min(
        compute_range_count(spark, cell_count) / max(line_count, 1), 1.0
    )
    sample = to_facts(
        lines.sample(fraction=sample_fraction, seed=0),
        int(sample_fraction * cell_count),
    )
    return add_surrogate_key_by_counts(
        to_facts(lines, cell_count), LOAD_ORDER, sample, size=cell_count
    )


def build_file_report(
    manifest: DataFrame, statuses: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return each manifest row with its file's `status` ('missing' if absent) and its fact count."""
    fact_counts = facts.groupBy("load_no").agg(F.count("*").alias("n_facts"))
    return (
        manifest.join(statuses, "fichier", "left")
        .join(fact_counts, "load_no", "left")
        .select("load_no", "fichier", "scrutin", "annee", "tour", "status", "n_facts")
        .fillna({"status": "missing", "n_facts": 0})
    )


def _write_facts(
    spark: SparkSession, source: str, target: str | None, election: ElectionType
) -> DataFrame:
    name = election.results.name
    schema = election.results.columns
    store = TableStore(spark, target)
    # Keep `load_no` in the data files alongside the table's columns, so the report need not recompute the facts.
    facts = conform_to_schema(
        build_facts_with_ids(spark, source, election), f"{schema}, load_no bigint"
    )
    staged = store.stage(name, facts)
    manifest = read_seed(spark, source, "election_manifest")
    delivered_files = (
        read_table(spark, source, election.lines).select("fichier").distinct()
    )
    report = build_file_report(
        manifest.filter(F.col("scrutin") == election.scrutin),
        delivered_files.withColumn("status", F.lit("ok")),
        store.load(staged),
    )
    store.publish(
        {
            name: Table(schema, staged.parts),
            f"{name}_files": store.stage(f"{name}_files", report),
        }
    )
    return store.read(name)


def build_presidential_facts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the vote facts, with ids, per station and candidate for all declared presidential files.

    The `resultats_presidentielles_files` table reports missing files and the fact count per file.
    """
    return _write_facts(spark, source, target, PRESIDENTIAL)


def build_municipal_facts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the vote facts, with ids, for all declared municipal lists, attributed to the list leaders.

    The `resultats_municipales_files` table reports missing files and the fact count per file.
    """
    return _write_facts(spark, source, target, MUNICIPAL)
