"""Reports on missing, dropped and duplicated data in the vote fact load.

A column is loaded or dropped as a whole, so these reports first aggregate the cells to one row per
file and header, then apply the same rules as the load.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import round_to_int, sum_or_zero, text_to_int
from tallyhouse.operators.joins import SkewAwareLookup
from tallyhouse.operators.rows import union_batches
from tallyhouse.plans.cleaning import build_clean_records, read_cleanable_files
from tallyhouse.plans.dimensions import read_candidate_aliases, read_candidate_details
from tallyhouse.plans.facts import build_manifest_lookup
from tallyhouse.plans.layouts import (
    ELECTION_TYPES,
    MUNICIPAL_TURNOUT_COLUMNS,
    STATION_COLUMNS,
    ElectionType,
    is_vote_column,
    vote_label,
)
from tallyhouse.plans.lines import explode_headers, count_cells
from tallyhouse.runtime import run_concurrently, repartition_by_row_count
from tallyhouse.sources.folder import FORMATS, file_extension, stem
from tallyhouse.sources.records import explode_cells
from tallyhouse.sources.seed import read_seed
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import materialize

# Maximum number of distinct lines from one file that share a partition key.
_LINES_PER_BLOCK = 1024


def scan_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Classify each manifest file as parsed, raw or missing, and report parsed files that are undeclared."""
    manifest = read_seed(spark, source, "election_manifest")
    raw = read_table(spark, source, "raw_files").filter(file_extension().isin(*FORMATS))
    lines = [
        read_table(spark, source, e.lines).select("fichier", "line_id").distinct()
        for e in ELECTION_TYPES
    ]
    file_occurrences = union_batches(
        df.select("fichier", F.lit(location).alias("place"))
        for location, df in [
            ("manifest", manifest),
            ("raw", raw.withColumn("fichier", stem())),
            ("lines", union_batches(lines)),
        ]
    )
    n_declared, n_raw, n_lines = (
        F.count_if(F.col("place") == loc) for loc in ("manifest", "raw", "lines")
    )
    status = (
        F.when(n_declared == 0, "undeclared")
        .when(n_lines > 0, "parsed")
        .when(n_raw > 0, "raw")
        .otherwise("missing")
    )
    file_statuses = file_occurrences.groupBy("fichier").agg(
        status.alias("status"), n_lines.alias("n_lines"), n_declared.alias("n_declared")
    )
    status_lookup = SkewAwareLookup(
        file_statuses.filter("n_declared > 0 OR n_lines > 0"), ["fichier"]
    )
    return status_lookup.join(manifest.select("fichier", "load_no")).unionByName(
        status_lookup.table.filter("n_declared = 0"), allowMissingColumns=True
    )


def compute_column_totals(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and aggregate cell counts and vote totals per file and header.

    Each line is also counted under its first header: once in `n_lines`, and including duplicates
    in `rows_in`. A line without columns is counted under the null header.
    """
    bucketed = lines.withColumn("_block", F.floor(F.col("line_id") / _LINES_PER_BLOCK))
    deduplicated = (
        repartition_by_row_count(bucketed, count_cells(lines), "fichier", "_block")
        .groupBy("line_id", "fichier", "_block")
        .agg(F.first("colonnes").alias("colonnes"), F.count("*").alias("copies"))
    )
    is_first_cell = F.coalesce("pos", F.lit(0)) == 0
    return (
        deduplicated.select("fichier", "copies", F.posexplode_outer("colonnes"))
        .groupBy("fichier", "col.colonne")
        .agg(
            sum_or_zero(F.when(is_first_cell, F.col("copies"))).alias("rows_in"),
            F.count_if(is_first_cell).alias("n_lines"),
            F.count("pos").alias("n_cells"),
            sum_or_zero(round_to_int(F.col("col.valeur"))).alias("votes"),
        )
    )


def with_drop_reason(
    file_columns: DataFrame, declared: SkewAwareLookup, aliases: SkewAwareLookup
) -> DataFrame:
    """Join (fichier, colonne) rows to their manifest rows and add the drop `reason`, which is null if loaded."""
    labelled = declared.join(file_columns).withColumns(
        {"alias": vote_label("colonne"), "is_selected": is_vote_column("colonne")}
    )
    unresolved = F.when(F.col("candidat_id").isNull(), "unresolved")
    reason = F.when(F.col("is_selected"), unresolved).otherwise("not_selected")
    projected = labelled.select(
        *file_columns.columns, "scrutin", "annee", "num_tour", "alias", "is_selected"
    )
    return aliases.join(projected, "left").withColumn("reason", reason)


def _build_alias_lookup(spark: SparkSession, source: str) -> SkewAwareLookup:
    return SkewAwareLookup(read_candidate_aliases(spark, source), ["alias"])


def _report_per_election_type(
    spark: SparkSession,
    source: str,
    aliases: SkewAwareLookup,
    report_fn: Callable[[DataFrame, SkewAwareLookup, SkewAwareLookup], DataFrame],
) -> DataFrame:
    """Run `report_fn(lines, declared, aliases)` per election type and union the results, tagged with `scrutin`."""

    def build_report(election: ElectionType) -> DataFrame:
        lines = read_table(spark, source, election.lines)
        declared = build_manifest_lookup(spark, source, election)
        return report_fn(lines, declared, aliases).select(
            F.lit(election.scrutin).alias("scrutin"), "*"
        )

    return union_batches(
        run_concurrently(
            spark, *[partial(build_report, election) for election in ELECTION_TYPES]
        )
    )


def _summarize_dropped_columns(classified_columns: DataFrame) -> DataFrame:
    return (
        classified_columns.filter("reason IS NOT NULL")
        .groupBy(
            "scrutin", "annee", F.col("num_tour").alias("tour"), "colonne", "reason"
        )
        .agg(
            F.count_distinct("fichier").alias("n_files"),
            F.sum("n_cells").alias("n_cells"),
            F.sum("votes").alias("votes"),
        )
    )


def _report_dropped_labels(
    lines: DataFrame, declared: SkewAwareLookup, aliases: SkewAwareLookup
) -> DataFrame:
    column_totals = materialize(
        compute_column_totals(lines).filter("n_cells > 0").drop("rows_in", "n_lines")
    )
    return _summarize_dropped_columns(
        with_drop_reason(column_totals, declared, aliases)
    ).drop("scrutin")


def dropped_label_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the columns of manifest files that produce no facts, with the drop reason and votes lost."""
    return _report_per_election_type(
        spark, source, _build_alias_lookup(spark, source), _report_dropped_labels
    )


def dropped_columns(records: DataFrame, lists: str) -> DataFrame:
    """Report dropped columns for cleaned file records. Station and turnout columns do not count as dropped."""
    spark = records.sparkSession
    header = F.col("header")
    cells = explode_cells(records).filter(
        ~header.isin(*STATION_COLUMNS, *MUNICIPAL_TURNOUT_COLUMNS)
    )
    column_totals = cells.groupBy("file_path", header.alias("colonne")).agg(
        F.count("*").alias("n_cells"),
        sum_or_zero(text_to_int(F.col("value"))).alias("votes"),
    )
    inputs = run_concurrently(
        spark,
        lambda: materialize(
            column_totals.withColumn("fichier", stem()).drop("file_path")
        ),
        lambda: build_manifest_lookup(spark, lists, *ELECTION_TYPES),
        lambda: _build_alias_lookup(spark, lists),
    )
    return _summarize_dropped_columns(with_drop_reason(*inputs))


def dropped_file_columns(spark: SparkSession, source: str) -> DataFrame:
    """Report the columns of declared raw files that a load from the clean folder drops, with vote totals."""
    return dropped_columns(
        build_clean_records(read_cleanable_files(spark, source)), source
    )


def _reconcile_counts(
    lines: DataFrame, declared: SkewAwareLookup, aliases: SkewAwareLookup
) -> DataFrame:
    column_totals = materialize(compute_column_totals(lines))
    received = column_totals.withColumnRenamed("votes", "source_votes")
    loaded = with_drop_reason(column_totals, declared, aliases).filter("reason IS NULL")
    combined = received.unionByName(
        loaded.selectExpr("fichier", "n_cells AS n_facts", "votes AS loaded_votes"),
        allowMissingColumns=True,
    )
    metric_columns = [
        "rows_in",
        "n_lines",
        "n_cells",
        "source_votes",
        "n_facts",
        "loaded_votes",
    ]
    count_diff = F.col("n_facts") - F.col("n_cells")
    outcome = (
        F.when(count_diff < 0, "short")
        .when(count_diff > 0, "excess")
        .otherwise("complete")
    )
    totals = combined.groupBy("fichier").agg(
        *[sum_or_zero(name).alias(name) for name in metric_columns]
    )
    return totals.withColumn("outcome", outcome)


def load_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile source rows with loaded facts per result file to detect lost or double-counted votes."""
    return _report_per_election_type(
        spark, source, _build_alias_lookup(spark, source), _reconcile_counts
    )


def _get_candidates_with_facts(
    lines: DataFrame, declared: SkewAwareLookup, aliases: SkewAwareLookup
) -> DataFrame:
    file_columns = materialize(explode_headers(lines, "fichier").distinct())
    return (
        with_drop_reason(file_columns, declared, aliases)
        .filter("reason IS NULL")
        .select("candidat_id")
    )


def candidates_without_facts(spark: SparkSession, source: str) -> DataFrame:
    """Report the register entries with no vote facts, and whether any alias still resolves to them."""
    aliases = _build_alias_lookup(spark, source)
    candidates_with_facts = _report_per_election_type(
        spark, source, aliases, _get_candidates_with_facts
    )
    alias_counts = aliases.table.groupBy("candidat_id").agg(
        F.count("*").alias("n_aliases")
    )
    return (
        read_candidate_details(spark, source, "libelle")
        .join(
            candidates_with_facts.select("candidat_id").distinct(),
            "candidat_id",
            "left_anti",
        )
        .join(alias_counts, "candidat_id", "left")
        .fillna({"n_aliases": 0})
        .withColumn(
            "reason", F.when(F.col("n_aliases") == 0, "shadowed").otherwise("unused")
        )
    )
