"""End-to-end pipeline: clean raw files into a folder, then load that folder into warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero, text_to_int
from tallyhouse.operators.aliases import resolve_headers
from tallyhouse.operators.keys import add_surrogate_key
from tallyhouse.operators.rows import drop_null_keys, union_batches
from tallyhouse.plans import deliveries
from tallyhouse.plans.clean_folder import CleanFolder
from tallyhouse.plans.dimensions import (
    NAME_COLUMNS,
    read_candidate_aliases,
    candidate_dimension,
    party_dimension,
)
from tallyhouse.plans.facts import build_manifest_lookup, build_file_report
from tallyhouse.plans.indicators import (
    SERIES_TABLES,
    TOWN_QUARTER_KEY,
    UNEMPLOYMENT,
    indicator_table,
)
from tallyhouse.plans.layouts import ELECTION_TYPES, ElectionType, vote_label
from tallyhouse.plans.named_sources import sources_to_load
from tallyhouse.plans.schema import CANDIDATES, INDICATORS, PARTIES
from tallyhouse.plans.warehouse import Builders, WarehouseLoad, warehouse_report
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.folder import read_raw_files, stem
from tallyhouse.sources.seed import read_seed
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.store import TableStore

DECLARED_FILES = "declared_files"
INDICATOR_CONFLICTS = "indicator_conflicts"

_FACT_ORDER = ("load_no", "load_rank", "row_no", "col_no")


def _read_folder_facts(folder: CleanFolder, lists: str) -> DataFrame:
    """Read vote facts from a clean folder. Headers come from its report, so each file is read only once."""
    spark = folder.spark
    headers = (
        folder.report()
        .select(F.explode("headers").alias("header"), "rows_out")
        .dropna()
    )
    layouts = [layout for election in ELECTION_TYPES for layout in election.layouts]
    manifest_lookup, candidate_lookup = run_concurrently(
        spark,
        lambda: build_manifest_lookup(spark, lists, *ELECTION_TYPES),
        lambda: resolve_headers(
            headers.withColumn("layout", F.explode(F.lit(layouts))),
            vote_label("header"),
            read_candidate_aliases(spark, lists, *NAME_COLUMNS),
            weight="rows_out",
        ),
    )
    file_sizes = folder.report().selectExpr("file_path", "output_size AS size")
    votes = deliveries.declared_votes(
        folder.records(), file_sizes, manifest_lookup
    ).select(
        *candidate_lookup.on,
        *_FACT_ORDER,
        "scrutin",
        "annee",
        "num_tour",
        text_to_int(F.col("value")).alias("nb_voix"),
    )
    return drop_null_keys(candidate_lookup.join(votes), ["candidat_id"]).drop(
        *candidate_lookup.on
    )


def _make_result_builders(facts: DataFrame) -> Builders:
    """Return a builder per result table, with ids rebased to 1. Input ids must be contiguous per election type."""
    min_ids = dict(facts.groupBy("scrutin").agg(F.min("id")).collect())

    def build_results(election: ElectionType) -> DataFrame:
        election_facts = facts.filter(F.col("scrutin") == election.scrutin)
        return election_facts.withColumn(
            "id", F.col("id") - min_ids.get(election.scrutin, 1) + 1
        )

    return {
        election.results.name: partial(build_results, election)
        for election in ELECTION_TYPES
    }


def _resolve_indicator_readings(read_records: Callable[..., DataFrame]) -> DataFrame:
    """Resolve one `value` per town, quarter and `measure`, with its file and the min and max of all readings.

    Files can overlap. The latest delivery with a non-null value takes precedence, then its last row.
    """
    recency_cols = ["modified_at", "file_path", "row_no"]
    rates = deliveries.unemployment_cells(read_records(UNEMPLOYMENT)).withColumn(
        "measure", F.lit(UNEMPLOYMENT)
    )
    series = deliveries.indicator_rows(read_records(*SERIES_TABLES)).filter(
        F.col("status") == "ok"
    )
    readings = union_batches(
        df.withColumnsRenamed(
            {UNEMPLOYMENT: "value", "trimestre": "num_trimestre"}
        ).select(*TOWN_QUARTER_KEY, "measure", "value", *recency_cols)
        for df in (rates, series)
    )
    latest = F.max(
        F.struct(F.col("value").isNotNull().alias("has_value"), *recency_cols, "value")
    )
    return (
        readings.filter("ville IS NOT NULL")
        .groupBy(*TOWN_QUARTER_KEY, "measure")
        .agg(
            latest.alias("latest"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .select(
            *TOWN_QUARTER_KEY,
            "measure",
            "latest.value",
            "latest.file_path",
            "least",
            "greatest",
        )
    )


def _build_indicators(readings: DataFrame, zone: str | None) -> DataFrame:
    def get_series(measure: str) -> DataFrame:
        return readings.filter(F.col("measure") == measure).select(
            *TOWN_QUARTER_KEY, F.col("value").alias(measure)
        )

    return indicator_table(
        get_series(UNEMPLOYMENT),
        {measure: get_series(measure) for measure in SERIES_TABLES},
        zone,
    )


def _load_tables(
    folder: CleanFolder, lists: str, store: TableStore, dimensions: Builders
) -> None:
    """Replace the two result tables and the given dimensions, and report on the declared files."""
    with WarehouseLoad(store) as load:
        # A sort scans its input twice, so shuffle first to avoid parsing the files twice.
        facts = add_surrogate_key(
            _read_folder_facts(folder, lists).repartition(*_FACT_ORDER),
            ["scrutin", *_FACT_ORDER],
        )
        load.prepare({**dimensions, **_make_result_builders(facts)})
        load.publish()
    statuses = folder.report().select(stem().alias("fichier"), "status").distinct()
    manifest = read_seed(folder.spark, lists, "election_manifest")
    store.replace(DECLARED_FILES, build_file_report(manifest, statuses, facts))


def load_clean_folder(
    folder: CleanFolder, lists: str, store: TableStore, zone: str | None = None
) -> None:
    """Replace the five warehouse tables from the files of a clean folder.

    `lists` is the folder containing the register, overrides and manifests. `zone` limits the
    indicators to one town. Raises without changing anything if `sources_to_load` finds an input missing.

    The `declared_files` table reports the status of each result file; files that are missing or could
    not be cleaned are skipped. `indicator_conflicts` lists the quarters with conflicting values.
    """
    sources = sources_to_load(folder.report(), lists)

    def read_records(*roles: str) -> DataFrame:
        return folder.records(only=sources.filter(F.col("role").isin(*roles)))

    readings, parties = run_concurrently(
        folder.spark,
        lambda: materialize(_resolve_indicator_readings(read_records)),
        lambda: materialize(
            party_dimension(
                deliveries.party_label_rows(read_records(deliveries.LABEL_LIST))
            )
        ),
    )
    entries = read_seed(folder.spark, lists, "candidate_entries")
    dimensions = {
        PARTIES.name: lambda: parties,
        CANDIDATES.name: lambda: candidate_dimension(entries, parties),
        INDICATORS.name: lambda: _build_indicators(readings, zone),
    }
    _load_tables(folder, lists, store, dimensions)
    store.replace(INDICATOR_CONFLICTS, readings.filter("least < greatest"))


def _clean_archive(spark: SparkSession, source: str, store: TableStore) -> CleanFolder:
    folder = CleanFolder(spark, f"{store.root}/clean")
    folder.clean(read_raw_files(spark, source))
    return folder


def clean_and_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Clean the raw files, load the declared ones as vote facts, and aggregate the votes per candidate."""
    store = TableStore(spark, target)
    _load_tables(_clean_archive(spark, source, store), source, store, dimensions={})
    facts = union_batches(
        store.read(election.results.name).withColumn("scrutin", F.lit(election.scrutin))
        for election in ELECTION_TYPES
    )
    return facts.groupBy(
        "scrutin", "annee", "num_tour", "candidat_id", *NAME_COLUMNS
    ).agg(
        F.count("*").alias("n_facts"),
        F.count_if(F.col("nb_voix").isNull()).alias("n_null"),
        sum_or_zero("nb_voix").alias("votes"),
    )


def load_warehouse_from_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build all five tables from the raw files alone, including label lists and indicator series."""
    store = TableStore(spark, target)
    load_clean_folder(_clean_archive(spark, source, store), source, store)
    return warehouse_report(store)
