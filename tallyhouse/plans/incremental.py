"""Incremental loads that update part of a stored table without rewriting its other files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import extract_station_code
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.constraints import conform_to_schema
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.keys import add_surrogate_key_after_max
from tallyhouse.operators.rows import get_latest_by_key
from tallyhouse.plans.deliveries import delivered_indicators
from tallyhouse.plans.facts import LOAD_ORDER, read_facts
from tallyhouse.plans.indicators import (
    SERIES_KEY,
    known_values,
    read_series,
    union_series,
)
from tallyhouse.plans.layouts import MUNICIPAL
from tallyhouse.plans.lines import (
    ROUND_KEY,
    STATION_ROUND_KEY,
    VERSION_ORDER,
    with_station_code,
)
from tallyhouse.plans.schema import MUNICIPAL_RESULTS
from tallyhouse.runtime import (
    run_concurrently,
    repartition_by_row_count,
    compute_task_count,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.store import TableStore, Table

STATION_LINES = "station_lines"
UNMATCHED_LINES = "lines_without_station"
INDICATOR_SERIES = "indicator_series"

_RESULTS_TABLE = MUNICIPAL_RESULTS.name
_YEAR_PARTITION_PREFIX = "year_"
# A full result line uses about as much memory as this many narrow rows.
_LINE_WEIGHT = 8


def _year_partition() -> Column:
    return F.concat_ws("", F.lit(_YEAR_PARTITION_PREFIX), "annee")


def _repartition_by_year(df: DataFrame) -> DataFrame:
    """Rebalance by year to avoid every task writing a small file for every year."""
    return df.hint("rebalance", "annee")


def append_with_ids(
    store: TableStore, table_name: str, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Append rows that have no id yet, assigning ids after the table's current maximum."""
    stored = store.read(table_name)
    return store.append(
        table_name,
        add_surrogate_key_after_max(df, order_by, stored).select(*stored.columns),
    )


def append_missing_elections(
    store: TableStore, table_name: str, facts: DataFrame
) -> DataFrame:
    """Append the facts of each year and round missing from the table, continuing its id sequence.

    All missing elections are appended in one atomic write, oldest first, so a failure appends nothing.
    """
    election_key = ["annee", "num_tour"]
    missing = join_lookup(
        facts,
        store.read(table_name).select(*election_key).distinct(),
        election_key,
        "left_anti",
    )
    return append_with_ids(store, table_name, missing, [*election_key, *LOAD_ORDER])


def append_municipal_facts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append the municipal elections missing from the stored results, and return the full table.

    A new `target` is initialized from `stored_results`. Reruns are idempotent.
    """
    store = TableStore(spark, target)
    _, facts = run_concurrently(
        spark,
        lambda: store.start_with(
            _RESULTS_TABLE, read_table(spark, source, "stored_results")
        ),
        lambda: read_facts(spark, source, MUNICIPAL),
    )
    return append_missing_elections(store, _RESULTS_TABLE, facts)


def replace_year(
    store: TableStore, table_name: str, facts: DataFrame, year: int
) -> DataFrame:
    """Overwrite one year's stored rows with its facts, assigning ids after those of all retained rows.

    Only that year's partition is written. If another job stored rows without partitioning them by
    year, the table is first repartitioned, once.
    """
    stored = store.tables()[table_name]
    by_year = stored.only(
        [name for name in stored.parts if name.startswith(_YEAR_PARTITION_PREFIX)]
    )
    if by_year != stored:
        by_year = store.stage_parts(table_name, store.load(stored), _year_partition())
    other_years = by_year.without([f"{_YEAR_PARTITION_PREFIX}{year}"])
    new_facts = add_surrogate_key_after_max(
        facts.filter(F.col("annee") == year), LOAD_ORDER, store.load(other_years)
    )
    staged = store.stage_parts(
        table_name, conform_to_schema(new_facts, other_years.columns), _year_partition()
    )
    store.publish({table_name: other_years.plus(staged)})
    return store.read(table_name)


def replace_election_year(
    spark: SparkSession, source: str, target: str | None = None, year: int = 2014
) -> DataFrame:
    """Reload one year of the stored municipal results, and summarize the table by year and round.

    A new `target` is initialized from `stored_results`.
    """
    store = TableStore(spark, target)
    _, facts = run_concurrently(
        spark,
        lambda: store.start_with(
            _RESULTS_TABLE,
            read_table(spark, source, "stored_results"),
            _year_partition(),
        ),
        lambda: read_facts(spark, source, MUNICIPAL),
    )
    return (
        replace_year(store, _RESULTS_TABLE, facts, year)
        .groupBy("annee", "num_tour")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            sum_or_zero("nb_voix").alias("votes"),
        )
    )


def compare_results(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the rows kept, removed and added per election and candidate. Ids are ignored."""
    election_key = ["annee", "num_tour"]
    group_key = ["annee", "num_tour", "candidat_id"]
    compare_cols = [*group_key, "nom", "prenom", "nb_voix"]
    combined = before.select(*compare_cols, F.lit(False).alias("is_new")).union(
        after.select(*compare_cols, F.lit(True))
    )
    counts = combined.groupBy(*compare_cols).agg(
        F.expr("count_if(NOT is_new) AS old"), F.expr("count_if(is_new) AS new")
    )
    n_old = F.col("old")
    n_new = F.col("new")
    n_kept = F.least("old", "new")
    metrics = {"n_kept": n_kept, "n_removed": n_old - n_kept, "n_added": n_new - n_kept}
    metrics |= {
        "votes_before": n_old * F.col("nb_voix"),
        "votes_after": n_new * F.col("nb_voix"),
    }
    totals = counts.groupBy(*group_key).agg(
        *[sum_or_zero(value).alias(name) for name, value in metrics.items()]
    )
    # Wrap the join key in a struct so that the join is null-safe on year and round.
    totals = materialize(totals.withColumn("election", F.struct(*election_key)))
    reloaded = (
        totals.filter("n_kept + n_added > 0")
        .select("election", F.lit(True).alias("reloaded"))
        .distinct()
    )
    outcome = (
        F.when(F.col("reloaded").isNull(), "election_lost")
        .when(F.expr("n_kept + n_added = 0"), "lost")
        .when(F.expr("n_kept + n_removed = 0"), "new")
        .when(F.expr("n_removed + n_added > 0"), "changed")
        .otherwise("same")
    )
    return join_lookup(totals, reloaded, ["election"], "left").select(
        *group_key, *metrics, outcome.alias("outcome")
    )


def preview_reload(spark: SparkSession, source: str) -> DataFrame:
    """Report what a full reload would remove from, add to and keep in the stored municipal results."""
    return compare_results(
        read_table(spark, source, "stored_results"),
        read_facts(spark, source, MUNICIPAL),
    )


def _stage_upsert(
    store: TableStore,
    table_name: str,
    updates: DataFrame,
    keys: Sequence[str],
    buckets: int,
) -> Table:
    """Stage an upsert that keeps the latest row per key, rewriting only the partitions that `updates` change."""
    table = store.table_like(table_name, updates)
    # Partition names such as `2022_1_5_of_8` encode the bucket count, so a table keeps its original count.
    buckets = int(next(iter(table.parts), f"_{buckets}").rpartition("_")[2])
    partition = F.concat_ws(
        "_",
        *ROUND_KEY,
        F.pmod(F.xxhash64(*keys), F.lit(buckets)),
        F.lit(f"of_{buckets}"),
    )
    order_by = [*VERSION_ORDER, "_is_stored"]

    def union_with_flag(stored: DataFrame, new: DataFrame) -> DataFrame:
        return new.withColumn("_is_stored", F.lit(False)).unionByName(
            stored.withColumn("_is_stored", F.lit(True))
        )

    # Detect changed partitions from keys and versions alone, so full rows are shuffled only once.
    versions = union_with_flag(
        store.touched_parts(table_name, updates, partition), updates
    ).select(*dict.fromkeys([*keys, *ROUND_KEY, *order_by]))
    latest_versions = get_latest_by_key(
        repartition_by_row_count(versions, versions.count(), *keys), keys, order_by
    )
    partition_stats = latest_versions.groupBy(partition).agg(
        F.count("*"), F.every("_is_stored").alias("_stands")
    )
    changed_sizes = dict(
        partition_stats.filter("NOT _stands").drop("_stands").collect()
    )
    if not changed_sizes:
        return table
    num_slices = compute_task_count(
        store.spark, _LINE_WEIGHT * max(changed_sizes.values())
    )
    shuffle_keys = {
        "_part": partition,
        "_slice": F.pmod(F.hash(*keys), F.lit(num_slices)),
    }

    def merge_latest(stored: DataFrame, new: DataFrame) -> DataFrame:
        repartitioned = repartition_by_row_count(
            union_with_flag(stored, new).withColumns(shuffle_keys),
            _LINE_WEIGHT * sum(changed_sizes.values()),
            *shuffle_keys,
        )
        return get_latest_by_key(
            repartitioned, [*keys, *shuffle_keys], order_by
        ).select(*updates.columns)

    return store.stage_merge(
        table_name,
        updates.filter(partition.isin(*changed_sizes)),
        partition,
        merge_latest,
    )


def merge_station_lines(store: TableStore, batch: DataFrame, buckets: int = 8) -> None:
    """Upsert result lines into the table that holds the current line per station and round.

    The latest version replaces the entire row regardless of arrival order, so batches may be
    reordered or replayed. Lines without a station code are deduplicated and quarantined.

    A new table hashes each round into `buckets` by station; choose enough that rewriting one is
    cheap. Unchanged buckets are read only for keys and versions, and not at all if the batch misses them.
    """
    unmatched = batch.filter(extract_station_code("bureau").isNull())
    current, quarantine = run_concurrently(
        store.spark,
        lambda: _stage_upsert(
            store, STATION_LINES, with_station_code(batch), STATION_ROUND_KEY, buckets
        ),
        lambda: _stage_upsert(store, UNMATCHED_LINES, unmatched, ["line_id"], buckets),
    )
    store.publish({STATION_LINES: current, UNMATCHED_LINES: quarantine})


def merge_indicators(store: TableStore, delivered: DataFrame) -> DataFrame:
    """Upsert quarterly values into the stored series, and return every row with the `action` applied.

    Only valid `indicator_rows` with a non-null value are merged, using the latest delivery per quarter.
    """
    valid = delivered.filter((F.col("status") == "ok") & F.col("value").isNotNull())
    recency_cols = ["modified_at", "file_path", "row_no"]
    latest = get_latest_by_key(
        valid.select(*SERIES_KEY, "value", *recency_cols), SERIES_KEY, recency_cols
    )
    updates = materialize(latest.drop(*recency_cols))
    before = store.read(INDICATOR_SERIES).withColumnRenamed("value", "_before")
    merged = store.stage_merge(
        INDICATOR_SERIES,
        updates,
        _year_partition(),
        lambda stored, new: _repartition_by_year(
            stored.join(new, list(SERIES_KEY), "left_anti").unionByName(new)
        ),
    )
    store.publish({INDICATOR_SERIES: merged})
    action = (
        F.when(F.col("_before").isNull(), "inserted")
        .when(F.col("_before") != F.col("value"), "updated")
        .otherwise("kept")
    )
    compared = store.load(merged).join(before, list(SERIES_KEY), "left")
    return compared.select(*SERIES_KEY, "value", action.alias("action"))


def merge_indicator_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the indicator files of the raw folder into the stored quarterly series.

    A new `target` is initialized from the crime, poverty and income tables.
    """
    store = TableStore(spark, target)
    initial = _repartition_by_year(
        known_values(union_series(read_series(spark, source)))
    )
    _, delivered = run_concurrently(
        spark,
        lambda: store.start_with(INDICATOR_SERIES, initial, _year_partition()),
        lambda: delivered_indicators(spark, source),
    )
    return merge_indicators(store, delivered)
