"""Streaming national vote totals, where corrections supersede a polling station's earlier counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.labels import VOTE_PREFIX
from tallyhouse.functions.text import underscores_to_spaces, trim_space
from tallyhouse.plans.lines import (
    ROUND_KEY,
    STATION_ROUND_KEY,
    VERSION_ORDER,
    with_station_code,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.store import TableStore, Table
from tallyhouse.streaming.batches import publish_each_batch, this_batch
from tallyhouse.streaming.replay import replay

TOTALS_TABLE = "live_totals"

_REQUIRED_COLUMNS = ("ville", "bureau", *ROUND_KEY, *VERSION_ORDER, "colonnes")


def _normalize_label(header: Column) -> Column:
    return underscores_to_spaces(
        F.regexp_replace(F.upper(trim_space(header)), f"^{VOTE_PREFIX.upper()}", "")
    )


def _build_changelog(lines: DataFrame) -> DataFrame:
    """For each updated station, emit its new `colonnes` with `sign` 1 and retract the previous ones with -1.

    The state store holds the few versions of each station's line, so the cost of a micro-batch
    depends only on the stations it contains, regardless of how long the stream has been running.
    """
    version = F.struct(*VERSION_ORDER, "colonnes", this_batch().alias("batch"))
    stations_df = with_station_code(lines).select(
        *STATION_ROUND_KEY, version.alias("version")
    )
    history_df = stations_df.groupBy(*STATION_ROUND_KEY).agg(
        F.collect_set("version").alias("versions")
    )
    current_version = F.array_max("versions")
    previous_version = F.array_max(
        F.filter("versions", lambda v: v["batch"] != this_batch())
    )
    version_pairs_df = history_df.select(
        *ROUND_KEY, current_version.alias("now"), previous_version.alias("before")
    )
    return version_pairs_df.filter("NOT now.line_id <=> before.line_id").selectExpr(
        *ROUND_KEY,
        "stack(2, now.colonnes, 1L, before.colonnes, -1L) AS (colonnes, sign)",
    )


def _aggregate_deltas(changelog_df: DataFrame) -> DataFrame:
    """Compute vote and station count deltas by label. A label repeated within a line counts as one station.

    Lines with identical headers are pre-aggregated to reduce the number of labels to normalize.
    """
    valid_cells = F.filter(
        "colonnes", lambda cell: cell["colonne"].isNotNull() & (cell["valeur"] >= 0)
    )
    cells_df = changelog_df.withColumn("cells", valid_cells).select(
        *ROUND_KEY,
        "sign",
        F.col("cells.colonne").alias("headers"),
        F.posexplode_outer("cells.valeur"),
    )
    subtotals_df = cells_df.groupBy(*ROUND_KEY, "headers", "pos").agg(
        F.sum(F.col("col") * F.col("sign")).alias("votes"), F.sum("sign").alias("lines")
    )
    label = F.col("labels")[F.col("pos")]
    station_delta = F.when(
        F.array_position("labels", label) == F.col("pos") + 1, F.col("lines")
    ).otherwise(0)
    return (
        subtotals_df.filter("pos IS NOT NULL")
        .withColumn("labels", F.transform("headers", _normalize_label))
        .select(
            *ROUND_KEY, label.alias("label"), "votes", station_delta.alias("n_stations")
        )
    )


def keep_live_totals(lines: DataFrame, store: TableStore) -> DataStreamWriter:
    """Publish the vote total, station count and vote share per label after each micro-batch.

    Each micro-batch adds the counts of newly current lines and retracts those of the lines they supersede.
    """

    def stage_batch(changelog_df: DataFrame) -> dict[str, Table]:
        deltas_df = _aggregate_deltas(changelog_df)
        totals_df = (
            deltas_df.unionByName(
                store.load(store.table_like(TOTALS_TABLE, deltas_df)).drop("share")
            )
            .groupBy(*ROUND_KEY, "label")
            .agg(F.sum("votes").alias("votes"), F.sum("n_stations").alias("n_stations"))
            .filter("n_stations > 0")
            .withColumn(
                "share",
                F.try_divide(
                    "votes", F.sum("votes").over(Window.partitionBy(*ROUND_KEY))
                ),
            )
        )
        return {TOTALS_TABLE: store.stage(TOTALS_TABLE, totals_df)}

    return publish_each_batch(_build_changelog(lines), store, stage_batch).outputMode(
        "update"
    )


def stream_live_totals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the presidential lines through the live totals stream and return the final national totals."""
    store = TableStore(spark, target)
    replay(
        read_table(spark, source, "presidential_lines").select(*_REQUIRED_COLUMNS),
        store,
        keep_live_totals,
    )
    return store.read(TOTALS_TABLE)
