"""Streaming ingestion of result lines into the vote fact table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.dimensions import read_candidate_aliases
from tallyhouse.plans.facts import (
    build_header_candidate_lookup,
    build_manifest_lookup,
    convert_lines_to_facts,
)
from tallyhouse.plans.layouts import MUNICIPAL, ElectionType
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import materialize, materialize_as_parquet
from tallyhouse.storage.store import TableStore, Table
from tallyhouse.streaming.batches import publish_each_batch
from tallyhouse.streaming.replay import replay

FACTS_TABLE = "vote_facts"


def load_arriving_lines(
    lines: DataFrame, store: TableStore, lists: str, election: ElectionType = MUNICIPAL
) -> DataStreamWriter:
    """Deduplicate lines and append their facts, using the manifest, register and overrides in `lists`.

    The reference data is read once at stream startup. Duplicates can arrive arbitrarily late, so
    there is no watermark and the state store retains every `line_id`.
    """
    manifest_df, aliases_df = run_concurrently(
        store.spark,
        lambda: build_manifest_lookup(store.spark, lists, election),
        lambda: materialize_as_parquet(read_candidate_aliases(store.spark, lists)),
    )

    def stage_batch(batch_df: DataFrame) -> dict[str, Table]:
        batch_df = materialize(batch_df)
        facts_df = convert_lines_to_facts(
            manifest_df.join(batch_df),
            build_header_candidate_lookup(batch_df, election, aliases_df),
        )
        return {
            FACTS_TABLE: store.stage_append(FACTS_TABLE, facts_df.drop("load_rank"))
        }

    deduplicated_df = lines.select("line_id", "fichier", "colonnes").dropDuplicates(
        ["line_id"]
    )
    return publish_each_batch(deduplicated_df, store, stage_batch)


def stream_municipal_facts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the municipal lines through the streaming loader and return the stored facts.

    Facts are keyed by manifest row, line and column, so keys do not depend on arrival order.
    """
    store = TableStore(spark, target)
    replay(
        read_table(spark, source, MUNICIPAL.lines),
        store,
        partial(load_arriving_lines, lists=source),
    )
    return store.read(FACTS_TABLE)
