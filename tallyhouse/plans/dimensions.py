"""Party and candidate dimensions, and the aliases that map to each candidate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.aliases import alias_table
from tallyhouse.operators.columns import rename_columns, add_literal_columns
from tallyhouse.operators.constraints import conform_to_schema
from tallyhouse.operators.joins import lookup_foreign_key
from tallyhouse.operators.rows import (
    get_distinct_members,
    drop_incomplete_rows,
    drop_null_keys,
)
from tallyhouse.plans.schema import CANDIDATES, PARTIES
from tallyhouse.sources.seed import read_seed
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.store import TableStore

NAME_COLUMNS = ("nom", "prenom")


def _get_distinct_parties(labels: DataFrame) -> DataFrame:
    return drop_incomplete_rows(
        get_distinct_members(labels, ["signification", "bloc"], "line_no")
    )


def party_dimension(labels: DataFrame) -> DataFrame:
    """Return the distinct, complete (party name, bloc) pairs, with ids ordered by first `line_no`.

    There are only a few dozen parties regardless of input size, so an unpartitioned window is safe.
    """
    numbered = _get_distinct_parties(labels).withColumn(
        "id", F.row_number().over(Window.orderBy("line_no"))
    )
    renamed = rename_columns(numbered, {"signification": "nom_parti", "bloc": "bord"})
    return conform_to_schema(renamed, PARTIES.columns)


def candidate_dimension(entries: DataFrame, parties: DataFrame) -> DataFrame:
    """Return one candidate per register entry, with its party id matched by exact name (null if unmatched)."""
    with_party_id = lookup_foreign_key(
        entries, "parti", parties, "nom_parti", "parti_politique_id"
    )
    renamed = rename_columns(with_party_id, {"entry_no": "id"})
    return conform_to_schema(
        add_literal_columns(renamed, {"popularite": (None, "double")}),
        CANDIDATES.columns,
    )


def build_party_dimension(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the party table, built from the official list of political labels."""
    parties = party_dimension(read_table(spark, source, "party_labels"))
    return TableStore(spark, target).replace(PARTIES.name, parties)


def build_candidate_dimension(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the candidate table, built from the register of ballot labels."""
    parties = party_dimension(read_table(spark, source, "party_labels"))
    candidates = candidate_dimension(
        read_seed(spark, source, "candidate_entries"), parties
    )
    return TableStore(spark, target).replace(CANDIDATES.name, candidates)


def build_alias_table(spark: SparkSession, source: str) -> DataFrame:
    """Map every known spelling of a ballot label to one candidate. Manual overrides take precedence."""
    return alias_table(
        read_seed(spark, source, "candidate_entries"),
        read_seed(spark, source, "alias_overrides"),
    )


def read_candidate_details(
    spark: SparkSession, source: str, *detail_cols: str
) -> DataFrame:
    """Return each `candidat_id` with the requested register columns, which may include its party's `bloc`."""
    entries = read_seed(spark, source, "candidate_entries")
    if "bloc" in detail_cols:
        # If a party name appears under two blocs, use the later one, as `candidate_dimension` does.
        parties = _get_distinct_parties(
            read_table(spark, source, "party_labels")
        ).groupBy("signification")
        blocs = parties.agg(F.max_by("bloc", "line_no").alias("bloc"))
        entries = entries.join(blocs, F.col("parti") == F.col("signification"), "left")
    return entries.select(F.col("entry_no").alias("candidat_id"), *detail_cols)


def read_candidate_aliases(
    spark: SparkSession, source: str, *detail_cols: str
) -> DataFrame:
    """Return each resolved `alias` with its `candidat_id` and any `detail_cols` from `read_candidate_details`.

    The details are joined to the aliases rather than the votes, so the votes need only one join.
    """
    aliases = drop_null_keys(build_alias_table(spark, source), ["candidat_id"]).drop(
        "origin"
    )
    return (
        aliases.join(read_candidate_details(spark, source, *detail_cols), "candidat_id")
        if detail_cols
        else aliases
    )
