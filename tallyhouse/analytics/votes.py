"""The analysis table: current vote counts per candidate and polling station.

Unlike the warehouse fact tables, it keeps station-level grain, applies corrections and needs no manifest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.labels import strip_vote_prefix
from tallyhouse.functions.numbers import INT_MAX, round_to_int, sum_or_zero
from tallyhouse.functions.text import trim_space
from tallyhouse.operators.aliases import join_by_header
from tallyhouse.operators.joins import SkewAwareLookup
from tallyhouse.operators.rows import union_batches
from tallyhouse.plans.dimensions import NAME_COLUMNS, read_candidate_aliases
from tallyhouse.plans.layouts import ELECTION_TYPES, PRESIDENTIAL, ElectionType
from tallyhouse.plans.lines import (
    ROUND_KEY,
    STATION_KEY,
    STATION_YEAR_KEY,
    explode_headers,
    count_cells,
    get_latest_lines,
    explode_columns,
)
from tallyhouse.runtime import run_concurrently, repartition_by_row_count
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.store import TableStore

# The six political blocs in the official label list, and their vote share columns.
BLOCS = ("AUBE", "CIME", "MIDI", "RIVE", "SOIR", "VAL")
SHARE_COLUMNS = tuple(f"share_{bloc.lower()}" for bloc in BLOCS)


def unpivot_current_lines(
    lines: DataFrame, *columns: str, size: int | None = None
) -> DataFrame:
    """Unpivot the latest lines into one (round, station, `columns`, colonne, nb_voix) row per vote count.

    Pass `size` to reuse an already computed `count_cells(lines)`.
    """
    size = count_cells(lines) if size is None else size
    cells = explode_columns(get_latest_lines(lines, *columns, "colonnes", size=size))
    return cells.filter(F.col("valeur").between(0, INT_MAX)).select(
        *ROUND_KEY,
        *STATION_KEY,
        *columns,
        "colonne",
        round_to_int(F.col("valeur")).alias("nb_voix"),
    )


def _build_alias_lookup(
    spark: SparkSession, source: str, *detail_cols: str
) -> SkewAwareLookup:
    return SkewAwareLookup(
        read_candidate_aliases(spark, source, *detail_cols), ["alias"]
    )


def resolve_current_votes(
    lines: DataFrame, aliases: SkewAwareLookup, *columns: str, by_station: bool = False
) -> DataFrame:
    """Join `unpivot_current_lines` with `aliases`, keeping cells whose header resolves to a candidate.

    `by_station` partitions the result by station and year, into partitions of bounded size. This adds
    a shuffle only if the aliases in use are too large to broadcast.
    """
    label = strip_vote_prefix(F.upper(trim_space("colonne")))
    size = count_cells(lines)
    votes = join_by_header(
        unpivot_current_lines(lines, *columns, size=size),
        explode_headers(lines),
        label,
        aliases,
    )
    return (
        repartition_by_row_count(votes, size, *STATION_YEAR_KEY)
        if by_station
        else votes
    ).drop("colonne")


def per_station(votes: DataFrame) -> DataFrame:
    """Sum the cells of a line that resolve to the same candidate. Not needed if the caller only sums votes."""
    group_keys = [name for name in votes.columns if name != "nb_voix"]
    return votes.groupBy(*group_keys).agg(F.sum("nb_voix").alias("nb_voix"))


def read_votes_by_election(
    spark: SparkSession,
    source: str,
    detail_cols: Sequence[str] = (),
    columns: Sequence[str] = (),
    by_station: bool = False,
) -> list[DataFrame]:
    """Return one DataFrame of current votes per election type, with `scrutin` and the candidate `detail_cols`."""
    aliases = _build_alias_lookup(spark, source, *detail_cols)

    def read_votes(election: ElectionType) -> DataFrame:
        cells = resolve_current_votes(
            read_table(spark, source, election.lines),
            aliases,
            *columns,
            by_station=by_station,
        )
        return cells.select(F.lit(election.scrutin).alias("scrutin"), "*")

    return run_concurrently(
        spark, *[partial(read_votes, election) for election in ELECTION_TYPES]
    )


def read_presidential_votes(
    spark: SparkSession, source: str, *detail_cols: str
) -> DataFrame:
    """Read current presidential votes, with any candidate `detail_cols`."""
    lines = read_table(spark, source, PRESIDENTIAL.lines)
    return resolve_current_votes(
        lines, _build_alias_lookup(spark, source, *detail_cols), by_station=True
    )


def read_first_round_bloc_votes(spark: SparkSession, source: str) -> DataFrame:
    """Read presidential votes for candidates with a bloc in the first round, which all blocs contest."""
    lines = read_table(spark, source, PRESIDENTIAL.lines).filter("tour = 1")
    return resolve_current_votes(
        lines, _build_alias_lookup(spark, source, "bloc")
    ).filter("bloc IS NOT NULL")


def bloc_share_aggregates(votes: str) -> list[Column]:
    """Return aggregate expressions for each bloc's share of a group's `votes`, 0 for an absent bloc."""
    return [
        F.try_divide(
            sum_or_zero(F.when(F.col("bloc") == bloc, F.col(votes))), F.sum(votes)
        ).alias(share_col)
        for bloc, share_col in zip(BLOCS, SHARE_COLUMNS)
    ]


def unpivot_bloc_shares(wide_df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the six share columns into (`id_cols`, bloc, share) rows."""
    renamed = wide_df.withColumnsRenamed(dict(zip(SHARE_COLUMNS, BLOCS)))
    return renamed.unpivot(list(id_cols), list(BLOCS), "bloc", "share")


def top_by_votes(key_col: str, votes: str) -> Column:
    """Return an aggregate expression for the `key_col` with the most `votes`, breaking ties by smallest key."""
    return F.min_by(key_col, F.struct(-F.col(votes), key_col))


def station_votes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the analysis table for all elections, with names and blocs, partitioned by year and round."""
    votes = union_batches(
        map(
            per_station,
            read_votes_by_election(
                spark, source, [*NAME_COLUMNS, "bloc"], by_station=True
            ),
        )
    )
    return (
        TableStore(spark, target)
        .replace("station_votes", votes, ROUND_KEY)
        .select(*votes.columns)
    )
