"""Election result aggregates: winners, vote shares and swings.

Votes are aggregated before any window function, so a window partition holds only the candidates
on one ballot. This avoids data skew, even if one town has a third of all stations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.votes import (
    unpivot_current_lines,
    read_first_round_bloc_votes,
    top_by_votes,
    per_station,
    read_presidential_votes,
    read_votes_by_election,
)
from tallyhouse.functions.labels import normalize_list_name
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.rows import union_batches
from tallyhouse.plans.dimensions import NAME_COLUMNS, read_candidate_details
from tallyhouse.plans.lines import ROUND_KEY, STATION_KEY, STATION_ROUND_KEY
from tallyhouse.sinks.csv_files import export_csv
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import new_scratch_folder, materialize

TOP_STRONGHOLD_COUNT = 20
MIN_STRONGHOLD_VOTES = 100


def _is_winner(votes_col: str, *location_cols: str) -> Column:
    """Check that a row's vote count is positive and the highest for its location and round, ties included."""
    max_votes = F.max(votes_col).over(Window.partitionBy(*ROUND_KEY, *location_cols))
    return (F.col(votes_col) > 0) & (F.col(votes_col) == max_votes)


def presidential_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute national results per presidential round: votes, share, rank, stations and towns won."""
    town_totals = (
        per_station(read_presidential_votes(spark, source))
        .withColumn("won", _is_winner("nb_voix", *STATION_KEY))
        .groupBy(*ROUND_KEY, "ville", "candidat_id")
        .agg(F.sum("nb_voix").alias("votes"), F.count_if("won").alias("stations_won"))
        .withColumn("won", _is_winner("votes", "ville"))
    )
    national_totals = town_totals.groupBy(*ROUND_KEY, "candidat_id").agg(
        F.sum("votes").alias("votes"),
        F.sum("stations_won").alias("stations_won"),
        F.count_if("won").alias("towns_won"),
    )
    round_window = Window.partitionBy(*ROUND_KEY)
    return national_totals.join(
        read_candidate_details(spark, source, *NAME_COLUMNS), "candidat_id"
    ).select(
        *ROUND_KEY,
        "candidat_id",
        *NAME_COLUMNS,
        "votes",
        F.try_divide("votes", F.sum("votes").over(round_window)).alias("share"),
        F.rank().over(round_window.orderBy(F.desc("votes"))).alias("rank"),
        "stations_won",
        "towns_won",
    )


def municipal_winners(spark: SparkSession, source: str) -> DataFrame:
    """Return each town's winning list in its final round, with the runner-up and the margin.

    Lists are grouped by normalized name, whether or not they appear in the candidate register.
    """
    cells = unpivot_current_lines(read_table(spark, source, "municipal_lines")).filter(
        "colonne IS NOT NULL"
    )
    list_totals = cells.groupBy(
        "ville", *ROUND_KEY, normalize_list_name("colonne").alias("name")
    ).agg(F.sum("nb_voix").alias("votes"))
    election_window = Window.partitionBy("ville", "annee")
    ranked = list_totals.withColumns(
        {
            "last_tour": F.max("tour").over(election_window),
            "place": F.row_number().over(
                election_window.orderBy(F.desc("tour"), F.desc("votes"), "name")
            ),
        }
    )

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("place") == rank, F.col(column)))

    return (
        ranked.filter("tour = last_tour")
        .groupBy("ville", *ROUND_KEY)
        .agg(
            value_at_rank(1, "name").alias("winner"),
            value_at_rank(1, "votes").alias("votes"),
            F.try_divide(value_at_rank(1, "votes"), F.sum("votes")).alias("share"),
            value_at_rank(2, "name").alias("runner_up"),
            (value_at_rank(1, "votes") - value_at_rank(2, "votes")).alias("margin"),
            F.count("*").cast("int").alias("n_lists"),
        )
    )


def town_bloc_shares(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute bloc vote shares per town and round, and export them as CSV to the `target` folder."""
    contest_keys = ["scrutin", *ROUND_KEY, "ville"]
    votes = union_batches(read_votes_by_election(spark, source, ["bloc"]))
    bloc_totals = votes.groupBy(*contest_keys, "bloc").agg(
        F.sum("nb_voix").alias("votes"),
        F.count_distinct("candidat_id").cast("int").alias("n_candidates"),
    )
    town_window = Window.partitionBy(*contest_keys)
    bloc = F.col("bloc")
    is_first = (
        F.row_number().over(town_window.orderBy(bloc.isNull(), F.desc("votes"), bloc))
        == 1
    )
    shares = materialize(
        bloc_totals.select(
            "*",
            F.try_divide("votes", F.sum("votes").over(town_window)).alias("share"),
            (is_first & bloc.isNotNull() & (F.col("votes") > 0)).alias("is_leading"),
        )
    )
    export_csv(shares, target or new_scratch_folder(spark))
    return shares


def bloc_swing(spark: SparkSession, source: str) -> DataFrame:
    """Compute each town's change in bloc shares since its previous presidential first round.

    `volatility` is the Pedersen index: the minimum share of voters who must have changed bloc.
    """
    bloc_totals = (
        read_first_round_bloc_votes(spark, source)
        .groupBy("ville", "annee", "bloc")
        .agg(F.sum("nb_voix").alias("votes"))
    )
    votes_by_bloc = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("bloc", "votes")))
    )
    town_window = Window.partitionBy("ville").orderBy("annee")
    zero = F.lit(0.0)
    yearly_shares = (
        bloc_totals.groupBy("ville", "annee")
        .agg(votes_by_bloc.alias("by_bloc"), F.sum("votes").alias("total"))
        .filter("total > 0")
        .withColumn(
            "now",
            F.transform_values("by_bloc", lambda _, votes: votes / F.col("total")),
        )
        .withColumns(
            {
                "previous_annee": F.lag("annee").over(town_window),
                "then": F.lag("now").over(town_window),
            }
        )
        .filter("previous_annee IS NOT NULL")
    )

    def compute_swing(_: Column, current: Column, previous: Column) -> Column:
        current = F.coalesce(current, zero)
        previous = F.coalesce(previous, zero)
        return F.struct(
            current.alias("share"),
            previous.alias("previous_share"),
            (current - previous).alias("swing"),
        )

    total_abs_swing = F.aggregate(
        F.map_values("changes"), zero, lambda acc, change: acc + F.abs(change["swing"])
    )
    return (
        yearly_shares.withColumn(
            "changes", F.map_zip_with("now", "then", compute_swing)
        )
        .withColumn("volatility", total_abs_swing / 2)
        .select("*", F.explode("changes").alias("bloc", "change"))
        .select("ville", "annee", "bloc", "previous_annee", "change.*", "volatility")
    )


def _compute_runoff_changes(cells: DataFrame) -> DataFrame:
    """Compute runoff changes for one election type. Expects `cells` to be partitioned by station."""
    town_keys = ["scrutin", "annee", "ville"]
    votes_by_round = (
        cells.filter("tour IN (1, 2)")
        .groupBy(*town_keys, "code", "candidat_id")
        .agg(
            *[
                F.sum(F.when(F.col("tour") == n, F.col("nb_voix"))).alias(f"votes_{n}")
                for n in (1, 2)
            ]
        )
    )
    station_window = Window.partitionBy(*town_keys, "code")

    def is_station_leader(votes: Column) -> Column:
        """Check whether the candidate leads the station; null if the station has no row in that round."""
        leader = F.min(F.when(votes.isNotNull(), F.struct(-votes, "candidat_id"))).over(
            station_window
        )
        return leader["candidat_id"] == F.col("candidat_id")

    finalists = (
        votes_by_round.withColumns(
            {f"leads_{n}": is_station_leader(F.col(f"votes_{n}")) for n in (1, 2)}
        )
        .filter("leads_1 IS NOT NULL AND leads_2 IS NOT NULL")
        .groupBy(*town_keys, "candidat_id")
        .agg(
            sum_or_zero("votes_1").alias("votes_first"),
            F.sum("votes_2").alias("votes_second"),
            F.count_if("leads_2").alias("stations_led"),
            F.count_if(F.col("leads_2") & ~F.col("leads_1")).alias("stations_taken"),
        )
        .filter("votes_second IS NOT NULL")
    )
    return finalists.select(
        *town_keys,
        "candidat_id",
        F.sum("stations_led").over(Window.partitionBy(*town_keys)).alias("n_stations"),
        "votes_first",
        "votes_second",
        (F.col("votes_second") - F.col("votes_first")).alias("gain"),
        "stations_taken",
    )


def runoff_changes(spark: SparkSession, source: str) -> DataFrame:
    """Compute each finalist's vote gain and stations flipped between rounds, per town.

    Only stations that reported in both rounds are included, so late reports do not inflate gains.
    """
    return union_batches(
        map(
            _compute_runoff_changes,
            read_votes_by_election(spark, source, by_station=True),
        )
    )


def candidate_strongholds(spark: SparkSession, source: str) -> DataFrame:
    """Return each presidential candidate's top 20 stations by vote share, excluding very small stations."""
    station_total = F.sum("nb_voix").over(Window.partitionBy(*STATION_ROUND_KEY))
    station_shares = (
        per_station(read_presidential_votes(spark, source))
        .withColumn("station_total", station_total)
        .filter(F.col("station_total") >= MIN_STRONGHOLD_VOTES)
        .withColumn("share", F.col("nb_voix") / F.col("station_total"))
    )
    # Spark applies the rank limit map-side first, so each task shuffles only its top 20 rows per group.
    rank_window = Window.partitionBy(*ROUND_KEY, "candidat_id").orderBy(
        F.desc("share"), F.desc("nb_voix"), *STATION_KEY
    )
    return (
        station_shares.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= TOP_STRONGHOLD_COUNT)
        .select(
            *ROUND_KEY,
            "candidat_id",
            "rank",
            *STATION_KEY,
            "nb_voix",
            "station_total",
            "share",
        )
    )


def bellwether_towns(spark: SparkSession, source: str) -> DataFrame:
    """Compute how often each town picked the national leader, and its distance from the national shares."""
    votes = read_presidential_votes(spark, source)
    town_totals = materialize(
        votes.groupBy(*ROUND_KEY, "ville", "candidat_id").agg(
            F.sum("nb_voix").alias("votes")
        )
    )
    round_window = Window.partitionBy(*ROUND_KEY)
    national_totals = (
        town_totals.groupBy(*ROUND_KEY, "candidat_id")
        .agg(F.sum("votes").alias("national"))
        .withColumn("national_total", F.sum("national").over(round_window))
        .withColumn(
            "national_leader",
            top_by_votes("candidat_id", "national").over(round_window),
        )
    )
    # Both sets of shares sum to 1, so the total variation distance (half the sum of absolute differences)
    # equals the sum of the positive differences. Candidates absent from a town therefore need no row.
    share_diff = F.col("votes") / F.col("total") - F.col("national") / F.col(
        "national_total"
    )
    town_rounds = (
        join_lookup(town_totals, national_totals, [*ROUND_KEY, "candidat_id"])
        .repartition("ville")
        .withColumn(
            "total", F.sum("votes").over(Window.partitionBy("ville", *ROUND_KEY))
        )
        .filter("total > 0")
        .groupBy("ville", *ROUND_KEY, "national_leader")
        .agg(
            top_by_votes("candidat_id", "votes").alias("leader"),
            F.sum(F.greatest(share_diff, F.lit(0.0))).alias("distance"),
        )
    )
    return town_rounds.groupBy("ville").agg(
        F.count("*").cast("int").alias("n_rounds"),
        F.count_if(F.col("leader") == F.col("national_leader"))
        .cast("int")
        .alias("n_hits"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )
