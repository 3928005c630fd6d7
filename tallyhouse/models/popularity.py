"""Candidate popularity scores, from 0 to 1, derived from election results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.votes import per_station, read_votes_by_election
from tallyhouse.operators.rows import union_batches
from tallyhouse.plans.dimensions import candidate_dimension, party_dimension
from tallyhouse.plans.schema import CANDIDATES
from tallyhouse.sources.seed import read_seed
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.store import TableStore

# Exponential decay: an election's weight halves over this many years.
HALF_LIFE_YEARS = 5


def compute_popularity(votes: DataFrame) -> DataFrame:
    """Compute each candidate's recency-weighted share of the valid votes where they ran.

    Only first rounds count: in a run-off many vote against the rival, not for the candidate.
    """
    valid_votes = votes.filter(
        "tour = 1 AND exprimes BETWEEN greatest(nb_voix, 1) AND 2147483647"
    )
    yearly_shares = valid_votes.groupBy("candidat_id", "annee").agg(
        (F.sum("nb_voix") / F.sum("exprimes")).alias("share")
    )
    age_years = F.max("annee").over(Window.partitionBy("candidat_id")) - F.col("annee")
    return (
        yearly_shares.withColumn("weight", 0.5 ** (age_years / HALF_LIFE_YEARS))
        .groupBy(F.col("candidat_id").alias("id"))
        .agg(
            (F.sum(F.col("share") * F.col("weight")) / F.sum("weight")).alias(
                "popularite"
            )
        )
    )


def estimate_candidate_popularity(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the candidate table with popularity scores, which are null for candidates who never ran."""
    votes = union_batches(
        map(
            per_station,
            read_votes_by_election(
                spark, source, columns=["exprimes"], by_station=True
            ),
        )
    )
    parties = party_dimension(read_table(spark, source, "party_labels"))
    candidates = candidate_dimension(
        read_seed(spark, source, "candidate_entries"), parties
    )
    scored_candidates = candidates.drop("popularite").join(
        compute_popularity(votes), "id", "left"
    )
    return TableStore(spark, target).replace(CANDIDATES.name, scored_candidates)
