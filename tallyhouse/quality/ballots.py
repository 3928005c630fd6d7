"""Data quality checks for result lines: arithmetic validation, corrections and turnout outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import TOLERANCE, finite
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranking import exact_median
from tallyhouse.plans.lines import (
    MUNICIPAL_COUNT_COLUMNS,
    ROUND_KEY,
    STATION_ROUND_KEY,
    VERSION_ORDER,
    get_latest_lines,
    deduplicate_lines,
    with_station_code,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.store import TableStore

ACCEPTED = "accepted_lines"
QUARANTINE = "quarantined_lines"

# Signature and envelope counts often differ slightly, even in valid results.
TOLERATED_RULE = "signatures"

# Scale factor and outlier threshold for the modified z-score (Iglewicz and Hoaglin).
MAD_TO_SIGMA = 0.6745
OUTLIER_THRESHOLD = 3.5
MIN_STATIONS = 10


def rule_violations() -> Column:
    """Return a municipal line's violations as (rule, gap) structs. Sum checks with a missing term are skipped."""
    counts = {name: finite(F.col(name)) for name in MUNICIPAL_COUNT_COLUMNS}
    votes = F.transform(F.coalesce("colonnes.valeur", F.array()), finite)
    all_values = F.concat(F.array(*counts.values()), votes)
    has_lists = F.coalesce(F.array_size("colonnes"), F.lit(0)) > 0
    list_total = F.when(
        has_lists, F.aggregate(votes, F.lit(0.0), lambda acc, x: acc + x)
    )

    def check_rule(name: str, is_violated: Column, gap: Column | None = None) -> Column:
        violation = F.struct(
            F.lit(name).alias("rule"), F.lit(gap).cast("double").alias("gap")
        )
        return F.when(is_violated, violation)

    def check_equality(name: str, gap: Column) -> Column:
        return check_rule(name, F.abs(gap) > TOLERANCE, gap)

    excess_voters = counts["votants"] - counts["inscrits"]
    violations = F.array(
        check_rule("missing", ~has_lists | F.exists(all_values, F.isnull)),
        check_rule(
            "not_a_count", F.exists(all_values, lambda n: (n < 0) | (n != F.rint(n)))
        ),
        check_equality("list_sum", list_total - counts["exprimes"]),
        check_equality(
            "envelopes", counts["exprimes"] + counts["nuls"] - counts["enveloppes"]
        ),
        check_equality(TOLERATED_RULE, counts["votants"] - counts["enveloppes"]),
        check_rule("over_registered", excess_voters > TOLERANCE, excess_voters),
    )
    return F.array_compact(violations)


def ballot_arithmetic_check(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate the ballot arithmetic of municipal lines and return each violation with its discrepancy.

    Lines that violate any rule other than `TOLERATED_RULE` are written to `quarantined_lines`,
    and the rest to `accepted_lines`.
    """
    lines = read_table(spark, source, "municipal_lines").dropDuplicates(["line_id"])
    is_invalid = F.exists(
        "rules", lambda violation: violation["rule"] != TOLERATED_RULE
    )
    target_table = F.when(is_invalid, QUARANTINE).otherwise(ACCEPTED)
    store = TableStore(spark, target)
    staged = store.stage_parts(
        "checked_lines", lines.withColumn("rules", rule_violations()), target_table
    )
    store.publish({name: staged.only([name]) for name in (ACCEPTED, QUARANTINE)})
    violations = store.load(staged).select("line_id", "fichier", F.inline("rules"))
    return violations.select("line_id", "rule", "fichier", "gap")


def correction_deltas(spark: SparkSession, source: str) -> DataFrame:
    """Return the vote counts that differ between the first and latest line for each station and round."""
    keyed = with_station_code(read_table(spark, source, "presidential_lines"))
    published_micros = F.unix_micros("publie_le")
    corrected = (
        deduplicate_lines(keyed, *STATION_ROUND_KEY, "publie_le", "colonnes")
        .groupBy(*STATION_ROUND_KEY)
        .agg(
            F.array(
                *[
                    agg_fn("colonnes", F.struct(*VERSION_ORDER))
                    for agg_fn in (F.min_by, F.max_by)
                ]
            ).alias("ends"),
            F.count("*").alias("n_versions"),
            F.floor(
                (F.max(published_micros) - F.min(published_micros)) / 1_000_000
            ).alias("delay_seconds"),
        )
        .filter("n_versions > 1")
    )
    version_columns = ["n_versions", "delay_seconds"]
    first_votes, last_votes = (
        F.sum(F.when(F.col("pos") == pos, F.col("valeur"))) for pos in (0, 1)
    )
    return (
        corrected.select(*STATION_ROUND_KEY, *version_columns, F.posexplode("ends"))
        .select(*STATION_ROUND_KEY, *version_columns, "pos", F.inline("col"))
        .filter("colonne IS NOT NULL")
        .groupBy(*STATION_ROUND_KEY, "colonne", *version_columns)
        .agg(first_votes.alias("first_votes"), last_votes.alias("last_votes"))
        .filter("first_votes IS DISTINCT FROM last_votes")
        .select(
            *STATION_ROUND_KEY, "colonne", "first_votes", "last_votes", *version_columns
        )
    )


def turnout_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find stations whose turnout is an outlier for their town and round, suggesting a data entry error.

    The modified z-score uses the exact median and median absolute deviation (MAD), so
    outliers cannot mask each other.
    """
    lines = get_latest_lines(
        read_table(spark, source, "presidential_lines"), "inscrits", "votants_urne"
    )
    valid_lines = lines.filter("inscrits > 0 AND votants_urne IS NOT NULL")
    stations = materialize(
        valid_lines.selectExpr(*STATION_ROUND_KEY, "votants_urne / inscrits AS turnout")
    )
    town_round_key = ["ville", *ROUND_KEY]
    medians = exact_median(stations, town_round_key, "turnout", "town_median")
    deviation = F.col("turnout") - F.col("town_median")
    with_median = join_lookup(
        stations,
        medians.filter(F.col("n_total") >= MIN_STATIONS).drop("n_total"),
        town_round_key,
    )
    mads = exact_median(
        with_median.withColumn("deviation", F.abs(deviation)),
        town_round_key,
        "deviation",
        "mad",
    )
    z_score = F.try_divide(MAD_TO_SIGMA * deviation, "mad")
    return (
        join_lookup(with_median, mads, town_round_key)
        .filter(F.abs(z_score) > OUTLIER_THRESHOLD)
        .select(
            *STATION_ROUND_KEY, "turnout", "town_median", "mad", z_score.alias("score")
        )
    )
