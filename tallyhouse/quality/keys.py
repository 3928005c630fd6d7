"""Primary and foreign key checks for tables stored without constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import (
    explain_primary_key_violations,
    find_foreign_key_violations,
)
from tallyhouse.operators.rows import drop_null_keys, union_batches
from tallyhouse.sources.seed import read_seed
from tallyhouse.sources.tables import read_table


def check_primary_key(spark: SparkSession, source: str) -> DataFrame:
    """Report null or duplicate ids in the stored results, and whether their rows differ."""
    return explain_primary_key_violations(read_table(spark, source, "stored_results"))


def check_foreign_key(spark: SparkSession, source: str) -> DataFrame:
    """Report orphaned foreign keys from results to candidates and from candidates to parties."""
    results = read_table(spark, source, "stored_results")
    entries = read_seed(spark, source, "candidate_entries")
    parties = drop_null_keys(read_table(spark, source, "party_labels"), ["bloc"])
    violations = {
        "result_candidate": find_foreign_key_violations(
            results, "candidat_id", entries, "entry_no"
        ),
        "candidate_party": find_foreign_key_violations(
            entries, "parti", parties, "signification"
        ),
    }
    return union_batches(
        orphans.select(F.lit(relation).alias("relation"), "*")
        for relation, orphans in violations.items()
    )
