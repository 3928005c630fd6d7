"""Tests for full and incremental loads: rewrite scope, failure handling and idempotency."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics.results import town_bloc_shares
from tallyhouse.analytics.votes import station_votes
from tallyhouse.plans import drills, facts, incremental, lines
from tallyhouse.plans.schema import MUNICIPAL_RESULTS
from tallyhouse.quality import ballots
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.store import TableStore
from tests.comparing import assert_matches_reference_sql, assert_rows_equal, to_tuples


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "warehouse"))


def test_load_report_covers_every_manifest_file(spark, hostile, store):
    facts_df = facts.build_municipal_facts(spark, hostile, store.root)
    report = store.read("resultats_municipales_files").collect()
    manifest_df = read_table(spark, hostile, "election_manifest").filter(
        "scrutin = 'municipale'"
    )
    assert len(report) == manifest_df.count()
    assert sum(row.n_facts for row in report) == facts_df.count()
    assert all((row.status == "ok") == row.fichier.startswith("f") for row in report)


def test_replace_election_year_rerun_rewrites_only_target_partition(
    spark, small, store
):
    first_run_df = incremental.replace_election_year(spark, small, store.root)
    before = store.tables()[MUNICIPAL_RESULTS.name].parts
    assert_rows_equal(
        incremental.replace_election_year(spark, small, store.root), first_run_df
    )
    after = store.tables()[MUNICIPAL_RESULTS.name].parts
    assert [name for name in after if after[name] != before[name]] == ["year_2014"]


def test_lines_without_station_code_are_quarantined_once(spark, hostile, store):
    drills.upsert_station_lines(spark, hostile, store.root)
    missing_code_df = read_table(spark, hostile, "presidential_lines").filter(
        "(bureau RLIKE '[0-9]') IS NOT TRUE"
    )
    assert_rows_equal(
        store.read(incremental.UNMATCHED_LINES), missing_code_df.distinct()
    )


def test_merge_rewrites_only_bucket_with_updated_line(spark, small, store):
    batch_df = read_table(spark, small, "presidential_lines")
    incremental.merge_station_lines(store, batch_df, buckets=3)
    before = store.tables()
    incremental.merge_station_lines(store, batch_df)
    assert store.tables() == before
    update_df = batch_df.filter("bureau RLIKE '[0-9]'").orderBy("line_id").limit(1)
    incremental.merge_station_lines(
        store,
        batch_df.union(
            update_df.withColumn("publie_le", F.expr("timestamp'2099-01-01'"))
        ),
    )
    old_buckets, new_buckets = (
        tables[incremental.STATION_LINES].parts for tables in (before, store.tables())
    )
    assert (
        old_buckets.keys() == new_buckets.keys()
        and sum(old_buckets[name] != new_buckets[name] for name in old_buckets) == 1
    )


def test_merge_indicator_files_is_idempotent(spark, hostile, store):
    first_run_df = incremental.merge_indicator_files(spark, hostile, store.root)
    second_run_df = incremental.merge_indicator_files(spark, hostile, store.root)
    assert_rows_equal(second_run_df.drop("action"), first_run_df.drop("action"))
    assert to_tuples(second_run_df.select("action").distinct()) == [("kept",)]


def test_every_line_is_either_accepted_or_quarantined(spark, medium, store):
    violations_df = ballots.ballot_arithmetic_check(spark, medium, store.root)
    invalid_ids_df = (
        violations_df.filter("rule != 'signatures'").select("line_id").distinct()
    )
    assert_rows_equal(store.read(ballots.QUARANTINE).select("line_id"), invalid_ids_df)
    valid_ids_df = (
        read_table(spark, medium, "municipal_lines")
        .select("line_id")
        .subtract(invalid_ids_df)
    )
    assert_rows_equal(store.read(ballots.ACCEPTED).select("line_id"), valid_ids_df)


def test_clean_result_lines_writes_all_columns_and_counts(spark, small, store):
    lines.clean_result_lines(spark, small, store.root)
    source_df = read_table(spark, small, "municipal_lines")
    assert store.read("clean_municipal_lines").columns == [
        *source_df.columns,
        "n_copies",
    ]
    assert_matches_reference_sql(
        store.read("cleaning_counts"), "cleaning_counts", small
    )


def test_analytics_outputs_are_written_as_partitioned_parquet_and_csv(
    spark, small, tmp_path
):
    station_votes(spark, small, str(tmp_path))
    assert list(tmp_path.glob("station_votes/*/annee=2017/tour=2/*.parquet"))
    shares_df = town_bloc_shares(spark, small, str(tmp_path / "shares"))
    assert_rows_equal(
        spark.read.csv(str(tmp_path / "shares"), shares_df.schema, header=True),
        shares_df,
    )
