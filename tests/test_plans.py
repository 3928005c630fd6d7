"""Test the physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import JOBS
from tallyhouse.operators.aliases import join_by_header
from tallyhouse.operators.constraints import find_foreign_key_violations
from tallyhouse.operators.joins import SkewAwareLookup
from tallyhouse.plans.facts import build_facts_with_ids
from tallyhouse.plans.indicators import build_indicators_from_source
from tallyhouse.plans.layouts import PRESIDENTIAL
from tallyhouse.runtime import session_settings
from tests.comparing import assert_rows_equal


@pytest.fixture
def plan_of(spark, small, capsys):
    def explain(job):
        JOBS[job](spark, small).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job", ["scan_detect_encoding", "scan_csv_fallback", "scan_csv_sniffed"]
)
def test_csv_scans_avoid_python_udfs(plan_of, job):
    assert "Python" not in plan_of(job)


@pytest.mark.parametrize("job", ["scan_csv_fallback"])
def test_filters_do_not_repeat_file_decoding(plan_of, job):
    conditions = re.findall(r"Condition : .*", plan_of(job))
    assert conditions and not [
        condition for condition in conditions if "decode" in condition.lower()
    ]


@pytest.mark.parametrize(
    "job, unread",
    [
        ("scan_file_listing", "file_bytes"),
        ("turnout_rollup", "colonnes"),
        ("presidential_totals", "geo_shape"),
    ],
)
def test_large_unused_columns_are_pruned(plan_of, job, unread):
    assert unread not in "".join(re.findall("ReadSchema.*", plan_of(job)))


def test_filters_are_pushed_down(plan_of):
    assert "EqualTo(libze2020,Métravelle)" in plan_of("zone_unemployment")
    assert "EqualTo(tour,1)" in plan_of("bloc_swing")


def test_fact_ids_are_assigned_in_one_scan_without_materialization(
    spark, small, capsys
):
    facts_df = build_facts_with_ids(spark, small, PRESIDENTIAL)
    assert all(PRESIDENTIAL.lines in path for path in facts_df.inputFiles())
    assert facts_df.collect()
    facts_df.explain()
    executed_plan = capsys.readouterr().out.rpartition("== Initial Plan ==")[0]
    assert (
        executed_plan.count("FileScan parquet") == 1
        and "from_json" not in executed_plan
    )


def test_indicator_ids_are_assigned_without_materialization(spark, small):
    paths = build_indicators_from_source(spark, small).inputFiles()
    assert paths and all(small in path for path in paths)


def test_headers_are_not_read_when_aliases_can_be_broadcast(spark):
    aliases_df = spark.createDataFrame(
        [("A", 1), ("B", None)], "alias string, candidat_id bigint"
    )
    cells_df = spark.createDataFrame(
        [("a", 5), ("b", 6), ("c", 7), (None, 8)], "colonne string, nb_voix int"
    )
    failing_headers_df = spark.range(1).select(
        F.raise_error(F.lit("headers were read")).cast("string").alias("colonne")
    )
    votes_df = join_by_header(
        cells_df,
        failing_headers_df,
        F.upper("colonne"),
        SkewAwareLookup(aliases_df, ["alias"]),
    )
    assert_rows_equal(votes_df, [("a", 5, 1)])


def test_foreign_keys_are_aggregated_before_joining_broadcastable_parent(spark, capsys):
    child_df = spark.range(9000).selectExpr(
        "if(id < 8000, 7, nullif(id % 3, 0) + 8) AS key"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        violations_df = find_foreign_key_violations(child_df, "key", spark.range(10))
        violations_df.explain()
        assert_rows_equal(violations_df, [("10", 334)])
    assert "partial_count" in capsys.readouterr().out.partition("Join")[2]


def test_top_stations_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 20, Partial" in plan_of("candidate_strongholds")


@pytest.mark.parametrize(
    "job",
    [
        "alias_suggestions",
        "presidential_totals",
        "quick_count_sample",
        "turnout_by_income_decile",
    ],
)
def test_plans_avoid_cross_joins_and_single_partition_shuffles(
    as_if_huge, plan_of, job
):
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan_of(job))
