"""Tests that task count scales with row count and task size stays bounded, even with few shuffle partitions."""

from __future__ import annotations

import pytest
from tallyhouse.plans.facts import read_facts
from tallyhouse.plans.indicators import SERIES_TABLES, UNEMPLOYMENT, indicator_table
from tallyhouse.plans.layouts import MUNICIPAL
from tallyhouse.runtime import (
    BROADCAST_THRESHOLD_KEY,
    session_settings,
    repartition_by_row_count,
)
from tallyhouse.sources.tables import SCHEMAS
from tests.comparing import assert_rows_equal
from tests.made_up import BASE_TIMESTAMP, write_table
from tests.measuring import stages_run

STATIONS, LISTS = 2500, ("a", "b", "c", "d")
ROWS_PER_TASK = 2000
SINGLE_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.tallyhouse.rowsPerTask": str(ROWS_PER_TASK),
}


@pytest.fixture(scope="module")
def one_town(spark, tmp_path_factory):
    """Write synthetic source tables for one town with many stations, covering both rounds of both election types."""
    folder = tmp_path_factory.mktemp("one_town")
    tables = {name: [] for name in SCHEMAS}
    for election_type, name in (
        ("presidentielle", "presidential_lines"),
        ("municipale", "municipal_lines"),
    ):
        for round_no in (1, 2):
            file = {
                "fichier": f"{election_type}-{round_no}",
                "ville": "Brux",
                "annee": 2022,
                "tour": round_no,
            }
            manifest = tables["election_manifest"]
            manifest.append(
                {
                    **file,
                    "load_no": len(manifest),
                    "scrutin": election_type,
                    "listes": LISTS,
                }
            )
            for station_code in range(STATIONS):
                cells = [
                    {"colonne": label, "valeur": 30 + station_code * i % 97}
                    for i, label in enumerate(LISTS, round_no)
                ]
                line = {
                    "line_id": len(tables[name]),
                    "publie_le": BASE_TIMESTAMP,
                    "bureau": f"{station_code:05}",
                    "exprimes": 600,
                }
                tables[name].append({**file, **line, "colonnes": cells})
    tables["candidate_entries"] = [
        {"entry_no": i, "libelle": label} for i, label in enumerate(LISTS, 1)
    ]
    for name, rows in tables.items():
        write_table(folder, name, rows)
    write_table(
        folder,
        "unemployment_wide",
        [],
        "ze2020 string, libze2020 string, a2022_t1 double",
    )
    return str(folder)


def test_indicator_join_and_row_numbering_keep_task_size_bounded(spark):
    row_count = 3 * ROWS_PER_TASK
    rows = [(f"T{i:05}", 1, 2022, float(i)) for i in range(row_count)]
    towns_df = spark.createDataFrame(
        rows, "ville string, trimestre int, annee int, value double"
    )
    spine_df = towns_df.withColumnsRenamed(
        {"trimestre": "num_trimestre", "value": UNEMPLOYMENT}
    )
    series_dfs = {
        name: towns_df.withColumnRenamed("value", name) for name in SERIES_TABLES
    }
    with session_settings(spark, SINGLE_PARTITION_CONF), stages_run(spark) as stages:
        expected = [
            (i + 1, f"T{i:05}", 1, 2022, *[float(i)] * 4) for i in range(row_count)
        ]
        assert_rows_equal(indicator_table(spine_df, series_dfs), expected)
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)
        <= 1.5 * ROWS_PER_TASK
    )


def test_large_manifest_join_sizes_partitions_by_cell_count(spark, tmp_path):
    # Generate enough single-line files for the manifest to exceed the broadcast threshold.
    files = [
        {"fichier": f"file-{i}", "ville": "Brux", "annee": 2020, "tour": 1}
        for i in range(ROWS_PER_TASK)
    ]
    cells = [{"colonne": label, "valeur": 5} for label in LISTS]
    manifest = [
        {**file, "load_no": i, "scrutin": "municipale", "listes": LISTS}
        for i, file in enumerate(files)
    ]
    lines = [
        {**file, "line_id": i, "publie_le": BASE_TIMESTAMP, "colonnes": cells}
        for i, file in enumerate(files)
    ]
    write_table(tmp_path, "election_manifest", manifest)
    write_table(tmp_path, "municipal_lines", lines)
    write_table(
        tmp_path,
        "candidate_entries",
        [{"entry_no": i, "libelle": label} for i, label in enumerate(LISTS)],
    )
    write_table(tmp_path, "alias_overrides", [])
    with session_settings(
        spark, {**SINGLE_PARTITION_CONF, BROADCAST_THRESHOLD_KEY: "10k"}
    ):
        partition_sizes = (
            read_facts(spark, str(tmp_path), MUNICIPAL).rdd.glom().map(len).collect()
        )
    assert sum(partition_sizes) == len(files) * len(LISTS)
    assert max(partition_sizes) <= 1.5 * ROWS_PER_TASK


def test_repartition_by_row_count_does_not_coalesce_small_partitions(spark):
    with session_settings(spark, {"spark.tallyhouse.rowsPerTask": str(ROWS_PER_TASK)}):
        partition_sizes = (
            repartition_by_row_count(
                spark.range(3 * ROWS_PER_TASK), 3 * ROWS_PER_TASK, "id"
            )
            .rdd.glom()
            .map(len)
            .collect()
        )
    assert sum(partition_sizes) == 3 * ROWS_PER_TASK
    assert max(partition_sizes) <= 1.5 * ROWS_PER_TASK
