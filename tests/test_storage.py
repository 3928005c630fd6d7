from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.runtime import (
    BROADCAST_THRESHOLD_KEY,
    get_broadcast_threshold,
    session_settings,
    run_concurrently,
)
from tallyhouse.storage.journal import Journal
from tallyhouse.storage.scratch import new_scratch_folder, get_checkpoint_folder
from tallyhouse.storage.store import TableStore
from tests.comparing import assert_rows_equal


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_staged_rows_are_invisible_and_readers_keep_their_snapshot(spark, store):
    snapshot_df = store.replace("t", spark.range(2))
    staged = store.stage("t", spark.range(5))
    assert store.read("t").count() == 2
    store.publish({"t": staged})
    assert (snapshot_df.count(), store.read("t").count()) == (2, 5)
    with pytest.raises(LookupError, match="other"):
        store.read("other")


def test_append_resolves_columns_by_name(spark, store):
    store.append(
        "t", spark.createDataFrame([(1, "a", 2.0)], "id bigint, name string, v double")
    )
    result_df = store.append("t", spark.createDataFrame([(3, 4)], "v int, id int"))
    assert_rows_equal(result_df, [(1, "a", 2.0), (4, None, 3.0)])
    with pytest.raises(ValueError, match="typo"):
        store.append("t", spark.range(1).toDF("typo"))


def test_append_does_not_grow_metadata_and_ignores_uncommitted_writes(spark, store):
    for i in range(4):
        store.append("t", spark.range(i, i + 1))
    assert len(store.tables()["t"].parts) == 1
    store.stage_append("t", spark.range(90, 99))
    assert_rows_equal(store.append("t", spark.range(4, 5)), zip(range(5)))


def test_merge_rewrites_only_affected_partitions(spark, store):
    partition_key = F.col("id").cast("string")
    store.start_with("t", spark.range(3), partition_key)
    before = store.tables()["t"]
    after = store.stage_merge(
        "t",
        spark.range(2, 4),
        partition_key,
        lambda target_df, source_df: target_df.union(source_df),
    )
    assert [
        name for name in after.parts if after.parts[name] == before.parts.get(name)
    ] == ["0", "1"]
    assert_rows_equal(store.load(after), zip([0, 1, 2, 2, 3]))


def test_journal_finds_latest_entry_after_each_append(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.latest() == {}
    for version in range(1, 19):
        assert (journal.add({"n": version}), journal.latest()) == (
            version,
            {"n": version},
        )
    assert [entry["n"] for entry in journal.notes()] == list(range(1, 19))


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_folder(spark)
    second = new_scratch_folder(spark)
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "setting, size", [("-1", -1), ("100", 100), ("7b", 7), ("2k", 2048), ("1MB", 2**20)]
)
def test_broadcast_threshold_is_parsed_from_session_config(spark, setting, size):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: setting}):
        assert get_broadcast_threshold(spark) == size


def test_run_concurrently_raises_after_other_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
