import time

import pytest

from tabwright.streaming.lookups import partition_by_key, start_with_cached_table
from tabwright.streaming.schedule import CATCH_UP
from tabwright.streaming.sinks import BatchFolders, UpsertTable
from tests.support.compare import assert_same_rows, get_shuffle_row_counts


def test_uncommitted_batch_is_ignored_and_rewritten(spark, tmp_path):
    batches = BatchFolders(spark, str(tmp_path))
    spark.range(7).write.parquet(f"{tmp_path}/batch=0")
    with pytest.raises(FileNotFoundError, match="no batch"):
        batches.read()
    batches.write(spark.range(2), 0)
    batches.write(spark.range(5), 0)
    assert batches.read().count() == 2


def test_publish_only_deletes_versions_from_current_run(spark, tmp_path):
    BatchFolders(spark, str(tmp_path)).publish(spark.range(1), 0)
    later_run = BatchFolders(spark, str(tmp_path))
    for batch_id in (1, 2, 3):
        later_run.publish(spark.range(batch_id), batch_id)
    assert later_run.numbers() == [0, 2, 3]
    assert later_run.read_latest().count() == 3
    assert later_run.superseded() == [f"{tmp_path}/batch=0"]


def test_latest_version_lookup_does_not_list_batches(spark, tmp_path, monkeypatch):
    BatchFolders(spark, str(tmp_path)).publish(spark.range(1), 0)
    monkeypatch.delattr(BatchFolders, "numbers")
    BatchFolders(spark, str(tmp_path)).publish(spark.range(2), 1)
    assert BatchFolders(spark, str(tmp_path)).read_latest().count() == 2


def test_lookup_join_only_shuffles_micro_batch(spark, tmp_path, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.range(7).write.parquet(f"{tmp_path}/in")
    lookup_df = partition_by_key(spark.range(5000), "id")
    row_counts = []

    def join_batch(batch_df, _):
        joined_df = batch_df.join(lookup_df, "id")
        row_counts.append(
            (len(joined_df.collect()), *get_shuffle_row_counts(joined_df))
        )

    stream_df = CATCH_UP.reader(spark).schema("id long").parquet(f"{tmp_path}/in")
    start_with_cached_table(
        lookup_df, lambda: CATCH_UP.start(stream_df, f"{tmp_path}/out", join_batch)
    ).awaitTermination()
    assert row_counts == [(7, 7)]
    deadline = time.monotonic() + 30
    while lookup_df.is_cached and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not lookup_df.is_cached


def test_upsert_keeps_latest_version_across_snapshots(spark, table, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), "id", ["version"], compact_every=2)
    batches = [[(1, 5), (2, 1)], [(1, 3)], [(2, 2), (3, 1)], [], [(1, 4), (3, 9)]]
    latest_versions = {}
    for batch_id, rows in enumerate(batches):
        upsert_table.upsert(table(rows, "id int, version int"), batch_id)
        latest_versions |= {
            key: version
            for key, version in rows
            if version > latest_versions.get(key, 0)
        }
        assert_same_rows(upsert_table.read(), latest_versions.items())


def test_upsert_table_lists_superseded_paths_from_previous_runs(spark, table, tmp_path):
    for batch_id in range(3):
        upsert_table = UpsertTable(
            spark, str(tmp_path), "id", ["version"], compact_every=1
        )
        upsert_table.upsert(table([(1, batch_id)], "id int, version int"), batch_id)
    stale_dirs = ["snapshots/batch=0", "changes/batch=0", "changes/batch=1"]
    assert upsert_table.superseded() == [f"{tmp_path}/{name}" for name in stale_dirs]
