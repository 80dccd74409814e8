"""Tests for Parquet sinks under retries, crashes and long runs."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.samples import make_df, values
from tributary.folders import materialize, scratch_space
from tributary.sinks.batches import (
    BatchFolder,
    SignalingBatchFolder,
    IndexedBatchFolder,
)
from tributary.sinks.keyed import BUCKET_ROWS_CONF, KeyedTable, MergeCounts
from tributary.sinks.partitioned import replace_partitions
from tributary.sinks.versions import VersionedFolder
from tributary.sources.tables import read_table

SCHEMA = "key int, time int, note string"
DAY_MS = 86_400_000


def table(spark, *rows):
    cols = ("key", "time", "note")
    return make_df(
        spark, SCHEMA, [dict(zip(cols, row, strict=True)) for row in rows]
    ).coalesce(1)


def make_failing_df(spark):
    """Return a DataFrame that raises on its last row to simulate a partial write."""
    id_col = F.col("id")
    value = F.when(id_col < 99, id_col).otherwise(F.raise_error("lost in mid-write"))
    return spark.range(100, numPartitions=4).select(value.alias("id"))


def list_entry_names(folder) -> list[str]:
    return sorted(entry.name for entry in Path(folder.path).iterdir())


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(root.removeprefix("file:") in file for file in files)


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_space(spark):
        [file] = materialize(spark.range(3).coalesce(1)).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert path.exists()
    assert not path.parents[1].exists()


def test_append_is_idempotent_and_skips_empty_batches(spark, folder):
    history = BatchFolder(folder, "id bigint")
    assert history.read().isEmpty() and history.ids() == []
    counts = [
        history.append(spark.range(n), batch_id)
        for batch_id, n in [(0, 2), (0, 2), (1, 0)]
    ]
    history.append(spark.range(5, 6), 2)
    assert counts == [2, 2, 0]
    assert list_entry_names(folder) == ["batch_id=0", "batch_id=2"]
    assert values(history.read()) == [0, 1, 5]
    assert values(history.batches([0, 1])) == [0, 1]
    assert history.batch(1).isEmpty()


def test_failed_append_leaves_no_visible_rows(spark, folder):
    history = BatchFolder(folder, "id bigint")
    with pytest.raises(Exception, match="lost in mid-write"):
        history.append(make_failing_df(spark), 0)
    assert history.read().isEmpty()


def test_failed_publish_keeps_previous_version_current(spark, folder):
    versions = VersionedFolder(folder)
    with pytest.raises(FileNotFoundError):
        versions.read()
    versions.publish(spark.range(2), batch_id=0)
    with pytest.raises(Exception, match="lost in mid-write"):
        versions.publish(make_failing_df(spark), batch_id=1)
    snapshot = VersionedFolder(folder).read()
    assert values(snapshot) == [0, 1]

    for _ in range(2):
        versions.publish(spark.range(7, 8), batch_id=1)
    assert values(snapshot) == [0, 1]
    assert values(VersionedFolder(folder).read_all()) == [(0, 0), (1, 0), (7, 1)]


def test_snapshot_remains_readable_after_many_commits(spark, folder):
    versions = VersionedFolder(folder)
    versions.publish(spark.range(1), batch_id=0)
    snapshot = versions.read()
    for batch_id in range(1, 101):
        versions.commit(
            [versions.new_part().create().name], snapshot.schema, batch_id, {}
        )
    assert values(snapshot) == [0]
    assert values(versions.read_all()) == [(0, 0)]


def test_expired_lists_superseded_files_past_retention_across_runs(spark, folder):
    spark.range(1).coalesce(1).write.parquet((folder / "plain").path)
    for size in (2, 3):
        VersionedFolder(folder).publish(spark.range(size))
    versions = VersionedFolder(folder)
    assert versions.expired(timedelta(hours=1)) == []
    old_part, unversioned_file = versions.expired(timedelta(0))
    assert (
        old_part.endswith(versions.version(0).parts[0])
        and "/plain/" in unversioned_file
    )
    assert values(versions.read(versions.version(0))) == [0, 1]


@pytest.mark.parametrize(("guard", "note"), [(["time"], "newer"), ([], "late")])
def test_order_guard_controls_whether_late_row_overwrites(spark, folder, guard, note):
    target = KeyedTable(folder, ["key"], guard)
    target.upsert(
        table(spark, (1, 9, "newer"), (2, 5, "first"), (None, None, "first")), 0
    )
    target.upsert(table(spark, (1, 8, "late"), (2, 5, "tie"), (None, 1, None)), 1)
    assert values(target.read(), "key", "note") == [(None, None), (1, note), (2, "tie")]
    assert values(target.staged(), "note") == [None, "late", "tie"]


def test_upserts_match_reference_dict_as_bucket_count_grows(spark, folder, configure):
    configure(BUCKET_ROWS_CONF, 10)
    rng = random.Random(0)
    keys = [None, *range(80)]
    expected, bucket_counts = {}, []
    for batch_id, size in enumerate([8, 30, 1, 60, 2]):
        batch_keys = rng.sample(keys, size)
        rows = [(key, rng.randrange(4), str(batch_id)) for key in batch_keys]
        target = KeyedTable(folder, ["key"], ["time"])
        applied = [row for row in rows if row[1] >= expected.get(row[0], row)[1]]
        num_inserted = sum(row[0] not in expected for row in applied)
        counts = target.upsert(table(spark, *rows), batch_id)
        assert counts == MergeCounts(
            num_inserted, len(applied) - num_inserted, size - len(applied)
        )
        expected.update({row[0]: row for row in applied})
        assert sorted(target.read().collect(), key=hash) == sorted(
            expected.values(), key=hash
        )
        bucket_counts.append(len(target.store.current().parts))
    assert bucket_counts[0] == 1 and bucket_counts[-1] > 8


def test_one_row_rewrites_one_bucket_and_read_avoids_shuffle(
    spark, folder, configure, capsys
):
    configure(BUCKET_ROWS_CONF, 10)
    target = KeyedTable(folder, ["key"])
    target.upsert(table(spark, *((key, 0, "old") for key in range(70))))
    files_before = set(target.read().inputFiles())
    target.upsert(table(spark, (0, 0, "new")))
    assert (
        len(files_before) == 8
        and len(files_before - set(target.read().inputFiles())) == 1
    )
    target.read().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert values(target.read(), "note") == ["new"] + ["old"] * 69


def test_empty_or_replayed_upsert_writes_no_version(spark, folder):
    target = KeyedTable(folder, ["key"], schema=SCHEMA)
    assert target.upsert(table(spark), 0) == MergeCounts()
    assert target.read().isEmpty()
    assert {target.upsert(table(spark, (1, 1, "a")), 1) for _ in range(2)} == {
        MergeCounts(1)
    }
    assert len(target.store.versions()) == len(target.store.parts.children()) == 1


def test_upsert_evolves_schema_with_new_column(spark, folder):
    target = KeyedTable(folder, ["key"])
    target.upsert(table(spark, (1, 1, "a")).drop("note"))
    target.upsert(table(spark, (2, 1, "b")))
    assert values(target.read()) == [(1, 1, None), (2, 1, "b")]


def test_read_table_returns_one_row_per_key_for_keyed_table(spark, folder):
    target = KeyedTable(folder / "notes.parquet", ["key"])
    for note in ("old", "new"):
        target.upsert(table(spark, (1, 1, note)))
    assert values(read_table(spark, folder.path, "notes"), "note") == ["new"]


def test_feed_signal_file_count_stays_bounded(spark, folder):
    history = SignalingBatchFolder(folder / "history", "id bigint")
    feed = history.feed(folder / "reader")
    for batch_id in range(200):
        history.adopt(history.pending().create(), batch_id)
    assert feed.load(0).inputFiles() == []
    history.append(spark.range(1).coalesce(1), 200)
    assert values(feed.load(1)) == [0]
    history.append(spark.range(5, 6), 202)
    assert [values(feed.load(batch_id)) for batch_id in (1, 2)] == [[0], [5]]
    assert len(feed.signal.folder.children()) == 3


def test_late_row_lookup_prunes_batches_by_event_time(spark, folder):
    def make_timestamps_df(*days):
        return make_df(
            spark, "at bigint", [{"at": day * DAY_MS} for day in days]
        ).coalesce(1)

    history = IndexedBatchFolder(folder, "at bigint", "at")
    for day in range(6):
        history.append(make_timestamps_df(day), day)
    new = history.unseen(make_timestamps_df(0, 5, 6), ["at"], batch_id=6)
    assert values(new) == [6 * DAY_MS]
    assert sorted(file.split("/")[-2] for file in new.inputFiles()) == [
        "batch_id=0",
        "batch_id=5",
    ]
    assert len(history.since(3 * DAY_MS, batch_id=5).inputFiles()) == 2


@pytest.mark.parametrize("spread", [[], [day * DAY_MS for day in range(1, 30)]])
def test_detects_duplicates_at_range_boundaries(spark, folder, spread):
    def make_timestamps_df(timestamps):
        return make_df(spark, "at bigint", [{"at": ts_ms} for ts_ms in timestamps])

    history = IndexedBatchFolder(folder, "at bigint", "at")
    history.append(make_timestamps_df([1, 3, None, *spread]), 0)
    for batch, expected in [
        ([1, 2, 2, 3, None], [2]),
        ([None], []),
        ([7, *spread], [7]),
        ([], []),
    ]:
        assert (
            values(history.unseen(make_timestamps_df(batch), ["at"], batch_id=1))
            == expected
        )


def test_partition_overwrite_preserves_other_partitions(spark, folder):
    first = replace_partitions(
        table(spark, (1, 1, "a"), (2, 2, "a"), (3, 2, "a")), folder, "time"
    )
    files = set(first.inputFiles())
    second = replace_partitions(table(spark, (2, 2, "b")), folder, "time")
    assert values(second, "key", "note") == [(1, "a"), (2, "b")]
    assert len(files) == 2
    assert ["time=1" in file for file in files & set(second.inputFiles())] == [True]
