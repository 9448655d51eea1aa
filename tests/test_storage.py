"""Tests for output tables, scratch storage and topic URIs."""

import shutil
from datetime import datetime, timezone
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from jamgauge.session import run_concurrently
from jamgauge.sources import scratch, table
from jamgauge.sources.filesystem import Folder
from jamgauge.sources.table import Table
from jamgauge.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from tests.comparing import assert_rows


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "part string, n int")


def test_partitions_are_replaced_independently(spark, frame, tmp_path):
    target = Table(spark, str(tmp_path / "odd [name] {here}"), partition_by="part")
    target.replace(frame(("a", 1), ("b", 2), ("c", 3)))
    target.replace_partitions(frame(("b", 20), ("d", 40)), also=["c"])
    target.append(frame(("a", 5)))
    assert target.partitions() == ["a", "b", "d"]
    assert_rows(target.read(), [("a", 1), ("a", 5), ("b", 20), ("d", 40)])
    assert_rows(target.read(["b", "z"]), [("b", 20)])
    assert_rows(target.read([]), [])


def test_batch_replay_is_idempotent(spark, frame, tmp_path):
    for batch_id in (0, 1, 1):
        Table(spark, str(tmp_path)).append(frame(("a", batch_id)), batch_id)
    assert_rows(Table(spark, str(tmp_path)).read(), [("a", 0), ("a", 1)])
    with pytest.raises(ValueError, match="ahead of this stream"):
        Table(spark, str(tmp_path)).append(frame(("a", 0)), 0)


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_small_appends_are_compacted_and_idempotent(
    spark, frame, tmp_path, partition_by
):
    for batch_id in sorted([*range(11)] * 2):
        target = Table(spark, str(tmp_path), partition_by)
        target.append(frame(("a", batch_id)).coalesce(1), batch_id)
        assert len(target.read().inputFiles()) < table.MAX_SMALL_FOLDERS
    assert_rows(target.read(), [("a", n) for n in range(11)])


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, frame, tmp_path):
    Table(spark, str(tmp_path)).replace(frame(("a", 1))).replace(frame(("a", 2)))
    with pytest.raises(PySparkException):
        spark.read.parquet(str(tmp_path))


def test_failed_write_leaves_table_unchanged(spark, frame, tmp_path):
    target = Table(spark, str(tmp_path)).replace(frame(("a", 1)))
    failing_col = when(col("n") == 3, raise_error("stopped")).otherwise(col("n"))
    with pytest.raises(PySparkException):
        target.replace(frame(("a", 2), ("b", 3)).withColumn("n", failing_col))
    assert_rows(target.read(), [("a", 1)])


def test_concurrent_writes_finish_before_error_is_raised(spark, frame, tmp_path):
    target = Table(spark, str(tmp_path / "a"))
    unwritten = Table(spark, str(tmp_path / "b"))
    with pytest.raises(FileNotFoundError):
        run_concurrently(spark, unwritten.read, lambda: target.replace(frame(("a", 1))))
    assert_rows(target.read(), [("a", 1)])


def test_reads_have_snapshot_isolation(spark, frame, tmp_path):
    target = Table(spark, str(tmp_path)).replace(frame(("a", 1)))
    snapshot_df = target.read()
    target.replace(snapshot_df.withColumn("n", col("n") + 1))
    assert_rows(snapshot_df, [("a", 1)])
    assert_rows(target.read(), [("a", 2)])


def test_reading_unwritten_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_writer_deletes_only_its_own_expired_versions(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(table, "VERSIONS_KEPT", 2)
    Table(spark, str(tmp_path), "part").replace(frame(("a", 0)))
    previous_run_paths = set(tmp_path.rglob("*"))
    target = Table(spark, str(tmp_path), "part").replace_partitions(
        frame(("a", 1), ("b", 1))
    )
    for n in range(2, 7):
        target.replace_partitions(frame(("a", n)))
    assert_rows(target.read(), [("a", 6), ("b", 1)])
    assert previous_run_paths <= set(tmp_path.rglob("*"))
    assert len(list(tmp_path.rglob("write=*"))) == 4


def test_unused_paths_are_safe_to_delete(spark, frame, tmp_path):
    target = Table(spark, str(tmp_path), "part").replace(frame(("a", 0)))
    target.replace(frame(("a", 1), ("b", 1))).replace_partitions(frame(("a", 2)))
    assert len(target.unused_paths()) == 2
    for path in target.unused_paths():
        shutil.rmtree(path)
    assert_rows(target.read(), [("a", 2), ("b", 1)])


def test_folder_removes_only_files_it_created(spark, tmp_path):
    (tmp_path / "theirs").write_text("kept")
    folder = Folder(spark, str(tmp_path))
    folder.create_text("ours", "gone")
    for name in ("", "theirs", "ours"):
        folder.remove_if_own(name)
    assert folder.names() == ["theirs"]
    with pytest.raises(FileExistsError):
        folder.create_text("theirs", "overwritten")


def test_scratch_is_stored_in_checkpoint_dir(spark):
    file, *_ = scratch.materialize(spark.range(3), "numbers").inputFiles()
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert root.removeprefix("file:") in file


def test_short_lived_scratch_is_deleted_on_context_exit(spark):
    long_lived_df = scratch.materialize(spark.range(3), "lasting")
    with scratch.short_lived_scratch():
        folder = Folder(spark, scratch.scratch_folder(spark, "passing"))
        folder.create()
    assert not folder.exists() and long_lived_df.count() == 3


def test_batch_publish_rejects_streaming_sink_dir(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="belongs to a stream"):
        FolderTopic(str(tmp_path)).publish(spark.sql("SELECT '{}' AS value"))


def test_scratch_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(fake_spark, "anything")


def test_open_topic_parses_uris():
    assert open_topic("kafka://a:1,b:2/roads") == KafkaTopic("a:1,b:2", "roads")
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    with pytest.raises(ValueError):
        open_topic("kafka://a:1")


def test_kafka_records_get_unique_ids_in_offset_order(spark):
    ts = datetime(2025, 3, 3, 8, tzinfo=timezone.utc)
    records_df = spark.createDataFrame(
        [
            (b"x", partition, offset, ts)
            for offset in (0, 1, 2**40)
            for partition in (0, 999)
        ],
        "value binary, partition int, offset bigint, timestamp timestamp",
    )
    rows = from_kafka_records(records_df).collect()
    assert [row.message_id for row in rows] == sorted({row.message_id for row in rows})
    assert {row.arrived_at for row in rows} == {datetime(2025, 3, 3, 8)}
