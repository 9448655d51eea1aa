"""Tests for the permissive CSV loader. All malformed files are synthetic."""

import pytest

from jamgauge import session
from jamgauge.analytics.feeds import audit_csv_files
from jamgauge.sources import csv_folder
from jamgauge.sources.inputs import load
from jamgauge.streaming.csv_intake import CsvArchive
from tests.sample_data import MONDAY, awkward, write_csv_files


def collect_micro_batch_stats(spark, folder, n_files, **options):
    """Stream `n_files` one-line files and return (partition count, row count) per micro-batch."""
    csv_dir = write_csv_files(
        folder / "csv", [(f"{n}.csv", MONDAY, "A,1") for n in range(n_files)]
    )
    lines_df = csv_folder.stream_files(spark, csv_dir, **options)
    batch_stats = []
    assert lines_df.sparkSession is spark

    def record_batch_stats(batch_df, _):
        batch_stats.append((batch_df.rdd.getNumPartitions(), batch_df.count()))

    writer = lines_df.writeStream.foreachBatch(record_batch_stats).trigger(
        availableNow=True
    )
    writer.start(checkpointLocation=str(folder / "checkpoint")).awaitTermination()
    return batch_stats


def test_stream_packs_small_files_into_one_partition(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16m",
            "spark.sql.files.minPartitionNum": 1,
        }
    )
    open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    assert collect_micro_batch_stats(spark, tmp_path, 200) == [(1, 200)]
    assert spark.conf.get("spark.sql.files.openCostInBytes") == open_cost


@pytest.mark.parametrize(
    "options, sizes", [({}, [3, 2]), ({"maxBytesPerTrigger": 1000}, [5])]
)
def test_file_backlog_is_processed_in_micro_batches(
    spark, monkeypatch, tmp_path, options, sizes
):
    monkeypatch.setattr(csv_folder, "_FILES_PER_BATCH", 3)
    assert [
        n_rows for _, n_rows in collect_micro_batch_stats(spark, tmp_path, 5, **options)
    ] == sizes
