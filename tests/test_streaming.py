"""Tests for streaming jobs across multiple batches, restarts and crashes."""

import itertools
import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from jamgauge import session
from jamgauge.plans.ingest.queries import replay_quarantine
from jamgauge.plans.live.queries import approx_delivery_lag
from jamgauge.sources import csv_folder
from jamgauge.sources.filesystem import Folder
from jamgauge.sources.inputs import load, stream
from jamgauge.sources.table import MAX_SMALL_FOLDERS
from jamgauge.sources.topic import FolderTopic
from jamgauge.streaming import (
    alerts,
    chains,
    csv_intake,
    delivery,
    ingest,
    latest,
    sessions,
    windows,
)
from jamgauge.streaming.replay import QuarantineReplay
from tests.comparing import (
    assert_matches_statement,
    assert_rows,
    collect_rows,
    statement_rows,
)
from tests.pooling import prefetch_test_results
from tests.sample_data import (
    HEADER,
    MONDAY,
    awkward,
    make_topic_record,
    make_message,
    write_csv_files,
    write_rows,
)

# Maps each SQL statement name to its job class and optional static input table.
JOBS = {
    "quarantine_messages": (ingest.Quarantine, None),
    "stream_latest": (latest.LatestState, None),
    "upsert_snapshot": (latest.StoredSnapshot, "readings"),
    "stream_dedupe": (latest.Deduplicator, None),
    "stream_window_levels": (windows.WindowLevels, None),
    "stream_area_speed": (windows.AreaSpeeds, "locations"),
    "stream_worst_locations": (windows.WorstLocations, None),
    "stream_neighbour_jams": (windows.NeighbourJams, "locations"),
    "stream_topic_health": (delivery.TopicHealth, None),
    "stream_jam_sessions": (sessions.JamSessions, None),
    "stream_silence_alerts": (sessions.SilenceAlerts, None),
    "stream_level_alerts": (alerts.LevelAlerts, None),
    "stream_baseline_alerts": (alerts.BaselineAlerts, "readings"),
}
ARRIVAL_ORDER_DEPENDENT_JOBS = {"stream_silence_alerts", "stream_level_alerts"}
JOBS_WITH_SIDE_TABLES = [
    "quarantine_messages",
    "stream_worst_locations",
    "stream_window_levels",
]


class IncrementalSource:
    """A streaming input table that tests append to one file at a time."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder / "input"
        self.table = table
        self.numbers = itertools.count()

    def add(self, rows):
        file = self.folder / f"{self.table}.parquet" / f"{next(self.numbers)}.parquet"
        # Write then rename atomically so a running stream never reads a partial file.
        temp_file = file.with_name("_draft")
        write_rows(temp_file, self.table, rows)
        temp_file.rename(file)
        return self.stream()

    def stream(self, **options):
        return stream(self.spark, str(self.folder), self.table, **options)


@pytest.fixture
def topic(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    return IncrementalSource(spark, tmp_path, "topic_messages")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def split_into_thirds(rows):
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


def get_messages_in_arrival_order():
    return sorted(awkward()["topic_messages"], key=lambda row: (row[3], row[0]))


def delete_last_checkpoint_commit(output):
    """Simulate a crash after a batch is written but before it is committed to the checkpoints."""
    for commits_dir in output.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def run_with_restarts(run_job, source, batches, output):
    """Run once per batch, replaying the previous batch each time, then once with no new input."""
    for rows in batches:
        delete_last_checkpoint_commit(output)
        run_job(source.add(rows))
    return run_job(source.stream())


@pytest.fixture(scope="module")
def restarted(request, divided_spark, tmp_path_factory, awkward_data):
    root = tmp_path_factory.mktemp("restarts")

    def run_job(name):
        (job, static_table), output = JOBS[name], root / name / "output"
        static_dfs = (
            [load(divided_spark, awkward_data, static_table)] if static_table else []
        )
        rows = (
            get_messages_in_arrival_order()
            if name in ARRIVAL_ORDER_DEPENDENT_JOBS
            else awkward()["topic_messages"]
        )
        return run_with_restarts(
            lambda raw_df: job(divided_spark, str(output)).run(raw_df, *static_dfs),
            IncrementalSource(divided_spark, root / name, "topic_messages"),
            split_into_thirds(rows),
            output,
        )

    yield from prefetch_test_results(request, run_job)


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql_across_batches_restarts_and_replays(
    restarted, awkward_data, name
):
    assert_matches_statement(restarted(name), awkward_data, name)


@pytest.mark.parametrize(
    "name", [*sorted(ARRIVAL_ORDER_DEPENDENT_JOBS), *JOBS_WITH_SIDE_TABLES]
)
def test_recovers_from_crash_between_table_commits(
    spark, topic, output, awkward_data, monkeypatch, name
):
    job, _ = JOBS[name]
    first, second, third = split_into_thirds(get_messages_in_arrival_order())
    job(spark, str(output)).run(topic.add(first))
    original_create_text = Folder.create_text
    commit_counter = itertools.count()

    def fail_after_first_commit(*args):
        if next(commit_counter):
            raise OSError("storage is gone")
        original_create_text(*args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "create_text", fail_after_first_commit)
        job(spark, str(output)).run(topic.add(second))
    assert_matches_statement(
        job(spark, str(output)).run(topic.add(third)), awkward_data, name
    )


def test_delivery_lag_matches_batch_query_across_restarts(
    spark, topic, output, awkward_data
):
    result = run_with_restarts(
        delivery.DeliveryLag(spark, str(output)).run,
        topic,
        split_into_thirds(get_messages_in_arrival_order()),
        output,
    )
    assert_rows(result, collect_rows(approx_delivery_lag(spark, awkward_data)))


def test_every_valid_reading_is_counted_or_recorded_as_excluded(
    spark, topic, output, awkward_data
):
    job = windows.WindowLevels(spark, str(output))
    windowed_count = sum(
        row.n_readings
        for row in job.run(topic.add(get_messages_in_arrival_order())).collect()
    )
    reasons = [row.reason for row in job.set_aside().collect()]
    assert set(reasons) == {"late", "ahead", "undated"}
    assert windowed_count + len(reasons) == len(
        statement_rows(awkward_data, "valid_readings")
    )


def test_valid_messages_are_written_to_valid_table(spark, topic, output, awkward_data):
    job = ingest.Quarantine(spark, str(output))
    job.run(topic.add(get_messages_in_arrival_order()))
    valid_df = job.table("valid").read().drop("arrived_at")
    assert_matches_statement(valid_df, awkward_data, "classified_readings")


def test_only_changed_locations_are_emitted(spark, topic, output):
    job = latest.LatestState(spark, str(output))
    job.run(
        topic.add(
            [
                make_topic_record(n, MONDAY, make_message(location, MONDAY))
                for n, location in enumerate("AB")
            ]
        )
    )
    job.run(
        topic.add([make_topic_record(2, MONDAY, make_message("B", MONDAY, vehicles=9))])
    )
    changes_df = job.table("changes").read().select("batch_id", "location", "vehicles")
    assert_rows(changes_df, [(0, "A", 50), (0, "B", 50), (1, "B", 9)])


def test_change_log_is_compacted(spark, topic, output):
    job = latest.LatestState(spark, str(output))
    for n, location in enumerate("ABB"):
        job.run(
            topic.add([make_topic_record(n, MONDAY, make_message(location, MONDAY))]),
            compact_every=3,
        )
    assert_rows(
        job.table("changes").read().select("batch_id", "location"), [(0, "A"), (2, "B")]
    )


def test_silence_alert_opens_after_timeout_and_closes_on_next_reading(
    spark, topic, output
):
    def process_reading(location, seconds):
        time = MONDAY + timedelta(seconds=seconds)
        raw_df = topic.add(
            [make_topic_record(seconds, time, make_message(location, time))]
        )
        return sessions.SilenceAlerts(spark, str(output)).run(raw_df)

    process_reading("A", 0)
    assert_rows(process_reading("B", 300), [])
    assert_rows(process_reading("B", 301), [("A", MONDAY, None)])
    assert_rows(
        process_reading("A", 400), [("A", MONDAY, MONDAY + timedelta(seconds=400))]
    )


def test_job_with_trigger_interval_keeps_running(spark, topic, output):
    job = latest.LatestState(spark, str(output), every="1 second")
    (query,) = job.start(
        topic.add([make_topic_record(1, MONDAY, make_message("A", MONDAY))])
    )
    try:
        query.processAllAvailable()
        topic.add([make_topic_record(2, MONDAY, make_message("B", MONDAY))])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result().select("location"), [("A",), ("B",)])


def test_analyzer_appends_csv_files_with_a_header(spark, topic, output, awkward_data):
    job = ingest.Analyzer(spark, str(output), str(output / "csv"))
    result = run_with_restarts(
        job.run, topic, split_into_thirds(get_messages_in_arrival_order()), output
    )
    assert_matches_statement(result, awkward_data, "analyze_messages_to_csv")
    files = list((output / "csv").glob("*.csv"))
    assert [file.read_text().partition("\n")[0] for file in files] == [HEADER] * 3


def test_special_characters_round_trip_through_csv(spark, topic, output):
    rng = random.Random(8)
    values = [
        "".join(rng.choices('a ,"\\#\n\r\t橋', k=rng.randrange(1, 7)))
        for _ in range(2000)
    ]
    rows = [
        make_topic_record(n, MONDAY, make_message(s, MONDAY, timestamp=s))
        for n, s in enumerate(values)
    ]
    result = ingest.Analyzer(spark, str(output), str(output / "csv")).run(
        topic.add(rows)
    )
    assert_rows(result.select("location", "timestamp"), zip(values, values))


@pytest.mark.parametrize(
    "job, name",
    [
        (csv_intake.LiveDashboard, "live_dashboard_stream"),
        (csv_intake.CsvArchive, "compact_csv_archive"),
    ],
)
def test_csv_jobs_process_each_source_file_exactly_once(
    spark, configure, tmp_path, output, awkward_data, job, name
):
    configure({session.WHOLE_FILE_BYTES: 400})
    for files in split_into_thirds(awkward()["csv_files"]):
        folder = write_csv_files(tmp_path / "csv", files)
        job(spark, str(output)).run(csv_folder.stream_files(spark, folder))
        delete_last_checkpoint_commit(output)
        result = job(spark, str(output)).run(csv_folder.stream_files(spark, folder))
        assert all(
            (tmp_path / "csv" / filename).read_bytes() == text.encode()
            for filename, _, text in files
        )
        write_csv_files(
            tmp_path / "csv",
            [(filename, time, "Read again,1") for filename, time, _ in files],
        )
    assert_matches_statement(result, awkward_data, name)


def test_many_small_files_are_compacted_to_one_per_day(spark, tmp_path, output):
    folder = write_csv_files(tmp_path / "csv", awkward()["csv_files"])
    job = csv_intake.CsvArchive(spark, str(output))
    job.run(csv_folder.stream_files(spark, folder))
    assert len(job.readings.read().inputFiles()) == len(job.readings.partitions())
    statuses_df = job.table("files").read().select("status").distinct()
    assert_rows(statuses_df, [("read",), ("empty",), ("unreadable",), ("ignored",)])


def test_no_data_loss_when_batches_arrive_days_out_of_order(spark, topic, output):
    times = [MONDAY + timedelta(hours=hours) for hours in (100, 101, 7)]
    for n, time in enumerate(times):
        topic.add([make_topic_record(n, time, make_message("A", time))])
    for job, columns in [
        (windows.WindowLevels, ["window_start", "n_readings"]),
        (delivery.DeliveryLag, ["minute_start", "n_readings"]),
        (delivery.TopicHealth, ["minute_start", "n_messages"]),
    ]:
        result = job(spark, str(output / job.__name__)).run(
            topic.stream(maxFilesPerTrigger=1)
        )
        assert_rows(result.select(*columns), [(time, 1) for time in times])


@pytest.mark.parametrize(
    "job, rows",
    [(ingest.Quarantine, 8), (alerts.LevelAlerts, 8), (sessions.SilenceAlerts, 7)],
)
def test_output_of_small_batches_is_compacted(spark, topic, output, job, rows):
    for n in range(8):
        time = MONDAY + timedelta(hours=n)
        topic.add(
            [
                make_topic_record(n, time, make_message("A", time, ratio=n % 2)),
                make_topic_record(-n - 1, time, b""),
            ]
        )
    result = job(spark, str(output)).run(topic.stream(maxFilesPerTrigger=1))
    assert result.count() == rows and len(result.inputFiles()) < MAX_SMALL_FOLDERS


def test_archive_compacts_files_within_daily_partition(spark, tmp_path, output):
    line = f"A,1,LOW,1,1,1,1,{MONDAY.isoformat()}"
    folder = write_csv_files(
        tmp_path / "csv", [(f"{n}.csv", MONDAY, line) for n in range(5)]
    )
    job = csv_intake.CsvArchive(spark, str(output))
    job.run(csv_folder.stream_files(spark, folder, maxFilesPerTrigger=1))
    assert (job.readings.read().count(), len(job.readings.read().inputFiles())) == (
        5,
        2,
    )


def test_analyzer_completes_partially_published_batch(
    spark, topic, output, monkeypatch
):
    locations = ["A", "B\nC"]
    original_move = Folder.move
    move_counter = itertools.count()
    raw_df = topic.add(
        [
            make_topic_record(n, MONDAY, make_message(location, MONDAY))
            for n, location in enumerate(locations)
        ]
    )

    def fail_after_first_move(*args):
        if next(move_counter):
            raise OSError("storage is gone")
        original_move(*args)

    job = ingest.Analyzer(spark, str(output), str(output / "csv"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "move", fail_after_first_move)
        job.run(raw_df)
    assert_rows(job.run(raw_df).select("location"), zip(locations))


def test_alert_pipeline_matches_sql_across_restarts(
    spark, tmp_path, output, awkward_data
):
    locations_df = load(spark, awkward_data, "locations")
    result = run_with_restarts(
        lambda responses_df: chains.responses_to_alerts(
            responses_df, locations_df, str(output)
        ),
        IncrementalSource(spark, tmp_path, "flow_responses"),
        split_into_thirds(
            sorted(awkward()["flow_responses"], key=lambda row: (row[3], row[0]))
        ),
        output,
    )
    sql_rows = statement_rows(awkward_data, "flow_to_alerts")
    assert_rows(
        result, [tuple(alert) for setting, *alert in sql_rows if setting == "standard"]
    )


def test_quarantined_messages_are_replayed_once(spark, topic, output, awkward_data):
    replay_topic = FolderTopic(str(output / "topic"))
    job = QuarantineReplay(spark, str(output), replay_topic)
    quarantine = ingest.Quarantine(spark, str(output / "monitor"))
    result = run_with_restarts(
        lambda raw_df: job.run(quarantine.run(raw_df)),
        topic,
        split_into_thirds(get_messages_in_arrival_order()),
        output,
    )
    assert_rows(result, collect_rows(replay_quarantine(spark, awkward_data)))
    recovered_ids = {row.message_id for row in result.filter("recovered").collect()}
    assert replay_topic.read(spark).count() == len(recovered_ids) > 0
    rejected_rows = statement_rows(awkward_data, "quarantine_messages")
    unrecovered_rows = [row for row in rejected_rows if row[0] not in recovered_ids]
    assert_rows(job.table("quarantine").read(), unrecovered_rows)
