"""End-to-end CLI tests, from argument parsing to output tables."""

import re
import shlex
from datetime import datetime
from pathlib import Path

import pytest

from jamgauge import cli
from jamgauge.cli.commands import COMMANDS
from jamgauge.plans import catalog
from jamgauge.sources.table import Table
from tests.comparing import assert_matches_statement
from tests.sample_data import awkward, write_csv_files

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def run(spark, awkward_data, tmp_path_factory):
    paths = {
        "data": awkward_data,
        "readings": f"{awkward_data}/readings.parquet",
        "locations": f"{awkward_data}/locations.parquet",
        "responses": f"{awkward_data}/flow_responses.parquet",
        "messages": f"{awkward_data}/topic_messages.parquet",
        "csv": write_csv_files(tmp_path_factory.mktemp("csv"), awkward()["csv_files"]),
    }
    return lambda line, out: cli.main(
        [arg.format(out=out, **paths) for arg in line.split()]
    )


@pytest.mark.parametrize(
    "line, table",
    [("expire --keep-hours 1", "kept"), ("merge --csv {out}/no-files", "history")],
)
def test_history_output_is_readable_by_other_commands(
    spark, run, tmp_path, line, table
):
    run(line + " --readings {readings} --output {out}", tmp_path)
    run(f"dedupe --readings {{out}}/{table} --output {{out}}/clean", tmp_path)
    assert not Table(spark, f"{tmp_path}/clean").read().isEmpty()


def test_monitor_result_can_be_exported(spark, run, awkward_data, tmp_path):
    run(
        "monitor area-speed --messages {messages} --locations {locations} --output {out}",
        tmp_path,
    )
    run("result area-speed --folder {out} --output {out}/export", tmp_path)
    assert_matches_statement(
        Table(spark, f"{tmp_path}/export").read(), awkward_data, "stream_area_speed"
    )


def test_single_day_rerun_leaves_one_unused_partition_directory(run, tmp_path, capsys):
    run("rollup --readings {readings} --output {out}", tmp_path)
    run("rollup --readings {readings} --output {out} --days 2025-03-05", tmp_path)
    run("unused --table {out}", tmp_path)
    (path,) = capsys.readouterr().out.splitlines()
    assert path.endswith("/day=2025-03-05")


@pytest.mark.parametrize(
    "line, column",
    [("sketch --output {out}", "n_congested"), ("calibrate", "high_share_after")],
)
def test_command_prints_results(run, tmp_path, capsys, line, column):
    run(line + " --readings {readings}", tmp_path)
    assert column in capsys.readouterr().out


def test_replay_starts_at_since_timestamp(run, tmp_path):
    run("replay --readings {readings} --topic {out} --since 2025-03-09T23:00", tmp_path)
    timestamps = [row[-1] for row in awkward()["readings"] if row[-1]]
    n_published = sum(
        file.read_bytes().count(b"\n") for file in tmp_path.glob("part-*")
    )
    assert n_published == sum(ts >= datetime(2025, 3, 9, 23) for ts in timestamps)


def test_trained_model_produces_report_and_predictions(run, tmp_path, capsys):
    run("train speed --readings {readings} --output {out}", tmp_path)
    run("show --table {out}/report", tmp_path)
    run("predict speed --readings {readings} --model {out}", tmp_path)
    stdout = capsys.readouterr().out
    assert "model_error" in stdout and "predicted_speed" in stdout


def test_missing_input_error_names_required_option(run, tmp_path):
    with pytest.raises(SystemExit, match="area-speed needs --locations"):
        run("monitor area-speed --messages {messages} --output {out}", tmp_path)


def test_readme_examples_are_valid():
    examples = re.findall(r"^jamgauge (.+)", README.replace("\\\n", ""), re.MULTILINE)
    assert len(examples) > 5
    for example in examples:
        cli.build_parser().parse_args(shlex.split(example))


def test_readme_lists_every_query_and_command():
    commands = [command.action.__name__.replace("_", "-") for command in COMMANDS]
    assert not [
        name
        for name in (*catalog.all_queries(), *commands)
        if f"`{name}`" not in README
    ]
