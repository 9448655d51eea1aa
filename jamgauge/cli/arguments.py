"""Shared CLI options and the run context that resolves them to inputs and settings."""

from __future__ import annotations

import argparse
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jamgauge import schemas
from jamgauge.jobs.history import history_to_readings
from jamgauge.operators.trend import Trend
from jamgauge.rules import THRESHOLDS, TICK_SECONDS, TREND_POINTS, Thresholds
from jamgauge.sources import csv_folder, inputs
from jamgauge.sources.table import Table
from jamgauge.sources.topic import open_topic

MAX_DISPLAY_ROWS = 50


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


OPTIONS = {
    "responses": dict(
        required=True, help="Parquet file or folder of landed service responses"
    ),
    "messages": dict(
        required=True,
        help="kafka://HOST:PORT/TOPIC, a capture named *.parquet, or a folder of JSON lines",
    ),
    "topic": dict(
        required=True, help="kafka://HOST:PORT/TOPIC, or a folder for JSON lines"
    ),
    "csv": dict(required=True, help="folder of CSV files"),
    "readings": dict(
        required=True, help="the stored history: Parquet, or a table of these jobs"
    ),
    "locations": dict(
        required=True, help="location, lat and lon, as Parquet or a *.csv file"
    ),
    "incidents": dict(
        required=True, help="the control room's log of incidents, as Parquet"
    ),
    "data": dict(
        required=True, help="folder with the input tables, each called NAME.parquet"
    ),
    "model": dict(required=True, help="the output folder of a run of train"),
    "folder": dict(required=True, help="the output folder of a run of monitor"),
    "table": dict(
        required=True, help="the folder of a table that one of the jobs wrote"
    ),
    "output": dict(required=True, help="folder to write to"),
    "checkpoint": dict(required=True, help="folder that lets the stream resume"),
    "every": dict(help='keep running with a batch this often, such as "10 seconds"'),
    "source-option": dict(
        action="append",
        type=_parse_key_value,
        default=[],
        metavar="KEY=VALUE",
        help="option of Spark's streaming source, such as startingOffsets=earliest",
    ),
    "since": dict(
        type=datetime.fromisoformat, help="use only readings from this day or time on"
    ),
    "compress": dict(action="store_true", help="compress the messages with gzip"),
    "days": dict(
        nargs="+", type=date.fromisoformat, default=[], help="replace only these days"
    ),
    "keep-hours": dict(type=int, default=48, help="how many hours of readings stay"),
    "tick-seconds": dict(
        type=int, default=TICK_SECONDS, help="distance between trend points"
    ),
    "points": dict(type=int, default=TREND_POINTS, help="number of trend points"),
    **{
        name.replace("_", "-"): dict(
            type=float, default=limit, help=f"limit, by default {limit}"
        )
        for name, limit in asdict(THRESHOLDS).items()
    },
}
STREAM_OPTIONS = ("every", "source-option")
TREND_OPTIONS = ("tick-seconds", "points")
THRESHOLD_OPTIONS = ("high-speed", "high-ratio", "medium-speed", "medium-ratio")


class Run:
    """The Spark session and parsed arguments of a command, with readers for its inputs."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args

    def _source_options(self) -> dict[str, str]:
        return dict(self.args.source_option)

    def _path(self, option: str) -> str:
        path = getattr(self.args, option)
        if path is None:
            raise SystemExit(f"{self.args.name} needs --{option}")
        return path

    def responses(self) -> DataFrame:
        path = self.args.responses
        options = self._source_options()
        return inputs.stream_table(self.spark, path, "flow_responses", **options)

    def messages(self) -> DataFrame:
        uri = self.args.messages.rstrip("/")
        options = self._source_options()
        if uri.endswith(".parquet"):
            return inputs.stream_table(self.spark, uri, "topic_messages", **options)
        return open_topic(uri).stream(self.spark, **options)

    def csv_files(self, with_empty: bool = False) -> DataFrame:
        return csv_folder.read_files(self.spark, self.args.csv, with_empty)

    def csv_stream(self) -> DataFrame:
        return csv_folder.stream_files(
            self.spark, self.args.csv, **self._source_options()
        )

    def readings(self) -> DataFrame:
        path = self._path("readings")
        table = Table(self.spark, path)
        if table.exists():
            readings = history_to_readings(table.read())
        else:
            readings = inputs.read_table(self.spark, path, "readings")
        since = getattr(self.args, "since", None)
        return (
            readings.filter(col("event_ts") >= since.isoformat()) if since else readings
        )

    def locations(self) -> DataFrame:
        path = self._path("locations")
        if path.endswith(".csv"):
            return csv_folder.read_standard_csv(self.spark, path, schemas.LOCATIONS)
        return inputs.read_table(self.spark, path, "locations")

    def incidents(self) -> DataFrame:
        return inputs.read_table(self.spark, self._path("incidents"), "incidents")

    def limits(self) -> Thresholds:
        return Thresholds(
            **{name: getattr(self.args, name) for name in asdict(THRESHOLDS)}
        )

    def trend(self) -> Trend:
        return Trend(self.args.tick_seconds, self.args.points)

    def deliver(self, result: DataFrame) -> None:
        """Overwrite the `--output` table with the result, or print its first rows if unset."""
        if self.args.output:
            Table(self.spark, self.args.output).replace(result)
        else:
            result.show(MAX_DISPLAY_ROWS, truncate=False)
