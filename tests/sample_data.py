"""Input tables for tests. All names, messages and corrupted text are synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from jamgauge.schemas import FIELDS
from jamgauge.sources.inputs import SCHEMAS

NAN, INF = math.nan, math.inf
HEADER = ",".join(FIELDS)
MONDAY = datetime(2025, 3, 3)
# Shortly before DST starts in New York, skipping 02:00-03:00.
BEFORE_DST_START = datetime(2025, 3, 9, 1, 45)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

LOCATIONS = [
    ("Hub", 48.0, 11.0),
    ("Hub twin", 48.0, 11.0),
    ("hub", 48.0, 11.0),
    ('Mill, "Old"', 48.006, 11.001),
    (" padded ", 48.012, 11.003),
    ("Brücke", 48.0185, 11.002),
    ("Ａ wide", 48.03, 11.0),
    ("\U0001f6a6 lights", 48.03, 11.0),
    ("Date line east", -16.5, 179.998),
    ("Date line west", -16.501, -179.997),
    ("Pole near", 89.998, 10.0),
    ("Pole far", 89.997, -170.0),
    ("NA", -0.001, -0.002),
    ("#back\\slash", 0.001, 0.003),
    ("Silent", 48.024, 11.001),
    ("Silent island", 20.0, 20.0),
]
_UNMAPPED_LOCATIONS = [
    "HUB ",
    "Hbu",
    "Brücke",
    "\U0001f6a6 light",
    "Elsewhere",
    " ",
    "",
    None,
]
_REPORTING_LOCATIONS = (
    ["Hub"] * 12 + [name for name, _, _ in LOCATIONS[:-2]] + _UNMAPPED_LOCATIONS
)


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    fields = [field.split() for field in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_csv_files(folder: Path, csv_files: list[tuple]) -> str:
    """Write each row of the csv_files table as a file in `folder`."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, _, content in csv_files:
        (folder / name).write_bytes(content.encode())
    return str(folder)


def reading(
    number: int, location: str | None, event_ts: datetime | None, **overrides: object
) -> tuple:
    """Build a readings row from free-flow traffic defaults and `overrides`."""
    defaults = dict(
        vehicles=50, level="LOW", speed=50.0, freeflow=50.0, ratio=1.0, confidence=1.0
    )
    return (number, location, *(defaults | overrides).values(), event_ts)


def make_message(location: object, event_ts: datetime, **overrides: object) -> bytes:
    """Build a JSON-encoded reading from free-flow traffic defaults and `overrides`."""
    defaults = dict(
        zip(FIELDS, [location, 50, "LOW", 50.0, 50.0, 1.0, 1.0, event_ts.isoformat()])
    )
    return json.dumps(defaults | overrides).encode()


def make_topic_record(number: int, arrived_at: datetime, value: bytes | None) -> tuple:
    return (number, 0, number, arrived_at, value)


def _generate_timestamp(
    rng: random.Random, start: datetime, steps: int, seconds: int
) -> datetime:
    """Return a grid-aligned timestamp with occasional jitter, to exercise ties and boundaries."""
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1, 123_450]))
    return start + timedelta(seconds=rng.randrange(steps) * seconds) + jitter


def _generate_measures(rng: random.Random) -> list:
    def sample_value(typical: list, edge_cases: list) -> object:
        return rng.choice(edge_cases if rng.random() < 0.15 else typical)

    return [
        sample_value([50, 140, 275, 500], [None, 0, -3, 2**31 - 1]),
        sample_value(["HIGH", "HIGH", "MEDIUM", "LOW"], [None, "high", "SEVERE"]),
        sample_value(
            [10.0, 12.0, 20.0, 30.0, 40.0, 40.0, 41.7, 80.0],
            [None, NAN, INF, 0.0, -1.0, 3e7],
        ),
        sample_value([50.0] * 5 + [80.0], [None, NAN, -INF, 0.0, -5.0]),
        sample_value([0.125, 0.55, 0.6, 0.8, 1.0], [None, NAN, 1.005, -0.2]),
        sample_value([0.5, 0.93, 1.0], [None, NAN, INF, 0.0]),
    ]


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(2500):
        evening = MONDAY + timedelta(days=rng.randrange(8), hours=22)
        event_ts = (
            _generate_timestamp(rng, evening, steps=72, seconds=300)
            if rng.random() > 0.03
            else None
        )
        rows.append(
            (rng.choice(_REPORTING_LOCATIONS), *_generate_measures(rng), event_ts)
        )
    for step in range(30):
        daytime_ts = MONDAY + timedelta(hours=9, minutes=15 * step)
        rows.append(("Brücke", 60 + step % 3, "HIGH", 7.0, 50.0, 0.14, 1.0, daytime_ts))
    for index, freeflow in enumerate([60, 60, 40, 40, 54, 40, 60, 30, 53.9, 30]):
        event_ts = MONDAY + timedelta(hours=8 * index)
        rows.append(
            ("Works", 90, "LOW", 20.0 + index, float(freeflow), 0.9, 1.0, event_ts)
        )
    rows.append(("Undated", *_generate_measures(rng), None))
    rows.append(
        ("Hub", 70, "HIGH", 5.0, 50.0, 0.1, 1.0, datetime(1969, 12, 31, 23, 59, 59, 5))
    )
    rows += rng.sample(rows, 100)
    rng.shuffle(rows)
    return [(reading_id, *row) for reading_id, row in enumerate(rows, start=1)]


def _messages(rng: random.Random) -> list[tuple]:
    malformed_values = [
        None,
        b"",
        b"\xff\xfe",
        b"[]",
        b"{}",
        b"7",
        b'{"location": "Hub", "vehicles": 5',
    ]
    invalid_timestamps = [
        None,
        "",
        "soon",
        "2025-02-30T01:00:00",
        "2025-03-09 02:00:00",
        "2025-03-09T24:00:00",
    ]
    rows = []
    for _ in range(900):
        arrived_at = _generate_timestamp(rng, BEFORE_DST_START, steps=90, seconds=60)
        lag = timedelta(seconds=rng.choice([0, 0, 60, 300, 600, 660, -60, 200_000]))
        overrides = dict(zip(FIELDS[1:], _generate_measures(rng)))
        if rng.random() < 0.06:
            overrides["timestamp"] = rng.choice(invalid_timestamps)
        if rng.random() < 0.06:
            wrong_type_value = rng.choice(["60", 6.5, [1]])
            overrides[rng.choice(["vehicles", "ratio", "current_speed"])] = (
                wrong_type_value
            )
        value = make_message(
            rng.choice([*_REPORTING_LOCATIONS, 7]), arrived_at - lag, **overrides
        )
        rows.append(
            (arrived_at, rng.choice(malformed_values) if rng.random() < 0.04 else value)
        )
    rows += [
        (ts + timedelta(minutes=rng.randrange(3)), v) for ts, v in rng.sample(rows, 80)
    ]
    rng.shuffle(rows)
    return [
        (message_id, rng.randrange(3), rng.randrange(500), *row)
        for message_id, row in enumerate(rows, start=1)
    ]


def _generate_responses(rng: random.Random) -> list[tuple]:
    malformed_bodies = [
        None,
        "",
        "<html>",
        "[]",
        "{}",
        '{"flowSegmentData": 3}',
        '{"flowSegmentData": {',
    ]
    rows = []
    for response_id in range(400):
        sweep_ts = _generate_timestamp(rng, BEFORE_DST_START, steps=4, seconds=600)
        segment = {
            "currentSpeed": rng.choice(
                [0, -4, 5, 9, 12, 29.99, 39.99, 48, 90, None, "30"]
            ),
            "freeFlowSpeed": rng.choice([50, 50, 50, 80, 0, -1, None]),
        }
        if rng.random() < 0.7:
            segment["confidence"] = rng.choice([0.82, 1, 1e-3, None, "0.9", True, [1]])
        body = json.dumps({"flowSegmentData": segment}, indent=rng.choice([None, 2]))
        rows.append(
            (
                response_id,
                rng.choice([name for name in _REPORTING_LOCATIONS if name is not None]),
                sweep_ts.isoformat() if rng.random() > 0.05 else "soon",
                sweep_ts + timedelta(seconds=rng.random() * 9),
                rng.choice([200] * 8 + [399, 400, 503, None]),
                rng.choice(malformed_bodies) if rng.random() < 0.1 else body,
            )
        )
    return rows + rng.sample(rows, 40)


def _generate_csv_files(rng: random.Random) -> list[tuple]:
    contents = [
        "",
        "\n \n",
        HEADER,
        f'{HEADER}\n"Hub,1\n',
        "Hub,1\nHub,1,LOW",
        "1,2,3,4,5,6,7,8,9",
    ]
    for _ in range(40):
        has_header = rng.random() < 0.7
        columns = list(FIELDS[: rng.choice([8, 8, 6, 3])])
        if has_header:
            columns = rng.sample([*columns, "note"], len(columns) + 1)
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"]))
        writer.writerows([columns] * has_header)
        for _ in range(rng.randrange(1, 20)):
            event_ts = _generate_timestamp(
                rng, BEFORE_DST_START + timedelta(minutes=12), steps=40, seconds=10
            )
            row = dict(
                zip(
                    FIELDS,
                    [
                        rng.choice(_REPORTING_LOCATIONS),
                        *_generate_measures(rng),
                        event_ts.isoformat(),
                    ],
                )
            )
            row["current_speed"] = rng.choice([10, 33.5, None, "N/A"])
            if rng.random() < 0.2:
                row[rng.choice(FIELDS[1:])] = rng.choice(
                    ["many", "null", "7.25", "#N/A N/A"]
                )
            writer.writerow([row.get(name, 'a "note", too') for name in columns])
        contents.append(buffer.getvalue())
    extensions = [".csv"] * 10 + [".CSV", ".csv.tmp"]
    return [
        (
            f"part {index}+{'.csv' if index < 6 else rng.choice(extensions)}",
            MONDAY + timedelta(minutes=rng.randrange(5)),
            content,
        )
        for index, content in enumerate(contents)
    ]


def _generate_incidents(rng: random.Random) -> list[tuple]:
    incident_types = [
        "accident",
        "accident",
        "closure",
        "feed_fault",
        "roadworks",
        "Accident",
        None,
    ]
    rows = []
    for _ in range(200):
        start = MONDAY + timedelta(
            days=rng.randrange(8), hours=22, minutes=5 * rng.randrange(72)
        )
        end = start + timedelta(minutes=rng.choice([-5, 0, 5, 30, 120, 10**7]))
        timestamps = [None if rng.random() < 0.05 else ts for ts in (start, end)]
        rows.append(
            (
                rng.choice([*_REPORTING_LOCATIONS, "Silent"]),
                *timestamps,
                rng.choice(incident_types),
            )
        )
    return [(incident_id, *row) for incident_id, row in enumerate(rows + rows[:20])]


@cache
def awkward() -> dict[str, list[tuple]]:
    """Generate all tables with ties, boundary values, duplicates, invalid data and location skew."""
    rng = random.Random(7)
    return {
        "readings": _generate_readings(rng),
        "topic_messages": _messages(rng),
        "flow_responses": _generate_responses(rng),
        "csv_files": _generate_csv_files(rng),
        "locations": LOCATIONS,
        "incidents": _generate_incidents(rng),
    }
