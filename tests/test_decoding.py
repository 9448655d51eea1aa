"""Tests for message and response decoding. All corrupted documents are synthetic."""

import gzip
import json
import math
import random
from datetime import datetime

from jamgauge import schemas
from jamgauge.jobs import derived
from jamgauge.operators import messages, responses
from jamgauge.sources.inputs import load
from jamgauge.sources.topic import FolderTopic
from tests.comparing import assert_rows, collect_rows
from tests.sample_data import MONDAY, awkward, make_message


def parse_json_object(text, **options):
    try:
        document = json.loads(text, **options)
    except (TypeError, ValueError):
        return None
    return document if isinstance(document, dict) else None


def number(value):
    return float(value) if type(value) in (int, float) else None


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def expected_fields(value):
    document = parse_json_object(value.decode()) or {}
    vehicles = document.get("vehicles")
    return (
        as_text(document.get("location")),
        vehicles if type(vehicles) is int and -(2**31) <= vehicles < 2**31 else None,
        *[number(document.get(name)) for name in schemas.DOUBLE_FIELDS],
        as_text(document.get("timestamp")),
    )


def generate_corrupted_variants(text, n_mutations):
    """Return every prefix of `text`, plus `n_mutations` random single-character edits."""
    rng = random.Random(3)
    variants = [text[:end] for end in range(len(text) + 1)]
    for _ in range(n_mutations):
        pos = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", *'{}[]",: 0x'])
        variants.append(text[:pos] + inserted + text[pos + rng.randrange(2) :])
    return variants


def parse_messages(spark, values):
    return messages.parse(
        spark.createDataFrame(list(enumerate(values)), "id int, value binary")
    )


def test_message_parsing_matches_strict_json_parser(spark):
    edge_cases = [
        math.nan,
        -math.inf,
        "NaN",
        "Infinity",
        "+INF",
        "",
        60.7,
        10**11,
        True,
        [1],
        {},
    ]
    values = [
        make_message("A", MONDAY, **{name: v})
        for name in schemas.MEASURES
        for v in edge_cases
    ]
    values += [
        make_message(name, MONDAY)
        for name in (7, False, [1, "a"], "NaN", '"ratio":"NaN"', "橋")
    ]
    values += [
        b"{'location': 'A'}",
        b'{"Location": "A"}',
        b'{"location": "A"} {}',
        b"null",
    ]
    values += [
        b'{"ratio": 1}, {}',
        b'{"ratio": 1}, "b": 2',
        b'{"location": "A\t, "ratio": 1}',
    ]
    nested = make_message(
        "A", MONDAY, ratio=math.nan, debug={"location": "B", "tries": [{"ratio": 2}]}
    )
    values += [
        text.encode() for text in generate_corrupted_variants(nested.decode(), 3000)
    ]
    assert_rows(
        parse_messages(spark, values).select("id", *messages.PARSED_FIELDS),
        [(index, *expected_fields(value)) for index, value in enumerate(values)],
    )


def test_rejection_reason_is_first_failed_validation_rule(spark):
    cases = {
        None: "unreadable",
        b'{"location": "\xff", "vehicles": 5, "ratio": 1}': "unreadable",
        b"[" + make_message("A", MONDAY) + b"]": "unreadable",
        b"{}": "no_location",
        b'{"vehicles": "many"}': "no_location",
        make_message("", MONDAY, vehicles=0): "no_location",
        make_message("A", MONDAY, vehicles=6.5, ratio=None): "no_vehicles",
        make_message("A", MONDAY, vehicles=0, ratio=None): "vehicles_not_positive",
        make_message("A", MONDAY, ratio="NaN"): "no_ratio",
        make_message(" ", MONDAY, ratio=math.nan, current_speed=None): None,
    }
    assert_rows(
        parse_messages(spark, cases).select("id", "reason"), enumerate(cases.values())
    )


def expected_outcome(body):
    document = parse_json_object(body)
    if document is None:
        return ("bad_body", None, None, None)
    segment = document.get("flowSegmentData")
    segment = segment if isinstance(segment, dict) else {}
    speeds = [number(segment.get(name)) for name in ("currentSpeed", "freeFlowSpeed")]
    if None in speeds:
        return ("no_speeds", None, None, None)
    return ("ok", *speeds, number(segment.get("confidence", 1)))


def test_response_parsing_matches_strict_json_parser(spark):
    segment = {
        "currentSpeed": 31.5,
        "shape": [{"dx": 1}],
        "freeFlowSpeed": 50,
        "confidence": 0.82,
    }
    bodies = generate_corrupted_variants(
        json.dumps({"flowSegmentData": segment, "unit": "kmph"}), 3000
    )
    for confidence in (None, "0.5", True, {}, [0.5], 1, 1e-30, 0.1 + 0.2):
        bodies.append(
            json.dumps({"flowSegmentData": segment | {"confidence": confidence}})
        )
    raw_df = spark.createDataFrame(
        [(index, 200, body) for index, body in enumerate(bodies)],
        "id int, http_status int, body string",
    )
    assert_rows(
        responses.parse(raw_df).drop("http_status"),
        [(index, *expected_outcome(body)) for index, body in enumerate(bodies)],
        tolerance=0,
    )


def test_replay_round_trip_preserves_readings(spark, awkward_data, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    encoded_rows = collect_rows(
        derived.replay(load(spark, awkward_data, "readings"), topic)
    )
    readings_by_id = {row[0]: row[1:] for row in awkward()["readings"]}
    assert sorted(row[0] for row in encoded_rows) == sorted(readings_by_id)
    for reading_id, timestamp, value in encoded_rows:
        expected = [
            (name, field.isoformat() if isinstance(field, datetime) else field)
            for name, field in zip(schemas.FIELDS, readings_by_id[reading_id])
            if field is not None
            and (not isinstance(field, float) or math.isfinite(field))
        ]
        assert json.loads(value, object_pairs_hook=list) == expected
        assert timestamp == dict(expected).get("timestamp")
    assert_rows(
        topic.read(spark).select("value"), [(row[2].encode(),) for row in encoded_rows]
    )


def test_replay_output_is_compressed_and_streamable(spark, small_data, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    encoded_df = derived.replay(load(spark, small_data, "readings"), topic)
    values = sorted(value.encode() for *_, value in collect_rows(encoded_df))
    compressed = b"".join(
        file.read_bytes() for file in (tmp_path / "topic").glob("part-*")
    )
    assert len(compressed) < sum(map(len, values)) / 4
    assert sorted(gzip.decompress(compressed).splitlines()) == values

    consumer = (
        topic.stream(spark).select("value").writeStream.trigger(availableNow=True)
    )
    sink_path = str(tmp_path / "received")
    consumer.start(
        sink_path, checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert_rows(spark.read.parquet(sink_path), [(value,) for value in values])


def test_parser_rejects_crafted_messages(spark):
    """Check rejection reasons for synthetic, deliberately malformed messages."""
    prefix = '{"location":"INF","vehicles":1,'
    valid_message = prefix + '"ratio":0.5}'
    cases = {
        valid_message: None,
        valid_message + '],"intact":true} junk': "unreadable",
        valid_message + ',{}],"more":[1': "unreadable",
        '1],"objects":[' + valid_message: "unreadable",
        prefix + '"ratio":+INF}': "unreadable",
        prefix + '"ratio":1,"unknown":+Infinity}': "unreadable",
        prefix + '"ratio":"\\u004eaN"}': "no_ratio",
        prefix + '"r\\u0061tio":"Na\\u004E"}': "no_ratio",
    }
    parsed_df = parse_messages(spark, map(str.encode, cases))
    assert_rows(parsed_df.select("id", "reason"), enumerate(cases.values()))
