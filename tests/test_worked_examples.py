"""Test queries on small synthetic boundary cases against hand-computed results."""

import json
from datetime import date, datetime, timedelta

import pytest

from jamgauge.plans import catalog
from tests.comparing import assert_rows
from tests.pooling import prefetch_test_results
from tests.sample_data import (
    INF,
    MONDAY,
    NAN,
    make_topic_record,
    make_message,
    reading,
    write_tables,
)

EXAMPLES = {}


def example(function):
    """Register input tables and expected rows for the query matching the function's name."""
    EXAMPLES[function.__name__] = function()
    return function


def at(time: str, day_offset: int = 0) -> datetime:
    """Return the timestamp for a time of day, `day_offset` days after MONDAY."""
    return datetime.fromisoformat(f"{MONDAY.date()}T{time}") + timedelta(day_offset)


def date_from_offset(day_offset: int) -> date:
    return MONDAY.date() + timedelta(day_offset)


def history(*rows: tuple) -> dict:
    """Build the readings table from (location, time, overrides) tuples, with increasing IDs."""
    readings = [
        reading(n, location, time, **overrides)
        for n, (location, time, overrides) in enumerate(rows)
    ]
    return {"readings": readings}


HIGH, MEDIUM, LOW = ({"level": level} for level in ("HIGH", "MEDIUM", "LOW"))


@example
def time_in_level():
    return history(
        ("A", at("21:00"), LOW),
        ("A", at("23:45"), LOW),
        ("A", at("23:45"), HIGH),
        ("A", at("23:50"), {"level": "high"}),
        ("A", at("00:45", 1), MEDIUM),
        ("A", at("00:45:00.5", 1), LOW),
        ("Once", at("12:00"), HIGH),
        ("To midnight", at("23:00"), HIGH),
        ("To midnight", at("00:00", 1), LOW),
    ), [
        ("A", date_from_offset(0), 900.0, 0.0, 3600.0),
        ("A", date_from_offset(1), 2700.0, 0.5, 0.0),
        ("To midnight", date_from_offset(0), 3600.0, 0.0, 0.0),
    ]


@example
def level_transitions():
    return history(
        ("A", at("08:00"), LOW),
        ("A", at("09:00"), LOW),
        ("A", at("09:10"), MEDIUM),
        ("A", at("09:10"), HIGH),
        ("A", at("09:20"), {"level": None}),
        ("A", at("10:10:00.000001"), LOW),
        ("A", at("10:20"), HIGH),
        ("A", None, MEDIUM),
    ), [("A", "LOW", "LOW", 1, 1 / 3), ("A", "LOW", "HIGH", 2, 2 / 3)]


@example
def level_flicker():
    return history(
        ("A", at("08:00"), LOW),
        ("A", at("08:10"), HIGH),
        ("A", at("09:10"), LOW),
        ("A", at("09:20"), LOW),
        ("A", at("09:30"), MEDIUM),
        ("A", at("10:30:01"), LOW),
        ("Steady", at("08:00"), LOW),
        ("Steady", at("08:10"), LOW),
    ), [("A", 3, 1, 1 / 3)]


@example
def resample_speeds():
    return history(
        ("A", at("23:25"), {"speed": 10.0}),
        ("A", at("00:00", 1), {"speed": NAN}),
        ("A", at("00:25", 1), {"speed": 70.0}),
        ("A", at("01:30", 1), {"speed": 1.0}),
        ("A", at("01:30", 1), {"speed": 2.0}),
    ), [
        ("A", at("23:30"), 15.0, True),
        ("A", at("23:40"), 25.0, True),
        ("A", at("23:50"), 35.0, True),
        ("A", at("00:00", 1), 45.0, True),
        ("A", at("00:10", 1), 55.0, True),
        ("A", at("00:20", 1), 65.0, True),
        ("A", at("01:30", 1), 2.0, False),
    ]


@example
def peak_hours():
    return history(
        ("A", at("08:00"), {"vehicles": 100}),
        ("A", at("08:20"), {"vehicles": 200}),
        ("A", at("11:59"), {"vehicles": 500}),
        ("A", at("12:00"), {"vehicles": 500}),
        ("A", at("13:00"), {"vehicles": 500}),
        ("A", at("13:10"), {"vehicles": 0}),
        ("A", at("23:59"), {"vehicles": 60}),
        ("A", at("23:59"), {"vehicles": 60}),
        ("A", at("00:00", 1), {"vehicles": 500}),
    ), [
        ("A", date_from_offset(0), "am", at("07:30"), 2, 150.0),
        ("A", date_from_offset(0), "pm", at("23:00"), 2, 60.0),
    ]


@example
def recurring_bottlenecks():
    return history(
        ("A", at("08:00", 0), HIGH),
        ("A", at("08:00", 1), LOW),
        ("A", at("08:00", 2), HIGH),
        ("A", at("08:59", 2), LOW),
        ("A", at("08:00", 4), HIGH),
        ("A", at("08:00", 5), LOW),
        ("A", at("08:00", 7), HIGH),
        ("A", at("09:00", 8), HIGH),
        *[
            ("Half", at("08:00", day), HIGH if day < 3 else LOW)
            for day in (0, 1, 2, 3, 4, 7)
        ],
    ), [("A", 8, 5, 4, 3, date_from_offset(7))]


@example
def kpi_history():
    return history(
        ("A", at("08:00:00"), {"speed": 1e300, **HIGH}),
        ("B", at("08:00:00.000001"), {"speed": 2e6, "vehicles": 150}),
        ("A", at("08:00:20"), {"speed": 7.0}),
        ("A", at("08:00:20"), {"speed": 40.0, **MEDIUM}),
        ("B", at("08:00:30"), {"speed": -4e20, "level": None}),
        ("A", at("08:00:40"), {"speed": 6e18, "level": "SEVERE"}),
        ("B", at("08:00:50"), {"speed": 0.0}),
        ("C", at("08:00:50"), {"speed": INF}),
        ("D", at("08:01:00"), {"vehicles": None}),
    ), [
        (at("08:00:00"), 1, 1, 0, 0, 50.0, 1e300),
        (at("08:00:10"), 2, 1, 0, 1, 100.0, 5e299),
        (at("08:00:20"), 2, 0, 1, 1, 100.0, 1_000_020.0),
        (at("08:00:30"), 2, 0, 1, 1, 50.0, -2e20),
        (at("08:00:40"), 2, 0, 0, 1, 50.0, -1.97e20),
        (at("08:00:50"), 3, 0, 0, 2, 50.0, 3e18),
    ]


@example
def map_tiles():
    """Longitudes 0 and 0.5 first fall in different tiles at zoom 10 (0.35 degrees per tile)."""
    locations = [
        ("A", 0.0, 0.0),
        ("B", 0.0, 0.5),
        ("Polar", 85.5, 0.0),
        ("Silent", 0.0, 0.0),
    ]
    tables = history(
        ("A", at("08:00"), {"speed": 10.0, **HIGH}),
        ("A", at("09:00"), {"speed": NAN, "level": None}),
        ("B", None, {"speed": None}),
        ("Polar", at("08:00"), {}),
    )
    b_tile_x_by_zoom = {10: 513, 11: 1026, 12: 2053, 13: 4107, 14: 8214}
    return tables | {"locations": locations}, [
        *[(z, 2**z // 2, 2**z // 2, 2, 1, 0, 1, 10.0, 0.0, 0.25) for z in range(5, 10)],
        *[
            (z, 2**z // 2, 2**z // 2, 1, 1, 0, 0, 10.0, 0.0, 0.0)
            for z in b_tile_x_by_zoom
        ],
        *[
            (z, x, 2**z // 2, 1, 0, 0, 1, None, 0.0, 0.5)
            for z, x in b_tile_x_by_zoom.items()
        ],
    ]


@example
def map_playback():
    tables = history(
        ("A", at("23:15:01"), HIGH),
        ("A", at("23:45"), HIGH),
        ("A", at("23:45"), {"speed": NAN, "vehicles": None}),
        ("A", at("23:50"), {"level": "SEVERE"}),
        ("Unmapped", at("23:45"), HIGH),
    )
    later_frames = [at("23:45"), at("00:00", 1), at("00:15", 1), at("00:30", 1)]
    return tables | {"locations": [("A", 1.0, 2.0)]}, [
        (at("23:30"), "A", 1.0, 2.0, 0, at("23:15:01"), "HIGH", 50, 50.0),
        *[
            (frame, "A", 1.0, 2.0, 2, at("23:45"), "LOW", None, None)
            for frame in later_frames
        ],
    ]


@example
def vehicle_hours_lost():
    """At half speed, 275 vehicles lose half their time; at zero speed, 500 lose all of it."""
    return history(
        ("A", at("22:00"), {"speed": 25.0}),
        ("A", at("22:59"), {"speed": 60.0}),
        ("A", at("23:00"), {"speed": 0.0}),
        ("A", at("23:30"), {"speed": 201.0}),
        ("A", at("00:00", 1), {}),
        ("A", at("01:00", 1), {"freeflow": 0.0}),
    ), [
        ("A", date_from_offset(0), 2, 662.5, 568.75, 568.75 / 662.5),
        ("A", date_from_offset(1), 1, 50.0, 0.0, 0.0),
    ]


@example
def network_congestion_index():
    return history(
        ("A", at("08:00"), {"speed": 10.0}),
        ("A", at("08:59"), {"speed": 30.0}),
        ("B", at("08:30"), {"speed": 30.0}),
        ("A", at("08:00", 1), {"speed": 40.0}),
        ("A", at("08:00", 2), {"speed": 0.0}),
        ("A", at("08:00", 5), {}),
    ), [
        (at("08:00"), 2, 100.0, 25.0),
        (at("08:00", 1), 1, 25.0, 100.0),
        (at("08:00", 2), 1, None, 62.5),
        (at("08:00", 5), 1, 0.0, None),
    ]


@example
def road_works_impact():
    return history(
        *[("A", at(time), {"speed": 48.0}) for time in ("08:00", "09:00", "23:00")],
        ("A", at("07:00", 1), {"freeflow": 45.0}),
        ("A", at("08:00", 1), {"freeflow": 30.0, "speed": 28.0}),
        ("A", at("23:59", 1), {"freeflow": 40.0, "speed": 38.0}),
        ("A", at("01:00", 2), {}),
        ("A", at("02:00", 2), {"freeflow": 30.0}),
    ), [("A", at("08:00", 1), at("00:00", 2), 2, 50.0, 35.0, 33.0, -15.0)]


@example
def polling_plan():
    """A and B share two spare polls per hour, and A's rate of change is three times B's."""
    return history(
        ("A", at("23:00"), {}),
        ("A", at("00:59", 1), {"speed": 20.0}),
        *[("B", at("08:00"), {})] * 3,
        *[("B", at("09:00"), {"speed": 40.0})] * 3,
        *[("Gappy", at(time), {}) for time in ("08:00", "10:00")] * 4,
    ), [
        ("A", 1.0, 0.6, 2.5, 1440.0),
        ("B", 3.0, 0.2, 1.5, 2400.0),
        ("Gappy", 4.0, None, 4.0, 900.0),
    ]


@example
def sender_level_drift():
    messages = [
        (
            at("08:00"),
            make_message("A", MONDAY, current_speed=12.0, congestion_level="HIGH"),
        ),
        (at("08:59:59"), make_message("B", MONDAY, ratio=0.6, congestion_level="HIGH")),
        (
            at("09:00"),
            make_message(
                "A", MONDAY, current_speed=None, ratio=NAN, congestion_level="low"
            ),
        ),
        (at("09:00"), make_message("A", MONDAY, vehicles=0)),
    ]
    return {
        "topic_messages": [make_topic_record(n, *row) for n, row in enumerate(messages)]
    }, [
        (at("08:00"), "HIGH", "MEDIUM", 2, 12.0, 50.0, 0.6, 1.0),
        (at("09:00"), "other", "LOW", 1, None, None, None, None),
    ]


@example
def location_poll_health():
    valid_body = json.dumps(
        {"flowSegmentData": {"currentSpeed": 5, "freeFlowSpeed": 50}}
    )
    return {
        "flow_responses": [
            *[(1, "A", "", at("08:00"), 399, valid_body)] * 2,
            (2, "A", "", at("08:01"), 400, valid_body),
            (3, "A", "", at("08:01:30.5"), None, None),
            (4, "Never", "", at("08:00"), 200, "{}"),
            (5, "Never", "", at("08:05"), 200, "<html>"),
        ]
    }, [("A", 3, 1, 1, 1, 0, at("08:00"), 90.5), ("Never", 2, 0, 0, 0, 2, None, 300.0)]


@example
def history_column_health():
    boundary_values = dict(vehicles=500, speed=0.0, freeflow=200.0, ratio=0.0)
    invalid_values = dict(
        vehicles=49, level="high", speed=INF, freeflow=0.0, ratio=1.001, confidence=NAN
    )
    return history(
        ("A", at("00:00"), boundary_values), ("", at("23:59:59"), invalid_values)
    ), [
        (date_from_offset(0), "location", 2, 1, 0, 0.5),
        (date_from_offset(0), "vehicles", 2, 0, 1, 0.5),
        (date_from_offset(0), "congestion_level", 2, 0, 1, 0.5),
        (date_from_offset(0), "current_speed", 2, 0, 1, 0.5),
        (date_from_offset(0), "freeflow_speed", 2, 0, 1, 0.5),
        (date_from_offset(0), "ratio", 2, 0, 1, 0.5),
        (date_from_offset(0), "confidence", 2, 1, 0, 0.5),
    ]


@example
def snapshot_provenance():
    missing_values = dict(
        level=None, speed=NAN, freeflow=None, ratio=None, confidence=None
    )
    return history(
        ("A", None, missing_values | {"ratio": 0.5}),
        ("A", at("23:59"), missing_values | {"speed": 9.0}),
        ("A", at("00:01", 1), missing_values | LOW),
        ("A", at("00:01", 1), missing_values),
        ("A", at("00:02", 1), {"vehicles": None}),
    ), [
        ("A", "vehicles", 3, at("00:01", 1), 0.0),
        ("A", "congestion_level", 2, at("00:01", 1), 0.0),
        ("A", "current_speed", 1, at("23:59"), 120.0),
        ("A", "ratio", 0, None, None),
    ]


@example
def incident_warning_times():
    tables = history(
        ("A", at("07:00"), HIGH),
        ("A", at("08:00"), HIGH),
        ("A", at("09:30"), HIGH),
        ("A", at("09:30"), LOW),
        ("A", at("09:40:00.5"), HIGH),
    )
    incidents = [
        (1, "A", at("08:00"), at("09:30"), "accident"),
        (2, "A", at("09:01"), at("09:00", 400), "closure"),
        (3, "A", at("09:00"), at("09:40"), "accident"),
        (4, "Silent", at("08:00"), at("09:00"), "accident"),
        (5, "A", at("09:00"), at("08:00"), "accident"),
        (6, "A", at("08:00"), None, "accident"),
        (7, "A", at("08:00"), at("09:00"), "Accident"),
    ]
    return tables | {"incidents": incidents}, [
        (1, "A", "accident", 1, 1, 0.0, "already_high"),
        (2, "A", "closure", 2, 1, 2340.5, "flagged"),
        (3, "A", "accident", 1, 0, None, "missed"),
        (4, "Silent", "accident", 0, 0, None, "unobserved"),
    ]


@example
def replay_quarantine():
    unrecovered = (False, *[None] * 8)
    cases = {
        ' [{"location":"A","vehicles":5,"ratio":NaN}] ': (
            ("unreadable", True, "A", 5, "LOW", None, None, NAN, None, None)
        ),
        '{"LOCATION":7,"Vehicles":"6\\u0030","ratio":"5e-1","confidence":"1e999","TimeStamp":""}': (
            ("no_location", True, "7", 60, "HIGH", None, None, 0.5, None, "")
        ),
        '{"location":"\\"","vehicles":0,"current_speed":"30","freeflow_speed":40,"ratio":"NaN"}': (
            (
                "vehicles_not_positive",
                True,
                '"',
                162,
                "MEDIUM",
                30.0,
                40.0,
                0.75,
                None,
                None,
            )
        ),
        '{"Location":"A","vehicles":5,"VEHICLES":[],"ratio":1}': (
            "no_location",
            *unrecovered,
        ),
        '{"location":"A","vehicles":" 5","ratio":1}': ("no_vehicles", *unrecovered),
        '{"location":"A","vehicles":5,"current_speed":NaN,"freeflow_speed":9}': (
            "no_ratio",
            *unrecovered,
        ),
        '[{"location":"A","vehicles":5,"ratio":1},{}]': ("unreadable", *unrecovered),
        '[[{"location":"A","vehicles":5,"ratio":1}]]': ("unreadable", *unrecovered),
        '{"location":"A","vehicles":5,"ratio":1': ("unreadable", *unrecovered),
    }
    payloads = [*map(str.encode, cases), make_message("Valid", MONDAY)]
    tables = {
        "topic_messages": [
            make_topic_record(n, MONDAY, payload) for n, payload in enumerate(payloads)
        ]
    }
    return tables, [(n, *row) for n, row in enumerate(cases.values())]


@pytest.fixture(scope="module")
def computed(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_query(name):
        data_dir = write_tables(root / name, **EXAMPLES[name][0])
        return catalog.all_queries()[name](spark, data_dir).toArrow()

    yield from prefetch_test_results(request, run_query)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(computed, name):
    assert_rows(computed(name), EXAMPLES[name][1])
