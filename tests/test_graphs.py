"""Test spatial and graph queries against brute-force reference implementations."""

import itertools
import logging
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from jamgauge import schemas, session
from jamgauge.analytics import network
from jamgauge.operators import graph
from jamgauge.plans.spatial import queries
from tests.comparing import (
    assert_matches_statement,
    assert_rows,
    collect_rows,
    sql_rows,
    statement_rows,
)
from tests.pooling import prefetch_test_results
from tests.sample_data import MONDAY, reading, write_tables

HALF_HOUR = timedelta(minutes=30)


@pytest.fixture(scope="module")
def road_data(tmp_path_factory):
    """Write a long road with one uncongested end, a sparsely observed town nearby and remote villages."""
    rng = random.Random(5)
    road = [(f"Road {n}", 10 + n * 0.006, 20.0) for n in range(60)]
    grid_points = itertools.product(range(6), repeat=2)
    town = [
        (f"Town {x} {y}", 10 + y * 0.008, 20.008 + x * 0.008) for x, y in grid_points
    ]
    villages = [(f"Village {n}", 30 + n // 6 + n * 0.006, 40.0) for n in range(60)]
    rows = []
    for name, _, _ in road + town[::9] + villages[::3] + villages[1::3]:
        for step in range(24):
            level = rng.choice(["HIGH", "MEDIUM"]) if step < 23 else "HIGH"
            event_ts = MONDAY + timedelta(minutes=20 * step + rng.randrange(10))
            overrides = dict(level=level, speed=rng.uniform(5, 60), ratio=rng.random())
            rows.append(reading(len(rows), name, event_ts, **overrides))
    for name in ("Road 59", "Village 0"):
        rows.append(reading(len(rows), name, MONDAY + timedelta(days=1)))
    locations = road + town + villages
    return write_tables(
        tmp_path_factory.mktemp("road"), readings=rows, locations=locations
    )


@pytest.fixture(scope="module")
def folders(medium_data, awkward_data, road_data):
    return {"medium": medium_data, "awkward": awkward_data, "road": road_data}


def build_adjacency(data_dir):
    adjacency = defaultdict(dict)
    for location, neighbour, metres in statement_rows(data_dir, "neighbours"):
        adjacency[location][neighbour] = metres
    return adjacency


def find_connected_components(nodes, get_neighbours):
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(get_neighbours(node))
            unvisited -= discovered
            component.extend(discovered)
        yield component


def test_neighbour_pairs_are_complete_including_poles_and_antimeridian(
    spark, finely_divided, tmp_path
):
    rng = random.Random(2)
    locations = [("North", 90.0, 0.0), ("South", -90.0, 180.0)]
    for lat, lon in [(0, 0), (0, 180), (60, -180), (89.99, 0), (-89.99, 90), (45, 45)]:
        for _ in range(60):
            lon_offset = rng.uniform(-0.02, 0.02) / math.cos(math.radians(lat))
            point_lat = max(-90.0, min(90.0, lat + rng.uniform(-0.02, 0.02)))
            locations.append(
                (
                    f"Place {len(locations)}",
                    point_lat,
                    (lon + lon_offset + 180) % 360 - 180,
                )
            )
    data_dir = write_tables(tmp_path, locations=locations)
    assert (
        assert_matches_statement(
            queries.neighbour_pairs(spark, data_dir), data_dir, "neighbour_pairs"
        )
        > 1000
    )


def test_connected_components_do_not_require_spatial_locality(spark, finely_divided):
    rng = random.Random(4)
    nodes = rng.sample(range(10**12), 900)
    chains = [nodes[:600], nodes[600:898], nodes[898:]]
    edges = [
        (a, b, a % 97 / 2, a % 89 / 2) for c in chains for a, b in itertools.pairwise(c)
    ]
    edges_df = spark.createDataFrame(
        edges, "node bigint, peer bigint, lat double, lon double"
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_rows(graph.components(edges_df)):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, chains)
    )


def test_small_graph_without_coordinates_is_partitioned_across_tasks(
    spark, configure, monkeypatch
):
    configure({session.PARALLEL_TASKS: 5})
    partition_counts = []
    materialize = graph.materialize

    def materialize_spy(df, purpose):
        if purpose == "parts":
            partition_counts.append(df.rdd.getNumPartitions())
        return materialize(df, purpose)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    edges_df = (
        spark.range(300)
        .filter("id % 100 < 99")
        .selectExpr("id AS node", "id + 1 AS peer")
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_rows(graph.components(edges_df)):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [*range(n, n + 100)] for n in (0, 100, 200)
    ]
    assert partition_counts[0] == 5


def compute_expected_events(data_dir):
    adjacency = build_adjacency(data_dir)
    cells = sql_rows(
        data_dir,
        """SELECT DISTINCT time_bucket(INTERVAL 30 MINUTE, event_ts), location
        FROM readings JOIN locations USING (location)
        WHERE congestion_level = 'HIGH' AND event_ts IS NOT NULL""",
    )

    def get_neighbours(cell):
        bucket, location = cell
        spatial_neighbours = [(bucket, neighbour) for neighbour in adjacency[location]]
        return [
            (bucket - HALF_HOUR, location),
            (bucket + HALF_HOUR, location),
            *spatial_neighbours,
        ]

    expected = []
    for event in find_connected_components(cells, get_neighbours):
        (start, origin), bucket_sizes = min(event), Counter(
            bucket for bucket, _ in event
        )
        locations = {location for _, location in event}
        expected.append(
            (
                origin,
                start,
                max(bucket_sizes) + HALF_HOUR,
                len(event),
                len(locations),
                max(bucket_sizes.values()),
            )
        )
    return expected


def compute_expected_ranks(data_dir):
    pairs = statement_rows(data_dir, "congestion_spillover")
    names = sorted({name for pair in pairs for name in pair[:2]})
    weights = np.zeros((len(names), len(names)))
    for source, target, _, n_followed, _ in pairs:
        weights[names.index(source), names.index(target)] = n_followed
    n_targets = (weights > 0).sum(axis=1).tolist()
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(names)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(names), 0.15 / len(names))
    ).tolist()
    return zip(names, scores, n_targets)


def compute_expected_ratios(data_dir):
    adjacency = build_adjacency(data_dir)
    locations = {
        name for (name,) in sql_rows(data_dir, "SELECT location FROM locations")
    }
    observed = {
        row[0]: min(1.0, max(0.0, row[5]))
        for row in statement_rows(data_dir, "latest_per_location")
        if row[0] in locations and row[5] is not None
    }
    expected = [(name, "observed", ratio) for name, ratio in observed.items()]
    for unobserved in find_connected_components(
        locations - set(observed), adjacency.__getitem__
    ):
        if not any(
            neighbour in observed
            for name in unobserved
            for neighbour in adjacency[name]
        ):
            expected += [(name, "unknown", None) for name in unobserved]
            continue
        coefficients = [
            [len(adjacency[a]) if a == b else -(b in adjacency[a]) for b in unobserved]
            for a in unobserved
        ]
        rhs = [
            sum(observed.get(neighbour, 0.0) for neighbour in adjacency[name])
            for name in unobserved
        ]
        ratios = np.linalg.solve(coefficients, rhs).tolist()
        expected += [
            (name, "estimated", ratio) for name, ratio in zip(unobserved, ratios)
        ]
    return expected


@pytest.fixture(scope="module")
def solved(request, spark, divided_spark, folders):
    def run_query(name, source):
        spark_session = spark if source == "medium" else divided_spark
        return getattr(queries, name)(spark_session, folders[source]).toArrow()

    yield from prefetch_test_results(request, run_query)


def test_identical_coordinates_do_not_cause_pair_explosion(spark):
    """Enumerating all five billion location pairs would be infeasible in this test."""
    locations_df = spark.range(100_000).selectExpr(
        "concat('Stall ', id) AS location", "1D lat", "2D lon"
    )
    template_df = spark.createDataFrame(
        [reading(1, "", MONDAY, level="HIGH")], schemas.READINGS
    )
    readings_df = template_df.drop("location").join(locations_df.select("location"))
    areas_df = (
        network.find_congested_areas(readings_df, locations_df)
        .drop("location")
        .distinct()
    )
    assert_rows(areas_df, [("Stall 0", 100_000, 5_000_000)])


def test_large_unobserved_area_converges_in_few_iterations(spark, configure, caplog):
    """Solve a square grid split into at least nine blocks, with boundary values at two corners."""
    side = 9
    cells = list(itertools.product(range(side), repeat=2))
    coefficients = np.zeros((side**2, side**2))
    rhs = np.zeros(side**2)
    edges = []
    rhs[0], rhs[-1] = 1.0, 2.0
    for node, (y, x) in enumerate(cells):
        stencil = [
            (y + dy, x + dx) for dy, dx in ((0, 0), (0, 1), (1, 0), (0, -1), (-1, 0))
        ]
        peers = [b * side + a for b, a in stencil if 0 <= a < side and 0 <= b < side]
        scale = float(len(peers) + (rhs[node] > 0))
        coefficients[node, peers] = -1
        coefficients[node, node] += scale
        edges += [
            (node, peer, 1.0, float(rhs[node]), scale, y / 100, x / 100)
            for peer in peers
        ]
    configure({session.EDGES_PER_BLOCK: len(edges) // 8})
    columns = ["node", "peer", "weight", "base", "scale", "lat", "lon"]
    with caplog.at_level(logging.INFO, graph.__name__):
        solution_df = graph.balance(spark.createDataFrame(edges, columns))
    assert_rows(solution_df, enumerate(np.linalg.solve(coefficients, rhs).tolist()))
    assert 1 < len(caplog.records) < 60
