"""Fixed-point computations on road graphs, using few passes over the data.

Passing messages one hop per Spark job takes as many jobs as the longest road has locations. Road
graphs are spatially local, so the edges are partitioned into bounded-size blocks that tasks solve
independently. A component that fits in a block is solved in one pass. Larger ones are partitioned
into compact areas that exchange boundary values on each iteration. The number of iterations is
unbounded, and each is written to the shared checkpoint directory.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Callable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    max_by,
    stack,
    struct,
)

from jamgauge.operators import block_solvers
from jamgauge.operators.block_solvers import Solver
from jamgauge.session import EDGES_PER_BLOCK, PARALLEL_TASKS, get_tuning
from jamgauge.sources.scratch import IterationCheckpointer, materialize

cloudpickle.register_pickle_by_value(block_solvers)

_log = logging.getLogger(__name__)

_BAND_DEGREES = 0.5
_CONVERGENCE_TOLERANCE = 1e-13
_VALUES_SCHEMA = "node bigint, value double"
_GRADIENT_STATE_SCHEMA = (
    "block bigint, vectors binary, border array<struct<node bigint, own double, flow double>>, "
    "size double, curvature double, error double"
)


def _edges_per_block(edges: DataFrame) -> int:
    return get_tuning(edges.sparkSession, EDGES_PER_BLOCK)


def _partition_by_area(edges: DataFrame, n_edges: int) -> DataFrame:
    """Range-partition edges along latitude bands into compact areas of just under one block."""
    sort_keys = [floor(col("lat") / _BAND_DEGREES), "lon", "lat", "node"]
    partitioned = edges.repartitionByRange(
        int(n_edges / (0.9 * _edges_per_block(edges))) + 1, *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys).drop("lat", "lon")


def _partition_by_node(edges: DataFrame, n_edges: int) -> DataFrame:
    """Hash-partition edges by node over all parallel tasks, or more if each would exceed a block."""
    n_partitions = max(
        get_tuning(edges.sparkSession, PARALLEL_TASKS),
        n_edges // _edges_per_block(edges) + 1,
    )
    return edges.repartition(n_partitions, "node").sortWithinPartitions("node")


def _materialize_iteration(
    checkpointer: IterationCheckpointer, df: DataFrame, **totals: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint an iteration's state and return it with the metrics observed during the write."""
    observation = Observation()
    observed = df.observe(
        observation, *[total.alias(name) for name, total in totals.items()]
    )
    return checkpointer.advance(observed), observation.get


def _collect_inbox() -> Column:
    return collect_list(struct("node", "value")).alias("inbox")


def _solve_by_relaxation(blocks: DataFrame, solver: Solver, start: float) -> DataFrame:
    """Exchange boundary values until convergence, re-solving only blocks whose inputs changed."""
    solve = partial(block_solvers.solve_blocks, solver=solver, start=start)
    dependencies = blocks.select("block", explode("foreign").alias("node"))
    initial_state = {"value": lit(start), "moved": lit(True)}
    boundary = dependencies.select("node").distinct().withColumns(initial_state)
    checkpointer = IterationCheckpointer(blocks.sparkSession, "borders")
    blocks = blocks.drop("foreign")
    old, new = col("value"), col("new")
    changed = (new != old) & (F.abs(new - old) > _CONVERGENCE_TOLERANCE * F.abs(new))
    needs_update = bool_or("moved").alias("due")
    for iteration in itertools.count(1):
        inboxes = (
            dependencies.join(boundary, "node")
            .groupBy("block")
            .agg(_collect_inbox(), needs_update)
        )
        solved = blocks.join(inboxes.where("due"), "block").mapInPandas(
            solve, _VALUES_SCHEMA
        )
        boundary = boundary.join(solved.toDF("node", "new"), "node", "left").select(
            "node",
            coalesce("new", "value").alias("value"),
            changed.eqNullSafe(True).alias("moved"),
        )
        boundary, metrics = _materialize_iteration(
            checkpointer, boundary, moved=count_if("moved")
        )
        _log.info("pass %d moved %d values on the borders", iteration, metrics["moved"])
        if not metrics["moved"]:
            break
    inboxes = dependencies.join(boundary, "node").groupBy("block").agg(_collect_inbox())
    return blocks.join(inboxes, "block", "left").mapInPandas(solve, _VALUES_SCHEMA)


def _cross_block_flows(state: DataFrame) -> DataFrame:
    """Return each block's inflow from other blocks' corrections, and its dot product with its own."""
    nodes = (
        state.select("block", inline("border"))
        .groupBy("node")
        .agg(
            max_by("block", "own").alias("block"),
            F.max("own").alias("own"),
            F.sum("flow").alias("value"),
        )
    )
    cross_term = F.sum(col("own") * col("value")).alias("across")
    return nodes.groupBy("block").agg(_collect_inbox(), cross_term)


def _solve_by_conjugate_gradient(blocks: DataFrame) -> DataFrame:
    """Solve by conjugate gradient, in about the square root of the iterations relaxation needs."""
    state_checkpointer, flow_checkpointer = (
        IterationCheckpointer(blocks.sparkSession, name)
        for name in ("vectors", "flows")
    )
    blocks = blocks.drop("foreign")
    inputs = blocks.withColumns(
        dict.fromkeys(("vectors", "inbox"), lit(None).cast("binary"))
    )
    step, momentum, prev_norm_sq = 1.0, 0.0, math.inf
    metric_exprs = {
        "size": F.sum("size"),
        "curvature": F.sum("curvature"),
        "error": F.max("error"),
    }
    for iteration in itertools.count(1):
        apply_step = partial(block_solvers.gradient_step, step=step, momentum=momentum)
        state, metrics = _materialize_iteration(
            state_checkpointer,
            inputs.mapInPandas(apply_step, _GRADIENT_STATE_SCHEMA),
            **metric_exprs,
        )
        inputs = blocks.join(state.select("block", "vectors"), "block")
        _log.info("pass %d leaves a residual of %.1e", iteration, metrics["error"])
        if metrics["error"] <= _CONVERGENCE_TOLERANCE:
            return inputs.mapInPandas(block_solvers.solutions, _VALUES_SCHEMA)
        flows, flow_metrics = _materialize_iteration(
            flow_checkpointer, _cross_block_flows(state), across=F.sum("across")
        )
        norm_sq = metrics["size"]
        curvature = metrics["curvature"] - flow_metrics["across"]
        momentum = norm_sq / prev_norm_sq
        prev_norm_sq = norm_sq
        step = norm_sq / (curvature - momentum * norm_sq / step)
        inputs = inputs.join(flows, "block")


def _with_small_components(edges: DataFrame) -> DataFrame:
    """Add each edge's connected `component`, or null if the component doesn't fit in a block."""
    nodes = materialize(
        edges.groupBy("node").count().join(components(edges), "node"), "degrees"
    )
    component_sizes = nodes.groupBy("component").agg(F.sum("count").alias("n_edges"))
    small_components = nodes.join(
        component_sizes.where(col("n_edges") <= _edges_per_block(edges)),
        "component",
        "semi",
    )
    return edges.join(small_components.drop("count"), "node", "left")


def _compute_fixed_point(
    edges: DataFrame,
    solver: Solver,
    start: float,
    solve_across_blocks: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    edges = materialize(_with_small_components(materialize(edges, "edges")), "edges")
    fits_in_block = col("component").isNotNull()
    block_size = _edges_per_block(edges)
    small_components = edges.where(fits_in_block).repartition(
        get_tuning(edges.sparkSession, PARALLEL_TASKS), "component"
    )
    solve = partial(
        block_solvers.solve_components, solver=solver, start=start, rows=block_size
    )
    values = small_components.sortWithinPartitions("component", "node").mapInPandas(
        solve, _VALUES_SCHEMA
    )
    if n_edges := edges.where(~fits_in_block).count():
        pack = partial(block_solvers.pack_blocks, rows=block_size)
        schema = "block bigint, foreign array<bigint>, edges binary"
        blocks = _partition_by_area(edges.where(~fits_in_block), n_edges).mapInPandas(
            pack, schema
        )
        values = values.union(solve_across_blocks(materialize(blocks, "blocks")))
    return materialize(values, "values")


def solve_fixed_point(edges: DataFrame, solver: Solver, start: float) -> DataFrame:
    """Return node and value at the fixed point of `least_costs` or `damped_sums` in `block_solvers`.

    `edges` has node, peer and weight, plus the node's base, scale, lat and lon. Every node must
    have a self-loop, with weight 0 if its equation has no such term.
    """
    return _compute_fixed_point(
        edges, solver, start, partial(_solve_by_relaxation, solver=solver, start=start)
    )


def balance(edges: DataFrame) -> DataFrame:
    """Return node and value such that scale * value = base + sum(weight * peer value).

    `edges` is as for `solve_fixed_point`, with symmetric weights. A connected component whose
    bases are all 0 gets the value 0.
    """
    return _compute_fixed_point(
        edges, block_solvers.balanced_means, 0.0, _solve_by_conjugate_gradient
    )


def components(edges: DataFrame) -> DataFrame:
    """Label each node that has an edge with its connected component, identified by a member node.

    `edges` has node and peer, optionally the node's lat and lon, and is read several times. Each
    iteration contracts the components within each block to single nodes. Those that share a node
    form the next, smaller graph, so the iteration count is logarithmic even if blocks are tiny.
    """
    if "lat" in edges.columns:
        blocks = _partition_by_area(edges, edges.count())
    else:
        blocks = _partition_by_node(edges, edges.count())
    both_directions = stack(lit(2), "label", "component", "component", "label")
    levels = []
    for iteration in itertools.count():
        assign_labels = partial(
            block_solvers.label_blocks, rows=_edges_per_block(edges), seed=iteration
        )
        local_labels = materialize(
            blocks.mapInPandas(assign_labels, "node bigint, label bigint"), "parts"
        )
        min_labels = local_labels.groupBy("node").agg(
            F.min("label").alias("component"), count("*").alias("n")
        )
        levels.append(min_labels.drop("n"))
        contracted_edges = (
            local_labels.join(min_labels.where(col("n") > 1), "node")
            .where(col("label") != col("component"))
            .select(both_directions.alias("node", "peer"))
        )
        contracted_edges = materialize(contracted_edges.distinct(), "links")
        if contracted_edges.isEmpty():
            break
        blocks = contracted_edges.repartition("node").sortWithinPartitions("node")

    merged = levels.pop()
    while levels:
        roots = merged.toDF("component", "root")
        merged = (
            levels.pop()
            .join(roots, "component", "left")
            .select("node", coalesce("root", "component").alias("component"))
        )
    return merged
