"""NumPy solvers that `graph` runs on one bounded block of edges within a task.

This module imports nothing from the library and is shipped to the workers with the tasks.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

_TOLERANCE = 1e-14


class Block(NamedTuple):
    """A block of directed edges from `peer` to `node`, stored as indexes into `ids`.

    Local nodes come first, one per entry of `base` and `scale`. The rest are remote nodes owned by
    other blocks, and solvers hold their values fixed.
    """

    ids: np.ndarray
    node: np.ndarray
    peer: np.ndarray
    weight: np.ndarray
    base: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(cls, edges: pd.DataFrame) -> Block:
        codes, ids = pd.factorize(np.concatenate([edges["node"], edges["peer"]]))
        local_nodes = edges.drop_duplicates("node")
        arrays = (
            column.to_numpy()
            for column in (edges["weight"], local_nodes["base"], local_nodes["scale"])
        )
        return cls(ids, *np.split(codes, 2), *arrays)

    @classmethod
    def from_bytes(cls, data: bytes) -> Block:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    @property
    def own(self) -> int:
        return len(self.base)

    def inflow(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.node, self.weight * values[self.peer], self.own)

    def imbalance(self, local_values: np.ndarray) -> np.ndarray:
        """Return scale * value - inflow, treating remote node values as 0."""
        values = np.append(local_values, np.zeros(len(self.ids) - self.own))
        return self.scale * local_values - self.inflow(values)


# Computes a block's local node values from their initial guesses and fixed remote node values.
Solver = Callable[[Block, np.ndarray], np.ndarray]


def least_costs(block: Block, costs: np.ndarray) -> np.ndarray:
    """Solve value = min(base, peer value + weight) by relaxing edges from newly improved nodes."""
    costs[: block.own] = np.minimum(costs[: block.own], block.base)
    peer_order = np.argsort(block.peer)
    offsets = np.searchsorted(block.peer[peer_order], np.arange(len(costs) + 1))
    frontier = np.flatnonzero(costs < np.inf)
    while len(frontier):
        out_degrees = offsets[frontier + 1] - offsets[frontier]
        shifts = np.repeat(offsets[frontier + 1] - np.cumsum(out_degrees), out_degrees)
        edges = peer_order[shifts + np.arange(len(shifts))]
        nodes = block.node[edges]
        candidate_costs = costs[block.peer[edges]] + block.weight[edges]
        is_improved = candidate_costs < costs[nodes]
        np.minimum.at(costs, nodes[is_improved], candidate_costs[is_improved])
        frontier = np.unique(nodes[is_improved])
    return costs[: block.own]


def damped_sums(block: Block, values: np.ndarray) -> np.ndarray:
    """Solve value = base + inflow iteratively. Each node's outgoing weights must sum to below 1."""
    while True:
        updated = block.base + block.inflow(values)
        if np.allclose(updated, values[: block.own], rtol=_TOLERANCE, atol=0):
            return updated
        values[: block.own] = updated


def _solve_conjugate_gradient(block: Block, residual: np.ndarray) -> np.ndarray:
    """Solve `block.imbalance(x) = residual` by conjugate gradient. Weights must be symmetric."""
    solution = np.zeros(block.own)
    direction = np.zeros(block.own)
    prev_rho = np.inf
    tolerance = _TOLERANCE * np.abs(residual / block.scale).max()
    while np.abs(residual / block.scale).max() > max(tolerance, 1e-100):
        rho = np.sum(residual * residual / block.scale)
        direction = residual / block.scale + rho / prev_rho * direction
        direction_matvec = block.imbalance(direction)
        step = rho / np.sum(direction * direction_matvec)
        solution = solution + step * direction
        residual = residual - step * direction_matvec
        prev_rho = rho
    return solution


def balanced_means(block: Block, _: np.ndarray) -> np.ndarray:
    """Solve scale * value = base + inflow for a block with no cross-block edges."""
    return _solve_conjugate_gradient(block, block.base)


def _blocks(
    batches: Iterable[pd.DataFrame], rows: int, unit: str
) -> Iterator[pd.DataFrame]:
    """Rechunk batches sorted by `unit` into blocks of about `rows` rows without splitting a key."""
    pending, n_pending_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_pending_rows += len(batch)
        if n_pending_rows <= rows:
            continue
        edges = pd.concat(pending, ignore_index=True)
        while len(edges) > rows and edges[unit].iat[rows - 1] != edges[unit].iat[-1]:
            keys = edges[unit].to_numpy()
            split_index = rows + int(np.argmax(keys[rows:] != keys[rows - 1]))
            yield edges.iloc[:split_index]
            edges = edges.iloc[split_index:]
        pending, n_pending_rows = [edges], len(edges)
    if n_pending_rows:
        yield pd.concat(pending, ignore_index=True)


def solve_components(
    batches: Iterable[pd.DataFrame], solver: Solver, start: float, rows: int
) -> Iterator[pd.DataFrame]:
    """Solve for (node, value) given edges sorted by connected components that each fit a block."""
    for block in map(Block.of, _blocks(batches, rows, "component")):
        values = solver(block, np.full(len(block.ids), start))
        yield pd.DataFrame({"node": block.ids[: block.own], "value": values})


def pack_blocks(batches: Iterable[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """Yield one row per block: its ID (first node), `foreign` node IDs and serialized `edges`."""
    for block in map(Block.of, _blocks(batches, rows, "node")):
        remote_ids = block.ids[block.own :]
        yield pd.DataFrame(
            [{"block": block.ids[0], "foreign": remote_ids, "edges": block.to_bytes()}]
        )


def _iter_blocks_with_values(
    batches: Iterable[pd.DataFrame], default: float
) -> Iterator[tuple]:
    """Yield each row, its deserialized block, and its `inbox` values aligned to `block.ids`."""
    for row in (row for batch in batches for row in batch.itertuples()):
        block = Block.from_bytes(row.edges)
        values_by_node = (
            {}
            if row.inbox is None
            else {msg["node"]: msg["value"] for msg in row.inbox}
        )
        values = pd.Series(values_by_node, dtype=float).reindex(
            block.ids, fill_value=default
        )
        yield row, block, values.to_numpy(copy=True)


def solve_blocks(
    batches: Iterable[pd.DataFrame], solver: Solver, start: float
) -> Iterator[pd.DataFrame]:
    """Solve each packed block given its remote node values, yielding (node, value) batches."""
    for _, block, values in _iter_blocks_with_values(batches, start):
        yield pd.DataFrame(
            {"node": block.ids[: block.own], "value": solver(block, values)}
        )


def _boundary_updates(block: Block, correction: np.ndarray) -> list[dict]:
    """Return the correction at local boundary nodes and the inflow it causes at remote nodes."""
    is_cut_edge = block.peer >= block.own
    flows = np.bincount(
        block.peer[is_cut_edge], (block.weight * correction[block.node])[is_cut_edge]
    )
    local_updates = [
        {"node": block.ids[n], "own": correction[n]}
        for n in np.unique(block.node[is_cut_edge])
    ]
    return local_updates + [
        {"node": block.ids[n], "flow": flows[n]} for n in range(block.own, len(flows))
    ]


def gradient_step(
    batches: Iterable[pd.DataFrame], step: float, momentum: float
) -> Iterator[pd.DataFrame]:
    """Run the per-block part of one distributed conjugate gradient iteration.

    Uses the Chronopoulos and Gear (1989) variant, which needs only one global reduction per
    iteration, with a block Jacobi preconditioner (each block is solved independently). `inbox`
    holds the inflow caused by the other blocks' previous corrections.
    """
    for row, block, inflow in _iter_blocks_with_values(batches, 0.0):
        if row.vectors is None:
            (solution, direction, direction_matvec), residual = (
                np.zeros((3, block.own)),
                block.base,
            )
        else:
            vectors = np.frombuffer(row.vectors).reshape(6, -1)
            (
                solution,
                residual,
                direction,
                direction_matvec,
                correction,
                correction_matvec,
            ) = vectors
            direction = correction + momentum * direction
            direction_matvec = (
                correction_matvec - inflow[: block.own] + momentum * direction_matvec
            )
            solution = solution + step * direction
            residual = residual - step * direction_matvec
        correction = _solve_conjugate_gradient(block, residual)
        correction_matvec = block.imbalance(correction)
        vectors = np.stack(
            [
                solution,
                residual,
                direction,
                direction_matvec,
                correction,
                correction_matvec,
            ]
        )
        state = {
            "block": row.block,
            "vectors": vectors.tobytes(),
            "border": _boundary_updates(block, correction),
            "size": residual @ correction,
            "curvature": correction_matvec @ correction,
            "error": np.abs(residual / block.scale).max(),
        }
        yield pd.DataFrame([state])


def solutions(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Extract (node, value) from each packed block's `vectors` after its final `gradient_step`."""
    for row in (row for batch in batches for row in batch.itertuples()):
        block = Block.from_bytes(row.edges)
        values = np.frombuffer(row.vectors)[: block.own]
        yield pd.DataFrame({"node": block.ids[: block.own], "value": values})


def label_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label nodes 0 to `n_nodes - 1` with the smallest node in their connected component."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def label_blocks(
    batches: Iterable[pd.DataFrame], rows: int, seed: int
) -> Iterator[pd.DataFrame]:
    """Label each node with a representative of its connected component within each block.

    Representatives are chosen by a seeded hash shared by all blocks, so overlapping components tend
    to get the same label.
    """
    for edges in _blocks(batches, rows, "node"):
        endpoints = np.concatenate([edges["node"], edges["peer"]])
        _, first_indexes, codes = np.unique(
            pd.util.hash_array(endpoints + seed), return_index=True, return_inverse=True
        )
        labels = label_connected_components(*np.split(codes, 2), len(first_indexes))
        yield pd.DataFrame(
            {
                "node": endpoints[first_indexes],
                "label": endpoints[first_indexes][labels],
            }
        )
