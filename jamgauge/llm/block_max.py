"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from jamgauge.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    iter_segment_batches,
    ranges,
)

# Each candidate is packed into one integer: fixed-point similarity in the high bits and inverted
# position in the low bits.
_POSITION_BITS = 24
_MAX_POSITION = 2**_POSITION_BITS - 1
_FIXED_POINT_SCALE = 2**36
_TERM_BATCH_SIZE = 10_000


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR format: vector i spans `bounds[i]:bounds[i + 1]` of terms and weights."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index into `rows`, term and weight of each entry in the selected vectors."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        indices = ranges(self.bounds[rows], lengths)
        return (
            lengths_to_segment_ids(lengths),
            self.terms[indices],
            self.weights[indices],
        )


class BlockMaxIndex:
    """An inverted index over non-negative unit vectors, with posting lists split into blocks.

    The maximum weight of each term in a block gives an upper bound on a query's score there. A
    query scans blocks by descending upper bound and stops once no block can improve its top k.
    """

    def __init__(
        self, vectors: SparseVectors, n_terms: int, block_size: int = 128
    ) -> None:
        lengths = np.diff(vectors.bounds)
        if len(lengths) > _MAX_POSITION - block_size:
            raise ValueError("too many vectors for one index")
        self._block_size = block_size
        self._blocks = len(lengths) // block_size + 1
        block_ids, offsets_in_block = np.divmod(
            lengths_to_segment_ids(lengths), block_size
        )
        term_block_ids = vectors.terms.astype(np.int64) * self._blocks + block_ids
        order = np.argsort(term_block_ids, kind="stable")
        self._places = offsets_in_block[order]
        self._weights = vectors.weights[order]
        self._bounds = lengths_to_offsets(
            np.bincount(term_block_ids, minlength=n_terms * self._blocks)
        )
        self._maxima = np.zeros((n_terms, self._blocks))
        np.maximum.at(self._maxima.reshape(-1), term_block_ids, vectors.weights)

    def _candidates(
        self, queries: SparseVectors, rows: np.ndarray, block_ids: np.ndarray
    ) -> np.ndarray:
        """Score all vectors in one block per selected query and return the packed candidates."""
        query_ids, terms, weights = queries.entries(rows)
        term_block_ids = terms.astype(np.int64) * self._blocks + block_ids[query_ids]
        counts = self._bounds[term_block_ids + 1] - self._bounds[term_block_ids]
        posting_indices = ranges(self._bounds[term_block_ids], counts)
        scores = np.bincount(
            np.repeat(query_ids, counts) * self._block_size
            + self._places[posting_indices],
            np.repeat(weights, counts) * self._weights[posting_indices],
            len(rows) * self._block_size,
        ).reshape(len(rows), self._block_size)
        positions = block_ids[:, None] * self._block_size + np.arange(self._block_size)
        fixed_point_scores = np.rint(scores * _FIXED_POINT_SCALE).astype(np.int64)
        return (fixed_point_scores << _POSITION_BITS) | (_MAX_POSITION - positions)

    def _best(self, queries: SparseVectors, rows: np.ndarray, k: int) -> np.ndarray:
        query_ids, terms, weights = queries.entries(rows)
        query_starts = np.searchsorted(query_ids, np.arange(len(rows)))
        upper_bounds = np.add.reduceat(
            weights[:, None] * self._maxima[terms], query_starts
        )
        top_k = np.zeros((len(rows), k), np.int64)
        active = np.arange(len(rows))
        for block_ids in np.argsort(-upper_bounds, axis=1).T:
            upper_bound = upper_bounds[active, block_ids[active]] * _FIXED_POINT_SCALE
            active = active[
                (upper_bound > 0)
                & (upper_bound + 1 >= top_k[active, 0] >> _POSITION_BITS)
            ]
            if not len(active):
                break
            candidates = self._candidates(queries, rows[active], block_ids[active])
            top_k[active] = np.partition(
                np.hstack([top_k[active], candidates]), -k, axis=1
            )[:, -k:]
        return np.sort(top_k, axis=1)[:, ::-1]

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and similarities of each query's top k vectors.

        Ties are broken by lowest position. Vectors that share no terms with the query are
        excluded. Results with fewer than k matches are padded with position -1 and similarity 0.
        """
        lengths = np.diff(queries.bounds)
        top_k = np.zeros((len(lengths), k), np.int64)
        rows = np.flatnonzero(lengths)
        for start, stop in iter_segment_batches(
            lengths_to_offsets(lengths[rows]), _TERM_BATCH_SIZE
        ):
            top_k[rows[start:stop]] = self._best(queries, rows[start:stop], k)
        similarity = (top_k >> _POSITION_BITS) / _FIXED_POINT_SCALE
        return (
            np.where(similarity > 0, _MAX_POSITION - (top_k & _MAX_POSITION), -1),
            similarity,
        )
