"""Word shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Sets that meet a Jaccard threshold have similar sizes and differ in at most k shingles, where k
depends on the size. For each size band, the shingle hash range is partitioned into groups, and each
group into `_PARTS` parts. There are enough groups that at least one has at most `_TOLERATED`
differences. Every combination of all but `_TOLERATED` parts of a group is a signature, so similar
sets share at least one.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np

from jamgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    distinct_per_segment,
    mix64,
    lengths_to_segment_ids,
    ranges,
    segment_sums,
)
from jamgauge.llm.texts import NON_SPACE, TextBlock

_PARTS, _TOLERATED = 3, 1
_SUBSETS = tuple(combinations(range(_PARTS), _PARTS - _TOLERATED))
# Extra groups make similar sets share many signatures, so frequent signatures can be skipped.
_GROUP_SLACK_FACTOR = 1.3
_COLUMN_BATCH_SIZE = 2048
_HALF_WORD_BITS = np.uint64(32)


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band b of each size, such that 2 ** (b - 1) < size <= 2 ** b."""
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)


class Signatures(NamedTuple):
    """Signature `keys`, grouped by set (`doc`) and `band`.

    `counts` is the number of keys per group, and `shared` the minimum shared with any matching set.
    """

    doc: np.ndarray
    band: np.ndarray
    counts: np.ndarray
    shared: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class SignatureScheme:
    shingle_words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold lies above 0 and up to 1"
            )

    def links(self, overlap, size, other_size):
        """Check the Jaccard threshold using exact integer arithmetic. Accepts arrays or Columns."""
        union = size + other_size - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def sets(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's sorted, distinct 64-bit shingle hashes, and their offsets."""
        words, offsets = block.word_hashes(NON_SPACE)
        lengths = np.diff(offsets)
        padding = self.shingle_words - 1
        padded_offsets = lengths_to_offsets(lengths + padding)
        padded = np.zeros(padded_offsets[-1] + padding, np.uint64)
        padded[ranges(padded_offsets[:-1], lengths)] = words
        shingles = np.zeros(padded_offsets[-1], np.uint64)
        for k in range(self.shingle_words):
            shingles *= GOLDEN_RATIO_64
            shingles += padded[k : k + len(shingles)]
        counts = np.maximum(lengths - padding, np.minimum(lengths, 1))
        shingles = mix64(shingles[ranges(padded_offsets[:-1], counts)])
        distinct, _, set_offsets = distinct_per_segment(
            shingles, lengths_to_offsets(counts)
        )
        return distinct, set_offsets

    def _differences(self, size: np.ndarray, band: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance to a match, given the smaller set is in `band`."""
        p, q = self.threshold.as_integer_ratio()
        max_match_size = np.where(size <= 1 << band, size * q // p, 1 << band)
        return (size + max_match_size) * (q - p) // (q + p)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> Signatures:
        """Compute each set's signatures for its own band and the bands of any smaller matches.

        Signatures of empty parts would make unrelated sets collide. They are omitted only when the
        allowed differences cannot invalidate all of the set's other signatures.
        """
        sizes, (p, q) = np.diff(offsets), self.threshold.as_integer_ratio()
        min_band = _get_size_band(-(-sizes * p // q))
        n_bands = np.where(sizes > 0, _get_size_band(sizes) - min_band + 1, 0)
        doc_idx = lengths_to_segment_ids(n_bands)
        band = ranges(min_band, n_bands)
        size = sizes[doc_idx]
        min_groups = (self._differences(1 << band, band) + 1) / (_TOLERATED + 1)
        n_groups = np.ceil(_GROUP_SLACK_FACTOR * min_groups).astype(np.int64)
        group_offsets = lengths_to_offsets(n_groups)

        hashes = shingles[ranges(offsets[doc_idx], size)]
        part_idx = (hashes >> _HALF_WORD_BITS) * np.repeat(
            (_PARTS * n_groups).astype(np.uint64), size
        ) >> _HALF_WORD_BITS
        part_hashes = np.zeros(_PARTS * group_offsets[-1], np.uint64)
        part_idx = part_idx.view(np.int64) + np.repeat(
            _PARTS * group_offsets[:-1], size
        )
        np.add.at(part_hashes, part_idx, hashes)
        parts = part_hashes.reshape(-1, _PARTS).T

        diffs_to_invalidate = np.minimum(
            sum(part != 0 for part in parts), _TOLERATED + 1
        )
        min_shared = segment_sums(
            diffs_to_invalidate, group_offsets
        ) - self._differences(size, band)
        keys = np.stack(
            [sum(parts[k] for k in subset) for subset in _SUBSETS], axis=1
        ).ravel()
        n_keys = len(_SUBSETS) * n_groups
        keep_mask = (keys != 0) | np.repeat(min_shared < 1, n_keys)
        keys += ranges(band << 40, n_keys).view(np.uint64) * GOLDEN_RATIO_64
        counts = segment_sums(keep_mask, lengths_to_offsets(n_keys))
        return Signatures(
            doc_idx, band, counts, np.maximum(min_shared, 1), mix64(keys[keep_mask])
        )

    def entries(self, block: TextBlock) -> tuple[np.ndarray, dict]:
        """Return the block's signature keys, each with its doc_id and band."""
        doc_idx, band, counts, _, keys = self.signatures(*self.sets(block))
        return keys, {
            "doc_id": np.repeat(block.ids[doc_idx], counts),
            "band": np.repeat(band, counts),
        }


def overlaps(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of indicator matrices.

    Each argument is a list of sets, given as (shingles, offsets).
    """
    common = np.intersect1d(left[0], right[0])

    def iter_indicator_matrices(shingles: np.ndarray, offsets: np.ndarray):
        order = np.flatnonzero(np.isin(shingles, common))
        order = order[np.argsort(shingles[order])]
        row = lengths_to_segment_ids(np.diff(offsets))[order]
        column = np.searchsorted(common, shingles[order])
        for start in range(0, len(common), _COLUMN_BATCH_SIZE):
            batch = slice(*np.searchsorted(column, [start, start + _COLUMN_BATCH_SIZE]))
            width = min(_COLUMN_BATCH_SIZE, len(common) - start)
            matrix = np.zeros((len(offsets) - 1, width), np.float32)
            matrix[row[batch], column[batch] - start] = 1
            yield matrix

    intersection_sizes = np.zeros((len(left[1]) - 1, len(right[1]) - 1), np.int64)
    for a, b in zip(iter_indicator_matrices(*left), iter_indicator_matrices(*right)):
        intersection_sizes += (a @ b.T).astype(np.int64)
    return intersection_sizes
