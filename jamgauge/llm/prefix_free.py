"""Suffix sorting with prefix-free parsing (Boucher et al., 2019).

A trigger is a position where the rolling hash of the next `TRIGGER_BYTES` bytes is below a
threshold. A phrase extends from one trigger to the end of the next. The distinct phrases form the
dictionary, and a text's sequence of phrase ranks is its parse. No phrase suffix that includes the
closing trigger is a proper prefix of another, so text suffixes can be sorted by their leading
dictionary suffix, with ties broken by the parse suffix that follows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from jamgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    digest_slices,
    from_binary,
    mix64,
    ranges,
    runs,
    to_binary,
)
from jamgauge.llm.texts import TextBlock

TRIGGER_BYTES = 8
_POSITION_MASK = np.uint64(2**32 - 1)
_COMPARE_BATCH_BYTES = 8 * 2**20


def compute_suffix_ranks(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the inverse suffix array of the strings as 1-based ranks, equal for equal suffixes.

    Uses a variant of prefix doubling that packs as many ranks as fit into each sort key. Each
    iteration sorts only the suffixes that are still tied, within their suffix array slots.
    """
    suffix_lengths = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(symbols))
    ranks = symbols.astype(np.int64) + 1
    prefix_len = 1
    tied = slots = np.arange(len(symbols))
    while len(tied):
        bits = int(ranks.max()).bit_length()
        keys = ranks[tied]
        tied_lengths = suffix_lengths[tied]
        for offset in range(prefix_len, 63 // bits * prefix_len, prefix_len):
            keys = keys << bits | ranks.take(tied + offset, mode="clip") * (
                tied_lengths > offset
            )
        order = np.argsort(keys)
        prefix_len = 63 // bits * prefix_len
        starts, counts = runs(keys[order])
        ranks[tied[order]] = np.repeat(slots[starts] + 1, counts)
        still_tied = np.repeat(counts > 1, counts) & (tied_lengths[order] >= prefix_len)
        tied = tied[order[still_tied]]
        slots = slots[still_tied]
    return ranks


def _compute_rolling_hashes(data: bytes) -> np.ndarray:
    """Hash the `TRIGGER_BYTES` bytes at each position as a base-256 integer times a constant."""
    return (
        np.ndarray(len(data), "<u8", data + bytes(TRIGGER_BYTES), strides=(1,))
        * GOLDEN_RATIO_64
    )


def _find_minimizers(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray, span: int
) -> np.ndarray:
    """For each position in the ranges, locate the leftmost minimum of the next `span` hashes."""
    positions = ranges(starts, counts + span - 1)
    minima = hashes[positions] & ~_POSITION_MASK | positions.astype(np.uint64)
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        covered += step
    output_indices = ranges(lengths_to_offsets(counts + span - 1)[:-1], counts)
    return (minima[output_indices] & _POSITION_MASK).astype(np.int64)


class ParseResult(NamedTuple):
    """Dictionary-encoded texts. Text i consists of phrases `bounds[i]` to `bounds[i + 1]`."""

    dictionary: pa.Array
    phrases: np.ndarray
    bounds: np.ndarray
    cuts: np.ndarray

    def phrase_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.cuts, positions, "right") - 1

    def sort_keys(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the dictionary suffix rank and the parse suffix rank of each text suffix."""
        phrase = self.phrase_at(positions)
        entry = self.phrases[phrase]
        is_used = np.bincount(entry, minlength=len(self.dictionary)) > 0
        dict_bytes, entry_bounds = from_binary(self.dictionary.filter(is_used))
        dict_offsets = (
            entry_bounds[np.cumsum(is_used)[entry] - 1] + positions - self.cuts[phrase]
        )

        next_ranks = np.roll(compute_suffix_ranks(self.phrases, self.bounds), -1)
        next_ranks[self.bounds[1:] - 1] = 0
        return (
            compute_suffix_ranks(dict_bytes, entry_bounds)[dict_offsets],
            next_ranks[phrase],
        )


@dataclass(frozen=True)
class PrefixFreeParser:
    """Finds duplicate windows: substrings of `window` bytes that occur at multiple positions."""

    window: int
    mean_phrase_bytes: int
    key_samples: int = 8

    def __post_init__(self) -> None:
        if self.window < 2 * TRIGGER_BYTES or self.mean_phrase_bytes < 2:
            raise ValueError(
                f"windows need at least {2 * TRIGGER_BYTES} bytes and phrases 2"
            )

    def _triggers(self, hashes: np.ndarray) -> np.ndarray:
        return np.flatnonzero(hashes < np.uint64(2**64 // self.mean_phrase_bytes))

    def _anchored(
        self, hashes: np.ndarray, cuts: np.ndarray, max_length: int
    ) -> list[np.ndarray]:
        """Return each segment's first and last position and anchor (under `max_length` ahead)."""
        near_lengths = np.minimum(np.diff(cuts), self.window - TRIGGER_BYTES)
        counts = -(-near_lengths // max_length)
        last = np.repeat(cuts[1:], counts) - 1 - max_length * ranges(0, counts)
        first = np.maximum(
            last - max_length + 1, np.repeat(cuts[1:] - near_lengths, counts)
        )

        long_phrases = np.flatnonzero(np.diff(cuts) > near_lengths)
        far_ranges = cuts[long_phrases], (np.diff(cuts) - near_lengths)[long_phrases]
        positions = ranges(*far_ranges)
        anchors = _find_minimizers(hashes, *far_ranges, max_length)
        starts, counts = runs(anchors)
        minimizer_segments = (
            positions[starts],
            positions[starts] + counts - 1,
            anchors[starts],
        )
        return [
            np.append(*pair) for pair in zip((first, last, last), minimizer_segments)
        ]

    def stretches(self, block: TextBlock) -> tuple[np.ndarray, dict]:
        """Split all window start positions into segments, each within a single phrase.

        Segments are anchored relative to the phrase's closing trigger or, for windows that don't
        reach it, to the minimizer of their leading hashes. The key hashes bytes shared by every
        window in a segment. Identical windows have the same anchor and therefore the same key.
        """
        hashes = _compute_rolling_hashes(block.data)
        max_length = self.window // 3
        cuts = np.sort(np.append(self._triggers(hashes), block.bounds))
        first, last, anchor = self._anchored(hashes, cuts, max_length)
        doc = block.document_at(first)
        stop = np.minimum(last + self.window, block.bounds[doc + 1])
        is_valid = stop - first >= self.window
        doc = doc[is_valid]
        first = first[is_valid]
        anchor = anchor[is_valid]
        stop = stop[is_valid]
        key = np.zeros(len(anchor), np.uint64)
        for offset in np.linspace(
            0, self.window - max_length + 1 - TRIGGER_BYTES, self.key_samples
        ):
            key = mix64(key + hashes[anchor + int(offset)])
        return key, {
            "doc_id": block.ids[doc],
            "start": first - block.bounds[doc],
            "length": stop - first,
            "digest": digest_slices(block.data, first, stop)[0],
        }

    def parse(self, data: np.ndarray, bounds: np.ndarray) -> ParseResult:
        """Build the sorted dictionary and the parse of the texts, which must be non-empty."""
        triggers = self._triggers(_compute_rolling_hashes(data.tobytes()))
        text = np.searchsorted(bounds, triggers, "right") - 1
        is_interior = (triggers > bounds[text]) & (
            triggers + TRIGGER_BYTES <= bounds[text + 1]
        )
        cuts = np.sort(np.append(triggers[is_interior], bounds))
        parse_bounds = np.searchsorted(cuts, bounds)
        overlap = np.full(len(cuts) - 1, TRIGGER_BYTES)
        overlap[parse_bounds[1:] - 1] = 0
        closing_triggers = to_binary(
            data[ranges(cuts[1:], overlap)], lengths_to_offsets(overlap)
        )
        phrases = pc.binary_join_element_wise(
            to_binary(data, cuts), closing_triggers, b""
        )
        phrases = phrases.dictionary_encode()
        order = pc.sort_indices(phrases.dictionary)
        ranks = np.argsort(order.to_numpy())[phrases.indices.to_numpy()]
        return ParseResult(phrases.dictionary.take(order), ranks, parse_bounds, cuts)

    def _common_bytes(
        self, data: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each position pair, up to `window`."""
        pairs, inverse = np.unique(left << 32 | right, return_inverse=True)
        windows = sliding_window_view(np.pad(data, (0, self.window)), self.window)
        lcp = []
        for batch in np.array_split(
            pairs, len(pairs) * self.window // _COMPARE_BATCH_BYTES + 1
        ):
            mismatches = windows[batch >> 32] != windows[batch & 0xFFFFFFFF]
            lcp.append(
                np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), self.window)
            )
        return np.concatenate(lcp)[inverse]

    def repeated_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the sorted start positions of windows that match a neighbour in suffix order.

        Windows that contain the end of their phrase can only match if their dictionary suffixes
        do, so only the parse suffixes need comparing, once per pair of phrases.
        """
        parse = self.parse(data, bounds)
        starts = ranges(bounds[:-1], np.diff(bounds) - self.window + 1)
        dict_ranks, parse_ranks = parse.sort_keys(starts)
        order = np.argsort(dict_ranks << 32 | parse_ranks)

        prefix_len = parse.cuts[parse.phrase_at(starts) + 1] - starts
        prefix_len[prefix_len + TRIGGER_BYTES > self.window] = 0
        candidates = np.flatnonzero(
            np.diff((dict_ranks * (prefix_len > 0))[order]) == 0
        )
        left = order[candidates]
        right = order[candidates + 1]
        lcp = self._common_bytes(
            data, (starts + prefix_len)[left], (starts + prefix_len)[right]
        )
        is_match = prefix_len[left] + lcp >= self.window
        is_duplicate = np.zeros(len(starts), bool)
        is_duplicate[left[is_match]] = is_duplicate[right[is_match]] = True
        return starts[is_duplicate]
