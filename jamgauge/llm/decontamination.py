"""Benchmark contamination detection using a prefix-filtered set join.

Each window of a benchmark item is a set of shingles with their offsets. A document span missing at
most m of them must contain one of any m + 1, so only the m + 1 rarest in the corpus are joined. A
match determines the position of a candidate span, which must fit within the document and is then
verified word by word.

The benchmark is indexed in slices of bounded size. Each slice is broadcast and joined map-side
with all documents, so only hits are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from jamgauge.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    iter_segment_batches,
    ranges,
    to_binary,
    to_lists,
)
from jamgauge.llm.spans import SPANS_TYPE, total_span_length, merge_spans, with_spans
from jamgauge.llm.staging import PortableBroadcast, workspace
from jamgauge.llm.texts import (
    ALPHANUMERIC,
    TextBlock,
    documents,
    map_blocks,
    count_text_bytes,
)
from jamgauge.sources.scratch import materialize

_SHINGLE_WORDS = 3
_CANDIDATE_BATCH_SIZE = 200_000
_NO_WORD = -1


def _words(block: TextBlock) -> tuple[pa.Array, np.ndarray]:
    """Return a block's ASCII-lowercased words and the document boundaries as word offsets."""
    starts, stops, bounds = block.words(ALPHANUMERIC)
    separators = bytes(byte for byte in range(256) if not ALPHANUMERIC[byte])
    word_bytes = block.data.lower().translate(None, separators)
    return to_binary(word_bytes, lengths_to_offsets(stops - starts)), bounds


def _hash_shingles(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return reduce(
        lambda h, k: mix64(h + words[starts + k].astype(np.uint64)),
        range(width),
        np.uint64(0),
    )


class _Windows:
    """Distinct windows of benchmark items, stored as rows of word ids with their shingle ids."""

    def __init__(self, items: TextBlock, window_words: int) -> None:
        tokens, bounds = _words(items)
        encoded = tokens.dictionary_encode()
        self.vocabulary = encoded.dictionary
        words = encoded.indices.to_numpy()
        lengths = np.diff(bounds)
        counts = np.maximum(lengths - window_words + 1, np.minimum(lengths, 1))
        item = lengths_to_segment_ids(counts)
        positions = ranges(bounds[:-1], counts)[:, None] + np.arange(window_words)
        rows = np.where(
            positions < bounds[item + 1, None],
            words.take(positions, mode="clip"),
            _NO_WORD,
        )
        self.rows, window, item_counts = np.unique(
            rows, axis=0, return_inverse=True, return_counts=True
        )
        self.item_ids = items.ids[item[np.argsort(window)]]
        self.item_bounds = lengths_to_offsets(item_counts)

        self.lengths = (self.rows != _NO_WORD).sum(axis=1)
        self.widths = np.minimum(self.lengths, _SHINGLE_WORDS)
        has_shingle = np.arange(window_words) <= (self.lengths - self.widths)[:, None]
        hashes = np.zeros(self.rows.size, np.uint64)
        for width in np.unique(self.widths):
            flat_indices = np.flatnonzero(has_shingle & (self.widths == width)[:, None])
            hashes[flat_indices] = _hash_shingles(
                self.rows.ravel(), flat_indices, width
            )
        self.shingles = pd.Index(np.unique(hashes[has_shingle.ravel()]))
        shingle_ids = self.shingles.get_indexer(hashes).reshape(has_shingle.shape)
        self.shingle_at = np.where(has_shingle, shingle_ids, -1)

    def numbered_words(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        tokens, bounds = _words(block)
        return (
            pc.index_in(tokens, self.vocabulary).fill_null(_NO_WORD).to_numpy(),
            bounds,
        )

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and ids of window shingles found in an array of word ids."""
        matches = [(np.zeros(0, int), np.zeros(0, int))]
        starts = np.flatnonzero(words != _NO_WORD)
        padded = np.append(words, _NO_WORD)
        for width in range(1, _SHINGLE_WORDS + 1):
            starts = starts[padded[starts + width - 1] != _NO_WORD]
            if width in self.widths:
                shingle = self.shingles.get_indexer(
                    _hash_shingles(words, starts, width)
                )
                matches.append((starts[shingle >= 0], shingle[shingle >= 0]))
        return tuple(map(np.concatenate, zip(*matches)))

    def overlaps(
        self, window: np.ndarray, words: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Count each window's shingles that occur in `words` at the same offset from `start`."""
        offsets = np.arange(self.rows.shape[1])
        expected = self.rows[window]
        word_matches = (
            words.take(start[:, None] + offsets, mode="clip") == expected
        ) | (expected == _NO_WORD)
        shingle_matches = word_matches & (self.shingle_at[window] >= 0)
        for k in range(1, _SHINGLE_WORDS):
            shingle_matches[:, :-k] &= word_matches[:, k:]
        return shingle_matches.sum(axis=1)


class _PrefixIndex(NamedTuple):
    """Inverted index from each shingle to the windows whose prefix contains it, with offsets."""

    bounds: np.ndarray
    window: np.ndarray
    offset: np.ndarray
    needed_overlap: np.ndarray


def _build_prefix_index(
    windows: _Windows, frequency: np.ndarray, containment: float
) -> _PrefixIndex:
    has_shingle = windows.shingle_at >= 0
    sizes = has_shingle.sum(axis=1)
    min_overlap = np.maximum(np.ceil(containment * sizes - 1e-9).astype(int), 1)
    by_rarity = np.argsort(
        np.where(has_shingle, frequency[windows.shingle_at], np.inf), kind="stable"
    )
    window = lengths_to_segment_ids(sizes - min_overlap + 1)
    offset = by_rarity[window, ranges(0, sizes - min_overlap + 1)]
    shingle = windows.shingle_at[window, offset]
    order = np.argsort(shingle)
    counts = np.bincount(shingle, minlength=len(frequency))
    return _PrefixIndex(
        lengths_to_offsets(counts), window[order], offset[order], min_overlap
    )


def _iter_matches(
    windows: _Windows, index: _PrefixIndex, words: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the document, window and start position of verified matches in bounded batches."""
    shingle_starts, shingle = windows.occurrences(words)
    counts = np.diff(index.bounds)[shingle]
    for first, stop in iter_segment_batches(
        lengths_to_offsets(counts), _CANDIDATE_BATCH_SIZE
    ):
        posting = ranges(index.bounds[shingle[first:stop]], counts[first:stop])
        position = np.repeat(shingle_starts[first:stop], counts[first:stop])
        doc = np.searchsorted(bounds, position, "right") - 1
        window = index.window[posting]
        start = position - index.offset[posting]
        in_bounds = (start >= bounds[doc]) & (
            start + windows.lengths[window] <= bounds[doc + 1]
        )
        doc = doc[in_bounds]
        window = window[in_bounds]
        start = start[in_bounds]
        is_match = (
            windows.overlaps(window, words, start) >= index.needed_overlap[window]
        )
        yield doc[is_match], window[is_match], start[is_match]


def _find_hits_in_block(
    block: TextBlock, windows: _Windows, index: _PrefixIndex
) -> dict:
    words, bounds = windows.numbered_words(block)
    max_lengths = np.zeros(len(words), np.int32)
    pairs = [np.zeros((2, 0), np.int64)]
    for doc, window, start in _iter_matches(windows, index, words, bounds):
        np.maximum.at(max_lengths, start, windows.lengths[window])
        doc, window = np.unique([doc, window], axis=1)
        item_counts = np.diff(windows.item_bounds)[window]
        item = windows.item_ids[ranges(windows.item_bounds[window], item_counts)]
        pairs.append(np.unique([np.repeat(doc, item_counts), item], axis=1))
    doc, item = np.unique(np.hstack(pairs), axis=1)
    start = np.flatnonzero(max_lengths)
    span_bounds = np.searchsorted(start, bounds)
    offsets = (start - np.repeat(bounds[:-1], np.diff(span_bounds))).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [offsets, offsets + max_lengths[start]], ["start", "stop"]
    )
    return {
        "doc_id": block.ids,
        "n_words": np.diff(bounds),
        "spans": to_lists(spans, span_bounds),
        "item_ids": to_lists(item, np.searchsorted(doc, np.arange(len(bounds)))),
    }


def _find_hits(
    docs: DataFrame, items: DataFrame, window_words: int, containment: float
) -> DataFrame:
    """Return doc_id, n_words, spans and item_ids per document for one benchmark slice."""
    spark, rows = docs.sparkSession, items.collect()
    texts = [row.text.encode() for row in rows]
    ids = np.array([row.item_id for row in rows], np.int64)
    block = TextBlock(
        ids, b"".join(texts), lengths_to_offsets(np.array([*map(len, texts)], np.int64))
    )
    windows = _Windows(block, window_words)
    windows_bc = PortableBroadcast(spark, windows)

    def count_shingles(block: TextBlock) -> dict:
        _, shingle = windows_bc.value.occurrences(
            windows_bc.value.numbered_words(block)[0]
        )
        return dict(zip(("shingle", "n"), np.unique(shingle, return_counts=True)))

    counts = (
        map_blocks(docs, count_shingles, "shingle long, n long")
        .groupBy("shingle")
        .sum("n")
    )
    shingle, n = (column.to_numpy() for column in counts.toArrow().columns)
    frequency = np.bincount(shingle, n, len(windows.shingles))
    index_bc = PortableBroadcast(
        spark, _build_prefix_index(windows, frequency, containment)
    )
    schema = f"doc_id long, n_words long, spans {SPANS_TYPE}, item_ids array<long>"
    hits = map_blocks(
        docs,
        lambda doc_block: _find_hits_in_block(
            doc_block, windows_bc.value, index_bc.value
        ),
        schema,
    )
    hits = materialize(hits, "hits")
    windows_bc.unpersist()
    index_bc.unpersist()
    return hits


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    containment: float = 1.0,
    min_hit_percent: float = 5,
    slice_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Flag documents that contain benchmark passages.

    Returns doc_id, n_words, n_hit, the matched word `spans`, sorted `item_ids` and `contaminated`.

    `benchmark` has an integer item_id and a text column. Words are runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lowercased. A window is `window_words` consecutive words of
    an item, or the entire item if it is shorter. It matches a document span of the same length that
    has at least the fraction `containment` of its three-word shingles at the same offsets; 1.0
    requires an exact match. Words in matching spans count as hits. A document is contaminated if it
    has at least one hit and hits make up at least `min_hit_percent` of its words.

    Items with no id or no words match nothing, and rows with the same id are variants of one item.
    A document with no words is never contaminated. The documents are scanned twice per
    `slice_bytes` of benchmark text. Package-wide conventions apply to irregular ids, extra columns
    and empty inputs.
    """
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "a window needs a word, and containment lies above 0 and up to 1"
        )
    docs = documents(docs)
    items = benchmark.select(
        col("item_id").cast("long"), col("text").cast("string")
    ).dropna()
    n_slices = max(1, math.ceil(count_text_bytes(items) / slice_bytes))
    slice_id = pmod(xxhash64("item_id", "text"), lit(n_slices))
    with workspace(docs.sparkSession, "contamination") as save_result:
        slices = (items.where(slice_id == i).distinct() for i in range(n_slices))
        hits = reduce(
            DataFrame.union,
            (_find_hits(docs, s, window_words, containment) for s in slices),
        )
        item_ids = sort_array(array_distinct(flatten(collect_list("item_ids"))))
        totals = hits.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"), item_ids.alias("item_ids")
        )
        n_hit = total_span_length(col("spans"))
        is_contaminated = (n_hit > 0) & (
            100 * n_hit >= min_hit_percent * col("n_words")
        )
        return save_result(
            with_spans(
                totals, merge_spans(hits.select("doc_id", inline("spans")))
            ).select(
                "doc_id",
                "n_words",
                n_hit.alias("n_hit"),
                "spans",
                "item_ids",
                is_contaminated.alias("contaminated"),
            )
        )
