"""Passage deduplication using content-defined chunking with a gear hash.

A chunk boundary depends only on the few bytes before it. A passage is therefore chunked the same
way regardless of its position, and an insertion only affects the adjacent chunks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from jamgauge.llm.arrays import digest_slices, mix64, ranges, runs
from jamgauge.llm.exchange import find_repeated_entries
from jamgauge.llm.run_growth import extend_runs
from jamgauge.llm.spans import merge_spans, remove_byte_spans
from jamgauge.llm.staging import stage_lookup_table, workspace
from jamgauge.llm.texts import TextBlock, documents, count_text_bytes
from jamgauge.sources.scratch import materialize

HASH_BITS = 16
GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)

_CHUNK_FIELDS = {"start": "i4", "length": "i4", "digest": "i8"}
_CHUNKS_SCHEMA = (
    "key long, digest long, doc_id long, start int, length int,"
    " first struct<doc_id: long, start: int>"
)


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `h = (h << 1) + GEAR_TABLE[byte]` at every byte, doubling the window on each pass."""
    hashes, window_size = GEAR_TABLE.take(data), 1
    while window_size < HASH_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker with candidate boundaries where the hash's top `mask_bits` are zero.

    A candidate is accepted unless it is less than `min_bytes` after the previous candidate or
    before the end of the text. Ranges without a boundary are split every `max_bytes`, and a
    boundary inside a multi-byte character is moved to the end of that character.
    """

    mask_bits: int = 4
    min_bytes: int = 12
    max_bytes: int = 256

    @property
    def mean_bytes(self) -> float:
        probability = 2.0**-self.mask_bits
        return min(
            self.max_bytes,
            1 / (probability * (1 - probability) ** (self.min_bytes - 1)),
        )

    @property
    def reach(self) -> int:
        """Maximum chunk length plus the preceding bytes that determine where the chunk starts."""
        return self.max_bytes + self.min_bytes + HASH_BITS

    def bounds(self, block: TextBlock) -> np.ndarray:
        """Return chunk start offsets, then the block's end. Texts are chunked independently."""
        data = np.frombuffer(block.data, np.uint8)
        candidates = (
            np.flatnonzero(
                compute_gear_hashes(data) >> (HASH_BITS - self.mask_bits) == 0
            )
            + 1
        )
        candidates = candidates[
            candidates - block.bounds[block.document_at(candidates - 1)] >= HASH_BITS
        ]
        doc = block.document_at(candidates - 1)
        gaps = np.minimum(
            np.diff(candidates, prepend=0), candidates - block.bounds[doc]
        )
        remaining = block.bounds[doc + 1] - candidates
        cuts = _merged(
            candidates[np.minimum(gaps, remaining) >= self.min_bytes], block.bounds
        )
        n_forced = (np.diff(cuts) - 1) // self.max_bytes
        cuts = np.append(
            cuts, np.repeat(cuts[:-1], n_forced) + self.max_bytes * ranges(1, n_forced)
        )
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[block.bounds] = False
        for _ in range(3):
            cuts += is_continuation_byte[cuts]
        return _merged(cuts)

    def entries(self, block: TextBlock) -> tuple[np.ndarray, dict]:
        bounds = self.bounds(block)
        starts, stops = bounds[:-1], bounds[1:]
        (key, digest), doc = digest_slices(
            block.data, starts, stops
        ), block.document_at(starts)
        return key.view(np.uint64), {
            "doc_id": block.ids[doc],
            "start": starts - block.bounds[doc],
            "length": stops - starts,
            "digest": digest,
        }


def _merged(*positions: np.ndarray) -> np.ndarray:
    ordered = np.sort(np.concatenate(positions))
    return ordered[np.diff(ordered, prepend=-1) > 0]


def _with_first_occurrence(chunks: pa.Table) -> pa.Table:
    """Add each chunk's first occurrence in the bucket; drop chunks known to be first globally."""
    columns = {
        name: chunks[name].to_numpy() for name in ("key", "digest", "doc_id", "start")
    }
    order = np.lexsort(list(columns.values())[::-1])
    key = columns["key"][order]
    digest = columns["digest"][order]
    first = order[np.repeat(*runs(key, digest))]
    is_candidate = (first != order) | (key < 0)
    order, first = order[is_candidate], first[is_candidate]
    first_occurrence = {name: columns[name][first] for name in ("doc_id", "start")}
    return pa.table(
        {name: values[order] for name, values in columns.items()}
        | {"length": chunks["length"].to_numpy()[order]}
        | {"first": pa.record_batch(first_occurrence).to_struct_array()}
    )


def _find_duplicate_chunks(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Return doc_id, start, stop and the `first` occurrence of each duplicate chunk.

    Identical chunks hash to the same bucket. Only hot keys, which are salted, need a join.
    """
    expected_chunks = count_text_bytes(docs) / chunker.mean_bytes
    candidates = find_repeated_entries(
        docs,
        chunker.entries,
        _CHUNK_FIELDS,
        expected_chunks,
        _with_first_occurrence,
        _CHUNKS_SCHEMA,
    )
    chunks = materialize(candidates, "chunks")
    is_hot = col("key") < 0
    first_seen = (
        chunks.filter(is_hot)
        .groupBy("key", "digest")
        .agg(F.min("first").alias("first"))
    )
    first_seen = stage_lookup_table(first_seen, "firsts")
    return (
        chunks.filter(~is_hot)
        .unionByName(
            chunks.filter(is_hot).drop("first").join(first_seen, ["key", "digest"])
        )
        .filter(struct("doc_id", "start") > col("first"))
        .select("doc_id", "start", expr("start + length").alias("stop"), "first")
    )


def dedupe_chunks(
    docs: DataFrame,
    min_span: int = 200,
    min_run: int = 40,
    chunker: Chunker = Chunker(),
) -> DataFrame:
    """Remove repeated passages from documents.

    Returns doc_id, n_bytes, n_removed, the removed UTF-8 byte `spans` and the remaining `text`.

    A chunk is a duplicate if one with the same digest (at least 96 bits) occurs earlier: in a
    document with a smaller id, or at a lower offset in the same document. Contiguous runs of
    duplicates of at least `min_run` bytes are extended into adjacent chunks as far as the text
    matches the earlier occurrence. Resulting spans of at least `min_span` bytes are removed, which
    preserves first occurrences and common phrases. Null and empty texts have no chunks.
    Package-wide conventions apply to irregular ids, extra columns and empty inputs.
    """
    docs = documents(docs)
    with workspace(docs.sparkSession, "repeated-chunks") as save_result:
        extended_runs = extend_runs(
            docs, _find_duplicate_chunks(docs, chunker), min_run, chunker.reach
        )
        spans = save_result(merge_spans(extended_runs, min_span))
    return (
        remove_byte_spans(docs, spans)
        .withColumn("text", col("kept").cast("string"))
        .drop("kept")
    )
