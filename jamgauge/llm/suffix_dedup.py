"""Exact deduplication of long substrings using a sharded suffix array.

A segment (a row of `stretches`) is the set of suffixes that start within one phrase of a
prefix-free parse. Segments are keyed so that suffixes matching for a full window share a key. This
partitions the suffix array into independent shards, and most of it never has to be built:

1. A segment with a unique key has no duplicates.
2. Segments with identical text are duplicates in full, so each distinct text (variant) needs only
   one representative. This is what makes highly repetitive corpora cheap.
3. Only the remaining segments are fetched from the documents. For each shard, a task sorts the
   suffixes of its dictionary and its parse, combines them, and compares adjacent suffixes.

Word-level deduplication runs the same algorithm on a fixed-size hash of each word. The hashes are
larger than the text, so tasks compute them on demand and they are never fully materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    inline,
    lag,
    lit,
    md5,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    unhex,
)

from jamgauge.llm.arrays import from_binary, lengths_to_segment_ids, runs
from jamgauge.llm.exchange import EntryExtractor, find_repeated_entries
from jamgauge.llm.prefix_free import PrefixFreeParser
from jamgauge.llm.spans import merge_spans, remove_byte_spans
from jamgauge.llm.staging import stage_lookup_table, workspace
from jamgauge.llm.texts import (
    NON_SPACE,
    TextBlock,
    documents,
    iter_text_blocks,
    count_text_bytes,
)
from jamgauge.sources.scratch import materialize

_RANGES_SCHEMA = "doc_id long, start long, stop long"
_HASH_BYTES = 8
_SHORT_WORD_BYTES = 4


def _find_unresolved_variants(variants: DataFrame, shard_stretches: int) -> DataFrame:
    """Return the variants of keys that have multiple variants, at least one of them unique."""
    keys = (
        variants.groupBy("key")
        .agg(F.count("*").alias("variants"), F.min("copies").alias("fewest"))
        .filter((col("variants") > 1) & (col("fewest") == 1))
        .select("key", (col("variants") > shard_stretches).alias("crowded"))
    )
    return variants.join(stage_lookup_table(keys, "keys"), "key").select(
        "key", "crowded", "first.*"
    )


def _merge_adjacent_segments(stretches: DataFrame, window: int) -> DataFrame:
    """Merge consecutive segments with the same key. Periodic text produces many short ones."""
    window_spec = Window.partitionBy("doc_id", "key").orderBy("start")
    start = col("start")
    stop = col("start") + col("length")
    is_run_start = ~start.eqNullSafe(lag(stop).over(window_spec) - window + 1)
    return (
        stretches.withColumn("opens", is_run_start)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy("doc_id", "key", "crowded", "run")
        .agg(F.min(start).alias("start"), (F.max(stop) - F.min(start)).alias("length"))
    )


def _with_bytes(stretches: DataFrame, docs: DataFrame) -> DataFrame:
    """Return key, doc_id, start and `bytes` for each segment, joining each document only once."""

    def add_bytes(segment: Column) -> Column:
        return segment.withField(
            "bytes", col("data").substr(segment.start + 1, segment.length)
        )

    segments_by_doc = stretches.groupBy("doc_id").agg(
        collect_list(struct("key", "start", "length")).alias("stretches")
    )
    return (
        docs.select("doc_id", col("text").cast("binary").alias("data"))
        .join(stage_lookup_table(segments_by_doc, "wanted"), "doc_id")
        .select("doc_id", inline(transform("stretches", add_bytes)))
        .drop("length")
    )


def _find_repeats_by_suffix_order(
    stretches: DataFrame, parser: PrefixFreeParser, n_shards: int
) -> DataFrame:
    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        data, offsets = from_binary(shard["bytes"])
        positions = parser.repeated_starts(data, offsets)
        run_starts, run_lengths = runs(positions - np.arange(len(positions)))
        row_idx = np.searchsorted(offsets, positions[run_starts], "right") - 1
        start = (
            shard["start"].to_numpy()[row_idx]
            + positions[run_starts]
            - offsets[row_idx]
        )
        stop = start + run_lengths - 1 + parser.window
        return pa.table(
            {"doc_id": shard["doc_id"].take(row_idx), "start": start, "stop": stop}
        )

    sharded = stretches.withColumn("key", pmod("key", lit(n_shards)))
    return sharded.groupBy("key").applyInArrow(find_shard_repeats, _RANGES_SCHEMA)


def _find_hot_key_repeats(stretches: DataFrame, window: int) -> DataFrame:
    """Find repeats by hashing and counting each window, for keys too large for a single shard."""
    offsets = explode(sequence(lit(0), F.length("bytes") - window))
    windows = stretches.withColumn("offset", offsets).select(
        unhex(md5(substring("bytes", col("offset") + 1, window))).alias("digest"),
        "doc_id",
        (col("start") + col("offset")).alias("start"),
    )
    repeated_digests = (
        windows.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    repeats = windows.join(
        stage_lookup_table(repeated_digests, "windows"), "digest", "semi"
    )
    return repeats.select("doc_id", "start", (col("start") + window).alias("stop"))


def _find_segments_sharing_keys(
    docs: DataFrame, extractor: EntryExtractor, bytes_per_segment: int
) -> DataFrame:
    fields = {"start": "i4", "length": "i4", "digest": "i8"}
    segments = find_repeated_entries(
        docs, extractor, fields, count_text_bytes(docs) / bytes_per_segment
    )
    return materialize(segments.drop("n", "holders"), "stretches")


def _find_repeated_ranges(
    stretches: DataFrame,
    fetch_bytes: Callable,
    parser: PrefixFreeParser,
    shard_stretches: int,
) -> DataFrame:
    """Return ranges covering only the repeated windows. `fetch_bytes` adds `bytes` to segments."""
    variants = stretches.groupBy("key", "digest").agg(
        F.count("*").alias("copies"),
        F.min(struct("doc_id", "start", "length")).alias("first"),
    )
    variants = materialize(variants, "variants")
    duplicates = stage_lookup_table(
        variants.filter(col("copies") > 1).select("key", "digest"), "copied"
    )
    repeats = stretches.join(duplicates, ["key", "digest"], "semi").select(
        "doc_id", "start", (col("start") + col("length")).alias("stop")
    )

    unresolved = _merge_adjacent_segments(
        _find_unresolved_variants(variants, shard_stretches), parser.window
    )
    unresolved = materialize(unresolved, "undecided")
    for is_hot_key, count in unresolved.groupBy("crowded").count().collect():
        candidates = fetch_bytes(unresolved.filter(col("crowded") == is_hot_key))
        repeats = repeats.union(
            _find_hot_key_repeats(candidates, parser.window)
            if is_hot_key
            else _find_repeats_by_suffix_order(
                candidates, parser, count // shard_stretches + 1
            )
        )
    return repeats


def _map_positions(
    positions: DataFrame, docs: DataFrame, map_fn: Callable, schema: str
) -> DataFrame:
    """Apply `map_fn(block, doc_idx, **columns)` to the `positions` in each block of documents.

    `doc_idx` holds each position's document index within the block. Positions are grouped by
    document so that each document is joined only once.
    """
    columns = positions.drop("doc_id").columns

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining = batch["places"]
            for block in iter_text_blocks([batch]):
                current = remaining[: len(block.ids)]
                remaining = remaining[len(block.ids) :]
                doc_idx, flat = (
                    lengths_to_segment_ids(current.value_lengths().to_numpy()),
                    current.flatten(),
                )
                result = map_fn(
                    block, doc_idx, **{c: flat.field(c).to_numpy() for c in columns}
                )
                yield pa.record_batch({"doc_id": block.ids[doc_idx], **result})

    positions_by_doc = positions.groupBy("doc_id").agg(
        collect_list(struct(*columns)).alias("places")
    )
    joined = docs.join(stage_lookup_table(positions_by_doc, "places"), "doc_id")
    return joined.mapInArrow(map_batches, f"doc_id long, {schema}")


def _to_word_hashes(block: TextBlock) -> TextBlock:
    hashes, offsets = block.word_hashes(NON_SPACE)
    return TextBlock(block.ids, hashes.tobytes(), offsets * _HASH_BYTES)


def _with_word_hashes(stretches: DataFrame, docs: DataFrame) -> DataFrame:
    """Like `_with_bytes`, but slice each segment from the document's word hashes."""

    def slice_hashes(block: TextBlock, doc_idx, key, start, length) -> dict:
        hashed = _to_word_hashes(block)
        spans = zip((hashed.bounds[doc_idx] + start).tolist(), length.tolist())
        slices = pa.array(
            [hashed.data[pos : pos + size] for pos, size in spans], pa.binary()
        )
        return {"key": key, "start": start, "bytes": slices}

    positions = stretches.select("doc_id", "key", "start", "length")
    return _map_positions(
        positions, docs, slice_hashes, "key long, start int, bytes binary"
    )


def _to_word_ranges(ranges: DataFrame) -> DataFrame:
    """Convert hash byte ranges to word ranges, rounding inward to drop partly matched hashes."""
    return ranges.select(
        "doc_id",
        ceil(col("start") / _HASH_BYTES).alias("start"),
        floor(col("stop") / _HASH_BYTES).alias("stop"),
    )


def _to_byte_ranges(word_spans: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each span's byte range, from the start of its first word to the end of its last."""

    def get_byte_offsets(block: TextBlock, doc_idx, start, stop) -> dict:
        words = block.words(NON_SPACE)
        return {
            "start": words.starts[words.bounds[doc_idx] + start]
            - block.bounds[doc_idx],
            "stop": words.stops[words.bounds[doc_idx] + stop - 1]
            - block.bounds[doc_idx],
        }

    positions = word_spans.select("doc_id", inline("spans"))
    return _map_positions(positions, docs, get_byte_offsets, "start long, stop long")


def remove_repeats(
    docs: DataFrame,
    window: int = 400,
    mean_phrase_bytes: int = 64,
    shard_stretches: int = 6000,
) -> DataFrame:
    """Remove repeated substrings of at least `window` bytes.

    Returns doc_id, n_bytes, n_removed, the removed `spans` and the `kept` bytes of every document.

    A UTF-8 byte is removed if it lies in a `window`-byte substring that also occurs elsewhere,
    including overlapping occurrences in the same document. All occurrences are removed, so no
    tie-breaking is needed. Matches are evaluated on the input and never cross documents. A removed
    span may split a character, which is why `kept` is binary. Nothing is removed from null, empty
    or short texts. `mean_phrase_bytes` and `shard_stretches` affect only partitioning. Null or
    duplicate ids, extra columns and empty tables follow the package conventions.
    """
    docs = documents(docs)
    parser = PrefixFreeParser(window, mean_phrase_bytes)
    with workspace(docs.sparkSession, "repeated-strings") as save_result:
        segments = _find_segments_sharing_keys(
            docs, parser.stretches, mean_phrase_bytes
        )
        fetch_bytes = partial(_with_bytes, docs=docs)
        spans = save_result(
            merge_spans(
                _find_repeated_ranges(segments, fetch_bytes, parser, shard_stretches)
            )
        )
    return remove_byte_spans(docs, spans)


def remove_passages(
    docs: DataFrame,
    min_words: int = 51,
    mean_phrase_words: int = 16,
    shard_stretches: int = 3000,
) -> DataFrame:
    """Like `remove_repeats`, but for passages of `min_words` words, regardless of byte length.

    A word is removed if it lies in a sequence of `min_words` words that also occurs elsewhere, as
    is the whitespace between two such words. Words are split on ASCII whitespace, ignoring its
    type and length, and are compared after ASCII lowercasing.
    """
    if min_words < 2 or mean_phrase_words < 1:
        raise ValueError("passages need at least 2 words and phrases 1")
    docs = documents(docs)
    # Changing a word doesn't shift the hashes after it, so keys must sample every word.
    parser = PrefixFreeParser(
        min_words * _HASH_BYTES, mean_phrase_words * _HASH_BYTES, key_samples=min_words
    )
    with workspace(docs.sparkSession, "repeated-words") as save_result:
        segments = _find_segments_sharing_keys(
            docs,
            lambda block: parser.stretches(_to_word_hashes(block)),
            mean_phrase_words * _SHORT_WORD_BYTES,
        )
        fetch_bytes = partial(_with_word_hashes, docs=docs)
        repeats = _to_word_ranges(
            _find_repeated_ranges(segments, fetch_bytes, parser, shard_stretches)
        )
        spans = save_result(merge_spans(_to_byte_ranges(merge_spans(repeats), docs)))
    return remove_byte_spans(docs, spans)
