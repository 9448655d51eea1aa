"""Extend runs of duplicate chunks to the exact boundaries of the repeated passage.

Repeated passages rarely align with chunk boundaries, so the text next to each run endpoint (its
margin) is compared byte by byte with the text next to its source. A short chunk at the edge may
have first occurred in an unrelated document, so endpoints are also extended from interior chunks
whose source matches more of the run. Only the margins are shuffled, and each source margin is read
once, regardless of how many duplicates it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    transform,
    when,
)

from jamgauge.llm.staging import stage_lookup_table
from jamgauge.sources.scratch import materialize

_BACKWARDS, _FORWARDS = -1, 1
# A read request is packed into one integer: offset * multiplier + 2 * max length + 1 if forwards.
_OFFSET_MULTIPLIER = 2**32


def _compute_alignments(duplicates: DataFrame) -> DataFrame:
    """Group the chunks of each `run` by source document and offset (`shift`) to that source.

    `size` is the total bytes of an alignment's chunks, which lie between start and stop.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    is_contiguous = col("start").eqNullSafe(lag("stop").over(doc_window))
    shift = col("first.start") - col("start")
    return (
        duplicates.withColumn("opening", when(~is_contiguous, col("start")))
        .withColumn("run", F.max("opening").over(doc_window))
        .groupBy(
            "doc_id",
            "run",
            col("first.doc_id").alias("source_id"),
            shift.alias("shift"),
        )
        .agg(
            F.sum(col("stop") - col("start")).alias("size"),
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
        )
    )


def _find_runs(duplicates: DataFrame, min_run: int) -> DataFrame:
    """Return doc_id, start, stop and `alignments` for each run of at least `min_run` bytes."""
    alignment = struct("source_id", "shift", "size", "start", "stop")
    return (
        _compute_alignments(duplicates)
        .groupBy("doc_id", "run")
        .agg(F.max("stop").alias("stop"), collect_list(alignment).alias("alignments"))
        .withColumnRenamed("run", "start")
        .filter(col("stop") - col("start") >= min_run)
    )


def _get_run_endpoints(runs: DataFrame, min_run: int, max_extension: int) -> DataFrame:
    """Return each run's endpoints: offset `at`, direction `step`, byte limit `room` and source.

    Each side of a run has up to three: the outermost alignment, the outermost of at least
    `min_run` bytes, and the outermost of the largest size.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    max_size = col("largest")
    size_thresholds = array(lit(0), least(max_size, lit(min_run)), max_size)

    def build_endpoints(side: str, step: int, gap_col: str) -> Column:
        def to_endpoint(alignment: Column) -> Column:
            at = alignment[side]
            return struct(
                at.alias("at"),
                lit(step).alias("step"),
                (F.abs(at - col(side)) + least(gap_col, lit(max_extension))).alias(
                    "room"
                ),
                alignment["source_id"].alias("source_id"),
                (at + alignment["shift"]).alias("source_at"),
            )

        def find_outermost(min_size: Column) -> Column:
            candidates = transform(
                F.filter("alignments", lambda x: x["size"] >= min_size), to_endpoint
            )
            return array_max(candidates) if step == _FORWARDS else array_min(candidates)

        return array_distinct(transform(size_thresholds, find_outermost))

    run_stats = {
        "before": col("start") - lag("stop", default=0).over(doc_window),
        "after": lead("start").over(doc_window) - col("stop"),
        "largest": array_max("alignments.size"),
    }
    endpoints = concat(
        build_endpoints("start", _BACKWARDS, "before"),
        build_endpoints("stop", _FORWARDS, "after"),
    )
    return runs.withColumns(run_stats).select(
        "doc_id", "start", "stop", inline(endpoints)
    )


def _slice_margin(text: bytes, at: int, step: int, room: int) -> bytes:
    return text[at : at + room] if step == _FORWARDS else text[max(at - room, 0) : at]


def _read_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["data"].to_pylist()
        row_indices = batch["places"].value_parent_indices()
        at, low_bits = np.divmod(
            batch["places"].flatten().to_numpy(), _OFFSET_MULTIPLIER
        )
        step = np.where(low_bits % 2, _FORWARDS, _BACKWARDS)
        room = low_bits // 2
        request_texts = map(texts.__getitem__, row_indices.to_pylist())
        margins = map(
            _slice_margin, request_texts, at.tolist(), step.tolist(), room.tolist()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "at": at.astype(np.int32),
                "step": step.astype(np.int32),
                "margin": pa.array(margins, pa.binary()),
            }
        )
        pa.default_memory_pool().release_unused()


def _fetch_margins(docs: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return doc_id, at, step and the `margin` bytes for every endpoint and its source."""
    request = (
        col("at") * _OFFSET_MULTIPLIER
        + col("room") * 2
        + (col("step") == _FORWARDS).cast("int")
    )
    read_requests = (
        endpoints.select("doc_id", "at", "step", "room")
        .union(endpoints.select("source_id", "source_at", "step", "room"))
        .groupBy("doc_id", "at", "step")
        .agg(F.max("room").alias("room"))
        .groupBy("doc_id")
        .agg(collect_list(request).alias("places"))
    )
    texts = docs.select("doc_id", col("text").cast("binary").alias("data"))
    requested_docs = texts.join(stage_lookup_table(read_requests, "places"), "doc_id")
    return requested_docs.mapInArrow(
        _read_margins, "doc_id long, at int, step int, margin binary"
    )


def _count_matching_bytes(own: bytes, source: bytes, step: int, room: int) -> int:
    """Count the bytes that match when two margins are read outwards, in whole characters only."""
    common = commonprefix([own[::step][:room], source[::step]])
    return len(common[::step].decode(errors="ignore").encode())


def _compute_extensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (
            batch[name].to_pylist() for name in ("margin", "source", "step", "room")
        )
        extension_lengths = pa.array(map(_count_matching_bytes, *columns), pa.int32())
        endpoints = batch.select(["doc_id", "start", "stop", "at", "step"])
        yield endpoints.append_column("growth", extension_lengths)
        pa.default_memory_pool().release_unused()


def extend_runs(
    docs: DataFrame, duplicates: DataFrame, min_run: int, max_extension: int
) -> DataFrame:
    """Return doc_id, start and stop of overlapping byte ranges that cover the extended runs.

    `duplicates` has the doc_id, start and stop of each duplicate chunk, and the doc_id and start of
    its `first` occurrence. Contiguous runs of at least `min_run` bytes are extended outwards over
    matching characters, up to the adjacent such run and by at most `max_extension` bytes.
    """
    endpoints = materialize(
        _get_run_endpoints(_find_runs(duplicates, min_run), min_run, max_extension),
        "run-ends",
    )
    # Margins outnumber endpoints, so broadcasting them would use memory for no benefit.
    margins = materialize(_fetch_margins(docs, endpoints), "margins").hint("merge")
    sources = margins.toDF("source_id", "source_at", "step", "source")
    margin_pairs = endpoints.join(sources, sources.columns[:3]).join(
        margins, margins.columns[:3]
    )
    schema = "doc_id long, start int, stop int, at int, step int, growth int"
    extended_offset = col("at") + col("step") * col("growth")
    return margin_pairs.mapInArrow(_compute_extensions, schema).select(
        "doc_id",
        least("start", extended_offset).alias("start"),
        greatest("stop", extended_offset).alias("stop"),
    )
