"""Byte, word or line spans in documents, as zero-based, half-open [start, stop) intervals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def merge_spans(ranges: DataFrame, min_length: int = 1) -> DataFrame:
    """Merge overlapping or adjacent (doc_id, start, stop) rows into sorted `spans` per doc_id."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(col("start") > coalesce(prev_max_stop, lit(-1)), col("start"))
    merged_start = F.max("opening").over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranges.select("doc_id", "start", "stop", new_span_start.alias("opening"))
        .select("doc_id", merged_start.alias("start"), "stop")
        .groupBy("doc_id", "start")
        .agg(F.max("stop").alias("stop"))
        .filter(col("stop") - col("start") >= min_length)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("start", "stop")))
            .cast(SPANS_TYPE)
            .alias("spans")
        )
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join `spans` onto the documents, defaulting to an empty array."""
    joined = docs.join(spans, "doc_id", "left")
    return joined.withColumn("spans", coalesce("spans", array().cast(SPANS_TYPE)))


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )


def between(
    spans: Column, length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply `slice_fn(1-based position, size)` to each gap before, between and after the spans."""
    starts = concat(array(lit(0)), spans.getField("stop"))
    stops = concat(spans.getField("start"), array(length))
    return zip_with(
        starts, stops, lambda start, stop: slice_fn(start + 1, stop - start)
    )


def remove_byte_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove byte spans from documents; return doc_id, n_bytes, n_removed, spans and `kept`."""
    data, doc_spans = col("data"), col("spans")
    pieces = between(
        doc_spans,
        F.length(data),
        lambda pos, size: data.substr(pos, size).cast("string"),
    )
    binary_docs = docs.select("doc_id", col("text").cast("binary").alias("data"))
    return with_spans(binary_docs, spans).select(
        "doc_id",
        F.length(data).cast("long").alias("n_bytes"),
        total_span_length(doc_spans).alias("n_removed"),
        "spans",
        array_join(pieces, "").cast("binary").alias("kept"),
    )
