"""Helpers for preparing document DataFrames and processing their text as byte blocks in tasks."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    to_json,
    translate,
    when,
)

from jamgauge.llm.arrays import from_binary, hash_slices, iter_segment_batches

BLOCK_BYTES = 2 * 2**20

# Word byte masks: all bytes except ASCII whitespace, or all except non-alphanumeric ASCII.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one full row per non-null doc_id. Text is shuffled only if there are duplicate ids."""
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if not valid_docs.groupBy("doc_id").count().filter(col("count") > 1).count():
        return valid_docs
    sort_keys = col("row.text").desc_nulls_last(), to_json("row")
    row_number = F.row_number().over(
        Window.partitionBy("row.doc_id").orderBy(*sort_keys)
    )
    ranked = valid_docs.select(struct("*").alias("row")).withColumn("place", row_number)
    return ranked.filter(col("place") == 1).select("row.*")


def documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return deduplicated documents with non-null doc_id and text, plus any `extra_cols`."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


class WordSpans(NamedTuple):
    """Byte ranges of the words in a block. Document i has words `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray


class TextBlock(NamedTuple):
    """Whole documents, concatenated. The text of `ids[i]` is `data[bounds[i]:bounds[i + 1]]`."""

    ids: np.ndarray
    data: bytes
    bounds: np.ndarray

    def lookup(self, table: bytes, dtype=np.uint8) -> np.ndarray:
        """Map each byte through a lookup table."""
        return np.frombuffer(self.data.translate(table), dtype)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def words(self, word_bytes: bytes) -> WordSpans:
        is_word_byte = self.lookup(word_bytes, bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return WordSpans(starts, stops, np.searchsorted(starts, self.bounds))

    def word_hashes(self, word_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each ASCII-lowercased word, and the per-document offsets."""
        starts, stops, offsets = self.words(word_bytes)
        return hash_slices(self.data.lower(), starts, stops), offsets


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Split batches of doc_id and text into blocks of about `block_bytes` bytes."""
    for batch in batches:
        ids, (data, offsets) = batch["doc_id"].to_numpy(), from_binary(batch["text"])
        for start, stop in iter_segment_batches(offsets, block_bytes):
            bounds = offsets[start : stop + 1]
            yield TextBlock(
                ids[start:stop],
                data[bounds[0] : bounds[-1]].tobytes(),
                bounds - bounds[0],
            )
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def map_blocks(
    docs: DataFrame, map_fn: Callable[[TextBlock], dict], schema: str
) -> DataFrame:
    """Apply `map_fn`, which returns a dict of output columns, to each block of `documents`."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            yield pa.record_batch(map_fn(block))

    return docs.select("doc_id", "text").mapInArrow(map_batches, schema)
