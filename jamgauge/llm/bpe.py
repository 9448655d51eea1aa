"""Byte-level BPE encoding and decoding, without shuffling texts or tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jamgauge.llm.arrays import (
    from_binary,
    from_lists,
    iter_segment_batches,
    to_binary,
    to_lists,
)
from jamgauge.llm.merging import MergeCache, Vocabulary
from jamgauge.llm.pretokenizer import Pretokenizer
from jamgauge.llm.staging import PortableBroadcast
from jamgauge.llm.texts import documents, iter_text_blocks

# Encoding uses about 60 times the block size in memory.
_BLOCK_BYTES = 2**20


def load_vocabulary(path: str) -> Vocabulary:
    """Load a tiktoken-format rank file. The file only needs to exist on the submitting machine."""
    with open(path, encoding="ascii") as lines:
        return Vocabulary.from_lines(lines)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    offsets: bool = True,
    decoded: bool = False,
    cached_pieces: int = 100_000,
) -> DataFrame:
    """Return doc_id, n_tokens and `ids` for each document, matching tiktoken's `encode_ordinary`.

    `ids` is an array or, if `packed` is set, a binary value of little-endian uint32s as read by
    training jobs. `offsets` adds a column of that name, in the same format, with each token's
    starting byte offset in the text. `decoded` adds a column with the bytes decoded from the ids,
    which avoids a separate `decode` call when checking a round trip.

    There are no special tokens, and null and empty texts produce no tokens. If a pair occurs twice
    in a piece, the leftmost occurrence is merged first. Package-wide conventions apply to irregular
    ids, extra columns and empty inputs.
    """
    tokenizer_bc = PortableBroadcast(docs.sparkSession, (Pretokenizer(), vocabulary))
    to_column, sql_type = (to_binary, "binary") if packed else (to_lists, "array<int>")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pretokenizer, vocab = tokenizer_bc.value
        cache = MergeCache(vocab, cached_pieces)
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            piece_bounds = pretokenizer.piece_bounds(block)
            ids, id_bounds = cache.encode(to_binary(block.data, piece_bounds))
            bounds = id_bounds[np.searchsorted(piece_bounds, block.bounds)]
            columns = {"doc_id": block.ids, "n_tokens": np.diff(bounds)}
            columns["ids"] = to_column(ids.view("<i4"), bounds)
            if offsets or decoded:
                decoded_bytes, starts = vocab.spell(ids)
            if offsets:
                token_offsets = starts[:-1] - np.repeat(
                    starts[bounds[:-1]], np.diff(bounds)
                )
                columns["offsets"] = to_column(token_offsets.astype("<i4"), bounds)
            if decoded:
                columns["decoded"] = to_binary(decoded_bytes, starts[bounds])
            yield pa.record_batch(columns)

    schema = f"doc_id long, n_tokens long, ids {sql_type}"
    schema += f", offsets {sql_type}" * offsets + ", decoded binary" * decoded
    return documents(docs).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode rows of doc_id and `ids` (array or packed) into doc_id and `decoded` bytes.

    Null `ids` decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    vocab_bc = PortableBroadcast(encoded.sparkSession, vocabulary)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if pa.types.is_list(batch["ids"].type):
                ids, bounds = from_lists(batch["ids"].fill_null([]))
            else:
                ids, bounds = from_binary(batch["ids"].fill_null(b""), "<u4")
            for first, stop in iter_segment_batches(bounds, _BLOCK_BYTES):
                slice_bounds = bounds[first : stop + 1]
                decoded_bytes, starts = vocab_bc.value.spell(
                    ids[slice_bounds[0] : slice_bounds[-1]]
                )
                texts = to_binary(decoded_bytes, starts[slice_bounds - slice_bounds[0]])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][first:stop], "decoded": texts}
                )

    rows = encoded.select(encoded["doc_id"].cast("long"), "ids")
    return rows.mapInArrow(decode_batches, "doc_id long, decoded binary")
