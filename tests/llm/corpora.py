"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from jamgauge.llm.arrays import lengths_to_offsets
from jamgauge.llm.texts import TextBlock

Texts = dict[int, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n\n",
    "\t \r\n",
    "a",
    "A",
    "É",
    "é",
    "\x00",
    "日本語 🙂",
    "a b c d",
]
_SYLLABLES = "ka lo mi ne su ra to vi pe da gu fo ñe zü".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def assign_doc_ids(texts: list) -> Texts:
    """Assign document IDs that are sparse, unordered and sometimes negative."""
    doc_ids = [7 * i - 20 + (i % 3 == 0) * 2**40 for i in range(len(texts))]
    return dict(zip(doc_ids, texts))


def make_text_block(texts: list[str]) -> TextBlock:
    data = [text.encode() for text in texts]
    return TextBlock(
        np.arange(len(data)), b"".join(data), lengths_to_offsets([*map(len, data)])
    )


def frame(spark: SparkSession, texts: Texts) -> DataFrame:
    columns = pa.array(texts.keys(), pa.int64()), pa.array(texts.values(), pa.string())
    table = pa.table(list(columns), ["doc_id", "text"])
    return spark.createDataFrame(table).repartition(3, "doc_id")


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_column(data_dir: str, table_name: str, column_name: str) -> dict:
    """Read one column of a Parquet table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def mask_to_spans(mask: list) -> list[tuple[int, int]]:
    """Return the half-open (start, stop) span of each maximal run of true values."""
    padded = [False, *map(bool, mask), False]
    boundaries = [i for i in range(len(mask) + 1) if padded[i] != padded[i + 1]]
    return list(zip(boundaries[::2], boundaries[1::2]))
