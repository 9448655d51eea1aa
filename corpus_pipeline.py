"""Pipeline that filters, deduplicates and tokenizes raw documents for training.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. `sf_dir`
contains the `labels` and `benchmark` tables. All stages except the last preserve the schema and
null values of `docs`. The `jamgauge.llm` conventions apply: rows with a null id are dropped, rows
are deduplicated by id, and empty input produces empty output. Null and empty texts pass through
every stage and produce no tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from jamgauge.llm import bpe
from jamgauge.llm.decontamination import find_contamination
from jamgauge.llm.jaccard_join import near_duplicates
from jamgauge.llm.line_dedup import remove_repeated_lines
from jamgauge.llm.queries import (
    DECISION_THRESHOLD,
    load,
    load_multilingual_vocabulary,
    load_training_labels,
)
from jamgauge.llm.staging import stage_lookup_table
from jamgauge.llm.texts import deduplicate_by_id
from jamgauge.llm.toxicity import score_toxicity
from jamgauge.sources.scratch import materialize


def _drop_rejected(
    docs: DataFrame, results: DataFrame, reject_condition: Column
) -> DataFrame:
    rejected_ids = stage_lookup_table(
        results.filter(reject_condition).select("doc_id"), "rejected"
    )
    unique_docs = deduplicate_by_id(docs)
    return unique_docs.join(
        rejected_ids, unique_docs["doc_id"] == rejected_ids["doc_id"], "anti"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic based on their nearest labeled neighbors."""
    scores = score_toxicity(docs, load_training_labels(spark, sf_dir, "toxic"))
    return _drop_rejected(docs, scores, col("score") >= DECISION_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first, and drop documents with only duplicates."""
    return remove_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    return _drop_rejected(
        docs, near_duplicates(docs), col("doc_id") != col("component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the content overlaps with the benchmark."""
    contamination = find_contamination(docs, load(spark, sf_dir, "benchmark"))
    return _drop_rejected(docs, contamination, col("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, n_tokens, and the token `ids` and byte `offsets` as little-endian int32.

    The result is evaluated lazily, so the reduced Arrow batch size stays set on the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return bpe.encode(docs, load_multilingual_vocabulary(), packed=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
