"""Queries that run the operators with production settings on the tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic) and `benchmark` (item_id, text), each stored as NAME.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size, sort_array

from jamgauge.llm import bpe, perplexity, pitman_yor
from jamgauge.llm.chunk_dedup import dedupe_chunks
from jamgauge.llm.decontamination import find_contamination
from jamgauge.llm.exact_dedup import exact_duplicates
from jamgauge.llm.jaccard_join import near_duplicates
from jamgauge.llm.line_dedup import dedupe_lines
from jamgauge.llm.merging import Vocabulary
from jamgauge.llm.quality import score_quality
from jamgauge.llm.suffix_dedup import remove_passages, remove_repeats
from jamgauge.llm.texts import ascii_lower, documents
from jamgauge.llm.toxicity import score_toxicity
from jamgauge.sources.filesystem import literal_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Scores at or above this threshold are classified as label 1.
DECISION_THRESHOLD = 0.5


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{data_dir}/{table_name}.parquet"))


def load_multilingual_vocabulary(vocab_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary from `vocab_dir`, which defaults to $TOKENIZER_DIR."""
    return bpe.load_vocabulary(
        os.path.join(vocab_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def _is_in_fold(n_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _is_classifier_holdout() -> Column:
    return _is_in_fold(5, 0)


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load doc_id and label from one column of `labels`, excluding the 20% holdout set."""
    labels = load(spark, data_dir, "labels").filter(~_is_classifier_holdout())
    return labels.select("doc_id", col(label_col).alias("label"))


def _with_prediction(scores: DataFrame) -> DataFrame:
    return scores.select(
        "doc_id",
        _is_classifier_holdout().alias("held_out"),
        "score",
        (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted"),
        *scores.drop("doc_id", "score").columns,
    )


def query_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linked by 75% Jaccard similarity of 5-word shingles."""
    return near_duplicates(load(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all duplicated 400-byte substrings.

    Passages of over 50 words are often shorter than 400 bytes, so n_passage_bytes and n_passages
    report the effect of instead removing all such repeated passages from the original document.
    """
    docs = load(spark, data_dir, "documents")
    substring_stats = remove_repeats(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    passage_stats = remove_passages(docs).select(
        "doc_id",
        col("n_removed").alias("n_passage_bytes"),
        size("spans").cast("long").alias("n_passages"),
    )
    return substring_stats.join(passage_stats, "doc_id")


def query_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages whose chunks occur earlier in the corpus."""
    return dedupe_chunks(load(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, both combined and per view."""
    docs = load(spark, data_dir, "documents")
    labels = load_training_labels(spark, data_dir, "quality")
    return _with_prediction(score_quality(docs, labels, metadata=("source", "lang")))


def query_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus."""
    docs = load(spark, data_dir, "documents")
    held_out = _is_in_fold(7, 2)
    model = pitman_yor.train(docs.filter(~held_out))
    return perplexity.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.samples[0].tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability with the supporting labelled examples."""
    docs = load(spark, data_dir, "documents")
    labels = load_training_labels(spark, data_dir, "toxic")
    return _with_prediction(score_toxicity(docs, labels))


def query_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = load(spark, data_dir, "documents")
    encoded = bpe.encode(
        docs, load_multilingual_vocabulary(), packed=True, offsets=False, decoded=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and runs of lines of three or more words, keeping the first occurrence."""
    return dedupe_lines(load(spark, data_dir, "documents"))


def query_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case; the largest id in each group is retained."""
    docs = load(spark, data_dir, "documents")
    digest = sha2(ascii_lower(col("text")), 256).alias("text_sha256")
    return exact_duplicates(docs).join(
        documents(docs).select("doc_id", digest), "doc_id"
    )


def query_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    docs = load(spark, data_dir, "documents")
    contamination = find_contamination(docs, load(spark, data_dir, "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
