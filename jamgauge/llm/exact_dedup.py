"""Exact deduplication by progressive refinement: length, then prefix hash, then full-text hash."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from jamgauge.llm.staging import stage_lookup_table, workspace
from jamgauge.llm.texts import ascii_lower, documents
from jamgauge.sources.scratch import materialize


def _filter_duplicate_keys(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    duplicate_keys = (
        rows.groupBy(*key_cols).count().filter(col("count") > 1).select(*key_cols)
    )
    return rows.join(
        stage_lookup_table(duplicate_keys, "shared-keys"), list(key_cols), "semi"
    )


def exact_duplicates(
    docs: DataFrame,
    ignore_case: bool = True,
    prefix_chars: int = 64,
    keep: Callable[[str], Column] = F.max,
) -> DataFrame:
    """Group exact duplicates and return doc_id, keep_id, group_size and kept for each document.

    Texts are duplicates if they are identical, after lowercasing A-Z if `ignore_case` is set. The
    `keep` aggregate selects the id to retain from each group. Null and empty texts form one group.

    The first scan computes each text's length and prefix hash. Documents with a unique length are
    pruned, followed by those with a unique length and prefix. Only the remaining candidates are
    normalised and hashed in full (SHA-256). Groups are counted rather than collected, so their size
    is unbounded. Package-wide conventions apply to irregular ids, extra columns and empty inputs.
    """
    docs, text = documents(docs), col("text")
    normalize = ascii_lower if ignore_case else lambda column: column
    fingerprints = docs.select(
        "doc_id",
        octet_length(text).alias("length"),
        xxhash64(normalize(substring(text, 1, prefix_chars))).alias("prefix"),
    )
    with workspace(docs.sparkSession, "exact-duplicates") as save_result:
        fingerprints = materialize(fingerprints, "outlines")
        candidates = _filter_duplicate_keys(
            _filter_duplicate_keys(fingerprints, "length"), "length", "prefix"
        )
        candidate_docs = docs.join(
            stage_lookup_table(candidates.select("doc_id"), "suspects"),
            "doc_id",
            "semi",
        )
        digest = unhex(sha2(normalize(text), 256)).alias("digest")
        digests = materialize(candidate_docs.select("doc_id", digest), "digests")
        groups = digests.groupBy("digest").agg(
            keep("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        groups = stage_lookup_table(groups.filter(col("group_size") > 1), "groups")
        keep_id = coalesce("keep_id", "doc_id")
        return save_result(
            fingerprints.join(digests.join(groups, "digest"), "doc_id", "left").select(
                "doc_id",
                keep_id.alias("keep_id"),
                coalesce("group_size", lit(1)).alias("group_size"),
                (keep_id == col("doc_id")).alias("kept"),
            )
        )
