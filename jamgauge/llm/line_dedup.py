"""Detect and remove duplicate runs of lines by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A run is `min_run` consecutive lines, or fewer if they contain at least `min_words` words, since one
line can be a whole paragraph. Each run's fingerprint is its minimum line hash. Identical runs have
the same fingerprint, so comparing only the runs around shared fingerprints misses no duplicates.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_position,
    btrim,
    col,
    count,
    element_at,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from jamgauge.llm.spans import between, total_span_length, merge_spans, with_spans
from jamgauge.llm.staging import stage_lookup_table, workspace
from jamgauge.llm.texts import documents, deduplicate_by_id
from jamgauge.operators.barrier import with_columns_barrier
from jamgauge.sources.scratch import materialize

MIN_RUN_LINES = 3

_WHITESPACE_CHARS = " \t\r"


def _hash_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Return doc_id and `lines`: the line number, hash and word count of each non-blank line.

    Word counts are capped at `min_words`.
    """

    def hash_line(line: Column, line_number: Column) -> Column:
        word_count = F.size(split(line, f"[{_WHITESPACE_CHARS}]+", min_words)).alias(
            "words"
        )
        line_info = struct(
            line_number.alias("number"), xxhash64(line).alias("hash"), word_count
        )
        return when(line != "", line_info)

    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITESPACE_CHARS))
    )
    return with_columns_barrier(
        docs, lines=array_compact(transform(trimmed, hash_line))
    ).drop("text")


def _line_runs(lines: Column, min_run: int, min_words: int) -> Column:
    """Return each run's start position (`first`), `width` and fingerprint position (`place`)."""

    def build_runs(width: Column) -> Column:
        def build_run(start: Column) -> Column:
            window = F.slice(lines, start, width)
            hashes = window.getField("hash")
            word_count = aggregate(
                window.getField("words"), lit(0), lambda acc, x: acc + x
            )
            min_pos = start - 1 + array_position(hashes, array_min(hashes)).cast("int")
            run = struct(
                start.alias("first"), width.alias("width"), min_pos.alias("place")
            )
            return when((width == min_run) | (word_count >= min_words), run)

        return transform(sequence(lit(1), F.size(lines) - width + 1), build_run)

    widths = sequence(lit(1), least(F.size(lines), lit(min_run)))
    return array_compact(flatten(transform(widths, build_runs)))


def _compute_fingerprints(docs: DataFrame, min_run: int, min_words: int) -> DataFrame:
    """Return doc_id, fingerprint, `around` and `at` for each fingerprint line.

    `around` is the window of lines its runs could cover, and `at` is its position in that window.
    """
    lines = col("lines")

    def build_fingerprint(position: Column) -> Column:
        start = greatest(position - min_run + 1, lit(1))
        return struct(
            element_at(lines, position).getField("hash").alias("fingerprint"),
            F.slice(lines, start, position + min_run - start).alias("around"),
            (position - start + 1).alias("at"),
        )

    positions = array_distinct(_line_runs(lines, min_run, min_words).getField("place"))
    lines_df = _hash_lines(docs, min_words).filter(F.size(lines) > 0)
    return lines_df.select("doc_id", inline(transform(positions, build_fingerprint)))


def _extend_matches(matches: DataFrame, min_run: int, min_words: int) -> DataFrame:
    """Expand each matched line into one row per `run` that has it as its fingerprint."""
    runs = _line_runs(col("around"), min_run, min_words)
    matching_runs = F.filter(runs, lambda run: run.getField("place") == col("at"))
    run = F.slice("around", col("first"), col("width"))
    return matches.select("*", inline(matching_runs)).select(
        "fingerprint",
        xxhash64(run.getField("hash")).alias("run"),
        "doc_id",
        element_at(run, 1).getField("number").alias("start"),
        (element_at(run, -1).getField("number") + 1).alias("stop"),
    )


def _find_duplicate_runs(
    docs: DataFrame, min_run: int, min_words: int | None
) -> DataFrame:
    """Return doc_id and the line `spans` to delete. Each run joins only to its first occurrence."""
    min_words = min_run if min_words is None else min_words
    if min_run < 1 or min_words < 1:
        raise ValueError("a run has at least one line and one word")
    position = struct("doc_id", "start")
    is_repeated = col("count") > 1
    with workspace(docs.sparkSession, "repeated-lines") as finalize:
        fingerprints = materialize(
            _compute_fingerprints(docs, min_run, min_words), "fingerprints"
        )
        repeated = (
            fingerprints.groupBy("fingerprint")
            .count()
            .filter(is_repeated)
            .drop("count")
        )
        matches = fingerprints.join(
            stage_lookup_table(repeated, "shared"), "fingerprint", "semi"
        )
        candidate_runs = materialize(
            _extend_matches(matches, min_run, min_words), "extensions"
        )
        first_seen = candidate_runs.groupBy("fingerprint", "run").agg(
            F.min(position).alias("first"), count("*").alias("count")
        )
        first_seen = stage_lookup_table(
            first_seen.filter(is_repeated).drop("count"), "firsts"
        )
        duplicates = candidate_runs.join(first_seen, ["fingerprint", "run"]).filter(
            position > col("first")
        )
        return finalize(merge_spans(duplicates))


def _remove_line_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the `spans` and `lines` columns, and remove the spanned lines from `text`."""
    lines = col("lines")
    remaining = between(
        col("spans"), F.size(lines), lambda pos, size: F.slice(lines, pos, size)
    )
    lines_df = with_columns_barrier(with_spans(docs, spans), lines=split("text", "\n"))
    deduped_text = when(F.size("spans") > 0, array_join(flatten(remaining), "\n"))
    return lines_df.withColumn("text", deduped_text.otherwise(col("text")))


def dedupe_lines(
    docs: DataFrame, min_run: int = MIN_RUN_LINES, min_words: int | None = None
) -> DataFrame:
    """Return doc_id, n_lines, n_removed, the deleted line `spans` and the deduplicated `text`.

    A line is deleted if it belongs to a run that also occurs earlier, either in a document with a
    smaller id or in the same document. A run is `min_run` consecutive lines, or fewer (even one) if
    they contain at least `min_words` words. `min_words` defaults to `min_run`, the minimum word
    count of a full-length run.

    Lines are split on line feeds and trimmed of spaces, tabs and carriage returns for comparison;
    the same characters separate words. Blank lines neither count towards a run nor break it, and
    are removed only inside a deleted run. Null text is treated as one empty line. See the package
    conventions for irregular ids, extra columns and empty tables.
    """
    docs = documents(docs)
    return _remove_line_spans(
        docs, _find_duplicate_runs(docs, min_run, min_words)
    ).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        total_span_length(col("spans")).alias("n_removed"),
        "spans",
        "text",
    )


def remove_repeated_lines(
    docs: DataFrame, min_run: int = MIN_RUN_LINES, min_words: int | None = None
) -> DataFrame:
    """Deduplicate lines as in `dedupe_lines`, preserving all input columns.

    Documents reduced to whitespace are dropped. Unchanged ones are kept, even if null or blank.
    If an `n_chars` column exists, it is recomputed for rows whose text changes.
    """
    df = deduplicate_by_id(docs).select("doc_id", "text", struct("*").alias("row"))
    is_unchanged = F.size("spans") == 0
    updated = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", length("text").cast(dict(docs.dtypes)["n_chars"])
        )
    return (
        _remove_line_spans(df, _find_duplicate_runs(df.drop("row"), min_run, min_words))
        .filter(is_unchanged | col("text").rlike(r"\S"))
        .select(inline(array(when(is_unchanged, col("row")).otherwise(updated))))
    )
