import random

import pytest

from jamgauge.llm.line_dedup import dedupe_lines, remove_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    frame,
    assign_doc_ids,
    generate_text,
    mask_to_spans,
)


def brute_force_dedup(texts, min_run, min_words=None):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        non_blank = [
            (i, line.strip(" \t\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        duplicate_mask = [False] * len(lines)
        for width in range(1, min_run + 1):
            for start in range(len(non_blank) - width + 1):
                indices, run = zip(*non_blank[start : start + width])
                if run in seen:
                    duplicate_mask[indices[0] : indices[-1] + 1] = [True] * (
                        indices[-1] + 1 - indices[0]
                    )
                if width == min_run or len(" ".join(run).split()) >= (
                    min_words or min_run
                ):
                    seen.add(run)
        text = "\n".join(
            line
            for line, is_duplicate in zip(lines, duplicate_mask)
            if not is_duplicate
        )
        result[doc_id] = (
            doc_id,
            len(lines),
            sum(duplicate_mask),
            mask_to_spans(duplicate_mask),
            text,
        )
    return result


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_matches_brute_force(spark, no_broadcasts, min_run):
    rng = random.Random(min_run)
    lines = ["one", "two", " two\r", "drei", "fünf", "", "  "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(150)]
    long_text = "\n".join(f"line {i % 15_000}" for i in range(20_000))
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *texts, long_text, "same\n" * 500, *["a\nb\nc\nd\ne"] * 80]
    )
    assert collect_by_id(
        dedupe_lines(frame(spark, texts), min_run)
    ) == brute_force_dedup(texts, min_run)


@pytest.mark.parametrize("min_run, min_words", [(3, None), (4, 7)])
def test_matches_brute_force_with_mixed_line_lengths(spark, min_run, min_words):
    rng = random.Random(min_run)
    lines = [
        "",
        " ",
        "two \t words\r",
        *(generate_text(rng, 1 + i % 8) for i in range(24)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(300)]
    texts = assign_doc_ids([*EDGE_CASE_TEXTS, *texts])
    actual = collect_by_id(dedupe_lines(frame(spark, texts), min_run, min_words))
    assert actual == brute_force_dedup(texts, min_run, min_words)


def test_removes_duplicate_one_and_two_line_passages(spark):
    rng = random.Random(6)
    one_line = generate_text(rng, 51)
    two_lines = f"{generate_text(rng, 50)}\n\nend"
    originals = {1: one_line, 2: f"head\n{two_lines}"}
    docs = frame(
        spark,
        originals
        | {
            3: f"a\n{one_line}\nb",
            4: f"c\n{two_lines}\nd",
            5: one_line,
            6: two_lines,
            7: "end",
        },
    )
    expected = originals | {3: "a\nb", 4: "c\nd", 7: "end"}
    assert {
        i: row.text for i, row in collect_by_id(dedupe_lines(docs)).items()
    } == expected | {5: "", 6: ""}
    assert dict(remove_repeated_lines(docs).collect()) == expected


def test_remove_repeated_lines_preserves_other_columns_and_drops_emptied_documents(
    spark,
):
    rows = [
        (1, "a\nb\nc", 5, "first"),
        (2, "x\na\n\nb\nc\ny", 10, "partly"),
        (3, "a\nb\nc\n", 6, "copy"),
        (4, "a\nb", None, "too short"),
        (5, None, None, "null"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id int, text string, n_chars long, spans string"
    )
    result_df = remove_repeated_lines(docs)
    assert result_df.dtypes == docs.dtypes
    assert sorted(result_df.collect()) == [
        rows[0],
        (2, "x\ny", 3, "partly"),
        rows[3],
        rows[4],
    ]
