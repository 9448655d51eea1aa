import math
import random
import re

import pytest

from jamgauge.llm.decontamination import find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    frame,
    assign_doc_ids,
    generate_text,
    mask_to_spans,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def meets_containment_threshold(window, candidate, containment):
    width = min(3, len(window))
    offsets = range(len(window) - width + 1)
    num_matches = sum(
        window[i : i + width] == candidate[i : i + width] for i in offsets
    )
    return num_matches >= math.ceil(containment * len(offsets))


def brute_force_decontaminate(texts, items, window_size, containment):
    windows = [
        (item_id, words[i : i + window_size])
        for item_id, text in items
        if item_id is not None and (words := tokenize_words(text))
        for i in range(max(1, len(words) - window_size + 1))
    ]
    result = {}
    for doc_id, text in texts.items():
        words, matched_ids = tokenize_words(text), set()
        mask = [False] * len(words)
        for item_id, window in windows:
            for i in range(len(words) - len(window) + 1):
                if meets_containment_threshold(
                    window, words[i : i + len(window)], containment
                ):
                    mask[i : i + len(window)] = [True] * len(window)
                    matched_ids.add(item_id)
        is_contaminated = 0 < sum(mask) and len(words) <= 20 * sum(mask)
        result[doc_id] = (
            doc_id,
            len(words),
            sum(mask),
            mask_to_spans(mask),
            sorted(matched_ids),
            is_contaminated,
        )
    return result


@pytest.mark.parametrize(
    "containment, slice_bytes", [(1.0, 10**6), (1.0, 120), (0.5, 10**6)]
)
def test_matches_brute_force(spark, containment, slice_bytes):
    rng = random.Random(10)

    def make_text(num_words):
        return "".join(
            rng.choice("aAbé7") + rng.choice(" ,_\n") for _ in range(num_words)
        )

    items = [(i, make_text(rng.randint(4, 12))) for i in range(12)]
    items += [items[0], (1, "c d"), (20, "日本語"), (21, "?!"), (22, None), (None, "a")]
    items += [(23, items[2][1])]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *(make_text(rng.randint(1, 50)) for _ in range(120)),
            items[2][1],
        ]
    )
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    result_df = find_contamination(
        frame(spark, texts), benchmark_df, 6, containment, 5, slice_bytes
    )
    assert collect_by_id(result_df) == brute_force_decontaminate(
        texts, items, 6, containment
    )


def test_flags_contamination_at_five_percent_word_overlap(spark):
    rng = random.Random(2)
    item_words = [f"w{i}" for i in range(20)]
    texts = {
        1: f"{generate_text(rng, 247)} {' '.join(item_words[:13])}",
        2: f"{generate_text(rng, 248)} {' '.join(item_words[7:])}",
        3: " ".join(item_words[:12]),
        4: f"{generate_text(rng, 400_000)} {' '.join(item_words).upper()}",
    }
    benchmark_df = spark.createDataFrame([(9, " ".join(item_words))], ITEMS_SCHEMA)
    assert collect_by_id(find_contamination(frame(spark, texts), benchmark_df)) == {
        1: (1, 260, 13, [(247, 260)], [9], True),
        2: (2, 261, 13, [(248, 261)], [9], False),
        3: (3, 12, 0, [], [], False),
        4: (4, 400_020, 20, [(400_000, 400_020)], [9], False),
    }


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        frame(spark, {1: "a b"}), spark.createDataFrame([], ITEMS_SCHEMA)
    )
    assert result_df.collect() == [(1, 2, 0, [], [], False)]
