import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from jamgauge.llm import queries
from jamgauge.llm.arrays import lengths_to_offsets
from jamgauge.llm.prefix_free import PrefixFreeParser
from jamgauge.llm.suffix_dedup import remove_passages, remove_repeats
from jamgauge.llm.texts import BLOCK_BYTES
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text_block,
    collect_by_id,
    read_column,
    frame,
    assign_doc_ids,
    generate_text,
    mask_to_spans,
)


def brute_force_dedup(texts, window):
    data = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        d[i : i + window] for d in data.values() for i in range(len(d) - window + 1)
    )
    result = {}
    for doc_id, text in data.items():
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - window + 1):
            if counts[text[pos : pos + window]] > 1:
                removed_mask[pos : pos + window] = True
        deduped = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        result[doc_id] = (
            doc_id,
            len(text),
            removed_mask.sum(),
            mask_to_spans(removed_mask),
            deduped,
        )
    return result


def brute_force_dedup_by_words(texts, size):
    data = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    words = {doc_id: tuple(text.lower().split()) for doc_id, text in data.items()}
    counts = Counter(
        w[i : i + size] for w in words.values() for i in range(len(w) - size + 1)
    )
    result = {}
    for doc_id, text in data.items():
        word_spans = [word.span() for word in re.finditer(rb"\S+", text)]
        repeated_word_mask = np.zeros(len(word_spans), bool)
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(word_spans) - size + 1):
            if counts[words[doc_id][pos : pos + size]] > 1:
                repeated_word_mask[pos : pos + size] = True
        for start, stop in mask_to_spans(repeated_word_mask):
            removed_mask[word_spans[start][0] : word_spans[stop - 1][1]] = True
        deduped = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        result[doc_id] = (
            doc_id,
            len(text),
            removed_mask.sum(),
            mask_to_spans(removed_mask),
            deduped,
        )
    return result


def generate_overlapping_text(rng, source, window):
    """Parts of a source that are about a window long, with something new between them."""
    starts = (rng.randrange(len(source)) for _ in range(rng.randint(1, 3)))
    return generate_text(rng, 1).join(
        source[i : i + rng.randint(window // 2, 2 * window)] for i in starts
    )


@pytest.mark.parametrize("seed", range(5))
def test_prefix_free_parse_sorts_suffixes_lexicographically(seed):
    rng = random.Random(seed)
    source = "".join(rng.choices("ab", k=150))
    texts = [
        *(generate_overlapping_text(rng, source, 40) for _ in range(15)),
        "a" * 70,
        "ab" * 40,
        "b",
    ]
    block = make_text_block(texts)
    parse = PrefixFreeParser(20, 6).parse(
        np.frombuffer(block.data, np.uint8), block.bounds
    )
    positions = np.arange(len(block.data))
    order = np.lexsort(parse.sort_keys(positions)[::-1])
    doc_ends = block.bounds[block.document_at(positions) + 1]
    suffixes = [block.data[pos : doc_ends[pos]] for pos in order]
    assert suffixes == sorted(suffixes)


@pytest.mark.parametrize("phrase", [2, 8, 1000])
def test_duplicate_windows_share_a_key_and_are_detected_per_key(phrase):
    rng = random.Random(phrase)
    parser = PrefixFreeParser(24, phrase)
    source = "".join(
        rng.choice(["a", "ab", "abc", "xyzw"]) * rng.randint(1, 12) for _ in range(60)
    )
    block = make_text_block(
        [generate_overlapping_text(rng, source, 24) for _ in range(80)]
    )
    keys, fields = parser.stretches(block)
    starts = block.bounds[fields["doc_id"]] + fields["start"]
    seen_windows = Counter()
    for key in np.unique(keys):
        key_spans = zip(starts[keys == key], fields["length"][keys == key])
        parts = [block.data[start : start + length] for start, length in key_spans]
        counts = Counter(
            part[pos : pos + 24] for part in parts for pos in range(len(part) - 23)
        )
        assert seen_windows.keys().isdisjoint(counts)
        seen_windows += counts
        data = b"".join(parts)
        repeat_starts = parser.repeated_starts(
            np.frombuffer(data, np.uint8), lengths_to_offsets([*map(len, parts)])
        )
        expected_repeats = {
            window: count for window, count in counts.items() if count > 1
        }
        assert (
            Counter(data[pos : pos + 24] for pos in repeat_starts) == expected_repeats
        )
    assert seen_windows.total() == np.maximum(np.diff(block.bounds) - 23, 0).sum()


@pytest.mark.parametrize(
    "window, phrase, shard", [(400, 64, 6000), (24, 8, 40), (30, 100, 5)]
)
def test_remove_repeats_matches_brute_force(
    spark, no_broadcasts, window, phrase, shard
):
    rng = random.Random(window)
    source, passage = (
        generate_text(rng, 8 * window),
        generate_text(rng, window).encode()[: window - 1],
    )
    passage = passage.decode(errors="ignore")
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            "x" * window,
            "y" * (window + 1),
            "\x00" * 3 * window,
            "né" * window,
        ]
        + [generate_overlapping_text(rng, source, window) for _ in range(30)]
        + [generate_text(rng, 3) + passage + generate_text(rng, 3) for _ in range(60)]
        + [generate_text(rng, window // 2)] * 40
        + [generate_text(rng, 50 * window) + source[: 2 * window]]
    )
    result_df = remove_repeats(frame(spark, texts), window, phrase, shard)
    assert collect_by_id(result_df) == brute_force_dedup(texts, window)


@pytest.mark.parametrize(
    "size, phrase, shard", [(51, 16, 3000), (51, 10, 6000), (4, 12, 5)]
)
def test_remove_passages_matches_brute_force(spark, no_broadcasts, size, phrase, shard):
    rng = random.Random(size)
    source, long_passage, short_passage = (
        generate_text(rng, count) for count in (30 * size, size, size - 1)
    )
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, "x " * size, "y " * (size + 1), "né \x00 " * 3 * size]
        + [generate_overlapping_text(rng, source, 8 * size) for _ in range(30)]
        + [
            f"{generate_text(rng, 3)} {passage} {generate_text(rng, 3)}"
            for passage in [long_passage, short_passage] * 60
        ]
        + [long_passage.replace(" ", "\r\n\t"), long_passage.encode().upper().decode()]
        + [generate_text(rng, 2 * size)] * 40
        + [f"{'z' * BLOCK_BYTES} {long_passage}"]
    )
    result_df = remove_passages(frame(spark, texts), size, phrase, shard)
    assert collect_by_id(result_df) == brute_force_dedup_by_words(texts, size)


def test_query_reports_passages_over_50_words_but_under_400_bytes(spark, tmp_path):
    long_passage = " ".join(map(str, range(100, 151)))
    short_passage = " ".join(map(str, range(200, 250)))
    texts = {
        1: f"a {long_passage} b",
        2: f"c d {long_passage}",
        3: f"e {short_passage} f",
        4: f"g {short_passage} h",
    }
    frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_by_id(queries.repeated_strings(spark, str(tmp_path))).values()
    assert {
        row.doc_id: (row.n_removed, row.n_passage_bytes, row.n_passages) for row in rows
    } == {
        1: (0, 203, 1),
        2: (0, 203, 1),
        3: (0, 0, 0),
        4: (0, 0, 0),
    }


def test_query_matches_brute_force(spark, small_data):
    texts = read_column(small_data, "documents", "text")
    expected = brute_force_dedup(texts, 400).values()
    passage_stats = {
        doc_id: (n_removed, len(spans))
        for doc_id, _, n_removed, spans, _ in brute_force_dedup_by_words(
            texts, 51
        ).values()
    }
    assert collect_by_id(queries.repeated_strings(spark, small_data)) == {
        doc_id: (
            doc_id,
            size,
            n_removed,
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        + passage_stats[doc_id]
        for doc_id, size, n_removed, spans, deduped in expected
    }
