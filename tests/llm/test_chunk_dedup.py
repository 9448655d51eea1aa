import random
from collections import Counter
from itertools import pairwise

import numpy as np

from jamgauge.llm import exchange
from jamgauge.llm.chunk_dedup import (
    GEAR_TABLE,
    HASH_BITS,
    Chunker,
    dedupe_chunks,
    compute_gear_hashes,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text_block,
    collect_by_id,
    frame,
    assign_doc_ids,
    generate_text,
    mask_to_spans,
)


def chunks(text):
    block = make_text_block([text or ""])
    return [block.data[start:stop] for start, stop in pairwise(Chunker().bounds(block))]


def common_prefix_bytes(text, source, max_bytes):
    """Return the byte length of the longest common character prefix that fits in `max_bytes`."""
    size = 0
    for a, b in zip(text, source):
        if a != b or size + len(a.encode()) > max_bytes:
            break
        size += len(a.encode())
    return size


def find_duplicate_positions(data, first_occurrences, min_run):
    """Yield the byte positions covered by a document's duplicate chunk runs after match extension.

    `first_occurrences` maps each chunk seen so far to its source text and start offset, and is
    updated in place.
    """
    mask, chunk_spans, max_extension = [], [], Chunker().reach
    for chunk in chunks(data.decode()):
        start = len(mask)
        mask += [chunk in first_occurrences] * len(chunk)
        source, source_start = first_occurrences.setdefault(chunk, (data, start))
        chunk_spans.append((start, len(mask), (source, source_start - start)))
    runs = [
        (start, stop) for start, stop in mask_to_spans(mask) if stop - start >= min_run
    ]
    padded_runs = [(0, 0), *runs, (len(data), len(data))]
    for (_, prev_stop), (start, stop), (next_start, _) in zip(
        padded_runs, runs, padded_runs[2:]
    ):
        run_chunks = [chunk for chunk in chunk_spans if start <= chunk[0] < stop]
        aligned_bytes = Counter(
            alignment for lo, hi, alignment in run_chunks for _ in range(lo, hi)
        )
        max_aligned_bytes = max(aligned_bytes.values())
        for min_bytes in (0, min(min_run, max_aligned_bytes), max_aligned_bytes):
            anchors = [
                chunk for chunk in run_chunks if aligned_bytes[chunk[2]] >= min_bytes
            ]
            lo, _, (source, shift) = anchors[0]
            max_bytes = lo - start + min(max_extension, start - prev_stop)
            left_bytes = common_prefix_bytes(
                data[:lo].decode()[::-1], source[: lo + shift].decode()[::-1], max_bytes
            )
            _, hi, (source, shift) = anchors[-1]
            max_bytes = stop - hi + min(max_extension, next_start - stop)
            right_bytes = common_prefix_bytes(
                data[hi:].decode(), source[hi + shift :].decode(), max_bytes
            )
            yield from range(lo - left_bytes, hi + right_bytes)


def brute_force_dedup(texts, min_span, min_run=40):
    first_occurrences, result = {}, {}
    for doc_id in sorted(texts):
        data = bytearray((texts[doc_id] or "").encode())
        duplicate_positions = set(
            find_duplicate_positions(bytes(data), first_occurrences, min_run)
        )
        mask = [i in duplicate_positions for i in range(len(data))]
        spans = [
            (start, stop)
            for start, stop in mask_to_spans(mask)
            if stop - start >= min_span
        ]
        for start, stop in reversed(spans):
            del data[start:stop]
        result[doc_id] = (
            doc_id,
            len(mask),
            len(mask) - len(data),
            spans,
            data.decode(),
        )
    return result


def test_gear_hashes_match_rolling_hash_definition():
    data = random.Random(0).randbytes(300)
    expected = []
    h = 0
    for byte in data:
        expected.append(h := (2 * h + int(GEAR_TABLE[byte])) % 2**HASH_BITS)
    assert compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(random.Random(1), 3000)
    before = chunks(text)
    after = chunks(f"{text[:5000]}something new{text[5000:]}")
    assert len(before) > 400 and len(set(before) - set(after)) <= 3


def test_chunks_respect_size_limit_and_character_boundaries():
    for text in ("a" * 5000, "🙂" * 2000, "日本" * 1000):
        assert "".join(chunk.decode() for chunk in chunks(text)) == text
        assert max(map(len, chunks(text))) <= Chunker().max_bytes + 3


def test_matches_brute_force_and_finds_shifted_passages(spark, no_broadcasts):
    rng = random.Random(3)
    passage = generate_text(rng, 60)
    passage_doc_ids = range(10**6, 10**6 + 80)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            "z" * 3000,
            passage[::-1] * 3,
            *[generate_text(rng, 100)] * 40,
        ]
    )
    texts |= {
        i: f"{generate_text(rng, i % 50)} {passage} {generate_text(rng, 20)}"
        for i in passage_doc_ids
    }
    texts[-1000] = generate_text(rng, 400_000)
    actual = collect_by_id(dedupe_chunks(frame(spark, texts)))
    assert actual == brute_force_dedup(texts, 200)
    assert actual[-1000].n_removed == actual[passage_doc_ids[0]].n_removed == 0
    assert all(actual[i].n_removed >= len(passage) for i in passage_doc_ids[1:])


def test_removes_51_word_passages_at_exact_byte_boundaries(spark):
    rng, texts, expected = random.Random(4), {}, {}
    for i in range(200):
        passage = generate_text(rng, 51)
        head = generate_text(rng, i % 30)
        tail = generate_text(rng, i % 7)
        # The characters next to the passage differ between copies but share a UTF-8 byte.
        texts[i] = expected[i] = (
            f"{generate_text(rng, 20)}é{passage}é{generate_text(rng, 20)}"
        )
        texts[1000 + i], expected[1000 + i] = (
            f"{head}ĩ{passage}è{tail}",
            f"{head}ĩè{tail}",
        )
    actual = collect_by_id(dedupe_chunks(frame(spark, texts)))
    assert {doc_id: row.text for doc_id, row in actual.items()} == expected


def test_removes_full_passage_when_boundary_chunks_first_occur_in_unrelated_document(
    spark,
):
    rng, texts, expected = random.Random(6), {}, {}
    for i in range(60):
        passage = generate_text(rng, 51)
        head = generate_text(rng, i % 30)
        tail = generate_text(rng, i % 7)
        source, duplicate = (
            f"{generate_text(rng, 20)}é{passage}é{generate_text(rng, 20)}",
            f"{head}ĩ{passage}è{tail}",
        )
        shared_chunks = [
            chunk.decode() for chunk in chunks(duplicate) if chunk in chunks(source)
        ]
        for j, boundary_chunk in enumerate((shared_chunks[0], shared_chunks[-1])):
            left_context = duplicate[: duplicate.index(boundary_chunk)][-4:]
            candidates = (
                f"{generate_text(rng, 6)}#{left_context}{boundary_chunk}#{generate_text(rng, 6)}"
                for _ in range(300)
            )
            texts[2 * i + j] = next(
                (
                    text
                    for text in candidates
                    if boundary_chunk.encode() in chunks(text)
                ),
                "",
            )
        texts[1000 + i], texts[2000 + i], expected[2000 + i] = (
            source,
            duplicate,
            f"{head}ĩè{tail}",
        )
    assert sum(bool(texts[i]) for i in range(120)) > 100
    actual = collect_by_id(dedupe_chunks(frame(spark, texts)))
    assert [i for i, text in expected.items() if actual[i].text != text] == []


def test_skewed_chunks_keep_only_first_occurrence_across_buckets(spark, monkeypatch):
    for name, value in {
        "_SAMPLE_ONE_IN": 1,
        "_CROWDED_FROM": 20,
        "_BUCKET_BYTES": 20_000,
    }.items():
        monkeypatch.setattr(exchange, name, value)
    rng = random.Random(5)
    passage = generate_text(rng, 70)
    texts = assign_doc_ids(
        [
            f"{generate_text(rng, i % 9)} {passage} {generate_text(rng, i % 5)}"
            for i in range(300)
        ]
    )
    actual = collect_by_id(dedupe_chunks(frame(spark, texts)))
    assert actual == brute_force_dedup(texts, 200)
    assert [doc_id for doc_id, row in actual.items() if not row.n_removed] == [
        min(texts)
    ]
