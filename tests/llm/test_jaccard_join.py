import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from jamgauge.llm import queries
from jamgauge.llm.jaccard_join import near_duplicate_pairs, near_duplicates
from jamgauge.llm.partenum import SignatureScheme
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_text_block,
    collect_by_id,
    read_column,
    frame,
    assign_doc_ids,
    words,
)


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return {tuple(tokens[start : start + width]) for start in starts}


def links(shingle_sets, threshold):
    return [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        >= threshold
    ]


def brute_force_jaccard_clusters(texts, width, threshold):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in links(shingle_sets, threshold):
        if clusters[a] is not clusters[b]:
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in shingle_sets
    }


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for _ in range(num_edits):
        start = rng.randrange(len(tokens) + 1)
        tokens[start : start + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
    return tokens


def generate_near_duplicate_chains(rng):
    """Yield texts of varying lengths, editing earlier ones to form long near-duplicate chains."""
    for size in (1, 2, 4, 5, 7, 9, 12, 20, 33, 36, 68, 130, 260):
        variants = [words(rng, size)]
        for _ in range(20):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants[-3:]), rng.randint(0, 1 + size // 25)
                )
            )
        yield from map(" ".join, variants)


@pytest.mark.parametrize("threshold", [*map(Fraction, ("1/3", "3/4", "9/10", "1"))])
@pytest.mark.parametrize("width", [1, 5])
def test_similar_sets_meet_minimum_signature_overlap(width, threshold):
    texts = [
        text
        for seed in range(3)
        for text in generate_near_duplicate_chains(random.Random(seed))
    ]
    scheme = SignatureScheme(width, threshold)
    signatures = scheme.signatures(*scheme.sets(make_text_block(texts)))
    index_by_doc_band = {
        key: i for i, key in enumerate(zip(signatures.doc, signatures.band))
    }
    keys = np.split(signatures.keys, np.cumsum(signatures.counts))
    shingle_sets = dict(enumerate(shingles(text, width) for text in texts))
    for pair in links(shingle_sets, threshold):
        band = (min(len(shingle_sets[i]) for i in pair) - 1).bit_length()
        a, b = (index_by_doc_band[i, band] for i in pair)
        assert len(np.intersect1d(keys[a], keys[b])) >= signatures.shared[[a, b]].max()


@pytest.mark.parametrize("width, threshold", [(5, Fraction(3, 4)), (2, Fraction(4, 5))])
def test_matches_brute_force(spark, no_broadcasts, width, threshold):
    rng = random.Random(width)
    passage = words(rng, 70)
    long_doc = words(rng, 40_000)
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *generate_near_duplicate_chains(rng),
            " ".join(long_doc),
            " ".join(apply_random_edits(rng, long_doc, 500)),
        ]
        + [
            " ".join(apply_random_edits(rng, passage, rng.randint(1, 4)))
            for _ in range(150)
        ]
        + [" ".join(passage + words(rng, rng.randint(5, 40))) for _ in range(100)]
        + ["One and\tthe SAME", "one and the same\n"] * 100
    )
    result_df = near_duplicates(
        frame(spark, texts), width, float(threshold), tile_shingles=2000
    )
    assert collect_by_id(result_df) == brute_force_jaccard_clusters(
        texts, width, threshold
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = {
        1: "a b c d e f g",
        2: "a b c d e f g h",
        3: "s t u v w x",
        4: "s t u v w x y",
    }
    result_df = near_duplicates(frame(spark, texts))
    assert sorted(result_df.collect()) == [(1, 3, 1), (2, 4, 1), (3, 2, 3), (4, 3, 4)]


def test_query_matches_brute_force(spark, small_data):
    expected = brute_force_jaccard_clusters(
        read_column(small_data, "documents", "text"), 5, Fraction(3, 4)
    )
    assert collect_by_id(queries.query_near_duplicates(spark, small_data)) == expected


def test_returns_each_similar_pair_of_distinct_sets_once(spark):
    rng = random.Random(9)
    base_tokens = words(rng, 80)
    variants = [" ".join(apply_random_edits(rng, base_tokens, 1)) for _ in range(40)]
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *generate_near_duplicate_chains(rng), *variants]
    )
    shingle_sets = {i: frozenset(shingles(texts[i], 5)) for i in sorted(texts)}
    canonical_ids = {}
    membership = {
        i: canonical_ids.setdefault(shingle_set, i) if shingle_set else i
        for i, shingle_set in shingle_sets.items()
    }
    expected = links(
        {i: shingle_set for shingle_set, i in canonical_ids.items()}, Fraction(3, 4)
    )
    actual = near_duplicate_pairs(frame(spark, texts), tile_shingles=1000)
    assert len(expected) > 500 and sorted(actual.links.collect()) == expected
    assert sorted(actual.membership.collect()) == list(membership.items())
