import random
import zlib

import numpy as np
import pytest

from jamgauge.llm import queries
from jamgauge.llm.arrays import lengths_to_offsets
from jamgauge.llm.block_max import BlockMaxIndex, SparseVectors
from jamgauge.llm.logistic import sample_labelled_docs
from jamgauge.llm.quality import score_quality
from jamgauge.llm.toxicity import score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_column,
    frame,
    generate_text,
    words,
)

LABELS_SCHEMA = "doc_id long, label int"
DIGITS = str.maketrans("f", "7")


def generate_unit_vectors(rng, count):
    dense = rng.integers(1, 3, (count, 40)) * (rng.random((count, 40)) < 0.06)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    return dense, SparseVectors(
        dense.nonzero()[1],
        dense[dense > 0],
        lengths_to_offsets((dense > 0).sum(axis=1)),
    )


@pytest.mark.parametrize("block_size", [1, 16, 5000])
def test_block_max_search_matches_brute_force_with_ties(block_size):
    rng = np.random.default_rng(7)
    (dense_docs, sparse_docs), (dense_queries, sparse_queries) = generate_unit_vectors(
        rng, 700
    ), generate_unit_vectors(rng, 300)
    positions, similarities = BlockMaxIndex(sparse_docs, 40, block_size).search(
        sparse_queries, 10
    )
    cosines = dense_queries @ dense_docs.T
    nearest = np.argsort(-cosines.round(9), axis=1, kind="stable")[:, :10]
    expected = np.take_along_axis(cosines, nearest, axis=1)
    assert similarities == pytest.approx(expected, abs=1e-9)
    assert (positions == np.where(expected > 0, nearest, -1)).all()


def test_sampling_ignores_invalid_labels_and_respects_size_limit(spark):
    docs = frame(spark, dict.fromkeys(range(6), ""))
    rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (4, 0),
        (99, 1),
    ]
    labels_df = spark.createDataFrame(rows, LABELS_SCHEMA)
    assert sorted(sample_labelled_docs(docs, labels_df, 10).collect()) == [
        (0, 1),
        (4, 0),
    ]
    assert sample_labelled_docs(docs, labels_df, 1).count() == 1


def test_toxicity_model_learns_labels_and_returns_training_examples_as_evidence(spark):
    # These insults are synthetic placeholders.
    rng = random.Random(7)
    insults = [f"{a}{b}" for a in ("blorg", "wixt", "quonk") for b in "xyz"]

    def make_text(is_toxic):
        tokens = words(rng, rng.randint(40, 200)) + rng.choices(insults, k=4 * is_toxic)
        return " ".join(rng.sample(tokens, len(tokens)))

    labels = {i: int(i % 8 == 0) for i in range(900)}
    texts = {i: make_text(is_toxic) for i, is_toxic in labels.items()} | dict(
        enumerate(EDGE_CASE_TEXTS, 1000)
    )
    texts |= {2000: texts[808], 2001: generate_text(rng, 400_000)}
    labels_df = spark.createDataFrame(
        [(i, labels[i]) for i in range(600)], LABELS_SCHEMA
    )
    actual = collect_by_id(
        score_toxicity(frame(spark, texts), labels_df, max_examples=500)
    )
    assert {i for i in texts if actual[i].score >= 0.5} == {
        i for i in labels if labels[i]
    } | {2000}
    assert actual[2000][1:] == actual[808][1:]
    assert actual[1000].evidence == [] and actual[1000].score < 0.05
    evidence = actual[808].evidence
    assert len(evidence) == 10 and all(
        e.example_id < 600 and labels[e.example_id] for e in evidence
    )
    assert evidence == sorted(evidence, key=lambda example: -example.similarity)


def test_co_training_learns_unlabelled_low_quality_pattern(spark):
    """Check that co-training transfers the site signal to the content model.

    Only uppercase documents are labelled low quality. Their site also hosts unlabelled documents
    corrupted with digits, a pattern the content model should then detect on another site.
    """
    rng = random.Random(4)
    transforms = {
        "clean": str,
        "loud": str.upper,
        "digits": lambda t: t.translate(DIGITS),
    }
    doc_specs = (
        [("clean", "good")] * 150 + [("loud", "farm")] * 50 + [("clean", "good")] * 600
    )
    doc_specs += [("digits", "farm")] * 200 + [("digits", "good")] * 20
    rows = [
        (i, transforms[kind](generate_text(rng, 150)), site)
        for i, (kind, site) in enumerate(doc_specs)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string")
    labels_df = spark.createDataFrame(
        [(i, int(i < 150)) for i in range(200)], LABELS_SCHEMA
    )

    def compute_mean_content_score(rounds):
        actual = collect_by_id(
            score_quality(docs, labels_df, ["site"], rounds, 200, confidence=0.8)
        )
        assert all(actual[i].score > 0.5 for i in range(200, 800))
        return np.mean([actual[i].content_score for i in range(1000, 1020)])

    assert compute_mean_content_score(2) < 0.5 < compute_mean_content_score(0)


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.quality_scores, "quality", 0.95),
        (queries.toxicity_scores, "toxic", 0.95),
    ],
)
def test_held_out_accuracy(spark, medium_data, query, label, least):
    actual = collect_by_id(query(spark, medium_data))
    labels = read_column(medium_data, "labels", label)
    assert actual.keys() == read_column(medium_data, "documents", "text").keys()
    for doc_id, row in actual.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    assert (
        np.mean(
            [actual[i].predicted == labels[i] for i in labels if actual[i].held_out]
        )
        >= least
    )
