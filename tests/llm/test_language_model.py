import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from jamgauge.llm import perplexity, pitman_yor, queries
from jamgauge.llm.seating import (
    STRENGTH_GRID,
    sample_table_counts,
    compute_strength_log_likelihood,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_column,
    frame,
    assign_doc_ids,
)

END = object()


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


def compute_expected_scores(texts, train_texts):
    """Return the expected (n_tokens, n_known, base_score) for each document."""
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total() + len(counts) + 1
    return {
        doc_id: (
            len(doc_tokens := tokens(text)),
            sum(token in counts for token in doc_tokens),
            pytest.approx(
                sum(math.log10((counts[token] + 1) / total) for token in doc_tokens),
                rel=1e-9,
            ),
        )
        for doc_id, text in texts.items()
    }


def table_count_distribution(num_customers, new_table_weight, discount):
    """Compute the Chinese restaurant process table count distribution, one customer at a time."""
    log_weights = np.array([-np.inf, 0.0])
    for num_seated in range(1, num_customers):
        existing_table = log_weights + np.log(
            num_seated - discount * np.arange(num_seated + 1)
        )
        new_table = log_weights + np.log(new_table_weight)
        log_weights = np.logaddexp(
            np.append(existing_table, -np.inf), np.append(-np.inf, new_table)
        )
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


@pytest.mark.parametrize("customers", [1, 2, 7, 256, 257, 3000])
@pytest.mark.parametrize("pull", [0.01, 1.5, 40, 900, 1e5])
def test_sampled_table_counts_match_exact_distribution(customers, pull):
    num_samples = 20_000
    rng = np.random.default_rng(0)
    table_counts = sample_table_counts(
        np.full(num_samples, customers), np.full(num_samples, pull), 0.7, rng
    )
    observed = np.bincount(table_counts, minlength=customers + 1) / num_samples
    cdf_error = np.abs(
        np.cumsum(observed - table_count_distribution(customers, pull, 0.7))
    )
    if customers <= 256:
        assert cdf_error.max() < 0.015
    else:
        assert cdf_error.sum() < 0.05 * table_counts.mean()


def test_maximum_likelihood_recovers_simulated_strength():
    rng = np.random.default_rng(1)
    table_counts = np.ones(500, np.int64)
    for num_seated in range(1, 300):
        table_counts += rng.random(500) < (16 + 0.5 * table_counts) / (16 + num_seated)
    assert (
        STRENGTH_GRID[
            compute_strength_log_likelihood(
                np.full(500, 300), table_counts, 0.5
            ).argmax()
        ]
        == 16
    )


def generate_markov_text(rng, length):
    """Generate text from a Markov chain in which each word strongly predicts the next."""
    states = [rng.randrange(30)]
    while len(states) < length:
        states.append(
            (states[-1] + 1) % 30 if rng.random() < 0.9 else rng.randrange(30)
        )
    return " ".join(f"W{state}" for state in states)


def test_trains_and_scores_model_partitioned_across_grid_cells(spark):
    rng = random.Random(6)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_markov_text(rng, 40) for _ in range(100)),
        generate_markov_text(rng, 20_000),
    ]
    model = pitman_yor.train(
        frame(spark, assign_doc_ids(train_texts)), 1, 2, cell_bytes=8000
    )
    assert model.grid.side == 4

    markov_text = generate_markov_text(rng, 500)
    shuffled_text = " ".join(rng.sample(markov_text.split(), 500))
    texts = dict(
        enumerate(
            [None, markov_text, shuffled_text, "w3 unseen words", *EDGE_CASE_TEXTS]
        )
    )
    actual = collect_by_id(
        perplexity.score(frame(spark, texts), model, tokens_per_task=30)
    )
    unigram_stats = {
        i: (row.n_tokens, row.n_known, row.base_score) for i, row in actual.items()
    }
    assert unigram_stats == compute_expected_scores(texts, train_texts)
    assert actual[1].perplexity < 2.5 and actual[2].perplexity > 100


def test_text_probabilities_sum_to_one(spark):
    train_texts = ["a", "", "", "a a", "", "", "a", "", ""] * 20
    model = pitman_yor.train(
        frame(spark, assign_doc_ids(train_texts)), 1, 2, cell_bytes=50
    )
    texts = ["", "a", "?", "a a", "a ?", "? a", "? ?"]
    actual = collect_by_id(
        perplexity.score(frame(spark, dict(enumerate(texts))), model)
    )
    empty_prob, *probs = (10 ** actual[i].score for i in range(len(texts)))
    # The one- and two-word probabilities define a geometric series over all non-empty texts.
    one_word_probs = np.array(probs[:2])
    two_word_probs = np.reshape(probs[2:], (2, 2))
    non_empty_probs = np.linalg.solve(
        np.eye(2) - two_word_probs / one_word_probs, one_word_probs
    )
    assert empty_prob + non_empty_probs.sum() == pytest.approx(1, abs=1e-8)


def test_query_counts_tokens_and_beats_unigram_baseline_on_held_out_texts(
    spark, medium_data
):
    texts = read_column(medium_data, "documents", "text")
    actual = collect_by_id(queries.query_log_probabilities(spark, medium_data))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    unigram_stats = {
        i: (row.n_tokens, row.n_known, row.base_score) for i, row in actual.items()
    }
    assert unigram_stats == compute_expected_scores(texts, train_texts)
    assert {i for i, row in actual.items() if row.held_out} == held_out_ids
    assert {row.train_tokens for row in actual.values()} == {
        sum(len(tokens(t)) for t in train_texts)
    }
    assert sum(actual[i].score - actual[i].base_score for i in held_out_ids) > 0
