"""Toxicity scoring with a k-nearest-neighbour classifier.

With the full vocabulary, the nearest texts would be those on the same topic, toxic or not. As is
usual for kNN text classification (Yang and Pedersen, 1997), chi-square feature selection therefore
reduces the vocabulary to terms associated with the label (the `cues` column). Cosine similarities
in that feature space are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from jamgauge.llm.arrays import (
    lengths_to_offsets,
    distinct_per_segment,
    from_lists,
    hash_slices,
    lengths_to_segment_ids,
    to_lists,
)
from jamgauge.llm.block_max import BlockMaxIndex, SparseVectors
from jamgauge.llm.logistic import LogisticModel, calibrate, sample_labelled_docs
from jamgauge.llm.staging import PortableBroadcast, stage_lookup_table, workspace
from jamgauge.llm.texts import ALPHANUMERIC, TextBlock, documents, map_blocks
from jamgauge.sources.scratch import materialize

_STEM_BYTES = 4
_MIN_CHI_SQUARE = 20
_MIN_TOXIC_FRACTION = 0.7
_CALIBRATION_MODULUS = 4
# Weight of the non-toxic prior, which dominates the vote when all neighbours are distant.
_NON_TOXIC_PRIOR_WEIGHT = 0.25

_SCORES_SCHEMA = (
    "doc_id long, score double,"
    " evidence array<struct<example_id: long, label: int, similarity: double>>"
)


def _hash_terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each word and its stem, and the per-document offsets."""
    (starts, stops, offsets), data = block.words(ALPHANUMERIC), block.data.lower()
    stems = ~hash_slices(data, starts, np.minimum(stops, starts + _STEM_BYTES))
    terms = np.column_stack([hash_slices(data, starts, stops), stems])
    return terms.ravel().view(np.int64), 2 * offsets


def _deduplicate_examples(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return doc_id, text, label and digest, keeping the smallest id per (text, label) pair."""
    examples = docs.join(stage_lookup_table(sample, "sample"), "doc_id")
    deduplicated = examples.groupBy("text", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return deduplicated.withColumn("digest", xxhash64("text"))


def _select_feature_terms(examples: DataFrame, max_features: int) -> pd.Index:
    def count_doc_freqs(block: TextBlock) -> dict:
        terms, counts = np.unique(
            distinct_per_segment(*_hash_terms(block))[0], return_counts=True
        )
        return {"term": terms, "n": counts}

    class_counts = {0: 0, 1: 0} | dict(examples.groupBy("label").count().collect())
    if not class_counts[0] or not class_counts[1]:
        return pd.Index([], np.int64)
    non_toxic, toxic = (
        map_blocks(
            examples.where(col("label") == label), count_doc_freqs, "term long, n long"
        )
        for label in (0, 1)
    )
    counts = non_toxic.withColumn("toxic", lit(0)).union(
        toxic.withColumn("toxic", col("n"))
    )
    counts = counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    total = class_counts[0] + class_counts[1]
    n = col("n")
    toxic_rate = class_counts[1] / total
    variance = n * (1 - n / total) * toxic_rate * (1 - toxic_rate)
    chi_square = try_divide((col("toxic") - n * toxic_rate) ** 2, variance)
    is_predictive = (chi_square >= _MIN_CHI_SQUARE) & (
        col("toxic") >= _MIN_TOXIC_FRACTION * n
    )
    top_terms = (
        counts.where(is_predictive)
        .orderBy(chi_square.desc(), "term")
        .limit(max_features)
    )
    return pd.Index(top_terms.toArrow()["term"].to_numpy())


def _count_feature_terms(docs: DataFrame, vocabulary: pd.Index) -> DataFrame:
    """Return doc_id, feature ids (`cues`), their `counts` and their `share` of the doc's terms."""

    def count_terms(block: TextBlock) -> dict:
        terms, offsets = _hash_terms(block)
        feature_ids = vocabulary.get_indexer(terms).astype(np.int32)
        match_idx = np.flatnonzero(feature_ids >= 0)
        match_offsets = np.searchsorted(match_idx, offsets)
        distinct_ids, counts, feature_offsets = distinct_per_segment(
            feature_ids[match_idx], match_offsets
        )
        return {
            "doc_id": block.ids,
            "cues": to_lists(distinct_ids, feature_offsets),
            "counts": to_lists(counts, feature_offsets),
            "share": np.diff(match_offsets) / np.maximum(np.diff(offsets), 1),
        }

    return map_blocks(
        docs,
        count_terms,
        "doc_id long, cues array<int>, counts array<long>, share double",
    )


def _compute_idf(term_counts: DataFrame, n_features: int) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each feature over the whole corpus."""
    doc_counts = (
        term_counts.select(explode("cues").alias("cue"))
        .groupBy("cue")
        .count()
        .toArrow()
    )
    doc_freq = np.bincount(
        doc_counts["cue"].to_numpy(), doc_counts["count"].to_numpy(), n_features
    )
    return 1 + np.log((1 + term_counts.count()) / (1 + doc_freq))


def _build_tfidf_vectors(
    rows: pa.Table | pa.RecordBatch, idf: np.ndarray
) -> SparseVectors:
    (feature_ids, offsets), (counts, _) = from_lists(rows["cues"]), from_lists(
        rows["counts"]
    )
    weights = (1 + np.log(counts)) * idf[feature_ids]
    row_idx = lengths_to_segment_ids(np.diff(offsets))
    return SparseVectors(
        feature_ids,
        weights / np.sqrt(np.bincount(row_idx, weights**2))[row_idx],
        offsets,
    )


class _KnnClassifier(NamedTuple):
    """An index of labelled examples. `ids` and `labels` end with a "no neighbour" sentinel."""

    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    idf: np.ndarray

    def nearest(
        self, rows: pa.Table | pa.RecordBatch, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.index.search(_build_tfidf_vectors(rows, self.idf), k)

    def votes(
        self, neighbour_idx: np.ndarray, similarity: np.ndarray, coverage: np.ndarray
    ) -> np.ndarray:
        """Return the weighted toxic vote fraction, both raw and scaled by log feature coverage."""
        weight = similarity**2
        vote = (weight * self.labels[neighbour_idx]).sum(1) / (
            weight.sum(1) + _NON_TOXIC_PRIOR_WEIGHT
        )
        return np.column_stack([vote, vote * np.log(np.maximum(coverage, 1e-9))])


def _build_knn_index(examples: pa.Table, idf: np.ndarray) -> _KnnClassifier:
    """Index the examples, sorted by their top-ranked feature to tighten the block-max bounds."""
    feature_ids, offsets = from_lists(examples["cues"])
    non_empty = np.flatnonzero(np.diff(offsets))
    sorted_examples = examples.take(
        non_empty[np.argsort(feature_ids[offsets[non_empty]], kind="stable")]
    )
    ids, labels = (
        np.append(sorted_examples[name].to_numpy(), 0) for name in ("doc_id", "label")
    )
    index = BlockMaxIndex(_build_tfidf_vectors(sorted_examples, idf), len(idf))
    return _KnnClassifier(index, ids, labels.astype(np.int32), idf)


def _fit_calibration(knn: _KnnClassifier, examples: pa.Table, k: int) -> LogisticModel:
    """Fit Platt scaling on leave-one-out votes for examples held out from feature selection."""
    if not len(examples) or not len(knn.idf):
        return LogisticModel(np.zeros(2), -np.inf)
    neighbour_idx, similarity = knn.nearest(examples, k + 1)
    is_excluded = knn.ids[neighbour_idx] == examples["doc_id"].to_numpy()[:, None]
    is_excluded[:, -1] |= ~is_excluded.any(axis=1)
    votes = knn.votes(
        neighbour_idx, similarity * ~is_excluded, examples["share"].to_numpy()
    )
    return calibrate(votes, examples["label"].to_numpy())


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 10,
    max_examples: int = 20_000,
    max_features: int = 5_000,
) -> DataFrame:
    """Return doc_id, `score` (the probability of label 1) and `evidence` for every document.

    `labels` has doc_id and label (0 or 1); see `sample_labelled_docs` for invalid labels. Up to
    `max_examples` labelled texts are indexed. Terms are lowercased words and their first four
    bytes. Up to `max_features` terms are selected and weighted by 1 + ln(count) times their IDF
    over all documents. Neighbour votes are weighted by squared cosine similarity and converted to
    a probability by Platt scaling. Ties are broken by text hash, so scores don't depend on ids.

    `evidence` lists the neighbours, nearest first. A text with no feature terms, such as a null or
    empty one, has no evidence and is scored like the examples that have none. If there are too few
    examples to select any feature, all scores are 0. Null or duplicate ids, extra columns and
    empty tables follow the package conventions.
    """
    docs = documents(docs)
    is_calibration = pmod("digest", lit(_CALIBRATION_MODULUS)) == 0
    with workspace(docs.sparkSession, "toxicity") as save_result:
        examples = _deduplicate_examples(
            docs, sample_labelled_docs(docs, labels, max_examples)
        )
        examples = materialize(examples, "examples")
        vocabulary = _select_feature_terms(
            examples.where(~is_calibration), max_features
        )
        term_counts = materialize(_count_feature_terms(docs, vocabulary), "cue-counts")

        example_metadata = examples.drop("text").withColumn(
            "calibrates", is_calibration
        )
        labelled = term_counts.join(broadcast(example_metadata), "doc_id").toArrow()
        labelled = labelled.sort_by([("digest", "ascending"), ("label", "ascending")])
        knn = _build_knn_index(labelled, _compute_idf(term_counts, len(vocabulary)))
        calibration = _fit_calibration(
            knn, labelled.filter(labelled["calibrates"]), neighbours
        )
        broadcast_knn = PortableBroadcast(docs.sparkSession, knn)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _score_batch(batch, broadcast_knn.value, calibration, neighbours)

        return save_result(term_counts.mapInArrow(score_batches, _SCORES_SCHEMA))


def _score_batch(
    rows: pa.RecordBatch, knn: _KnnClassifier, calibration: LogisticModel, k: int
) -> pa.RecordBatch:
    neighbour_idx, similarity = knn.nearest(rows, k)
    is_match = neighbour_idx >= 0
    evidence = pa.StructArray.from_arrays(
        [
            knn.ids[neighbour_idx[is_match]],
            knn.labels[neighbour_idx[is_match]],
            similarity[is_match],
        ],
        ["example_id", "label", "similarity"],
    )
    votes = knn.votes(neighbour_idx, similarity, rows["share"].to_numpy())
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "score": calibration.probability(votes),
            "evidence": to_lists(evidence, lengths_to_offsets(is_match.sum(axis=1))),
        }
    )
