"""Document quality classification with co-training (Blum and Mitchell, 1998).

One classifier uses content features: words, characters and repetition. The other uses only page
features: metadata such as source and language, size and line layout. In each round both score all
unlabelled documents, and each is retrained with the other's most confident pseudo-labels.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, exp, lit, pmod, xxhash64

from jamgauge.llm.arrays import (
    distinct_per_segment,
    from_binary,
    from_lists,
    segment_sums,
    to_binary,
)
from jamgauge.llm.logistic import LogisticModel, calibrate, fit, sample_labelled_docs
from jamgauge.llm.staging import stage_lookup_table, workspace
from jamgauge.llm.texts import NON_SPACE, TextBlock, documents, iter_text_blocks
from jamgauge.sources.scratch import materialize

_WORD_BUCKETS, _METADATA_BUCKETS = 96, 64
# Each ASCII character has its own class; all other bytes share one.
_BYTE_CLASSES = bytes(min(byte, 128) for byte in range(256))
_NON_NEWLINE_TABLE = bytes(byte != ord("\n") for byte in range(256))
_SENTENCE_END_TABLE = bytes(byte in b".!?" for byte in range(256))
_LINE_LENGTH_CLASSES = 14
_WORD_LENGTH_CLASSES = 16

_FEATURE_DIMS = {
    "content": _WORD_BUCKETS + 129 + 3,
    "page": _METADATA_BUCKETS + _LINE_LENGTH_CLASSES + _WORD_LENGTH_CLASSES + 3,
}
_OTHER_VIEW = {"content": "page", "page": "content"}
_CALIBRATION_MODULUS = 4
_PSEUDO_LABEL_WEIGHT = 0.5
_L2_PENALTY = 0.02


def _compute_histograms(
    classes: np.ndarray, bounds: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return the square roots of each document's class proportions: a unit vector, or all zeros."""
    lengths = np.diff(bounds)
    flat_indices = np.repeat(np.arange(len(lengths)) * n_bins, lengths) + classes
    counts = np.bincount(flat_indices, minlength=len(lengths) * n_bins).reshape(
        -1, n_bins
    )
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None])


def _extract_content_features(block: TextBlock) -> np.ndarray:
    words, bounds = block.word_hashes(NON_SPACE)
    n_words = np.maximum(np.diff(bounds), 1)
    _, counts, distinct_bounds = distinct_per_segment(words, bounds)
    repeats_previous = np.append(words == np.roll(words, 1), False)
    repeats_previous[bounds] = False
    return np.column_stack(
        [
            _compute_histograms(
                (words % np.uint64(_WORD_BUCKETS)).view(np.int64), bounds, _WORD_BUCKETS
            ),
            _compute_histograms(block.lookup(_BYTE_CLASSES), block.bounds, 129),
            np.diff(distinct_bounds) / n_words,
            np.sqrt(segment_sums(counts * (counts - 1), distinct_bounds)) / n_words,
            np.sqrt(segment_sums(repeats_previous, bounds) / n_words),
        ]
    )


def _extract_page_features(block: TextBlock, metadata: pa.Array) -> np.ndarray:
    """Extract metadata and layout features, which don't depend on which words the text contains."""
    lines = block.words(_NON_NEWLINE_TABLE)
    words = block.words(NON_SPACE)
    n_lines = np.diff(lines.bounds)
    line_lengths = (
        np.minimum(np.frexp(lines.stops - lines.starts)[1], _LINE_LENGTH_CLASSES) - 1
    )
    word_lengths = np.minimum(words.stops - words.starts, _WORD_LENGTH_CLASSES) - 1
    ends_sentence = block.lookup(_SENTENCE_END_TABLE, bool)[lines.stops - 1]
    return np.column_stack(
        [
            _compute_histograms(*from_lists(metadata), _METADATA_BUCKETS),
            _compute_histograms(line_lengths, lines.bounds, _LINE_LENGTH_CLASSES),
            _compute_histograms(word_lengths, words.bounds, _WORD_LENGTH_CLASSES),
            np.log1p(np.diff(block.bounds)) / 10,
            np.log1p(n_lines) / 5,
            segment_sums(ends_sentence, lines.bounds) / np.maximum(n_lines, 1),
        ]
    )


def _build_feature_views(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Return doc_id and the feature vectors of both views, packed as float16."""

    def pack_features(view: np.ndarray) -> pa.Array:
        return to_binary(
            view.astype(np.float16).ravel(), np.arange(len(view) + 1) * view.shape[1]
        )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for block in iter_text_blocks([batch]):
                page = _extract_page_features(
                    block, batch["metadata"].slice(offset, len(block.ids))
                )
                offset += len(block.ids)
                views = {
                    "content": pack_features(_extract_content_features(block)),
                    "page": pack_features(page),
                }
                yield pa.record_batch({"doc_id": block.ids, **views})

    buckets = [
        pmod(xxhash64(lit(name), name), lit(_METADATA_BUCKETS)) for name in metadata
    ]
    with_metadata = documents(
        docs, array(*buckets).cast("array<long>").alias("metadata")
    )
    return with_metadata.mapInArrow(
        extract_features, "doc_id long, content binary, page binary"
    )


def _unpack_features(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    return (
        from_binary(rows[view], np.float16)[0]
        .reshape(-1, _FEATURE_DIMS[view])
        .astype(np.float32)
    )


class _LabelledExamples(NamedTuple):
    """Labelled rows from `_build_feature_views`, split into training and calibration sets."""

    training: pa.Table
    calibration: pa.Table

    @classmethod
    def split(cls, rows: pa.Table) -> _LabelledExamples:
        is_calibration = (
            np.random.default_rng(0).permutation(len(rows)) % _CALIBRATION_MODULUS == 0
        )
        return cls(rows.filter(~is_calibration), rows.filter(is_calibration))

    def classifier(
        self, view: str, pseudo_labelled: pa.Table | None = None
    ) -> LogisticModel:
        """Fit the classifier for one view and apply its calibration to the coefficients.

        The `pseudo_labelled` rows are used in both steps, or calibration would undo their effect.
        """
        datasets = (
            [self] if pseudo_labelled is None else [self, self.split(pseudo_labelled)]
        )

        def stack_examples(tables: Sequence[pa.Table]) -> tuple[np.ndarray, np.ndarray]:
            labels = np.concatenate([rows["label"].to_numpy() for rows in tables])
            return np.vstack([_unpack_features(rows, view) for rows in tables]), labels

        (features, labels), (calib_features, calib_labels) = map(
            stack_examples, zip(*datasets)
        )
        weights = np.where(
            np.arange(len(labels)) < len(self.training), 1, _PSEUDO_LABEL_WEIGHT
        )
        uncalibrated = fit(features, labels, _L2_PENALTY, weights)
        (slope,), shift = calibrate(
            uncalibrated.log_odds(calib_features)[:, None], calib_labels
        )
        return LogisticModel(
            slope * uncalibrated.weights, slope * uncalibrated.intercept + shift
        )

    def combination(self, classifiers: dict[str, LogisticModel]) -> LogisticModel:
        scores = [
            c.log_odds(_unpack_features(self.calibration, view))
            for view, c in classifiers.items()
        ]
        return calibrate(np.column_stack(scores), self.calibration["label"].to_numpy())


def _predict_log_odds(
    views: DataFrame, classifiers: dict[str, LogisticModel]
) -> DataFrame:
    """Return doc_id and one column per view with its calibrated log odds of good quality."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            log_odds = {
                view: c.log_odds(_unpack_features(rows, view))
                for view, c in classifiers.items()
            }
            yield pa.record_batch({"doc_id": rows["doc_id"], **log_odds})

    return views.mapInArrow(predict_batches, "doc_id long, content double, page double")


def _select_pseudo_labels(
    scored: DataFrame, quotas: dict[int, int], confidence: float
) -> DataFrame:
    """Return doc_id, teacher and label for each view's most confident predictions per class."""
    selected = None
    for view in _FEATURE_DIMS:
        for label, quota in quotas.items():
            log_odds = col(view) if label else -col(view)
            confident = scored.filter(
                log_odds >= float(np.log(confidence / (1 - confidence)))
            )
            top = confident.orderBy(log_odds.desc(), "doc_id").limit(quota)
            top = top.select(
                "doc_id", lit(view).alias("teacher"), lit(label).alias("label")
            )
            selected = top if selected is None else selected.union(top)
    return selected


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rounds: int = 3,
    labels_per_round: int = 1000,
    confidence: float = 0.9,
    max_examples: int = 20_000,
) -> DataFrame:
    """Return doc_id, `score` (probability of label 1), content_score and page_score per document.

    `labels` has doc_id and label (0 or 1); see `sample_labelled_docs` for edge cases. `metadata`
    lists the categorical columns of the page view, where null is its own category. The classifiers
    are fitted on up to `max_examples` labelled rows. In round r, each view pseudo-labels its top
    r * `labels_per_round` documents by confidence from the whole unlabelled corpus, following the
    class distribution of the true labels. Predictions must meet the `confidence` threshold, and
    ties go to the smaller id. A final logistic regression combines the calibrated views.

    Null and empty texts are scored like any other. Without labels, all scores are 0.5. Id edge
    cases, extra columns and empty tables follow the package conventions.
    """
    with workspace(docs.sparkSession, "quality") as result:
        views = materialize(_build_feature_views(docs, metadata), "views")
        sample = stage_lookup_table(
            sample_labelled_docs(views, labels, max_examples), "sample"
        )
        labelled_rows = views.join(sample, "doc_id").toArrow().sort_by("doc_id")
        examples = _LabelledExamples.split(labelled_rows)
        positive_rate = (labelled_rows["label"].to_numpy().sum() + 1) / (
            len(labelled_rows) + 2
        )
        labelled_ids = (
            labels.filter(col("label").isNotNull()).select("doc_id").distinct()
        )

        classifiers = {view: examples.classifier(view) for view in _FEATURE_DIMS}
        for quota in range(
            labels_per_round, (rounds + 1) * labels_per_round, labels_per_round
        ):
            scored = _predict_log_odds(views, classifiers).join(
                labelled_ids, "doc_id", "anti"
            )
            quotas = {
                1: round(quota * positive_rate),
                0: round(quota * (1 - positive_rate)),
            }
            pseudo_labels = _select_pseudo_labels(
                materialize(scored, "judged"), quotas, confidence
            )
            pseudo_labelled = (
                views.join(broadcast(pseudo_labels), "doc_id")
                .toArrow()
                .sort_by("doc_id")
            )
            teacher = pseudo_labelled["teacher"].to_numpy()
            classifiers = {
                view: examples.classifier(
                    view, pseudo_labelled.filter(teacher == other_view)
                )
                for view, other_view in _OTHER_VIEW.items()
            }

        weights, intercept = examples.combination(classifiers)
        combined = (
            sum(float(w) * col(view) for w, view in zip(weights, _FEATURE_DIMS))
            + intercept
        )
        log_odds = {"score": combined} | {
            f"{view}_score": col(view) for view in _FEATURE_DIMS
        }
        scores = [
            (1 / (1 + exp(-logit))).alias(name) for name, logit in log_odds.items()
        ]
        return result(_predict_log_odds(views, classifiers).select("doc_id", *scores))
