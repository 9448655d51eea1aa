"""Score documents with a language model from `pitman_yor`.

Bigrams are shuffled to the model's grid cells, then the partial sums are aggregated by document.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, zeroifnull

from jamgauge.llm.arrays import from_binary, mix64
from jamgauge.llm.exchange import PACKED_BUCKETS_SCHEMA, pack_buckets
from jamgauge.llm.pitman_yor import (
    PitmanYorModel,
    SweepParams,
    encode_bigram_ids,
    hash_tokens,
)
from jamgauge.llm.staging import PortableBroadcast, workspace
from jamgauge.llm.texts import TextBlock, documents, map_blocks, count_text_bytes
from jamgauge.llm.word_grid import Arrays, from_rows, filter_by_name, apply_per_bucket
from jamgauge.sources.scratch import materialize

_TOKEN_DTYPE = np.dtype([("context", "i8"), ("word", "i8"), ("doc_id", "i8")])
_PARTIAL_SUM_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("n_tokens", "i4"),
        ("n_known", "i4"),
        ("base_score", "i8"),
        ("score", "i8"),
    ]
)
_SUMS_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score long, score long"
# Sum log probabilities in fixed point so the result doesn't depend on aggregation order.
_FIXED_POINT_SCALE = 2.0**32
_TOKEN_BATCH_SIZE = 250_000
_BYTES_PER_TOKEN = 6


class _ModelCell:
    """A model cell with its context and word slices. Index -1 marks values unseen in training."""

    def __init__(self, arrays: Arrays) -> None:
        self._arrays = defaultdict(lambda: np.zeros(0, np.int64), arrays)
        self._contexts = pd.Index(self._arrays["context hashes"])
        self._words = pd.Index(self._arrays["word hashes"])
        self._pairs = pd.Index(np.cumsum(self._arrays.pop("pairs", []), dtype=np.int64))
        repeated = self._arrays["customers"] > 1
        self._seat = np.append(
            np.where(repeated, np.cumsum(repeated) - 1, -1), -1
        ).astype(np.int32)

    def _at(self, name: str, indices: np.ndarray) -> np.ndarray:
        values = self._arrays[name]
        return np.append(values, values.dtype.type(0)).take(indices)

    def predict(
        self, tokens: np.ndarray, samples: list[SweepParams]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's training count and its probability averaged over the samples."""
        context_idx = self._contexts.get_indexer(tokens["context"])
        word_idx = self._words.get_indexer(tokens["word"])
        bigram_ids = encode_bigram_ids(context_idx, word_idx, len(self._words))
        bigram_idx = self._pairs.get_indexer(
            np.where((context_idx >= 0) & (word_idx >= 0), bigram_ids, -1)
        )
        customers = self._at("customers", bigram_idx)
        context_counts = self._at("context counts", context_idx)
        seats_idx = self._seat[bigram_idx]
        prob_sum = np.zeros(len(tokens))
        for sweep in samples:
            (discount, strength), n = sweep.contexts, sweep.number
            parent_prob = sweep.parent_probability(
                self._at(f"word parent customers {n}", word_idx),
                self._at(f"word parent tables {n}", word_idx),
            )
            tables = self._at(f"seats {n}", seats_idx) + (customers == 1)
            backoff_weight = strength + discount * self._at(
                f"context tables {n}", context_idx
            )
            prob_sum += (
                customers - discount * tables + backoff_weight * parent_prob
            ) / (strength + context_counts)
        return self._at("word counts", word_idx), prob_sum / len(samples)


def _sum_token_scores(
    cell: _ModelCell, tokens: np.ndarray, samples: list[SweepParams]
) -> pd.DataFrame:
    counts, probability = cell.predict(tokens, samples)
    unigram_prob = (counts + 1.0) / (samples[0].tokens + samples[0].vocabulary + 1)
    metrics = {
        "n_tokens": 1,
        "n_known": counts > 0,
        "base_score": np.rint(np.log10(unigram_prob) * _FIXED_POINT_SCALE),
        "score": np.rint(np.log10(probability) * _FIXED_POINT_SCALE),
    }
    return (
        pd.DataFrame(metrics)
        .astype(np.int64)
        .groupby(tokens["doc_id"], sort=False)
        .sum()
    )


def _compute_replica_counts(
    model: PitmanYorModel, input_bytes: int, tokens_per_task: int
) -> np.ndarray:
    """Estimate how many tasks each cell needs from its share of the training tokens."""

    def count_tokens(cell: int, arrays: Arrays) -> pa.Table:
        return pa.table(
            {"cell": [cell], "n": [arrays["customers"].sum(dtype=np.int64)]}
        )

    sizes = apply_per_bucket(
        [filter_by_name(model.cells, "customers")], count_tokens, "cell long, n long"
    ).toArrow()
    train_tokens = (
        np.bincount(sizes["cell"].to_numpy(), sizes["n"].to_numpy(), model.grid.side**2)
        + 1.0
    )
    expected_tokens = (
        train_tokens
        * input_bytes
        / (model.text_bytes + _BYTES_PER_TOKEN * len(train_tokens))
    )
    return (expected_tokens // tokens_per_task).astype(np.int64) + 1


def _replicate_model(model: PitmanYorModel, replicas: np.ndarray) -> DataFrame:
    """Replicate each cell's arrays and slices. Replica r goes to bucket cell + r * n_cells."""
    contexts = model.slices.where(~col("name").startswith("parent"))
    words = model.slices.where(~col("name").startswith("tables"))
    model_df = model.cells.union(model.grid.to_cells(contexts, "context"))
    model_df = model_df.union(model.grid.to_cells(words, "word"))
    hot_cells = np.flatnonzero(replicas > 1)
    extra_replicas = pa.table({"bucket": hot_cells, "more": replicas[hot_cells] - 1})
    hot_cells = model_df.sparkSession.createDataFrame(extra_replicas)
    replica = explode(sequence(lit(0), zeroifnull("more")))
    replicated_df = model_df.join(hot_cells, "bucket", "left").withColumn(
        "replica", replica
    )
    bucket = col("bucket") + col("replica") * len(replicas)
    return replicated_df.select(bucket.alias("bucket"), "name", "records")


def _compute_partial_sums(
    docs: DataFrame,
    model_df: DataFrame,
    model: PitmanYorModel,
    replicas: PortableBroadcast,
    wave: int,
) -> DataFrame:
    """Compute per-document partial sums for the cells in one wave.

    A large grid produces nearly one partial sum per token, so the sums are also packed for shuffling.
    """
    grid, samples = model.grid, model.samples

    def partition_tokens(block: TextBlock) -> dict:
        contexts, words, offsets = hash_tokens(block)
        cells = grid.cell_of(contexts, words)
        selected = np.flatnonzero(cells % grid.waves == wave)
        cells = cells[selected]
        lengths = np.diff(np.searchsorted(selected, offsets))
        salt = np.repeat((mix64(block.ids) >> np.uint64(32)).view(np.int64), lengths)
        buckets = cells + (salt * replicas.value[cells] >> 32) * grid.side**2
        doc_ids = np.repeat(block.ids, lengths)
        return pack_buckets(
            buckets,
            _TOKEN_DTYPE,
            context=contexts[selected],
            word=words[selected],
            doc_id=doc_ids,
        )

    def score_bucket(rows: pa.Table) -> pa.Table:
        cell = _ModelCell(from_rows(rows.drop_null(), widen=False))
        sums = []
        for batch in rows.to_batches():
            tokens, _ = from_binary(
                batch["records"].filter(batch["name"].is_null()), _TOKEN_DTYPE
            )
            chunks = np.array_split(tokens, len(tokens) // _TOKEN_BATCH_SIZE + 1)
            sums += [_sum_token_scores(cell, chunk, samples) for chunk in chunks]
        sums = pd.concat(sums)
        doc_buckets = mix64(sums.index.to_numpy()) % np.uint64(
            replicas.value.sum() // grid.waves
        )
        return pa.table(
            pack_buckets(doc_buckets, _PARTIAL_SUM_DTYPE, doc_id=sums.index, **sums)
        )

    def sum_by_document(rows: pa.Table) -> pa.Table:
        sums = pd.DataFrame(from_binary(rows["records"], _PARTIAL_SUM_DTYPE)[0]).astype(
            np.int64
        )
        return pa.Table.from_pandas(sums.groupby("doc_id").sum().reset_index())

    model_df = model_df.where(col("bucket") % grid.side**2 % grid.waves == wave)
    inputs = map_blocks(docs, partition_tokens, PACKED_BUCKETS_SCHEMA).unionByName(
        model_df, allowMissingColumns=True
    )
    packed_sums = inputs.groupBy("bucket").applyInArrow(
        score_bucket, PACKED_BUCKETS_SCHEMA
    )
    return packed_sums.groupBy("bucket").applyInArrow(sum_by_document, _SUMS_SCHEMA)


def _merge_partial_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy("doc_id").agg(
        *[F.sum(name).alias(name) for name in sums.columns[1:]]
    )


def score(
    docs: DataFrame, model: PitmanYorModel, tokens_per_task: int = 2_500_000
) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score, score and perplexity for each document.

    `score` is the text's log10 probability, with each token's predictive probability averaged over
    the model's samples. `base_score` is its log10 probability under a unigram model with add-one
    smoothing, and `n_known` counts the tokens seen in training. Null or empty text consists of the
    end token only.

    `tokens_per_task` affects only partitioning. See the package conventions for irregular ids,
    extra columns and empty tables.
    """
    docs, spark = documents(docs), docs.sparkSession
    replicas = _compute_replica_counts(model, count_text_bytes(docs), tokens_per_task)
    model_df = _replicate_model(model, replicas)
    replicas_bc = PortableBroadcast(spark, replicas)
    with workspace(spark, "perplexity") as finalize:
        wave_dfs = (
            _compute_partial_sums(docs, model_df, model, replicas_bc, n)
            for n in range(model.grid.waves)
        )
        sums = _merge_partial_sums(
            reduce(DataFrame.union, (materialize(df, "sums") for df in wave_dfs))
        )
        scores = sums.withColumns(
            {name: col(name) / _FIXED_POINT_SCALE for name in ("base_score", "score")}
        )
        return finalize(
            scores.withColumn("perplexity", F.pow(10, -scores.score / scores.n_tokens))
        )
