"""Training a hierarchical Pitman-Yor language model (Teh, 2006) by Gibbs sampling.

Each word is the context of a restaurant whose customers are the tokens that follow it. Every table
there sends a customer to the parent restaurant that all contexts share, whose own parent is uniform
over the vocabulary and one unknown word. Every word and pair of the corpus is kept.

A sweep reseats all dishes in the cells of a `Grid`, adds up the tables for the slices, and reseats
the parent there. Only a few numbers per slice are collected. All draws are seeded by sweep and
place, so a task that is run again draws the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from jamgauge.llm.arrays import lengths_to_offsets, mix64, ranges, runs
from jamgauge.llm.exchange import PACKED_BUCKETS_SCHEMA, pack_buckets
from jamgauge.llm.seating import (
    STRENGTH_GRID,
    sample_strength,
    sample_table_counts,
    compute_strength_log_likelihood,
)
from jamgauge.llm.staging import frugal_steps
from jamgauge.llm.texts import (
    NON_SPACE,
    TextBlock,
    documents,
    map_blocks,
    count_text_bytes,
)
from jamgauge.llm.word_grid import (
    ARRAYS_SCHEMA,
    Arrays,
    Grid,
    from_rows,
    filter_by_name,
    apply_per_bucket,
    sum_counts_by_key,
    to_rows,
)
from jamgauge.sources.scratch import materialize

# End-of-text token, also used as the context of each text's first token.
END_TOKEN = 0

_UNIGRAM_DTYPE = np.dtype([("word", "i8"), ("count", "i8")])
_BIGRAM_DTYPE = np.dtype([("context", "i8"), ("word", "i8"), ("count", "i8")])
_AUXILIARY, _PARENT, _SEATS, _PARENT_SEATS, _STRENGTHS = range(5)

# These type hints make Spark pass each group as an iterator of batches instead of a single table.
_GroupKey = tuple[pa.Scalar, ...]
_Batches = Iterator[pa.RecordBatch]


class LevelParams(NamedTuple):
    discount: float
    strength: float


class SweepParams(NamedTuple):
    """Global parameters and totals after one Gibbs sweep."""

    seed: int
    number: int
    contexts: LevelParams
    parent: LevelParams
    parent_customers: int
    parent_tables: int
    vocabulary: int
    tokens: int
    # Values sampled for the next sweep: see `_sample_parent_weights` and `seating`.
    total_weight: float
    base_weight: float
    parent_pull: float

    def parent_probability(
        self, customers: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        discount, strength = self.parent
        base = (strength + discount * self.parent_tables) / (self.vocabulary + 1)
        return (customers - discount * tables + base) / (
            strength + self.parent_customers
        )


@dataclass(frozen=True)
class PitmanYorModel:
    """A trained model in `ARRAYS_SCHEMA` DataFrames. Numeric name suffixes identify the sweep.

    Each slice stores its sorted word `hashes`, their `counts`, the `tables` of their restaurants,
    and their `parent customers` and `parent tables`. Each cell stores `pairs` (sorted, delta-encoded
    ids from `encode_bigram_ids`), `customers` (bigram counts) and `seats` (table counts of the
    bigrams that occur more than once).
    """

    grid: Grid
    slices: DataFrame
    cells: DataFrame
    samples: list[SweepParams]
    text_bytes: int


def hash_tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the 63-bit context hashes, the token hashes and the per-document offsets."""
    words, word_offsets = block.word_hashes(NON_SPACE)
    offsets = lengths_to_offsets(np.diff(word_offsets) + 1)
    tokens = np.full(offsets[-1], END_TOKEN, np.int64)
    tokens[ranges(offsets[:-1], np.diff(word_offsets))] = words >> np.uint64(1)
    return np.roll(tokens, 1), tokens, offsets


def hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(contexts).view(np.int64) + words


def encode_bigram_ids(
    context_idx: np.ndarray, word_idx: np.ndarray, n_words: int
) -> np.ndarray:
    """Combine slice-local context and word indices into a single id per bigram."""
    return context_idx * n_words + word_idx


def _make_rng(
    seed: int, sweep: int, stream: int, bucket: int = 0
) -> np.random.Generator:
    return np.random.default_rng([seed, sweep, stream, bucket])


def _count_unigrams(docs: DataFrame, grid: Grid) -> DataFrame:
    def count_block(block: TextBlock) -> dict:
        words, counts = np.unique(hash_tokens(block)[1], return_counts=True)
        return pack_buckets(
            grid.slice_of(words), _UNIGRAM_DTYPE, word=words, count=counts
        )

    def merge_counts(key: _GroupKey, batches: _Batches) -> _Batches:
        unigrams = sum_counts_by_key(
            batches, _UNIGRAM_DTYPE, lambda records: records["word"].copy()
        )
        arrays = {"hashes": unigrams["word"], "counts": unigrams["count"]}
        yield from to_rows(key[0].as_py(), arrays).to_batches()

    return (
        map_blocks(docs, count_block, PACKED_BUCKETS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(merge_counts, ARRAYS_SCHEMA)
    )


def _count_bigrams(
    docs: DataFrame, grid: Grid, vocabulary: DataFrame, wave: int
) -> DataFrame:
    def count_block(block: TextBlock) -> dict:
        contexts, words, _ = hash_tokens(block)
        selected = np.flatnonzero(grid.cell_of(contexts, words) % grid.waves == wave)
        contexts = contexts[selected]
        words = words[selected]
        order = np.argsort(hashes := hash_bigrams(contexts, words))
        starts, counts = runs(hashes[order])
        contexts = contexts[order[starts]]
        words = words[order[starts]]
        cells = grid.cell_of(contexts, words)
        return pack_buckets(
            cells, _BIGRAM_DTYPE, context=contexts, word=words, count=counts
        )

    def merge_counts(key: _GroupKey, batches: _Batches) -> _Batches:
        vocab_arrays: Arrays = {}

        def iter_count_batches() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vocab_arrays.update(from_rows(batch.drop_null()))
                yield batch.filter(batch["name"].is_null())

        bigrams = sum_counts_by_key(
            iter_count_batches(),
            _BIGRAM_DTYPE,
            lambda records: hash_bigrams(records["context"], records["word"]),
        )
        context_idx, word_idx = (
            pd.Index(vocab_arrays.get(f"{role} hashes", [])).get_indexer(bigrams[role])
            for role in ("context", "word")
        )
        bigram_ids = encode_bigram_ids(
            context_idx, word_idx, len(vocab_arrays.get("word hashes", []))
        )
        order = np.argsort(bigram_ids)
        arrays = {
            "pairs": np.diff(bigram_ids[order], prepend=0),
            "customers": bigrams["count"][order],
        }
        yield from to_rows(key[0].as_py(), arrays).to_batches()

    inputs = map_blocks(docs, count_block, PACKED_BUCKETS_SCHEMA)
    for role in ("context", "word"):
        hashes = grid.to_cells(filter_by_name(vocabulary, "hashes"), role)
        hashes = hashes.where(col("bucket") % grid.waves == wave)
        inputs = inputs.unionByName(hashes, allowMissingColumns=True)
    return inputs.groupBy("bucket").applyInArrow(merge_counts, ARRAYS_SCHEMA)


def _estimate_discount(arrays_df: DataFrame, name: str) -> float:
    """Return Ney's discount estimate from singleton and doubleton counts, clipped to [0.05, 0.95]."""

    def count_rare_items(_: int, arrays: Arrays) -> pa.Table:
        return pa.table(
            {"once": [np.sum(arrays[name] == 1)], "twice": [np.sum(arrays[name] == 2)]}
        )

    counts = apply_per_bucket(
        [filter_by_name(arrays_df, name)], count_rare_items, "once long, twice long"
    )
    n1, n2 = (1 + (n or 0) for n in counts.agg(F.sum("once"), F.sum("twice")).first())
    return min(max(n1 / (n1 + 2 * n2), 0.05), 0.95)


def _sample_parent_weights(
    seed: int,
    sweep: int,
    slice_id: int,
    discount: float,
    customers: np.ndarray,
    tables: np.ndarray,
) -> np.ndarray:
    """Sample one slice's unnormalised Dirichlet weights for the parent word distribution."""
    return _make_rng(seed, sweep, _PARENT, slice_id).gamma(
        customers - discount * tables
    )


def _resample_table_counts(
    cell: int, arrays: Arrays, bigrams: tuple, grid: Grid, prev: SweepParams
) -> np.ndarray:
    """Resample table counts for bigrams given as (context indices, word indices, customers)."""
    (row, column), (context_idx, word_idx, customers) = grid.slices_of(cell), bigrams
    (discount, strength), sweep = prev.contexts, prev.number
    tables = arrays[f"context tables {sweep}"]
    auxiliary = _make_rng(prev.seed, sweep, _AUXILIARY, row).gamma(
        strength / discount + tables
    )
    parent_counts = (
        arrays[f"word parent customers {sweep}"],
        arrays[f"word parent tables {sweep}"],
    )
    weights = _sample_parent_weights(
        prev.seed, sweep, column, prev.parent.discount, *parent_counts
    )
    new_table_weight = (
        discount
        * auxiliary[context_idx]
        * (weights[word_idx] + prev.base_weight)
        / prev.total_weight
    )
    return sample_table_counts(
        customers,
        new_table_weight,
        discount,
        _make_rng(prev.seed, sweep + 1, _SEATS, cell),
    )


@dataclass(frozen=True)
class _Sampler:
    """Gibbs sampler. Sweep 0 initialises table counts to a typical value, customers ** discount."""

    grid: Grid
    seed: int
    discount: float
    parent_discount: float

    def seat_contexts(
        self, inputs: list[DataFrame], prev: SweepParams | None
    ) -> DataFrame:
        """Sample each cell's `seats` and emit its partial `tables` and `parent customers` counts."""
        sweep = prev.number + 1 if prev else 0

        def sample_cell(cell: int, arrays: Arrays) -> pa.Table:
            if not len(arrays["pairs"]):
                return to_rows(cell, {})
            n_contexts = len(arrays["context counts"])
            n_words = len(arrays["word counts"])
            context_idx, word_idx = np.divmod(np.cumsum(arrays["pairs"]), n_words)
            repeated = np.flatnonzero(arrays["customers"] > 1)
            bigrams = (
                context_idx[repeated],
                word_idx[repeated],
                arrays["customers"][repeated],
            )
            tables = np.ones_like(word_idx)
            if prev:
                tables[repeated] = _resample_table_counts(
                    cell, arrays, bigrams, self.grid, prev
                )
            else:
                tables[repeated] = np.rint(bigrams[2] ** self.discount)
            row, column = self.grid.slices_of(cell)
            tables_by_context = np.bincount(context_idx, tables, n_contexts).astype(
                np.int64
            )
            tables_by_word = np.bincount(word_idx, tables, n_words).astype(np.int64)
            return pa.concat_tables(
                [
                    to_rows(cell, {f"seats {sweep}": tables[repeated]}),
                    to_rows(row, {"tables": tables_by_context}),
                    to_rows(column, {"parent customers": tables_by_word}),
                ]
            )

        return apply_per_bucket(inputs, sample_cell)

    def seat_parent(
        self, inputs: list[DataFrame], prev: SweepParams | None
    ) -> DataFrame:
        """Sample parent table counts and emit each slice's state and `totals` for `summarise`."""
        sweep = prev.number + 1 if prev else 0
        discount = self.parent_discount

        def sample_slice(slice_id: int, arrays: Arrays) -> pa.Table:
            customers = arrays["parent customers"]
            if prev:
                new_table_weight = np.full(len(customers), prev.parent_pull)
                rng = _make_rng(self.seed, sweep, _PARENT_SEATS, slice_id)
                tables = sample_table_counts(customers, new_table_weight, discount, rng)
            else:
                tables = np.rint(customers**discount).astype(np.int64)
            weight = _sample_parent_weights(
                self.seed, sweep, slice_id, discount, customers, tables
            ).sum()
            log_likelihood = compute_strength_log_likelihood(
                arrays["counts"], arrays["tables"], self.discount
            )
            sums = [
                customers.sum(),
                tables.sum(),
                len(tables),
                arrays["counts"].sum(),
                weight,
            ]
            totals = np.append(sums, log_likelihood)
            state = {
                "tables": arrays["tables"],
                "parent customers": customers,
                "parent tables": tables,
            }
            sweep_arrays = {f"{name} {sweep}": values for name, values in state.items()}
            return to_rows(slice_id, sweep_arrays | {"totals": totals.view(np.uint64)})

        return apply_per_bucket(inputs, sample_slice)

    def summarise(self, slices: DataFrame, sweep: int) -> SweepParams:
        """Aggregate slice totals, then sample the strengths and the parent's global variables."""
        rows = filter_by_name(slices, "totals").toArrow().sort_by("bucket")
        slice_totals = (
            from_rows(rows.slice(k, 1))["totals"].view(np.float64)
            for k in range(len(rows))
        )
        totals = sum(slice_totals, np.zeros(5 + len(STRENGTH_GRID)))
        customers, tables, n_words, _, weight, *log_likelihood = totals
        rng = _make_rng(self.seed, sweep, _STRENGTHS)
        discount = self.parent_discount
        context_params = LevelParams(
            self.discount, sample_strength(np.array(log_likelihood), rng)
        )
        parent_log_likelihood = compute_strength_log_likelihood(
            *np.maximum([[customers], [tables]], 1), discount
        )
        parent_params = LevelParams(
            discount, sample_strength(parent_log_likelihood, rng)
        )
        base_mass = rng.gamma(parent_params.strength + discount * tables)
        new_table_weight = (
            discount
            * rng.gamma(parent_params.strength / discount + tables)
            / (n_words + 1)
        )
        draws = weight + base_mass, base_mass / (n_words + 1), new_table_weight
        return SweepParams(
            self.seed,
            sweep,
            context_params,
            parent_params,
            *map(int, totals[:4]),
            *draws,
        )


def train(
    docs: DataFrame,
    burn_in: int = 2,
    samples: int = 3,
    seed: int = 0,
    cell_bytes: int = 16 * 2**20,
) -> PitmanYorModel:
    """Count n-grams, run `burn_in` Gibbs sweeps, then retain the state of `samples` more sweeps.

    Text is split on ASCII whitespace, with A to Z lowercased and an end token appended. Tokens are
    identified by 63-bit hashes. Null or empty text consists of the end token only. Discounts are
    estimated from the counts and strengths are sampled. The grid has roughly one cell per
    `cell_bytes` of text. A model trained on no documents assigns probability 1 to the unknown word.
    See the package conventions for irregular ids and extra columns.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError("a model needs at least one sample")
    docs = documents(docs)
    text_bytes = count_text_bytes(docs)
    grid = Grid(math.isqrt(text_bytes // cell_bytes) + 1)
    with frugal_steps(docs.sparkSession):
        vocabulary = materialize(_count_unigrams(docs, grid), "vocabulary")
        wave_dfs = (
            _count_bigrams(docs, grid, vocabulary, wave) for wave in range(grid.waves)
        )
        bigrams = reduce(DataFrame.union, (materialize(df, "pairs") for df in wave_dfs))
        counts = filter_by_name(vocabulary, "counts")
        sampler = _Sampler(
            grid,
            seed,
            _estimate_discount(bigrams, "customers"),
            _estimate_discount(counts, "counts"),
        )
        slices, cells, sampled_params, state, params = (
            [vocabulary],
            [bigrams],
            [],
            counts,
            None,
        )
        for sweep in range(1 + burn_in + samples):
            slice_inputs = [grid.to_cells(state, role) for role in ("context", "word")]
            cell_state = materialize(
                sampler.seat_contexts([bigrams, *slice_inputs], params), "seats"
            )
            sums = filter_by_name(cell_state, "tables", "parent customers")
            slice_state = materialize(
                sampler.seat_parent([counts, sums], params), "restaurants"
            )
            params = sampler.summarise(slice_state, sweep)
            slice_state = slice_state.where(col("name") != "totals")
            state = counts.union(slice_state)
            if sweep > burn_in:
                slices.append(slice_state)
                cells.append(filter_by_name(cell_state, f"seats {sweep}"))
                sampled_params.append(params)
    model_dfs = (reduce(DataFrame.union, dfs) for dfs in (slices, cells))
    return PitmanYorModel(grid, *model_dfs, sampled_params, text_bytes)
