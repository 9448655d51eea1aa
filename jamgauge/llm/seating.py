"""Gibbs sampling of seating arrangements in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the number of tables t serving each dish to
its c customers. Marginalizing over all arrangements with those counts, a restaurant with discount
d, strength s and parent probabilities p has probability (Teh, 2006)

    (s + d)(s + 2d)...(s + (T - 1)d) / ((s + 1)...(s + C - 1)) * product of S(c, t) * p ** t

where T and C are its totals and S is the generalised Stirling number. With an auxiliary variable
g ~ Gamma(s / d + T), the first factor becomes (d * g) ** T. The table counts of all dishes can then
be resampled in parallel, each with a `table_weight` of d * g * p for a new table.
"""

from __future__ import annotations

import math

import numpy as np

from jamgauge.llm.arrays import runs

# Candidate values for a level's strength parameter, with a uniform prior.
STRENGTH_GRID = 2.0 ** np.arange(-2, 20.5, 0.5)

_MAX_EXACT_CUSTOMERS = 256


def _log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate ln S(c, t) for c up to `max_customers`."""
    table = np.full((max_customers + 1, max_customers + 1), -np.inf)
    table[0, 0] = 0
    for c in range(max_customers):
        t = np.arange(1, c + 1)
        table[c + 1, t] = np.logaddexp(
            table[c, t - 1], table[c, t] + np.log(c - discount * t)
        )
        table[c + 1, c + 1] = 0
    return table


def _sample_approx_table_counts(
    customers: np.ndarray,
    table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample from a binomial with the mean and variance at the generating function's saddle point.

    This closely approximates the exact distribution for large customer counts, at constant cost.
    """
    max_trials = customers - 1
    low = np.full(len(max_trials), -700.0)
    high = np.full(len(max_trials), 700.0)
    for _ in range(60):
        log_odds = (low + high) / 2
        log_complement = -np.logaddexp(0, log_odds)
        too_high = np.log(table_weight) + log_odds + discount * log_complement > np.log(
            max_trials
        )
        low = np.where(too_high, low, log_odds)
        high = np.where(too_high, log_odds, high)
    mean = -table_weight * np.expm1(discount * log_complement) / discount
    trial_scale = 1 + (1 - discount) * np.exp(np.minimum(log_odds, 300))
    trials = np.clip(np.ceil(mean**2 * trial_scale / max_trials), 1, max_trials)
    return 1 + rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1))


def sample_table_counts(
    customers: np.ndarray,
    table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count t in proportion to S(c, t) * table_weight ** t."""
    tables = np.minimum(customers, 1)
    table_weight = np.maximum(table_weight, 1e-100)
    use_approx = customers > _MAX_EXACT_CUSTOMERS
    tables[use_approx] = _sample_approx_table_counts(
        customers[use_approx], table_weight[use_approx], discount, rng
    )

    exact_idx = np.flatnonzero((customers > 1) & ~use_approx)
    exact_idx = exact_idx[
        np.argsort(customers[exact_idx].astype(np.uint16), kind="stable")
    ]
    log_stirling = _log_stirling(int(customers[exact_idx].max(initial=0)), discount)
    for start, count in zip(*runs(customers[exact_idx])):
        dishes = exact_idx[start : start + count]
        t = np.arange(1, customers[dishes[0]] + 1)
        log_weights = log_stirling[t[-1], t, None] + t[:, None] * np.log(
            table_weight[dishes]
        )
        cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        tables[dishes] = 1 + (cumulative < rng.random(count) * cumulative[-1]).sum(
            axis=0
        )
    return tables


def _log_rising_factorials(bases: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each base b, sum ln(b (b + 1) ... (b + n - 1)) over all lengths n."""
    unique_lengths, counts = np.unique(lengths, return_counts=True)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    return (
        log_gamma(bases[:, None] + unique_lengths) - log_gamma(bases[:, None])
    ) @ counts


def compute_strength_log_likelihood(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return the log likelihood of each `STRENGTH_GRID` value given non-empty restaurant totals."""
    log_numerator = _log_rising_factorials(STRENGTH_GRID / discount + 1, tables - 1)
    return log_numerator - _log_rising_factorials(STRENGTH_GRID + 1, customers - 1)


def sample_strength(log_likelihood: np.ndarray, rng: np.random.Generator) -> float:
    weights = np.exp(log_likelihood - log_likelihood.max())
    return float(rng.choice(STRENGTH_GRID, p=weights / weights.sum()))
