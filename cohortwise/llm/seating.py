"""Gibbs step for a Pitman-Yor Chinese restaurant process: resample each dish's table count given the other dishes.

Prediction only needs the number of tables per dish, so individual seating arrangements are marginalized out.
With discount d, the total weight of all arrangements of c customers at t tables is the generalized Stirling number
S(c, t) (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006).
"""

from __future__ import annotations

import math

import numpy as np

from cohortwise.llm.table_counts import NewTableWeightFn, run_table_count_mcmc

MAX_ENUMERATED_CUSTOMERS = 512
_CELLS_PER_BATCH = 2**18


def resample_table_counts(
    customers: np.ndarray,
    tables: np.ndarray,
    discount: float,
    weight_fn: NewTableWeightFn,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count t in proportion to S(c, t) times the new-table weights for tables 2 to t.

    Dishes with up to ``MAX_ENUMERATED_CUSTOMERS`` customers are sampled exactly by enumerating these weights. Larger
    ones use Metropolis-Hastings with the same target distribution, so the most frequent word costs little more than a
    rare one.
    """
    samples = np.minimum(customers, 1)
    log_stirling_table = log_stirling(
        min(customers.max(initial=1), MAX_ENUMERATED_CUSTOMERS), discount
    )
    for power in range(1, MAX_ENUMERATED_CUSTOMERS.bit_length()):
        bucket = np.flatnonzero(
            (2 ** (power - 1) < customers) & (customers <= 2**power)
        )
        width = 2**power
        for start in range(0, len(bucket), _CELLS_PER_BATCH // width):
            dishes = bucket[start : start + _CELLS_PER_BATCH // width]
            log_weights = log_stirling_table[customers[dishes], 1 : width + 1]
            log_weights[:, 1:] += np.log(
                weight_fn(dishes, np.arange(1, log_weights.shape[1])[None, :])
            ).cumsum(axis=1)
            cum_weights = np.exp(
                log_weights - log_weights.max(axis=1, keepdims=True)
            ).cumsum(axis=1)
            samples[dishes] += (
                cum_weights < rng.random((len(dishes), 1)) * cum_weights[:, -1:]
            ).sum(axis=1)
    if len(large_dishes := np.flatnonzero(customers > MAX_ENUMERATED_CUSTOMERS)):
        current_tables = tables[large_dishes].clip(1, customers[large_dishes])
        samples[large_dishes] = run_table_count_mcmc(
            large_dishes,
            customers[large_dishes],
            current_tables,
            discount,
            weight_fn,
            rng,
        )
    return samples


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate log S(c, t) for c and t up to ``max_customers``.

    Uses the recurrence in which the last customer either starts a new table or joins an existing one.
    """
    log_s = np.full((max_customers + 1, max_customers + 1), -math.inf)
    log_s[1, 1] = 0.0
    for c in range(1, max_customers):
        log_join_weights = log_s[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_s[c + 1, 1 : c + 1] = np.logaddexp(log_join_weights, log_s[c, :c])
        log_s[c + 1, c + 1] = 0.0
    return log_s
