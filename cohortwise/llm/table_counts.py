"""Resample table counts for dishes with too many customers to enumerate every possible count.

Each Metropolis-Hastings step preserves the exact conditional distribution. It proposes a table count near the mode and
compares it with the current count using their generalized Stirling numbers and all new-table weights between the two.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

# Maps dish indices and table counts (shape: dishes x cases) to the weight of adding one more table.
NewTableWeightFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

_MCMC_STEPS = 3
_BRACKET, _SECANTS = 0.2, 6
_CELLS_PER_BATCH = 2**16
_NODES, _NODE_WEIGHTS = np.polynomial.legendre.leggauss(32)

# Truncate the integral where the log integrand falls this far below its peak.
_NEGLIGIBLE_LOG_CUTOFF = 25


def run_table_count_mcmc(
    dishes: np.ndarray,
    customers: np.ndarray,
    tables: np.ndarray,
    discount: float,
    weight_fn: NewTableWeightFn,
    rng: np.random.Generator,
    n_steps: int = _MCMC_STEPS,
) -> np.ndarray:
    """Return each dish's table count after ``n_steps`` Metropolis-Hastings steps.

    The proposal is heavy-tailed, so the chain immediately leaves an initial state that is far from the mode.
    """
    log_odds = _find_root(
        lambda x: _log_seated_ratio(x, dishes, customers - 1, discount, weight_fn),
        300,
        len(dishes),
    )
    mean_extra_tables, variance = _table_count_moments(
        log_odds, customers - 1, discount
    )
    loc = 1 + mean_extra_tables
    scale = 0.85 * np.sqrt(np.maximum(variance, 0.1))

    def proposal_cdf(count: np.ndarray | float) -> np.ndarray:
        """Evaluate the CDF of Student's t with two degrees of freedom, rescaled to range from -1 to 1."""
        standardized = (count - loc) / scale
        return standardized / np.sqrt(2 + standardized**2)

    # Proposals are independent of the current state, so score them all at once, relative to the first proposal.
    u = rng.uniform(
        proposal_cdf(0.5), proposal_cdf(customers + 0.5), (n_steps, len(dishes))
    )
    proposals = np.rint(loc + scale * u * np.sqrt(2 / (1 - u**2))).clip(1, customers)
    counts = np.vstack([tables, proposals]).astype(np.int64)
    log_weights = log_scaled_stirling(
        np.tile(customers, n_steps + 1), counts.ravel(), discount
    ).reshape(counts.shape)
    log_weights += [
        _sum_log_new_table_weights(dishes, counts[1], state, weight_fn)
        for state in counts
    ]
    log_weights -= np.log(
        np.maximum(proposal_cdf(counts + 0.5) - proposal_cdf(counts - 0.5), 1e-300)
    )
    current_log_weight = log_weights[0]
    for count, log_weight in zip(counts[1:], log_weights[1:]):
        accepted = log_weight - current_log_weight > -rng.exponential(size=len(dishes))
        tables = np.where(accepted, count, tables)
        current_log_weight = np.where(accepted, log_weight, current_log_weight)
    return tables


def log_scaled_stirling(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute log(S(c, t) / c!) in time independent of c and t.

    S(c, t) / c! is the coefficient of z^c in g(z)^t / (t! d^t), where g(z) = 1 - (1 - z)^d. Its Cauchy integral is
    evaluated along the path of steepest descent, t arg g(z) = c arg z, where the integrand is real and decays smoothly.
    """
    c = customers[:, None].astype(float)
    t = np.minimum(tables, customers - 1)[:, None].astype(float)
    d = discount
    saddle = _find_root(
        lambda x: np.log(t / _table_count_moments(x, c, d)[0]), 300, c.shape
    )
    log_peak = t * np.log(-np.expm1(-d * np.logaddexp(0, saddle))) + c * np.logaddexp(
        0, -saddle
    )

    def to_angle(log_odds: np.ndarray) -> np.ndarray:
        return math.pi * (1 - d) / (c / t - d) / (1 + np.exp(-log_odds))

    def cutoff_residual(log_odds: np.ndarray) -> np.ndarray:
        return (
            log_peak
            - _NEGLIGIBLE_LOG_CUTOFF
            - _log_integrand(to_angle(log_odds), c, t, d)
        )

    # Cluster the quadrature nodes near both endpoints, where the integrand isn't smooth for dishes with few tables.
    max_angle = to_angle(_find_root(cutoff_residual, 32, c.shape, exact=False))
    phi = (_NODES + 1) * math.pi / 4
    angles = max_angle * np.sin(phi) ** 2
    weights = max_angle * np.sin(2 * phi) * _NODE_WEIGHTS / 4
    log_integral = np.logaddexp.reduce(
        _log_integrand(angles, c, t, d) + np.log(weights), axis=1
    ) - t[:, 0] * math.log(d)
    return np.where(tables < customers, log_integral, 0) - [
        math.lgamma(count + 1) for count in tables.tolist()
    ]


def _log_integrand(
    angle: np.ndarray, c: np.ndarray, t: np.ndarray, d: float
) -> np.ndarray:
    """Compute log |g(z)^t / z^c| at the point on the path where arg z = ``angle``.

    The points 0, 1 and z form a triangle with some vertex angle at 1, and 0, 1 and g(z) form one with d times that
    angle. The law of sines gives all side lengths, and the vertex angle is found by solving |1 - g(z)| = |1 - z|^d.
    """
    g_angle = angle * c / t
    slope, g_slope = np.tan(angle), np.tan(g_angle)

    def to_vertex_angle(log_odds: np.ndarray) -> np.ndarray:
        return (math.pi - angle) / (1 + np.exp(-log_odds))

    def residual(log_odds: np.ndarray) -> np.ndarray:
        vertex_angle = to_vertex_angle(log_odds)
        return d * _log_triangle_side(vertex_angle, slope) - _log_triangle_side(
            d * vertex_angle, g_slope
        )

    vertex_angle = to_vertex_angle(_find_root(residual, 45, angle.shape))
    return t * _log_triangle_side(
        g_angle, np.tan(d * vertex_angle)
    ) - c * _log_triangle_side(angle, np.tan(vertex_angle))


def _log_triangle_side(
    adjacent_angle: np.ndarray, opposite_slope: np.ndarray
) -> np.ndarray:
    """Return the log side length in a unit-base triangle, given its base angle and the tangent of the other base angle."""
    tan_half = np.tan(adjacent_angle / 2)
    return -np.log1p(
        np.maximum(
            2 * tan_half * (1 / opposite_slope - tan_half) / (1 + tan_half**2),
            1e-15 - 1,
        )
    )


def _table_count_moments(
    log_odds: np.ndarray, customers: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and variance of the table count under the constant new-table weight with this saddle point."""
    log_complement = -discount * np.logaddexp(0, log_odds)
    mean = customers * np.exp(-log_odds) * np.expm1(-log_complement) / discount
    return mean, mean - customers / (1 + (1 - discount) * np.exp(log_odds))


def _log_seated_ratio(
    log_odds: np.ndarray,
    dishes: np.ndarray,
    other_customers: np.ndarray,
    discount: float,
    weight_fn: NewTableWeightFn,
) -> np.ndarray:
    """Return the log ratio of the customer count implied by saddle point z to ``other_customers``.

    The implied count is the new-table weight at the mean table count times z (1 - z)^(d - 1).
    """
    weight = weight_fn(
        dishes,
        np.minimum(
            1 + _table_count_moments(log_odds, other_customers, discount)[0],
            other_customers,
        )[:, None],
    )[:, 0]
    return (
        log_odds
        - discount * np.logaddexp(0, log_odds)
        - np.log(other_customers / weight)
    )


def _sum_log_new_table_weights(
    dishes: np.ndarray, start: np.ndarray, end: np.ndarray, weight_fn: NewTableWeightFn
) -> np.ndarray:
    """Return the signed sum of log new-table weights from ``start`` to ``end`` tables, batched to bound memory."""
    end_offsets = np.cumsum(np.abs(end - start))
    totals = np.zeros(len(dishes))
    for batch_start in range(0, end_offsets[-1], _CELLS_PER_BATCH):
        flat_idx = np.arange(
            batch_start, min(batch_start + _CELLS_PER_BATCH, end_offsets[-1])
        )
        dish_idx = end_offsets.searchsorted(flat_idx, "right")
        table_counts = np.maximum(start, end)[dish_idx] - (
            end_offsets[dish_idx] - flat_idx
        )
        totals += np.bincount(
            dish_idx,
            np.log(weight_fn(dishes[dish_idx], table_counts[:, None])[:, 0]),
            len(dishes),
        )
    return totals * np.sign(end - start)


def _find_root(
    func: Callable, radius: float, shape: int | tuple[int, ...], exact: bool = True
) -> np.ndarray:
    """Find where ``func`` turns positive within ``radius`` of zero by bisection, then secant refinement if ``exact``."""
    root = np.zeros(shape)
    while radius > _BRACKET:
        radius /= 2
        root += np.where(func(root) > 0, -radius, radius)
    low, high = root - radius, root + radius
    prev_root = low
    prev_value = func(low) if exact else None
    for _ in range(_SECANTS * exact):
        delta = (value := func(root)) - prev_value
        step = np.divide(
            value * (root - prev_root), delta, out=np.zeros(shape), where=delta != 0
        )
        prev_root = root
        prev_value = value
        root = (root - step).clip(low, high)
    return root
