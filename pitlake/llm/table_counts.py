"""Per-dish table count distribution in a Chinese restaurant process, for any customer count.

The odds (unnormalised probability) that ``c`` customers occupy ``t`` tables are
``S(c, t) * rate ** t``. The recurrence for the generalised Stirling numbers ``S`` takes ``c ** 2``
steps, so for large ``c`` the same odds are computed from the generating function. With discount
``d``, the odds of ``1 + k`` tables are proportional to the coefficient of ``x ** (c - 1)`` in

    (rate * x * g) ** k / k! * (1 - x) ** (d - 1),  where  g = (1 - (1 - x) ** d) / (d * x).

Cauchy's integral formula gives that coefficient to within rounding error. Points are parameterised
as ``x = exp(-s)``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, isqrt

import numpy as np

from pitlake.llm.arrays import group_indices_by_key

# The recurrence is faster up to this customer count. The threshold does not affect the results.
_RECURRENCE_CUSTOMERS = 1024
_ODDS_BATCH_SIZE = 1 << 20
_QUADRATURE_NODES = 64
# Terms this far below the maximum in log space are negligible in a double-precision sum.
_LOG_ODDS_CUTOFF = 70.0
_NEAREST, _FARTHEST = 1e-40, 700.0


def table_odds(
    customers: np.ndarray, rates: np.ndarray, discount: float
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield batches of (dish indices, minimum table count, odds).

    The odds have one row per dish and one column per table count, starting at the minimum. Dishes
    with fewer than two customers have a deterministic table count and are skipped.
    """
    rates = np.maximum(rates, np.finfo(float).tiny, dtype=float)
    small_ids = np.flatnonzero((customers > 1) & (customers <= _RECURRENCE_CUSTOMERS))
    log_stirling = np.zeros(1)
    for count, group in group_indices_by_key(customers[small_ids]):
        while len(log_stirling) < count:
            log_stirling = _next_log_stirling_row(log_stirling, discount)
        for dishes in np.array_split(
            small_ids[group], 1 + len(group) * count // _ODDS_BATCH_SIZE
        ):
            log_odds = log_stirling + np.log(rates[dishes])[:, None] * np.arange(count)
            yield dishes, 1, np.exp(log_odds - log_odds.max(axis=1, keepdims=True))

    large_ids = np.flatnonzero(customers > _RECURRENCE_CUSTOMERS)
    degree = customers[large_ids] - 1
    rates = rates[large_ids]
    k_min, k_max = _find_support_range(degree, rates, discount)
    paths = zip(
        *_build_integration_paths(degree, rates, k_min, k_max, discount), strict=True
    )
    for i, dish_args in enumerate(zip(degree, rates, k_min, k_max, paths, strict=True)):
        yield large_ids[i : i + 1], 1 + k_min[i], _integrate_odds(*dish_args, discount)[
            None
        ]


def _next_log_stirling_row(log_stirling: np.ndarray, discount: float) -> np.ndarray:
    """Compute the logs of ``S(c + 1, 1), S(c + 1, 2), ...`` from the row for ``c``."""
    n_customers = len(log_stirling)
    log_existing = log_stirling + np.log(
        n_customers - discount * np.arange(1, n_customers + 1)
    )
    return np.concatenate(
        [log_existing[:1], np.logaddexp(log_existing[1:], log_stirling[:-1]), [0.0]]
    )


def _find_support_range(
    degree: np.ndarray, rates: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum ``k`` with non-negligible odds; ``degree`` is ``c - 1``.

    The integrand at any real point bounds the coefficient, most tightly at the saddle point.
    """

    def evaluate_saddle(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` whose saddle point is ``s`` and the bound on its log odds."""
        log1m_x, log_g = _log_terms(s, discount)
        k = (degree - (1 - discount) / np.expm1(s)) * np.exp(
            log_g + (1 - discount) * log1m_x
        )
        k = np.clip(k, _NEAREST, degree)
        per_table = np.log(rates) - np.log(k) + 1 + log_g
        return k, (degree - k) * s + k * per_table + (discount - 1) * log1m_x

    def is_below_support(s: np.ndarray) -> np.ndarray:
        k, bound = evaluate_saddle(s)
        return (k < 0.5) | (bound < cutoff)

    saddle = _find_saddle_point(degree, rates, discount, 1 - discount)
    log1m_x, log_g = _log_terms(saddle, discount)
    log_peak = (
        degree * saddle + rates * np.exp(log_g - saddle) + (discount - 1) * log1m_x
    )
    cutoff = log_peak - _LOG_ODDS_CUTOFF
    low, _ = _bisect(is_below_support, _NEAREST, saddle)
    _, high = _bisect(lambda s: evaluate_saddle(s)[1] >= cutoff, saddle, _FARTHEST)
    k_min = np.floor(evaluate_saddle(low)[0])
    k_max = np.ceil(evaluate_saddle(high)[0])
    return k_min.astype(np.int64), k_max.astype(np.int64)


def _build_integration_paths(
    degree: np.ndarray,
    rates: np.ndarray,
    k_min: np.ndarray,
    k_max: np.ndarray,
    discount: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each contour's start on the real axis, truncation angle and step size."""

    def log_magnitude(s: np.ndarray) -> np.ndarray:
        return _log_integrand(s, degree, np.array([k_min, k_max]), discount)[0].real

    # A higher-order pole keeps the contour away from x = 1 and scales the terms by at most e ** 2.
    start = _find_saddle_point(degree, rates, discount, 2.0)
    cutoff = log_magnitude(start) - _LOG_ODDS_CUTOFF
    _, angles = _bisect(
        lambda angle: log_magnitude(_path(start, angle)[0]) > cutoff, _NEAREST, np.pi
    )
    return (
        start,
        angles.max(axis=0),
        np.minimum(start / 4, angles.min(axis=0) / _QUADRATURE_NODES),
    )


def _integrate_odds(
    degree: int,
    rate: float,
    k_min: int,
    k_max: int,
    path: tuple[float, ...],
    discount: float,
) -> np.ndarray:
    """Compute the odds for each ``k`` in range by the midpoint rule on half a symmetric contour."""
    count = k_max - k_min + 1
    start, max_angle, step = path
    n_nodes = _QUADRATURE_NODES * ceil(max_angle / step / _QUADRATURE_NODES)
    # Factor each power into a high and a low power so all sums reduce to one matrix product.
    powers = np.arange(isqrt(count) + 1)[:, None]
    (log_base_0,), (log_ratio_0,) = _log_integrand(
        np.array([start]), degree, k_min, discount
    )
    sums = np.zeros(count)
    for angles in ((np.arange(n_nodes) + 0.5) * max_angle / n_nodes).reshape(
        -1, _QUADRATURE_NODES
    ):
        s, derivative = _path(start, angles)
        log_base, log_ratio = _log_integrand(s, degree, k_min, discount)
        high_terms = (
            np.exp(
                log_base - log_base_0 + len(powers) * powers * (log_ratio - log_ratio_0)
            )
            * derivative
        )
        sums += (
            high_terms @ np.exp(powers * (log_ratio - log_ratio_0)).T
        ).imag.ravel()[:count]
    log_scale = np.cumsum(
        np.append(0, np.log(rate) + log_ratio_0 - np.log(np.arange(k_min, k_max) + 1))
    )
    return np.maximum(sums, 0) * np.exp(log_scale - log_scale.max())


def _path(start: np.ndarray, angle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return points and derivatives of a contour around x = 0 that bends outwards as terms decay."""
    bend = np.sin(angle / 2) ** 2
    return start + 1j * angle - np.log1p(bend / start), 1j - np.sin(angle) / (
        2 * (start + bend)
    )


def _log_integrand(
    s: np.ndarray, degree: np.ndarray, k: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log integrand, excluding ``rate ** k / k!``, and its increment per extra table."""
    log1m_x, log_g = _log_terms(s, discount)
    return (degree - k) * s + k * log_g + (discount - 1) * log1m_x, log_g - s


def _log_terms(s: np.ndarray, discount: float) -> tuple[np.ndarray, np.ndarray]:
    """Return ``log(1 - x)`` and ``log(g)``.

    Avoids NumPy's complex ``log1p``, which is imprecise for small ``x``.
    """
    x, log1m_x = np.exp(-s), np.log(-np.expm1(-s))
    is_small = s.real > 1
    log1m_x[is_small] = -2 * np.arctanh(x[is_small] / (2 - x[is_small]))
    return log1m_x, np.log(-np.expm1(discount * log1m_x) / (discount * x))


def _find_saddle_point(
    degree: np.ndarray, rates: np.ndarray, discount: float, pole_order: float
) -> np.ndarray:
    """Find the saddle point of the integrand summed over ``k``, using ``(1 - x) ** -pole_order``."""

    def is_below_saddle(s: np.ndarray) -> np.ndarray:
        return rates * (
            -np.expm1(-s)
        ) ** discount / degree + pole_order / degree > np.expm1(s)

    return _bisect(is_below_saddle, _NEAREST, _FARTHEST)[1]


def _bisect(
    is_below: Callable[[np.ndarray], np.ndarray],
    low: np.ndarray | float,
    high: np.ndarray | float,
) -> tuple[np.ndarray, np.ndarray]:
    """Bracket the positive values where ``is_below`` turns false, using geometric bisection."""
    for _ in range(56):
        middle = np.sqrt(low * high)
        below = is_below(middle)
        low = np.where(below, middle, low)
        high = np.where(below, high, middle)
    return low, high
