"""Weighted least absolute deviations (LAD) regression for a few thousand points."""

from __future__ import annotations

import numpy as np

_GOLDEN = (5**0.5 - 1) / 2
_STEPS = 64


def fit(x: np.ndarray, y: np.ndarray, share: np.ndarray) -> tuple[float, float, float]:
    """Return the intercept, slope and mean absolute error, given weights ``share`` that sum to 1.

    For a given slope the optimal intercept is a weighted median, and the resulting error is convex
    in the slope, so golden-section search finds the minimum.
    """

    def compute_mae(slope: float) -> float:
        return _weighted_median_and_deviation(y - slope * x, share)[1]

    # By the triangle inequality, any slope outside this bracket does worse than a slope of zero.
    x_deviation = _weighted_median_and_deviation(x, share)[1]
    far_bound = 2 * compute_mae(0.0) / x_deviation if x_deviation else 0.0
    near_bound = -far_bound
    best_slope = near_bound + (1 - _GOLDEN) * (far_bound - near_bound)
    best_mae = compute_mae(best_slope)
    for _ in range(_STEPS):
        candidate_slope = near_bound + _GOLDEN * (far_bound - near_bound)
        candidate_mae = compute_mae(candidate_slope)
        if candidate_mae < best_mae:
            near_bound = best_slope
            best_slope = candidate_slope
            best_mae = candidate_mae
        else:
            near_bound, far_bound = candidate_slope, near_bound
    return (
        _weighted_median_and_deviation(y - best_slope * x, share)[0],
        best_slope,
        best_mae,
    )


def _weighted_median_and_deviation(
    values: np.ndarray, share: np.ndarray
) -> tuple[float, float]:
    """Return the weighted median and the weighted mean absolute deviation from it."""
    order = np.argsort(values)
    median = values[order[np.searchsorted(np.cumsum(share[order]), 0.5)]]
    return median, share @ np.abs(values - median)
