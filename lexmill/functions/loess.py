"""LOESS smoothing with a confidence band for a short series (Cleveland and Devlin, 1988)."""

import math
from typing import NamedTuple

import numpy as np

MIN_BAND_POINTS = 8


class LoessFit(NamedTuple):
    """LOESS results. Each array has one value per point, or NaN where undefined."""

    fitted: np.ndarray
    se: np.ndarray
    df: np.ndarray
    low: np.ndarray
    high: np.ndarray


def loess(xs: np.ndarray, ys: np.ndarray, span: float, confidence: float) -> LoessFit:
    """Fit a tricube-weighted quadratic at each point to the nearest ``span`` fraction of points."""
    smoother = np.array([_smoother_weights(xs - x, span) for x in xs])
    fitted = smoother @ ys
    residual_operator = np.eye(len(xs)) - smoother
    residual_cov = residual_operator @ residual_operator.T
    # An interpolating fit leaves no residual degrees of freedom to estimate the variance.
    if len(xs) < MIN_BAND_POINTS or not np.trace(residual_cov) > 1e-9:
        return LoessFit(fitted, *np.full((4, len(xs)), np.nan))
    dof = np.trace(residual_cov) ** 2 / np.sum(residual_cov**2)
    sigma = math.sqrt(np.sum((ys - fitted) ** 2) / np.trace(residual_cov))
    se = sigma * np.linalg.norm(smoother, axis=1)
    margin = student_critical_value(confidence, dof) * se
    return LoessFit(fitted, se, np.full(len(xs), dof), fitted - margin, fitted + margin)


def student_critical_value(confidence: float, dof: float) -> float:
    """Return the two-sided critical value of Student's t-distribution at a confidence level.

    With t = sqrt(dof) tan(angle), the density is a power of cos(angle). Its integral is concave
    for dof >= 1, so Newton's method converges monotonically from 0.
    """
    peak = (
        2 * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.pi**0.5
    )
    nodes, weights = np.polynomial.legendre.leggauss(100)
    angle = 0.0
    for _ in range(50):
        coverage = (
            peak * angle / 2 * weights @ np.cos(angle * (nodes + 1) / 2) ** (dof - 1)
        )
        angle += (confidence - coverage) / (peak * math.cos(angle) ** (dof - 1))
    return math.sqrt(dof) * math.tan(angle)


def _smoother_weights(offsets: np.ndarray, span: float) -> np.ndarray:
    """Return each point's weight in the fitted value at offset 0."""
    distances = np.abs(offsets)
    num_neighbors = min(max(int(span * len(offsets)), 1), len(offsets))
    radius = np.partition(distances, num_neighbors - 1)[num_neighbors - 1]
    in_window = distances < radius
    if in_window.sum() < 3:
        return np.full(len(offsets), np.nan)
    sqrt_weights = (1 - (distances[in_window] / radius) ** 3) ** 1.5
    design = np.vander(offsets[in_window] / radius, 3) * sqrt_weights[:, None]
    row = np.zeros(len(offsets))
    row[in_window] = np.linalg.pinv(design)[-1] * sqrt_weights
    return row
