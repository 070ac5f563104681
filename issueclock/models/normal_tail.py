"""Numerically stable survival function (upper tail) of the standard normal distribution.

Computed in log space, because the survival probability of a long-open issue can underflow.
"""

from __future__ import annotations

import numpy as np

_LOG_SQRT_TAU = 0.5 * np.log(2 * np.pi)

# Use a power series below this distance from the mean, and a continued fraction beyond it.
_FAR, _TERMS = 3.0, 50


def log_density(z: np.ndarray) -> np.ndarray:
    return -0.5 * z * z - _LOG_SQRT_TAU


def _mills_ratio(z: np.ndarray) -> np.ndarray:
    """Return the survival function divided by the density, for non-negative ``z``."""
    small_z = np.minimum(z, _FAR)
    large_z = np.maximum(z, _FAR)
    series, fraction = np.ones_like(small_z), large_z
    for term in range(_TERMS, 0, -1):
        series = 1 + series * small_z * small_z / (2 * term + 1)
        fraction = large_z + term / fraction
    return np.where(
        z < _FAR, 0.5 / np.exp(log_density(small_z)) - small_z * series, 1 / fraction
    )


def log_tail_and_hazard(z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ln P(Z > z) and the hazard rate, its negative derivative."""
    ratio = _mills_ratio(np.abs(z))
    log_pdf = log_density(z)
    pdf = np.exp(log_pdf)
    log_tail = np.where(z >= 0, log_pdf + np.log(ratio), np.log1p(-pdf * ratio))
    return log_tail, np.where(z >= 0, 1 / ratio, pdf / (1 - pdf * ratio))


def conditional_quantile(z: np.ndarray, probability: float) -> np.ndarray:
    """Return the quantile of Z at ``probability``, conditional on Z > ``z``."""
    target_log_tail = log_tail_and_hazard(z)[0] + np.log1p(-probability)
    # The log tail is concave, so Newton's method converges from above after the first step.
    quantile = np.maximum(z, 0)
    while True:
        log_tail, hazard = log_tail_and_hazard(quantile)
        step = (log_tail - target_log_tail) / hazard
        quantile = quantile + step
        if not (np.abs(step) > 1e-10 * (1 + np.abs(quantile))).any():
            return quantile
