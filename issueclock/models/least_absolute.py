"""Least absolute deviations (L1) linear regression, which MLlib doesn't provide.

The loss |r| is smoothed to sqrt(r^2 + s^2) and minimized with Newton's method while s decreases.
Each pass over the data evaluates many step sizes and returns only a few aggregates for each. The
same pass computes a lower bound on the optimal loss, which is used to check convergence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, posexplode, stddev_pop

from issueclock.functions.columns import or_zero
from issueclock.models.numerics import NotConvergedError
from issueclock.models.preparation import numeric_feature
from issueclock.sources.storage import checkpointed

MAX_PASSES = 100

_STEP_SIZES = np.array([0.0, *(2.0**power for power in range(-14, 3))])

# A mean error below this many hours is rounding noise, so the fit is treated as exact.
_EXACT_FIT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LeastAbsoluteFit:
    issues: int
    error: float | None = None
    intercept: float | None = None
    weights: tuple[float | None, ...] = ()


@dataclass(frozen=True)
class _LineSearchResult:
    """Each candidate's L1 loss, plus its smoothed loss with negative gradient and Hessian."""

    candidates: np.ndarray
    loss: np.ndarray
    smoothed: np.ndarray
    descent: np.ndarray
    hessian: np.ndarray
    lower_bound: float


def _evaluate_step_sizes(
    df: DataFrame,
    start: np.ndarray,
    step: np.ndarray,
    step_smoothing: float,
    smoothing: float,
) -> _LineSearchResult:
    """Evaluate ``start + step_size * step`` for every step size in a single job."""
    candidates = start + _STEP_SIZES[:, None] * step
    size = len(start)

    def aggregate_partition(batches):
        total, dual_norm = 0.0, 0.0
        for batch in batches:
            matrix = np.column_stack([column.to_numpy() for column in batch.columns])
            x, y = matrix[:, :-1], matrix[:, -1]
            residual = y - candidates @ x.T
            smooth_abs = np.sqrt(residual**2 + smoothing**2)
            outer_products = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
            batch_stats = [
                np.abs(residual).sum(axis=1, keepdims=True),
                smooth_abs.sum(axis=1, keepdims=True),
                (residual / smooth_abs) @ x,
                (smoothing**2 / (smooth_abs * smooth_abs * smooth_abs))
                @ outer_products,
            ]
            # The residual signs predicted by a Newton step are orthogonal to every feature.
            # Scaled into [-1, 1], they are dual feasible and give a lower bound on the loss.
            smooth_abs = np.hypot(residual[0], step_smoothing)
            signs = residual[0] / smooth_abs - step_smoothing**2 / smooth_abs**3 * (
                x @ step
            )
            total = total + np.append(np.hstack(batch_stats), signs @ residual[0])
            dual_norm = max(dual_norm, np.abs(signs).max())
        if np.ndim(total):
            yield pa.record_batch({"sums": [total], "reach": [dual_norm]})

    partial_sums_df = df.mapInArrow(
        aggregate_partition, "sums array<double>, reach double"
    )
    exploded_df = partial_sums_df.select(posexplode("sums"), "reach")
    totals = sorted(
        exploded_df.groupBy("pos").agg(F.sum("col"), F.max("reach")).collect()
    )
    *flat_stats, dual_objective = (row[1] for row in totals)
    stats = np.reshape(flat_stats, (len(candidates), -1))
    dual_norm = totals[0][2]
    return _LineSearchResult(
        candidates,
        loss=stats[:, 0],
        smoothed=stats[:, 1],
        descent=stats[:, 2 : 2 + size],
        hessian=stats[:, 2 + size :].reshape(-1, size, size),
        lower_bound=dual_objective / dual_norm if dual_norm else 0.0,
    )


def _minimize(
    df: DataFrame, size: int, num_rows: int, smoothing: float, tolerance: float
) -> tuple[np.ndarray, float]:
    coefs = np.zeros(size)
    step = np.zeros(size)
    step_smoothing = None
    best_coefs = coefs
    best_loss = np.inf
    lower_bound = 0.0
    for _ in range(MAX_PASSES):
        result = _evaluate_step_sizes(
            df, coefs, step, step_smoothing or smoothing, smoothing
        )
        if step_smoothing:
            lower_bound = max(lower_bound, result.lower_bound)
        if result.loss.min() < best_loss:
            best_coefs = result.candidates[result.loss.argmin()]
            best_loss = float(result.loss.min())
        if (
            best_loss - lower_bound
            <= tolerance * lower_bound + _EXACT_FIT_TOLERANCE * num_rows
        ):
            return best_coefs, best_loss

        step_index = result.smoothed.argmin()
        coefs = result.candidates[step_index]
        step_smoothing = smoothing
        step = np.linalg.lstsq(
            result.hessian[step_index], result.descent[step_index], rcond=1e-14
        )[0]
        # Reduce smoothing once the next step's predicted improvement is below the smoothing error.
        if (
            result.descent[step_index] @ step
            < result.smoothed[step_index] - result.loss[step_index]
        ):
            smoothing /= 4
    raise NotConvergedError(
        f"after {MAX_PASSES} passes the total absolute error is {best_loss:g}, "
        f"and the least may be as low as {lower_bound:g}"
    )


def fit_least_absolute(
    train: DataFrame, features: Sequence[str], tolerance: float = 5e-4
) -> LeastAbsoluteFit:
    """Fit coefficients whose MAE is within a relative ``tolerance`` of the optimum."""
    values = [or_zero(numeric_feature(train, name)) for name in features]
    hours = col("actual_hours")
    num_rows, mean_hours, moments = train.agg(
        count("*"),
        avg(hours),
        array(*(array(avg(value), stddev_pop(value)) for value in values)),
    ).first()
    if num_rows == 0:
        return LeastAbsoluteFit(0, weights=(None,) * len(features))

    # Standardize the features to keep the Newton equations well conditioned.
    means, stddevs = np.array(moments).T
    stddevs[stddevs == 0] = 1
    scaled = [
        (value - mean) / stddev
        for value, mean, stddev in zip(values, means.tolist(), stddevs.tolist())
    ]
    columns = [lit(1.0), *scaled, hours]
    scaled_df = checkpointed(
        train.select(*(c.alias(f"c{i}") for i, c in enumerate(columns)))
    )
    coefs, loss = _minimize(
        scaled_df,
        len(features) + 1,
        num_rows,
        max(mean_hours, _EXACT_FIT_TOLERANCE),
        tolerance,
    )
    weights = coefs[1:] / stddevs
    intercept = float(coefs[0] - weights @ means)
    return LeastAbsoluteFit(
        num_rows, loss / num_rows, intercept, tuple(weights.tolist())
    )
