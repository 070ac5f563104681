"""Measure calibration: how well predicted close probabilities match observed close rates."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, sqrt, try_divide, when

# Most issues in an old backlog have a near-zero close probability, so the low bins are narrower.
BIN_LOWER_BOUNDS = (0.0, 0.01, 0.02, 0.05, 0.1, 0.2, 0.4, 0.6, 0.8)


def compute_calibration(
    forecasts: DataFrame,
    group_cols: Sequence[str],
    lower_bounds: Sequence[float] = BIN_LOWER_BOUNDS,
) -> DataFrame:
    """Compare expected closes with observed ones (``did_close``) per group and ``chance`` bin.

    Each bin spans from ``chance_from`` to the next bin's lower bound. ``excess`` is observed minus
    expected closes as a z-score, and is null if every probability is 0 or 1. ``brier`` is the mean
    squared error. Rows without a probability are dropped, and empty bins are omitted.
    """
    if (
        not lower_bounds
        or lower_bounds[0] != 0
        or any(low >= high for low, high in pairwise(lower_bounds))
    ):
        raise ValueError(f"bands must begin at 0 and ascend, got {lower_bounds}")
    prob = col("chance")
    closed = col("did_close").cast("int")
    bin_start = coalesce(
        *(when(prob >= bound, float(bound)) for bound in reversed(lower_bounds))
    )
    stddev = sqrt(F.sum(prob * (1 - prob)))
    return (
        forecasts.dropna(subset="chance")
        .groupBy(*group_cols, bin_start.alias("chance_from"))
        .agg(
            count("*").alias("open_issues"),
            F.sum(prob).alias("expected_closes"),
            F.sum(closed).alias("known_closes"),
            try_divide(F.sum(closed - prob), stddev).alias("excess"),
            avg((closed - prob) ** 2).alias("brier"),
        )
    )
