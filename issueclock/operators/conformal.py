"""Model-agnostic intervals for predicted hours, using split conformal prediction.

Each validation issue has a nonconformity ratio of (1 + actual hours) / (1 + predicted hours). A low
and a high order statistic of these ratios bound a new issue's ratio with the target probability,
provided new issues are exchangeable with the validation issues. Only resolved issues have a ratio,
so the coverage guarantee applies only to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from issueclock.functions.columns import is_finite
from issueclock.operators.metrics import is_usable
from issueclock.operators.ordered import OrderedGroups, RunningSum, GroupTotal
from issueclock.operators.skew import lookup
from issueclock.sources.storage import checkpointed

COVERAGE_PERCENT = 80


def _prediction_scale() -> Column:
    return 1 + greatest("predicted_hours", lit(0.0))


def _nonconformity_ratio() -> Column:
    actual = col("actual_hours")
    return when(is_usable() & (actual >= 0), (1 + actual) / _prediction_scale())


def compute_ratio_bounds(
    held_out: DataFrame, coverage_percent: int = COVERAGE_PERCENT
) -> DataFrame:
    """Return ``low_ratio`` and ``high_ratio`` per ``config``, both null if it has too few issues.

    Ranks are exact, and each configuration's issues are split into slices for ranking.
    """
    if coverage_percent not in range(1, 100):
        raise ValueError(
            f"percent must be a whole number from 1 to 99, got {coverage_percent}"
        )
    ratios = checkpointed(
        held_out.select(
            "config", "issue_id", _nonconformity_ratio().alias("ratio")
        ).dropna()
    )
    ranked = OrderedGroups(ratios, ["config"], ["ratio", "issue_id"]).annotate(
        ratios, place=RunningSum(lit(1)), issues=GroupTotal(lit(1))
    )
    tail_rank = expr(f"(issues + 1) * {100 - int(coverage_percent)} div 200")
    bound_ranks = {"low_ratio": tail_rank, "high_ratio": col("issues") + 1 - tail_rank}
    return ranked.groupBy("config").agg(
        *(
            F.max(when(col("place") == rank, col("ratio"))).alias(name)
            for name, rank in bound_ranks.items()
        )
    )


def prediction_intervals(
    scored: DataFrame, coverage_percent: int = COVERAGE_PERCENT
) -> DataFrame:
    """Return each finite test prediction with its ``low_hours`` and ``high_hours`` bounds.

    ``scored`` must have one row per configuration and issue. Negative predictions are treated as
    0 hours. With too few validation issues, the interval is unbounded (0 to null). ``is_covered``
    is null for unresolved issues.
    """
    bounds = checkpointed(
        compute_ratio_bounds(scored.filter("split = 'validation'"), coverage_percent)
    )
    test_predictions = scored.filter(
        (col("split") == "test") & is_finite("predicted_hours")
    )
    low = col("low_ratio")
    high = col("high_ratio")
    is_covered = when(
        _nonconformity_ratio().isNotNull(),
        low.isNull() | _nonconformity_ratio().between(low, high),
    )
    return lookup(test_predictions, bounds, "config", ["config", "issue_id"]).select(
        "config",
        "issue_id",
        "predicted_hours",
        greatest(low * _prediction_scale() - 1, lit(0.0)).alias("low_hours"),
        when(
            high.isNotNull(), greatest(high * _prediction_scale() - 1, lit(0.0))
        ).alias("high_hours"),
        is_covered.alias("is_covered"),
    )
