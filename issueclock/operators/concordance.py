"""Compute the concordance index over all pairs of issues without enumerating the pairs.

Two issues are comparable if one is known to have closed faster: in less time than the other took,
or in no more time than the other has been open. Unlike a mean error, the index therefore includes
open (right-censored) issues.

Issues are ranked by time and by score, so a discordant pair is an inversion between the rankings.
Both rankings are split into stripes (rank ranges of bounded size). Inversions within a stripe are
counted in one task, and those across stripes come from running sums over the grid of stripes.
Issues with the same time and score collapse into one weighted point, so ties can't skew a stripe.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
)

from issueclock.functions.columns import is_finite, or_zero
from issueclock.operators.ordered import OrderedGroups, RunningSum, GroupTotal
from issueclock.shipping import ship_package
from issueclock.sources.storage import checkpointed

# Points per stripe. The square root of the point count is used instead if it is larger, so the grid
# never exceeds the size of the input.
STRIPE_POINTS = 65_536


def count_weighted_inversions(
    values: np.ndarray, left_weights: np.ndarray, right_weights: np.ndarray
) -> int:
    """Sum ``left_weights[i] * right_weights[j]`` over all i < j with ``values[i] > values[j]``."""
    ranks = np.argsort(np.argsort(values, kind="stable"))
    total = 0
    # Count each pair at the highest bit where its ranks differ. At that point, ranks sharing the
    # higher bits form a contiguous run in original order, whose start index is its minimum rank.
    for bit in reversed(range(len(ranks).bit_length())):
        is_high = (ranks >> bit) & 1
        prefix_sums = np.cumsum(left_weights * is_high) - left_weights * is_high
        run_starts = ranks >> (bit + 1) << (bit + 1)
        total += int(
            (prefix_sums - prefix_sums[run_starts]) @ (right_weights * (1 - is_high))
        )
        order = np.argsort(ranks >> bit, kind="stable")
        ranks = ranks[order]
        left_weights = left_weights[order]
        right_weights = right_weights[order]
    return total


def _weight_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("closed", "issues")]


def _count_comparable_pairs(
    points: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Return partial counts, in column ``name``, of comparable pairs with the same ``keys``."""
    per_time = points.groupBy(*keys, "hours", "is_open").agg(*_weight_sums())
    ordered_groups = OrderedGroups(per_time, keys, ["hours", "is_open"])
    cumulative = ordered_groups.annotate(
        per_time, closed_so_far=RunningSum(col("closed"))
    )
    return cumulative.select(
        *keys, expr("issues * (closed_so_far - closed)").alias(name)
    )


def _count_inversions_within_stripes(
    striped: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count inversions within each time stripe, and within each score stripe across time stripes."""

    def count_stripe_inversions(stripe: pa.Table) -> pa.Table:
        ordered = stripe.sort_by([("place", "ascending"), ("score_rank", "ascending")])
        columns = (
            ordered[name].to_numpy() for name in ("score_rank", "closed", "issues")
        )
        pair_count = pa.array([count_weighted_inversions(*columns)], pa.int64())
        return (
            stripe.select(group_cols)
            .slice(0, 1)
            .append_column("discordant", pair_count)
        )

    ship_package(striped.sparkSession)
    stack_expr = (
        "stack(2, 'time', time_stripe, time_rank, 'score', score_stripe, time_stripe)"
    )
    stacked = striped.select(
        *group_cols,
        expr(stack_expr).alias("axis", "stripe", "place"),
        "score_rank",
        "closed",
        "issues",
    )
    schema = striped.select(
        *group_cols, col("issues").alias("discordant")
    ).schema.toNullable()
    return stacked.groupBy(*group_cols, "axis", "stripe").applyInArrow(
        count_stripe_inversions, schema
    )


def _count_inversions_across_stripes(
    striped: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count inversions between points that share neither a time stripe nor a score stripe.

    Each pair is counted in the grid cell with the earlier issue's score and the later one's time.
    """
    cell_keys = [*group_cols, "time_stripe", "score_stripe"]
    score_stripes = explode(sequence(lit(0), "last_stripe")).alias("score_stripe")
    empty_grid = (
        striped.select(*group_cols, "time_stripe", "last_stripe")
        .distinct()
        .select("*", score_stripes)
    )
    grid = (
        striped.unionByName(empty_grid, allowMissingColumns=True)
        .groupBy(*cell_keys)
        .agg(*_weight_sums())
    )

    def sum_preceding(weight_col: str, order_col: str) -> Column:
        window = Window.partitionBy(
            *(name for name in cell_keys if name != order_col)
        ).orderBy(order_col)
        return F.sum(weight_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    pair_count = sum_preceding("closed", "time_stripe") * sum_preceding(
        "issues", "score_stripe"
    )
    return grid.select(*group_cols, pair_count.alias("discordant"))


def _count_discordant_pairs(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    # Each ranking breaks ties using the other's sort order, so a tie is never an inversion.
    by_time = OrderedGroups(points, group_cols, ["hours", "is_open", "score"])
    by_score = OrderedGroups(points, group_cols, ["score", "hours", "is_open"])
    one = lit(1)
    stripe_size = max(STRIPE_POINTS, math.isqrt(points.count()))
    time_ranked = checkpointed(
        by_time.annotate(points, time_rank=RunningSum(one), last_rank=GroupTotal(one))
    )
    ranked = by_score.annotate(time_ranked, score_rank=RunningSum(one))
    stripe_cols = {
        f"{n}_stripe": expr(f"{n}_rank div {stripe_size}")
        for n in ("time", "score", "last")
    }
    striped = checkpointed(ranked.withColumns(stripe_cols))
    return _count_inversions_within_stripes(striped, group_cols).union(
        _count_inversions_across_stripes(striped, group_cols)
    )


def concordance(
    df: DataFrame,
    group_cols: Sequence[str],
    hours: Column,
    score: Column,
    is_open: Column | bool = False,
) -> DataFrame:
    """Compute the exact Harrell's C-index per group, for a ``score`` expected to rise with ``hours``.

    Returns counts of ``issues``, ``comparable`` pairs, and comparable pairs that are ``discordant``
    or ``tied`` on score. ``concordance`` is the fraction ordered correctly, with ties counting as
    half. It is 0.5 for random scores and null if no pair is comparable. For an open issue,
    ``hours`` is its age. Rows with a non-finite time or score, or a null state, are dropped.
    Duplicate rows count as separate issues.
    """
    if not (group_cols := list(group_cols)):
        raise ValueError(
            "name a column to group by; a constant one gives a single group"
        )
    values = {"hours": hours, "score": score, "is_open": lit(is_open)}
    projected = df.select(
        *group_cols, *(value.alias(name) for name, value in values.items())
    )
    valid = projected.filter(
        is_finite("hours") & is_finite("score") & col("is_open").isNotNull()
    )
    counts = count_if(~col("is_open")).alias("closed"), count("*").alias("issues")
    points = checkpointed(valid.groupBy(*valid.columns).agg(*counts))

    partial_counts = points.select(*group_cols, "issues")
    for pair_counts in (
        _count_comparable_pairs(points, group_cols, "comparable"),
        _count_discordant_pairs(points, group_cols),
        _count_comparable_pairs(points, [*group_cols, "score"], "tied").drop("score"),
    ):
        partial_counts = partial_counts.unionByName(
            pair_counts, allowMissingColumns=True
        )
    sums = (
        or_zero(F.sum(name)).alias(name)
        for name in partial_counts.drop(*group_cols).columns
    )
    discordance = try_divide(col("discordant") + col("tied") / 2, col("comparable"))
    return (
        partial_counts.groupBy(*group_cols)
        .agg(*sums)
        .withColumn("concordance", 1 - discordance)
    )
