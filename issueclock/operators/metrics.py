"""Evaluate predictions: rows with ``actual_hours`` and ``predicted_hours``.

A row is usable if both values are finite. Metrics are null when there are no usable rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from issueclock.functions.columns import is_finite, or_zero
from issueclock.functions.resolution import CLASS_EDGES, resolution_class
from issueclock.operators.ordered import add_median_candidates
from issueclock.sources.storage import checkpointed

CLASSES = range(len(CLASS_EDGES) + 1)

# Errors equal to this many decimals count as tied; smaller differences are floating-point noise.
TIE_DECIMALS = 6


def is_usable() -> Column:
    return is_finite("actual_hours") & is_finite("predicted_hours")


def absolute_error() -> Column:
    """Return the absolute error in hours, or null if the row isn't usable."""
    return when(is_usable(), F.abs(col("actual_hours") - col("predicted_hours")))


def open_share() -> Column:
    """Return an aggregate for the share of rows with a null target.

    Models are trained only on resolved issues, which tend to close faster. The larger this share,
    the more optimistically biased the scores are.
    """
    return avg(col("actual_hours").isNull().cast("int"))


def class_f1(actual: Column, predicted: Column) -> list[Column]:
    """Return per-class F1 aggregates: 2TP / (2TP + FP + FN), null for a class in neither column."""
    both_non_null = actual.isNotNull() & predicted.isNotNull()
    return [
        try_divide(
            2 * count_if((actual == label) & (predicted == label)),
            count_if(both_non_null & (actual == label))
            + count_if(both_non_null & (predicted == label)),
        )
        for label in CLASSES
    ]


def mean_ignoring_nulls(scores: Sequence[Column]) -> Column:
    return try_divide(
        sum(map(or_zero, scores)), sum(s.isNotNull().cast("int") for s in scores)
    )


def class_f1_from_hours() -> list[Column]:
    """Compute :func:`class_f1` after binning actual and predicted hours into resolution classes."""
    actual = when(is_usable(), resolution_class("actual_hours"))
    return class_f1(actual, resolution_class("predicted_hours"))


def mae_and_macro_f1() -> list[Column]:
    """Return aggregates for ``mae`` in hours and ``macro_f1``, which weights classes equally."""
    return [
        avg(absolute_error()).alias("mae"),
        mean_ignoring_nulls(class_f1_from_hours()).alias("macro_f1"),
    ]


def mae(predictions: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute mean absolute error, row counts and the share of open issues per group."""
    return predictions.groupBy(*group_by).agg(
        count("*").alias("issues"),
        count_if(is_usable()).alias("scored"),
        avg(absolute_error()).alias("mae"),
        open_share().alias("open_share"),
    )


def macro_f1(predictions: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class F1 scores and their unweighted mean for each group with usable rows."""
    scores = class_f1_from_hours()
    return (
        predictions.filter(is_usable())
        .groupBy(*group_by)
        .agg(
            count("*").alias("scored"),
            *(score.alias(f"f1_{label}") for label, score in zip(CLASSES, scores)),
            mean_ignoring_nulls(scores).alias("macro_f1"),
        )
    )


def confusion_matrix(predictions: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count usable rows per actual and predicted class, with MAE and share of the actual class.

    This reveals a model that predicts every slow issue as fast, which a mean error can hide.
    """
    prefixes = ("actual", "predicted")
    classes = [
        resolution_class(f"{prefix}_hours").alias(f"{prefix}_class")
        for prefix in prefixes
    ]
    matrix = (
        predictions.filter(is_usable())
        .groupBy(*group_by, *classes)
        .agg(count("*").alias("issues"), avg(absolute_error()).alias("mae"))
    )
    actual_class_total = F.sum("issues").over(
        Window.partitionBy(*group_by, "actual_class")
    )
    return matrix.withColumn("share_of_actual", col("issues") / actual_class_total)


def _rank_by_metric(
    scores: DataFrame, metric: Column, tiebreaker: str, limit: int
) -> DataFrame:
    """Return the ``limit`` lowest rows by ``metric``, then ``tiebreaker``, with their ``rank``."""
    with_sort_keys = scores.select(
        metric.alias("metric"), tiebreaker, struct("*").alias("row")
    )
    best = with_sort_keys.orderBy("metric", tiebreaker).limit(limit)
    sorted_rows = best.agg(sort_array(collect_list(struct("*")))["row"].alias("rows"))
    return sorted_rows.select(posexplode("rows")).select(
        "col.*", (col("pos") + 1).alias("rank")
    )


def best_configs(predictions: DataFrame, limit: int = 3) -> DataFrame:
    """Return the configurations with the lowest validation MAE. Test MAE is for reporting only."""
    splits = ("validation", "test")
    errors = (
        predictions.filter(col("split").isin(*splits))
        .groupBy("config")
        .agg(
            *(
                avg(when(col("split") == split, absolute_error())).alias(f"{split}_mae")
                for split in splits
            )
        )
        .filter(col("validation_mae").isNotNull())
    )
    best = _rank_by_metric(
        errors, F.round("validation_mae", TIE_DECIMALS), "config", limit
    )
    return best.select("rank", *errors.columns)


def _select_absolute_errors(
    predictions: DataFrame, split: str, *columns: str
) -> DataFrame:
    usable = predictions.filter((col("split") == split) & is_usable())
    return usable.select(*columns, absolute_error().alias("error"))


def gain_over_baseline(
    predictions: DataFrame, baseline: str, split: str = "test"
) -> DataFrame:
    """Compare each configuration with ``baseline``, using only the issues that both scored."""
    errors = _select_absolute_errors(predictions, split, "config", "issue_id")
    is_baseline = col("config") == baseline
    error = col("error")
    baseline_error = col("baseline_error")
    baseline_errors = errors.filter(is_baseline).select(
        "issue_id", error.alias("baseline_error")
    )
    return (
        errors.filter(~is_baseline)
        .join(baseline_errors, "issue_id")
        .groupBy("config")
        .agg(
            count("*").alias("paired_issues"),
            avg(error).alias("mae"),
            avg(baseline_error).alias("baseline_mae"),
            (1 - try_divide(avg(error), avg(baseline_error))).alias("gain"),
            count_if(error < baseline_error).alias("wins"),
            count_if(error > baseline_error).alias("losses"),
        )
    )


def error_by_repo(predictions: DataFrame, split: str = "test") -> DataFrame:
    """Return each configuration's MAE with repositories weighted equally, and its worst one."""
    repo_errors = checkpointed(
        _select_absolute_errors(predictions, split, "config", "repo_id")
        .groupBy("config", "repo_id")
        .agg(count("*").alias("issues"), avg("error").alias("error"))
    )
    negated_error = (-F.round("error", TIE_DECIMALS)).alias("badness")
    worst_repo = F.min(struct(negated_error, "repo_id", "error"))
    return (
        add_median_candidates(repo_errors, ["config"], "error", "repo_id")
        .groupBy("config")
        .agg(
            count("*").alias("repos"),
            (F.sum(col("error") * col("issues")) / F.sum("issues")).alias("issue_mae"),
            avg("error").alias("repo_mae"),
            avg("middle").alias("repo_median_mae"),
            worst_repo["repo_id"].alias("worst_repo_id"),
            worst_repo["error"].alias("worst_repo_mae"),
        )
    )
