"""Jobs that evaluate logged predictions. Duplicate log rows are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from issueclock.operators import bootstrap, conformal, metrics
from issueclock.operators.concordance import concordance
from issueclock.operators.splits import SEED
from issueclock.schemas import LOGGED_PREDICTIONS
from issueclock.sources.tables import read_table

_GROUP_KEYS = ("config", "split")


def _read_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    # Rows with the same config and issue are duplicates. Including split in the deduplication key
    # allows predicate pushdown on it and leaves only fixed-width columns to aggregate.
    return read_table(spark, data_dir, LOGGED_PREDICTIONS).dropDuplicates(
        [*_GROUP_KEYS, "issue_id"]
    )


def mae_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean absolute error and the share of open issues per configuration and split."""
    return metrics.mae(_read_logged_predictions(spark, data_dir), _GROUP_KEYS)


def macro_f1_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 for the three resolution classes, and macro F1, per configuration and split."""
    return metrics.macro_f1(_read_logged_predictions(spark, data_dir), _GROUP_KEYS)


def confusion_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of resolution classes per configuration and split."""
    return metrics.confusion_matrix(
        _read_logged_predictions(spark, data_dir), _GROUP_KEYS
    )


def concordance_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the concordance index over pairs of resolved issues per configuration and split."""
    actual = col("actual_hours")
    predicted = col("predicted_hours")
    return concordance(
        _read_logged_predictions(spark, data_dir), _GROUP_KEYS, actual, predicted
    )


def best_configs(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return the configurations with the lowest validation error, along with their test error."""
    return metrics.best_configs(_read_logged_predictions(spark, data_dir), limit)


def gain_over_baseline(
    spark: SparkSession, data_dir: str, baseline: str = "linear"
) -> DataFrame:
    """Compare each configuration with the baseline on the test issues that both scored."""
    return metrics.gain_over_baseline(
        _read_logged_predictions(spark, data_dir), baseline
    )


def repo_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test error with repositories weighted equally, so that large ones don't dominate."""
    return metrics.error_by_repo(_read_logged_predictions(spark, data_dir))


def error_difference_intervals(
    spark: SparkSession,
    data_dir: str,
    replicates: int = bootstrap.REPLICATES,
    confidence: float = bootstrap.CONFIDENCE,
    seed: int = SEED,
) -> DataFrame:
    """Bootstrap a confidence interval for each configuration pair's test MAE difference."""
    predictions = _read_logged_predictions(spark, data_dir)
    return bootstrap.error_difference_intervals(
        predictions, replicates, confidence, seed
    )


def f1_difference_intervals(
    spark: SparkSession,
    data_dir: str,
    replicates: int = bootstrap.REPLICATES,
    confidence: float = bootstrap.CONFIDENCE,
    seed: int = SEED,
) -> DataFrame:
    """Bootstrap a confidence interval for each configuration pair's test macro F1 difference."""
    return bootstrap.f1_difference_intervals(
        _read_logged_predictions(spark, data_dir), replicates, confidence, seed
    )


def prediction_intervals(
    spark: SparkSession, data_dir: str, percent: int = conformal.COVERAGE_PERCENT
) -> DataFrame:
    """Compute conformal test intervals, calibrated on each configuration's validation errors."""
    return conformal.prediction_intervals(
        _read_logged_predictions(spark, data_dir), percent
    )
