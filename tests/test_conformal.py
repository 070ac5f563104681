"""Tests for conformal prediction intervals: hand-computed bounds and empirical coverage."""

import numpy as np
import pytest

from issueclock.operators.conformal import prediction_intervals
from issueclock.schemas import LOGGED_PREDICTIONS


def make_predictions_df(spark, *rows):
    """Build a DataFrame from ``(config, split, actual_hours, predicted_hours)`` tuples."""
    rows_with_ids = [(config, n, 1, *rest) for n, (config, *rest) in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, LOGGED_PREDICTIONS.schema)


def test_intervals_match_hand_computed_values(spark):
    test_rows = [(1.0, 3.0), (15.5, 3.0), (None, -5.0), (2.0, float("nan"))]
    validation_rows = [
        (0.0, 1.0),
        (1.0, 1.0),
        (7.0, 1.0),
        (None, 1.0),
        (-3.0, 1.0),
        (9.0, None),
    ]
    predictions_df = make_predictions_df(
        spark,
        *(("ample", "test", *row) for row in test_rows),
        ("scant", "test", 900.0, 3.0),
        ("untried", "test", None, 3.0),
        ("scant", "validation", 1.0, 1.0),
        ("ample", "train", 500.0, 1.0),
        *(("ample", "validation", *row) for row in validation_rows),
    )
    assert sorted(prediction_intervals(predictions_df, 50).collect()) == [
        ("ample", 0, 3.0, 1.0, 15.0, True),
        ("ample", 1, 3.0, 1.0, 15.0, False),
        ("ample", 2, -5.0, 0.0, 3.0, None),
        ("scant", 4, 3.0, 0.0, None, True),
        ("untried", 5, 3.0, 0.0, None, None),
    ]
    with pytest.raises(ValueError, match="percent"):
        prediction_intervals(predictions_df, 100)


def test_nominal_coverage_holds_for_biased_model_with_skewed_errors(strained_spark):
    rng = np.random.default_rng(0)
    predicted = rng.uniform(0, 300, 8_000)
    actual = (1 + predicted) * np.exp(rng.exponential(1, 8_000)) - 1
    splits = ["validation"] * 3_999 + ["test"] * 4_001
    rows = zip(["low"] * 8_000, splits, actual.tolist(), predicted.tolist())
    intervals = prediction_intervals(
        make_predictions_df(strained_spark, *rows), 90
    ).toPandas()
    ratios = np.sort(((1 + actual) / (1 + predicted))[:3_999])
    assert np.allclose(
        1 + intervals.low_hours, ratios[199] * (1 + intervals.predicted_hours)
    )
    assert np.allclose(
        1 + intervals.high_hours, ratios[-200] * (1 + intervals.predicted_hours)
    )
    assert intervals.is_covered.mean() == pytest.approx(0.9, abs=0.02)
