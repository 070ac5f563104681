"""Tests for the boosted hazard model against hand-computed values and observed closures."""

import math

import numpy as np
import pyarrow as pa
import pytest
from issueclock.operators.calibration import compute_calibration
from issueclock.plans import training
from tests.support.builders import at

NOW = at(0)
STARTS = (0, 24, 168)
NUMBERS = ["num_assignees", "label_count"]


def true_hazard_rates(assigned, labelled):
    """Return the hourly hazard rate per period, with an XOR feature interaction in the first."""
    first = np.where(assigned != labelled, 0.03, 0.005)
    second = np.where(assigned, 0.01, 0.002)
    return np.stack([first, second, np.zeros_like(first)], axis=-1)


def test_calibration_matches_hand_computed_values(spark):
    rows = [
        (7, 0.0, False),
        (7, 0.5, True),
        (7, 0.5, True),
        (7, 1.0, True),
        (7, None, True),
    ]
    predictions_df = spark.createDataFrame(
        rows, "days int, chance double, did_close boolean"
    )
    actual = sorted(
        compute_calibration(predictions_df, ["days"], (0, 0.25, 0.5)).collect()
    )
    assert actual[0] == (7, 0.0, 1, 0.0, 0, None, 0.0)
    assert actual[1:] == [pytest.approx((7, 0.5, 3, 2.0, 3, math.sqrt(2), 1 / 6))]


def test_backlog_close_probabilities_are_calibrated_and_beat_base_rate(
    spark, large_sample_dir
):
    predictions = training.boosted_closing_chances(
        spark, large_sample_dir, days=(30,)
    ).toPandas()
    base_rate = predictions.did_close.mean()
    assert predictions.issue_id.is_unique
    assert predictions.chance.mean() == pytest.approx(base_rate, rel=0.35)
    assert (
        (predictions.chance - predictions.did_close) ** 2
    ).mean() < 0.85 * base_rate * (1 - base_rate)


@pytest.mark.parametrize(
    "job", [training.closing_chance_calibration, training.category_closing_speeds]
)
def test_empty_tables_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
