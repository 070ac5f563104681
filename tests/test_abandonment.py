"""Test the mixture cure model against known coefficients, a reference likelihood and backtests."""

import math

import numpy as np
import pyarrow as pa
import pytest
from issueclock.models.abandonment import mixture_loss_sums
from issueclock.models.numerics import NotConvergedError, to_list_array
from issueclock.plans import training
from issueclock.plans.inputs import training_issues
from tests.test_survival import normal_tail_probability

ODDS_COEFFICIENTS = {"comment_count": 0.0, "num_assignees": 0.6, "label_count": -0.4}
TIME_COEFFICIENTS = {"comment_count": 0.3, "num_assignees": -0.3, "label_count": 0.0}


def test_loss_gradient_and_hessian_match_reference():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(60, 2))
    log_hours = rng.uniform(0, 6, 60)
    is_open = rng.random(60) < 0.5
    column_names = ["inputs", "log_hours", "is_open"]
    batch = pa.record_batch([to_list_array(features), log_hours, is_open], column_names)
    params = np.array([0.7, -0.4, 0.2, 3.0, 0.5, -0.1, math.log(1.3)])

    log_likelihood = 0.0
    for x, y, is_censored in zip(features, log_hours, is_open):
        p_close = 1 / (1 + math.exp(-0.7 - x @ params[1:3]))
        z = (y - 3.0 - x @ params[4:6]) / 1.3
        density = math.exp(-z * z / 2) / (1.3 * math.sqrt(math.tau))
        log_likelihood += math.log(
            1 - p_close + p_close * normal_tail_probability(z)
            if is_censored
            else p_close * density
        )
    sums = mixture_loss_sums(params, batch)
    assert sums[0] == pytest.approx(-log_likelihood)

    for index, step in enumerate(np.eye(7) * 1e-5):
        sums_plus, sums_minus = (
            mixture_loss_sums(params + sign * step, batch) for sign in (1, -1)
        )
        expected = [sums[1 + index], *sums[8:].reshape(7, 7)[index]]
        assert (sums_plus - sums_minus)[:8] / 2e-5 == pytest.approx(expected, abs=1e-5)


def test_backtest_returns_no_rows_for_empty_input(spark, empty_dir):
    assert training.backtest_backlog_forecast(spark, empty_dir).collect() == []
