"""Test the censored model against known coefficients and a reference likelihood in Python."""

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col

from issueclock.functions.times import utc
from issueclock.models.normal_tail import conditional_quantile, log_tail_and_hazard
from issueclock.models.numerics import NotConvergedError
from issueclock.plans.inputs import training_issues

NOW = utc(2024, 1, 1)
TRUE_COEFFICIENTS = {"comment_count": 0.3, "num_assignees": -0.8, "label_count": 0.0}


def normal_tail_probability(z):
    return 0.5 * math.erfc(z / math.sqrt(2))


def objective(model, inputs, observed_hours, is_open):
    """Return the L2-regularized loss for ``model``, given as ``(intercept, *weights, sigma)``."""
    intercept, *weights, sigma = model
    z_scores = (np.log1p(observed_hours) - intercept - inputs @ weights) / sigma
    losses = [
        (
            -math.log(normal_tail_probability(z))
            if censored
            else math.log(sigma) + z * z / 2
        )
        for z, censored in zip(z_scores, is_open)
    ]
    return np.mean(losses) + 0.001 * np.square(weights).sum()


def assert_minimizes_objective(model, observed_df):
    fitted = model.stages[-1]
    df = model.transform(observed_df).withColumn(
        "inputs", vector_to_array(col("features"))
    )
    df = df.select("inputs", "observed_hours", "is_open").toPandas()
    data = np.stack(df.inputs), df.observed_hours.to_numpy(), df.is_open
    params = np.array([fitted["intercept"], *fitted["weights"], fitted["sigma"]])
    fitted_loss = objective(params, *data)
    for delta in np.vstack([np.eye(len(params)), -np.eye(len(params))]) * 1e-4:
        assert (params + delta)[-1] < 0.01 or objective(
            params + delta, *data
        ) >= fitted_loss - 1e-13


def test_log_tail_and_hazard_are_accurate_for_moderate_and_extreme_z():
    z = np.linspace(-37, 37, 2_001)
    log_tail, hazard = log_tail_and_hazard(z)
    assert np.exp(log_tail) == pytest.approx(
        [normal_tail_probability(x) for x in z], rel=1e-11, abs=0
    )
    assert hazard == pytest.approx(
        [NormalDist().pdf(x) / normal_tail_probability(x) for x in z], rel=1e-11, abs=0
    )
    assert log_tail_and_hazard(np.array([1e4]))[1] == pytest.approx(
        1e4 + 1e-4, rel=1e-12
    )


@pytest.mark.parametrize("share", [0.01, 0.5, 0.9])
def test_conditional_quantiles(share):
    z = np.array([-900, -3, 0, 0.5, 3, 20])
    expected = [
        -NormalDist().inv_cdf(normal_tail_probability(x) * (1 - share)) for x in z
    ]
    assert conditional_quantile(z, share) == pytest.approx(expected, abs=1e-9)
    excess = conditional_quantile(np.array([900.0]), share) - 900
    assert excess == pytest.approx(-math.log(1 - share) / 900, rel=1e-4)
