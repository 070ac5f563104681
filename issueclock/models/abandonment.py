"""Jointly model whether an issue will ever close and its time to close if it does.

The censored model assumes that every issue eventually closes. When many are abandoned, it fits a
heavier tail to explain them and then overpredicts closes in a stale backlog. This mixture cure
model has two components instead: a logistic regression for whether an issue ever closes, and a
log-normal time to close for those that do. A closed issue is known to belong to that group. An open
one is either abandoned or slow, and abandonment becomes more likely the longer it stays open.

Both components are fitted jointly by Newton's method; each step is one pass that returns only sums.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from issueclock.models.survival import (
    CensoredLogNormal,
    LogNormalHours,
    TimeLosses,
    linear_in_features,
)


def _softplus(values: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, values)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-_softplus(-log_odds))


def mixture_loss_sums(point: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Return the negative log-likelihood, gradient and Hessian, with logistic parameters first."""
    num_odds_params = len(point) // 2
    time_losses = TimeLosses(point[num_odds_params:], batch)
    inputs = time_losses.inputs
    log_odds = time_losses.inputs @ point[:num_odds_params]
    # For an open issue, the log odds of ever closing given how long it has been open.
    posterior_log_odds = log_odds - time_losses.loss
    loss = _softplus(log_odds) - np.where(
        time_losses.is_open, _softplus(posterior_log_odds), posterior_log_odds
    )

    prior = _sigmoid(log_odds)
    posterior = np.where(time_losses.is_open, _sigmoid(posterior_log_odds), 1.0)
    posterior_variance = posterior * (1 - posterior)
    time_gradient, time_hessian = time_losses.derivatives(
        posterior * time_losses.slope,
        posterior * time_losses.bend - posterior_variance * time_losses.slope**2,
    )
    odds_hessian = (inputs.T * (prior * (1 - prior) - posterior_variance)) @ inputs
    cross_hessian = (
        -(inputs.T * (posterior_variance * time_losses.slope)) @ time_losses.falls
    )
    hessian = np.block([[odds_hessian, cross_hessian], [cross_hessian.T, time_hessian]])
    odds_gradient = (prior - posterior) @ inputs
    return np.concatenate([[loss.sum()], odds_gradient, time_gradient, hessian.ravel()])


class MixtureHours(LogNormalHours):
    """A time-to-close model that adds ``closing_log_odds``: log odds of a new issue ever closing."""

    def __init__(
        self,
        names: Sequence[str] = (),
        odds_weights: Sequence[float] = (),
        odds_intercept: float | None = None,
        **time_params,
    ):
        super().__init__(names, **time_params)
        odds_params = {
            "odds_weights": list(odds_weights),
            "odds_intercept": odds_intercept,
        }
        self._set(values=self.getOrDefault(self.values) | odds_params)

    def summary(self) -> dict:
        return super().summary() | {
            "odds_intercept": self["odds_intercept"],
            "odds_weights": dict(zip(self["names"], self["odds_weights"])),
        }

    def _transform(self, issues: DataFrame) -> DataFrame:
        log_odds = linear_in_features(self["odds_weights"], self["odds_intercept"])
        return super()._transform(issues).withColumn("closing_log_odds", log_odds)


class CensoredMixture(CensoredLogNormal):
    """Estimator for :class:`MixtureHours`; the penalty applies to the weights of both components.

    Abandoned issues can be distinguished from slow ones only if some have been observed for longer
    than the typical time to close. If there are no closed issues, the model predicts nulls.
    """

    def _solve(
        self,
        evaluate: Callable,
        names: list[str],
        initial_params: np.ndarray,
        ridge: np.ndarray,
    ) -> MixtureHours:
        num_odds_params = len(names) + 1
        objective = partial(
            evaluate, mixture_loss_sums, np.append(ridge[:num_odds_params], ridge)
        )
        solution = self._minimize(
            objective, np.append(np.zeros(num_odds_params), initial_params)
        )
        intercept, *weights = solution[:num_odds_params].tolist()
        return MixtureHours(
            names, weights, intercept, **self._time_values(solution[num_odds_params:])
        )
