"""Backtest backlog forecasts made as of a past cutoff against the closes that followed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, least, lit

from issueclock.concurrency import run_concurrently
from issueclock.models import survival
from issueclock.models.abandonment import CensoredMixture
from issueclock.models.learners import Encoder
from issueclock.operators.concordance import concordance
from issueclock.operators.keyed import union_all
from issueclock.sources.storage import checkpointed

_OUTCOME_COLUMNS = ("issue_created_at", "issue_closed_at", "is_open", "observed_hours")


def backtest_forecasts(
    observed: DataFrame,
    encoder: Encoder | None,
    horizons: Sequence[int],
    penalty: float = survival.PENALTY,
) -> DataFrame:
    """Evaluate how well each ``model`` predicts which open issues close within each horizon.

    The models are a log-normal fit on ``resolved`` issues only, the ``censored`` model, and the
    ``mixture`` that accounts for abandoned issues. All train on the issues as of the cutoff, so no
    later close leaks into training; the rows must record those closes up to the longest horizon.

    Returns one row per ``model`` and horizon in ``days``, with the expected and actual closes,
    ``brier`` (the mean squared error of the probabilities) and ``concordance`` (how often the issue
    with the higher probability closed first). The result is empty if there are no open issues, and
    the model metrics are null if there are no closed ones.
    """
    prepared = (
        Pipeline(stages=survival.preparation(encoder)).fit(observed).transform(observed)
    )
    issues = checkpointed(prepared.select("features", *_OUTCOME_COLUMNS))
    estimator_cls = survival.CensoredLogNormal
    fit_fns = {
        "resolved": partial(estimator_cls(penalty).fit, issues.filter("NOT is_open")),
        "censored": partial(estimator_cls(penalty).fit, issues),
        "mixture": partial(CensoredMixture(penalty).fit, issues),
    }
    models, horizons = run_concurrently(
        observed.sparkSession, *fit_fns.values()
    ), sorted(set(horizons))
    predictions = checkpointed(
        union_all(
            survival.closing_chances(model.transform(issues), horizons).select(
                lit(name).alias("model"), "days", "chance", "further_hours", "did_close"
            )
            for name, model in zip(fit_fns, models)
        )
    )

    group_cols = ["model", "days"]
    probability = col("chance")
    did_close = col("did_close")
    brier = avg((probability - did_close.cast("int")) ** 2).alias("brier")
    follow_up_hours = least("further_hours", col("days") * 24)
    c_index = concordance(
        predictions, group_cols, follow_up_hours, -probability, ~did_close
    ).select(*group_cols, "concordance")
    totals = predictions.groupBy(*group_cols).agg(*survival.forecast_totals(), brier)
    return totals.join(c_index, group_cols, "left")
