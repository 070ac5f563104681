"""Estimate which repositories, authors and labels close issues faster than expected.

Mean resolution time ignores open issues, doesn't adjust for issue difficulty, and is noisy for the
many repositories with few issues. This module uses a shared frailty model instead: each category
multiplies the hazard rate of its issues by a ``speed`` drawn from a gamma distribution with mean 1.
The estimate is observed over expected closes, with the same prior pseudo-count added to both. The
pseudo-count is chosen per field by maximum marginal likelihood, so if a field's categories barely
differ, their estimates shrink almost entirely to 1.

Fields are estimated independently, so effects can be confounded: an author who files issues in one
fast repository also appears fast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    inline,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    when,
)

from issueclock.sources.storage import checkpointed

# Candidate prior pseudo-counts, spanning a coefficient of variation in speed from 200% to 1.6%.
PRIOR_STRENGTH_CANDIDATES = tuple(2 ** (step / 2) for step in range(-4, 25))

_STIRLING_THRESHOLD = 6


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifted away from 0 for six-decimal accuracy."""
    shifted = x + _STIRLING_THRESHOLD
    rising_factorial = math.prod(x + offset for offset in range(_STIRLING_THRESHOLD))
    series = (
        (shifted - 0.5) * log(shifted)
        - shifted
        + 1 / (12 * shifted)
        - 1 / (360 * shifted**3)
    )
    return series + math.log(2 * math.pi) / 2 - log(rising_factorial)


def _select_max_likelihood_priors(
    totals: DataFrame, candidates: Sequence[float]
) -> dict[str, float]:
    closes, prior = col("closes"), col("prior")
    log_likelihood = (
        _log_gamma(closes + prior)
        - _log_gamma(prior)
        - closes * log(prior)
        - (closes + prior) * log1p(col("expected_closes") / prior)
    )
    candidates_df = totals.withColumn(
        "prior", explode(lit(list(map(float, candidates))))
    )
    likelihood_df = candidates_df.groupBy("field", "prior").agg(
        F.sum(log_likelihood).alias("likelihood")
    )
    return dict(
        likelihood_df.groupBy("field")
        .agg(F.max(struct("likelihood", prior))["prior"])
        .collect()
    )


def estimate_category_frailties(
    periods: DataFrame, candidates: Sequence[float] = PRIOR_STRENGTH_CANDIDATES
) -> DataFrame:
    """Return the posterior mean ``speed`` and its ``deviation`` per ``field`` and ``category``.

    ``periods`` has one row per issue and zero-based ``period``, with ``closes``,
    ``expected_closes`` and ``categories``. Partial aggregation runs before the shuffle, so skewed
    categories are safe. If several ``candidates`` are equally likely, the largest is chosen.
    """
    if not candidates or min(candidates) <= 0:
        raise ValueError(f"the prior closes must be positive, got {candidates}")
    exploded = periods.select(
        "period", "closes", "expected_closes", inline("categories")
    )
    totals = checkpointed(
        exploded.groupBy("field", "category").agg(
            count_if(col("period") == 0).alias("issues"),
            *(F.sum(name).alias(name) for name in ("closes", "expected_closes")),
        )
    )
    prior = lit(None).cast("double")
    for field, best_prior in _select_max_likelihood_priors(
        totals, sorted(set(candidates))
    ).items():
        prior = when(col("field") == field, best_prior).otherwise(prior)
    shape = col("closes") + prior
    rate = col("expected_closes") + prior
    return totals.withColumns(
        {"prior_closes": prior, "speed": shape / rate, "deviation": sqrt(shape) / rate}
    )
