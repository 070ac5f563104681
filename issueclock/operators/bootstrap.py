"""Test for significant differences between configurations with a paired cluster bootstrap.

Errors are correlated within a repository, so whole repositories are resampled. This is a Poisson
bootstrap, with each weight derived from a seeded hash of the replicate and repository. All
replicates are therefore aggregated in a single pass over one row per repository, and every pair of
configurations uses the same replicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    percentile,
    sequence,
    struct,
    try_divide,
    when,
)

from issueclock.functions.resolution import resolution_class
from issueclock.operators.metrics import (
    CLASSES,
    absolute_error,
    is_usable,
    mean_ignoring_nulls,
)
from issueclock.operators.splits import SEED, md5_hash32

REPLICATES, CONFIDENCE = 1_000, 0.95

# The Poisson(1) CDF, truncated where a 32-bit draw can no longer distinguish it from 1.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(13)))
_CONFIG_PAIR_COLUMNS = ("config_a", "config_b")

# Maps a term name to its weighted sum within a replicate.
_SumFunction = Callable[[str], Column]


def poisson_weight(draw: Column) -> Column:
    """Map a uniform ``draw`` in ``[0, 1)`` to the smallest k whose Poisson(1) CDF exceeds it."""
    return sum((draw >= bound).cast("int") for bound in _POISSON_CDF)


def _sum_paired_terms_by_repo(
    scored: DataFrame, split: str, outcome: Column, terms: Mapping[str, Column]
) -> DataFrame:
    """Collect each configuration pair's shared issue count and summed ``terms`` per repository.

    The ``terms`` expressions read the two configurations' ``outcome`` from columns ``a`` and ``b``.
    """
    outcomes = scored.filter((col("split") == split) & is_usable()).select(
        "issue_id", "repo_id", "config", outcome
    )
    a, b = (
        outcomes.toDF("issue_id", "repo_id", f"config_{side}", side) for side in "ab"
    )
    sums = (
        a.join(b, ["issue_id", "repo_id"])
        .filter("config_a < config_b")
        .groupBy("repo_id", *_CONFIG_PAIR_COLUMNS)
        .agg(
            count("*").alias("issues"),
            *(F.sum(terms[name]).alias(name) for name in terms),
        )
    )
    entry = struct(*_CONFIG_PAIR_COLUMNS, "issues", *terms)
    # Set the partition count explicitly: these rows cost far more to process than their size implies.
    num_partitions = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_repo = sums.repartition(num_partitions, "repo_id").groupBy("repo_id")
    return by_repo.agg(collect_list(entry).alias("pairs"))


def _compute_bootstrap_intervals(
    by_repo: DataFrame,
    difference_fn: Callable[[_SumFunction], Column],
    output_col: str,
    replicates: int,
    confidence: float,
    seed: int,
) -> DataFrame:
    if replicates < 1 or not 0 < confidence < 1:
        raise ValueError("replicates must be positive, and confidence between 0 and 1")
    replicate = col("replicate")
    weight = col("weight")
    # Replicate 0 is the original sample.
    is_original = replicate == 0
    weighted = (
        by_repo.withColumn("replicate", explode(sequence(lit(0), lit(replicates))))
        .withColumn("draw", md5_hash32(lit(seed), replicate, col("repo_id")) / 2**32)
        .withColumn(
            "weight", when(is_original, 1).otherwise(poisson_weight(col("draw")))
        )
        .select("replicate", "weight", inline(when(weight > 0, col("pairs"))))
    )
    replicate_stats = weighted.groupBy(*_CONFIG_PAIR_COLUMNS, "replicate").agg(
        count("*").alias("repos"),
        F.sum("issues").alias("issues"),
        difference_fn(lambda term: F.sum(weight * col(term))).alias("value"),
    )
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
    ci_bounds = percentile(when(~is_original, col("value")), quantiles)
    return replicate_stats.groupBy(*_CONFIG_PAIR_COLUMNS).agg(
        F.max("issues").alias("paired_issues"),
        F.max("repos").alias("repos"),
        F.max(when(is_original, col("value"))).alias(output_col),
        ci_bounds[0].alias("ci_low"),
        ci_bounds[1].alias("ci_high"),
        ((ci_bounds[0] > 0) | (ci_bounds[1] < 0))
        .eqNullSafe(True)
        .alias("is_significant"),
    )


def error_difference_intervals(
    scored: DataFrame,
    replicates: int = REPLICATES,
    confidence: float = CONFIDENCE,
    seed: int = SEED,
    split: str = "test",
) -> DataFrame:
    """Bootstrap the MAE difference (a - b) for each configuration pair, on issues both scored.

    ``scored`` must have one row per configuration and issue. ``ci_low`` and ``ci_high`` are
    quantiles over the replicates in which any of the pair's repositories has a nonzero weight.
    ``is_significant`` is true if 0 lies strictly outside that interval.
    """

    def mae_difference(weighted_sum: _SumFunction) -> Column:
        return weighted_sum("excess") / weighted_sum("issues")

    by_repo = _sum_paired_terms_by_repo(
        scored, split, absolute_error(), {"excess": col("a") - col("b")}
    )
    return _compute_bootstrap_intervals(
        by_repo, mae_difference, "mae_difference", replicates, confidence, seed
    )


def f1_difference_intervals(
    scored: DataFrame,
    replicates: int = REPLICATES,
    confidence: float = CONFIDENCE,
    seed: int = SEED,
    split: str = "test",
) -> DataFrame:
    """Like :func:`error_difference_intervals`, but for macro F1 (a - b), where higher is better.

    F1 is not a mean over issues, so it is recomputed from each replicate's weighted counts. A class
    with no actual or predicted issues in a replicate is excluded from that configuration's mean.
    """

    def macro_f1(weighted_sum: _SumFunction, side: str) -> Column:
        suffixes = [f"{side}{label}" for label in CLASSES]
        return mean_ignoring_nulls(
            [
                try_divide(weighted_sum(f"hits_{s}"), weighted_sum(f"marks_{s}"))
                for s in suffixes
            ]
        )

    def f1_difference(weighted_sum: _SumFunction) -> Column:
        return macro_f1(weighted_sum, "a") - macro_f1(weighted_sum, "b")

    terms = {}
    for side, label in product("ab", CLASSES):
        is_actual, is_predicted = (
            (col(side)[index] == label).cast("int") for index in range(2)
        )
        terms[f"hits_{side}{label}"] = 2 * is_actual * is_predicted
        terms[f"marks_{side}{label}"] = is_actual + is_predicted
    classes = array(
        resolution_class("actual_hours"), resolution_class("predicted_hours")
    )
    by_repo = _sum_paired_terms_by_repo(scored, split, classes, terms)
    return _compute_bootstrap_intervals(
        by_repo, f1_difference, "f1_difference", replicates, confidence, seed
    )
