"""Divide issues for training and evaluation. A row's split depends on that row alone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, substring, when

from issueclock.functions.resolution import hours_to_close
from issueclock.functions.times import as_utc, instant

SEED = 42


def md5_hash32(*parts: Column) -> Column:
    """32 bits of the MD5 of integers joined by colons, which any other tool can reproduce."""
    digest = md5(concat_ws(":", *parts))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def repo_bucket(buckets: int, seed: int = SEED) -> Column:
    """A repository's bucket; null without a repository."""
    repo = col("repo_id")
    return when(repo.isNotNull(), md5_hash32(lit(seed), repo) % buckets).cast("int")


def split_by_repo(
    issues: DataFrame, weights: tuple[int, int, int] = (60, 20, 20), seed: int = SEED
) -> DataFrame:
    """Add ``bucket`` and ``split``, so that train, validation and test share no repository.

    ``weights`` are their shares of the buckets, not of the issues.
    """
    train, validation, _ = weights
    if min(weights) < 0 or sum(weights) == 0:
        raise ValueError(
            f"weights must be non-negative and not all zero, got {weights}"
        )
    bucket = col("bucket")
    split = (
        when(bucket < train, "train")
        .when(bucket < train + validation, "validation")
        .when(bucket.isNotNull(), "test")
    )
    return issues.withColumn("bucket", repo_bucket(sum(weights), seed)).withColumn(
        "split", split
    )


def split_by_time(
    issues: DataFrame, valid_from: datetime, test_from: datetime
) -> DataFrame:
    """Add ``split`` by creation time, ``target_hidden`` and ``target_hours``.

    A close that came after its issue's period had ended was not known then, so its target is
    hidden. Equal dates leave the validation set empty.
    """
    if as_utc(valid_from) > as_utc(test_from):
        raise ValueError("the validation period must not begin after the test period")
    created = col("issue_created_at")
    hours = hours_to_close()
    in_train = created < instant(valid_from)
    before_test = created < instant(test_from)
    period_end = when(in_train, instant(valid_from)).when(
        before_test, instant(test_from)
    )
    hidden = hours.isNotNull() & (col("issue_closed_at") >= period_end).eqNullSafe(True)
    return issues.withColumns(
        {
            "split": when(in_train, "train")
            .when(before_test, "validation")
            .otherwise("test"),
            "target_hidden": hidden,
            "target_hours": when(~hidden, hours),
        }
    )


def filter_created_before(issues: DataFrame, cutoff: datetime) -> DataFrame:
    return issues.filter(col("issue_created_at") < instant(cutoff))


def filter_resolved(issues: DataFrame) -> DataFrame:
    """The resolved issues, with ``actual_hours``."""
    return issues.withColumn("actual_hours", hours_to_close()).dropna(
        subset="actual_hours"
    )


def split_temporal_holdout(
    issues: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """What a model built at ``cutoff`` could learn from, and what it would then have to score.

    The first are the issues resolved before that moment, the second all created from it on. Both
    have ``actual_hours``.
    """
    past = filter_resolved(issues.filter(col("issue_closed_at") < instant(cutoff)))
    future = issues.filter(col("issue_created_at") >= instant(cutoff))
    return past, future.withColumn("actual_hours", hours_to_close())
