"""Assign repositories that share issue text to the same split.

Forks, mirrors and bots file the same text in many repositories. Splitting by repository alone would
leak training text into the test set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    nullif,
    sha2,
    unhex,
)

from issueclock.functions.text import tokenize
from issueclock.operators.components import connected_components
from issueclock.operators.skew import lookup
from issueclock.operators.splits import SEED, split_by_repo
from issueclock.sources.storage import checkpointed


def _text_digest() -> Column:
    """Hash the title and body tokens, returning null if there are none."""
    title, body = (
        array_join(tokenize(column), " ") for column in ("issue_title", "issue_body")
    )
    return unhex(sha2(nullif(concat_ws("\n", title, body), lit("\n")), 256))


def group_linked_repos(issues: DataFrame) -> DataFrame:
    """Group repositories into connected components linked by shared issue text.

    Returns each ``repo_id`` with its ``issues`` count and ``group_id``, the smallest id in its
    component. Repositories sharing a text are linked only to the one with the smallest id, so even
    a text found in all of them creates no more edges than there are repositories.
    """
    text_counts = issues.groupBy(_text_digest().alias("text"), "repo_id").agg(
        count("*").alias("issues")
    )
    text_counts = checkpointed(text_counts)
    with_text = text_counts.dropna(subset="text")
    text_hubs = with_text.groupBy("text").agg(
        F.min("repo_id").alias("hub"), count("*").alias("repos")
    )
    edges = lookup(
        with_text, text_hubs.filter("repos > 1"), "text", ["text", "repo_id"]
    )
    components = connected_components(
        edges.dropna(subset="hub").select("repo_id", "hub")
    )
    repos = text_counts.groupBy("repo_id").agg(F.sum("issues").alias("issues"))
    grouped_repos = repos.join(
        components.toDF("repo_id", "group_id"), "repo_id", "left"
    )
    return checkpointed(
        grouped_repos.withColumn("group_id", coalesce("group_id", "repo_id"))
    )


def split_repo_groups(
    issues: DataFrame, weights: tuple[int, int, int] = (60, 20, 20), seed: int = SEED
) -> DataFrame:
    """Assign each group from :func:`group_linked_repos` to a ``split``.

    Also adds the group's repository count (``group_repos``) and its fraction of all issues
    (``group_share``).
    """
    repos = group_linked_repos(issues)
    total_issues = repos.agg(F.sum("issues")).first()[0]
    group_sizes = repos.groupBy("group_id").agg(
        count("*").alias("group_repos"),
        (F.sum("issues") / total_issues).alias("group_share"),
    )
    group_splits = split_by_repo(
        group_sizes.withColumn("repo_id", col("group_id")), weights, seed
    )
    return checkpointed(
        lookup(repos, group_splits.drop("repo_id", "bucket"), "group_id", ["repo_id"])
    )


def summarize_split_balance(repos: DataFrame) -> dict:
    """Return the share of issues in each split and in the largest group, which can't be split."""
    split_stats = (
        repos.groupBy("split").agg(F.sum("issues"), F.max("group_share")).collect()
    )
    total_issues = sum(issue_count for _, issue_count, _ in split_stats)
    shares = {
        split: issue_count / total_issues for split, issue_count, _ in split_stats
    }
    return {
        "largest_group_share": max(
            (max_share for *_, max_share in split_stats), default=None
        ),
        "split_shares": dict.fromkeys(("train", "validation", "test"), 0.0) | shares,
    }
