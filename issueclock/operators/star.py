"""Star schema joins between the fact table and its dimensions.

Storage does not enforce key constraints, so dimensions are deduplicated to one row per id before
joining. Null or unmatched keys produce nulls; events are never dropped or duplicated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from issueclock.operators.dimensions import dedup_dimension
from issueclock.operators.keyed import union_all
from issueclock.operators.skew import HotKeys, lookup

_EVENT_KEY = ["event_id"]


def _select_dimension_attributes(
    dimension: DataFrame, key: str, **source_cols: str
) -> DataFrame:
    columns = [col(source).alias(name) for name, source in source_cols.items()]
    return dedup_dimension(dimension.select(col("id"), *columns)).withColumnRenamed(
        "id", key
    )


def get_issue_repos(dim_issue: DataFrame) -> DataFrame:
    """Return one ``(issue_id, repo_id)`` row per issue, as fact tables have no repository key."""
    return dim_issue.groupBy(col("id").alias("issue_id")).agg(
        F.max("repo_id").alias("repo_id")
    )


def get_repo_names(dim_repo: DataFrame) -> DataFrame:
    return _select_dimension_attributes(dim_repo, "repo_id", repo_name="name")


def get_user_logins(dim_user: DataFrame) -> DataFrame:
    return _select_dimension_attributes(dim_user, "user_id", login="login")


def join_org(
    events: DataFrame, dim_org: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``org_name`` and ``org_url``."""
    orgs = _select_dimension_attributes(
        dim_org, "org_id", org_name="name", org_url="url"
    )
    return (hot_keys or HotKeys.of(events, _EVENT_KEY, "org_id")).lookup(
        events, orgs, "org_id"
    )


def join_user(
    events: DataFrame, dim_user: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``actor_login`` for the user who triggered the event, who may not be the issue author."""
    actors = get_user_logins(dim_user).withColumnRenamed("login", "actor_login")
    return (hot_keys or HotKeys.of(events, _EVENT_KEY, "user_id")).lookup(
        events, actors, "user_id"
    )


def join_issue_repo(
    events: DataFrame,
    dim_issue: DataFrame,
    dim_repo: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``repo_id``, ``creator_id``, ``issue_opened_at`` and ``repo_name``.

    The two dimensions are joined first so that the events are shuffled only once.
    """
    issues = dim_issue.select(
        col("id").alias("issue_id"),
        "repo_id",
        "creator_id",
        col("created_at").alias("issue_opened_at"),
    ).distinct()
    issues_with_repo = lookup(issues, get_repo_names(dim_repo), "repo_id", ["issue_id"])
    return (hot_keys or HotKeys.of(events, _EVENT_KEY, "issue_id")).lookup(
        events, issues_with_repo, "issue_id"
    )


def enrich_events(
    fact: DataFrame,
    dim_org: DataFrame,
    dim_user: DataFrame,
    dim_issue: DataFrame,
    dim_repo: DataFrame,
) -> DataFrame:
    """Deduplicate events and add their organization, actor, issue and repository attributes."""
    join_keys = ("user_id", "issue_id", "org_id")
    events = fact.select("event_id", "action", *join_keys).distinct()
    hot_keys = HotKeys.of(events, _EVENT_KEY, *join_keys)
    # Join the smallest dimension last: it is the most likely to be broadcast, in which case its
    # columns are never shuffled.
    events = join_issue_repo(
        join_user(events, dim_user, hot_keys), dim_issue, dim_repo, hot_keys
    )
    return join_org(events, dim_org, hot_keys).select(
        "event_id",
        "action",
        "issue_id",
        "org_name",
        "org_url",
        "actor_login",
        "repo_id",
        "creator_id",
        "issue_opened_at",
        "repo_name",
    )


def find_orphan_keys(
    df: DataFrame, table_name: str, id_col: str, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return non-null foreign key values that have no matching dimension row.

    ``dimensions`` maps each foreign key column to its dimension. Rows are counted per value before
    the join, so hot keys are reduced to a single row and cannot skew it.
    """
    qualified_names = {key: f"{table_name}.{key}" for key in dimensions}
    referenced_keys = (
        df.select(id_col, *dimensions)
        .distinct()
        .unpivot(
            [],
            [col(key).alias(qualified_names[key]) for key in dimensions],
            "foreign_key",
            "id",
        )
        .filter(col("id").isNotNull())
        .groupBy("foreign_key", "id")
        .agg(count("*").alias("referring_rows"))
    )
    dimension_keys = union_all(
        dimension.select(lit(qualified_names[key]).alias("foreign_key"), "id")
        for key, dimension in dimensions.items()
    ).distinct()
    orphan_keys = referenced_keys.join(
        dimension_keys, ["foreign_key", "id"], "left_anti"
    )
    return orphan_keys.withColumnRenamed("id", "missing_id")
