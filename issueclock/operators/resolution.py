"""Issue resolution time metrics by organization, repository, label and feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    percentile_approx,
    product,
    when,
)

from issueclock.functions.columns import flag, or_zero
from issueclock.functions.labels import label_count, label_names
from issueclock.functions.resolution import (
    CLASS_EDGES,
    hours_to_close,
    is_open,
    resolution_hours,
)
from issueclock.functions.text import text_chars
from issueclock.functions.times import (
    SECONDS_PER_DAY,
    hours_between,
    micros_between,
    weekday_opened,
)
from issueclock.operators.dimensions import build_dim_org
from issueclock.operators.events import parse_accepted_keys, dedup_events
from issueclock.operators.lifecycle import (
    OUTCOME_COLUMNS,
    dedup_issue_events,
    order_issue_history,
    last_event_time,
    get_latest_events,
)
from issueclock.operators.ordered import Lead, add_median_candidates
from issueclock.operators.star import get_issue_repos, get_repo_names
from issueclock.sources.storage import checkpointed

# The rank error of an approximate percentile is at most the group size divided by this value.
PERCENTILE_ACCURACY = 2_000

# Issue length bucket width in characters, and the index of the last, open-ended bucket.
LENGTH_STEP, LAST_LENGTH_STEP = 100, 10


def _mean_and_median() -> list[Column]:
    """Return mean and median ``hours`` aggregates for :func:`add_median_candidates` output."""
    return [avg("hours").alias("mean_hours"), avg("middle").alias("median_hours")]


def _get_resolved_issues_with_org(fact: DataFrame) -> DataFrame:
    latest = get_latest_events(fact, "org_id", resolution_hours().alias("hours"))
    return latest.filter(col("hours").isNotNull())


def org_resolution(lines: DataFrame) -> DataFrame:
    """Compute resolved issue counts and mean hours per organization from raw archive lines."""
    event_cols = ("issue_id", "org_id", *OUTCOME_COLUMNS)
    accepted = parse_accepted_keys(lines, (*event_cols, "org_name", "org_url"))
    events = dedup_events(accepted, "event_created_at", *event_cols)
    per_org = (
        _get_resolved_issues_with_org(events)
        .groupBy("org_id")
        .agg(count("*").alias("resolved_issues"), avg("hours").alias("mean_hours"))
    )
    org_names = build_dim_org(accepted).select(
        col("id").alias("org_id"), col("name").alias("org_name")
    )
    return per_org.join(org_names, "org_id", "left").select(
        "org_id", "org_name", "resolved_issues", "mean_hours"
    )


def org_percentiles(
    fact: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of resolution hours per organization using mergeable sketches."""
    estimates = percentile_approx(
        "hours", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    per_org = (
        _get_resolved_issues_with_org(fact)
        .groupBy("org_id")
        .agg(count("*").alias("resolved_issues"), estimates.alias("estimates"))
    )
    columns = [
        col("estimates")[i].alias(f"p{p}_hours") for i, p in enumerate(percentiles)
    ]
    return per_org.select("org_id", "resolved_issues", *columns)


def repo_resolution(
    fact: DataFrame, dim_issue: DataFrame, dim_repo: DataFrame
) -> DataFrame:
    """Compute issue counts by latest state, and mean and exact median hours, per repository."""
    latest = get_latest_events(
        fact,
        is_open().alias("is_open"),
        (col("issue_creator.is_bot") == 1).alias("by_bot"),
        resolution_hours().alias("hours"),
    )
    issues = checkpointed(
        latest.join(get_issue_repos(dim_issue), "issue_id", "left").select(
            "repo_id", "issue_id", "is_open", "by_bot", "hours"
        )
    )
    per_repo = (
        add_median_candidates(issues, ["repo_id"], "hours", "issue_id")
        .groupBy("repo_id")
        .agg(
            count("*").alias("issues"),
            count_if("is_open").alias("open_issues"),
            count_if("by_bot").alias("bot_issues"),
            count("hours").alias("resolved_issues"),
            *_mean_and_median(),
        )
    )
    return per_repo.join(get_repo_names(dim_repo), "repo_id", "left").select(
        "repo_id", "repo_name", *per_repo.columns[1:]
    )


def reopen_rates(fact: DataFrame) -> DataFrame:
    """Compute the share of closes followed by a reopen, by close reason and who closed."""
    is_author = col("user_id") == col("issue_creator.id")
    closed_by = when(is_author, "author").when(~is_author, "other").otherwise("unknown")
    events = dedup_issue_events(
        fact,
        "action",
        col("issue_state_reason").alias("close_reason"),
        closed_by.alias("closed_by"),
    )
    events_with_next = order_issue_history(events).annotate(
        events, next=Lead("action", "event_created_at")
    )
    hours_to_reopen = when(
        col("next.action") == "reopened",
        hours_between("event_created_at", "next.event_created_at"),
    )
    group_keys = ["close_reason", "closed_by"]
    close_events = checkpointed(
        events_with_next.filter(col("action") == "closed").select(
            *group_keys, "event_id", hours_to_reopen.alias("hours")
        )
    )
    return (
        add_median_candidates(close_events, group_keys, "hours", "event_id")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("closes"),
            count("hours").alias("undone"),
            (count("hours") / count("*")).alias("undone_share"),
            avg("middle").alias("median_hours_to_reopen"),
        )
    )


def survival_curves(fact: DataFrame, by: str = "author_association") -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of issues unresolved after each whole day.

    Open issues are right-censored at the fact table's last event; dropping them would understate
    resolution times. The windows run over pre-aggregated data with one row per day of age.
    """
    issues = get_latest_events(
        fact,
        "action",
        by,
        *OUTCOME_COLUMNS,
        was_opened=bool_or(col("action") == "opened"),
    ).filter("was_opened")
    is_closed = col("issue_state") == "closed"
    end = when(is_closed, col("issue_closed_at")).when(is_open(), last_event_time(fact))
    durations = issues.select(
        by,
        is_closed.alias("is_closed"),
        micros_between("issue_created_at", end).alias("micros"),
    ).filter(col("micros") >= 0)
    age_days = expr(f"micros div {SECONDS_PER_DAY * 1_000_000}").cast("int")
    per_day = durations.groupBy(by, age_days.alias("age_days")).agg(
        count_if("is_closed").alias("resolved"),
        count_if(~col("is_closed")).alias("censored"),
    )
    window = Window.partitionBy(by)
    at_risk = F.sum(col("resolved") + col("censored")).over(
        window.orderBy(desc("age_days"))
    )
    survival = product(1 - col("resolved") / col("at_risk")).over(
        window.orderBy("age_days")
    )
    return per_day.withColumn("at_risk", at_risk).select(
        by, "age_days", "at_risk", "resolved", "censored", survival.alias("survival")
    )


def resolution_by_feature(issues: DataFrame) -> DataFrame:
    """Aggregate resolution hours separately by weekday, assignee count, label presence and length."""
    features = {
        "weekday": weekday_opened(),
        "assignees": or_zero("num_assignees"),
        "has_labels": flag(label_count() > 0),
        "length": least(
            (text_chars() / LENGTH_STEP).cast("int"), lit(LAST_LENGTH_STEP)
        ),
    }
    per_issue = checkpointed(
        issues.select(
            "issue_id",
            hours_to_close().alias("hours"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    group_keys = ["feature", "feature_value"]
    unpivoted = per_issue.unpivot(["issue_id", "hours"], list(features), *group_keys)
    return (
        add_median_candidates(unpivoted, group_keys, "hours", "issue_id")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("issues"),
            count("hours").alias("resolved"),
            *_mean_and_median(),
        )
    )


def resolution_by_label(issues: DataFrame) -> DataFrame:
    """Aggregate resolution hours by lowercased label name across all repositories."""
    issue_labels = issues.select(
        "issue_id",
        "repo_id",
        hours_to_close().alias("hours"),
        explode(label_names()).alias("label_name"),
    )
    within_day = (col("hours") < CLASS_EDGES[0]).cast("int")
    return (
        add_median_candidates(issue_labels, ["label_name"], "hours", "issue_id")
        .groupBy("label_name")
        .agg(
            count("*").alias("issues"),
            count_distinct("repo_id").alias("repos"),
            count("hours").alias("resolved"),
            *_mean_and_median(),
            avg(within_day).alias("share_within_day"),
        )
    )
