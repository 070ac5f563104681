"""Per-issue features, all computed as of the time the issue was opened to avoid target leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from issueclock.functions.columns import or_zero
from issueclock.functions.labels import label_count, label_presence
from issueclock.functions.resolution import hours_to_close
from issueclock.functions.text import issue_length, text_chars
from issueclock.functions.times import MICROS_PER_HOUR, hour_opened, weekday_opened
from issueclock.operators.lifecycle import (
    get_latest_events,
    get_opening_events,
    resolution_time,
)
from issueclock.operators.ordered import OrderedGroups, RunningSum
from issueclock.operators.star import get_issue_repos
from issueclock.schemas import SNAPSHOT_COLUMNS, TRAINING_ISSUES

COMMON_LABELS = ("bug", "enhancement", "question")


def engineered_features(
    issues: DataFrame, labels: Sequence[str] = COMMON_LABELS
) -> DataFrame:
    """Compute text length, weekday opened, label presence and assignee count."""
    return issues.select(
        "issue_id",
        *issue_length(),
        weekday_opened().alias("weekday_opened"),
        *label_presence(names=labels),
        or_zero("num_assignees").alias("assignee_count"),
    )


def build_opened_issues(fact: DataFrame) -> DataFrame:
    """Build one row per issue that has an ``opened`` event.

    Features come from that event and the target from the latest one. Text is read only from the
    ``opened`` partition. Both sides of the join are already aggregated by issue, so it needs no
    extra shuffle.
    """
    opening_events = get_opening_events(
        fact,
        "issue_title",
        "issue_body",
        "author_association",
        "issue_creator.is_bot",
        "issue_comment_count",
        "num_assignees",
        "labels",
        col("milestone").isNotNull().alias("has_milestone"),
        "issue_created_at",
    )
    features = opening_events.withColumnRenamed(
        "event_created_at", "opening_recorded_at"
    ).withColumns(
        {
            "label_count": label_count(),
            "text_chars": text_chars().cast("bigint"),
            "weekday_opened": weekday_opened(),
            "hour_opened": hour_opened(),
        }
    )
    return features.drop("event_id").join(
        resolution_time(fact).drop("close_reason"), "issue_id"
    )


def build_issue_features(fact: DataFrame, dim_issue: DataFrame) -> DataFrame:
    """Build the modelling dataset: :func:`build_opened_issues` with each issue's repository."""
    return build_opened_issues(fact).join(
        get_issue_repos(dim_issue), "issue_id", "left"
    )


def training_issues(fact: DataFrame, dim_issue: DataFrame) -> DataFrame:
    """Return each issue's first ``opened`` snapshot, with its last close time if still closed.

    Issues without a repository or a creation time can't be assigned to a split and are dropped.
    """
    closed_at = when(col("issue_state") == "closed", col("issue_closed_at"))
    outcomes = get_latest_events(fact, closed_at.alias("issue_closed_at")).select(
        "issue_id", "issue_closed_at"
    )
    opening_events = get_opening_events(fact, *SNAPSHOT_COLUMNS).dropna(
        subset="issue_created_at"
    )
    repos = get_issue_repos(dim_issue).dropna(subset="repo_id")
    joined = opening_events.join(outcomes, "issue_id").join(repos, "issue_id")
    return joined.select(*TRAINING_ISSUES.schema.names)


def repo_history(issues: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compute point-in-time repository statistics as of each issue's creation.

    Every issue adds up to four entries to its repository's timeline: a query and an open entry at
    creation, an expiry when it leaves the lookback window, and a close. Running sums then give the
    statistics at each query without a self-join. A query sorts before other entries with the same
    timestamp, so it counts only strictly earlier activity.
    """
    query_type, open_type, expiry_type, close_type = range(4)
    created_micros = unix_micros("issue_created_at")
    hours = hours_to_close()

    def make_entry(
        entry_type: int, timestamp: Column, hours: Column | None = None
    ) -> Column:
        hours = lit(None).cast("double") if hours is None else hours
        return struct(
            timestamp.alias("moment"),
            lit(entry_type).alias("kind"),
            hours.alias("hours"),
        )

    entries = array(
        make_entry(query_type, created_micros),
        make_entry(open_type, created_micros),
        make_entry(expiry_type, created_micros + lookback_days * 24 * MICROS_PER_HOUR),
        make_entry(
            close_type, when(hours.isNotNull(), unix_micros("issue_closed_at")), hours
        ),
    )
    timeline = issues.select("issue_id", "repo_id", inline(entries)).dropna(
        subset="moment"
    )

    def running_count(entry_type: int) -> RunningSum:
        return RunningSum((col("kind") == entry_type).cast("int"))

    running_totals = OrderedGroups(
        timeline, ["repo_id"], ["moment", "kind", "issue_id"]
    ).annotate(
        timeline,
        opened=running_count(open_type),
        expired=running_count(expiry_type),
        resolved=running_count(close_type),
        total_hours=RunningSum(col("hours")),
    )
    return running_totals.filter(col("kind") == query_type).select(
        "issue_id",
        "repo_id",
        col("opened").alias("prior_opened"),
        col("resolved").alias("prior_resolved"),
        (col("opened") - col("resolved")).alias("prior_open"),
        try_divide("total_hours", "resolved").alias("prior_mean_hours"),
        (col("opened") - col("expired")).alias(f"opened_last_{lookback_days}d"),
    )
