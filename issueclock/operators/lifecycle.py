"""Track each issue's lifecycle through its events in the wide fact.

The fact may contain exact duplicates of an event. An issue's latest row is its event with the
greatest ``(event_created_at, event_id)``. That row's state is authoritative, regardless of its
action.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from issueclock.functions.columns import null_safe_not_equal
from issueclock.functions.labels import label_names
from issueclock.functions.resolution import (
    CLASS_EDGES,
    is_open,
    resolution_class,
    resolution_hours,
)
from issueclock.functions.times import as_utc, hours_between, instant
from issueclock.operators.keyed import greatest_per_key, least_per_key
from issueclock.operators.ordered import (
    Lead,
    OrderedGroups,
    Lag,
    RunningSum,
    GroupTotal,
)
from issueclock.schemas import EVENT_ORDER

# Columns needed to determine whether an issue is resolved and its resolution time.
OUTCOME_COLUMNS = ("issue_state", "issue_created_at", "issue_closed_at")

# Issue columns included in the state reports.
STATE_COLUMNS = (
    "issue_state",
    "issue_state_reason",
    "issue_comment_count",
    "num_assignees",
)


def select_issue_events(fact: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``issue_id``, the event ordering columns and ``columns``."""
    return fact.select("issue_id", *EVENT_ORDER, *columns)


def dedup_issue_events(fact: DataFrame, *columns: str | Column) -> DataFrame:
    """Return :func:`select_issue_events` with duplicates removed."""
    return select_issue_events(fact, *columns).distinct()


def order_issue_history(events: DataFrame) -> OrderedGroups:
    return OrderedGroups(events, ["issue_id"], EVENT_ORDER)


def get_latest_events(
    fact: DataFrame, *columns: str | Column, **measures: Column
) -> DataFrame:
    """Return ``columns`` of each issue's latest event, plus aggregates over all its rows."""
    return greatest_per_key(
        select_issue_events(fact, *columns), ["issue_id"], EVENT_ORDER, **measures
    )


def get_opening_events(fact: DataFrame, *columns: str | Column) -> DataFrame:
    """Return ``columns`` of the first ``opened`` event for each issue that has one."""
    opening_events = select_issue_events(
        fact.filter(col("action") == "opened"), *columns
    )
    return least_per_key(opening_events, ["issue_id"], EVENT_ORDER)


def last_event_time(fact: DataFrame) -> Column:
    """Return the fact's latest event time. Ages are measured up to it, not to wall-clock time."""
    return fact.agg(F.max("event_created_at")).scalar()


def latest_issue_state(fact: DataFrame) -> DataFrame:
    """Return each issue's current state, with its event and reopen counts."""
    report_columns = ("action", "issue_title", *STATE_COLUMNS)
    is_reopened = col("action") == "reopened"
    counts = {"event_count": count("*"), "reopen_count": count_if(is_reopened)}
    latest = greatest_per_key(
        dedup_issue_events(fact, *report_columns), ["issue_id"], EVENT_ORDER, **counts
    )
    return latest.select(
        "issue_id", "event_id", *report_columns, "event_created_at", *counts
    )


def issue_state_as_of(fact: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Return each issue's last state strictly before each cutoff, and how long it had been open."""
    utc_cutoffs = sorted({as_utc(cutoff) for cutoff in cutoffs})
    if not utc_cutoffs:
        raise ValueError("give at least one cut-off")
    event_time = col("event_created_at")
    prior_events = (
        select_issue_events(fact, *STATE_COLUMNS, "issue_created_at")
        .filter(event_time < instant(utc_cutoffs[-1]))
        .withColumn("as_of", explode(array(*map(instant, utc_cutoffs))))
        .filter(event_time < col("as_of"))
    )
    open_hours = when(is_open(), hours_between("issue_created_at", "as_of"))
    return greatest_per_key(prior_events, ["as_of", "issue_id"], EVENT_ORDER).select(
        "as_of", "issue_id", "event_id", *STATE_COLUMNS, open_hours.alias("open_hours")
    )


def resolution_time(fact: DataFrame, edges: Sequence[float] = CLASS_EDGES) -> DataFrame:
    """Compute each issue's target: hours from creation to last close, and the resolution class."""
    hours = resolution_hours()
    return get_latest_events(fact, *OUTCOME_COLUMNS, "issue_state_reason").select(
        "issue_id",
        is_open().alias("is_open"),
        hours.alias("resolution_hours"),
        resolution_class(hours, edges).alias("resolution_class"),
        when(hours.isNotNull(), col("issue_state_reason")).alias("close_reason"),
    )


def state_spans(fact: DataFrame) -> DataFrame:
    """Collapse each issue's consecutive same-state events into contiguous validity intervals."""
    events = dedup_issue_events(fact, "issue_state")
    history = order_issue_history(events)
    numbered = history.annotate(
        events,
        previous=Lag("issue_state"),
        position=RunningSum(lit(1)),
        history_length=GroupTotal(lit(1)),
    )
    is_state_change = col("previous").isNull() | null_safe_not_equal(
        "issue_state", "previous.issue_state"
    )
    spans = history.annotate(
        numbered.filter(is_state_change),
        span_no=RunningSum(lit(1)),
        following=Lead("event_created_at", "position"),
    )
    end_position = coalesce("following.position", col("history_length") + 1)
    return spans.select(
        "issue_id",
        col("span_no").cast("int").alias("span_no"),
        "issue_state",
        col("event_created_at").alias("valid_from"),
        col("following.event_created_at").alias("valid_to"),
        (end_position - col("position")).alias("events"),
        hours_between("event_created_at", "following.event_created_at").alias(
            "span_hours"
        ),
    )


def snapshot_drift(fact: DataFrame) -> DataFrame:
    """Compare each issue's latest snapshot with its first ``opened`` snapshot.

    Any field that changes would leak the target if a model read it from a later event.
    """
    # Compare bodies by SHA-256 hash, since they account for most of the table's size.
    snapshot = struct(
        *EVENT_ORDER,
        "issue_title",
        unhex(sha2("issue_body", 256)).alias("body"),
        "org_id",
        col("milestone.id").alias("milestone_id"),
        "issue_comment_count",
        "num_assignees",
        label_names().alias("labels"),
    )
    snapshot_pairs = (
        fact.select("issue_id", "action", snapshot.alias("snapshot"))
        .groupBy("issue_id")
        .agg(
            F.min(when(col("action") == "opened", col("snapshot"))).alias("first"),
            F.max("snapshot").alias("latest"),
        )
    )
    first, latest = col("first"), col("latest")
    return snapshot_pairs.filter(first["event_id"] != latest["event_id"]).select(
        "issue_id",
        null_safe_not_equal(first["issue_title"], latest["issue_title"]).alias(
            "title_changed"
        ),
        null_safe_not_equal(first["body"], latest["body"]).alias("body_changed"),
        null_safe_not_equal(first["org_id"], latest["org_id"]).alias("org_changed"),
        null_safe_not_equal(first["milestone_id"], latest["milestone_id"]).alias(
            "milestone_changed"
        ),
        (latest["issue_comment_count"] - first["issue_comment_count"]).alias(
            "comments_added"
        ),
        (latest["num_assignees"].cast("bigint") - first["num_assignees"]).alias(
            "assignees_added"
        ),
        sort_array(array_except(latest["labels"], first["labels"])).alias(
            "labels_added"
        ),
        sort_array(array_except(first["labels"], latest["labels"])).alias(
            "labels_removed"
        ),
    )
