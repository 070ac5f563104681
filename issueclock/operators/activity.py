"""User activity and backlog reports built on the wide fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    posexplode_outer,
    struct,
    try_divide,
    when,
)

from issueclock.functions.columns import flag, or_zero
from issueclock.functions.resolution import is_open
from issueclock.functions.times import hours_between, utc_date
from issueclock.operators.keyed import greatest_per_key, top_per_key
from issueclock.operators.lifecycle import (
    dedup_issue_events,
    last_event_time,
    get_latest_events,
)
from issueclock.operators.skew import HotKeys
from issueclock.operators.star import get_issue_repos, get_user_logins
from issueclock.schemas import ACTIONS, EVENT_ORDER

# 2^15 registers give a standard error of about 0.6%, at 32 KB per sketch.
SKETCH_BITS = 15


def explode_labels(fact: DataFrame) -> DataFrame:
    """Return one row per event label, with its position. Events without labels keep one row."""
    labels = col("labels")
    entries = arrays_zip(
        labels["id"].alias("label_id"),
        labels["name"].alias("label_name"),
        labels["color"].alias("color"),
        labels["default"].alias("is_default"),
    )
    events = fact.select("event_id", "issue_id", entries.alias("entries")).distinct()
    exploded = events.select(
        "event_id",
        "issue_id",
        array_size("entries").alias("label_count"),
        posexplode_outer("entries").alias("position", "entry"),
    )
    return exploded.select("event_id", "position", "issue_id", "label_count", "entry.*")


def milestone_progress(fact: DataFrame) -> DataFrame:
    """Return each milestone's latest snapshot, with counts of issues whose latest event references it."""
    milestone_id = col("milestone.id").alias("milestone_id")
    report_cols = ("title", "state", "due_on", "open_issues", "closed_issues")
    snapshots = fact.filter(col("milestone.id").isNotNull()).select(
        milestone_id,
        "milestone.updated_at",
        *EVENT_ORDER,
        *(f"milestone.{name}" for name in report_cols),
    )
    latest_snapshots = greatest_per_key(
        snapshots, ["milestone_id"], ["updated_at", *EVENT_ORDER]
    )
    tracked_counts = (
        get_latest_events(fact, milestone_id, is_open().alias("is_open"))
        .groupBy("milestone_id")
        .agg(
            count("*").alias("tracked_issues"),
            count_if("is_open").alias("tracked_open"),
        )
    )
    total_issues = col("open_issues").cast("double") + col("closed_issues")
    return latest_snapshots.join(tracked_counts, "milestone_id", "left").select(
        "milestone_id",
        *report_cols,
        try_divide("closed_issues", total_issues).alias("progress"),
        or_zero("tracked_issues").alias("tracked_issues"),
        or_zero("tracked_open").alias("tracked_open"),
    )


def active_counts(fact: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct users and issues per day, and distinct users over a trailing window.

    One scan of the fact table builds daily HyperLogLog sketches, which the trailing count merges.
    """
    daily = fact.groupBy(utc_date("event_created_at").alias("day")).agg(
        hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        hll_sketch_estimate(hll_sketch_agg("issue_id", SKETCH_BITS)).alias("issues"),
    )
    age = col("age")
    contributions = daily.withColumn("age", explode(lit(list(range(trailing_days)))))
    return (
        contributions.groupBy(date_add("day", age).alias("event_date"))
        .agg(
            F.max(when(age == 0, hll_sketch_estimate("users"))).alias("active_users"),
            F.max(when(age == 0, col("issues"))).alias("active_issues"),
            hll_sketch_estimate(hll_union_agg("users")).alias(
                f"users_{trailing_days}d"
            ),
        )
        .filter(col("active_issues").isNotNull())
    )


def daily_backlog(fact: DataFrame, dim_issue: DataFrame) -> DataFrame:
    """Count actions and end-of-day open issues for each repository and day with events.

    The backlog is a running sum of each issue's daily state changes, so missing or duplicate
    events can't cause drift. Both windows run over daily rows, which bounds their partition size.
    """
    events = dedup_issue_events(fact, "action", flag(is_open()).alias("open"))
    issue_days = events.groupBy(
        "issue_id", utc_date("event_created_at").alias("event_date")
    ).agg(
        *(count_if(col("action") == action).alias(action) for action in ACTIONS),
        F.max(struct(*EVENT_ORDER, "open"))["open"].alias("open"),
    )
    was_open = lag("open", default=0).over(
        Window.partitionBy("issue_id").orderBy("event_date")
    )
    repo_days = (
        issue_days.withColumn("change", col("open") - was_open)
        .join(get_issue_repos(dim_issue), "issue_id", "left")
        .groupBy("repo_id", "event_date")
        .agg(*(F.sum(name).alias(name) for name in (*ACTIONS, "change")))
    )
    backlog = F.sum("change").over(Window.partitionBy("repo_id").orderBy("event_date"))
    return repo_days.select(
        "repo_id", "event_date", *ACTIONS, backlog.alias("open_at_end")
    )


def top_closers(fact: DataFrame, dim_user: DataFrame, limit: int = 3) -> DataFrame:
    """Return the users who closed the most distinct issues per organization, with their share."""
    closes = fact.filter(col("action") == "closed").select(
        "org_id", "user_id", "issue_id"
    )
    closes = closes.filter(col("org_id").isNotNull() & col("user_id").isNotNull())
    per_user = (
        closes.distinct()
        .groupBy("org_id", "user_id")
        .agg(count("*").alias("closed_issues"))
    )
    per_org = per_user.groupBy("org_id").agg(F.sum("closed_issues").alias("org_total"))
    top_users = top_per_key(
        per_user, ["org_id"], [desc("closed_issues"), "user_id"], limit
    )
    # A single bot can be a top closer in many organizations, which skews the join on user_id.
    hot_keys = HotKeys.of(closes, ["org_id", "user_id"], "user_id")
    return hot_keys.lookup(
        top_users.join(per_org, "org_id"), get_user_logins(dim_user), "user_id"
    ).select(
        "org_id",
        "rank",
        "user_id",
        "login",
        "closed_issues",
        (col("closed_issues") / col("org_total")).alias("share"),
    )


def oldest_open_issues(fact: DataFrame, limit: int = 5) -> DataFrame:
    """Return each organization's oldest open issues, with ages as of the last event in ``fact``."""
    report_cols = ("issue_title", "num_assignees", "issue_created_at")
    open_issues = (
        get_latest_events(fact, "org_id", "issue_state", *report_cols)
        .filter(is_open())
        .dropna(subset=["org_id", "issue_created_at"])
    )
    age = hours_between("issue_created_at", last_event_time(fact))
    return top_per_key(
        open_issues, ["org_id"], ["issue_created_at", "issue_id"], limit
    ).select("org_id", "rank", "issue_id", *report_cols, age.alias("age_hours"))
