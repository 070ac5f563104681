"""Reports on issues and their events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from issueclock.functions.times import utc
from issueclock.operators import activity, lifecycle, quality, resolution, star
from issueclock.plans.inputs import archive_lines, training_issues
from issueclock.schemas import DIM_ISSUE, DIM_ORG, DIM_REPO, DIM_USER, WIDE_FACT
from issueclock.sources.tables import read_table

MONTH_STARTS = (utc(2024, 10, 1), utc(2024, 11, 1), utc(2024, 12, 1))


def _read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WIDE_FACT)


def org_resolution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resolved issue counts and resolution times per organization from the raw archive."""
    return resolution.org_resolution(archive_lines(spark, data_dir))


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join deduplicated events to their organization, actor, issue and repository dimensions."""
    tables = (WIDE_FACT, DIM_ORG, DIM_USER, DIM_ISSUE, DIM_REPO)
    return star.enrich_events(*(read_table(spark, data_dir, table) for table in tables))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the star schema that have no matching dimension row."""
    issues, users, orgs, repos = (
        read_table(spark, data_dir, table)
        for table in (DIM_ISSUE, DIM_USER, DIM_ORG, DIM_REPO)
    )
    dimensions = {"issue_id": issues, "user_id": users, "org_id": orgs}
    fact_orphans = star.find_orphan_keys(
        _read_fact(spark, data_dir), WIDE_FACT.name, "event_id", dimensions
    )
    return fact_orphans.unionByName(
        star.find_orphan_keys(issues, DIM_ISSUE.name, "id", {"repo_id": repos})
    )


def fact_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations in the fact table that would distort resolution times."""
    return quality.run_fact_quality_checks(_read_fact(spark, data_dir))


def event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each event's labels into rows, keeping their array positions."""
    return activity.explode_labels(_read_fact(spark, data_dir))


def milestone_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each milestone's latest progress and its count of tracked issues still open."""
    return activity.milestone_progress(_read_fact(spark, data_dir))


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and issues per day, and distinct users over the trailing week."""
    return activity.active_counts(_read_fact(spark, data_dir))


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of resolution hours per organization."""
    return resolution.org_percentiles(_read_fact(spark, data_dir))


def latest_issue_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's current state from its latest event."""
    return lifecycle.latest_issue_state(_read_fact(spark, data_dir))


def issue_state_as_of(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Return each issue's point-in-time state at each cutoff, using only earlier events."""
    return lifecycle.issue_state_as_of(_read_fact(spark, data_dir), cutoffs)


def resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each issue's prediction target: hours to its last close and the resolution class."""
    return lifecycle.resolution_time(_read_fact(spark, data_dir))


def issue_state_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's state history as open and closed periods."""
    return lifecycle.state_spans(_read_fact(spark, data_dir))


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes since each issue was opened, which would cause data leakage in a model."""
    return lifecycle.snapshot_drift(_read_fact(spark, data_dir))


def repo_resolution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open, resolved and bot-created issue counts and resolution times per repository."""
    tables = (WIDE_FACT, DIM_ISSUE, DIM_REPO)
    return resolution.repo_resolution(
        *(read_table(spark, data_dir, table) for table in tables)
    )


def repo_daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, closed, reopened and still-open issues per repository and day."""
    return activity.daily_backlog(
        _read_fact(spark, data_dir), read_table(spark, data_dir, DIM_ISSUE)
    )


def reopen_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reopen rates by close reason and by who closed the issue."""
    return resolution.reopen_rates(_read_fact(spark, data_dir))


def top_closers(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return the users who closed the most issues in each organization."""
    users = read_table(spark, data_dir, DIM_USER)
    return activity.top_closers(_read_fact(spark, data_dir), users, limit)


def oldest_open_issues(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the oldest open issues in each organization, with their age."""
    return activity.oldest_open_issues(_read_fact(spark, data_dir), limit)


def resolution_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves (share of issues unresolved after each day) by author association."""
    return resolution.survival_curves(_read_fact(spark, data_dir))


def resolution_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate resolution times by weekday, assignee count, label presence and text length."""
    return resolution.resolution_by_feature(training_issues(spark, data_dir))


def resolution_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate resolution times by label name across all repositories."""
    return resolution.resolution_by_label(training_issues(spark, data_dir))
