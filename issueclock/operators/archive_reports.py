"""Profiling and data quality reports on the raw archive, before it is loaded."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    sha2,
    struct,
    unhex,
)

from issueclock.functions.columns import or_zero
from issueclock.operators.events import (
    VERSION_ORDER,
    parse_accepted_events,
    parse_accepted_keys,
    dedup_events,
    parse_lines,
)
from issueclock.sources.archive import file_hour, hourly_files
from issueclock.sources.tables import create_local_df


def event_profile(lines: DataFrame) -> DataFrame:
    """Summarize lines, distinct events and repositories, and time range by event type and action."""
    return (
        parse_lines(lines)
        .filter("is_object")
        .groupBy("event_type", "action")
        .agg(
            count("*").alias("line_count"),
            count_distinct("event_id").alias("event_count"),
            count_distinct("repo_id").alias("repo_count"),
            F.min("event_created_at").alias("first_at"),
            F.max("event_created_at").alias("last_at"),
        )
    )


def hour_coverage(lines: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Flag missing files and count total, malformed and late lines per hour in ``[start, end)``."""
    files = hourly_files(start, end)
    expected_hours = create_local_df(
        lines.sparkSession, files.items(), "file_name string, hour_start timestamp"
    )
    is_late = col("event_created_at") < file_hour(col("file_name"))
    count_exprs = {
        "line_count": count("*"),
        "malformed_lines": count_if(~col("is_object")),
        "late_lines": count_if(is_late),
    }
    file_counts = (
        parse_lines(lines.filter(col("file_name").isin(list(files))))
        .groupBy("file_name")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return expected_hours.join(file_counts, "file_name", "left").select(
        "hour_start",
        "file_name",
        col("line_count").isNull().alias("is_missing"),
        *(or_zero(name).alias(name) for name in count_exprs),
    )


def get_first_deliveries(lines: DataFrame) -> DataFrame:
    """Return one row per accepted event, with the earliest hourly file that contains it."""
    delivery = struct(file_hour(col("file_name")).alias("hour"), "file_name")
    events = dedup_events(
        parse_accepted_keys(lines, ("action", "issue_id"), "file_name"),
        "action",
        "issue_id",
        "event_created_at",
        "file_name",
        first_delivery=F.min(delivery),
    )
    return events.select(
        "event_id",
        "action",
        "issue_id",
        col("event_created_at").alias("created_at"),
        col("first_delivery.file_name").alias("first_file"),
    )


def find_redeliveries(lines: DataFrame) -> DataFrame:
    """Return duplicated accepted events, with the timestamps of the version that a load keeps."""
    timestamp_cols = VERSION_ORDER[:2]
    # Compare versions by SHA-256 digest to avoid shuffling the raw lines. Versions that tie on
    # both timestamps report the same values, so no further tiebreaker is needed.
    deliveries = parse_accepted_events(lines).select(
        "event_id",
        "file_name",
        *timestamp_cols,
        unhex(sha2("line", 256)).alias("version"),
    )
    per_event = deliveries.groupBy("event_id").agg(
        count("*").alias("deliveries"),
        count_distinct("file_name").alias("files"),
        count_distinct("version").alias("versions"),
        F.max(struct(*timestamp_cols)).alias("kept"),
    )
    return per_event.filter(col("deliveries") > 1).select(
        "event_id",
        "deliveries",
        "files",
        "versions",
        col("kept.event_created_at").alias("kept_created_at"),
        col("kept.issue_updated_at").alias("kept_updated_at"),
    )
