"""Jobs that load the event archive, or inspect it before a load.

If the target table is empty, incremental jobs first seed it from the table of the same name in the
data directory, which represents the warehouse state before the load.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from issueclock import loader
from issueclock.concurrency import run_concurrently
from issueclock.functions.times import utc
from issueclock.operators import archive_reports, events
from issueclock.plans.inputs import archive_lines, resolve_archive_path
from issueclock.schemas import (
    ARCHIVE_LINES,
    DIM_ISSUE,
    DIM_ORG,
    DIM_REPO,
    DIM_USER,
    NARROW_FACT,
    QUARANTINE,
    WIDE_FACT,
    Table,
)
from issueclock.sources.archive import read_archive_range
from issueclock.sources.tables import read_table
from issueclock.sources.warehouse import Warehouse


def _add_is_new_flag(df: DataFrame, earlier: DataFrame, key: str) -> DataFrame:
    existing_keys = earlier.select(key, lit(True).alias("is_known")).distinct()
    joined = df.join(existing_keys, key, "left")
    return joined.select(*df.columns, col("is_known").isNull().alias("is_new"))


def load_star_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load both fact tables, the four dimensions and the quarantine; return their row counts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return loader.load_archive(resolve_archive_path(spark, data_dir), warehouse)


def load_wide_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load deduplicated events with their issue snapshots into the wide fact and return it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    loader.append_wide_fact(
        events.parse_accepted_events(archive_lines(spark, data_dir)), warehouse
    )
    return warehouse.read(WIDE_FACT)


def load_narrow_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load deduplicated event keys, for lookups and counts that need no text columns."""
    warehouse = warehouse or Warehouse.scratch(spark)
    accepted = events.parse_accepted_keys(
        archive_lines(spark, data_dir), events.NARROW_COLUMNS
    )
    loader.append_narrow_fact(accepted, warehouse)
    return warehouse.read(NARROW_FACT)


def append_new_events(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append new archive events to the wide fact; return all events with an ``is_new`` flag."""
    warehouse = warehouse or Warehouse.scratch(spark)
    existing_events = read_table(spark, data_dir, WIDE_FACT)
    warehouse.fill_if_empty(WIDE_FACT, existing_events.dropDuplicates(["event_id"]))
    loader.load_lines(archive_lines(spark, data_dir), warehouse, (WIDE_FACT,))
    all_events = warehouse.read(WIDE_FACT).select(
        "event_id", "action", "issue_id", "event_created_at", "issue_comment_count"
    )
    return _add_is_new_flag(all_events, existing_events, "event_id")


def rebuild_wide_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run a full refresh of the wide fact from the archive and return totals per action."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.fill_if_empty(WIDE_FACT, read_table(spark, data_dir, WIDE_FACT))
    loader.rebuild_wide_fact(archive_lines(spark, data_dir), warehouse)
    return (
        warehouse.read(WIDE_FACT)
        .groupBy("action")
        .agg(
            count("*").alias("events"),
            count_distinct("issue_id").alias("issues"),
            F.min("event_created_at").alias("first_event_at"),
            F.max("event_created_at").alias("last_event_at"),
        )
    )


def load_archive_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = utc(2024, 12, 8, 2),
    end: datetime = utc(2024, 12, 15, 10),
    on_missing: Literal["error", "warn"] = "warn",
) -> DataFrame:
    """Return events from the hourly files in ``[start, end)``, each with its first source file."""
    lines = read_archive_range(
        spark, resolve_archive_path(spark, data_dir), start, end, on_missing
    )
    return archive_reports.get_first_deliveries(lines)


def quarantine_archive_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine malformed lines and invalid issue events; return each with its reason and count.

    The remaining lines overwrite the warehouse's ``archive_lines`` table, so the warehouse location
    can be used as ``data_dir`` for any job that reads the archive.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    valid_lines, rejected_lines = events.clean_events(archive_lines(spark, data_dir))
    warehouse.create(ARCHIVE_LINES)
    run_concurrently(
        spark,
        partial(loader.quarantine, rejected_lines, warehouse),
        partial(warehouse.replace, ARCHIVE_LINES, valid_lines),
    )
    quarantined = warehouse.read(QUARANTINE)
    return quarantined.groupBy(*quarantined.columns).agg(count("*").alias("copies"))


def _upsert_dimension(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, table: Table
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark)
    _, accepted = run_concurrently(
        spark,
        partial(warehouse.fill_if_empty, table, read_table(spark, data_dir, table)),
        lambda: loader.select_dimension_columns(archive_lines(spark, data_dir), table),
    )
    return loader.upsert_with_outcomes(accepted, warehouse, table)


def upsert_dim_repo(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert new and renamed repositories; return the dimension with each id's outcome."""
    return _upsert_dimension(spark, data_dir, warehouse, DIM_REPO)


def upsert_dim_org(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert new and renamed organizations; return the dimension with each id's outcome."""
    return _upsert_dimension(spark, data_dir, warehouse, DIM_ORG)


def upsert_dim_user(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert new and renamed event actors; return the dimension with each id's outcome."""
    return _upsert_dimension(spark, data_dir, warehouse, DIM_USER)


def extend_dim_issue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert previously unseen issues and return the dimension with an ``is_new`` flag."""
    warehouse = warehouse or Warehouse.scratch(spark)
    existing_issues = read_table(spark, data_dir, DIM_ISSUE)
    warehouse.fill_if_empty(DIM_ISSUE, existing_issues.dropDuplicates(["id"]))
    loader.load_lines(archive_lines(spark, data_dir), warehouse, (DIM_ISSUE,))
    return _add_is_new_flag(warehouse.read(DIM_ISSUE), existing_issues, "id")


def archive_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive by counting lines, events and repositories per event type and action."""
    return archive_reports.event_profile(archive_lines(spark, data_dir))


def archive_hour_coverage(
    spark: SparkSession,
    data_dir: str,
    start: datetime = utc(2024, 12, 1),
    end: datetime = utc(2025, 1, 1),
) -> DataFrame:
    """Report missing files and malformed or late-arriving lines for each hour of the archive."""
    return archive_reports.hour_coverage(archive_lines(spark, data_dir), start, end)


def redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events duplicated in the archive, with the version retained by deduplication."""
    return archive_reports.find_redeliveries(archive_lines(spark, data_dir))
