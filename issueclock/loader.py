"""Load archive lines into the star schema.

An accepted line is an issue event that opens, closes or reopens an issue and has a parseable id,
issue id and timestamp. Every function here is safe to interrupt and rerun: no rows are lost or
duplicated.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    count_distinct,
    explode,
    get,
    least,
    lit,
    map_values,
    sequence,
)

from issueclock.concurrency import run_concurrently
from issueclock.functions.columns import or_zero
from issueclock.operators import dimensions, events
from issueclock.operators.keyed import union_all
from issueclock.schemas import (
    DAMAGED_FILES,
    DIM_ISSUE,
    DIM_ORG,
    DIM_REPO,
    DIM_USER,
    NARROW_FACT,
    QUARANTINE,
    WIDE_FACT,
    Table,
)
from issueclock.sources.archive import is_table_path, read_archive
from issueclock.sources.buckets import BucketedDimension
from issueclock.sources.downloads import OK, Download, HourlyFile
from issueclock.sources.storage import checkpointed, staged
from issueclock.sources.tables import create_local_df
from issueclock.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FACTS = (WIDE_FACT, NARROW_FACT)
DIMENSIONS = (DIM_ISSUE, DIM_REPO, DIM_ORG, DIM_USER)
STAR_SCHEMA = (*FACTS, *DIMENSIONS, QUARANTINE)

TARGET_FILE_BYTES = 128 * 1024 * 1024

_MAX_BROADCAST_FILES = 1_000_000

# Duplicates of a rejected line are distributed across tasks in chunks of this size.
_DUPLICATES_PER_CHUNK = 100_000


def quarantine(rejected: DataFrame, warehouse: Warehouse) -> None:
    """Append rejected lines, preserving duplicates but subtracting the copies already stored."""
    warehouse.prepare(QUARANTINE)
    if warehouse.is_empty(QUARANTINE):
        if not rejected.isEmpty():
            warehouse.append(QUARANTINE, rejected.hint("rebalance"))
        return
    columns = QUARANTINE.schema.names
    existing = warehouse.read(QUARANTINE)
    files = rejected.select("file_name").distinct()
    # Pruning other files is only an optimization. A shuffle join would put a whole file in one task.
    if files.count() <= _MAX_BROADCAST_FILES:
        existing = existing.join(broadcast(files), "file_name", "left_semi")
    signed_counts = rejected.withColumn("copies", lit(1)).unionByName(
        existing.withColumn("copies", lit(-1))
    )
    missing = (
        signed_counts.groupBy(*columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    if (missing := checkpointed(missing)).isEmpty():
        return
    chunk_starts = sequence(lit(0), col("copies") - 1, lit(_DUPLICATES_PER_CHUNK))
    chunks = missing.withColumn("start", explode(chunk_starts)).repartition(
        *columns, "start"
    )
    chunk_size = least(col("copies") - col("start"), lit(_DUPLICATES_PER_CHUNK)).cast(
        "int"
    )
    exploded = chunks.withColumn("copy", explode(array_repeat(lit(0), chunk_size)))
    warehouse.append(QUARANTINE, exploded.select(*columns))


def append_wide_fact(accepted: DataFrame, warehouse: Warehouse) -> None:
    """Append new events to the wide fact table. Existing events are never updated."""
    warehouse.prepare(WIDE_FACT)
    warehouse.append_new(WIDE_FACT, events.project_wide_fact(accepted))


def append_narrow_fact(accepted: DataFrame, warehouse: Warehouse) -> None:
    warehouse.prepare(NARROW_FACT)
    warehouse.append_new(NARROW_FACT, events.build_narrow_fact(accepted))


def append_issues(accepted: DataFrame, warehouse: Warehouse) -> None:
    """Insert new issues into ``dim_issue``. The first-seen record is never updated."""
    target = BucketedDimension(warehouse, DIM_ISSUE)
    issues = dimensions.build_dim_issue(accepted)
    if target.buckets():
        target.merge(issues.withColumn("replaces", lit(False)))
    else:
        warehouse.append_new(DIM_ISSUE, issues)


def upsert_dimension(
    accepted: DataFrame, warehouse: Warehouse, table: Table
) -> DataFrame:
    """Upsert the events' latest names into a dimension and return the changed rows.

    No timestamps are stored, so load periods in order: each load overwrites earlier names.
    """
    return BucketedDimension(warehouse, table).merge(
        dimensions.get_dimension_spec(table).build(accepted)
    )


def select_dimension_columns(lines: DataFrame, table: Table) -> DataFrame:
    """Return accepted events with only the columns the dimension ``table`` needs, parsed once."""
    return events.parse_accepted_keys(
        lines, list(dimensions.get_dimension_spec(table).sources.values())
    )


def upsert_with_outcomes(
    accepted: DataFrame, warehouse: Warehouse, table: Table
) -> DataFrame:
    """Run :func:`upsert_dimension` and return the whole dimension with each id's outcome."""
    changes = upsert_dimension(accepted, warehouse, table)
    dimension = warehouse.read(table).join(
        changes.select("id", "outcome"), "id", "left"
    )
    return dimension.fillna("unchanged", "outcome")


def load_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    tables: tuple[Table, ...] = STAR_SCHEMA,
    first: Callable[[DataFrame, Warehouse], None] | None = None,
) -> None:
    """Load some or all tables of the star schema in a single pass over the lines.

    Dimensions are written before facts, so foreign keys resolve even if the load is interrupted.
    ``first`` is a callback that receives the accepted events before any table is written.
    """
    if QUARANTINE in tables:
        parsed = events.parse_lines(lines).filter(
            events.is_accepted() | col("reason").isNotNull()
        )
    else:
        parsed = events.parse_accepted_events(lines)
    with staged(parsed) as staged_lines:
        keys = accepted = events.filter_issue_events(staged_lines)
        if first:
            first(accepted, warehouse)
        if any(table in (NARROW_FACT, *DIMENSIONS) for table in tables):
            keys = events.nullify_unneeded_lines(accepted, events.KEY_COLUMNS)
        writers = {
            WIDE_FACT.name: partial(append_wide_fact, accepted, warehouse),
            NARROW_FACT.name: partial(append_narrow_fact, keys, warehouse),
            DIM_ISSUE.name: partial(append_issues, keys, warehouse),
            QUARANTINE.name: partial(
                quarantine, events.get_rejected_lines(staged_lines), warehouse
            ),
        }
        for table in (DIM_REPO, DIM_ORG, DIM_USER):
            writers[table.name] = partial(upsert_dimension, keys, warehouse, table)
        run_concurrently(
            warehouse.spark, *(writers[t.name] for t in tables if t in DIMENSIONS)
        )
        run_concurrently(
            warehouse.spark, *(writers[t.name] for t in tables if t not in DIMENSIONS)
        )


@dataclass(frozen=True)
class ArchiveBatch:
    """The complete ``lines`` read from a set of validated hourly ``files``."""

    lines: DataFrame
    files: Sequence[HourlyFile] = ()


@contextmanager
def salvaged(
    archive: str,
    warehouse: Warehouse,
    names: Collection[str] | None = None,
    watching: bool = False,
) -> Iterator[ArchiveBatch]:
    """Yield the recoverable lines of a directory's hourly files, optionally filtered by ``names``.

    When the block completes, damaged files are recorded in ``quarantined_files`` and repaired ones
    are removed from it. A stream detects neither empty files nor replaced ones, so ``watching``
    includes those too. If the archive is a table of lines, there are no files to validate.
    """
    spark = warehouse.spark
    if is_table_path(archive):
        lines = read_archive(spark, archive)
        yield ArchiveBatch(
            lines if names is None else lines.filter(col("file_name").isin(*names))
        )
        return
    warehouse.prepare(DAMAGED_FILES)
    existing_rows = (
        []
        if warehouse.is_empty(DAMAGED_FILES)
        else warehouse.read(DAMAGED_FILES).collect()
    )
    damaged = {row.file_name: tuple(row) for row in existing_rows}

    def should_load(file: HourlyFile) -> bool:
        if names is None or file.name in names:
            return True
        if file.name in damaged:
            return (
                watching
                and (file.size, file.modified_millis) != damaged[file.name][-2:]
            )
        return watching and file.size == 0

    download = Download(spark, archive)
    names_to_load = {file.name for file in download.files if should_load(file)}
    files = download.check(
        [file for file in download.files if file.name in names_to_load]
    )
    yield ArchiveBatch(download.lines(files), files)

    for f in sorted(files, key=lambda file: file.status == OK):
        damaged.pop(f.name, None)
        if f.status != OK:
            log.warning("%s is %s (%s): fetch it again", f.name, f.status, f.reason)
            damaged[f.name] = (
                f.name,
                f.status,
                f.reason,
                f.whole_lines,
                f.size,
                f.modified_millis,
            )
    if set(damaged.values()) != set(map(tuple, existing_rows)):
        damaged_df = create_local_df(
            spark, damaged.values(), DAMAGED_FILES.schema.toDDL()
        )
        warehouse.replace(DAMAGED_FILES, damaged_df.coalesce(1))


def load_archive(
    archive: str, warehouse: Warehouse, names: Collection[str] | None = None
) -> DataFrame:
    """Load a directory of hourly files, optionally filtered by ``names``, and return row counts."""
    with salvaged(archive, warehouse, names) as batch:
        load_lines(batch.lines, warehouse)
    return row_counts(warehouse, *STAR_SCHEMA)


def load_with_file_report(
    archive: str, warehouse: Warehouse, tables: tuple[Table, ...] = STAR_SCHEMA
) -> DataFrame:
    """Load hourly files and return each one's status and complete line and distinct event counts."""
    event_counts = {}

    def count_events(accepted: DataFrame, _: Warehouse) -> None:
        event_counts.update(
            accepted.groupBy("file_name").agg(count_distinct("event_id")).collect()
        )

    with salvaged(archive, warehouse) as batch:
        load_lines(batch.lines, warehouse, tables, first=count_events)
    rows = (
        (f.name, f.status, f.whole_lines, event_counts.get(f.name, 0))
        for f in batch.files
    )
    schema = "file_name string, status string, whole_lines bigint, events bigint"
    return create_local_df(warehouse.spark, rows, schema)


def rebuild_wide_fact(lines: DataFrame, warehouse: Warehouse) -> None:
    """Drop the wide fact table and its data, then reload it from the given lines only."""
    warehouse.drop(WIDE_FACT)
    append_wide_fact(events.parse_accepted_events(lines), warehouse)


def deduplicate_table(warehouse: Warehouse, table: Table) -> DataFrame:
    """Deduplicate a table by key. Rows that share a key must be exact duplicates.

    Returns the stored rows with ``copies_removed``. A table without duplicates isn't rewritten.
    """
    warehouse.prepare(table)
    existing = warehouse.read(table)
    duplicate_counts = existing.groupBy(table.key).agg(
        (F.count("*") - 1).alias("copies_removed")
    )
    duplicate_counts = checkpointed(duplicate_counts.filter(col("copies_removed") > 0))
    if not duplicate_counts.isEmpty():
        warehouse.replace(table, existing.dropDuplicates([table.key]))
    deduplicated = warehouse.read(table).join(duplicate_counts, table.key, "left")
    return deduplicated.withColumn("copies_removed", or_zero("copies_removed"))


def _partition_value() -> Column:
    return get(map_values("partition"), 0)


def file_totals(files: DataFrame) -> dict[str | None, tuple[int, int]]:
    """Return the file count and total bytes per partition value, keyed by None if unpartitioned."""
    totals = files.groupBy(_partition_value()).agg(
        F.count("*"), F.sum("file_size_in_bytes")
    )
    return {partition: (count, size) for partition, count, size in totals.collect()}


def compact(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact small files toward ``target_bytes``, range-partitioned by key, changing no rows.

    A file is small if it is under half the target size. Larger files, and partitions with only one
    small file, are neither read nor rewritten.
    """
    warehouse.prepare(table)
    is_small = col("file_size_in_bytes") < target_bytes // 2
    prev_small_count = math.inf
    # Compacted files are smaller than their combined inputs, so a pass may leave several small ones.
    while True:
        files = warehouse.files(table)
        fragmented = {
            v: totals
            for v, totals in file_totals(files.filter(is_small)).items()
            if totals[0] > 1
        }
        small_count = sum(count for count, _ in fragmented.values())
        if not 0 < small_count < prev_small_count:
            return
        existing = warehouse.read(table)
        partition_dfs = []
        retained_paths = []
        prev_small_count = small_count
        if warehouse.is_file_based:
            existing = existing.filter(col("_metadata.file_size") < target_bytes // 2)
            large_files = (
                files.filter(~is_small)
                .select(_partition_value(), "file_path")
                .collect()
            )
            retained_paths = [
                path for value, path in large_files if value in fragmented
            ]
        else:
            fragmented = {
                v: totals for v, totals in file_totals(files).items() if v in fragmented
            }
        for value, (_, size) in fragmented.items():
            partition_df = existing
            key = table.key or table.schema.names[0]
            for column in table.partition_by:
                partition_df = partition_df.filter(col(column) == (value or ""))
            partition_dfs.append(
                partition_df.repartitionByRange(math.ceil(size / target_bytes), key)
            )
        warehouse.replace_partitions(
            table, union_all(partition_dfs), list(fragmented), retained_paths
        )


def row_counts(warehouse: Warehouse, *tables: Table) -> DataFrame:
    """Return ``(table_name, row_count)`` for each table, with 0 for an empty table."""
    return union_all(
        warehouse.read(table).agg(
            lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in tables
    )
