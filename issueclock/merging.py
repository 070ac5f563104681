"""Incremental load: merge a batch of new files into the warehouse and report write metrics."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from issueclock import loader, sightings
from issueclock.concurrency import run_concurrently
from issueclock.schemas import (
    DIM_ISSUE,
    DIM_ORG,
    DIM_REPO,
    DIM_USER,
    QUARANTINE,
    SIGHTED_LINES,
    SIGHTINGS,
    Table,
)
from issueclock.sources.buckets import BucketedDimension
from issueclock.sources.inventory import list_files_with_record_counts
from issueclock.sources.storage import checkpointed
from issueclock.sources.tables import create_local_df
from issueclock.sources.warehouse import Warehouse

_RENAMABLE_DIMENSIONS = (DIM_REPO, DIM_ORG, DIM_USER)
_REPORTED_TABLES = (*loader.FACTS, *loader.DIMENSIONS)


def merge_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert new events and ids, and update dimension names to the latest seen so far.

    Batches may arrive in any order, and replaying one writes nothing. Existing events and issues
    are never updated. Returns ``inserted``, ``updated`` and ``row_count`` per table, along with
    ``rows_written``: the rows in the files that the batch added, according to their footers.
    """
    spark, changes = warehouse.spark, {}
    warehouse.prepare(*_REPORTED_TABLES)

    def snapshot_record_counts(table: Table, alias: str) -> DataFrame:
        files = list_files_with_record_counts(warehouse, table)
        return checkpointed(files.select("file_path", col("record_count").alias(alias)))

    def upsert_dimensions(accepted: DataFrame, _: Warehouse) -> None:
        changes.update(
            sightings.update_dimensions(accepted, warehouse, _RENAMABLE_DIMENSIONS)
        )

    def compute_metrics(table: Table, snapshot: DataFrame) -> tuple:
        files = snapshot.join(snapshot_record_counts(table, "now"), "file_path", "full")
        new_file_rows = when(col("before").isNull(), col("now"))
        rows_before, rows_after, rows_written = (
            files.agg(*map(F.sum, ("before", "now", new_file_rows))).fillna(0).first()
        )
        table_changes = changes.get(table.name)
        rows_updated = (
            0
            if table_changes is None
            else table_changes.filter("outcome = 'updated'").count()
        )
        return (
            table.name,
            rows_after - rows_before,
            rows_updated,
            rows_after,
            rows_written,
        )

    snapshots = run_concurrently(
        spark,
        *(
            partial(snapshot_record_counts, table, "before")
            for table in _REPORTED_TABLES
        ),
    )
    loader.load_lines(
        lines,
        warehouse,
        (DIM_ISSUE, *loader.FACTS, QUARANTINE),
        first=upsert_dimensions,
    )
    rows = run_concurrently(
        spark,
        *(partial(compute_metrics, *pair) for pair in zip(_REPORTED_TABLES, snapshots)),
    )
    metrics_ddl = (
        "inserted bigint, updated bigint, row_count bigint, rows_written bigint"
    )
    return create_local_df(spark, rows, f"table_name string, {metrics_ddl}")


def merge_archive(
    archive: str, warehouse: Warehouse, names: Collection[str] | None = None
) -> DataFrame:
    """Run :func:`merge_lines` on a directory of hourly files, optionally filtered by ``names``."""
    with loader.salvaged(archive, warehouse, names) as batch:
        return merge_lines(batch.lines, warehouse)


def compact_warehouse(
    warehouse: Warehouse, target_bytes: int = loader.TARGET_FILE_BYTES
) -> None:
    """Compact the small files and prune the superseded sightings left by incremental loads."""
    sightings.prune_superseded(warehouse)
    for table in loader.DIMENSIONS:
        BucketedDimension(warehouse, table).compact()
    for table in (*loader.FACTS, QUARANTINE, SIGHTINGS, SIGHTED_LINES):
        loader.compact(warehouse, table, target_bytes)
