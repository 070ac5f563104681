"""Warehouse maintenance jobs: table creation, compaction, deduplication and storage reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, lit, unix_seconds

from issueclock import loader
from issueclock.concurrency import run_concurrently
from issueclock.functions.times import SECONDS_PER_DAY
from issueclock.operators import sizes
from issueclock.operators.events import project_narrow_fact
from issueclock.operators.keyed import union_all
from issueclock.operators.sizes import PROJECTION_FACTOR
from issueclock.schemas import (
    ACTIONS,
    DIM_ORG,
    DIM_REPO,
    NARROW_FACT,
    WAREHOUSE_FILES,
    WIDE_FACT,
)
from issueclock.sources.inventory import list_data_files
from issueclock.sources.tables import resolve_table_path, read_table, create_local_df
from issueclock.sources.warehouse import Warehouse


def _read_storable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = read_table(spark, data_dir, WIDE_FACT)
    return fact.filter(col("action").isin(*ACTIONS)).dropDuplicates(["event_id"])


def _count_rows_by_action(fact: DataFrame) -> DataFrame:
    return fact.groupBy("action").agg(count("*").alias("row_count"))


def create_warehouse_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create and load the repo and org dimensions and both fact tables.

    Returns row counts per partition. Table creation is idempotent: it runs again after the load
    to show that existing tables are left unchanged.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    dimensions = (DIM_REPO, DIM_ORG)
    events = _read_storable_events(spark, data_dir)
    warehouse.create(*dimensions, *loader.FACTS)
    run_concurrently(
        spark,
        partial(warehouse.append_new, WIDE_FACT, events),
        partial(warehouse.append_new, NARROW_FACT, project_narrow_fact(events)),
        *(
            partial(
                warehouse.fill_if_empty,
                table,
                read_table(spark, data_dir, table).distinct(),
            )
            for table in dimensions
        ),
    )
    warehouse.create(*dimensions, *loader.FACTS)
    counts = [loader.row_counts(warehouse, *dimensions).withColumn("action", lit(None))]
    for table in loader.FACTS:
        action_counts = _count_rows_by_action(warehouse.read(table))
        counts.append(action_counts.withColumn("table_name", lit(table.name)))
    return union_all(counts).select("table_name", "action", "row_count")


def table_dictionary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Register the wide fact table in the catalog and return each field's type and comment.

    The schema is inferred from the Parquet footers in ``data_dir``. No rows are read or written.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = WIDE_FACT.describing(
        spark.read.parquet(resolve_table_path(spark, data_dir, WIDE_FACT)).schema
    )
    warehouse.create(table)
    return warehouse.dictionary(table)


def compact_fact(
    warehouse: Warehouse, target_bytes: int = loader.TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small files in the wide fact table.

    Returns the row count per action, with file counts and sizes before and after compaction.
    """
    warehouse.prepare(WIDE_FACT)
    totals_before = loader.file_totals(warehouse.files(WIDE_FACT))
    loader.compact(warehouse, WIDE_FACT, target_bytes)
    file_stats = create_local_df(
        warehouse.spark,
        (
            (
                action,
                totals_before[action][0],
                file_count,
                totals_before[action][1],
                size,
            )
            for action, (file_count, size) in loader.file_totals(
                warehouse.files(WIDE_FACT)
            ).items()
        ),
        "action string, files_before long, files_after long, bytes_before long, bytes_after long",
    )
    epoch_day = floor(unix_seconds("event_created_at") / SECONDS_PER_DAY)
    row_stats = (
        warehouse.read(WIDE_FACT)
        .groupBy("action")
        .agg(
            count("*").alias("row_count"),
            count_distinct("issue_id").alias("issues"),
            count_distinct(epoch_day).alias("event_days"),
        )
    )
    return row_stats.join(file_stats, "action")


def dedup_stored_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the wide fact table and return the number of duplicates removed per event."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.fill_if_empty(WIDE_FACT, read_table(spark, data_dir, WIDE_FACT))
    return loader.deduplicate_table(warehouse, WIDE_FACT).select(
        "event_id", "action", "issue_id", "event_created_at", "copies_removed"
    )


def measure_written_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    factor: float = PROJECTION_FACTOR,
) -> DataFrame:
    """Write the wide fact table and report the actual file count and size of each partition."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.fill_if_empty(WIDE_FACT, _read_storable_events(spark, data_dir))
    file_stats = (
        warehouse.files(WIDE_FACT)
        .groupBy(col("partition")["action"].alias("action"))
        .agg(
            count("*").alias("file_count"),
            F.sum("file_size_in_bytes").alias("total_bytes"),
            sizes.projected_gb(factor),
        )
    )
    return _count_rows_by_action(warehouse.read(WIDE_FACT)).join(file_stats, "action")


def refresh_file_inventory(
    warehouse: Warehouse, factor: float = PROJECTION_FACTOR
) -> DataFrame:
    """Overwrite ``warehouse_files`` with a listing of the fact and dimension data files.

    Returns totals per table and partition. The warehouse location can then be used as
    ``data_dir`` for the storage report jobs.
    """
    warehouse.create(WAREHOUSE_FILES)
    inventory = list_data_files(warehouse, (*loader.FACTS, *loader.DIMENSIONS))
    warehouse.replace(WAREHOUSE_FILES, inventory.hint("rebalance"))
    metric_columns = (
        "record_count",
        "file_count",
        "empty_files",
        "total_bytes",
        "table_size_gb",
    )
    partition_sizes = sizes.size_by_partition(warehouse.read(WAREHOUSE_FILES), factor)
    return partition_sizes.select("table_name", "partition_action", *metric_columns)


def _inventory_table_size(
    spark: SparkSession, data_dir: str, table_name: str, factor: float
) -> DataFrame:
    files = read_table(spark, data_dir, WAREHOUSE_FILES)
    return sizes.table_size_gb(files.filter(col("table_name") == table_name), factor)


def fact_size_gb(
    spark: SparkSession, data_dir: str, factor: float = PROJECTION_FACTOR
) -> DataFrame:
    """Return the wide fact table's size in GB from the file inventory, scaled by ``factor``."""
    return _inventory_table_size(spark, data_dir, WIDE_FACT.name, factor)


def dim_repo_size_gb(
    spark: SparkSession, data_dir: str, factor: float = PROJECTION_FACTOR
) -> DataFrame:
    """Return the repo dimension's size in GB from the file inventory, scaled by ``factor``."""
    return _inventory_table_size(spark, data_dir, DIM_REPO.name, factor)


def storage_by_partition(
    spark: SparkSession, data_dir: str, factor: float = PROJECTION_FACTOR
) -> DataFrame:
    """Return file count, record count, bytes and projected size per table and partition."""
    return sizes.size_by_partition(read_table(spark, data_dir, WAREHOUSE_FILES), factor)
