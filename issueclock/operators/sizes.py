"""Storage metrics computed from a listing of data files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

BYTES_PER_GB = 1024**3

# Each load covers one month, so multiply by 12 to project the annual size.
PROJECTION_FACTOR = 12


def projected_gb(factor: float = PROJECTION_FACTOR) -> Column:
    """Return an aggregate of total file size in GB times ``factor``; null if there are no files."""
    return (F.sum("file_size_in_bytes") / BYTES_PER_GB * factor).alias("table_size_gb")


def table_size_gb(files: DataFrame, factor: float = PROJECTION_FACTOR) -> DataFrame:
    """Return a single row with the projected size of all listed files."""
    return files.agg(projected_gb(factor))


def size_by_partition(files: DataFrame, factor: float = PROJECTION_FACTOR) -> DataFrame:
    """Compute file counts, record counts, bytes and projected size per table and partition."""
    total_records = F.sum("record_count")
    total_bytes = F.sum("file_size_in_bytes")
    return files.groupBy("table_name", "partition_action").agg(
        count("*").alias("file_count"),
        count_if(col("record_count") == 0).alias("empty_files"),
        total_records.alias("record_count"),
        total_bytes.alias("total_bytes"),
        F.max("file_size_in_bytes").alias("largest_file_bytes"),
        try_divide(total_bytes, total_records).alias("bytes_per_record"),
        projected_gb(factor),
    )
