"""List a warehouse's data files with their record counts, reading only the file footers."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from issueclock.operators.keyed import union_all
from issueclock.schemas import WAREHOUSE_FILES, Table
from issueclock.sources.task_files import can_open, inspect_files, file_uri
from issueclock.sources.warehouse import Warehouse


def _read_footer_row_count(source: pa.NativeFile) -> tuple[int]:
    return (pq.read_metadata(source).num_rows,)


def list_files_with_record_counts(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return :meth:`Warehouse.files` with each file's ``record_count``, computed on executors."""
    files_df = warehouse.files(table)
    if not warehouse.is_file_based:
        return files_df
    files_df = files_df.select("*", file_uri())
    sample_file = files_df.select("uri").first()
    if warehouse.provider.lower() == "parquet" and (
        sample_file is None or can_open(sample_file.uri)
    ):
        return inspect_files(
            files_df, _read_footer_row_count, "record_count long"
        ).drop("uri")
    # A scan with no data columns also reads only the footers, but iterates over every record.
    counts_df = (
        warehouse.read(table).groupBy(file_uri()).agg(count("*").alias("record_count"))
    )
    return files_df.join(counts_df, "uri", "left").fillna(0, "record_count").drop("uri")


def list_data_files(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return the ``warehouse_files`` rows for the given tables without modifying their data."""

    def list_table_files(table: Table) -> DataFrame:
        warehouse.create(table)
        location_cols = {
            "table_name": lit(table.name),
            "partition_action": col("partition")["action"],
        }
        return list_files_with_record_counts(warehouse, table).withColumns(
            location_cols
        )

    return union_all(map(list_table_files, tables)).select(
        *WAREHOUSE_FILES.schema.names
    )
