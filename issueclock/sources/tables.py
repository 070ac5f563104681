"""Read tables from a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from issueclock.schemas import Table
from issueclock.sources import storage
from issueclock.sources.rewrites import WriteMarker

_MIN_BYTES_PER_TASK = 512 * 1024


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def resolve_table_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return ``<name>.parquet``, or the warehouse directory ``<name>`` if only that exists."""
    path = table_path(data_dir, table)
    if storage.exists(spark, path):
        return path
    table_dir = path.removesuffix(".parquet")
    marker = WriteMarker(spark, data_dir, table.name)
    return (
        table_dir
        if marker.between_writes(lambda: storage.exists(spark, table_dir))
        else path
    )


def file_options(table: Table) -> dict[str, bool]:
    """Return read options that fail on missing or corrupt files, regardless of session config."""
    strict_options = {"ignoreMissingFiles": False, "ignoreCorruptFiles": False}
    return strict_options | {"recursiveFileLookup": not table.partition_by}


def scan(
    spark: SparkSession, table: Table, paths: list[str], provider: str = "parquet"
) -> DataFrame:
    """Read the files currently at ``paths`` using the table's declared schema."""
    df = spark.read.load(paths, provider, table.schema, **file_options(table))
    return df.select(*table.schema.names)


def read_parquet_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the Parquet table at ``path``, as a consistent snapshot if it is a warehouse table."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(table.schema).parquet(path).select(*table.schema.names)
    marker = WriteMarker(spark, path.rstrip("/").rpartition("/")[0], table.name)
    return marker.between_writes(lambda: scan(spark, table, [path]))


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return read_parquet_table(spark, resolve_table_path(spark, data_dir, table), table)


def repartition_to_cores(df: DataFrame, path: str) -> DataFrame:
    """Repartition a single Parquet file's rows if it has too few row groups to use all cores.

    The shuffle is worthwhile before work that costs far more than reading, such as parsing or
    tokenizing. Directories of files, which includes all large tables, are not repartitioned.
    """
    spark = df.sparkSession
    max_partitions = storage.file_size(spark, path) // _MIN_BYTES_PER_TASK
    num_partitions = min(spark.sparkContext.defaultParallelism, max_partitions)
    if (
        num_partitions < 4
        or num_partitions < 2 * df.select(spark_partition_id()).distinct().count()
    ):
        return df
    return df.repartition(num_partitions)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, such as metrics, without triggering a Spark job."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
