"""Run vectorized Arrow and NumPy functions on executors over size-bounded slices of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from issueclock.llm.arrays import from_binary
from issueclock.shipping import ship_package
from issueclock.sources import storage

# Intermediate arrays are tens of times larger than their text. An oversized text gets its own slice.
SLICE_BYTES = 2 * 1024 * 1024
SLICE_ROWS = 16_384

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str | Column = "text") -> Column:
    """Cast to string, replace invalid UTF-8 sequences and convert nulls to empty strings."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and immediately clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        # The setting is read when a DataFrame is created, so create a new one with select("*").
        return storage.checkpointed(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with up to ``max_bytes`` of text, never splitting a text."""
    offsets, _ = from_binary(texts, np.uint8)
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch[column], max_bytes):
            yield batch[row_slice]


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    result_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *other_columns)`` on slices of rows."""
    ship_package(spark)
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns)).cast(arrow_type)
            for row_slice in iter_slices(columns[0], max_bytes)
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
    return arrow_udf(apply, result_type).asNondeterministic()


def _to_record_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    def cast_to_field_type(values, field: pa.Field) -> pa.Array:
        is_arrow = isinstance(values, pa.Array)
        return values.cast(field.type) if is_arrow else pa.array(values, field.type)

    return pa.record_batch(
        [cast_to_field_type(columns[field.name], field) for field in schema], schema
    )


def map_partitions(
    df: DataFrame, func: Callable[..., Iterable[dict]], result_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's record batches; it must yield dicts of columns."""
    ship_package(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(result_ddl))
    return df.mapInArrow(
        lambda batches: (_to_record_batch(x, schema) for x in func(batches)), result_ddl
    )


def map_groups(
    df: DataFrame,
    group_cols: list[str],
    func: Callable[[pa.Table], dict],
    result_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group; it must return a dict of columns.

    The caller must keep groups small enough to fit in memory.
    """
    ship_package(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(result_ddl))
    return df.groupBy(*group_cols).applyInArrow(
        lambda group: pa.Table.from_batches([_to_record_batch(func(group), schema)]),
        result_ddl,
    )
