"""Inspect files on the executors for file-level information that Spark's readers don't expose."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from issueclock.shipping import ship_package

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3"}


@cache
def _get_file_system(scheme: str, authority: str) -> tuple[pyarrow.fs.FileSystem, str]:
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    fs, root = pyarrow.fs.FileSystem.from_uri(uri)
    return fs, root.rstrip("/")


def _open(uri: str) -> pa.NativeFile:
    parts = urlsplit(uri)
    fs, root = _get_file_system(parts.scheme, parts.netloc)
    return fs.open_input_file(root + unquote(parts.path))


def can_open(uri: str) -> bool:
    """Return whether Arrow can open a Spark file URI. Some storage is only readable via Hadoop."""
    try:
        _open(uri).close()
    except (pa.ArrowException, OSError):
        return False
    return True


def inspect_files(
    files_df: DataFrame, inspect_fn: Callable[[pa.NativeFile], tuple], result_ddl: str
) -> DataFrame:
    """Apply ``inspect_fn`` to each file and append its results as the columns in ``result_ddl``.

    Files are opened by ``uri`` and read incrementally, only as far as needed. If Arrow cannot open
    them, ``files_df`` must include a ``content`` column.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_schema = files_df.drop("content").schema
    arrow_schema = to_arrow_schema(result_schema)

    def inspect_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            if "content" in row.schema.names:
                source = pa.BufferReader(row["content"][0].as_buffer())
            else:
                source = _open(row["uri"][0].as_py())
            with source:
                values = inspect_fn(source)
            row = row.select(passthrough_schema.names)
            for field, value in zip(arrow_schema, values, strict=True):
                row = row.append_column(field, pa.array([value], field.type))
            yield row

    ship_package(files_df.sparkSession)
    return files_df.mapInArrow(
        inspect_batches, StructType([*passthrough_schema, *result_schema])
    )


def file_uri() -> Column:
    """Return a ``uri`` column with each scanned row's source file path."""
    return col("_metadata.file_path").alias("uri")
