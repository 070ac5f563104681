"""Helpers for solvers that MLlib doesn't provide: Arrow/NumPy conversion and distributed sums."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueclock.shipping import ship_package


class NotConvergedError(ArithmeticError):
    """Raised when a solver cannot confirm convergence to the requested tolerance."""


def to_numpy_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Return the element-wise sum of the ``size`` values ``batch_fn`` computes per Arrow batch.

    Each task emits one partial sum and a shuffle combines them, so only the total is collected.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((batch_fn(batch).ravel() for batch in batches), np.zeros(size))
        yield pa.record_batch({"place": np.arange(size), "value": total})

    ship_package(df.sparkSession)
    partial_sums_df = df.mapInArrow(sum_partition, "place long, value double")
    totals = (
        partial_sums_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    )
    return np.bincount(totals["place"].to_numpy(), totals["value"].to_numpy(), size)
