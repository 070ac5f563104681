"""Compute running totals over uniformly distributed sort keys, such as seeded shuffle keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

_SLICES_PER_PARTITION = 8


def slice_bits(spark: SparkSession) -> int:
    """Return log2 of a slice count large enough to balance load across shuffle partitions."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (n_partitions * _SLICES_PER_PARTITION).bit_length()


def shuffle_key(seed: int, tiebreaker: Column) -> Column:
    """Return a seeded shuffle sort key; ``tiebreaker`` distinguishes rows with the same id."""
    return xxhash64(lit(seed).cast("long"), col("doc_id").cast("long"), tiebreaker)


def with_running_total(
    df: DataFrame,
    value: Column,
    group_cols: Sequence[str],
    slice_id: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``before``, the sum of ``value`` over a group's preceding rows, and the group ``total``.

    ``slice_id`` must be non-decreasing when sorted by ``order_cols``. The row-level window is
    partitioned by slice, which spreads a skewed group across all tasks; the group-level window only
    processes one subtotal per slice.
    """
    # Use a struct as the join key so that null group keys still match.
    df = df.withColumn("cell", struct(*group_cols, slice_id.alias("slice")))
    subtotals_df = df.groupBy("cell").agg(F.sum(value).alias("subtotal"))
    group_window = Window.partitionBy(
        struct(lit(0), *(col("cell")[name] for name in group_cols))
    )
    cumulative_window = group_window.orderBy("cell.slice").rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets_df = subtotals_df.select(
        "cell",
        (F.sum("subtotal").over(cumulative_window) - col("subtotal")).alias("offset"),
        F.sum("subtotal").over(group_window).alias("total"),
    )
    slice_window = (
        Window.partitionBy("cell")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_sum = col("offset") + F.sum(value).over(slice_window) - value
    return (
        df.join(offsets_df, "cell")
        .withColumn("before", preceding_sum)
        .drop("cell", "offset")
    )
