"""Select rows per key.

Every task reduces its own rows before the shuffle, so even a heavily skewed key shuffles only one
row, or ``limit`` rows, per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, shiftright, struct

MAX_BROADCAST_KEYS = 2_000_000

# Keys are grouped into buckets (cells) of 2 ** 16 ids, with a cap on how many are collected.
_CELL_BITS = 16
_MAX_CELLS = 100_000
_MAX_RANGES = 16


def _extreme_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, Column],
) -> DataFrame:
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    aggregated = rows.groupBy(*keys).agg(
        agg_func(struct(*order, *other_columns)).alias("_picked"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return aggregated.select(*keys, "_picked.*", *measures).select(
        *rows.columns, *measures
    )


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Column
) -> DataFrame:
    """Return each key's row with the greatest ``order``, plus aggregates over all its rows.

    Nulls sort lowest. The remaining columns break ties, so the result never depends on row order.
    All columns are shuffled: select the ones you need first.
    """
    return _extreme_per_key(F.max, rows, keys, order, measures)


def least_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Column
) -> DataFrame:
    """Like :func:`greatest_per_key`, but return each key's row with the smallest ``order``."""
    return _extreme_per_key(F.min, rows, keys, order, measures)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return each key's first ``limit`` rows in ``order``, with a 1-based ``rank``.

    Spark plans a filter on the row number as a per-group limit before and after the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= limit)


def build_key_range_filter(rows: DataFrame, key: str) -> Column | None:
    """Build a range predicate covering the integer keys of ``rows``, or None if there are none.

    The predicate may also match other keys. Its few ranges allow row group skipping in files sorted
    by that key. They are split at the largest gaps, so that a single old id doesn't pull in every
    id after it.
    """
    non_null = rows.filter(col(key).isNotNull())
    bounds = (F.min(key), F.max(key))
    buckets = (
        non_null.groupBy(shiftright(key, _CELL_BITS))
        .agg(*bounds)
        .limit(_MAX_CELLS + 1)
        .collect()
    )
    buckets = (
        [non_null.agg(*bounds).first()]
        if len(buckets) > _MAX_CELLS
        else sorted(row[1:] for row in buckets)
    )
    if not buckets:
        return None
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(buckets)]
    ranges = (
        col(key).between(buckets[a][0], buckets[b - 1][1])
        for a, b in zip(splits, splits[1:])
    )
    return reduce(or_, ranges)


def filter_by_keys(rows: DataFrame, lookup_keys: DataFrame, *keys: str) -> DataFrame:
    """Semi-join ``rows`` to the materialized ``lookup_keys``. The first key must be an integer.

    Only row groups that overlap the key ranges are read. The keys are counted and broadcast unless
    there are too many, to avoid shuffling a large table for a small batch.
    """
    lookup_keys = lookup_keys.select(*keys)
    range_filter = build_key_range_filter(lookup_keys, keys[0])
    if range_filter is None:
        return rows.limit(0)
    if lookup_keys.count() <= MAX_BROADCAST_KEYS:
        lookup_keys = broadcast(lookup_keys)
    return rows.filter(range_filter).join(lookup_keys, list(keys), "left_semi")


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)
