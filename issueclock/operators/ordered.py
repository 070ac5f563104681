"""Skew-resistant window functions for data where one group holds a large share of the rows.

A standard window processes each group in a single task. Here, hot groups are range-partitioned
into slices at sampled boundaries. The window runs within each slice, and the partial results are
combined using one summary row per slice. The result is exact for any choice of boundaries, and
the plan falls back to a standard window when there are no hot groups.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from issueclock.functions.columns import or_zero
from issueclock.functions.times import MICROSECOND_TIMESTAMP_OPTIONS
from issueclock.operators.skew import MIN_HOT_KEY_SAMPLES, sample_rows

_GROUP = "_group"
_HASH = "_group_hash"
_SLICE = "_slice"


class WindowMeasure(ABC):
    """A window function that can be computed per slice and combined across a group's slices."""

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Return the partial result computed within the row's slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the aggregate expression that summarizes one slice."""

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Return a slice's carry-over value, computed from its group's slice summaries."""

    @abstractmethod
    def combine(self, partial: Column, carry: Column) -> Column:
        """Return the final value. ``carry`` is null when there is nothing to carry over."""


@dataclass(frozen=True)
class _SumMeasure(WindowMeasure):
    value: Column

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def combine(self, partial: Column, carry: Column) -> Column:
        return partial + or_zero(carry)


class RunningSum(_SumMeasure):
    """Cumulative sum of ``value``, including the current row. Nulls count as zero."""

    def within(self, window: WindowSpec) -> Column:
        return or_zero(
            F.sum(self.value).over(window.rowsBetween(Window.unboundedPreceding, 0))
        )

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )


class GroupTotal(_SumMeasure):
    """Sum of ``value`` over the whole group. Nulls count as zero."""

    def within(self, window: WindowSpec) -> Column:
        return or_zero(F.sum(self.value).over(_unbounded_frame(window)))

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(_unbounded_frame(summary_window)) - or_zero(summary)


class _OffsetMeasure(WindowMeasure):
    def __init__(self, *columns: str):
        self.row = struct(*columns)

    def combine(self, partial: Column, carry: Column) -> Column:
        return coalesce(partial, carry)


class Lag(_OffsetMeasure):
    """Struct of the given columns from the previous row; null for a group's first row."""

    def within(self, window: WindowSpec) -> Column:
        return lag(self.row).over(window)

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.row, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lag(summary).over(summary_window)


class Lead(_OffsetMeasure):
    """Struct of the given columns from the next row; null for a group's last row."""

    def within(self, window: WindowSpec) -> Column:
        return lead(self.row).over(window)

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.row, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lead(summary).over(summary_window)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class OrderedGroups:
    """A window partitioned by ``keys`` and sorted by ``order_by``, ascending with nulls first.

    ``order_by`` must be unique within each group. The constructor runs one sampling job on ``df``.
    The instance can then be reused for any DataFrame with those columns, such as a filtered one.

    If ``order_by`` alone is not unique, pass tiebreaker columns in ``ties``. These are never
    sampled, so they can hold large values such as text. Rows that differ only in their
    tiebreakers stay in the same slice.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        ties: Sequence[str] = (),
    ):
        self.keys = tuple(keys)
        self.order = tuple(order_by)
        self.ties = tuple(ties)
        self._group_hash = xxhash64(*keys)
        range_key = struct(self._group_hash.alias(_HASH), *order_by)
        columns = [*keys, *order_by]
        sample_df = sample_rows(df.select(*columns), columns)
        samples = sample_df.select(
            self._group_hash, to_json(range_key, MICROSECOND_TIMESTAMP_OPTIONS)
        ).collect()
        counts = Counter(group for group, _ in samples)
        self._hot = [
            group for group, count in counts.items() if count >= MIN_HOT_KEY_SAMPLES
        ]
        self._cuts = [
            key_json
            for group, key_json in samples
            if counts[group] >= MIN_HOT_KEY_SAMPLES
        ]
        self._cut_type = ArrayType(df.select(range_key).schema[0].dataType)

    def annotate(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Return ``df`` with one additional column per measure."""
        if not self._hot:
            window = Window.partitionBy(*self.keys).orderBy(*self.order, *self.ties)
            return df.withColumns(
                {name: m.within(window) for name, m in measures.items()}
            )

        hashed = df.withColumns({_GROUP: struct(*self.keys), _HASH: self._group_hash})
        is_hot = expr(f"{_HASH} IN ({', '.join(map(str, self._hot))})")
        sliced = hashed.withColumn(
            _SLICE, when(is_hot, self._cuts_passed()).otherwise(-1)
        )
        window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order, *self.ties)
        partials = sliced.withColumns(
            {name: m.within(window) for name, m in measures.items()}
        )
        # Each slice starts at a sampled row or a hot group's first row, bounding the broadcast size.
        carries = broadcast(self._carries(sliced.filter(is_hot), measures))
        measure_cols = [
            measure.combine(col(name), col("_carry")[name]).alias(name)
            for name, measure in measures.items()
        ]
        return partials.join(carries, [_GROUP, _SLICE], "left").select(
            *df.columns, *measure_cols
        )

    def _carries(
        self, sliced: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        sort_key = struct(*self.order, *self.ties)
        summaries = sliced.groupBy(*self.keys, _SLICE).agg(
            *(
                measure.summary(sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carries = [
            m.carry(col(name), summary_window).alias(name)
            for name, m in measures.items()
        ]
        return summaries.select(
            struct(*self.keys).alias(_GROUP), _SLICE, struct(*carries).alias("_carry")
        )

    def _cuts_passed(self) -> Column:
        """Count the slice boundaries that sort at or before the row, using binary search."""
        # The optimizer constant-folds this into one array per column. Comparing column by column
        # is many times faster than comparing structs.
        bounds_json = lit(f"[{','.join(self._cuts)}]")
        bounds = sort_array(
            from_json(bounds_json, self._cut_type, MICROSECOND_TIMESTAMP_OPTIONS)
        )
        steps = [2**power for power in reversed(range(len(self._cuts).bit_length()))]

        def advance_search(acc: Column, step: Column) -> Column:
            index, bound_le_row = acc + step - 1, lit(True)
            for name in reversed((_HASH, *self.order)):
                bound = get(bounds[name], index)
                row_value = col(name)
                bound_le_row = when(
                    bound.eqNullSafe(row_value), bound_le_row
                ).otherwise(coalesce(bound < row_value, bound.isNull()))
            return when((index < len(self._cuts)) & bound_le_row, acc + step).otherwise(
                acc
            )

        return coalesce(aggregate(lit(steps), lit(0), advance_search), lit(0))


def add_median_candidates(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Add ``middle``, set to ``value_col`` on each group's one or two middle rows, else null.

    Averaging it per group gives the exact median of the non-null values and can be done alongside
    other aggregates. Spark's built-in ``median`` would hold a whole group in one task's memory.
    """
    non_null_flag = col(value_col).isNotNull().cast("int")
    ranked = OrderedGroups(df, keys, [value_col, id_col]).annotate(
        df, _rank=RunningSum(non_null_flag), _values=GroupTotal(non_null_flag)
    )
    is_middle = F.abs(2 * col("_rank") - col("_values") - 1) <= 1
    return ranked.select(*df.columns, when(is_middle, col(value_col)).alias("middle"))
