"""Upsert batches into a dimension table without a full rewrite.

Rows are hash-partitioned by id into bucket directories. New ids are appended to their buckets,
and Spark's partition overwrite replaces only the buckets with updated rows. The directory names
are the only bucket metadata; the catalog table does not expose the buckets.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, pmod, xxhash64

from issueclock.operators.dimensions import merge_dimension
from issueclock.operators.keyed import filter_by_keys
from issueclock.schemas import Table
from issueclock.sources.storage import checkpointed
from issueclock.sources.warehouse import BUCKET, Warehouse

MIN_BUCKETS = 8

_BUCKET_DIR_PATTERN = re.compile(rf"{BUCKET}=\d+-of-(\d+)")


def bucket_count(row_count: int) -> int:
    """Return the number of buckets for a table, which grows as the square root of its row count.

    This balances listing cost (the number of buckets) against the cost of an update such as a
    rename (the rows per bucket). 100 million rows get 2,048 buckets.
    """
    num_buckets = MIN_BUCKETS
    while row_count > 256 * num_buckets**2:
        num_buckets *= 4
    return num_buckets


def _assign_buckets(df: DataFrame, num_buckets: int) -> DataFrame:
    bucket = concat_ws("-of-", pmod(xxhash64("id"), num_buckets), lit(num_buckets))
    return df.withColumn(BUCKET, bucket)


class BucketedDimension:
    """Writer for a dimension table. Ids are unique once the table is bucketed."""

    def __init__(self, warehouse: Warehouse, table: Table):
        self.warehouse, self.table = warehouse, table
        warehouse.prepare(table)

    def buckets(self) -> int | None:
        """Return the bucket count, or None if the table is empty or not consistently bucketed."""
        matches = {
            name: _BUCKET_DIR_PATTERN.fullmatch(name)
            for name in self.warehouse.entries(self.table)
        }
        counts = {int(match[1]) for match in matches.values() if match}
        unbucketed = {name for name, match in matches.items() if not match}
        if (
            len(counts) != 1
            or unbucketed
            and not self.warehouse.read(self.table, unbucketed).isEmpty()
        ):
            return None
        return counts.pop()

    def stored(self, ids_df: DataFrame) -> DataFrame:
        """Look up rows by id, reading only their buckets. ``ids_df`` should be checkpointed."""
        if (num_buckets := self.buckets()) is None:
            return filter_by_keys(self.warehouse.read(self.table), ids_df, "id")
        bucket_rows = (
            _assign_buckets(ids_df, num_buckets).select(BUCKET).distinct().collect()
        )
        return filter_by_keys(self._read(row[0] for row in bucket_rows), ids_df, "id")

    def merge(self, incoming_df: DataFrame) -> DataFrame:
        """Upsert with :func:`merge_dimension` in one write; return changed rows and their outcome.

        The write is skipped if nothing changes. A table that isn't bucketed yet gets a one-time
        full rewrite.
        """
        if (num_buckets := self.buckets()) is None:
            merged_df = checkpointed(
                merge_dimension(self.warehouse.read(self.table), incoming_df)
            )
            self._deal_anew(merged_df.drop("outcome"), bucket_count(merged_df.count()))
            return merged_df.filter("outcome <> 'unchanged'")

        incoming_df = checkpointed(incoming_df)
        merged_df = merge_dimension(self.stored(incoming_df), incoming_df)
        changes_df = checkpointed(
            _assign_buckets(merged_df.filter("outcome <> 'unchanged'"), num_buckets)
        )
        if (
            affected := changes_df.groupBy(BUCKET)
            .agg(expr("any(outcome = 'updated')"))
            .collect()
        ):
            updated_buckets = [bucket for bucket, has_update in affected if has_update]
            upserts_df = changes_df.drop("outcome")
            in_updated_bucket = col(BUCKET).isin(updated_buckets)
            overwrite_df = None
            if updated_buckets:
                unchanged_df = self._read(updated_buckets).join(
                    changes_df, "id", "left_anti"
                )
                overwrite_df = _assign_buckets(unchanged_df, num_buckets).unionByName(
                    upserts_df.filter(in_updated_bucket)
                )
            self.warehouse.write_buckets(
                self.table, upserts_df.filter(~in_updated_bucket), overwrite_df
            )
        return changes_df.drop(BUCKET)

    def compact(self) -> None:
        """Compact buckets with multiple files, or rebucket the table if it needs more buckets."""
        df = self.warehouse.read(self.table)
        num_buckets = self.buckets()
        if num_buckets is None:
            return
        if (target_num_buckets := bucket_count(df.count())) > num_buckets:
            self._deal_anew(df, target_num_buckets)
            return
        file_counts = Counter(
            uri.split("/")[-2].partition("=")[2] for uri in df.inputFiles()
        )
        if fragmented := [
            bucket for bucket in file_counts if bucket and file_counts[bucket] > 1
        ]:
            overwrite_df = _assign_buckets(self._read(fragmented), num_buckets)
            self.warehouse.write_buckets(
                self.table, overwrite_df.limit(0), overwrite_df
            )

    def _read(self, buckets: Iterable[str]) -> DataFrame:
        return self.warehouse.read(
            self.table, {f"{BUCKET}={bucket}" for bucket in buckets}
        )

    def _deal_anew(self, df: DataFrame, num_buckets: int) -> None:
        use_buckets = self.warehouse.is_file_based
        self.warehouse.replace(
            self.table, _assign_buckets(df, num_buckets) if use_buckets else df
        )
