"""A keyed table that supports streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import LongType, StructType

from issueclock.operators.keyed import (
    MAX_BROADCAST_KEYS,
    greatest_per_key,
    build_key_range_filter,
)
from issueclock.schemas import Table
from issueclock.sources.storage import staged
from issueclock.sources.warehouse import Warehouse

_BATCH_ID_COLUMN = "batch_id"


class LiveTable:
    """A merge-on-read table, ``<name>_versions``, with a view ``name`` of the latest row per key.

    Rewriting a file table for every batch has a cost proportional to its size. Instead, an upsert
    appends new versions tagged with the batch ID, readers select the latest per key, and compaction
    drops superseded versions every ``compact_every`` batches. A replayed batch appends the same
    rows again, which doesn't change the result.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        columns: str,
        compact_every: int = 24,
    ):
        self.warehouse = warehouse
        self.keys = list(keys)
        self.compact_every = compact_every
        schema = StructType.fromDDL(f"{columns}, {_BATCH_ID_COLUMN} bigint")
        self.columns = schema.names[:-1]
        comment = f"Current and recent rows of {name}"
        self.versions = Table(f"{name}_versions", schema, comment, key=self.keys[0])
        warehouse.create(self.versions)
        warehouse.create_view(name, self.current_rows_sql())

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or update rows by key. Keys in ``df`` must be unique."""
        versions_df = df.withColumn(_BATCH_ID_COLUMN, lit(batch_id).cast("bigint"))
        self.warehouse.append(self.versions, versions_df)
        if (batch_id + 1) % self.compact_every == 0:
            # Retain the versions this batch superseded, since a replay would need them.
            existing_df = self.warehouse.read(self.versions).withColumn(
                "own", col(_BATCH_ID_COLUMN) == batch_id
            )
            compacted_df = greatest_per_key(
                existing_df, [*self.keys, "own"], [_BATCH_ID_COLUMN]
            )
            self.warehouse.replace(self.versions, compacted_df.drop("own"))

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Add ``deltas_df`` to the totals from earlier batches. Replaying a batch is idempotent."""
        with staged(self._summed(deltas_df)) as net_deltas_df:
            self.upsert(
                self._summed(
                    net_deltas_df.unionByName(self.before(batch_id, net_deltas_df))
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self._newest(self.warehouse.read(self.versions))

    def before(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Return the latest row before ``batch_id`` for each key in ``keys_df``, even on a replay.

        Small key sets are broadcast to avoid shuffling the table. Files are sorted by key, so for
        bigint keys only the row groups that overlap the batch's key ranges are read.
        """
        previous_df = self.warehouse.read(self.versions).filter(
            col(_BATCH_ID_COLUMN) < batch_id
        )
        sort_key = self.keys[0]
        if self.versions.schema[sort_key].dataType == LongType():
            in_key_range = build_key_range_filter(keys_df, sort_key)
            is_null = col(sort_key).isNull()
            previous_df = previous_df.filter(
                is_null if in_key_range is None else in_key_range | is_null
            )
        lookup_df = keys_df.select(
            *(col(key).alias(f"wanted_{key}") for key in self.keys)
        )
        if lookup_df.count() <= MAX_BROADCAST_KEYS:
            lookup_df = broadcast(lookup_df)
        join_conditions = [
            col(key).eqNullSafe(col(f"wanted_{key}")) for key in self.keys
        ]
        return self._newest(previous_df.join(lookup_df, join_conditions, "left_semi"))

    def _summed(self, df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in self.columns if name not in self.keys
        )
        return df.groupBy(*self.keys).agg(*sum_exprs)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return greatest_per_key(versions_df, self.keys, [_BATCH_ID_COLUMN]).select(
            *self.columns
        )

    def current_rows_sql(self) -> str:
        columns = ", ".join(self.columns)
        return (
            f"SELECT newest.* FROM (SELECT max_by(struct({columns}), {_BATCH_ID_COLUMN}) AS newest "
            f"FROM {self.warehouse.identifier(self.versions)} GROUP BY {', '.join(self.keys)})"
        )
