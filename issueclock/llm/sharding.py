"""Split a corpus into shards stratified by source.

Rows are shuffled with a seed and ranked within their source. Sorting all rows by fractional rank,
``(rank + 1/2) / source row count``, interleaves the sources proportionally, so any contiguous range
of the result, and hence every shard, matches the source distribution to within a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from issueclock.llm.running import shuffle_key, slice_bits, with_running_total


def assign_shards(df: DataFrame, n_shards: int, *, seed: int = 42) -> DataFrame:
    """Add ``shard`` and a consecutive zero-based ``slot``, replacing columns with those names.

    Shard sizes differ by at most one row; with fewer rows than shards, some shards are empty. The
    order depends only on ``doc_id``, ``source`` and the seed, so no text column is required. A null
    source is treated as its own source. Rows with duplicate ids each get their own slot, with ties
    broken by the other columns; rows with a null id are shuffled by those columns. Empty input
    returns no rows.
    """
    if n_shards < 1:
        raise ValueError("shards must be positive")
    n_bits = slice_bits(df.sparkSession)
    one = lit(1)
    hashable_cols = [
        col("row").getField(name) for name, dtype in df.dtypes if "map<" not in dtype
    ]
    keyed_df = df.select(struct("*").alias("row"), "doc_id", "source")
    keyed_df = keyed_df.withColumn("content", xxhash64(*hashable_cols))
    sort_key = shuffle_key(seed, when(col("doc_id").isNull(), col("content")))
    keyed_df = keyed_df.withColumn("key", sort_key).drop("doc_id")
    ranked_df = with_running_total(
        keyed_df, one, ["source"], shiftright("key", 64 - n_bits), ["key", "content"]
    )
    fractional_rank = (col("before") + 0.5) / col("total")
    interleaved_df = with_running_total(
        ranked_df.select("row", "source", fractional_rank.alias("fraction")),
        one,
        [],
        floor(col("fraction") * 2**n_bits),
        ["fraction", "source"],
    )
    sharded_df = interleaved_df.withColumn(
        "shard", expr(f"before * {n_shards} div total")
    )
    slot = expr(f"before - (shard * total + {n_shards - 1}) div {n_shards}")
    passthrough_cols = [
        col("row").getField(name).alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return sharded_df.select(
        *passthrough_cols, col("shard").cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(df: DataFrame, path: str, n_shards: int, *, seed: int = 42) -> None:
    """Write a new Parquet dataset partitioned by shard, with a sorted range of slots in each file.

    Empty input produces a directory with no shards.
    """
    sharded_df = assign_shards(df, n_shards, seed=seed)
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
