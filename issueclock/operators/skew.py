"""Detect hot keys and salt skewed joins to avoid straggler tasks.

Detection uses a small sample, which affects only the partitioning and never the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

# One in every N rows is sampled, so a key counts as hot once it has a few times N rows.
SAMPLE_INTERVAL_CONF_KEY = "spark.issueclock.skew.sampleEvery"
DEFAULT_SAMPLE_INTERVAL = 8_192

MAX_SAMPLE_ROWS = 16_384
MIN_HOT_KEY_SAMPLES = 3
MAX_SALTED_KEYS = 256
MAX_SALTS = 4_096


def sample_rows(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return a deterministic uniform sample of at most ``MAX_SAMPLE_ROWS`` rows.

    ``id_cols`` uniquely identify a row. Their hash is used to downsample the rows and assign the
    remainder to a fixed number of buckets, keeping one row per bucket.
    """
    interval = int(
        df.sparkSession.conf.get(SAMPLE_INTERVAL_CONF_KEY, str(DEFAULT_SAMPLE_INTERVAL))
    )
    row_hash = xxhash64(*id_cols)
    bucket = pmod(shiftright(row_hash, 32), MAX_SAMPLE_ROWS)
    sampled = df.filter(pmod(row_hash, interval) == 0)
    return (
        sampled.groupBy(bucket)
        .agg(min_by(struct("*"), row_hash).alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of each key column, including null."""

    identity: tuple[str, ...]
    values: dict[str, list]

    @classmethod
    def of(cls, df: DataFrame, id_cols: Sequence[str], *keys: str) -> HotKeys:
        """Detect hot values for all ``keys`` in a single pass over ``df``."""
        sample = sample_rows(
            df.select(*dict.fromkeys((*id_cols, *keys))), id_cols
        ).collect()
        hot_values = {}
        for key in keys:
            top_counts = Counter(row[key] for row in sample).most_common(
                MAX_SALTED_KEYS
            )
            hot_values[key] = [
                value for value, count in top_counts if count >= MIN_HOT_KEY_SAMPLES
            ]
        return cls(tuple(id_cols), hot_values)

    def lookup(self, df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
        """Left join ``df`` to a dimension that has one row per ``key``.

        Rows with a hot key are salted, and the matching dimension row is replicated for each salt.
        There is no broadcast hint; Spark decides based on measured size. Spark's built-in skew
        join handling isn't enough here, because it skips joins whose input is an aggregation.
        """
        hot_values = self.values[key]
        if not hot_values:
            return df.join(dimension, key, "left")
        num_salts = min(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4, MAX_SALTS
        )
        is_hot = col(key).isin([value for value in hot_values if value is not None])
        salt = when(is_hot | col(key).isNull(), pmod(F.hash(*self.identity), num_salts))
        max_salt = when(is_hot, num_salts - 1).otherwise(0)
        salted = df.withColumn("_salt", salt.otherwise(0))
        replicated = dimension.withColumn("_salt", explode(sequence(lit(0), max_salt)))
        return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def lookup(
    df: DataFrame, dimension: DataFrame, key: str, id_cols: Sequence[str]
) -> DataFrame:
    """Detect hot keys and run :meth:`HotKeys.lookup` for a single join."""
    return HotKeys.of(df, id_cols, key).lookup(df, dimension, key)
