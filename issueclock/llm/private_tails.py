"""Split very long conversations into a prefix and a suffix that no other conversation shares.

The trie processes each conversation as a single record, which does not scale when one conversation
holds a large fraction of all turns. Below its last shared node, however, a conversation is a linear
chain with one node per turn. Long conversations are therefore numbered in slices, compared block by
block, and split at the end of the first block that makes their prefix unique. Only the prefix is
collected into a single record.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from issueclock.llm.tasks import checkpoint_and_free_shuffles
from issueclock.operators.ordered import OrderedGroups, RunningSum
from issueclock.operators.skew import HotKeys

# The two halves of a prefix's 128-bit signature.
_HASH_PARTS = ("high", "low")


@dataclass(frozen=True)
class UniqueSuffixes:
    """The split depth (``cut``) and ``length`` per ``conv_id``, and the ``turns`` after the split."""

    cuts: DataFrame
    turns: DataFrame

    def nodes(self, prefix_nodes: DataFrame) -> DataFrame:
        """Return the trie's nodes with each suffix appended as a chain below its prefix's leaf."""
        suffix_nodes = self.turns.withColumns(
            {
                "parent_conv_id": col("conv_id"),
                "n_convs": lit(1),
                "n_children": (col("depth") < col("length")).cast("long"),
                "n_leaves": lit(1),
                "saved_bytes": lit(0),
                "n_bytes": col("size"),
            }
        )
        split_points = self.cuts.select(
            "conv_id", col("cut").alias("depth"), lit(1).alias("chain")
        )
        updated_nodes = prefix_nodes.join(split_points, ["conv_id", "depth"], "left")
        updated_nodes = updated_nodes.withColumn(
            "n_children", coalesce("chain", "n_children")
        )
        return updated_nodes.select(*prefix_nodes.columns).unionByName(
            suffix_nodes.select(*prefix_nodes.columns)
        )

    def endings(self, prefix_endings: DataFrame) -> DataFrame:
        """Return the trie's endings, moving each split conversation's to the end of its suffix."""
        split_points = self.cuts.select("conv_id", col("cut").alias("depth"))
        suffix_endings = self.cuts.select("conv_id", "length", array("conv_id")).toDF(
            *prefix_endings.columns
        )
        return prefix_endings.join(
            split_points, split_points.columns, "left_anti"
        ).unionByName(suffix_endings)


def _cuts(numbered_turns: DataFrame, block_turns: int) -> DataFrame:
    """Return the end of the first block that makes each conversation unique, if turns follow it."""
    block = expr(f"(depth - 1) div {block_turns}").alias("block")
    digests = (
        bit_xor(xxhash64(lit(h), "depth", "symbol")).alias(h) for h in _HASH_PARTS
    )
    cumulative_window = Window.partitionBy("conv_id").orderBy("block")
    prefixes = (
        numbered_turns.groupBy("conv_id", "length", block)
        .agg(*digests)
        .withColumns(
            {part: bit_xor(part).over(cumulative_window) for part in _HASH_PARTS}
        )
        .groupBy("block", *_HASH_PARTS)
        .agg(
            count("*").alias("members"),
            *(F.min(c).alias(c) for c in ("conv_id", "length")),
        )
    )
    unique_prefixes = prefixes.filter("members = 1").groupBy("conv_id", "length")
    return unique_prefixes.agg(
        ((F.min("block") + 1) * block_turns).alias("cut")
    ).filter("cut < length")


def split_unique_suffixes(
    turns: DataFrame, block_turns: int
) -> tuple[DataFrame, UniqueSuffixes | None]:
    """Split rows of ``conv_id``, ``turn``, ``symbol`` and ``size`` into prefixes and suffixes.

    A conversation with fewer than ``block_turns`` turns cannot reach a block boundary, so it is
    never split. If all conversations are that short, the suffixes are ``None``.
    """
    if block_turns < 1:
        raise ValueError("block_turns must be positive")
    # The row id only spreads duplicate rows across tasks; their relative order does not matter.
    turns = checkpoint_and_free_shuffles(
        turns.withColumn("row", monotonically_increasing_id())
    )
    lengths = turns.groupBy("conv_id").agg(count("*").alias("length"))
    long_convs = checkpoint_and_free_shuffles(
        lengths.filter(col("length") >= block_turns)
    )
    if long_convs.isEmpty():
        return turns, None

    hot_keys = HotKeys.of(turns, ["row"], "conv_id")
    with_length = checkpoint_and_free_shuffles(
        hot_keys.lookup(turns, long_convs, "conv_id")
    )
    short_conv_turns = with_length.filter("length IS NULL")
    long_conv_turns = with_length.filter("length IS NOT NULL")
    groups = OrderedGroups(long_conv_turns, ["conv_id"], ["turn", "symbol", "row"])
    numbered_turns = checkpoint_and_free_shuffles(
        groups.annotate(long_conv_turns, depth=RunningSum(lit(1)))
    )
    split_points = checkpoint_and_free_shuffles(_cuts(numbered_turns, block_turns))
    with_split = hot_keys.lookup(numbered_turns, split_points.drop("length"), "conv_id")
    in_suffix = (col("depth") > col("cut")).eqNullSafe(True)
    prefixes = short_conv_turns.select(*turns.columns).union(
        with_split.filter(~in_suffix).select(*turns.columns)
    )
    return prefixes, UniqueSuffixes(split_points, with_split.filter(in_suffix))
