"""Build a prefix trie of conversations to find shared prefixes and the savings from reusing them.

Each node is a distinct prefix of turns, and its members are the conversations that start with that
prefix. Text is hashed before any shuffle, so a conversation is shuffled as 20 bytes per turn.

Conversations are range-partitioned in lexicographic order. Partitions stay balanced even when many
conversations share a prefix or are duplicates, and each task builds the z-fast trie of one
partition. Adjacent partitions can only share nodes on the paths to their first and last
conversations. These boundary nodes are merged afterwards; all other nodes are already final. For a
very long conversation, only the shared prefix is inserted, and the suffix is appended as a chain.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    left,
    lit,
    octet_length,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
)

from issueclock.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    list_array,
    offsets_to_row_indices,
    concat_ranges,
    mix64,
)
from issueclock.llm.private_tails import split_unique_suffixes
from issueclock.llm.tasks import (
    map_partitions,
    checkpoint_and_free_shuffles,
    sanitize_text,
)
from issueclock.llm.zfast import PrefixSignatures, ZFastTrie
from issueclock.operators.ordered import OrderedGroups, RunningSum
from issueclock.operators.skew import lookup

TURNS_PER_TASK = 1_000_000
BLOCK_TURNS = 20_000
MAX_BROADCAST_SEAM_NODES = 1_000_000

_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id")
_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_bytes")

# ``seam`` and ``parent_seam`` are prefix signatures, set only for partition boundary nodes.
_RANGE_NODES_SCHEMA = (
    ", ".join(f"{name} long" for name in (*_NODE_COLUMNS, *_COUNTS, "n_bytes"))
    + ", ended array<long>, range int, seam binary, parent_seam binary"
)


def _hash_turn() -> Column:
    """Return a 128-bit hash of a turn's role and text."""
    role = sanitize_text("role")
    serialized = concat(
        octet_length(role).cast("string"), lit(":"), role, sanitize_text()
    )
    return unhex(left(sha2(serialized, 256), lit(32)))


def _select_with_conv_id(df: DataFrame, *columns: Column | str) -> DataFrame:
    selected = df.select(col("conv_id").cast("long").alias("conv_id"), *columns)
    return selected.filter(col("conv_id").isNotNull())


def _hashed(turns: DataFrame) -> DataFrame:
    size = octet_length(sanitize_text()).alias("size")
    return _select_with_conv_id(turns, "turn", _hash_turn().alias("symbol"), size)


def _sequences(hashed: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Aggregate each conversation into concatenated turn hashes (``symbols``) and ``sizes``."""
    turns = hashed.select("conv_id", struct("turn", "symbol", "size").alias("step"))
    if conversations is not None:
        turns = turns.unionByName(
            _select_with_conv_id(conversations), allowMissingColumns=True
        )
    ordered = turns.groupBy("conv_id").agg(
        sort_array(collect_list("step")).alias("steps")
    )
    symbols = unhex(
        array_join(transform("steps.symbol", lambda symbol: F.hex(symbol)), "")
    )
    return ordered.select(
        "conv_id", symbols.alias("symbols"), col("steps.size").alias("sizes")
    )


def _build_range_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Build the local trie of one range partition, expanding each edge to one row per depth."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    ids = table["conv_id"].to_numpy()
    word_offsets, words = from_binary(table["symbols"], np.uint64)
    trie = ZFastTrie(PrefixSignatures.of(word_offsets // 2, words.reshape(-1, 2)))
    insert_order = np.argsort(mix64(ids.view(np.uint64)))
    end_nodes = np.empty(len(ids), np.int64)
    end_nodes[insert_order] = trie.insert(insert_order)

    n_nodes = len(trie.parent)
    top = trie.top
    bottom = trie.bottom
    n_ended = np.bincount(end_nodes, minlength=n_nodes)
    n_children = np.bincount(trie.parent[1:], minlength=n_nodes)
    min_conv_id = np.full(n_nodes, np.iinfo(np.int64).max)
    np.minimum.at(min_conv_id, end_nodes, ids)
    min_conv_id = trie.over_subtrees(np.minimum, min_conv_id)
    n_convs = trie.over_subtrees(np.add, n_ended)
    n_leaves = trie.over_subtrees(np.add, (n_children == 0).astype(np.int64))
    is_boundary = np.zeros(n_nodes, bool)
    for endpoint in pc.min_max(table["symbols"]).values():
        is_boundary[
            trie.path_to(end_nodes[pc.index(table["symbols"], endpoint).as_py()])
        ] = True

    edge_offsets = lengths_to_offsets(bottom - top)
    edge = offsets_to_row_indices(edge_offsets)
    depth = concat_ranges(top + 1, bottom - top)
    is_root = depth == 0
    is_bottom = depth == bottom[edge]
    parent_edge = np.where(depth == top[edge] + 1, trie.parent[edge], edge)
    sizes = np.append(0, pc.list_flatten(table["sizes"]).to_numpy())
    n_bytes = np.where(
        is_root, 0, sizes[trie.prefixes.bounds[trie.witness[edge]] + depth]
    )
    cumulative_savings = lengths_to_offsets((n_convs[edge] - 1) * n_bytes)
    subtree_savings = trie.over_subtrees(
        np.add, np.diff(cumulative_savings[edge_offsets])
    )
    edge_prefix_savings = (
        cumulative_savings[:-1] - cumulative_savings[edge_offsets[edge]]
    )

    def signature_or_null(condition: np.ndarray, depths: np.ndarray) -> pa.Array:
        return pc.if_else(
            condition, trie.prefixes.signature(trie.witness[edge], depths), None
        )

    yield {
        "conv_id": min_conv_id[edge],
        "depth": depth,
        "parent_conv_id": pa.array(min_conv_id[parent_edge], mask=is_root),
        "n_convs": n_convs[edge],
        "n_children": np.where(is_bottom, n_children[edge], 1),
        "n_leaves": n_leaves[edge],
        "saved_bytes": subtree_savings[edge] - edge_prefix_savings,
        "n_bytes": n_bytes,
        "ended": list_array(
            lengths_to_offsets(n_ended[edge] * is_bottom),
            pa.array(ids[np.lexsort((ids, end_nodes))]),
        ),
        "range": np.full(len(edge), table["range"][0].as_py()),
        "seam": signature_or_null(is_boundary[edge], depth),
        "parent_seam": signature_or_null(
            is_boundary[parent_edge] & ~is_root, np.maximum(depth - 1, 0)
        ),
    }


def _merge_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the copies of each boundary node (at most one per partition) into a single row.

    The nodes a partition shares with the next form a single path from the root. Counts along that
    path need correcting: both partitions count the same child, the savings from sharing turns
    across them are missing, and the last node may have been miscounted as a leaf.
    """
    in_next_partition = col("range") < F.max("range").over(Window.partitionBy("seam"))
    bottom_up_window = Window.partitionBy("range", "goes_on").orderBy(desc("depth"))

    def sum_over_shared_path(value: Column) -> Column:
        return when(
            col("goes_on"), F.sum(value.cast("long")).over(bottom_up_window)
        ).otherwise(0)

    corrected = partial_nodes.withColumn("goes_on", in_next_partition).withColumns(
        {
            "n_children": col("n_children")
            - (sum_over_shared_path(lit(1)) > 1).cast("long"),
            "n_leaves": col("n_leaves") - sum_over_shared_path(col("n_children") == 0),
            "saved_bytes": col("saved_bytes") + sum_over_shared_path(col("n_bytes")),
        }
    )
    return corrected.groupBy("seam", "parent_seam", "depth", "n_bytes").agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in _COUNTS),
    )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with nodes keyed by ``conv_id`` (lowest member id) and ``depth`` (number of turns).

    ``nodes`` also has ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (leaves in the subtree), ``n_bytes`` (text size of the last turn), and
    ``saved_bytes`` (bytes saved in the subtree, including the node, by processing each node once).

    ``endings`` lists the conversations that end at each node in the ascending ``ended`` array. A
    node with very many endings has multiple rows with disjoint arrays.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Join each node to its last turn's ``role`` and ``text``; shared turns appear once."""
        sanitized = _select_with_conv_id(
            turns,
            "turn",
            _hash_turn().alias("symbol"),
            sanitize_text("role").alias("role"),
            sanitize_text().alias("text"),
        )
        groups = OrderedGroups(sanitized, ["conv_id"], ["turn", "symbol"])
        numbered_turns = groups.annotate(sanitized, depth=RunningSum(lit(1))).drop(
            "turn", "symbol"
        )
        return self.nodes.join(numbered_turns, ["conv_id", "depth"], "left")


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    turns_per_task: int = TURNS_PER_TASK,
    block_turns: int = BLOCK_TURNS,
) -> PrefixTrie:
    """Build a prefix trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, nulls first, with ties broken by a hash of role and text.
    Duplicate rows count as separate turns. A null role or text is treated as empty, and text is
    hashed in full regardless of length. Rows with a null ``conv_id`` and all other columns are
    ignored. ``conversations`` may supply additional ids with no turns, which end at the root. If
    there are no conversations, the trie has no nodes.

    A task collects at most a conversation's shared prefix plus ``block_turns`` more turns. Neither
    ``block_turns`` nor ``turns_per_task`` affects the result.
    """
    prefixes, suffixes = split_unique_suffixes(_hashed(turns), block_turns)
    sequences = checkpoint_and_free_shuffles(_sequences(prefixes, conversations))
    total_size = sequences.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    cores = turns.sparkSession.sparkContext.defaultParallelism
    partitioned = sequences.repartitionByRange(
        max(cores, math.ceil(total_size / turns_per_task)), "symbols", "conv_id"
    )
    partitioned = partitioned.withColumn("range", spark_partition_id())
    local_nodes = checkpoint_and_free_shuffles(
        map_partitions(partitioned, _build_range_nodes, _RANGE_NODES_SCHEMA)
    )
    is_boundary = col("seam").isNotNull()
    boundary_nodes = checkpoint_and_free_shuffles(
        _merge_boundary_nodes(local_nodes.filter(is_boundary).drop("ended"))
    )
    can_broadcast = boundary_nodes.count() <= MAX_BROADCAST_SEAM_NODES

    def resolve_boundary_ids(
        df: DataFrame, signature_col: str, id_col: str
    ) -> DataFrame:
        """Replace boundary node ids with global ones, as a partition sees only its own members."""
        global_ids = boundary_nodes.select(
            col("seam").alias(signature_col), col("conv_id").alias("least")
        )
        if can_broadcast:
            df = df.join(broadcast(global_ids), signature_col, "left")
        else:
            df = lookup(df, global_ids, signature_col, ["conv_id", "depth"])
        return df.withColumn(id_col, coalesce("least", id_col))

    nodes = local_nodes.filter(~is_boundary).unionByName(
        boundary_nodes, allowMissingColumns=True
    )
    nodes = resolve_boundary_ids(nodes, "parent_seam", "parent_conv_id").select(
        *_NODE_COLUMNS, *_COUNTS, "n_bytes"
    )
    endings = local_nodes.filter(F.size("ended") > 0)
    endings = resolve_boundary_ids(endings, "seam", "conv_id").select(
        "conv_id", "depth", "ended"
    )
    if suffixes is None:
        return PrefixTrie(nodes, endings)
    return PrefixTrie(suffixes.nodes(nodes), suffixes.endings(endings))
