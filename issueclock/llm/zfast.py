"""An array-backed z-fast trie over the conversations processed by one task.

The trie is compacted: a node represents a whole edge, the depths in ``(top, bottom]``. Its handle
is its prefix at the 2-fattest depth of that interval, the one with the most trailing zero bits.
Handles are hashed, and a binary search that always probes the 2-fattest depth of its interval can
only hit the nodes on a sequence's path at their handles. It therefore finds a sequence's exit node
in a logarithmic number of lookups, regardless of how many nodes are on the path.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from issueclock.llm.arrays import (
    offsets_to_row_indices,
    pack_keys,
    run_offsets,
    mix64,
    unpack_keys,
)

ROOT = 0


def two_fattest(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the number with the most trailing zero bits in each interval ``(low, high]``."""
    shift = np.frexp(low ^ high)[1] - 1
    return high >> shift << shift


@dataclass(frozen=True)
class PrefixSignatures:
    """128-bit signatures for all prefixes of a batch of sequences, including the empty prefix."""

    bounds: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray, symbols: np.ndarray) -> PrefixSignatures:
        """Build signatures from concatenated ``symbols``, each a hash of two 64-bit words."""
        depths = (
            np.arange(1, len(symbols) + 1) - offsets[offsets_to_row_indices(offsets)]
        )
        terms = mix64(symbols + mix64(depths.astype(np.uint64))[:, None])
        sums = np.zeros((len(symbols) + 1, 2), np.uint64)
        np.cumsum(terms, axis=0, out=sums[1:])
        return cls(offsets, sums)

    def length(self, sequences: np.ndarray) -> np.ndarray:
        return self.bounds[sequences + 1] - self.bounds[sequences]

    def _words(self, sequences: np.ndarray, depths: np.ndarray) -> np.ndarray:
        starts = self.bounds[sequences]
        return self.sums[starts + depths] - self.sums[starts]

    def signature(self, sequences: np.ndarray, depths: np.ndarray) -> pa.Array:
        content = pa.py_buffer(self._words(sequences, depths).tobytes())
        return pa.Array.from_buffers(pa.binary(16), len(sequences), [None, content])

    def shared_depth(
        self, left: np.ndarray, right: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each pair's common prefix length, capped at ``high``; it must be >= ``low``."""
        while (low < high).any():
            middle = (low + high + 1) // 2
            is_equal = (self._words(left, middle) == self._words(right, middle)).all(
                axis=1
            )
            low = np.where(is_equal, middle, low)
            high = np.where(is_equal, high, middle - 1)
        return low


def _look_up(signatures: pa.Array, table: pa.Array) -> np.ndarray:
    """Return each signature's node, or the root on a miss. ``table`` lists all non-root nodes."""
    return pc.index_in(signatures, table).fill_null(-1).to_numpy().astype(np.int64) + 1


class ZFastTrie:
    """A compacted trie of sequences from ``prefixes``, each of which ends at a node's ``bottom``.

    A node's ``witness`` is any sequence that passes through it, and provides its edge label.
    """

    def __init__(self, prefixes: PrefixSignatures):
        self.prefixes = prefixes
        self.witness, self.bottom, self.parent = (
            np.zeros(1, np.int64) for _ in range(3)
        )
        self.top = np.full(1, -1)

    def locate(self, sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each sequence's exit node (the last whose edge it enters) and matched depth."""
        signature = self.prefixes.signature
        lengths = self.prefixes.length(sequences)
        witness = self.witness[1:]
        top = self.top[1:]
        bottom = self.bottom[1:]
        handles = signature(witness, two_fattest(top, bottom))

        nodes = np.full(len(sequences), ROOT)
        high = lengths.copy()
        while len(active := np.flatnonzero(self.bottom[nodes] < high)):
            depths = two_fattest(self.bottom[nodes[active]], high[active])
            found = _look_up(signature(sequences[active], depths), handles)
            is_hit = found != ROOT
            nodes[active[is_hit]] = found[is_hit]
            high[active[~is_hit]] = depths[~is_hit] - 1

        # If a sequence exits an edge above its handle, the search stops at the edge's parent.
        longer = np.flatnonzero(self.bottom[nodes] < lengths)
        child_signatures = signature(sequences[longer], self.bottom[nodes[longer]] + 1)
        children = _look_up(child_signatures, signature(witness, top + 1))
        nodes[longer] = np.where(children == ROOT, nodes[longer], children)

        depth_range = self.top[nodes] + 1, np.minimum(self.bottom[nodes], lengths)
        return nodes, self.prefixes.shared_depth(
            sequences, self.witness[nodes], *depth_range
        )

    def insert(self, sequences: np.ndarray) -> np.ndarray:
        """Insert the sequences in batches and return the node at which each one ends.

        When several sequences need the same new branch, a batch inserts the first and defers the
        rest to the next. For randomly ordered input, the number of batches is logarithmic.
        """
        end_nodes = np.empty(len(sequences), np.int64)
        pending = np.arange(len(sequences))
        while len(pending):
            exit_nodes, depths = self.locate(sequences[pending])
            end_nodes[pending] = self._split(exit_nodes, depths)
            has_suffix = depths < self.prefixes.length(sequences[pending])
            pending = pending[has_suffix]
            depths = depths[has_suffix]
            branches = self.prefixes.signature(
                sequences[pending], depths + 1
            ).dictionary_encode()
            _, first_indices = np.unique(branches.indices.to_numpy(), return_index=True)
            batch = pending[first_indices]
            leaves = (
                sequences[batch],
                depths[first_indices],
                self.prefixes.length(sequences[batch]),
            )
            end_nodes[batch] = self._add(*leaves, parent=end_nodes[batch])
            pending = np.delete(pending, first_indices)
        return end_nodes

    def over_subtrees(self, combine: np.ufunc, node_values: np.ndarray) -> np.ndarray:
        """Aggregate ``node_values`` over each node's subtree, including the node itself."""
        totals = node_values.copy()
        deepest_first = np.argsort(-self.bottom, kind="stable")[:-1]
        level_offsets = run_offsets(self.bottom[deepest_first])
        for nodes in np.split(deepest_first, level_offsets[1:-1]):
            combine.at(totals, self.parent[nodes], totals[nodes])
        return totals

    def path_to(self, node: int) -> list[int]:
        path = [node]
        while path[-1] != ROOT:
            path.append(self.parent[path[-1]])
        return path

    def _add(
        self,
        witness: np.ndarray,
        top: np.ndarray,
        bottom: np.ndarray,
        parent: np.ndarray,
    ) -> np.ndarray:
        new_nodes = len(self.parent) + np.arange(len(parent))
        self.witness, self.top = np.append(self.witness, witness), np.append(
            self.top, top
        )
        self.bottom, self.parent = np.append(self.bottom, bottom), np.append(
            self.parent, parent
        )
        return new_nodes

    def _split(self, nodes: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Split the edges of ``nodes`` at ``depths`` and return the nodes that end at those depths.

        An edge may be split at several depths at once. The original node keeps the deepest segment.
        """
        is_inside = depths < self.bottom[nodes]
        splits, split_indices = np.unique(
            pack_keys(nodes[is_inside], depths[is_inside]), return_inverse=True
        )
        edges, bottoms = unpack_keys(splits)
        edge_offsets = run_offsets(edges)
        shallowest = edge_offsets[:-1]
        deepest = edge_offsets[1:] - 1
        tops = np.roll(bottoms, 1)
        parents = len(self.parent) + np.arange(len(splits)) - 1
        tops[shallowest], parents[shallowest] = (
            self.top[edges[shallowest]],
            self.parent[edges[shallowest]],
        )
        new_nodes = self._add(self.witness[edges], tops, bottoms, parents)
        self.top[edges[deepest]], self.parent[edges[deepest]] = (
            bottoms[deepest],
            new_nodes[deepest],
        )
        end_nodes = nodes.copy()
        end_nodes[is_inside] = new_nodes[split_indices]
        return end_nodes
