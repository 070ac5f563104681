"""Blocks of binned training rows, and the histograms needed to grow each level of a tree.

An issue uses only a few of the vocabulary's words, so a sparse block stores, for each bin, only the
rows whose value falls outside the zero bin. The cost then scales with the words used rather than
the vocabulary size. Embeddings have almost no zeros and are stored densely, one byte per value.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Row indices within a block are 16-bit. A block also ends at the row that reaches BLOCK_VALUES.
BLOCK_ROWS, BLOCK_VALUES = 2**16, 2_000_000

# Dense matrices are aggregated in chunks of about this many values, to stay in the CPU cache.
_CACHED_VALUES = 32_768


class Bins:
    """The bins defined by each feature's ``thresholds``, indexed globally across all features.

    A value equal to a threshold falls in the lower bin.
    """

    def __init__(self, thresholds: Sequence[Sequence[float]]):
        bin_counts = [len(edges) + 1 for edges in thresholds]
        self.bounds = np.cumsum([0, *bin_counts])
        self.feature = np.repeat(np.arange(len(bin_counts)), bin_counts)
        self.upper = np.concatenate([[*edges, np.inf] for edges in thresholds])
        self.of_zero = self.find(np.arange(len(bin_counts)), np.zeros(len(bin_counts)))

    def __len__(self) -> int:
        return len(self.upper)

    def find(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each value's bin index, using a binary search over its feature's bins."""
        bin_ids = self.bounds[features]
        last_bins = self.bounds[1:][features] - 1
        for bit in reversed(range(int(np.diff(self.bounds).max() - 1).bit_length())):
            bin_ids += (
                self.upper[np.minimum(bin_ids + (2**bit - 1), last_bins)] < values
            ) * 2**bit
        return bin_ids


@dataclass(frozen=True)
class RowPartitioning:
    """The assignment of rows to groups as a tree grows. All rows start in group 0.

    The n-th entry of ``cuts``, ``(group, start bin, end bin)``, moves that group's rows in the bin
    range to a new group n. Targets are quantized to multiples of ``unit`` so their sums are exact.
    """

    model: int
    unit: float
    cuts: Sequence[tuple[int, int, int]]


@dataclass(frozen=True)
class Block(ABC):
    """A block of rows with their ``labels`` and each model's current ``predicted`` values."""

    labels: np.ndarray
    predicted: Mapping[int, np.ndarray]

    @abstractmethod
    def rows_in(self, start: int, end: int) -> np.ndarray:
        """Return the rows in a range of one feature's bins. The range must exclude the zero bin."""

    @abstractmethod
    def sums(
        self, slots: np.ndarray, num_slots: int, targets: np.ndarray
    ) -> np.ndarray:
        """Return row counts and target sums per bin for each slot below ``num_slots``.

        Zero bins may be left empty.
        """

    def groups(self, partitioning: RowPartitioning) -> np.ndarray:
        group_ids = np.zeros(len(self.labels), np.intp)
        for new_group, (group, start, end) in enumerate(partitioning.cuts, start=1):
            row_ids = self.rows_in(start, end)
            group_ids[row_ids[group_ids[row_ids] == group]] = new_group
        return group_ids

    def targets(self, model: int) -> np.ndarray:
        """Return the labels for the first tree, then the negative gradient of the squared loss."""
        predictions = self.predicted.get(model)
        return self.labels if predictions is None else 2 * (self.labels - predictions)

    def histograms(
        self, requests: Sequence[tuple[RowPartitioning, Sequence[int]]]
    ) -> np.ndarray:
        """Return each requested group's row count and target sum per bin, then its totals."""
        histograms = []
        for partitioning, groups in requests:
            targets = np.rint(self.targets(partitioning.model) / partitioning.unit)
            num_slots = len(groups)
            slots = np.full(len(partitioning.cuts) + 1, num_slots)
            slots[groups] = range(num_slots)
            slots = slots[self.groups(partitioning)]
            totals = _compute_histogram(slots, targets, (num_slots + 1, 1))[:-1]
            histograms.append(
                np.concatenate([self.sums(slots, num_slots, targets), totals], axis=2)
            )
        return np.concatenate(histograms)

    def advanced(
        self, updates: Sequence[tuple[RowPartitioning, np.ndarray]]
    ) -> tuple[Block, np.ndarray]:
        """Add each group's leaf value to the predictions of the given models.

        Return the updated block and each group's sum of squared targets before the update.
        """
        predicted, sum_squares = dict(self.predicted), []
        for partitioning, leaf_values in updates:
            group_ids = self.groups(partitioning)
            sum_squares.append(
                np.bincount(
                    group_ids, self.targets(partitioning.model) ** 2, len(leaf_values)
                )
            )
            predicted[partitioning.model] = (
                predicted.get(partitioning.model, 0.0) + leaf_values[group_ids]
            )
        return replace(self, predicted=predicted), np.concatenate(sum_squares)


def _compute_histogram(
    flat_indices: np.ndarray, targets: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    histogram = np.empty((shape[0], 2, shape[1]), np.int64)
    for stat, weights in enumerate((None, targets)):
        histogram[:, stat] = np.bincount(
            flat_indices, weights, shape[0] * shape[1]
        ).reshape(shape)
    return histogram


@dataclass(frozen=True)
class SparseBlock(Block):
    """A block in compressed sparse format: bin b holds ``rows[starts[b]:starts[b + 1]]``."""

    rows: np.ndarray
    starts: np.ndarray

    def rows_in(self, start: int, end: int) -> np.ndarray:
        return self.rows[self.starts[start] : self.starts[end]].astype(np.intp)

    def sums(
        self, slots: np.ndarray, num_slots: int, targets: np.ndarray
    ) -> np.ndarray:
        rows = self.rows.astype(np.intp)
        bin_sizes = np.diff(self.starts)
        if num_slots == 1 and not slots.any():
            histogram = np.zeros((1, 2, len(bin_sizes)), np.int64)
            nonempty = np.flatnonzero(bin_sizes)
            histogram[0, 0], histogram[0, 1, nonempty] = bin_sizes, np.add.reduceat(
                targets[rows], self.starts[nonempty]
            )
            return histogram
        selected = np.flatnonzero((slots < num_slots)[rows])
        row_ids = rows[selected]
        bin_ids = np.repeat(np.arange(len(bin_sizes), dtype=np.int32), bin_sizes)[
            selected
        ]
        return _compute_histogram(
            (slots * len(bin_sizes))[row_ids] + bin_ids,
            targets[row_ids],
            (num_slots, len(bin_sizes)),
        )


@dataclass(frozen=True)
class DenseBlock(Block):
    """A block in dense format: for feature f, row r is in bin ``bounds[f] + matrix[f, r]``."""

    matrix: np.ndarray
    bounds: np.ndarray

    def rows_in(self, start: int, end: int) -> np.ndarray:
        feature = np.searchsorted(self.bounds, start, "right") - 1
        bin_ids = self.matrix[feature] + self.bounds[feature]
        return np.flatnonzero((bin_ids >= start) & (bin_ids < end))

    def sums(
        self, slots: np.ndarray, num_slots: int, targets: np.ndarray
    ) -> np.ndarray:
        row_ids = np.flatnonzero(slots < num_slots)
        histograms = []
        chunk_size = min(_CACHED_VALUES // (len(row_ids) + 1) + 1, len(self.matrix))
        slots = slots[row_ids]
        targets = np.tile(targets[row_ids], chunk_size)
        for start in range(0, len(self.matrix), chunk_size):
            bounds = self.bounds[start : start + chunk_size + 1] - self.bounds[start]
            indices = bounds[:-1, None] + slots * bounds[-1]
            indices += self.matrix[start : start + chunk_size].take(row_ids, axis=1)
            histograms.append(
                _compute_histogram(
                    indices.ravel(), targets[: indices.size], (num_slots, bounds[-1])
                )
            )
        return np.concatenate(histograms, axis=2)


def _build_dense_block(values: np.ndarray, labels: np.ndarray, bins: Bins) -> Block:
    matrix = np.empty(
        values.shape[::-1], np.min_scalar_type(np.diff(bins.bounds).max())
    )
    for feature, upper_edges in enumerate(np.split(bins.upper, bins.bounds[1:-1])):
        matrix[feature] = np.searchsorted(upper_edges, values[:, feature])
    return DenseBlock(labels, {}, matrix, bins.bounds)


def _build_block(batch: pa.RecordBatch, bins: Bins) -> Block:
    lengths = pc.list_value_length(batch["values"]).to_numpy()
    labels = batch["label"].to_numpy()
    values = pc.list_flatten(batch["values"]).to_numpy()
    shape = (len(batch), len(bins.of_zero))
    # Dense vectors have null indices and store a value for every feature, in order.
    is_sparse = batch["indices"].is_valid().to_numpy(zero_copy_only=False)
    rows = np.repeat(
        np.arange(len(batch), dtype=np.uint16)[is_sparse], lengths[is_sparse]
    )
    features = pc.list_flatten(batch["indices"]).to_numpy()
    has_index = np.repeat(is_sparse, lengths)
    dense_values = values[~has_index].reshape(-1, shape[1])
    values = values[has_index]
    if 2 * len(has_index) > shape[0] * shape[1]:
        matrix = np.zeros(shape)
        matrix[~is_sparse], matrix[rows, features] = dense_values, values
        return _build_dense_block(matrix, labels, bins)
    rows = np.append(
        rows, np.repeat(np.flatnonzero(~is_sparse).astype(np.uint16), shape[1])
    )
    features = np.append(features, np.tile(np.arange(shape[1]), len(dense_values)))
    bin_ids = bins.find(features, np.append(values, dense_values))
    is_nonzero_bin = bin_ids != bins.of_zero[features]
    bin_ids = bin_ids[is_nonzero_bin].astype(np.min_scalar_type(len(bins)))
    starts = np.cumsum(
        np.append(0, np.bincount(bin_ids, minlength=len(bins))), dtype=np.int32
    )
    return SparseBlock(
        labels, {}, rows[is_nonzero_bin][np.argsort(bin_ids, kind="stable")], starts
    )


def packed_blocks(
    batches: Iterable[pa.RecordBatch], bins: Bins
) -> Iterator[pa.RecordBatch]:
    """Pack rows of ``indices``, ``values`` and ``label`` into pickled blocks.

    Each block is yielded with its row count and maximum absolute label.
    """
    for batch in batches:
        while len(batch):
            cumulative_lengths = np.cumsum(
                pc.list_value_length(batch["values"]).to_numpy()
            )
            num_rows = min(
                int(np.searchsorted(cumulative_lengths, BLOCK_VALUES)) + 1, BLOCK_ROWS
            )
            block = _build_block(batch[:num_rows], bins)
            batch = batch[num_rows:]
            columns = (
                [pickle.dumps(block)],
                [len(block.labels)],
                [np.abs(block.labels).max()],
            )
            yield pa.record_batch(list(columns), ["block", "size", "largest"])
