"""Train gradient-boosted regression trees on large datasets, several models at a time.

MLlib stores a bin index for every feature of every row and scans them all for each level of each
tree of each model. This module bins the rows once and skips zeros. A single pass builds one level's
histograms for all models, and only for the smaller child of each split: the sibling's histogram is
obtained by subtraction from the parent's.

Thresholds, feature subsampling and the split criterion follow MLlib, so the trees match those it
would fit and are returned as MLlib models. The only difference is tie-breaking: among splits of
equal gain the first feature is chosen, whereas MLlib's choice depends on rounding. Histograms use
integer sums, so the trees do not depend on how the rows are partitioned.
"""

from __future__ import annotations

import json
import math
import pickle
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from operator import add
from uuid import uuid4

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, unwrap_udt

from issueclock.models.bins import BLOCK_ROWS, Bins, RowPartitioning, packed_blocks
from issueclock.shipping import ship_package
from issueclock.sources.storage import checkpointed

# Minimum rows * features. Below this, MLlib's shorter jobs outweigh its cost of scanning zeros.
MIN_CELLS = 32_000_000
# Maximum features * leaves. Above this, a full level's histograms are too large to hold in memory.
MAX_LEVEL_CELLS = 2**20

BYTES_PER_TASK = 64 * 1024 * 1024
# With more partitions than this, partial sums are first aggregated on the executors.
_MAX_COLLECTED_SUMS = 32


def should_use_custom_booster(
    rows: int, num_features: int, depths: Sequence[int]
) -> bool:
    """Return whether this booster is preferable to MLlib for the data size and tree depths."""
    depth_supported = [
        depth > 0 and num_features * 2**depth <= MAX_LEVEL_CELLS for depth in depths
    ]
    return (
        rows * num_features >= MIN_CELLS
        and bool(depth_supported)
        and all(depth_supported)
    )


@dataclass
class Ensemble:
    """The ``trees`` fitted so far using ``learner``'s parameters and a subset of ``features``."""

    learner: GBTRegressor
    features: Sequence[int]
    trees: list[DecisionTreeRegressionModel] = field(default_factory=list)
    # Upper bound on the absolute value of any prediction.
    reach: float = 0.0


@dataclass
class _Node:
    group: int
    rows: int = 0
    total: int = 0
    sums: np.ndarray | None = None
    gain: float = -1.0
    last_left_bin: int = -1
    children: tuple[_Node, ...] = ()


def _get_companion_object(spark: SparkSession, name: str):
    return getattr(getattr(spark._jvm, f"org.apache.spark.{name}$"), "MODULE$")


def _find_split_thresholds(rows: DataFrame, learner: GBTRegressor) -> list[list[float]]:
    """Return the learner's candidate split thresholds, which only the JVM API exposes."""
    spark = rows.sparkSession
    java_learner = learner.copy()._java_obj
    empty_option = spark._jvm.scala.Option.empty()
    instances = _get_companion_object(spark, "ml.util.DatasetUtils").extractInstances(
        java_learner, rows._jdf, empty_option
    )
    strategy = _get_companion_object(
        spark, "mllib.tree.configuration.Strategy"
    ).defaultStrategy("Regression")
    strategy.setMaxBins(learner.getMaxBins())
    metadata = _get_companion_object(
        spark, "ml.tree.impl.DecisionTreeMetadata"
    ).buildMetadata(instances, strategy)
    splits = _get_companion_object(spark, "ml.tree.impl.RandomForest").findSplits(
        instances, metadata, learner.getSeed()
    )
    return [
        [split.threshold() for split in feature_splits] for feature_splits in splits
    ]


class _Tree:
    """A tree grown level by level. ``open`` holds the nodes that may still be split."""

    def __init__(
        self,
        spark: SparkSession,
        bins: Bins,
        ensemble: Ensemble,
        layout: RowPartitioning,
    ):
        self.spark = spark
        self.bins = bins
        self.ensemble = ensemble
        self.layout = layout
        self.learner = ensemble.learner
        self.root = _Node(0)
        self.depth = 0
        self.open, self.leaves = [self.root], [self.root]
        # Nodes awaiting a histogram, each paired with the sibling temporarily holding the parent's.
        self.due: list[tuple[_Node, _Node | None]] = [(self.root, None)]
        self.random = spark._jvm.java.util.Random(
            self.learner.getSeed() + len(ensemble.trees)
        )

    def deepen(self, histograms: Iterator[np.ndarray]) -> None:
        """Consume the pending nodes' histograms and split the open nodes."""
        bins = self.bins
        for (node, sibling), histogram in zip(self.due, histograms):
            node.rows, node.total = histogram[:, -1].tolist()
            node.sums = histogram[:, :-1].copy()
            feature_totals = np.add.reduceat(node.sums, bins.bounds[:-1], axis=1)
            node.sums[:, bins.of_zero] += histogram[:, -1:] - feature_totals
            if sibling:
                sibling.sums = sibling.sums - node.sums
        level_nodes, self.open, self.due, self.depth = self.open, [], [], self.depth + 1
        for node in level_nodes:
            self._split(node)
            if node.children and self.depth < self.learner.getMaxDepth():
                smaller, larger = sorted(node.children, key=lambda child: child.rows)
                larger.sums = node.sums
                self.due.append((smaller, larger))
                # Match the order in which MLlib samples features for the nodes of a level.
                self.open[:0] = reversed(node.children)
            node.sums = None

    def _candidates(self) -> np.ndarray:
        """Sample the candidate features for the next node's split."""
        features = np.array(self.ensemble.features)
        subset_strategy = self.learner.getFeatureSubsetStrategy()
        sample_size = (
            len(features)
            if subset_strategy == "all"
            else math.ceil(float(subset_strategy) * len(features))
        )
        if sample_size == len(features):
            return features
        jvm = self.spark._jvm
        sample = jvm.org.apache.spark.util.random.SamplingUtils.reservoirSampleAndCount(
            jvm.scala.collection.Iterator.range(0, len(features)),
            sample_size,
            self.random.nextLong(),
            jvm.scala.reflect.ClassTag.Int(),
        )
        return features[json.loads(jvm.java.util.Arrays.toString(sample._1()))]

    def _split(self, node: _Node) -> None:
        """Apply the valid split with the largest variance reduction, if there is one."""
        bins = self.bins
        node_totals = np.array([[node.rows], [node.total]])
        # Each feature's bins sum to the node totals. Any intermediate overflow cancels out.
        left = np.cumsum(node.sums, axis=1) - node_totals * bins.feature
        right = node_totals - left
        has_min_instances = (
            np.minimum(left[0], right[0]) >= self.learner.getMinInstancesPerNode()
        )
        valid_bins = np.flatnonzero(
            has_min_instances & np.isin(bins.feature, self._candidates())
        )
        if not len(valid_bins):
            return
        left = left[:, valid_bins]
        right = right[:, valid_bins]
        mean_diffs = (left[1] / left[0] - right[1] / right[0]) * self.layout.unit
        gains = (left[0] / node.rows) * (right[0] / node.rows) * mean_diffs**2
        best = gains.argmax()
        if gains[best] <= 0 or gains[best] < self.learner.getMinInfoGain():
            return
        node.gain, node.last_left_bin = float(gains[best]), int(valid_bins[best])
        # Sparse blocks omit the zero bin's rows, so the side without it becomes the new group.
        feature = bins.feature[valid_bins[best]]
        first_right_bin = node.last_left_bin + 1
        new_group = len(self.leaves)
        if bins.of_zero[feature] < first_right_bin:
            groups = (node.group, new_group)
            bin_range = (first_right_bin, int(bins.bounds[feature + 1]))
        else:
            groups = (new_group, node.group)
            bin_range = (int(bins.bounds[feature]), first_right_bin)
        self.layout.cuts.append((node.group, *bin_range))
        child_stats = zip(groups, (left, right))
        node.children = tuple(
            _Node(group, *stats[:, best].tolist()) for group, stats in child_stats
        )
        self.leaves[node.group], new_leaf = sorted(
            node.children, key=lambda child: child.group
        )
        self.leaves.append(new_leaf)

    def steps(self) -> np.ndarray:
        """Return the weighted leaf value that this tree adds to each group's prediction."""
        weight = self.learner.getStepSize() if self.ensemble.trees else 1.0
        means = [leaf.total * self.layout.unit / leaf.rows for leaf in self.leaves]
        return np.array(means) * weight

    def model(self, group_sum_squares: np.ndarray) -> DecisionTreeRegressionModel:
        """Convert the finished tree to an MLlib model, given each group's sum of squared targets."""
        jvm = self.spark._jvm.org.apache.spark
        gateway = self.spark.sparkContext._gateway
        tree_package = jvm.ml.tree
        leaf_cls = tree_package.LeafNode
        internal_cls = tree_package.InternalNode
        split_cls = tree_package.ContinuousSplit
        calculator_cls = jvm.mllib.tree.impurity.VarianceCalculator
        java_double = gateway.jvm.double
        slot_by_feature = {
            feature: slot for slot, feature in enumerate(self.ensemble.features)
        }

        def build_java_node(node: _Node) -> tuple:
            children = [build_java_node(child) for child in node.children]
            sum_squares = (
                sum(child_sum for _, child_sum in children)
                if children
                else float(group_sum_squares[node.group])
            )
            total = node.total * self.layout.unit
            sums = gateway.new_array(java_double, 3)
            sums[0], sums[1], sums[2] = float(node.rows), total, sum_squares
            mean = total / node.rows
            stats = calculator_cls(sums, node.rows)
            impurity = max(sum_squares / node.rows - mean**2, 0.0)
            if not children:
                return leaf_cls(mean, impurity, stats), sum_squares
            split_bin = node.last_left_bin
            split = split_cls(
                slot_by_feature[self.bins.feature[split_bin]],
                float(self.bins.upper[split_bin]),
            )
            return (
                internal_cls(
                    mean,
                    impurity,
                    node.gain,
                    children[0][0],
                    children[1][0],
                    split,
                    stats,
                ),
                sum_squares,
            )

        model_cls = jvm.ml.regression.DecisionTreeRegressionModel
        uid = f"dtr_{uuid4().hex}"
        return DecisionTreeRegressionModel(
            model_cls(uid, build_java_node(self.root)[0], len(slot_by_feature))
        )


class Booster:
    """Adds trees to ensembles that share the same training ``rows``, seed and bins."""

    def __init__(self, rows: DataFrame, ensembles: Sequence[Ensemble]):
        self.spark = rows.sparkSession
        self.ensembles = list(ensembles)
        self.bins = Bins(_find_split_thresholds(rows, ensembles[0].learner))
        ship_package(self.spark)
        vectors = rows.select(unwrap_udt("features").alias("vector"), "label")
        packed = vectors.select("vector.indices", "vector.values", "label").mapInArrow(
            partial(packed_blocks, bins=self.bins),
            "block binary, size long, largest double",
        )
        packed = checkpointed(packed)
        num_rows, total_bytes, self.largest = packed.agg(
            F.sum("size"), F.sum(octet_length("block")), F.max("largest")
        ).first()
        # Per-block sums must be exact as doubles, and the sum over all blocks must fit in 64 bits.
        self.bits = min(53 - BLOCK_ROWS.bit_length(), 62 - num_rows.bit_length())
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = num_cores * math.ceil(total_bytes / BYTES_PER_TASK / num_cores)
        blocks = packed.select("block").rdd.coalesce(num_partitions)
        # Each record pairs a block with the sums of squared targets from its latest update.
        self.state = blocks.map(lambda row: (pickle.loads(row[0]), None))
        self.state.persist(StorageLevel.MEMORY_AND_DISK)

    def add_trees(self, model_indices: Sequence[int]) -> None:
        """Add one tree to each of the ensembles at the given indices."""
        trees = [self._sapling(model) for model in model_indices]
        while active_trees := [tree for tree in trees if tree.due]:
            requests = [
                (tree.layout, [node.group for node, _ in tree.due])
                for tree in active_trees
            ]
            histograms = iter(
                _reduce_sums(self.state.map(lambda pair: pair[0].histograms(requests)))
            )
            for tree in active_trees:
                tree.deepen(histograms)

        updates = [(tree.layout, tree.steps()) for tree in trees]
        previous_state = self.state
        self.state = previous_state.map(lambda pair: pair[0].advanced(updates))
        sum_squares = _reduce_sums(
            self.state.persist(StorageLevel.MEMORY_AND_DISK).values()
        )
        previous_state.unpersist()
        for tree, (_, leaf_values) in zip(trees, updates):
            tree_sum_squares, sum_squares = np.split(sum_squares, [len(leaf_values)])
            tree.ensemble.trees.append(tree.model(tree_sum_squares))
            tree.ensemble.reach += float(np.abs(leaf_values).max())

    def _sapling(self, model: int) -> _Tree:
        ensemble = self.ensembles[model]
        _, exponent = math.frexp(2 * (self.largest + ensemble.reach))
        layout = RowPartitioning(model, math.ldexp(1, exponent - self.bits), [])
        return _Tree(self.spark, self.bins, ensemble, layout)


def _reduce_sums(sums: RDD) -> np.ndarray:
    return sums.treeReduce(
        add, 1 if sums.getNumPartitions() <= _MAX_COLLECTED_SUMS else 2
    )


@contextmanager
def booster_of(rows: DataFrame, ensembles: Sequence[Ensemble]) -> Iterator[Booster]:
    """Yield a :class:`Booster` for materialized ``(features, label)`` rows; unpersist on exit."""
    booster = Booster(rows, ensembles)
    try:
        yield booster
    finally:
        booster.state.unpersist()


def fit_ensembles(rows: DataFrame, ensembles: Sequence[Ensemble]) -> None:
    """Fit each ensemble with its learner's ``maxIter`` trees, and at least one."""
    tree_counts = [max(ensemble.learner.getMaxIter(), 1) for ensemble in ensembles]
    with booster_of(rows, ensembles) as booster:
        for iteration in range(max(tree_counts)):
            booster.add_trees(
                [
                    model
                    for model, num_trees in enumerate(tree_counts)
                    if iteration < num_trees
                ]
            )
