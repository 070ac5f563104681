"""Explain individual gradient-boosted tree predictions with exact Shapley (SHAP) values.

Given a subset of the features, a tree follows the issue's branch at splits on those features. At
other splits it follows both branches, weighted by cover (their fraction of the training rows). The
probability of reaching a leaf is then a product of one factor per feature on its path: 1 or 0 if
the feature is in the subset, and its cover fraction otherwise. A feature's Shapley value for this
product is the integral of a low-degree polynomial, which Gauss-Legendre quadrature computes exactly
with a few points. The cost therefore scales with the number of leaves, not of feature subsets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count_if, get, lit, posexplode

from issueclock.models.learners import (
    HoursPostprocessor,
    UnexplainableModelError,
    get_boosted_ensembles,
    flatten_stages,
)
from issueclock.models.numerics import to_list_array, to_numpy_matrix
from issueclock.models.stage import set_slot_names, get_slot_names
from issueclock.shipping import ship_package
from issueclock.sources.storage import OwnedFolder, get_checkpoint_dir


@cache
def _gauss_legendre_quadrature(degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Return points and weights that exactly integrate a polynomial of ``degree`` over [0, 1]."""
    points, weights = np.polynomial.legendre.leggauss(degree // 2 + 1)
    return (points + 1) / 2, weights / 2


@dataclass(frozen=True)
class Leaf:
    """A tree leaf, reached when each of its ``features`` lies in ``(low, high]``.

    ``shares`` holds each feature's cover fraction along the path to the leaf.
    """

    value: float
    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    shares: np.ndarray

    def contributions(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return this leaf's contribution to the Shapley values of the features on its path.

        The input has shape (all features, issues) and the result (path features, issues).
        """
        values = feature_matrix[self.features]
        bit_positions = np.arange(len(self.features))
        in_bounds = (values > self.low[:, None]) & (values <= self.high[:, None])
        # The result depends only on which conditions an issue meets, so deduplicate by bitmask.
        bitmasks, inverse_indices = np.unique(
            (1 << bit_positions) @ in_bounds, return_inverse=True
        )
        deltas = (bitmasks[:, None] >> bit_positions & 1) - self.shares
        integrals = np.zeros_like(deltas)
        for point, weight in zip(*_gauss_legendre_quadrature(len(bit_positions))):
            factors = self.shares + point * deltas
            integrals += weight * factors.prod(axis=1, keepdims=True) / factors
        return (self.value * deltas * integrals).T[:, inverse_indices]


def _iter_leaves(
    nodes: Mapping[int, Row], weight: float, node_id: int, path: dict
) -> Iterator[Leaf]:
    """Yield the leaves under ``node_id``.

    ``path`` maps each feature split on so far to its bounds and cover fraction.
    """
    node = nodes[node_id]
    if node.leftChild < 0:
        bounds = np.array(list(path.values())).reshape(-1, 3).T
        yield Leaf(weight * node.prediction, np.array(list(path), int), *bounds)
        return
    if node.split.numCategories >= 0:
        raise UnexplainableModelError("splits on sets of categories can't be explained")
    feature, (threshold,) = (
        node.split.featureIndex,
        node.split.leftCategoriesOrThreshold,
    )
    low, high, cover = path.get(feature, (-math.inf, math.inf, 1.0))
    child_intervals = {
        node.leftChild: (low, threshold),
        node.rightChild: (threshold, high),
    }
    for child, interval in child_intervals.items():
        child_cover = cover * nodes[child].rawCount / node.rawCount
        yield from _iter_leaves(
            nodes, weight, child, path | {feature: (*interval, child_cover)}
        )


@dataclass(frozen=True)
class Forest:
    """All leaves of a fitted ensemble, with each value scaled by its tree's weight."""

    leaves: Sequence[Leaf]

    @classmethod
    def of(cls, spark: SparkSession, gbt_model: GBTRegressionModel) -> Forest:
        # MLlib only exposes tree nodes through a saved model.
        staging_dir = OwnedFolder(
            spark, f"{get_checkpoint_dir(spark)}/issueclock/staged"
        )
        nodes_by_tree = [{} for _ in gbt_model.treeWeights]
        try:
            gbt_model.save(staging_dir.path)
            for tree_id, node in spark.read.parquet(
                f"{staging_dir.path}/data"
            ).collect():
                nodes_by_tree[tree_id][node.id] = node
        finally:
            staging_dir.remove()
        weighted_trees = zip(nodes_by_tree, gbt_model.treeWeights)
        return cls(
            [
                leaf
                for nodes, weight in weighted_trees
                for leaf in _iter_leaves(nodes, weight, 0, {})
            ]
        )

    @property
    def base_value(self) -> float:
        """The expected prediction given no features, i.e. the mean over the training rows."""
        return math.fsum(leaf.value * leaf.shares.prod() for leaf in self.leaves)

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return the Shapley values for a matrix of shape (issues, features), in the same shape."""
        feature_matrix = np.ascontiguousarray(features.T)
        totals = np.zeros(feature_matrix.shape)
        for leaf in self.leaves:
            totals[leaf.features] += leaf.contributions(feature_matrix)
        return totals.T


def explain_predictions(
    model: PipelineModel, issues: DataFrame, *keep: str
) -> DataFrame:
    """Return the ``keep`` columns, ``predicted_log_hours``, ``base_value`` and ``contributions``.

    Contributions follow the model's feature order and sum to the prediction minus the base value.
    The feature names are stored in the column metadata. No fitting or shuffle is required. A model
    fitted on empty data yields nulls. Raises ``UnexplainableModelError`` unless the model is a
    boosted tree ensemble that predicts hours.
    """
    spark = issues.sparkSession
    stages = flatten_stages(model)
    ensembles = get_boosted_ensembles(model)
    if not isinstance(stages[-1], HoursPostprocessor):
        raise UnexplainableModelError(
            "only predictions of hours can be explained issue by issue"
        )
    scored = PipelineModel(stages[:-1]).transform(issues)
    feature_names = get_slot_names(scored, "features")
    base_value = lit(None)
    contributions = lit(None)
    if ensembles:
        ship_package(spark)
        forest = Forest.of(spark, ensembles[0])

        def compute_shapley_values(features: pa.Array) -> pa.Array:
            return to_list_array(
                forest.contributions(to_numpy_matrix(features, len(feature_names)))
            )

        base_value = lit(forest.base_value)
        features = vector_to_array(col("features"))
        contributions = arrow_udf(compute_shapley_values, "array<double>")(features)
    explanations = scored.select(
        *keep,
        col("prediction").alias("predicted_log_hours"),
        base_value.cast("double").alias("base_value"),
        contributions.cast("array<double>").alias("contributions"),
    )
    return set_slot_names(explanations, "contributions", feature_names)


def summarize_contributions(
    explanations: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Return the mean absolute and mean contribution per ``feature``.

    ``issues_slowed`` counts the issues for which the feature increases the predicted time.
    """
    exploded = explanations.select(posexplode("contributions").alias("slot", "part"))
    summary = exploded.groupBy("slot").agg(
        avg(F.abs("part")).alias("mean_absolute"),
        avg("part").alias("mean"),
        count_if(col("part") > 0).alias("issues_slowed"),
    )
    feature = get(lit(list(feature_names)), "slot").alias("feature")
    return summary.select(feature, *summary.columns[1:])
