"""Ordered target encoding of repository, author and label by resolution time.

These fields' cardinality is too high for one-hot encoding. A plain per-category mean would leak the
issue's own target, which trees readily exploit and new issues don't have. Instead, training issues
are randomly permuted and each is encoded from preceding issues only, smoothed toward their overall
mean. Any other issue is encoded from saved statistics of the full training set.

The target is ln(1 + hours), summed as a fixed-point integer. These sums are exact, so they don't
depend on partitioning, and subtracting an issue's own target leaves no rounding residue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    log1p,
    md5,
    struct,
    transform,
    try_divide,
    when,
)

from issueclock.functions.columns import or_zero
from issueclock.models.learners import BoostingParams, Encoder, fit_boosted
from issueclock.models.preparation import TABULAR_FEATURES
from issueclock.models.stage import PersistableTransformer
from issueclock.operators.ordered import OrderedGroups, RunningSum
from issueclock.operators.skew import lookup
from issueclock.sources.storage import checkpointed

SEEDS = (42, 43)
CATEGORICAL_FIELDS = ("repo", "author", "label")

# GBT features per field: the mean target encoding and mean history count of its categories.
TARGET_FEATURES = tuple(
    f"{field}_{suffix}"
    for field in CATEGORICAL_FIELDS
    for suffix in ("target", "history")
)

_FIXED_POINT_SCALE = 10**15


def _fixed_point_target() -> Column:
    return (
        (log1p("actual_hours") * _FIXED_POINT_SCALE)
        .cast("bigint")
        .cast("decimal(20, 0)")
        .alias("target")
    )


def issue_categories() -> Column:
    """Return an issue's distinct ``(field, category)`` pairs, keeping label case and whitespace."""

    def make_entry(field: str, value: Column) -> Column:
        return struct(lit(field).alias("field"), value.cast("string").alias("category"))

    label_names = coalesce(array_distinct("labels.name"), array().cast("array<string>"))
    entries = concat(
        array(
            make_entry("repo", col("repo_id")),
            make_entry("author", col("issue_creator.id")),
        ),
        transform(label_names, lambda name: make_entry("label", name)),
    )
    return F.filter(entries, lambda entry: entry["category"].isNotNull())


def _smoothed_encoding(
    target_sum: Column, issue_count: Column, prior: Column, weight: float
) -> list[Column]:
    """Return the issue count and smoothed mean, weighting ``prior`` as ``weight`` extra issues."""
    if weight <= 0:
        raise ValueError(f"the prior's weight must be positive, got {weight}")
    encoded = (target_sum + weight * prior) / (issue_count + weight)
    return [
        issue_count.cast("bigint").alias("history_issues"),
        encoded.alias("encoded"),
    ]


def _add_prior_totals(df: DataFrame, *group_keys: str) -> DataFrame:
    """Add the count (``earlier``) and target sum (``total``) of preceding rows in each group."""
    running_df = OrderedGroups(df, group_keys, ["draw", "issue_id"]).annotate(
        df, earlier=RunningSum(lit(1)), total=RunningSum(col("target"))
    )
    preceding_sum = (col("total") - col("target")).cast("double") / _FIXED_POINT_SCALE
    return running_df.withColumns(
        {"earlier": col("earlier") - 1, "total": preceding_sum}
    )


def replicate_per_seed(df: DataFrame, seeds: Sequence[int]) -> DataFrame:
    return df.select(
        explode(lit(sorted(set(seeds))).cast("array<int>")).alias("seed"), "*"
    )


def compute_ordered_encodings(
    train: DataFrame, seeds: Sequence[int] = SEEDS, prior_weight: float = 1.0
) -> DataFrame:
    """Return ``(seed, issue_id, field, category, history_issues, encoded)`` for training issues.

    Each seed orders issues by the MD5 of seed and id. Both the global and per-category running
    sums are computed in slices to avoid skew, so no task processes an entire large group.
    """
    categories = issue_categories().alias("categories")
    issues = checkpointed(train.select("issue_id", _fixed_point_target(), categories))
    permuted_df = replicate_per_seed(issues, seeds).withColumn(
        "draw", md5(concat_ws(":", "seed", "issue_id"))
    )
    prior = or_zero(try_divide("total", "earlier")).alias("prior")
    with_prior_df = checkpointed(
        _add_prior_totals(permuted_df, "seed").select(*permuted_df.columns, prior)
    )
    exploded_df = with_prior_df.select("*", inline("categories")).drop("categories")
    encoding_columns = _smoothed_encoding(
        col("total"), col("earlier"), col("prior"), prior_weight
    )
    with_history_df = _add_prior_totals(exploded_df, "seed", "field", "category")
    return with_history_df.select(
        "seed", "issue_id", "field", "category", *encoding_columns
    )


def _add_target_features(issues: DataFrame, encodings: DataFrame) -> DataFrame:
    """Add ``TARGET_FEATURES``, averaged over categories and seeds; null for an empty field."""
    means = [
        avg(when(col("field") == field, value)).cast("double")
        for field in CATEGORICAL_FIELDS
        for value in (col("encoded").cast("decimal(18, 12)"), col("history_issues"))
    ]
    features_df = (
        encodings.groupBy("issue_id").agg(*means).toDF("issue_id", *TARGET_FEATURES)
    )
    return issues.join(checkpointed(features_df), "issue_id", "left")


class TargetStatisticsEncoder(PersistableTransformer):
    """Target-encodes issues using the per-category training counts and target sums at ``path``.

    As a pipeline stage it adds ``TARGET_FEATURES``. Unseen categories fall back to the ``prior``.
    """

    def __init__(self, path: str = "", prior: float = 0.0, prior_weight: float = 1.0):
        super().__init__(path=path, prior=prior, prior_weight=prior_weight)

    @classmethod
    def gather(
        cls, train: DataFrame, path: str, prior_weight: float = 1.0
    ) -> TargetStatisticsEncoder:
        """Write the statistics of ``train`` to the new directory ``path`` and return an encoder."""
        target_sum = F.sum("target").cast("double") / _FIXED_POINT_SCALE
        by_category = train.select(
            _fixed_point_target(), inline(issue_categories())
        ).groupBy("field", "category")
        by_category.agg(
            count("*").alias("issues"), target_sum.alias("total")
        ).write.parquet(path)
        prior = (
            train.select(_fixed_point_target())
            .agg(or_zero(try_divide(target_sum, count("*"))))
            .first()[0]
        )
        return cls(path, prior, prior_weight)

    def table(self, spark: SparkSession) -> DataFrame:
        schema = "field string, category string, issues bigint, total double"
        return spark.read.schema(schema).parquet(self["path"])

    def encodings(self, issues: DataFrame) -> DataFrame:
        """Return ``(issue_id, field, category, history_issues, encoded)`` for unseen issues."""
        join_key = concat_ws(":", "field", "category").alias("key")
        exploded_df = issues.select("issue_id", inline(issue_categories())).select(
            "*", join_key
        )
        stats_df = self.table(issues.sparkSession).select(join_key, "issues", "total")
        prior = lit(self["prior"])
        weight = self["prior_weight"]
        encoding_columns = _smoothed_encoding(
            or_zero("total"), or_zero("issues"), prior, weight
        )
        joined_df = lookup(exploded_df, stats_df, "key", ["issue_id", "key"])
        return joined_df.select("issue_id", "field", "category", *encoding_columns)

    def _transform(self, issues: DataFrame) -> DataFrame:
        return _add_target_features(issues, self.encodings(issues))


def fit_with_target_statistics(
    train: DataFrame,
    encoder: Encoder,
    path: str,
    settings: BoostingParams = BoostingParams(),
    seeds: Sequence[int] = SEEDS,
    prior_weight: float = 1.0,
) -> PipelineModel:
    """Fit a GBT with target-encoded repository, author and labels; write statistics to ``path``.

    Training uses the ordered encodings, and inference uses the saved statistics. Use few seeds:
    averaging many permutations approaches leave-one-out encoding, which leaks the target.
    """
    target_encoder = TargetStatisticsEncoder.gather(train, path, prior_weight)
    encoded_df = _add_target_features(
        train, compute_ordered_encodings(train, seeds, prior_weight)
    )
    gbt_pipeline = fit_boosted(
        encoded_df, encoder, settings, (*TABULAR_FEATURES, *TARGET_FEATURES)
    )
    return PipelineModel([target_encoder, *gbt_pipeline.stages])
