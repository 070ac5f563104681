"""Resolution time models, each a ``PipelineModel`` from raw issue columns to a prediction.

Training rows have ``issue_id``, the issue's columns as of the time it was opened, and
``actual_hours``. A model fitted on an empty training set predicts null.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from uuid import uuid4

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    expm1,
    get,
    lit,
    log1p,
    when,
)

from issueclock.concurrency import run_concurrently
from issueclock.functions.resolution import resolution_class
from issueclock.models import boosting
from issueclock.models.preparation import (
    MISSING_INDICATOR_COLUMNS,
    TABULAR_FEATURES,
    FeatureAssembler,
    FeatureImputer,
    LabelMultiHotEncoder,
    CategoryOneHotEncoder,
    ZScoreScaler,
)
from issueclock.models.stage import (
    TEXT_VECTOR_COLUMN,
    PersistableTransformer,
    get_slot_names,
)
from issueclock.models.tfidf import MODEL_VOCAB_SIZE, TfIdf
from issueclock.operators.metrics import CLASSES
from issueclock.sources.storage import checkpointed
from issueclock.sources.tables import create_local_df

Encoder = Estimator | Transformer

SEED = 42

# Cells are rows times features. Training runs many short jobs over the same rows: smaller tasks
# would be dominated by overhead, and larger ones would not fit in memory.
MIN_CELLS_PER_TASK = 1_000_000
MAX_CELLS_PER_TASK = 32_000_000
# Minimum-size partitions are added up to this count; beyond it, partition size grows instead.
SMALL_DATA_PARTITIONS = 8


class UnexplainableModelError(TypeError):
    """Raised when the model type does not support the requested explanation."""


@dataclass(frozen=True)
class BoostingParams:
    """Gradient-boosted tree hyperparameters. Minimum leaf size and gain provide regularization."""

    max_depth: int = 4
    learning_rate: float = 0.3
    trees: int = 10
    min_leaf_rows: int = 10
    min_gain: float = 0.0
    feature_share: float = 1.0

    def as_params(self) -> dict:
        return {
            "maxDepth": self.max_depth,
            "stepSize": self.learning_rate,
            "maxIter": self.trees,
            "minInstancesPerNode": self.min_leaf_rows,
            "minInfoGain": self.min_gain,
            "featureSubsetStrategy": (
                "all" if self.feature_share >= 1 else str(self.feature_share)
            ),
            "seed": SEED,
        }


@dataclass(frozen=True)
class ModelVariant:
    """One model in an experiment: its hyperparameters and the tabular features it excludes."""

    settings: BoostingParams
    left_out: tuple[str, ...] = ()


def prepare_training_rows(issues: DataFrame, label: Column) -> DataFrame | None:
    """Checkpoint ``(features, label)`` partitioned and sorted by issue id; return None if empty.

    MLlib's sampling and sums depend on partitioning, so deriving it from the data alone makes a
    fit independent of cluster size and of the input's row order and partitioning.
    """
    num_cells = issues.count() * len(get_slot_names(issues, "features"))
    if num_cells == 0:
        return None
    num_partitions = math.ceil(
        max(
            min(num_cells / MIN_CELLS_PER_TASK, SMALL_DATA_PARTITIONS),
            num_cells / MAX_CELLS_PER_TASK,
        )
    )
    train_df = issues.select(
        "issue_id", "features", label.cast("double").alias("label")
    )
    return checkpointed(
        train_df.repartition(num_partitions, "issue_id").sortWithinPartitions(
            "issue_id"
        )
    )


class UntrainedModel(PersistableTransformer):
    """Null-predicting placeholder for an empty training set. ``columns`` maps name to data type."""

    def __init__(self, columns: dict[str, str] | None = None):
        super().__init__(columns=columns or {"prediction": "double"})

    def _transform(self, issues: DataFrame) -> DataFrame:
        null_columns = {
            name: lit(None).cast(dtype) for name, dtype in self["columns"].items()
        }
        return issues.withColumns(null_columns)


class HoursPostprocessor(PersistableTransformer):
    """Converts a regressor's ``prediction`` to ``predicted_hours``, clipped at zero."""

    def __init__(self, from_log: bool = True):
        super().__init__(from_log=from_log)

    def _transform(self, issues: DataFrame) -> DataFrame:
        clipped = when(col("prediction") < 0, 0.0).otherwise(col("prediction"))
        hours = expm1(clipped) if self["from_log"] else clipped
        return issues.withColumn("predicted_hours", hours).drop("prediction")


class LogHoursGBTRegressor(Estimator):
    """Gradient-boosted tree regressor trained on ln(1 + hours).

    Resolution times are long-tailed. On the log scale, squared loss approximately targets the
    median, which minimizes absolute error, and a few year-long issues can't dominate the splits.
    """

    def __init__(self, settings: BoostingParams):
        super().__init__()
        self.settings = settings

    @staticmethod
    def rows(issues: DataFrame) -> DataFrame | None:
        return prepare_training_rows(issues, log1p("actual_hours"))

    def fit_rows(self, train_df: DataFrame | None) -> Transformer:
        return (
            UntrainedModel()
            if train_df is None
            else _fit_variants(train_df, [ModelVariant(self.settings)])[0]
        )

    def _fit(self, issues: DataFrame) -> Transformer:
        return self.fit_rows(self.rows(issues))


def _fit_variants(
    train_df: DataFrame, variants: Sequence[ModelVariant]
) -> list[GBTRegressionModel]:
    """Fit one model per variant. On large inputs the custom booster fits all in shared passes."""
    spark = train_df.sparkSession
    feature_names = get_slot_names(train_df, "features")
    ensembles = [
        boosting.Ensemble(
            GBTRegressor(**variant.settings.as_params()),
            [
                index
                for index, name in enumerate(feature_names)
                if name not in variant.left_out
            ],
        )
        for variant in variants
    ]

    def fit_with_mllib(ensemble: boosting.Ensemble) -> GBTRegressionModel:
        if len(ensemble.features) == len(feature_names):
            return ensemble.learner.fit(train_df)
        slicer = VectorSlicer(
            inputCol="features", outputCol="kept", indices=ensemble.features
        )
        sliced_df = slicer.transform(train_df).select(
            col("kept").alias("features"), "label"
        )
        return ensemble.learner.fit(sliced_df)

    def build_model(
        ensemble: boosting.Ensemble, settings: BoostingParams
    ) -> GBTRegressionModel:
        model = build_gbt_model(spark, ensemble.trees, settings.learning_rate)
        return model.copy(
            {model.getParam(k): value for k, value in settings.as_params().items()}
        )

    depths = [variant.settings.max_depth for variant in variants]
    if not boosting.should_use_custom_booster(
        train_df.count(), len(feature_names), depths
    ):
        return run_concurrently(
            spark, *(partial(fit_with_mllib, ensemble) for ensemble in ensembles)
        )
    boosting.fit_ensembles(train_df, ensembles)
    return [
        build_model(ensemble, variant.settings)
        for ensemble, variant in zip(ensembles, variants)
    ]


def build_gbt_model(
    spark: SparkSession, trees: Sequence[DecisionTreeRegressionModel], rate: float
) -> GBTRegressionModel:
    """Build a standard GBT model from fitted trees. The constructor exists only on the JVM side."""
    gateway = spark.sparkContext._gateway
    regression = spark._jvm.org.apache.spark.ml.regression
    java_trees = gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    weights = gateway.new_array(gateway.jvm.double, len(trees))
    for index, tree in enumerate(trees):
        java_trees[index], weights[index] = tree._java_obj, float(rate if index else 1)
    uid = f"gbtr_{uuid4().hex}"
    num_features = trees[0].numFeatures
    return GBTRegressionModel(
        regression.GBTRegressionModel(uid, java_trees, weights, num_features)
    )


class LeastSquaresRegressor(Estimator):
    def _fit(self, issues: DataFrame) -> Transformer:
        train_df = prepare_training_rows(issues, col("actual_hours"))
        return (
            UntrainedModel()
            if train_df is None
            else LinearRegression(solver="normal").fit(train_df)
        )


class OrdinalGBTClassifier(Estimator):
    """Fits one binary GBT classifier per threshold between the classes seen in training.

    MLlib's GBT classifier is binary only. The classes are ordered, so predicting
    ``class >= threshold`` needs one model fewer than one-vs-rest.
    """

    def __init__(self, settings: BoostingParams):
        super().__init__()
        self.settings = settings

    def _fit(self, issues: DataFrame) -> Transformer:
        train_df = prepare_training_rows(issues, resolution_class("actual_hours"))
        if train_df is None:
            return UntrainedModel({"predicted_class": "int"})
        classes = sorted(
            int(row.label) for row in train_df.select("label").distinct().collect()
        )

        def fit_binary_classifier(threshold: int) -> Transformer:
            estimator = GBTClassifier(
                predictionCol=f"_reaches_{threshold}", **self.settings.as_params()
            )
            model = estimator.fit(
                train_df.withColumn("label", (col("label") >= threshold).cast("double"))
            )
            return model.setRawPredictionCol("").setProbabilityCol("")

        fit_tasks = [
            partial(fit_binary_classifier, threshold) for threshold in classes[1:]
        ]
        return PipelineModel(
            [
                *run_concurrently(issues.sparkSession, *fit_tasks),
                OrdinalClassDecoder(classes),
            ]
        )


class OrdinalClassDecoder(PersistableTransformer):
    """Adds ``predicted_class`` by indexing ``classes`` with the number of positive binary votes."""

    def __init__(self, classes: Sequence[int] = ()):
        super().__init__(classes=list(classes))

    def _transform(self, issues: DataFrame) -> DataFrame:
        vote_columns = [f"_reaches_{threshold}" for threshold in self["classes"][1:]]
        class_index = sum((col(name).cast("int") for name in vote_columns), lit(0))
        predicted_class = get(lit(self["classes"]), class_index)
        return issues.withColumn("predicted_class", predicted_class).drop(*vote_columns)


class FeedForwardClassifier(Estimator):
    """A feed-forward network with a softmax over the resolution classes."""

    def __init__(self, hidden: Sequence[int], iterations: int):
        super().__init__()
        self.hidden = list(hidden)
        self.iterations = iterations

    def _fit(self, issues: DataFrame) -> Transformer:
        train_df = prepare_training_rows(issues, resolution_class("actual_hours"))
        if train_df is None:
            return UntrainedModel(
                {"predicted_class": "int", "probabilities": "array<double>"}
            )
        layers = [len(get_slot_names(issues, "features")), *self.hidden, len(CLASSES)]
        estimator = MultilayerPerceptronClassifier(
            layers=layers, maxIter=self.iterations, seed=SEED
        )
        return PipelineModel([estimator.fit(train_df), ArgmaxClassDecoder()])


class ArgmaxClassDecoder(PersistableTransformer):
    """Adds the ``probabilities`` array and ``predicted_class``. Ties go to the lowest class."""

    def _transform(self, issues: DataFrame) -> DataFrame:
        scored_df = issues.withColumn(
            "probabilities", vector_to_array(col("probability"))
        )
        argmax = array_position("probabilities", array_max("probabilities")) - 1
        return scored_df.withColumn("predicted_class", argmax.cast("int")).drop(
            "prediction", "rawPrediction", "probability"
        )


def fit_baseline(
    train: DataFrame, numbers: Sequence[str] = TABULAR_FEATURES
) -> PipelineModel:
    """Fit least squares on tabular features, the baseline that every other model must beat."""
    stages = [
        FeatureAssembler(numbers, vectors=()),
        LeastSquaresRegressor(),
        HoursPostprocessor(from_log=False),
    ]
    return Pipeline(stages=stages).fit(train)


def fit_boosted(
    train: DataFrame,
    encoder: Encoder,
    settings: BoostingParams = BoostingParams(),
    numbers: Sequence[str] = TABULAR_FEATURES,
) -> PipelineModel:
    """Fit a GBT regressor for resolution hours on encoded text and tabular features."""
    stages = [
        encoder,
        FeatureAssembler(numbers),
        LogHoursGBTRegressor(settings),
        HoursPostprocessor(),
    ]
    return Pipeline(stages=stages).fit(train)


def fit_boosted_variants(
    encoded: DataFrame, variants: Mapping[str, ModelVariant]
) -> dict[str, PipelineModel]:
    """Fit several GBT variants on one shared copy of rows that already have a text vector.

    When variants differ only in tree count, the largest is fitted and truncated for the others.
    """
    spark = encoded.sparkSession
    train_df = LogHoursGBTRegressor.rows(FeatureAssembler().transform(encoded))

    def get_group_key(variant: ModelVariant) -> ModelVariant:
        return ModelVariant(replace(variant.settings, trees=0), variant.left_out)

    largest_by_key = {
        get_group_key(variant): variant
        for variant in sorted(variants.values(), key=lambda v: v.settings.trees)
    }
    if train_df is None:
        models_by_key = {key: UntrainedModel() for key in largest_by_key}
    else:
        models_by_key = dict(
            zip(largest_by_key, _fit_variants(train_df, list(largest_by_key.values())))
        )

    def build_pipeline(variant: ModelVariant) -> PipelineModel:
        model = models_by_key[get_group_key(variant)]
        settings = variant.settings
        if train_df is not None and variant != largest_by_key[get_group_key(variant)]:
            model = build_gbt_model(
                spark, model.trees[: settings.trees], settings.learning_rate
            )
        assembler = FeatureAssembler(
            name for name in TABULAR_FEATURES if name not in variant.left_out
        )
        return PipelineModel([assembler, model, HoursPostprocessor()])

    return {name: build_pipeline(variant) for name, variant in variants.items()}


def fit_boosted_classes(
    train: DataFrame, encoder: Encoder, settings: BoostingParams = BoostingParams()
) -> PipelineModel:
    """Fit a GBT classifier for the resolution class on encoded text and tabular features."""
    return Pipeline(
        stages=[encoder, FeatureAssembler(), OrdinalGBTClassifier(settings)]
    ).fit(train)


def fit_raw_text(
    train: DataFrame,
    settings: BoostingParams = BoostingParams(),
    terms: int = MODEL_VOCAB_SIZE,
    more_numbers: Sequence[str] = (),
) -> PipelineModel:
    """Fit a GBT pipeline that accepts raw text, categories and counts, including nulls."""
    numeric_features = (
        "comment_count",
        "num_assignees",
        "is_bot",
        "text_chars",
        *MISSING_INDICATOR_COLUMNS.values(),
    )
    numeric_features += tuple(more_numbers)
    stages = [
        TfIdf(terms),
        CategoryOneHotEncoder("author_association"),
        LabelMultiHotEncoder(),
        FeatureImputer(MISSING_INDICATOR_COLUMNS),
        FeatureAssembler(
            numeric_features,
            (TEXT_VECTOR_COLUMN, "author_association_slots", "label_slots"),
        ),
        LogHoursGBTRegressor(settings),
        HoursPostprocessor(),
    ]
    return Pipeline(stages=stages).fit(train)


def fit_fusion_network(
    train: DataFrame,
    encoder: Transformer,
    hidden: Sequence[int] = (16,),
    iterations: int = 30,
) -> PipelineModel:
    """Fit a feed-forward classifier on a frozen text vector and standardized tabular features."""
    z_score_columns = {name: f"{name}_z" for name in TABULAR_FEATURES}
    stages = [
        FeatureImputer(MISSING_INDICATOR_COLUMNS),
        ZScoreScaler(z_score_columns),
        encoder,
        FeatureAssembler(z_score_columns.values()),
        FeedForwardClassifier(hidden, iterations),
    ]
    return Pipeline(stages=stages).fit(train)


def predict_resolution(
    model: PipelineModel, issues: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return ``passthrough_columns`` and ``predicted_hours`` for all issues, open or closed."""
    return model.transform(issues).select(*passthrough_columns, "predicted_hours")


def flatten_stages(model: Transformer) -> list[Transformer]:
    """Return a model's stages in order, flattening nested pipelines."""
    if not isinstance(model, PipelineModel):
        return [model]
    return [inner for stage in model.stages for inner in flatten_stages(stage)]


def get_boosted_ensembles(
    model: PipelineModel,
) -> list[GBTRegressionModel | GBTClassificationModel]:
    """Return a GBT model's ensembles (empty if none were trained). Raise for other model types."""
    stages = flatten_stages(model)
    ensembles = [
        s for s in stages if isinstance(s, GBTRegressionModel | GBTClassificationModel)
    ]
    if not ensembles and not any(
        isinstance(s, UntrainedModel | OrdinalClassDecoder) for s in stages
    ):
        stage_types = ", ".join(type(stage).__name__ for stage in stages)
        raise UnexplainableModelError(
            f"only boosted trees can be explained, not {stage_types}"
        )
    return ensembles


def feature_importance(model: PipelineModel, issues: DataFrame) -> DataFrame:
    """Return a GBT model's normalized gain importance per feature and per feature group.

    A classifier's ensembles are weighted equally. Linear models and neural networks raise an
    error. Only the schema of ``issues`` is used, to derive the feature names.
    """
    ensembles = get_boosted_ensembles(model)
    transformed_df = model.transform(issues)
    feature_names = get_slot_names(transformed_df, "features")
    ensemble_scores = [
        ensemble.featureImportances.toArray().tolist() for ensemble in ensembles
    ]
    ensemble_scores = [scores for scores in ensemble_scores if any(scores)] or [
        [0.0] * len(feature_names)
    ]
    importances = [
        math.fsum(feature_scores) / len(ensemble_scores)
        for feature_scores in zip(*ensemble_scores)
    ]
    text_features = set(get_slot_names(transformed_df, TEXT_VECTOR_COLUMN))
    groups = ["text" if name in text_features else "tabular" for name in feature_names]
    group_totals = {
        group: math.fsum(
            importance
            for importance, feature_group in zip(importances, groups)
            if feature_group == group
        )
        for group in set(groups)
    }
    return create_local_df(
        issues.sparkSession,
        zip(feature_names, groups, importances, map(group_totals.get, groups)),
        "feature string, feature_group string, importance double, group_importance double",
    )
