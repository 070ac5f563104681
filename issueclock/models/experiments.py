"""Experiments that compare encoders, hyperparameters, features and data splits.

Each experiment fits its models concurrently, writes all predictions to a table, and computes its
metrics from that table. Text is encoded once per encoder and reused across models.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from issueclock.concurrency import run_concurrently
from issueclock.functions.resolution import hours_to_close
from issueclock.models.baselines import median_hours
from issueclock.models.learners import (
    BoostingParams,
    Encoder,
    ModelVariant,
    fit_baseline,
    fit_boosted,
    fit_boosted_variants,
    predict_resolution,
)
from issueclock.models.preparation import TABULAR_FEATURES, numeric_feature
from issueclock.models.runs import ModelRun
from issueclock.models.stage import TEXT_VECTOR_COLUMN
from issueclock.operators import metrics
from issueclock.operators.keyed import union_all
from issueclock.operators.splits import (
    repo_bucket,
    filter_resolved,
    split_by_repo,
    split_by_time,
)
from issueclock.schemas import LOGGED_PREDICTIONS
from issueclock.sources.storage import checkpointed
from issueclock.sources.tables import create_local_df
from issueclock.sources.warehouse import Warehouse

FitFunction = Callable[[DataFrame], PipelineModel]

# Two gradient-boosted tree configurations: shallow trees using all features, and fewer, deeper
# trees with feature subsampling at each split.
LEARNERS = {
    "boosted_a": BoostingParams(),
    "boosted_b": BoostingParams(
        max_depth=5, trees=6, min_leaf_rows=20, feature_share=0.5
    ),
}

_BASE_PARAMS = BoostingParams(max_depth=4, learning_rate=0.1, trees=10, min_leaf_rows=1)
PARAM_GRID = {
    "base": _BASE_PARAMS,
    "deeper": replace(_BASE_PARAMS, max_depth=6),
    "faster": replace(_BASE_PARAMS, learning_rate=0.3),
    "more_trees": replace(_BASE_PARAMS, trees=20),
    "regularized": replace(_BASE_PARAMS, min_leaf_rows=20),
}

DEPTH_RATE_GRID = {
    f"d{depth}_r{rate}": BoostingParams(max_depth=depth, learning_rate=rate)
    for depth in (4, 6)
    for rate in (0.1, 0.3)
}

ENGINEERED_FEATURE_GROUPS = {
    "length": ("text_chars",),
    "weekday": ("weekday_opened",),
    "labels": ("label_count",),
    "assignees": ("num_assignees",),
}

_METRICS_SCHEMA = "train_issues bigint, test_issues bigint, mae double, macro_f1 double"
_EMPTY_METRICS = Row(issues=0, resolved=0, open_share=None, mae=None, macro_f1=None)


def _fit_and_predict_variants(
    train: DataFrame,
    test: DataFrame,
    encoder: Encoder,
    variants: Mapping[str, ModelVariant],
    variant_col: str,
    *keep: str,
) -> tuple[DataFrame, dict[str, PipelineModel]]:
    """Fit all variants and return their test predictions and end-to-end pipeline models.

    The ``variant_col`` column holds the name of the variant that made each prediction.
    """
    encoder_model = Pipeline(stages=[encoder]).fit(train)
    numeric_cols = [
        numeric_feature(test, name).alias(name) for name in TABULAR_FEATURES
    ]
    test_features = encoder_model.transform(test).select(
        "issue_id", *keep, "actual_hours", TEXT_VECTOR_COLUMN, *numeric_cols
    )
    models, encoded_test = run_concurrently(
        train.sparkSession,
        partial(fit_boosted_variants, encoder_model.transform(train), variants),
        partial(checkpointed, test_features),
    )
    prediction_dfs = [
        _predict_with_actuals(model, encoded_test, *keep).withColumn(
            variant_col, lit(name)
        )
        for name, model in models.items()
    ]
    pipelines = {
        name: PipelineModel([*encoder_model.stages, *model.stages])
        for name, model in models.items()
    }
    return union_all(prediction_dfs), pipelines


def _predict_with_actuals(
    model: PipelineModel, issues: DataFrame, *keep: str
) -> DataFrame:
    return predict_resolution(model, issues, "issue_id", *keep, "actual_hours")


def _publish_predictions(
    warehouse: Warehouse, experiment: str, predictions: Sequence[DataFrame]
) -> DataFrame:
    comment = f"Every prediction of the experiment {experiment}"
    return warehouse.publish(
        f"{experiment}_predictions", union_all(predictions), comment
    )


def _build_metrics_lookup(
    predictions: DataFrame, *group_cols: str
) -> Callable[..., Row]:
    """Aggregate metrics by ``group_cols`` and return a function that looks them up by group key."""
    metrics_df = predictions.groupBy(*group_cols).agg(
        count("*").alias("issues"),
        count("actual_hours").alias("resolved"),
        metrics.open_share().alias("open_share"),
        *metrics.mae_and_macro_f1(),
    )
    metrics_by_key = {row[: len(group_cols)]: row for row in metrics_df.collect()}
    return lambda *key: metrics_by_key.get(key, _EMPTY_METRICS)


def _rank_by_error(errors: Mapping[str, float | None]) -> dict[str, int]:
    """Rank trials from 1 by ascending error, with nulls last and ties broken by name."""
    sorted_names = sorted(
        errors, key=lambda name: (errors[name] is None, errors[name] or 0.0, name)
    )
    return {name: rank for rank, name in enumerate(sorted_names, start=1)}


def _null_safe_difference(value: float | None, baseline: float | None) -> float | None:
    return None if value is None or baseline is None else value - baseline


def compare_embeddings(
    train: DataFrame,
    test: DataFrame,
    encoders: Mapping[str, Encoder],
    warehouse: Warehouse,
    learners: Mapping[str, BoostingParams] = LEARNERS,
) -> DataFrame:
    """Return test MAE and macro F1 per encoder and learner, along with the median baseline MAE."""
    spark = train.sparkSession
    variants = {name: ModelVariant(settings) for name, settings in learners.items()}

    def run_encoder(encoder: str) -> DataFrame:
        predictions, _ = _fit_and_predict_variants(
            train, test, encoders[encoder], variants, "learner"
        )
        return predictions.withColumn("encoder", lit(encoder))

    def compute_median_baseline_mae() -> float | None:
        return test.agg(avg(F.abs(col("actual_hours") - median_hours(train)))).first()[
            0
        ]

    train_count, median_mae, *prediction_dfs = run_concurrently(
        spark,
        train.count,
        compute_median_baseline_mae,
        *(partial(run_encoder, name) for name in encoders),
    )
    get_metrics = _build_metrics_lookup(
        _publish_predictions(warehouse, "compare_embeddings", prediction_dfs),
        "encoder",
        "learner",
    )
    rows = []
    for encoder in encoders:
        for learner in learners:
            scores = get_metrics(encoder, learner)
            metric_values = (
                train_count,
                scores.issues,
                scores.mae,
                scores.macro_f1,
                median_mae,
            )
            rows.append((encoder, learner, *metric_values))
    schema = f"encoder string, learner string, {_METRICS_SCHEMA}, median_mae double"
    return create_local_df(spark, rows, schema)


def tune_boosted(
    train: DataFrame,
    validation: DataFrame,
    encoder: Encoder,
    warehouse: Warehouse,
    grid: Mapping[str, BoostingParams] = PARAM_GRID,
) -> tuple[DataFrame, PipelineModel]:
    """Return the configurations ranked by validation MAE, and the best end-to-end pipeline."""
    variants = {name: ModelVariant(settings) for name, settings in grid.items()}
    predictions, models = _fit_and_predict_variants(
        train, validation, encoder, variants, "config"
    )
    get_metrics = _build_metrics_lookup(
        _publish_predictions(warehouse, "tune_boosted", [predictions]), "config"
    )
    ranks = _rank_by_error({name: get_metrics(name).mae for name in grid})
    train_count = train.count()
    rows = []
    for name, settings in grid.items():
        param_values = (
            settings.max_depth,
            settings.learning_rate,
            settings.trees,
            settings.min_leaf_rows,
        )
        metric_values = (
            train_count,
            get_metrics(name).issues,
            get_metrics(name).mae,
            ranks[name],
        )
        rows.append((name, *param_values, *metric_values))
    schema = (
        "config string, max_depth int, learning_rate double, trees int, min_leaf_rows int, "
        "train_issues bigint, validation_issues bigint, validation_mae double, rank int"
    )
    return (
        create_local_df(train.sparkSession, rows, schema),
        models[min(ranks, key=ranks.get)],
    )


def select_final_model(
    issues: DataFrame,
    encoder: Encoder,
    run: ModelRun,
    grid: Mapping[str, BoostingParams],
) -> DataFrame:
    """Tune on validation repositories, then refit, save, and evaluate on unseen repositories.

    Returns each configuration's validation predictions, plus the test predictions under config
    ``final``. The run report records the selected hyperparameters and the test metrics of both the
    final model and the least-squares baseline.
    """
    spark = issues.sparkSession
    labelled = split_by_repo(filter_resolved(issues))
    train, validation, test = (
        labelled.filter(col("split") == split)
        for split in ("train", "validation", "test")
    )
    variants = {name: ModelVariant(settings) for name, settings in grid.items()}
    validation_predictions, _ = _fit_and_predict_variants(
        train, validation, encoder, variants, "config", "repo_id", "split"
    )
    validation_predictions = checkpointed(validation_predictions)
    get_metrics = _build_metrics_lookup(validation_predictions, "config")
    ranks = _rank_by_error({name: get_metrics(name).mae for name in grid})
    best_config = min(ranks, key=ranks.get)

    # With an empty training set the selection is arbitrary, so fit on no rows and predict nothing.
    refit_df = train if train.isEmpty() else labelled.filter(col("split") != "test")
    final_model, linear_model = run_concurrently(
        spark,
        partial(fit_boosted, refit_df, encoder, grid[best_config]),
        partial(fit_baseline, refit_df),
    )
    run.save(final_model)
    test_predictions = _predict_with_actuals(
        final_model, test, "repo_id", "split"
    ).withColumn("config", lit("final"))
    predictions = run.publish(
        validation_predictions.unionByName(test_predictions).select(
            "config",
            "issue_id",
            "repo_id",
            "split",
            col("config").isin(best_config, "final").alias("is_chosen"),
            "actual_hours",
            "predicted_hours",
        )
    )
    run.report(
        {
            "chosen": best_config,
            "settings": asdict(grid[best_config]),
            "final": _build_metrics_lookup(predictions, "config")("final").asDict(),
            "linear": _build_metrics_lookup(
                _predict_with_actuals(linear_model, test)
            )().asDict(),
        }
    )
    return predictions


def ablate_features(
    train: DataFrame,
    test: DataFrame,
    encoder: Encoder,
    warehouse: Warehouse,
    feature_groups: Mapping[str, Sequence[str]] = ENGINEERED_FEATURE_GROUPS,
    settings: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Return the change in metrics from refitting without each feature group, and without all."""
    excluded_features = {"all": ()} | {
        f"no_{group}": names for group, names in feature_groups.items()
    }
    excluded_features["none"] = [
        name for names in feature_groups.values() for name in names
    ]
    variants = {
        variant: ModelVariant(settings, tuple(names))
        for variant, names in excluded_features.items()
    }
    predictions, _ = _fit_and_predict_variants(
        train, test, encoder, variants, "variant"
    )
    get_metrics = _build_metrics_lookup(
        _publish_predictions(warehouse, "ablate_features", [predictions]), "variant"
    )
    baseline_scores = get_metrics("all")
    train_count = train.count()
    rows = []
    for variant in variants:
        scores = get_metrics(variant)
        deltas = _null_safe_difference(
            scores.mae, baseline_scores.mae
        ), _null_safe_difference(scores.macro_f1, baseline_scores.macro_f1)
        rows.append(
            (variant, train_count, scores.issues, scores.mae, scores.macro_f1, *deltas)
        )
    schema = f"variant string, {_METRICS_SCHEMA}, mae_change double, f1_change double"
    return create_local_df(train.sparkSession, rows, schema)


def compare_models(
    train: DataFrame,
    test: DataFrame,
    fit_fns: Mapping[str, FitFunction],
    baseline: str,
    warehouse: Warehouse,
) -> DataFrame:
    """Rank models by test MAE and report each one's relative improvement over ``baseline``."""
    spark = train.sparkSession

    def fit_and_predict(name: str) -> DataFrame:
        return _predict_with_actuals(fit_fns[name](train), test).withColumn(
            "model", lit(name)
        )

    train_count, *prediction_dfs = run_concurrently(
        spark, train.count, *(partial(fit_and_predict, name) for name in fit_fns)
    )
    get_metrics = _build_metrics_lookup(
        _publish_predictions(warehouse, "compare_models", prediction_dfs), "model"
    )
    ranks = _rank_by_error({name: get_metrics(name).mae for name in fit_fns})
    baseline_mae = get_metrics(baseline).mae
    rows = []
    for name in fit_fns:
        scores = get_metrics(name)
        gain = 1 - scores.mae / baseline_mae if baseline_mae else None
        rows.append(
            (
                name,
                train_count,
                scores.issues,
                scores.mae,
                scores.macro_f1,
                gain,
                ranks[name],
            )
        )
    return create_local_df(
        spark, rows, f"model string, {_METRICS_SCHEMA}, gain double, rank int"
    )


def generalization_report(
    issues: DataFrame, fit_fn: FitFunction, test_from: datetime, warehouse: Warehouse
) -> DataFrame:
    """Return a model's train and test metrics under repository-based and time-based splits."""
    splits = ("train", "test")
    schemes = {
        "repo": split_by_repo(issues).withColumn("actual_hours", hours_to_close()),
        "time": split_by_time(issues, test_from, test_from).withColumnRenamed(
            "target_hours", "actual_hours"
        ),
    }

    def fit_and_predict(scheme: str) -> DataFrame:
        split_df = schemes[scheme].filter(col("split").isin(*splits))
        model = fit_fn(
            split_df.filter(col("split") == "train").dropna(subset="actual_hours")
        )
        return _predict_with_actuals(model, split_df, "split").withColumn(
            "scheme", lit(scheme)
        )

    prediction_dfs = run_concurrently(
        issues.sparkSession, *(partial(fit_and_predict, name) for name in schemes)
    )
    get_metrics = _build_metrics_lookup(
        _publish_predictions(warehouse, "generalization", prediction_dfs),
        "scheme",
        "split",
    )
    rows = [
        (
            scheme,
            split,
            *(get_metrics(scheme, split)[name] for name in _EMPTY_METRICS.asDict()),
        )
        for scheme in schemes
        for split in splits
    ]
    schema = (
        "scheme string, split string, issues bigint, resolved bigint, open_share double, "
        "mae double, macro_f1 double"
    )
    return create_local_df(issues.sparkSession, rows, schema)


def cross_validate_by_repo(
    issues: DataFrame, fit_fn: FitFunction, warehouse: Warehouse, num_folds: int = 3
) -> DataFrame:
    """Return out-of-fold predictions for all resolved issues, with folds grouped by repository.

    Each fold's model is fitted from scratch, vocabulary included.
    """
    labelled = filter_resolved(issues).withColumn("fold", repo_bucket(num_folds))

    def fit_and_predict(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        model = fit_fn(labelled.filter(~is_held_out))
        return _predict_with_actuals(
            model, labelled.filter(is_held_out), "repo_id", "fold"
        )

    prediction_dfs = run_concurrently(
        issues.sparkSession,
        *(partial(fit_and_predict, fold) for fold in range(num_folds)),
    )
    return _publish_predictions(warehouse, "cross_validation", prediction_dfs)


def log_predictions(
    issues: DataFrame, fit_fns: Mapping[str, FitFunction], warehouse: Warehouse
) -> DataFrame:
    """Fit each configuration on training repositories, and log its prediction for every issue.

    Overwrites only these configurations' partitions in ``logged_predictions``.
    Returns the full table, read back after the write.
    """
    split_df = split_by_repo(issues).withColumn("actual_hours", hours_to_close())
    train = split_df.filter(col("split") == "train").dropna(subset="actual_hours")

    def fit_and_predict(config: str) -> DataFrame:
        predictions = _predict_with_actuals(
            fit_fns[config](train), split_df, "repo_id", "split"
        )
        return predictions.withColumn("config", lit(config))

    prediction_dfs = run_concurrently(
        issues.sparkSession, *(partial(fit_and_predict, config) for config in fit_fns)
    )
    warehouse.prepare(LOGGED_PREDICTIONS)
    warehouse.replace_partitions(
        LOGGED_PREDICTIONS, union_all(prediction_dfs), list(fit_fns)
    )
    return warehouse.read(LOGGED_PREDICTIONS)
