"""Jobs that train a single model and score issues with it.

Unless stated otherwise, a model is trained on issues resolved before ``cutoff`` and scores issues
created on or after it. Predictions are written to a table, and a report comparing the model's error
with the training-median baseline is written to the run's folder in the warehouse.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp

from issueclock import loader
from issueclock.concurrency import run_concurrently
from issueclock.functions.resolution import resolution_class
from issueclock.functions.times import instant, utc
from issueclock.models import (
    baselines,
    explanations,
    hazards,
    learners,
    survival,
    target_encoding,
)
from issueclock.models.abandonment import CensoredMixture
from issueclock.models.backtest import backtest_forecasts
from issueclock.models.experiments import FitFunction
from issueclock.models.frailty import estimate_category_frailties
from issueclock.models.learners import (
    BoostingParams,
    Encoder,
    fit_boosted,
    predict_resolution,
)
from issueclock.models.least_absolute import fit_least_absolute
from issueclock.models.preparation import TABULAR_FEATURES
from issueclock.models.runs import ModelRun, load_model
from issueclock.models.stage import get_slot_names
from issueclock.models.tfidf import MODEL_VOCAB_SIZE, TfIdf
from issueclock.operators.calibration import BIN_LOWER_BOUNDS, compute_calibration
from issueclock.operators.features import build_opened_issues, repo_history
from issueclock.operators.splits import split_temporal_holdout, filter_resolved
from issueclock.plans.inputs import (
    TEST_FROM,
    resolve_archive_path,
    load_frozen_encoder,
    read_issue_texts,
    load_pretrained_word_vectors,
    training_issues,
)
from issueclock.schemas import QUARANTINE, WIDE_FACT
from issueclock.sources.storage import checkpointed
from issueclock.sources.tables import read_table, create_local_df
from issueclock.sources.warehouse import Warehouse
from issueclock.sources.word_vectors import VECTOR_WIDTH

# Default observation (censoring) time: the end of the year covered by the training issues.
OBSERVED_AT = utc(2024, 1, 1)

_EXPLAINED_NUMERIC_FEATURES = (*TABULAR_FEATURES, "is_bot", "has_milestone")


def _create_run(
    spark: SparkSession, warehouse: Warehouse | None, name: str
) -> ModelRun:
    return ModelRun(warehouse or Warehouse.scratch(spark), name)


def _fit_model_and_median(train_df: DataFrame, fit_fn: FitFunction) -> list:
    compute_median = partial(baselines.median_hours, train_df)
    return run_concurrently(
        train_df.sparkSession, partial(fit_fn, train_df), compute_median
    )


def _predict_hours(
    run: ModelRun,
    issues: DataFrame,
    cutoff: datetime,
    fit_fn: FitFunction,
    *extra_cols: str,
) -> DataFrame:
    train_df, test_df = split_temporal_holdout(issues, cutoff)
    model, median = _fit_model_and_median(train_df, fit_fn)
    predictions_df = run.publish(
        predict_resolution(model, test_df, "issue_id", *extra_cols, "actual_hours")
    )
    run.report_error(predictions_df, median)
    return predictions_df


def _predict_classes(
    run: ModelRun,
    issues: DataFrame,
    cutoff: datetime,
    fit_fn: FitFunction,
    *output_cols: str,
) -> DataFrame:
    train_df, test_df = split_temporal_holdout(issues, cutoff)
    actual_class = resolution_class("actual_hours").alias("actual_class")
    predictions_df = run.publish(
        fit_fn(train_df)
        .transform(test_df)
        .select("issue_id", actual_class, *output_cols)
    )
    run.report_f1(predictions_df)
    return predictions_df


def tfidf_boosted_hours(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TEST_FROM,
    terms: int = MODEL_VOCAB_SIZE,
    settings: BoostingParams = BoostingParams(),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict resolution hours with boosted trees on TF-IDF weights and tabular features."""
    fit_fn = partial(fit_boosted, encoder=TfIdf(terms), settings=settings)
    run = _create_run(spark, warehouse, "tfidf_boosted")
    return _predict_hours(run, read_issue_texts(spark, data_dir), cutoff, fit_fn)


def raw_text_hours(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TEST_FROM,
    terms: int = MODEL_VOCAB_SIZE,
    settings: BoostingParams = BoostingParams(),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict resolution hours with a single model on raw text, categorical and count features."""
    fit_fn = partial(learners.fit_raw_text, settings=settings, terms=terms)
    run = _create_run(spark, warehouse, "raw_text")
    return _predict_hours(run, read_issue_texts(spark, data_dir), cutoff, fit_fn)


def all_fields_boosted_hours(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TEST_FROM,
    terms: int = MODEL_VOCAB_SIZE,
    settings: BoostingParams = BoostingParams(),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict resolution hours from all main fields and repository history as of issue opening."""
    history_cols = ("prior_resolved", "prior_mean_hours")
    history_df = repo_history(training_issues(spark, data_dir)).select(
        "issue_id", *history_cols
    )
    issues = read_issue_texts(spark, data_dir).join(
        checkpointed(history_df), "issue_id"
    )
    numeric_cols = ("has_milestone", "label_count", "weekday_opened", *history_cols)
    fit_fn = partial(
        learners.fit_raw_text, settings=settings, terms=terms, more_numbers=numeric_cols
    )
    return _predict_hours(
        _create_run(spark, warehouse, "all_fields"),
        issues,
        cutoff,
        fit_fn,
        *history_cols,
    )


def word_vector_boosted_hours(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TEST_FROM,
    vectors: str | None = None,
    width: int = VECTOR_WIDTH,
    settings: BoostingParams = BoostingParams(),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict hours with boosted trees on averaged pretrained word vectors and tabular features."""
    fit_fn = partial(
        fit_boosted,
        encoder=load_pretrained_word_vectors(data_dir, vectors, width),
        settings=settings,
    )
    run = _create_run(spark, warehouse, "word_vector_boosted")
    return _predict_hours(run, read_issue_texts(spark, data_dir), cutoff, fit_fn)


def cls_boosted_hours(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TEST_FROM,
    encoder: str | None = None,
    settings: BoostingParams = BoostingParams(),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict hours with boosted trees on frozen transformer embeddings and tabular features."""
    fit_fn = partial(
        fit_boosted, encoder=load_frozen_encoder(spark, encoder), settings=settings
    )
    run = _create_run(spark, warehouse, "cls_boosted")
    return _predict_hours(run, training_issues(spark, data_dir), cutoff, fit_fn)


def boosted_classes(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TEST_FROM,
    terms: int = MODEL_VOCAB_SIZE,
    settings: BoostingParams = BoostingParams(),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict whether an issue is resolved within a day, a week or later, with boosted trees."""
    fit_fn = partial(
        learners.fit_boosted_classes, encoder=TfIdf(terms), settings=settings
    )
    run = _create_run(spark, warehouse, "boosted_classes")
    return _predict_classes(
        run, read_issue_texts(spark, data_dir), cutoff, fit_fn, "predicted_class"
    )


def fusion_network_classes(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TEST_FROM,
    vectors: str | None = None,
    width: int = VECTOR_WIDTH,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict the resolution class with a neural network on word vectors and scaled features."""
    fit_fn = partial(
        learners.fit_fusion_network,
        encoder=load_pretrained_word_vectors(data_dir, vectors, width),
    )
    run = _create_run(spark, warehouse, "fusion_network")
    issues = read_issue_texts(spark, data_dir)
    return _predict_classes(
        run, issues, cutoff, fit_fn, "predicted_class", "probabilities"
    )


def cls_network_classes(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TEST_FROM,
    encoder: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict the class with a network on frozen transformer embeddings and scaled features."""
    fit_fn = partial(
        learners.fit_fusion_network, encoder=load_frozen_encoder(spark, encoder)
    )
    run = _create_run(spark, warehouse, "cls_network")
    issues = training_issues(spark, data_dir)
    return _predict_classes(
        run, issues, cutoff, fit_fn, "predicted_class", "probabilities"
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    vectors: str | None = None,
    width: int = VECTOR_WIDTH,
) -> DataFrame:
    """Train on all resolved issues and return feature importances, treating text as one feature."""
    train_df = filter_resolved(read_issue_texts(spark, data_dir))
    encoder = load_pretrained_word_vectors(data_dir, vectors, width)
    model = fit_boosted(train_df, encoder, numbers=_EXPLAINED_NUMERIC_FEATURES)
    return learners.feature_importance(model, train_df)


def explain_issue_predictions(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TEST_FROM,
    model_path: str | None = None,
    vectors: str | None = None,
    width: int = VECTOR_WIDTH,
    settings: BoostingParams = BoostingParams(),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compute per-feature contributions to each test issue's predicted ln(1 + hours).

    Loads the model from ``model_path`` if given, otherwise trains one. The run's report lists each
    feature's name and mean absolute contribution, in the same order as ``contributions``.
    """
    run = _create_run(spark, warehouse, "explained")
    train_df, test_df = split_temporal_holdout(
        read_issue_texts(spark, data_dir), cutoff
    )
    if model_path:
        model = load_model(spark, model_path)
    else:
        encoder = load_pretrained_word_vectors(data_dir, vectors, width)
        model = fit_boosted(train_df, encoder, settings, _EXPLAINED_NUMERIC_FEATURES)
    explained_df = explanations.explain_predictions(
        model, test_df, "issue_id", "actual_hours"
    )
    feature_names = get_slot_names(explained_df, "contributions")
    published_df = run.publish(explained_df)
    summaries = {
        row.feature: row
        for row in explanations.summarize_contributions(
            published_df, feature_names
        ).collect()
    }
    run.report(
        [summaries[name].asDict() for name in feature_names if name in summaries]
    )
    return published_df


def target_encoded_hours(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TEST_FROM,
    seeds: tuple[int, ...] = target_encoding.SEEDS,
    prior_weight: float = 1.0,
    terms: int = MODEL_VOCAB_SIZE,
    settings: BoostingParams = BoostingParams(),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict hours with boosted trees, adding target-encoded repository, author and labels."""
    run = _create_run(spark, warehouse, "target_encoded")

    def fit_and_save(train_df: DataFrame) -> PipelineModel:
        model = target_encoding.fit_with_target_statistics(
            train_df,
            TfIdf(terms),
            f"{run.folder}/statistics",
            settings,
            seeds,
            prior_weight,
        )
        run.save(model)
        return model

    return _predict_hours(run, read_issue_texts(spark, data_dir), cutoff, fit_and_save)


def _score_with_survival_model(
    observed_df: DataFrame,
    run: ModelRun,
    model_path: str | None,
    encoder: Encoder,
    learner: Estimator,
) -> DataFrame:
    if model_path:
        return load_model(observed_df.sparkSession, model_path).transform(observed_df)
    model = survival.fit_censored(observed_df, encoder, learner=learner)
    run.save(model)
    run.report(model.stages[-1].summary())
    return model.transform(observed_df)


def censored_remaining_hours(
    spark: SparkSession,
    data_dir: str,
    observed_at: datetime = OBSERVED_AT,
    model_path: str | None = None,
    share: float = 0.5,
    penalty: float = survival.PENALTY,
    vectors: str | None = None,
    width: int = VECTOR_WIDTH,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict each open issue's remaining hours given its age, treating open issues as censored.

    An open issue closes within ``remaining_hours`` with probability ``share``. Unless
    ``model_path`` is given, the model is trained on all issues as of ``observed_at`` and saved.
    """
    observed_df = survival.observe(read_issue_texts(spark, data_dir), observed_at)
    run = _create_run(spark, warehouse, "censored")
    encoder = load_pretrained_word_vectors(data_dir, vectors, width)
    learner = survival.CensoredLogNormal(penalty)
    scored_df = _score_with_survival_model(
        observed_df, run, model_path, encoder, learner
    )
    forecast_df = survival.with_remaining_hours(scored_df, remaining_hours=share)
    output_cols = (
        "issue_id",
        "is_open",
        "observed_hours",
        "time_scale",
        "sigma",
        "remaining_hours",
    )
    return run.publish(
        forecast_df.withColumn("time_scale", exp("mu")).select(*output_cols)
    )


def backlog_forecast(
    spark: SparkSession,
    data_dir: str,
    observed_at: datetime = OBSERVED_AT,
    model_path: str | None = None,
    days: tuple[int, ...] = (7, 30, 90),
    penalty: float = survival.PENALTY,
    vectors: str | None = None,
    width: int = VECTOR_WIDTH,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Forecast how many open issues per repository will close within each horizon in ``days``.

    The default model accounts for abandoned issues; one loaded from ``model_path`` might not.
    """
    observed_df = survival.observe(read_issue_texts(spark, data_dir), observed_at)
    run = _create_run(spark, warehouse, "backlog")
    encoder = load_pretrained_word_vectors(data_dir, vectors, width)
    scored_df = _score_with_survival_model(
        observed_df, run, model_path, encoder, CensoredMixture(penalty)
    )
    return run.publish(survival.closing_forecast(scored_df, "repo_id", days))


def abandoned_issues(
    spark: SparkSession,
    data_dir: str,
    observed_at: datetime = OBSERVED_AT,
    model_path: str | None = None,
    penalty: float = survival.PENALTY,
    vectors: str | None = None,
    width: int = VECTOR_WIDTH,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict each open issue's abandonment probability and median remaining hours if it closes."""
    observed_df = survival.observe(read_issue_texts(spark, data_dir), observed_at)
    run = _create_run(spark, warehouse, "abandoned")
    encoder = load_pretrained_word_vectors(data_dir, vectors, width)
    scored_df = _score_with_survival_model(
        observed_df, run, model_path, encoder, CensoredMixture(penalty)
    )
    forecast_df = survival.with_remaining_hours(
        scored_df.filter("is_open"), remaining_hours=0.5
    )
    output_cols = (
        "issue_id",
        "repo_id",
        "observed_hours",
        "abandoned_chance",
        "remaining_hours",
    )
    return run.publish(survival.with_abandoned_chance(forecast_df).select(*output_cols))


def backtest_backlog_forecast(
    spark: SparkSession,
    data_dir: str,
    observed_at: datetime = OBSERVED_AT,
    days: tuple[int, ...] = (7, 30, 90),
    penalty: float = survival.PENALTY,
    vectors: str | None = None,
    width: int = VECTOR_WIDTH,
) -> DataFrame:
    """Backtest three ways of handling open issues against actual closures after ``observed_at``."""
    observed_df = survival.observe(read_issue_texts(spark, data_dir), observed_at)
    return backtest_forecasts(
        observed_df,
        load_pretrained_word_vectors(data_dir, vectors, width),
        days,
        penalty,
    )


def _load_or_fit_hazard_model(
    observed_df: DataFrame,
    run: ModelRun,
    model_path: str | None,
    encoder: Encoder,
    learner: Estimator,
) -> PipelineModel:
    if model_path:
        return load_model(observed_df.sparkSession, model_path)
    model = hazards.fit_hazard(observed_df, encoder, learner=learner)
    run.save(model)
    return model


def boosted_closing_chances(
    spark: SparkSession,
    data_dir: str,
    observed_at: datetime = OBSERVED_AT,
    model_path: str | None = None,
    days: tuple[int, ...] = (7, 30, 90),
    settings: BoostingParams = hazards.SETTINGS,
    periods: tuple[float, ...] = hazards.PERIOD_STARTS,
    vectors: str | None = None,
    width: int = VECTOR_WIDTH,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict each open issue's probability of closing within each horizon in ``days``.

    Uses a boosted hazard model that treats open issues as censored. ``periods`` are the issue ages,
    in hours, at which the hazard rate may change. Unless ``model_path`` is given, the model is
    trained on all issues as of ``observed_at`` and saved.
    """
    observed_df = survival.observe(read_issue_texts(spark, data_dir), observed_at)
    run = _create_run(spark, warehouse, "hazard")
    encoder = load_pretrained_word_vectors(data_dir, vectors, width)
    learner = hazards.BoostedHazard(settings, periods)
    model = _load_or_fit_hazard_model(observed_df, run, model_path, encoder, learner)
    return run.publish(hazards.boosted_chances(model, observed_df, days))


def closing_chance_calibration(
    spark: SparkSession,
    data_dir: str,
    observed_at: datetime = OBSERVED_AT,
    model_path: str | None = None,
    days: tuple[int, ...] = (7, 30, 90),
    bands: tuple[float, ...] = BIN_LOWER_BOUNDS,
) -> DataFrame:
    """Compare the hazard model's expected closures with actuals per horizon and probability bin.

    The input must include closures after ``observed_at``, through the longest horizon.
    """
    probabilities_df = boosted_closing_chances(
        spark, data_dir, observed_at, model_path, days
    )
    return compute_calibration(probabilities_df, ["days"], bands)


def category_closing_speeds(
    spark: SparkSession,
    data_dir: str,
    observed_at: datetime = OBSERVED_AT,
    model_path: str | None = None,
    settings: BoostingParams = hazards.SETTINGS,
    vectors: str | None = None,
    width: int = VECTOR_WIDTH,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Estimate the frailty (closure rate multiplier) of each repository, author and label.

    A ``speed`` of 2 is twice the rate that the boosted model predicts from text, counts and age.
    Open issues contribute exposure for the time they have been open.
    """
    observed_df = survival.observe(read_issue_texts(spark, data_dir), observed_at)
    run = _create_run(spark, warehouse, "speed")
    encoder = load_pretrained_word_vectors(data_dir, vectors, width)
    model = _load_or_fit_hazard_model(
        observed_df, run, model_path, encoder, hazards.BoostedHazard(settings)
    )
    categorized_df = observed_df.withColumn(
        "categories", target_encoding.issue_categories()
    )
    return run.publish(
        estimate_category_frailties(
            hazards.expected_closes(model, categorized_df, "categories")
        )
    )


def _build_issue_dataset(fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    published_df = warehouse.publish(
        "opened_issues",
        build_opened_issues(fact),
        "Issues at opening, with their current outcome",
    )
    return published_df.withColumnRenamed("resolution_hours", "actual_hours")


def train_and_score(
    fact: DataFrame, warehouse: Warehouse, terms: int = MODEL_VOCAB_SIZE
) -> DataFrame:
    """Train on the wide fact's resolved issues, save and reload the model, and score all issues."""
    run = ModelRun(warehouse, "resolution")
    issues = _build_issue_dataset(fact, warehouse)
    model_path = run.save(
        fit_boosted(issues.dropna(subset="actual_hours"), TfIdf(terms))
    )
    model = load_model(warehouse.spark, model_path)
    return run.publish(
        predict_resolution(model, issues, "issue_id", "is_open", "actual_hours")
    )


def train_and_score_issues(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    terms: int = MODEL_VOCAB_SIZE,
) -> DataFrame:
    """Train on the stored fact table and score each issue with an opened event, resolved or not."""
    fact = read_table(spark, data_dir, WIDE_FACT)
    return train_and_score(fact, warehouse or Warehouse.scratch(spark), terms)


def save_trained_model(
    issues: DataFrame, run: ModelRun, terms: int = MODEL_VOCAB_SIZE
) -> str:
    """Fit boosted trees on all resolved training issues, save the model and return its path."""
    return run.save(fit_boosted(filter_resolved(issues), TfIdf(terms)))


def score_issues(fact: DataFrame, model_path: str, warehouse: Warehouse) -> DataFrame:
    """Publish a saved model's predictions for each issue with an opened event, without training."""
    model = load_model(warehouse.spark, model_path)
    issues = build_opened_issues(fact).withColumnRenamed(
        "resolution_hours", "actual_hours"
    )
    scored_df = predict_resolution(model, issues, "issue_id", "is_open", "actual_hours")
    return ModelRun(warehouse, "scored").publish(scored_df)


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    terms: int = MODEL_VOCAB_SIZE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Score the stored fact table's issues, first training and saving a model if none is given."""
    run = _create_run(spark, warehouse, "saved")
    if model_path is None:
        model_path = save_trained_model(read_issue_texts(spark, data_dir), run, terms)
    return score_issues(
        read_table(spark, data_dir, WIDE_FACT), model_path, run.warehouse
    )


def predict_from_archive(
    archive_path: str,
    warehouse: Warehouse,
    test_from: datetime,
    terms: int = MODEL_VOCAB_SIZE,
) -> DataFrame:
    """Load hourly archive files, train on issues opened before ``test_from`` and score all issues.

    The error is reported on the test split only.
    """
    spark = warehouse.spark
    run = ModelRun(warehouse, "archive")
    with loader.salvaged(archive_path, warehouse) as batch:
        loader.load_lines(batch.lines, warehouse, (WIDE_FACT, QUARANTINE))
    issues = _build_issue_dataset(warehouse.read(WIDE_FACT), warehouse).withColumn(
        "is_test", col("opening_recorded_at") >= instant(test_from)
    )
    train_df = issues.filter(~col("is_test")).dropna(subset="actual_hours")
    model, median = _fit_model_and_median(
        train_df, partial(fit_boosted, encoder=TfIdf(terms))
    )
    scored_df = predict_resolution(model, issues, "issue_id", "is_test", "actual_hours")
    _, predictions_df = run_concurrently(
        spark, partial(run.save, model), partial(run.publish, scored_df)
    )
    run.report_error(predictions_df.filter("is_test"), median)
    return predictions_df


def archive_to_predictions(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime = utc(2024, 12, 22),
    terms: int = MODEL_VOCAB_SIZE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the pipeline end to end: raw archive, wide fact, dataset, model, predictions, report."""
    archive_path = resolve_archive_path(spark, data_dir)
    return predict_from_archive(
        archive_path, warehouse or Warehouse.scratch(spark), test_from, terms
    )


def linear_baseline(
    spark: SparkSession, data_dir: str, cutoff: datetime = TEST_FROM
) -> DataFrame:
    """Fit a least-squares regression per tabular feature and evaluate on resolved test issues."""
    train_df, test_df = split_temporal_holdout(training_issues(spark, data_dir), cutoff)
    return baselines.single_feature_lines(
        train_df, test_df.dropna(subset="actual_hours")
    )


def repo_median_baseline(
    spark: SparkSession, data_dir: str, cutoff: datetime = TEST_FROM
) -> DataFrame:
    """Predict each test issue's resolution hours as its repository's historical median."""
    return baselines.repo_medians(
        *split_temporal_holdout(training_issues(spark, data_dir), cutoff)
    )


def ridge_text_baseline(
    spark: SparkSession, data_dir: str, cutoff: datetime = TEST_FROM
) -> DataFrame:
    """Predict log hours with ridge regression on binary indicators for the most common words."""
    return baselines.ridge_on_words(
        *split_temporal_holdout(read_issue_texts(spark, data_dir), cutoff)
    )


def least_absolute_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least absolute deviations regression on three count features of all resolved issues."""
    train_df = filter_resolved(training_issues(spark, data_dir))
    result = fit_least_absolute(
        train_df, ("num_assignees", "label_count", "comment_count")
    )
    return create_local_df(
        spark,
        [(result.issues, result.error, result.intercept, *result.weights)],
        "train_issues bigint, train_mae double, intercept double, "
        "per_assignee double, per_label double, per_comment double",
    )
