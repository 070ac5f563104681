"""Test histogram-based gradient boosting against MLlib's GBTRegressor on the same data."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql.functions import col, lit

from issueclock.models import boosting, learners
from issueclock.models.bins import Bins, packed_blocks
from issueclock.models.halving import successive_halving
from issueclock.models.learners import (
    BoostingParams,
    ModelVariant,
    fit_boosted,
    predict_resolution,
)
from issueclock.models.preparation import FeatureAssembler
from issueclock.models.runs import load_model
from issueclock.models.stage import set_slot_names, text_slot_names
from issueclock.models.tfidf import TfIdf
from issueclock.operators.splits import filter_resolved
from issueclock.schemas import LIVE_PREDICTIONS
from issueclock.streaming.consumers import score_openings
from issueclock.streaming.replay import replay_rows
from tests.support.builders import make_issue, make_issues_df

SETTINGS = BoostingParams(max_depth=3, trees=3, min_leaf_rows=25)


def make_text_issues(spark, ids):
    """Build issues whose durations depend on words and counts, with noise to avoid tied splits."""
    rng, rows = random.Random(ids[0]), []
    for issue_id in ids:
        words, comments = rng.choices(range(30), k=6), rng.randrange(60)
        hours = float(
            np.expm1(sum(word % 5 for word in words) / 5 + comments / 40 + rng.random())
        )
        title = " ".join(f"w{word}" for word in words)
        counts = {"issue_comment_count": comments, "num_assignees": rng.randrange(3)}
        rows.append(make_issue(issue_id, title, hours, **counts))
    return filter_resolved(make_issues_df(spark, rows))


def predict_hours_by_issue(model, issues_df):
    return dict(predict_resolution(model, issues_df, "issue_id").collect())


@pytest.fixture
def as_if_large(monkeypatch):
    """Return a callable that forces binned training at any input size and makes MLlib fits fail."""

    def force_binned_training():
        monkeypatch.setattr(boosting, "MIN_CELLS", 0)
        monkeypatch.setattr(learners, "MIN_CELLS_PER_TASK", 1)
        for estimator_cls in (GBTRegressor, DecisionTreeRegressor):
            monkeypatch.setattr(estimator_cls, "fit", None)

    return force_binned_training


def test_bin_upper_bounds_are_inclusive():
    thresholds = [[], [-1.0, 0.5], list(np.arange(31.0)), [-3.0], [0.0, 1.0, 2.0, 3.0]]
    bins = Bins(thresholds)
    values = np.arange(-4, 33, 0.5)
    for feature, feature_thresholds in enumerate(thresholds):
        bin_indices = (
            bins.find(np.full(len(values), feature), values) - bins.bounds[feature]
        )
        assert (
            bin_indices.tolist() == np.searchsorted(feature_thresholds, values).tolist()
        )


def test_binned_successive_halving_matches_mllib(spark, as_if_large):
    train_df = make_text_issues(spark, range(800))
    validation_df = make_text_issues(spark, range(800, 1_000))
    grid = [
        replace(SETTINGS, max_depth=d, learning_rate=r)
        for d in (2, 3)
        for r in (0.2, 1.0)
    ]
    expected = successive_halving(
        train_df, validation_df, TfIdf(), grid, (2, 4), patience=1
    )
    as_if_large()
    actual = successive_halving(
        train_df, validation_df, TfIdf(), grid, (2, 4), patience=1
    )
    assert (actual.winner, actual.trees_fitted) == (
        expected.winner,
        expected.trees_fitted,
    )
    assert np.array(actual.ranking.collect()) == pytest.approx(
        np.array(expected.ranking.collect())
    )
    assert predict_hours_by_issue(actual.model, validation_df) == pytest.approx(
        predict_hours_by_issue(expected.model, validation_df)
    )


def test_jointly_trained_variants_match_mllib_and_save_their_params(
    spark, as_if_large, tmp_path
):
    train_df = make_text_issues(spark, range(800))
    encoded_df = TfIdf().fit(train_df).transform(train_df)
    variants = {
        "plain": ModelVariant(SETTINGS),
        "slow": ModelVariant(BoostingParams(2, 0.1, 2, min_gain=0.02)),
    }
    expected = learners.fit_boosted_variants(encoded_df, variants)
    as_if_large()
    actual = learners.fit_boosted_variants(encoded_df, variants)
    for name in variants:
        assert predict_hours_by_issue(actual[name], encoded_df) == pytest.approx(
            predict_hours_by_issue(expected[name], encoded_df)
        )
    actual["slow"].save(str(tmp_path / "model"))
    loaded = load_model(spark, str(tmp_path / "model")).stages[1]
    assert (loaded.getMaxDepth(), loaded.getStepSize(), loaded.getNumTrees) == (
        2,
        0.1,
        2,
    )


@pytest.mark.parametrize("filled", [0.2, 0.9])
def test_feature_subsampling_on_embeddings_matches_mllib(spark, as_if_large, filled):
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(12_000, 12)) * (rng.random((12_000, 1)) < filled)
    hours = np.expm1(np.abs(embeddings @ rng.normal(size=12)) / 3 + rng.random(12_000))
    table = pa.table(
        {"issue_id": range(12_000), "actual_hours": hours, "v": list(embeddings)}
    )
    vectors_df = spark.createDataFrame(table).withColumn("v", array_to_vector("v"))
    train_df = FeatureAssembler((), ["v"]).transform(
        set_slot_names(vectors_df, "v", text_slot_names(12))
    )
    estimator = learners.LogHoursGBTRegressor(
        replace(SETTINGS, trees=2, feature_share=0.5)
    )
    train_df = estimator.rows(train_df)
    expected = estimator.fit_rows(train_df)
    as_if_large()
    actual = estimator.fit_rows(train_df)
    predictions = [
        m.transform(train_df).select("prediction").toArrow()[0]
        for m in (actual, expected)
    ]
    assert np.allclose(*predictions, rtol=0, atol=1e-8)
    assert np.allclose(
        actual.featureImportances.toArray(), expected.featureImportances.toArray()
    )


def test_variant_can_exclude_features_from_shared_training_data(spark, as_if_large):
    train_df = make_text_issues(spark, range(800))
    encoded_df = TfIdf().fit(train_df).transform(train_df)
    params = replace(SETTINGS, trees=2)
    variants = {
        "all": ModelVariant(params),
        "less": ModelVariant(params, ("comment_count", "num_assignees")),
    }
    expected = learners.fit_boosted_variants(encoded_df, variants)
    as_if_large()
    actual = learners.fit_boosted_variants(encoded_df, variants)
    assert predict_hours_by_issue(actual["less"], encoded_df) != predict_hours_by_issue(
        actual["all"], encoded_df
    )
    assert predict_hours_by_issue(actual["less"], encoded_df) == pytest.approx(
        predict_hours_by_issue(expected["less"], encoded_df)
    )


def test_packed_block_size_scales_with_nonzeros_not_vocabulary_size():
    indices = pa.array(
        [[row % 5_000, 5_000 + row % 7] for row in range(20_000)], pa.list_(pa.int32())
    )
    batch = {
        "indices": indices,
        "values": [[1.0, 2.0]] * 20_000,
        "label": np.ones(20_000),
    }
    (packed,) = packed_blocks([pa.record_batch(batch)], Bins([[0.5]] * 6_000))
    assert packed["size"].to_pylist() == [20_000]
    assert len(packed["block"][0].as_py()) < 20_000 * 16


def test_binned_model_supports_streaming_inference(spark, as_if_large, warehouse):
    train_df = make_text_issues(spark, range(800))
    expected = predict_hours_by_issue(
        fit_boosted(train_df, TfIdf(), SETTINGS), train_df
    )
    as_if_large()
    model = fit_boosted(train_df, TfIdf(), SETTINGS)
    opened_events_df = train_df.withColumns(
        {"event_id": col("issue_id"), "action": lit("opened")}
    )
    replay_rows(
        [opened_events_df],
        lambda events_df: score_openings(events_df, model, warehouse),
    )
    predictions_df = warehouse.read(LIVE_PREDICTIONS).select(
        "issue_id", "predicted_hours"
    )
    assert dict(predictions_df.collect()) == pytest.approx(expected)
