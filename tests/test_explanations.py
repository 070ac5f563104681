"""Tests for Shapley values against brute-force subset enumeration, and for supported models."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline

from issueclock.models import learners
from issueclock.models.explanations import explain_predictions
from issueclock.models.learners import (
    LogHoursGBTRegressor,
    BoostingParams,
    HoursPostprocessor,
    UnexplainableModelError,
)
from issueclock.models.preparation import FeatureAssembler
from issueclock.models.tfidf import TfIdf
from issueclock.operators.splits import filter_resolved
from issueclock.plans import training
from tests.support import scores
from tests.support.builders import make_issue, make_issues_df
from tests.support.compare import assert_matches_sql, collect_by_key
from tests.test_models import TEST_ISSUES_SQL, FAST_BOOSTING

FEATURE_NAMES = ["a", "b", "c", "d", "constant"]


def expected_value(nodes, node_id, row, subset, node_samples):
    """Return a tree's expected prediction when only the features in ``subset`` are known.

    ``node_samples`` holds the training rows that reach the node.
    """
    node = nodes[node_id]
    if node["leftChild"] < 0:
        return node["prediction"]
    feature, (threshold,), _ = node["split"].values()
    goes_left = node_samples[:, feature] <= threshold
    left_weight = (
        float(row[feature] <= threshold) if feature in subset else goes_left.mean()
    )
    left = expected_value(
        nodes, node["leftChild"], row, subset, node_samples[goes_left]
    )
    right = expected_value(
        nodes, node["rightChild"], row, subset, node_samples[~goes_left]
    )
    return left_weight * left + (1 - left_weight) * right


def brute_force_shapley(trees, weights, row, train):
    num_features, values = len(row), {}
    for subset in (
        frozenset(c)
        for n in range(num_features + 1)
        for c in combinations(range(num_features), n)
    ):
        values[subset] = np.dot(
            [expected_value(t, 0, row, subset, train) for t in trees], weights
        )
    return [
        sum(
            (values[subset | {feature}] - values[subset])
            / (num_features * math.comb(num_features - 1, len(subset)))
            for subset in values
            if feature not in subset
        )
        for feature in range(num_features)
    ]


def fit_numeric_model(train, settings):
    stages = [
        FeatureAssembler(FEATURE_NAMES, ()),
        LogHoursGBTRegressor(settings),
        HoursPostprocessor(),
    ]
    return Pipeline(stages=stages).fit(train)


def test_contributions_match_brute_force_shapley(spark, tmp_path):
    rng = np.random.default_rng(5)
    inputs = np.column_stack([rng.integers(0, 6, (400, 4)), np.ones(400)])
    a, b, c, d, _ = inputs.T
    table = pd.DataFrame(inputs, columns=FEATURE_NAMES).assign(issue_id=range(400))
    train = spark.createDataFrame(
        table.assign(actual_hours=a * b + (c - 2) ** 2 * (d > 1))
    )
    model = fit_numeric_model(
        train, BoostingParams(max_depth=5, trees=3, min_leaf_rows=2)
    )
    model.stages[1].save(str(tmp_path / "trees"))
    trees = [{}, {}, {}]
    for record in pq.read_table(tmp_path / "trees" / "data").to_pylist():
        trees[record["treeID"]][record["nodeData"]["id"]] = record["nodeData"]

    explanations = (
        explain_predictions(model, train, "issue_id").orderBy("issue_id").toPandas()
    )
    totals = explanations.base_value + explanations.contributions.map(sum)
    assert totals.tolist() == pytest.approx(explanations.predicted_log_hours.tolist())
    assert explanations.base_value[0] == pytest.approx(
        explanations.predicted_log_hours.mean()
    )

    # Adding 0.5 puts values exactly on the trees' split thresholds.
    test_inputs = np.vstack([inputs[:4], inputs[4:7] + 0.5, [[-9, 99, -9, 99, 0]]])
    test_df = spark.createDataFrame(pd.DataFrame(test_inputs, columns=FEATURE_NAMES))
    for row in explain_predictions(model, test_df, *FEATURE_NAMES).collect():
        expected = brute_force_shapley(
            trees, model.stages[1].treeWeights, row[:5], inputs
        )
        assert row.contributions == pytest.approx(expected, abs=1e-10)
        assert row.contributions[-1] == 0


def test_trees_without_splits_return_only_base_value(spark):
    columns = ["issue_id", "actual_hours", *FEATURE_NAMES]
    train = spark.createDataFrame([(n, 3.0, n, 0, 0, 0, 0) for n in range(4)], columns)
    row = explain_predictions(fit_numeric_model(train, FAST_BOOSTING), train).first()
    assert row.base_value == pytest.approx(math.log(4)) and row.contributions == [0] * 5


def test_text_features_dominate_contributions_on_test_split(
    spark, sample_dir, warehouse
):
    result_df = training.explain_issue_predictions(
        spark, sample_dir, warehouse=warehouse
    )
    assert_matches_sql(
        result_df.select("issue_id", "actual_hours"), TEST_ISSUES_SQL, sample_dir
    )
    explanations = result_df.toPandas()
    contributions = np.stack(explanations.contributions)
    predicted = explanations.predicted_log_hours
    assert (
        explanations.base_value + contributions.sum(axis=1)
    ).tolist() == pytest.approx(predicted.tolist())
    assert scores.rank_correlation(explanations.assign(predicted_hours=predicted)) > 0.5
    assert np.abs(contributions[:, :50]).sum() > np.abs(contributions[:, 50:]).sum()
    report = pd.DataFrame(scores.run_report(warehouse))
    assert report.mean_absolute.tolist() == pytest.approx(
        np.abs(contributions).mean(axis=0).tolist()
    )
    assert report.feature[[0, 50, 56]].tolist() == [
        "text_0",
        "comment_count",
        "has_milestone",
    ]


@pytest.fixture(scope="module")
def few_issues(spark):
    rows = [
        make_issue(n, ["typo", "slow", "crash"][n % 3], [1, 50, 900][n % 3])
        for n in range(30)
    ]
    return filter_resolved(make_issues_df(spark, rows)).coalesce(1)


def test_saved_raw_text_model_reports_word_contributions(
    spark, few_issues, hostile_dir, warehouse
):
    path = warehouse.path("model")
    learners.fit_raw_text(few_issues, FAST_BOOSTING).save(path)
    training.explain_issue_predictions(
        spark, hostile_dir, model_path=path, warehouse=warehouse
    )
    used_features = {
        row["feature"]
        for row in scores.run_report(warehouse)
        if row["mean_absolute"] > 1e-9
    }
    assert used_features and used_features <= {"word:typo", "word:slow", "word:crash"}


def test_untrained_model_returns_nulls(few_issues):
    model = learners.fit_boosted(few_issues.limit(0), TfIdf())
    assert set(explain_predictions(model, few_issues).collect()) == {(None, None, None)}


def test_classifiers_support_feature_importance_but_not_explanations(few_issues):
    model = learners.fit_boosted_classes(few_issues, TfIdf(), FAST_BOOSTING)
    importances = collect_by_key(
        learners.feature_importance(model, few_issues), "feature"
    )
    for word in ("typo", "crash"):
        assert importances[f"word:{word}"]["importance"] == pytest.approx(0.5)
    with pytest.raises(UnexplainableModelError, match="hours"):
        explain_predictions(model, few_issues)


@pytest.mark.parametrize(
    "fit",
    [
        learners.fit_baseline,
        lambda train: learners.fit_fusion_network(
            train, TfIdf().fit(train), iterations=1
        ),
    ],
)
def test_unsupported_models_raise_error(few_issues, fit):
    model = fit(few_issues)
    for explain in (learners.feature_importance, explain_predictions):
        with pytest.raises(UnexplainableModelError, match="only boosted trees"):
            explain(model, few_issues)
