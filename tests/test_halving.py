"""Tests for successive halving against a full-budget grid search."""

import random
from dataclasses import replace

import numpy as np
import pytest

from issueclock.models import experiments
from issueclock.models.halving import successive_halving
from issueclock.models.learners import (
    BoostingParams,
    ModelVariant,
    feature_importance,
    fit_boosted,
    fit_boosted_variants,
    predict_resolution,
)
from issueclock.models.tfidf import TfIdf
from issueclock.operators.splits import split_temporal_holdout, filter_resolved
from issueclock.plans.inputs import training_issues
from tests.support.builders import make_issue, make_issues_df


def make_synthetic_issues(spark, ids, log_hours_fn):
    rng, rows = random.Random(ids[0]), []
    for issue_id in ids:
        a, b = rng.randrange(8), rng.randrange(8)
        hours = float(np.expm1(log_hours_fn(a, b)))
        rows.append(
            make_issue(issue_id, "title", hours, issue_comment_count=a, num_assignees=b)
        )
    return filter_resolved(make_issues_df(spark, rows)).coalesce(1)


def test_finds_best_grid_search_params_with_fewer_trees(spark, warehouse):
    train, validation = (
        make_synthetic_issues(spark, ids, lambda a, b: a * b / 12)
        for ids in (range(600), range(600, 900))
    )
    grid = [
        BoostingParams(max_depth=depth, learning_rate=rate, trees=6, min_leaf_rows=1)
        for depth in (1, 3)
        for rate in (0.05, 0.4)
    ]
    search = successive_halving(train, validation, TfIdf(), grid, budgets=(2, 4, 6))
    params_by_name = dict(zip("abcd", grid))
    ranking, _ = experiments.tune_boosted(
        train, validation, TfIdf(), warehouse, params_by_name
    )
    best = ranking.filter("rank = 1").first()
    final = search.ranking.filter("rung = 3").first()
    assert search.winner == params_by_name[best.config]
    assert final.validation_mae == pytest.approx(best.validation_mae)
    assert search.trees_fitted == 4 * 2 + 2 * 2 + 2
    expected_ranking = [
        (1, 1, 2),
        (1, 2, 2),
        (1, 3, 2),
        (1, 4, 2),
        (2, 1, 4),
        (2, 2, 4),
        (3, 1, 6),
    ]
    assert [row[:3] for row in search.ranking.collect()] == expected_ranking
    importances = dict(
        feature_importance(search.model, train)
        .select("feature", "importance")
        .collect()
    )
    assert importances["comment_count"] + importances["num_assignees"] == pytest.approx(
        1
    )


def test_stops_early_and_breaks_ties_by_smaller_params(spark):
    train = make_synthetic_issues(spark, range(300), lambda a, b: (a + b) / 3)
    validation = make_synthetic_issues(
        spark, range(300, 400), lambda a, b: (14 - a - b) / 3
    )
    smaller_params = BoostingParams(max_depth=1, min_leaf_rows=1)
    grid = [replace(smaller_params, min_leaf_rows=2), smaller_params]
    search = successive_halving(
        train, validation, TfIdf(), grid, budgets=(2, 50), patience=3
    )
    assert (search.winner, search.trees_fitted) == (
        replace(smaller_params, trees=1),
        2 + 4,
    )


def test_empty_train_or_validation_set_returns_empty_ranking(spark):
    issues = make_synthetic_issues(spark, range(5), lambda a, b: a)
    for train, validation in ((issues, issues.limit(0)), (issues.limit(0), issues)):
        search = successive_halving(train, validation, TfIdf())
        assert (search.ranking.count(), search.predictions.count(), search.model) == (
            0,
            0,
            None,
        )
    with pytest.raises(ValueError, match="rising"):
        successive_halving(issues, issues, TfIdf(), budgets=(4, 2))


def test_truncated_ensemble_matches_standalone_fit(spark):
    train = make_synthetic_issues(spark, range(200), lambda a, b: a * b / 12)
    short_params = BoostingParams(trees=2)
    encoded = TfIdf().fit(train).transform(train)
    variants = {
        "short": ModelVariant(short_params),
        "long": ModelVariant(replace(short_params, trees=3)),
    }
    shared_df = predict_resolution(
        fit_boosted_variants(encoded, variants)["short"], encoded
    )
    standalone_df = predict_resolution(fit_boosted(train, TfIdf(), short_params), train)
    assert shared_df.collect() == standalone_df.collect()
