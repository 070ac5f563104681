"""Test baselines that have no closed-form SQL equivalent against brute-force solutions."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from issueclock.functions.times import utc
from issueclock.models import least_absolute
from issueclock.models.least_absolute import fit_least_absolute
from issueclock.operators.splits import split_temporal_holdout, filter_resolved
from issueclock.plans import training
from issueclock.plans.shared_sql import ISSUES_CTE
from tests.support.builders import make_issue, make_issues_df
from tests.support.compare import collect_by_key, run_sql

COUNT_FEATURES = ("num_assignees", "comment_count")


@pytest.mark.parametrize("folder", ["sample_dir", "hostile_dir"])
def test_ridge_matches_normal_equations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = f"""
        WITH {ISSUES_CTE}
        SELECT issue_id, list_distinct(tokens) AS words, hours,
            hours IS NOT NULL AND closed < TIMESTAMP '2023-10-01' AS trains,
            created >= TIMESTAMP '2023-10-01' AS is_scored
        FROM issues
    """
    issues = run_sql(query, data_dir)[1]
    train_rows, test_rows = (
        [row for row in issues if row[flag]] for flag in ("trains", "is_scored")
    )
    doc_freq = Counter(word for row in train_rows for word in row["words"])
    vocabulary = sorted(doc_freq, key=lambda word: (-doc_freq[word], word))[:256]

    def build_design_matrix(rows):
        return np.array(
            [[1.0, *(word in row["words"] for word in vocabulary)] for row in rows]
        )

    x = build_design_matrix(train_rows)
    y = np.log1p([row["hours"] for row in train_rows])
    penalty = np.diag([0, *[0.01] * len(vocabulary)])
    weights = np.linalg.solve(x.T @ x / len(x) + penalty, x.T @ y / len(x))

    predictions = collect_by_key(
        training.ridge_text_baseline(spark, data_dir), "issue_id"
    )
    assert len(predictions) == len(test_rows)
    for row, features in zip(test_rows, build_design_matrix(test_rows)):
        prediction = predictions[row["issue_id"]]
        assert prediction["known_terms"] == features.sum() - 1
        assert prediction["predicted_log_hours"] == pytest.approx(
            features @ weights, 1e-9
        )


def brute_force_min_error(x, y):
    """Return the minimum MAE by exhaustive search; some optimal fit interpolates rank(x) points."""
    subsets = map(list, itertools.combinations(range(len(x)), np.linalg.matrix_rank(x)))
    return min(
        np.abs(y - x @ np.linalg.lstsq(x[rows], y[rows])[0]).mean() for rows in subsets
    )


def random_issues(seed, size):
    rng = random.Random(seed)
    return [
        (
            rng.randrange(3),
            rng.choice([0, 0, 1, 50]),
            round(rng.lognormvariate(3, 2), 2),
        )
        for _ in range(size)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        random_issues(1, 30),
        random_issues(2, 5),
        [(1, 2, 7.0)],
        [(n, 0, 0.0) for n in range(4)],
        [
            (n, 2 * n, hours)
            for n, hours in enumerate([1.0, 24.0, 24.0, 24.0, 9000.0, 3.0])
        ],
        [
            (n % 3, n % 4, 5.0 + 2 * (n % 3) + (1000 if n == 7 else 0))
            for n in range(20)
        ],
    ],
    ids=["long tail", "few", "one", "all zero", "collinear", "one outlier"],
)
def test_least_absolute_fit_is_near_optimal(spark, rows):
    issues = (
        make_issue(
            n, "", hours, num_assignees=assignees or None, issue_comment_count=comments
        )
        for n, (assignees, comments, hours) in enumerate(rows)
    )
    fit = fit_least_absolute(
        filter_resolved(make_issues_df(spark, issues)), COUNT_FEATURES
    )
    x = np.array([[1, *row[:2]] for row in rows], float)
    y = np.array([row[2] for row in rows])
    mae = np.abs(y - x @ [fit.intercept, *fit.weights]).mean()
    assert (fit.issues, fit.error) == (len(rows), pytest.approx(mae, abs=1e-9))
    assert mae <= brute_force_min_error(x, y) * 1.001 + 1e-8


def test_least_absolute_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(least_absolute, "MAX_PASSES", 1)
    train_df = filter_resolved(
        make_issues_df(
            spark, (make_issue(n, "", n**3, num_assignees=n) for n in range(9))
        )
    )
    with pytest.raises(least_absolute.NotConvergedError):
        fit_least_absolute(train_df, COUNT_FEATURES)


def test_least_absolute_job(spark, sample_dir, empty_dir):
    query = f"""
        WITH {ISSUES_CTE}
        SELECT 1 AS one, coalesce(num_assignees, 0) AS assignees, label_count,
            coalesce(issue_comment_count, 0) AS comments, hours
        FROM issues WHERE hours IS NOT NULL
    """
    rows = np.array(
        [list(row.values()) for row in run_sql(query, sample_dir)[1]], float
    )
    x, y = rows[:, :4], rows[:, 4]
    irls_coefficients = np.zeros(4)
    for _ in range(500):
        sqrt_weights = np.maximum(np.abs(y - x @ irls_coefficients), 1e-6) ** -0.5
        irls_coefficients = np.linalg.lstsq(
            x * sqrt_weights[:, None], y * sqrt_weights
        )[0]

    num_issues, mae, *coefficients = training.least_absolute_baseline(
        spark, sample_dir
    ).first()
    assert (num_issues, mae) == (
        len(y),
        pytest.approx(np.abs(y - x @ coefficients).mean()),
    )
    assert mae <= np.abs(y - x @ irls_coefficients).mean() * 1.001
    assert tuple(training.least_absolute_baseline(spark, empty_dir).first()) == (
        0,
        *[None] * 5,
    )
