"""Tests for the concordance index against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from issueclock.operators import concordance as module
from issueclock.operators.concordance import concordance, count_weighted_inversions
from tests.support.compare import collect_by_key

SCHEMA = "model string, hours double, score double, is_open boolean"


def concordance_by_model(df):
    result = concordance(df, ["model"], col("hours"), col("score"), col("is_open"))
    return {
        model: tuple(row.values())[1:]
        for model, row in collect_by_key(result, "model").items()
    }


def brute_force_concordance(hours, score, is_open):
    survives_longer = (hours[:, None] < hours) | ((hours[:, None] == hours) & is_open)
    comparable = ~is_open[:, None] & survives_longer
    concordant, discordant, tied = (
        (comparable & compare(score[:, None], score)).sum()
        for compare in (np.less, np.greater, np.equal)
    )
    c_index = pytest.approx((concordant + tied / 2) / comparable.sum())
    return len(hours), comparable.sum(), discordant, tied, c_index


@given(st.lists(st.tuples(*[st.integers(0, 9)] * 3), max_size=40))
def test_weighted_inversions_match_brute_force(points):
    expected = sum(
        first[1] * second[2]
        for i, first in enumerate(points)
        for second in points[i:]
        if first[0] > second[0]
    )
    assert (
        count_weighted_inversions(*np.array(points, np.int64).reshape(-1, 3).T)
        == expected
    )


@pytest.mark.parametrize("session, stripe", [("spark", 65_536), ("strained_spark", 1)])
def test_matches_brute_force_with_ties_censoring_and_skew(
    request, monkeypatch, session, stripe
):
    monkeypatch.setattr(module, "STRIPE_POINTS", stripe)
    rng, count = np.random.default_rng(1), 3_000
    models = rng.choice(np.array(["large", "small", None]), count, p=[0.8, 0.1, 0.1])
    hours = rng.integers(0, 200, count).astype(float)
    score = (hours + rng.normal(0, 60, count)).round()
    is_open = rng.random(count) < 0.3
    hours[::3], score[::3] = 100.0, 90.0
    table = pa.table(
        {"model": models, "hours": hours, "score": score, "is_open": is_open}
    )
    assert concordance_by_model(
        request.getfixturevalue(session).createDataFrame(table)
    ) == {
        model: brute_force_concordance(
            *(values[models == model] for values in (hours, score, is_open))
        )
        for model in set(models)
    }


def test_worked_example_and_groups_without_comparable_pairs(spark):
    # The issue closed at hour 1 precedes three others. The one closed at hour 2 precedes the
    # issue censored at hour 2.
    example_rows = [
        (1.0, 5.0, False),
        (2.0, 5.0, False),
        (2.0, 4.0, True),
        (1.5, 9.0, True),
    ]
    invalid_rows = [(None, 1.0, False), (1.0, float("nan"), False), (1.0, 1.0, None)]
    rows = [("worked", *row) for row in example_rows + invalid_rows]
    rows += [
        ("open", 1.0, 1.0, True),
        ("open", 2.0, 2.0, True),
        *[("same", 3.0, 1.0, False)] * 2,
    ]
    assert concordance_by_model(spark.createDataFrame(rows, SCHEMA)) == {
        "worked": (4, 4, 2, 1, 0.375),
        "open": (2, 0, 0, 0, None),
        "same": (2, 0, 0, 0, None),
    }


def test_twenty_billion_pairs_are_counted_exactly(spark):
    count = 200_000
    df = spark.range(count).selectExpr(
        "'m' model", "id hours", "-id score", "false is_open"
    )
    pairs = count * (count - 1) // 2
    assert concordance_by_model(df) == {"m": (count, pairs, pairs, 0, 0.0)}
