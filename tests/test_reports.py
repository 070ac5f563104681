"""Test lifecycle rules with worked examples and check the accuracy of approximate reports."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, when

from issueclock.functions.times import utc
from issueclock.operators import activity, lifecycle, metrics, resolution, splits
from issueclock.plans import reports
from issueclock.plans.shared_sql import FACT_CTES
from tests.support.builders import (
    at,
    make_event,
    make_fact_df,
    make_issue,
    make_issues_df,
)
from tests.support.compare import collect_by_key, run_sql


def test_resolution_uses_latest_state(spark):
    fact = make_fact_df(
        spark,
        *(
            make_event(1, 1, "opened", 0),
            make_event(2, 1, "closed", 1),
            make_event(3, 1, "reopened", 2),
        ),
        *(make_event(5, 2, "closed", 24), make_event(4, 2, "reopened", 24)),
        *(
            make_event(6, 3, "closed", 2),
            make_event(7, 3, "reopened", 3),
            make_event(8, 3, "closed", 168),
        ),
        make_event(9, 4, "closed", -1),
        make_event(10, 5, "opened", 1, issue_state="closed", issue_closed_at=at(0)),
    )
    outcomes = {
        issue_id: (row["is_open"], row["resolution_hours"], row["resolution_class"])
        for issue_id, row in collect_by_key(
            lifecycle.resolution_time(fact), "issue_id"
        ).items()
    }
    assert outcomes == {
        1: (True, None, None),
        2: (False, 24, 1),
        3: (False, 168, 2),
        4: (False, None, None),
        5: (False, 0, 0),
    }


def test_as_of_state_uses_only_events_strictly_before_cutoff(spark):
    fact = make_fact_df(
        spark, make_event(1, 1, "opened", 0), make_event(2, 1, "closed", 5)
    )
    states = (
        lifecycle.issue_state_as_of(fact, [at(6), at(0), at(5)])
        .orderBy("as_of")
        .collect()
    )
    assert [(row.issue_state, row.open_hours) for row in states] == [
        ("open", 5),
        ("closed", None),
    ]


def test_open_issues_stay_at_risk_until_censored(spark):
    fact = make_fact_df(
        spark,
        *(make_event(issue_id, issue_id, "opened", 0) for issue_id in range(4)),
        make_event(4, 0, "closed", 1),
        make_event(5, 1, "closed", 50),
    )
    curve = (
        resolution.survival_curves(fact).orderBy("age_days").drop("author_association")
    )
    assert list(map(tuple, curve.collect())) == [
        (0, 4, 1, 0, 0.75),
        (2, 3, 1, 2, pytest.approx(0.5)),
    ]


def test_macro_f1_weights_classes_equally(spark):
    pairs = [(1.0, 1.0)] * 3 + [(30.0, 1.0), (None, 500.0), (500.0, math.nan)]
    scored = spark.createDataFrame(pairs, "actual_hours double, predicted_hours double")
    scores = metrics.macro_f1(scored).first()
    assert (scores.scored, scores.f1_1, scores.f1_2) == (4, 0, None)
    assert scores.macro_f1 == pytest.approx(3 / 7)


def test_splits_respect_weights_seed_and_cutoffs(spark):
    issues = make_issues_df(
        spark, (make_issue(n, "", 100, repo_id=n // 2) for n in range(400))
    )
    seed1_splits, seed2_splits = (
        collect_by_key(splits.split_by_repo(issues, (1, 0, 1), seed), "issue_id")
        for seed in (1, 2)
    )
    assert {row["split"] for row in seed1_splits.values()} == {"train", "test"}
    assert all(
        seed1_splits[n]["split"] == seed1_splits[n + 1]["split"]
        for n in range(0, 400, 2)
    )
    assert seed1_splits != seed2_splits

    time_split = splits.split_by_time(issues, utc(2023, 3, 1), utc(2023, 3, 8)).first()
    assert (time_split.split, time_split.target_hidden, time_split.target_hours) == (
        "validation",
        True,
        None,
    )
    with pytest.raises(ValueError, match="validation period"):
        splits.split_by_time(issues, utc(2023, 3, 8), utc(2023, 3, 1))


def assert_within_tolerance(estimate, exact):
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


@pytest.mark.parametrize("folder", ["large_sample_dir", "hostile_dir", "empty_dir"])
def test_approx_active_counts_are_within_tolerance(strained_spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    users_by_day = defaultdict(set)
    issues_by_day = defaultdict(set)
    for row in run_sql(f"WITH {FACT_CTES} SELECT * FROM events", data_dir)[1]:
        users_by_day[row["event_created_at"].date()] |= {row["user_id"]} - {None}
        issues_by_day[row["event_created_at"].date()].add(row["issue_id"])

    estimates = collect_by_key(
        reports.approx_active_counts(strained_spark, data_dir), "event_date"
    )
    assert set(estimates) == set(issues_by_day)
    for day, row in estimates.items():
        users_7d = set().union(
            *(users_by_day[day - timedelta(days=offset)] for offset in range(7))
        )
        assert_within_tolerance(row["active_users"], len(users_by_day[day]))
        assert_within_tolerance(row["active_issues"], len(issues_by_day[day]))
        assert_within_tolerance(row["users_7d"], len(users_7d))


def test_active_counts_handle_high_cardinality_and_zero_users(spark):
    has_user = col("id") > 0
    fact = spark.range(500_001).select(
        when(has_user, col("id")).alias("user_id"),
        col("id").alias("issue_id"),
        when(has_user, at(24)).otherwise(at(0)).alias("event_created_at"),
    )
    idle_day, busy_day = activity.active_counts(fact).orderBy("event_date").collect()
    assert (idle_day.active_users, idle_day.active_issues, idle_day.users_7d) == (
        0,
        1,
        0,
    )
    assert_within_tolerance(busy_day.users_7d, 500_000)


@pytest.mark.parametrize("folder", ["large_sample_dir", "hostile_dir", "empty_dir"])
def test_approx_percentiles_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = f"""
        WITH {FACT_CTES}
        SELECT org_id, list(hours ORDER BY hours) AS hours FROM latest WHERE hours >= 0 GROUP BY 1
    """
    hours_by_org = {row["org_id"]: row["hours"] for row in run_sql(query, data_dir)[1]}
    estimates = collect_by_key(
        reports.approx_resolution_percentiles(spark, data_dir), "org_id"
    )
    assert set(estimates) == set(hours_by_org)
    for org_id, hours in hours_by_org.items():
        count = len(hours)
        tolerance = math.ceil(len(hours) / 200)
        assert estimates[org_id]["resolved_issues"] == count
        for percentile in (50, 90, 99):
            rank = math.ceil(percentile * count / 100)
            lower = hours[max(rank - tolerance, 1) - 1]
            upper = hours[min(rank + tolerance, count) - 1]
            assert lower <= estimates[org_id][f"p{percentile}_hours"] <= upper
