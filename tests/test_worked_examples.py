"""Test each job on a small input, with expected results computed by hand from its definition."""

import math
from datetime import date, timedelta

import pytest

from issueclock.functions.times import utc
from issueclock.plans import evaluation, features, loading, reports, training
from tests.support.builders import START, at, make_event, event_line, iso, make_issue
from tests.support.compare import collect_records
from tests.support.hostile import write_tables

MARCH = utc(2023, 3, 6)
NOVEMBER = utc(2023, 11, 6)


@pytest.fixture
def check(spark, tmp_path):
    """Run a job on the given tables and compare its output with ``expected``, ignoring order."""

    def assert_job_output(job, expected, columns=None, **tables):
        result_df = job(spark, write_tables(tmp_path, tables))
        rows = [
            tuple(row.values())
            for row in collect_records(result_df.select(columns or result_df.columns))
        ]
        assert len(rows) == len(expected)
        for row in expected:
            assert any(
                all(map(values_match, row, actual_row)) for actual_row in rows
            ), f"{row} not in {rows}"

    def values_match(expected, actual):
        return actual == (
            pytest.approx(expected) if isinstance(expected, float) else expected
        )

    return assert_job_output


def moment(hours):
    return at(hours).replace(tzinfo=None)


def make_labels(*names):
    return [{"name": name} for name in names]


def test_org_resolution_report(check):
    def make_closed_line(
        event_id, issue_id, closed_hour, event_hour=20, action="closed", **fields
    ):
        closed_issue = {
            "id": issue_id,
            "state": "closed",
            "closed_at": iso(at(closed_hour)),
        }
        return event_line(event_id, action, event_hour, closed_issue, **fields)

    lines = [
        make_closed_line(1, 1, 2),
        make_closed_line(1, 1, 3),
        make_closed_line(2, 2, 6, action="reopened"),
        make_closed_line(3, 3, 9),
        event_line(4, "reopened", 20, {"id": 3}, org={"id": 3, "login": "renamed"}),
        make_closed_line(5, 4, -1, event_hour=1),
        make_closed_line(6, 5, 0.5, org=None),
    ]
    check(
        reports.org_resolution_report,
        [(3, "renamed", 2, 4.5), (None, None, 1, 0.5)],
        archive_lines=[
            {"file_name": "2024-12-01-0.json.gz", "line": line} for line in lines
        ],
    )


def test_redelivered_events(check):
    original_line = event_line(1, issue={"updated_at": iso(at(9))})
    deliveries = [
        (0, original_line),
        (0, original_line),
        (1, event_line(1, hour=1, id=1, issue={"updated_at": "unreadable"})),
        (0, event_line(2, "created", issue={"updated_at": iso(at(3))})),
        (0, event_line(2, issue={"updated_at": iso(at(2))})),
        (0, event_line(3)),
        (1, event_line(3, "labeled")),
    ]
    lines = [
        {"file_name": f"2024-12-01-{h}.json.gz", "line": line} for h, line in deliveries
    ]
    expected = [(1, 3, 2, 2, moment(1), None), (2, 2, 1, 2, moment(0), moment(3))]
    check(loading.redelivered_events, expected, archive_lines=lines)


# Issue 1 closes and reopens within a second, then closes twice more. Issue 2 has no "opened" event.
HISTORY = [
    make_event(
        1,
        1,
        "opened",
        0,
        issue_title="first",
        issue_comment_count=1,
        labels=make_labels("Bug", "a"),
    ),
    *[
        make_event(
            2,
            1,
            "closed",
            2,
            user_id=7,
            issue_creator={"id": 7},
            issue_state_reason="done",
        )
    ]
    * 2,
    make_event(3, 1, "reopened", 2),
    make_event(4, 1, "closed", 26, user_id=8, issue_creator={"id": 7}),
    make_event(
        5,
        1,
        "closed",
        30,
        issue_comment_count=4,
        labels=make_labels("bug", " a", None),
        org_id=3,
    ),
    make_event(
        6, 2, "closed", 1, issue_state="open", issue_created_at=at(5), user_id=7
    ),
    make_event(7, 3, "opened", 50, issue_state=None, issue_created_at=None),
]


def test_latest_issue_state(check):
    check(
        reports.latest_issue_state,
        [(1, 5, "closed", None, "closed", 5, 1), (2, 6, "closed", None, "open", 1, 0)],
        "issue_id event_id action issue_title issue_state event_count reopen_count".split(),
        fct_issue_event=HISTORY[:-1],
    )


def test_issue_state_spans(check):
    expected = [
        (1, 1, "open", moment(0), moment(2), 1, 2.0),
        (1, 2, "closed", moment(2), moment(2), 1, 0.0),
        (1, 3, "open", moment(2), moment(26), 1, 24.0),
        (1, 4, "closed", moment(26), None, 2, None),
        (2, 1, "open", moment(1), None, 1, None),
        (3, 1, None, moment(50), None, 1, None),
    ]
    check(reports.issue_state_spans, expected, fct_issue_event=HISTORY)


def test_snapshot_drift(check):
    expected = [(1, True, False, True, False, 3, None, [" a"], ["a"])]
    check(reports.snapshot_drift, expected, fct_issue_event=HISTORY)


def test_repo_daily_backlog(check):
    expected = [
        (5, date(2024, 12, 1), 1, 2, 1, 2),
        (5, date(2024, 12, 2), 0, 2, 0, 1),
        (None, date(2024, 12, 3), 1, 0, 0, 0),
    ]
    dim_issue = [
        {"id": 1, "repo_id": 5},
        {"id": 1, "repo_id": 5},
        {"id": 2, "repo_id": 5},
    ]
    check(
        reports.repo_daily_backlog,
        expected,
        fct_issue_event=HISTORY,
        dim_issue=dim_issue,
    )


def test_reopen_report(check):
    expected = [
        ("done", "author", 1, 1, 1.0, 0.0),
        (None, "other", 1, 0, 0.0, None),
        (None, "unknown", 2, 0, 0.0, None),
    ]
    check(reports.reopen_report, expected, fct_issue_event=HISTORY)


def test_fact_quality_report(check):
    expected = [
        ("repeated_row", 1, 1),
        ("missing_created_at", 1, 1),
        ("closed_without_time", 0, 0),
        ("closed_before_created", 1, 1),
        ("state_mismatch", 2, 2),
        ("repeated_action", 1, 1),
        ("never_opened", 1, 1),
    ]
    check(reports.fact_quality_report, expected, fct_issue_event=HISTORY)


def test_orphan_keys(check):
    check(
        reports.orphan_keys,
        [
            ("fct_issue_event.issue_id", 3, 1),
            ("fct_issue_event.user_id", 7, 2),
            ("fct_issue_event.org_id", 3, 1),
            ("dim_issue.repo_id", 5, 1),
        ],
        fct_issue_event=HISTORY,
        dim_issue=[{"id": 1, "repo_id": 5}, {"id": 1, "repo_id": 5}, {"id": 2}],
        dim_user=[{"id": 8}],
    )


def test_enriched_events(check):
    check(
        reports.enriched_events,
        [
            (1, "opened", 1, "acme", None, "ada", 5, 8, moment(0), "acme/anvil"),
            (2, "closed", 2, None, None, None, 6, None, None, None),
            (3, "closed", 3, None, None, None, None, None, None, None),
        ],
        fct_issue_event=[
            *[
                make_event(
                    1, 1, "opened", 0, org_id=3, user_id=7, issue_creator={"id": 8}
                )
            ]
            * 2,
            make_event(
                2, 2, "closed", 1, org_id=4, issue_creator={"id": 8, "login": "bob"}
            ),
            make_event(3, 3, "closed", 2, user_id=9),
        ],
        dim_org=[{"id": 3, "name": "Zeta", "url": "o/zeta"}, {"id": 3, "name": "acme"}],
        dim_user=[
            {"id": 7, "login": "ada"},
            {"id": 7, "url": "u/z"},
            {"id": 8, "login": "bob"},
        ],
        dim_issue=[
            *[{"id": 1, "repo_id": 5, "creator_id": 8, "created_at": START}] * 2,
            {"id": 2, "repo_id": 6},
        ],
        dim_repo=[{"id": 5, "name": "acme/anvil"}, {"id": 5, "name": "acme/Zinc"}],
    )


def test_top_closers(check):
    # In organization 3, user 9 closed two issues and users 6, 7 and 8 one each, for five in total.
    closures = [
        (3, 9, 1),
        (3, 9, 2),
        (3, 8, 1),
        (3, 8, 1),
        (3, 8, 1),
        (3, 7, 3),
        (3, 6, 4),
    ]
    closures += [(4, 8, 5), (None, 8, 6), (3, None, 7)]
    events = [
        make_event(event_id, issue_id, "closed", 1, org_id=org_id, user_id=user_id)
        for event_id, (org_id, user_id, issue_id) in enumerate(closures)
    ]
    check(
        reports.top_closers,
        [
            (3, 1, 9, "ivy", 2, 0.4),
            (3, 2, 6, None, 1, 0.2),
            (3, 3, 7, None, 1, 0.2),
            (4, 1, 8, None, 1, 1.0),
        ],
        fct_issue_event=[*events, make_event(99, 8, "opened", 0, org_id=3, user_id=8)],
        dim_user=[
            {"id": 9, "login": "Zed"},
            {"id": 9, "login": "ivy"},
            {"id": 9},
            {"id": 7},
        ],
    )


def test_milestone_progress(check):
    def make_milestone(milestone_id, title, updated_at, closed_issues, open_issues):
        counts = {"closed_issues": closed_issues, "open_issues": open_issues}
        return {"id": milestone_id, "title": title, "updated_at": updated_at} | counts

    events = [
        make_event(
            1, 1, "opened", 0, milestone=make_milestone(9, "newest", START, 1, 3)
        ),
        make_event(
            2, 2, "opened", 5, milestone=make_milestone(9, "undated", None, 0, 9)
        ),
        make_event(3, 3, "opened", 1, milestone=make_milestone(8, "left", None, 0, 0)),
        make_event(
            4, 3, "closed", 2, milestone=make_milestone(9, "older", at(-1), 0, 1)
        ),
    ]
    expected = [
        (9, "newest", None, None, 3, 1, 0.25, 3, 2),
        (8, "left", None, None, 0, 0, None, 0, 0),
    ]
    check(reports.milestone_progress, expected, fct_issue_event=events)


def test_extract_issue_dataset(check):
    # 2024-12-01 was a Sunday. Issue 1 last closed after 30 hours and keeps its opening snapshot.
    later_open_event = make_event(
        0, 1, "opened", 1, issue_title="a later title", milestone={"id": 1}
    )
    check(
        features.extract_issue_dataset,
        [
            (
                1,
                5,
                "first",
                None,
                None,
                None,
                1,
                None,
                2,
                False,
                5,
                moment(0),
                6,
                0,
                30.0,
                1,
            ),
            (3, *[None] * 7, 0, False, 0, *[None] * 5),
        ],
        fct_issue_event=[*HISTORY, later_open_event],
        dim_issue=[{"id": 1, "repo_id": 5}] * 2,
    )


def test_build_training_issues(check):
    check(
        features.build_training_issues,
        [(1, 5, "first", 1, moment(0), moment(30))],
        "issue_id repo_id issue_title issue_comment_count issue_created_at issue_closed_at".split(),
        fct_issue_event=[*HISTORY, make_event(8, 4, "opened", 0)],
        dim_issue=[{"id": n, "repo_id": 5} for n in (1, 1, 2, 3)] + [{"id": 4}],
    )


def test_repo_history_features(check):
    def hours_after_start(hours):
        return MARCH + timedelta(hours=hours)

    issues = [
        make_issue(1, "", 10),
        make_issue(2, "", -1),
        make_issue(3, "", 4, hours_after_start(10)),
        make_issue(4, "", None, hours_after_start(168)),
        make_issue(5, "", None, hours_after_start(169)),
        make_issue(6, "", 1, hours_after_start(169), repo_id=2),
    ]
    expected = [
        (1, 1, 0, 0, 0, None, 0),
        (2, 1, 0, 0, 0, None, 0),
        (3, 1, 2, 0, 2, None, 2),
        (4, 1, 3, 2, 1, 7.0, 3),
        (5, 1, 4, 2, 2, 7.0, 2),
        (6, 2, 0, 0, 0, None, 0),
    ]
    check(features.repo_history_features, expected, training_issues=issues)


# The last issue was created after the training cutoff, so it does not affect any fitted values.
ISSUES = [
    make_issue(1, "Slow slow crash", 2, issue_comment_count=1, author_association="b"),
    make_issue(2, "crash, SLOW été", 6, issue_comment_count=2, author_association="B"),
    make_issue(3, None, 13, issue_comment_count=6, issue_body="once été-crash!"),
    make_issue(4, "once once", 3, NOVEMBER, num_assignees=9, author_association="late"),
]


def test_engineered_features(check):
    # Underscores and emoji delimit tokens. Label names are lowercased but not trimmed.
    extra_fields = {
        "labels": make_labels("BUG", "BUG", " question", None),
        "num_assignees": 2,
    }
    issues = [
        make_issue(
            1, "a_b 🙂 été2", 1, utc(2023, 3, 5), issue_body=" \n", **extra_fields
        ),
        make_issue(2, None, None, issue_body="v1.2", labels=make_labels("Enhancement")),
        make_issue(3, "", 1),
    ]
    expected = [
        (1, 10, 2, 3, 0, 6, 4, 1, 1, 0, 0, 2),
        (2, 0, 4, 0, 2, 0, 1, 1, 0, 1, 0, 0),
        (3, *[0] * 11),
    ]
    check(features.engineered_features, expected, training_issues=issues)


def test_impute_features(check):
    expected = [
        (1, 1.0, None, "b", 0, 1, 0),
        (2, 2.0, None, "B", 0, 1, 0),
        (3, 6.0, None, "B", 0, 1, 1),
        (4, 3.0, 9.0, "late", 1, 0, 0),
    ]
    check(features.impute_features, expected, training_issues=ISSUES)


def test_standardize_features(check):
    stddev = math.sqrt((4 + 1 + 9) / 2)
    expected = [
        (n, centered / stddev, None, 0.0, 0.0)
        for n, centered in ((1, -2), (2, -1), (3, 3))
    ]
    expected.append((4, None, 0.0, 0.0, 0.0))
    check(features.standardize_features, expected, training_issues=ISSUES)


def test_one_hot_association(check):
    expected = [
        (1, 1, [0, 1, 0]),
        (2, 0, [1, 0, 0]),
        (3, 2, [0, 0, 1]),
        (4, 2, [0, 0, 1]),
    ]
    check(features.one_hot_association, expected, training_issues=ISSUES)


def test_tfidf_vocabulary(check):
    expected = [
        ("crash", 0, 3, 0.0),
        ("slow", 1, 2, math.log(4 / 3)),
        ("été", 2, 2, math.log(4 / 3)),
    ]
    check(features.tfidf_vocabulary, expected, training_issues=ISSUES)


def test_tfidf_vectors(check):
    # Only one training issue contains "once", so issue 4 has no in-vocabulary terms.
    idf = math.log(4 / 3)
    expected = [(issue_id, "crash", 0, 1, 0.0) for issue_id in (1, 2, 3)]
    expected += [(1, "slow", 1, 2, 2 * idf), (2, "slow", 1, 1, idf)]
    expected += [(2, "été", 2, 1, idf), (3, "été", 2, 1, idf)]
    check(features.tfidf_vectors, expected, training_issues=ISSUES)


def test_assemble_features(check):
    def make_vector(*leading_values):
        return [*leading_values, *[0.0] * (50 - len(leading_values))]

    vectors = {
        "slow": make_vector(3.0),
        "crash": make_vector(0.0, 6.0),
        "Once": make_vector(9.0),
        "été": [1.0],
    }
    sunday_issue = make_issue(
        5, "🙂", None, utc(2023, 3, 5), labels=make_labels("a", "a")
    )
    check(
        features.assemble_features,
        [
            (1, [*make_vector(2.0, 2.0), 1, 0, 0, 15, 0], 2.0),
            (2, [*make_vector(1.5, 3.0), 2, 0, 0, 15, 0], 6.0),
            (3, [*make_vector(0.0, 6.0), 6, 0, 0, 15, 0], 13.0),
            (4, [*make_vector(), 0, 9, 0, 9, 0], 3.0),
            (5, [*make_vector(), 0, 0, 2, 1, 6], None),
        ],
        training_issues=[*ISSUES, sunday_issue],
        word_vectors=[
            {"word": word, "vector": vector} for word, vector in vectors.items()
        ],
    )


def test_linear_baseline(check):
    # Regressing hours (2, 6, 13) on comments (1, 2, 6) gives slope 29 / 14 through the means (3, 7).
    slope = 29 / 14
    expected = [("comment_count", slope, 7 - 3 * slope, 3, 1, 3 - (7 - 3 * slope))]
    for constant_feature in (
        "num_assignees",
        "label_count",
        "text_chars",
        "weekday_opened",
    ):
        expected.append((constant_feature, 0.0, 7.0, 3, 1, 4.0))
    check(training.linear_baseline, expected, training_issues=ISSUES)


def test_repo_median_baseline(check):
    other_repo_issues = [
        make_issue(5, "", 1, repo_id=2),
        make_issue(6, "", None, NOVEMBER, repo_id=3),
    ]
    expected = [(4, 1, 3, 6.0, 3.0, 3.0), (6, 3, 0, 4.0, None, None)]
    check(
        training.repo_median_baseline,
        expected,
        training_issues=ISSUES + other_repo_issues,
    )


def make_prediction(config, split, issue_id, repo_id, predicted_hours):
    keys = {"config": config, "split": split, "issue_id": issue_id, "repo_id": repo_id}
    return keys | {"actual_hours": 10.0, "predicted_hours": predicted_hours}


PREDICTIONS = [
    make_prediction("linear", "validation", 1, 1, 15.0),
    make_prediction("b", "validation", 1, 1, 12.0),
    make_prediction("a", "validation", 1, 1, 12.0000001),
    make_prediction("unusable", "validation", 1, 1, math.nan),
    make_prediction("worst", "validation", 1, 1, 99.0),
    *(
        make_prediction("linear", "test", n, 1, value)
        for n, value in ((2, 14.0), (3, 8.0), (4, None))
    ),
    *(
        make_prediction("b", "test", n, 1, value)
        for n, value in ((2, 11.0), (2, 11.0), (3, 12.0))
    ),
    *(make_prediction("b", "test", n, n, 16.0) for n in (4, 5)),
]


def test_best_configs(check):
    expected = [(1, "a", 2.0000001, None), (2, "b", 2.0, 3.75), (3, "linear", 5.0, 3.0)]
    check(evaluation.best_configs, expected, logged_predictions=PREDICTIONS)


def test_confusion_by_config(check):
    # The boundary values, 24 and 168 hours, belong to the slower class.
    hour_pairs = [
        (10.0, 12.0),
        (10.0, 6.0),
        (10.0, 24.0),
        (168.0, 167.0),
        (None, 5.0),
        (24.0, math.nan),
    ]
    rows = [
        make_prediction("b", "test", issue_id, 1, predicted) | {"actual_hours": actual}
        for issue_id, (actual, predicted) in enumerate(hour_pairs)
    ]
    cells = [(0, 0, 2, 3.0, 2 / 3), (0, 1, 1, 14.0, 1 / 3), (2, 1, 1, 1.0, 1.0)]
    expected = [("b", "test", *cell) for cell in cells]
    check(evaluation.confusion_by_config, expected, logged_predictions=[*rows, rows[0]])


def test_gain_over_baseline(check):
    expected = [("b", 2, 1.5, 3.0, 0.5, 1, 0)]
    check(evaluation.gain_over_baseline, expected, logged_predictions=PREDICTIONS)


def test_repo_error_report(check):
    expected = [("b", 3, 3.75, 4.5, 6.0, 4, 6.0), ("linear", 1, 3.0, 3.0, 3.0, 1, 3.0)]
    check(evaluation.repo_error_report, expected, logged_predictions=PREDICTIONS)
