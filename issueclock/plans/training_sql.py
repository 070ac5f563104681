"""DuckDB SQL queries for the baselines that have a closed-form solution."""

from issueclock.plans.shared_sql import ISSUES_CTE

_TRAIN_FILTER = "hours IS NOT NULL AND closed < TIMESTAMP '2023-10-01'"
_TEST_FILTER = "created >= TIMESTAMP '2023-10-01'"

_FEATURES = {
    "comment_count": "coalesce(issue_comment_count, 0)",
    "num_assignees": "coalesce(num_assignees, 0)",
    "label_count": "label_count",
    "text_chars": "text_chars",
    "weekday_opened": "weekday",
}

SINGLE_FEATURE_LINES = f"WITH {ISSUES_CTE}" + "UNION ALL".join(f"""
    SELECT '{name}' AS feature, slope, intercept, train_issues,
        (SELECT count(hours) FROM issues WHERE {_TEST_FILTER}) AS test_issues,
        (
            SELECT avg(abs(hours - greatest(intercept + slope * {expr}, 0)))
            FROM issues WHERE {_TEST_FILTER} AND train_issues > 0
        ) AS test_mae
    FROM (
        SELECT count(*) AS train_issues,
            CASE WHEN min({expr}) = max({expr}) THEN 0 ELSE regr_slope(hours, {expr}) END
                AS slope,
            avg(hours) - slope * avg({expr}) AS intercept
        FROM issues WHERE {_TRAIN_FILTER}
    )
    """ for name, expr in _FEATURES.items())

REPO_MEDIAN_PREDICTIONS = f"""
WITH {ISSUES_CTE},
history AS (
    SELECT repo_id, count(*) AS past_issues, median(hours) AS past_median
    FROM issues WHERE {_TRAIN_FILTER} GROUP BY repo_id
),
predicted AS (
    SELECT issue_id, repo_id, coalesce(past_issues, 0) AS history_issues,
        coalesce(past_median, (SELECT median(hours) FROM issues WHERE {_TRAIN_FILTER})) AS predicted_hours,
        hours AS actual_hours
    FROM issues LEFT JOIN history USING (repo_id) WHERE {_TEST_FILTER}
)
SELECT *, abs(predicted_hours - actual_hours) AS abs_error FROM predicted
"""
