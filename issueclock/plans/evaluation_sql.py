"""DuckDB reference queries for the evaluation jobs."""

from issueclock.plans.shared_sql import hours_class

_LOGGED_CTE = """
logged AS (
    SELECT DISTINCT *, CASE WHEN isfinite(actual_hours) AND isfinite(predicted_hours)
        THEN abs(actual_hours - predicted_hours) END AS miss
    FROM logged_predictions
),
tested AS (SELECT * FROM logged WHERE split = 'test' AND miss IS NOT NULL)"""

MAE_BY_CONFIG = f"""
WITH {_LOGGED_CTE}
SELECT config, split, count(*) AS issues, count(miss) AS scored, avg(miss) AS mae,
    avg((actual_hours IS NULL)::INT) AS open_share
FROM logged GROUP BY config, split
"""

_F1_SCORES = ", ".join(
    f"""2 * count(*) FILTER (actual = {label} AND predicted = {label}) / nullif(
        2 * count(*) FILTER (actual = {label} AND predicted = {label})
        + count(*) FILTER (actual <> {label} AND predicted = {label})
        + count(*) FILTER (actual = {label} AND predicted <> {label}), 0
    ) AS f1_{label}""" for label in range(3)
)

MACRO_F1_BY_CONFIG = f"""
WITH {_LOGGED_CTE},
classed AS (
    SELECT config, split, {hours_class("actual_hours")} AS actual,
        {hours_class("predicted_hours")} AS predicted
    FROM logged WHERE miss IS NOT NULL
),
scores AS (SELECT config, split, count(*) AS scored, {_F1_SCORES} FROM classed GROUP BY 1, 2)
SELECT *, list_avg([f1_0, f1_1, f1_2]) AS macro_f1 FROM scores
"""

CONCORDANCE_BY_CONFIG = f"""
WITH {_LOGGED_CTE},
usable AS (SELECT * FROM logged WHERE miss IS NOT NULL),
pairs AS (
    SELECT quick.config, quick.split, count(DISTINCT quick.issue_id) AS issues,
        count(slow.issue_id) AS comparable,
        count(*) FILTER (quick.predicted_hours > slow.predicted_hours) AS discordant,
        count(*) FILTER (quick.predicted_hours = slow.predicted_hours) AS tied
    FROM usable quick LEFT JOIN usable slow ON quick.config = slow.config
        AND quick.split = slow.split AND quick.actual_hours < slow.actual_hours
    GROUP BY 1, 2
)
SELECT *, 1 - (discordant + tied / 2) / nullif(comparable, 0) AS concordance FROM pairs
"""

CONFUSION_BY_CONFIG = f"""
WITH {_LOGGED_CTE}
SELECT config, split, {hours_class("actual_hours")} AS actual_class,
    {hours_class("predicted_hours")} AS predicted_class, count(*) AS issues, avg(miss) AS mae,
    issues / sum(issues) OVER (PARTITION BY config, split, actual_class) AS share_of_actual
FROM logged WHERE miss IS NOT NULL GROUP BY 1, 2, 3, 4
"""

BEST_CONFIGS = f"""
WITH {_LOGGED_CTE},
errors AS (
    SELECT config, avg(miss) FILTER (split = 'validation') AS validation_mae,
        avg(miss) FILTER (split = 'test') AS test_mae
    FROM logged GROUP BY config
)
SELECT (row_number() OVER (ORDER BY round(validation_mae, 6), config))::INT AS rank, *
FROM errors WHERE validation_mae IS NOT NULL QUALIFY rank <= 3
"""

GAIN_OVER_BASELINE = f"""
WITH {_LOGGED_CTE}
SELECT c.config, count(*) AS paired_issues, avg(c.miss) AS mae, avg(b.miss) AS baseline_mae,
    1 - avg(c.miss) / nullif(avg(b.miss), 0) AS gain,
    count(*) FILTER (c.miss < b.miss) AS wins, count(*) FILTER (c.miss > b.miss) AS losses
FROM tested c JOIN tested b USING (issue_id)
WHERE c.config <> 'linear' AND b.config = 'linear' GROUP BY c.config
"""

ERROR_BY_REPO = f"""
WITH {_LOGGED_CTE},
repo_errors AS (SELECT config, repo_id, avg(miss) AS miss FROM tested GROUP BY config, repo_id)
SELECT config, count(*) AS repos,
    (SELECT avg(miss) FROM tested WHERE tested.config = r.config) AS issue_mae,
    avg(miss) AS repo_mae, median(miss) AS repo_median_mae,
    first(repo_id ORDER BY round(miss, 6) DESC, repo_id) AS worst_repo_id,
    first(miss ORDER BY round(miss, 6) DESC, repo_id) AS worst_repo_mae
FROM repo_errors r GROUP BY config
"""

_WEIGHTS_CTE = """
poisson AS (
    SELECT k, sum(exp(-1) / factorial(k::INT)) OVER (ORDER BY k) AS cumulative FROM range(20) t(k)
),
weights AS (
    SELECT replicate, repo_id, min(k) AS weight
    FROM (SELECT DISTINCT repo_id FROM paired), range(1, 1001) t(replicate), poisson
    WHERE cumulative > ('0x' || md5('42:' || replicate || ':' || repo_id)[:8])::BIGINT / 2 ** 32
    GROUP BY ALL
)"""

_INTERVALS_CTE = """
intervals AS (
    SELECT config_a, config_b, quantile_cont(mean, 0.025) AS ci_low,
        quantile_cont(mean, 0.975) AS ci_high
    FROM replicates GROUP BY ALL
)"""

ERROR_DIFFERENCE_INTERVALS = f"""
WITH {_LOGGED_CTE},
paired AS (
    SELECT a.config AS config_a, b.config AS config_b, repo_id, count(*) AS issues,
        sum(a.miss - b.miss) AS difference
    FROM tested a JOIN tested b USING (issue_id, repo_id)
    WHERE a.config < b.config GROUP BY ALL
),
{_WEIGHTS_CTE},
replicates AS (
    SELECT config_a, config_b, sum(weight * difference) / sum(weight * issues) AS mean
    FROM paired JOIN weights USING (repo_id) WHERE weight > 0
    GROUP BY config_a, config_b, replicate
),
{_INTERVALS_CTE}
SELECT config_a, config_b, sum(issues)::BIGINT AS paired_issues, count(*) AS repos,
    sum(difference) / sum(issues) AS mae_difference, ci_low, ci_high,
    ci_low > 0 OR ci_high < 0 AS is_significant
FROM paired JOIN intervals USING (config_a, config_b) GROUP BY ALL
"""


def _weighted_macro_f1(side: str) -> str:
    scores = [
        f"""sum(2 * weight * (actual_{side} = {label} AND predicted_{side} = {label})::INT)
        / nullif(
            sum(weight * ((actual_{side} = {label})::INT + (predicted_{side} = {label})::INT)), 0
        )"""
        for label in range(3)
    ]
    total = " + ".join(f"coalesce({score}, 0)" for score in scores)
    return f"({total}) / list_count([{', '.join(scores)}])"


_F1_DIFFERENCE = f"{_weighted_macro_f1('a')} - {_weighted_macro_f1('b')}"

F1_DIFFERENCE_INTERVALS = f"""
WITH {_LOGGED_CTE},
classed AS (
    SELECT config, issue_id, repo_id, {hours_class("actual_hours")} AS actual,
        {hours_class("predicted_hours")} AS predicted
    FROM tested
),
paired AS (
    SELECT a.config AS config_a, b.config AS config_b, repo_id, a.actual AS actual_a,
        b.actual AS actual_b, a.predicted AS predicted_a, b.predicted AS predicted_b,
        count(*) AS issues
    FROM classed a JOIN classed b USING (issue_id, repo_id)
    WHERE a.config < b.config GROUP BY ALL
),
{_WEIGHTS_CTE},
replicates AS (
    SELECT config_a, config_b, {_F1_DIFFERENCE} AS mean
    FROM (SELECT * REPLACE (weight * issues AS weight) FROM paired JOIN weights USING (repo_id))
    WHERE weight > 0 GROUP BY config_a, config_b, replicate
),
{_INTERVALS_CTE}
SELECT config_a, config_b, sum(issues)::BIGINT AS paired_issues, count(DISTINCT repo_id) AS repos,
    {_F1_DIFFERENCE} AS f1_difference, ci_low, ci_high, ci_low > 0 OR ci_high < 0 AS is_significant
FROM (SELECT *, issues AS weight FROM paired) JOIN intervals USING (config_a, config_b)
GROUP BY config_a, config_b, ci_low, ci_high
"""

PREDICTION_INTERVALS = f"""
WITH {_LOGGED_CTE},
ratios AS (
    SELECT *, 1 + greatest(predicted_hours, 0) AS scale,
        CASE WHEN miss IS NOT NULL AND actual_hours >= 0
            THEN (1 + actual_hours) / scale END AS ratio
    FROM logged WHERE isfinite(predicted_hours)
),
sorted AS (
    SELECT config, list_sort(list(ratio)) AS own, (count(*) + 1) // 10 AS place
    FROM ratios WHERE split = 'validation' AND ratio IS NOT NULL GROUP BY config
),
bounds AS (SELECT config, own[place] AS low, own[-place] AS high FROM sorted WHERE place > 0)
SELECT config, issue_id, predicted_hours, greatest(low * scale - 1, 0) AS low_hours,
    CASE WHEN high IS NOT NULL THEN greatest(high * scale - 1, 0) END AS high_hours,
    CASE WHEN ratio IS NOT NULL THEN coalesce(ratio BETWEEN low AND high, true) END AS is_covered
FROM ratios LEFT JOIN bounds USING (config) WHERE split = 'test'
"""
