"""DuckDB SQL equivalents of the report job results."""

from issueclock.plans.shared_sql import (
    ARCHIVE_CTES,
    FACT_CTES,
    ISSUES_CTE,
    deduplicated_dimension,
    hours_between,
    hours_class,
    json_text,
    label_names,
    utc,
)

_HISTORY_WINDOW = (
    "WINDOW history AS (PARTITION BY issue_id ORDER BY event_created_at, event_id)"
)
_ISSUE_REPOS = "(SELECT DISTINCT id AS issue_id, repo_id FROM dim_issue)"
_LATEST_EVENT_TIME = "(SELECT max(event_created_at) FROM events)"

ORG_RESOLUTION = f"""
WITH {ARCHIVE_CTES},
newest AS (
    SELECT *, {hours_between("issue_created_at", "issue_closed_at")} AS hours FROM kept
    QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY created_at DESC, event_id DESC) = 1
),
names AS (
    SELECT org_id, {json_text("org.login")} AS org_name FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY org_id ORDER BY created_at DESC, event_id DESC, line DESC
    ) = 1
)
SELECT org_id, org_name, count(*) AS resolved_issues, avg(hours) AS mean_hours
FROM newest LEFT JOIN names USING (org_id)
WHERE {json_text("payload.issue.state")} = 'closed' AND hours >= 0
GROUP BY org_id, org_name
"""

ENRICHED_EVENTS = f"""
WITH {FACT_CTES}
SELECT event_id, action, issue_id, o.name AS org_name, o.url AS org_url, u.login AS actor_login,
    i.repo_id, i.creator_id, {utc("i.created_at")} AS issue_opened_at, r.name AS repo_name
FROM events e
LEFT JOIN {deduplicated_dimension("dim_org", "name")} o ON o.id = e.org_id
LEFT JOIN {deduplicated_dimension("dim_user", "login")} u ON u.id = e.user_id
LEFT JOIN (SELECT DISTINCT * FROM dim_issue) i ON i.id = e.issue_id
LEFT JOIN {deduplicated_dimension("dim_repo", "name")} r ON r.id = i.repo_id
"""

ORPHAN_KEYS = "UNION ALL".join(
    f"""
    SELECT '{table}.{foreign_key}' AS foreign_key, {foreign_key} AS missing_id,
        count(DISTINCT {primary_key}) AS referring_rows
    FROM {table} WHERE {foreign_key} IS NOT NULL AND {foreign_key} NOT IN (SELECT id FROM {dimension})
    GROUP BY {foreign_key}
    """
    for table, primary_key, foreign_key, dimension in (
        ("fct_issue_event", "event_id", "issue_id", "dim_issue"),
        ("fct_issue_event", "event_id", "user_id", "dim_user"),
        ("fct_issue_event", "event_id", "org_id", "dim_org"),
        ("dim_issue", "id", "repo_id", "dim_repo"),
    )
)

_QUALITY_CHECKS = {
    "repeated_row": "(SELECT count(*) FROM fct_issue_event f WHERE f.event_id = e.event_id) > 1",
    "missing_created_at": "issue_created_at IS NULL",
    "closed_without_time": "issue_state = 'closed' AND issue_closed_at IS NULL",
    "closed_before_created": "issue_closed_at < issue_created_at",
    "state_mismatch": "issue_state IS DISTINCT FROM if(action = 'closed', 'closed', 'open')",
    "repeated_action": "action = previous_action",
    "never_opened": "issue_id NOT IN (SELECT issue_id FROM openings)",
}

FACT_QUALITY_VIOLATIONS = f"""
WITH {FACT_CTES},
ordered AS (SELECT *, lag(action) OVER history AS previous_action FROM events {_HISTORY_WINDOW})
""" + "UNION ALL".join(
    f"""
    SELECT '{check_name}' AS check_name, count(*) AS events, count(DISTINCT issue_id) AS issues
    FROM ordered e WHERE {violation_condition}
    """ for check_name, violation_condition in _QUALITY_CHECKS.items()
)

EVENT_LABELS = f"""
WITH {FACT_CTES},
places AS (
    SELECT *, unnest(if(len(labels) > 0, range(len(labels)), [NULL]))::INT AS place FROM events
)
SELECT event_id, place AS position, issue_id, len(labels)::INT AS label_count,
    labels[place + 1].id AS label_id, labels[place + 1].name AS label_name,
    labels[place + 1].color AS color, labels[place + 1]."default" AS is_default
FROM places
"""

MILESTONE_PROGRESS = f"""
WITH {FACT_CTES},
newest AS (
    SELECT milestone AS m FROM events WHERE milestone.id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY milestone.id
        ORDER BY milestone.updated_at DESC NULLS LAST, event_created_at DESC, event_id DESC
    ) = 1
)
SELECT m.id AS milestone_id, m.title, m.state, {utc("m.due_on")} AS due_on,
    m.open_issues, m.closed_issues,
    m.closed_issues / nullif(m.open_issues + m.closed_issues, 0) AS progress,
    (SELECT count(*) FROM latest WHERE milestone.id = m.id) AS tracked_issues,
    (SELECT count(*) FROM latest WHERE milestone.id = m.id AND issue_state = 'open') AS tracked_open
FROM newest
"""

LATEST_STATES = f"""
WITH {FACT_CTES},
counts AS (
    SELECT issue_id, count(*) AS event_count, count(*) FILTER (action = 'reopened') AS reopen_count
    FROM events GROUP BY issue_id
)
SELECT issue_id, event_id, action, issue_title, issue_state, issue_state_reason,
    issue_comment_count, num_assignees, event_created_at, event_count, reopen_count
FROM latest JOIN counts USING (issue_id)
"""

STATES_AT_MONTH_STARTS = f"""
WITH {FACT_CTES},
cutoffs(as_of) AS (
    VALUES (TIMESTAMP '2024-10-01'), (TIMESTAMP '2024-11-01'), (TIMESTAMP '2024-12-01')
)
SELECT as_of, issue_id, event_id, issue_state, issue_state_reason, issue_comment_count,
    num_assignees,
    CASE WHEN issue_state = 'open' THEN {hours_between("issue_created_at", "as_of")} END AS open_hours
FROM cutoffs JOIN events ON event_created_at < as_of
QUALIFY row_number() OVER (
    PARTITION BY as_of, issue_id ORDER BY event_created_at DESC, event_id DESC
) = 1
"""

RESOLUTION_TIMES = f"""
WITH {FACT_CTES}
SELECT issue_id, coalesce(issue_state = 'open', false) AS is_open, hours AS resolution_hours,
    {hours_class("hours")} AS resolution_class,
    CASE WHEN hours IS NOT NULL THEN issue_state_reason END AS close_reason
FROM latest
"""

STATE_SPANS = f"""
WITH {FACT_CTES},
marked AS (
    SELECT *, row_number() OVER history = 1
        OR issue_state IS DISTINCT FROM lag(issue_state) OVER history AS starts_span
    FROM events {_HISTORY_WINDOW}
),
numbered AS (SELECT *, sum(starts_span::INT) OVER history AS span_no FROM marked {_HISTORY_WINDOW}),
spans AS (
    SELECT issue_id, span_no::INT AS span_no, issue_state, min(event_created_at) AS valid_from,
        count(*) AS events
    FROM numbered GROUP BY ALL
),
ended AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY issue_id ORDER BY span_no) AS valid_to FROM spans
)
SELECT issue_id, span_no, issue_state, valid_from, valid_to, events,
    {hours_between("valid_from", "valid_to")} AS span_hours
FROM ended
"""

SNAPSHOT_DRIFT = f"""
WITH {FACT_CTES},
pairs AS (
    SELECT issue_id,
        o.issue_title IS DISTINCT FROM l.issue_title AS title_changed,
        o.issue_body IS DISTINCT FROM l.issue_body AS body_changed,
        o.org_id IS DISTINCT FROM l.org_id AS org_changed,
        o.milestone.id IS DISTINCT FROM l.milestone.id AS milestone_changed,
        l.issue_comment_count - o.issue_comment_count AS comments_added,
        l.num_assignees::BIGINT - o.num_assignees AS assignees_added,
        {label_names("o.labels")} AS earlier, {label_names("l.labels")} AS later
    FROM openings o JOIN latest l USING (issue_id) WHERE o.event_id <> l.event_id
)
SELECT * EXCLUDE (earlier, later),
    list_sort([name FOR name IN later IF NOT list_contains(earlier, name)]) AS labels_added,
    list_sort([name FOR name IN earlier IF NOT list_contains(later, name)]) AS labels_removed
FROM pairs
"""

REPO_RESOLUTION = f"""
WITH {FACT_CTES}
SELECT repo_id, (SELECT max(name) FROM dim_repo WHERE id = repo_id) AS repo_name,
    count(*) AS issues, count(*) FILTER (issue_state = 'open') AS open_issues,
    count(*) FILTER (issue_creator.is_bot = 1) AS bot_issues, count(hours) AS resolved_issues,
    avg(hours) AS mean_hours, median(hours) AS median_hours
FROM latest LEFT JOIN {_ISSUE_REPOS} USING (issue_id) GROUP BY repo_id
"""

DAILY_BACKLOG = f"""
WITH {FACT_CTES},
dated AS (
    SELECT repo_id, action, issue_state, event_created_at::DATE AS event_date,
        lead(event_created_at::DATE) OVER history AS superseded_on
    FROM events LEFT JOIN {_ISSUE_REPOS} USING (issue_id) {_HISTORY_WINDOW}
),
repo_days AS (
    SELECT repo_id, event_date, count(*) FILTER (action = 'opened') AS opened,
        count(*) FILTER (action = 'closed') AS closed,
        count(*) FILTER (action = 'reopened') AS reopened
    FROM dated GROUP BY repo_id, event_date
)
SELECT *, (
    SELECT count(*) FROM dated e
    WHERE e.repo_id IS NOT DISTINCT FROM d.repo_id AND e.issue_state = 'open'
        AND e.event_date <= d.event_date AND coalesce(e.superseded_on > d.event_date, true)
) AS open_at_end
FROM repo_days d
"""

REOPEN_RATES = f"""
WITH {FACT_CTES},
followed AS (
    SELECT *, CASE WHEN lead(action) OVER history = 'reopened'
        THEN {hours_between("event_created_at", "lead(event_created_at) OVER history")} END AS wait
    FROM events {_HISTORY_WINDOW}
)
SELECT issue_state_reason AS close_reason,
    CASE WHEN user_id = issue_creator.id THEN 'author'
        WHEN user_id <> issue_creator.id THEN 'other' ELSE 'unknown' END AS closed_by,
    count(*) AS closes, count(wait) AS undone, count(wait) / count(*) AS undone_share,
    median(wait) AS median_hours_to_reopen
FROM followed WHERE action = 'closed' GROUP BY 1, 2
"""

TOP_CLOSERS = """
WITH closers AS (
    SELECT org_id, user_id, count(DISTINCT issue_id) AS closed_issues FROM fct_issue_event
    WHERE action = 'closed' AND org_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
)
SELECT org_id,
    (row_number() OVER (PARTITION BY org_id ORDER BY closed_issues DESC, user_id))::INT AS rank,
    user_id, (SELECT max(login) FROM dim_user WHERE id = user_id) AS login, closed_issues,
    closed_issues / sum(closed_issues) OVER (PARTITION BY org_id) AS share
FROM closers QUALIFY rank <= 3
"""

OLDEST_OPEN_ISSUES = f"""
WITH {FACT_CTES}
SELECT org_id,
    (row_number() OVER (PARTITION BY org_id ORDER BY issue_created_at, issue_id))::INT AS rank,
    issue_id, issue_title, num_assignees, issue_created_at,
    {hours_between("issue_created_at", _LATEST_EVENT_TIME)} AS age_hours
FROM latest
WHERE issue_state = 'open' AND org_id IS NOT NULL AND issue_created_at IS NOT NULL
QUALIFY rank <= 5
"""

SURVIVAL_CURVES = f"""
WITH {FACT_CTES},
spells AS (
    SELECT author_association, issue_state,
        epoch_us(CASE issue_state WHEN 'closed' THEN issue_closed_at WHEN 'open' THEN {_LATEST_EVENT_TIME} END)
            - epoch_us(issue_created_at) AS micros
    FROM latest WHERE issue_id IN (SELECT issue_id FROM openings)
),
ages AS (
    SELECT author_association, (micros // 86400000000)::INT AS age_days,
        count(*) FILTER (issue_state = 'closed') AS resolved,
        count(*) FILTER (issue_state = 'open') AS censored
    FROM spells WHERE micros >= 0 GROUP BY 1, 2
),
risks AS (
    SELECT author_association, age_days,
        (sum(resolved + censored) OVER (
            PARTITION BY author_association ORDER BY age_days DESC
        ))::BIGINT AS at_risk,
        resolved, censored
    FROM ages
)
SELECT *,
    product(1 - resolved / at_risk) OVER (
        PARTITION BY author_association ORDER BY age_days
    ) AS survival
FROM risks
"""

RESOLUTION_BY_FEATURE = f"""
WITH {ISSUES_CTE},
feature_values AS (
    SELECT hours, unnest(['weekday', 'assignees', 'has_labels', 'length']) AS feature,
        unnest([
            weekday, coalesce(num_assignees, 0), (label_count > 0)::INT,
            least(text_chars // 100, 10)
        ])::INT AS feature_value
    FROM issues
)
SELECT feature, feature_value, count(*) AS issues, count(hours) AS resolved,
    avg(hours) AS mean_hours, median(hours) AS median_hours
FROM feature_values GROUP BY feature, feature_value
"""

RESOLUTION_BY_LABEL = f"""
WITH {ISSUES_CTE},
labelled AS (SELECT repo_id, hours, unnest({label_names("labels")}) AS label_name FROM issues)
SELECT label_name, count(*) AS issues, count(DISTINCT repo_id) AS repos, count(hours) AS resolved,
    avg(hours) AS mean_hours, median(hours) AS median_hours,
    avg((hours < 24)::INT) AS share_within_day
FROM labelled GROUP BY label_name
"""
