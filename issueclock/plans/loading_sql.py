"""DuckDB SQL equivalents of the loading jobs."""

from issueclock.plans.shared_sql import (
    ARCHIVE_CTES,
    FACT_CTES,
    deduplicated_dimension,
    json_integer,
    json_text,
    json_time,
    utc,
)

STAR_SCHEMA_COUNTS = f"""
WITH {ARCHIVE_CTES}
SELECT 'fct_issue_event' AS table_name, count(*) AS row_count FROM kept
UNION ALL SELECT 'fct_issue_events', count(*) FROM kept
UNION ALL SELECT 'dim_issue', count(DISTINCT issue_id) FROM accepted
UNION ALL SELECT 'dim_repo', count(DISTINCT repo_id) FROM accepted
UNION ALL SELECT 'dim_org', count(DISTINCT org_id) FROM accepted
UNION ALL SELECT 'dim_user', count(DISTINCT user_id) FROM accepted
UNION ALL SELECT 'quarantine', count(reason) FROM lines
"""

WIDE_FACT_ROWS = f"""
WITH {ARCHIVE_CTES}
SELECT event_id, action,
    {json_text("payload.issue.title")} AS issue_title,
    {json_text("payload.issue.body")} AS issue_body,
    {json_text("payload.issue.author_association")} AS author_association,
    {json_text("payload.issue.state")} AS issue_state,
    {json_text("payload.issue.state_reason")} AS issue_state_reason,
    CASE WHEN json_type(doc, '$.payload.issue.user') = 'OBJECT' THEN struct_pack(
        id := {json_integer("payload.issue.user.id")},
        login := {json_text("payload.issue.user.login")},
        url := {json_text("payload.issue.user.url")},
        is_bot := CASE WHEN {json_text("payload.issue.user.type")} = 'Bot'
            OR ends_with({json_text("payload.issue.user.login")}, '[bot]') THEN 1 ELSE 0 END
    ) END AS issue_creator,
    {json_integer("payload.issue.comments")} AS issue_comment_count,
    coalesce(json_array_length(doc, '$.payload.issue.assignees'), 0)::INT AS num_assignees,
    CASE WHEN json_type(doc, '$.payload.issue.labels') = 'ARRAY' THEN [
        CASE WHEN json_type(entry) = 'OBJECT' THEN struct_pack(
            color := {json_text("color", "entry")},
            "default" := CASE {json_text("default", "entry")}
                WHEN 'true' THEN true WHEN 'false' THEN false END,
            description := {json_text("description", "entry")},
            id := {json_integer("id", "entry")},
            name := {json_text("name", "entry")},
            node_id := {json_text("node_id", "entry")},
            url := {json_text("url", "entry")}
        ) END FOR entry IN json_extract(doc, '$.payload.issue.labels[*]')
    ] END AS labels,
    CASE WHEN json_type(doc, '$.payload.issue.milestone') = 'OBJECT' THEN struct_pack(
        id := {json_integer("payload.issue.milestone.id")},
        title := {json_text("payload.issue.milestone.title")},
        description := {json_text("payload.issue.milestone.description")},
        state := {json_text("payload.issue.milestone.state")},
        closed_issues := {json_integer("payload.issue.milestone.closed_issues")},
        open_issues := {json_integer("payload.issue.milestone.open_issues")},
        due_on := {json_time("payload.issue.milestone.due_on")},
        created_at := {json_time("payload.issue.milestone.created_at")},
        updated_at := {json_time("payload.issue.milestone.updated_at")},
        closed_at := {json_time("payload.issue.milestone.closed_at")}
    ) END AS milestone,
    issue_created_at, issue_closed_at, issue_updated_at, created_at AS event_created_at,
    issue_id, user_id, org_id
FROM kept
"""

NARROW_FACT_ROWS = f"""
WITH {ARCHIVE_CTES}
SELECT event_id, action, issue_id, user_id, org_id, created_at FROM kept
"""

EVENTS_AFTER_APPEND = f"""
WITH {ARCHIVE_CTES}, {FACT_CTES}
SELECT event_id, action, issue_id, event_created_at, issue_comment_count, false AS is_new
FROM events
UNION ALL
SELECT event_id, action, issue_id, created_at, {json_integer("payload.issue.comments")}, true
FROM kept WHERE event_id NOT IN (SELECT event_id FROM events)
"""

REBUILT_FACT_TOTALS = f"""
WITH {ARCHIVE_CTES}
SELECT action, count(*) AS events, count(DISTINCT issue_id) AS issues,
    min(created_at) AS first_event_at, max(created_at) AS last_event_at
FROM kept GROUP BY action
"""


def _hours(start: str, end: str) -> str:
    return f"""hours AS (
        SELECT hour_start, strftime(hour_start, '%Y-%m-%d-%-H.json.gz') AS file_name
        FROM range(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 HOUR) AS t(hour_start)
    )"""


FIRST_DELIVERIES_IN_RANGE = f"""
WITH {ARCHIVE_CTES}, {_hours("2024-12-08 02:00:00", "2024-12-15 10:00:00")}
SELECT event_id, action, issue_id, created_at,
    first_value(file_name) OVER (PARTITION BY event_id ORDER BY hour_start) AS first_file
FROM accepted JOIN hours USING (file_name)
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY created_at DESC, issue_updated_at DESC NULLS LAST, line DESC
) = 1
"""

QUARANTINED_LINES = f"""
WITH {ARCHIVE_CTES}
SELECT file_name, line, reason, count(*) AS copies FROM lines WHERE reason IS NOT NULL GROUP BY ALL
"""


def _merge_dimension_sql(
    table: str, name_col: str, key: str, name_path: str, url_path: str
) -> str:
    return f"""
    WITH {ARCHIVE_CTES},
    incoming AS (
        SELECT {key} AS id, {json_text(name_path)} AS {name_col}, {json_text(url_path)} AS url
        FROM accepted WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {key} ORDER BY created_at DESC, event_id DESC, line DESC
        ) = 1
    )
    SELECT coalesce(n.id, s.id) AS id,
        CASE WHEN n.id IS NULL THEN s.{name_col} ELSE n.{name_col} END AS {name_col},
        CASE WHEN n.id IS NULL THEN s.url ELSE n.url END AS url,
        CASE WHEN s.id IS NULL THEN 'inserted'
            WHEN n.id IS NOT NULL
                AND (n.{name_col} IS DISTINCT FROM s.{name_col} OR n.url IS DISTINCT FROM s.url)
                THEN 'updated'
            ELSE 'unchanged' END AS outcome
    FROM {deduplicated_dimension(table, name_col)} s FULL JOIN incoming n ON s.id = n.id
    """


MERGED_REPOS = _merge_dimension_sql(
    "dim_repo", "name", "repo_id", "repo.name", "repo.url"
)
MERGED_ORGS = _merge_dimension_sql("dim_org", "name", "org_id", "org.login", "org.url")
MERGED_USERS = _merge_dimension_sql(
    "dim_user", "login", "user_id", "actor.login", "actor.url"
)

EXTENDED_ISSUES = f"""
WITH {ARCHIVE_CTES}
SELECT DISTINCT id, repo_id, creator_id, {utc("created_at")} AS created_at, false AS is_new
FROM dim_issue
UNION ALL
SELECT issue_id, repo_id, {json_integer("payload.issue.user.id")}, issue_created_at, true
FROM accepted WHERE issue_id NOT IN (SELECT id FROM dim_issue)
QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY created_at, event_id, line) = 1
"""

EVENT_PROFILE = f"""
WITH {ARCHIVE_CTES}
SELECT event_type, raw_action AS action, count(*) AS line_count,
    count(DISTINCT event_id) AS event_count, count(DISTINCT repo_id) AS repo_count,
    min(created_at) AS first_at, max(created_at) AS last_at
FROM lines WHERE doc IS NOT NULL GROUP BY event_type, raw_action
"""

HOUR_COVERAGE = f"""
WITH {ARCHIVE_CTES}, {_hours("2024-12-01", "2025-01-01")}
SELECT hour_start, file_name, count(line) = 0 AS is_missing, count(line) AS line_count,
    count(line) FILTER (doc IS NULL) AS malformed_lines,
    count(line) FILTER (created_at < hour_start) AS late_lines
FROM hours LEFT JOIN lines USING (file_name) GROUP BY hour_start, file_name
"""

REDELIVERIES = f"""
WITH {ARCHIVE_CTES}
SELECT event_id, count(*) AS deliveries, count(DISTINCT a.file_name) AS files,
    count(DISTINCT a.line) AS versions,
    k.created_at AS kept_created_at, k.issue_updated_at AS kept_updated_at
FROM accepted a JOIN kept k USING (event_id)
GROUP BY event_id, k.created_at, k.issue_updated_at HAVING count(*) > 1
"""
