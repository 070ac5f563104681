"""DuckDB SQL for the final state of the streaming consumers after all input is processed."""

from issueclock.plans.shared_sql import ARCHIVE_CTES, FACT_CTES, json_integer, json_text

# Matches the streaming output as long as an event's duplicates agree on these columns. Otherwise
# the stream keeps the version from the first micro-batch that contains the event.
INGESTED_EVENTS = (
    f"WITH {ARCHIVE_CTES} SELECT event_id, action, issue_id, user_id, org_id FROM kept"
)


def _latest_names_sql(table: str, key: str, entity: str, name_field: str) -> str:
    return f"""
    SELECT '{table}', {key}, {json_text(f"{entity}.{name_field}")}, {json_text(f"{entity}.url")},
        NULL, NULL, NULL
    FROM accepted WHERE {key} IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {key} ORDER BY created_at DESC, event_id DESC, line DESC
    ) = 1"""


WAREHOUSE_KEYS = f"""
WITH {ARCHIVE_CTES}
SELECT 'dim_issue' AS table_name, issue_id AS id, NULL::VARCHAR AS name, NULL::VARCHAR AS url,
    repo_id, {json_integer("payload.issue.user.id")} AS creator_id, issue_created_at AS created_at
FROM accepted
QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY accepted.created_at, event_id, line) = 1
UNION ALL {_latest_names_sql("dim_repo", "repo_id", "repo", "name")}
UNION ALL {_latest_names_sql("dim_org", "org_id", "org", "login")}
UNION ALL {_latest_names_sql("dim_user", "user_id", "actor", "login")}
UNION ALL SELECT 'fct_issue_event', event_id, NULL, NULL, NULL, NULL, NULL FROM kept
UNION ALL SELECT 'fct_issue_events', event_id, NULL, NULL, NULL, NULL, NULL FROM kept
"""

DISTINCT_EVENTS = f"""
WITH {FACT_CTES}
SELECT event_id, action, issue_id, user_id, org_id, event_created_at AS created_at FROM events
"""

ISSUE_STATES = f"""
WITH {FACT_CTES}
SELECT issue_id, event_id, action, issue_state, issue_state_reason, issue_comment_count,
    num_assignees, issue_closed_at, event_created_at
FROM latest
"""

HOURLY_ACTIVITY = f"""
WITH {FACT_CTES}
SELECT date_trunc('hour', event_created_at) AS hour_start, action, count(*) AS events,
    count(*) FILTER (issue_creator.is_bot = 1) AS bot_events
FROM events GROUP BY 1, 2
"""

ORG_BACKLOG = f"""
WITH {FACT_CTES}
SELECT org_id, count(*) AS issues, count(*) FILTER (issue_state = 'open') AS open_issues,
    count(hours) AS resolved_issues, avg(hours) AS mean_hours
FROM latest GROUP BY org_id
"""
