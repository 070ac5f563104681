"""Shared CTEs and expressions for the DuckDB SQL equivalents of the jobs.

The queries read views named after the tables and return timezone-naive timestamps in UTC.
"""

_ISO_TIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def hours_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 3.6e9)"


def hours_class(hours: str) -> str:
    return f"CASE WHEN {hours} < 24 THEN 0 WHEN {hours} < 168 THEN 1 WHEN {hours} >= 168 THEN 2 END"


def json_text(path: str, document: str = "doc") -> str:
    return f"json_extract_string({document}, '$.{path}')"


def json_integer(path: str, document: str = "doc") -> str:
    text = json_text(path, document)
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def json_time(path: str) -> str:
    text = json_text(path)
    with_seconds = rf"regexp_replace({text}, '(T\d\d:\d\d)($|[Z+-])', '\1:00\2')"
    return f"""CASE
        WHEN regexp_full_match({text}, '{_ISO_TIME_PATTERN}{_TIMEZONE_PATTERN}')
            THEN {utc(f"try_cast({with_seconds} AS TIMESTAMPTZ)")}
        WHEN regexp_full_match({text}, '{_ISO_TIME_PATTERN}') THEN try_cast({with_seconds} AS TIMESTAMP)
    END"""


# ``lines``: all parsed archive lines. ``accepted``: the valid issue events among them.
# ``kept``: the latest version of each event, which is the one the loader stores.
ARCHIVE_CTES = f"""
documents AS MATERIALIZED (
    SELECT file_name, line,
        if(json_valid(line) AND starts_with(ltrim(line, E' \\t\\r'), '{{'), line, NULL) AS doc
    FROM archive_lines
),
fields AS MATERIALIZED (
    SELECT *,
        {json_text("type")} AS event_type,
        {json_text("payload.action")} AS raw_action,
        {json_integer("id")} AS event_id,
        {json_time("created_at")} AS created_at,
        {json_integer("payload.issue.id")} AS issue_id,
        {json_integer("actor.id")} AS user_id,
        {json_integer("repo.id")} AS repo_id,
        {json_integer("org.id")} AS org_id,
        {json_time("payload.issue.created_at")} AS issue_created_at,
        {json_time("payload.issue.updated_at")} AS issue_updated_at,
        {json_time("payload.issue.closed_at")} AS issue_closed_at
    FROM documents
),
lines AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed_json'
        WHEN event_type IS DISTINCT FROM 'IssuesEvent' THEN NULL
        WHEN event_id IS NULL THEN 'bad_event_id'
        WHEN issue_id IS NULL THEN 'bad_issue_id'
        WHEN created_at IS NULL THEN 'bad_time'
    END AS reason
    FROM fields
),
accepted AS (
    SELECT *, CASE raw_action WHEN 'created' THEN 'opened' ELSE raw_action END AS action
    FROM lines
    WHERE event_type = 'IssuesEvent' AND reason IS NULL
        AND raw_action IN ('opened', 'created', 'closed', 'reopened')
),
kept AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY created_at DESC, issue_updated_at DESC NULLS LAST, line DESC
    ) = 1
)"""

_HOURS_TO_CLOSE = hours_between("issue_created_at", "issue_closed_at")

# ``events``: the fact table deduplicated by event ID. ``latest``: each issue's latest event, with
# its resolution ``hours``. ``openings``: each issue's first ``opened`` event.
FACT_CTES = f"""
events AS (
    SELECT DISTINCT ON (event_id) * REPLACE (
        {utc("event_created_at")} AS event_created_at,
        {utc("issue_created_at")} AS issue_created_at,
        {utc("issue_closed_at")} AS issue_closed_at
    )
    FROM fct_issue_event
),
latest AS (
    SELECT *, CASE WHEN issue_state = 'closed' AND {_HOURS_TO_CLOSE} >= 0 THEN {_HOURS_TO_CLOSE} END AS hours
    FROM events
    QUALIFY row_number() OVER (
        PARTITION BY issue_id ORDER BY event_created_at DESC, event_id DESC
    ) = 1
),
openings AS (
    SELECT * FROM events WHERE action = 'opened'
    QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY event_created_at, event_id) = 1
)"""

TEXT_CHARS = "coalesce(length(issue_title), 0) + coalesce(length(issue_body), 0)"


def words(text: str) -> str:
    return rf"regexp_extract_all(coalesce({text}, ''), '[\p{{L}}\p{{N}}]+')"


# ``issues``: the training issues with their target, tokens and tabular features.
ISSUES_CTE = f"""
issues AS (
    SELECT *,
        {utc("issue_created_at")} AS created,
        {utc("issue_closed_at")} AS closed,
        CASE WHEN {_HOURS_TO_CLOSE} >= 0 THEN {_HOURS_TO_CLOSE} END AS hours,
        {words("lower(issue_title)")} || {words("lower(issue_body)")} AS tokens,
        coalesce(len(labels), 0) AS label_count,
        {TEXT_CHARS} AS text_chars,
        isodow({utc("issue_created_at")}) - 1 AS weekday
    FROM training_issues
)"""


def deduplicated_dimension(table: str, order_column: str) -> str:
    """Build a subquery that deduplicates a dimension by ID.

    Keeps the row with the highest ``order_column`` value, breaking ties by ``url``.
    """
    return f"""(
        SELECT * FROM {table}
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY {order_column} DESC NULLS LAST, url DESC NULLS LAST
        ) = 1
    )"""


def label_names(labels: str) -> str:
    return f"coalesce(list_distinct([lower(entry.name) FOR entry IN {labels}]), [])"
