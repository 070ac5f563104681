"""DuckDB SQL equivalents of the maintenance job results."""

from issueclock.plans.shared_sql import utc

CREATED_TABLE_COUNTS = """
SELECT 'dim_repo' AS table_name, NULL::VARCHAR AS action, count(*) AS row_count
FROM (SELECT DISTINCT * FROM dim_repo)
UNION ALL
SELECT 'dim_org', NULL, count(*) FROM (SELECT DISTINCT * FROM dim_org)
UNION ALL
SELECT unnest(['fct_issue_event', 'fct_issue_events']), action, count(DISTINCT event_id)
FROM fct_issue_event WHERE action IN ('opened', 'closed', 'reopened') GROUP BY action
"""

DEDUPLICATED_EVENTS = f"""
SELECT event_id, action, issue_id, {utc("event_created_at")} AS event_created_at,
    count(*) - 1 AS copies_removed
FROM fct_issue_event GROUP BY ALL
"""

_PROJECTED_GB = "sum(file_size_in_bytes) / pow(2, 30) * 12 AS table_size_gb"

FACT_SIZE = (
    f"SELECT {_PROJECTED_GB} FROM warehouse_files WHERE table_name = 'fct_issue_event'"
)

DIM_REPO_SIZE = (
    f"SELECT {_PROJECTED_GB} FROM warehouse_files WHERE table_name = 'dim_repo'"
)

SIZE_BY_PARTITION = f"""
SELECT table_name, partition_action, count(*) AS file_count,
    count(*) FILTER (f.record_count = 0) AS empty_files,
    sum(f.record_count)::BIGINT AS record_count,
    sum(file_size_in_bytes)::BIGINT AS total_bytes,
    max(file_size_in_bytes) AS largest_file_bytes,
    sum(file_size_in_bytes) / nullif(sum(f.record_count), 0) AS bytes_per_record,
    {_PROJECTED_GB}
FROM warehouse_files f GROUP BY table_name, partition_action
"""
