"""Builders for test rows and archive files. All names and text are synthetic."""

import gzip
import json
from datetime import timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from issueclock.functions.times import utc
from issueclock.schemas import ARCHIVE_LINES, TRAINING_ISSUES, WIDE_FACT

START = utc(2024, 12, 1)


def arrow_table(table, rows):
    """Build an Arrow table from dict rows, filling missing columns with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema))


def make_df(spark, table, rows):
    return spark.createDataFrame(arrow_table(table, rows), table.schema)


def at(hours):
    return START + timedelta(hours=hours)


def iso(moment):
    return f"{moment:%Y-%m-%dT%H:%M:%SZ}"


def event_line(event_id, action="opened", hour=0, issue=None, **fields):
    """Build a JSON archive line; ``issue`` and ``fields`` override a valid event's defaults."""
    event = {
        "id": str(event_id),
        "type": "IssuesEvent",
        "created_at": iso(at(hour)),
        "actor": {"id": 7, "login": "ada", "url": "u/ada"},
        "repo": {"id": 5, "name": "acme/anvil", "url": "r/anvil"},
        "org": {"id": 3, "login": "acme", "url": "o/acme"},
        "payload": {
            "action": action,
            "issue": {
                "id": 100,
                "title": "It breaks",
                "state": "open",
                "created_at": iso(START),
            }
            | (issue or {}),
        },
    }
    return json.dumps(event | fields, ensure_ascii=False)


def make_lines_df(spark, *lines, file_name="2024-12-01-0.json.gz"):
    return make_df(
        spark, ARCHIVE_LINES, [{"file_name": file_name, "line": line} for line in lines]
    )


def write_hourly_file(archive_dir, name, *lines):
    archive_dir.mkdir(exist_ok=True)
    (archive_dir / name).write_bytes(
        gzip.compress("".join(f"{line}\n" for line in lines).encode())
    )


def make_event(event_id, issue_id, action, hour, **columns):
    """Build a wide fact table row for an issue created at ``START``."""
    is_closed = action == "closed"
    return {
        "event_id": event_id,
        "issue_id": issue_id,
        "action": action,
        "event_created_at": at(hour),
        "issue_state": "closed" if is_closed else "open",
        "issue_created_at": START,
        "issue_closed_at": at(hour) if is_closed else None,
    } | columns


def make_fact_df(spark, *events):
    return make_df(spark, WIDE_FACT, list(events))


def make_issue(issue_id, title, hours, created=utc(2023, 3, 6), **columns):
    """Build a training issue closed after ``hours``, or still open if ``hours`` is None."""
    return {
        "issue_id": issue_id,
        "repo_id": 1,
        "issue_title": title,
        "issue_created_at": created,
        "issue_closed_at": None if hours is None else created + timedelta(hours=hours),
    } | columns


def make_issues_df(spark, issues):
    return make_df(spark, TRAINING_ISSUES, list(issues))
