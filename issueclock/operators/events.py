"""Parse archive lines into events and build fact rows from them.

All knowledge of the archive's JSON layout is in this module. Lines are parsed in two steps: a
lightweight pass extracts ids, names and timestamps from every line, then text, labels and milestone
are parsed only for the event versions that remain after deduplication.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    explode,
    from_json,
    get,
    left,
    lit,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from issueclock.functions.parsing import parse_integer, parse_text, parse_timestamps
from issueclock.functions.payload import (
    assignee_count,
    extract_creator,
    extract_labels,
    extract_milestone,
)
from issueclock.functions.times import MICROSECOND_TIMESTAMP_OPTIONS
from issueclock.operators.keyed import greatest_per_key
from issueclock.schemas import (
    ACTIONS,
    EVENT_ORDER,
    LABEL,
    MILESTONE,
    NARROW_FACT,
    WIDE_FACT,
)
from issueclock.sources.storage import checkpointed

ISSUE_EVENT_TYPE = "IssuesEvent"

# Maps alternative action names to their canonical form.
ACTION_ALIASES = {"created": "opened"}

# Deduplication keeps each event's greatest version in this sort order.
VERSION_ORDER = ("event_created_at", "issue_updated_at", "line")

MAX_CONTESTED_EVENTS = 1_000_000

# Parsed columns needed by the narrow fact alone, and by the narrow fact plus the dimensions.
NARROW_COLUMNS = ("action", "issue_id", "user_id", "org_id")
KEY_COLUMNS = (
    *("action", "issue_id", "creator_id", "issue_created_at"),
    *("user_id", "user_login", "user_url"),
    *("repo_id", "repo_name", "repo_url"),
    *("org_id", "org_name", "org_url"),
)


def _string_fields_ddl(*names: str) -> str:
    return ", ".join(f"`{name}` string" for name in names)


def _leaf_fields_ddl(schema: StructType) -> str:
    dtypes = (
        "variant" if field.dataType == StringType() else "string" for field in schema
    )
    return ", ".join(f"`{name}` {dtype}" for name, dtype in zip(schema.names, dtypes))


# Leaf fields are read as strings and cast afterwards: ids may be quoted or unquoted, and one
# malformed field must not invalidate the others.
_ENVELOPE_SCHEMA = f"""
    {_string_fields_ddl("id", "type", "created_at")},
    actor struct<{_string_fields_ddl("id", "login", "url")}>,
    repo struct<{_string_fields_ddl("id", "name", "url")}>,
    org struct<{_string_fields_ddl("id", "login", "url")}>,
    payload struct<
        action string,
        issue struct<
            {_string_fields_ddl("id", "state", "created_at", "updated_at", "closed_at")},
            user struct<id string>
        >
    >
"""
# Text fields are read as variants, because reading an object as a string returns its raw JSON.
_SNAPSHOT_SCHEMA = f"""
    payload struct<issue struct<
        title variant, body variant, author_association variant, state_reason variant,
        comments string,
        user struct<id string, login variant, url variant, type string>,
        assignees array<string>,
        labels array<struct<{_leaf_fields_ddl(LABEL)}>>,
        milestone struct<{_leaf_fields_ddl(MILESTONE)}>
    >>
"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Randomly generated per process, so that no input line can contain it.
_SENTINEL_TOKEN = secrets.token_hex(8)


def _extract_envelope_string(event: Column, path: str) -> Column:
    """Extract the string at ``path``, or null if the value is an object or an array.

    The parser returns objects and arrays as raw JSON. Real strings rarely start with a bracket, so
    the line is reparsed to check the type only in that case.
    """
    raw_text = reduce(lambda parent, name: parent[name], path.split("."), event)
    reparsed = parse_text(
        try_variant_get(try_parse_json("line"), f"$.{path}", "variant")
    )
    return when(left(raw_text, lit(1)).isin("{", "["), reparsed).otherwise(raw_text)


def _parse_event_timestamps(event: Column) -> Column:
    issue = event["payload"]["issue"]
    issue_timestamps = (
        issue[name] for name in ("created_at", "updated_at", "closed_at")
    )
    return parse_timestamps(event["created_at"], *issue_timestamps)


def _parse_typed_fields(event: Column, timestamps: Column) -> Column:
    issue = event["payload"]["issue"]
    return struct(
        event["type"].alias("event_type"),
        event["payload"]["action"].alias("action"),
        parse_integer(event["id"]).alias("event_id"),
        timestamps[0].alias("event_created_at"),
        parse_integer(event["actor"]["id"]).alias("user_id"),
        _extract_envelope_string(event, "actor.login").alias("user_login"),
        _extract_envelope_string(event, "actor.url").alias("user_url"),
        parse_integer(event["repo"]["id"]).alias("repo_id"),
        _extract_envelope_string(event, "repo.name").alias("repo_name"),
        _extract_envelope_string(event, "repo.url").alias("repo_url"),
        parse_integer(event["org"]["id"]).alias("org_id"),
        _extract_envelope_string(event, "org.login").alias("org_name"),
        _extract_envelope_string(event, "org.url").alias("org_url"),
        parse_integer(issue["id"]).alias("issue_id"),
        parse_integer(issue["user"]["id"]).alias("creator_id"),
        _extract_envelope_string(event, "payload.issue.state").alias("issue_state"),
        timestamps[1].alias("issue_created_at"),
        timestamps[2].alias("issue_updated_at"),
        timestamps[3].alias("issue_closed_at"),
    )


def _add_parsed_event(lines: DataFrame) -> DataFrame:
    """Add ``event``: the line's typed fields, or null unless it is exactly one JSON object."""
    # The parser stops after the first JSON value. Wrapping the line between two sentinels forces it
    # to read the whole line, and a line that closes the array early loses one of the sentinels.
    sentinel = f'{{"seal":"{_SENTINEL_TOKEN}"}}'
    wrapped_json = concat(
        lit(f'{{"values":[{sentinel},'), "line", lit(f",{sentinel}]}}")
    )
    schema = f"values array<struct<{_ENVELOPE_SCHEMA}, seal string>>, fault string"
    parsed = lines.withColumn(
        "frame", from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
    )
    wrapper = col("frame")
    before, value, after = (get(wrapper["values"], index) for index in range(3))
    has_sentinels = (before["seal"] == _SENTINEL_TOKEN) & (
        after["seal"] == _SENTINEL_TOKEN
    )

    # A schema mismatch also marks a record as corrupt, so recheck corrupt records for syntax only.
    syntax_error = from_json(
        wrapped_json, "absent boolean, fault string", _STRICT_JSON_OPTIONS
    )["fault"]
    is_object = (
        has_sentinels
        & value.isNotNull()
        & (wrapper["fault"].isNull() | syntax_error.isNull())
    )
    with_timestamps = parsed.withColumn("times", _parse_event_timestamps(value))
    typed = with_timestamps.withColumn(
        "event", when(is_object, _parse_typed_fields(value, col("times")))
    )
    # The explode stops the optimizer from inlining the parse into every downstream filter.
    return typed.select(*lines.columns, explode(array("event")).alias("event"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's typed fields (null if missing or unparseable) and a rejection ``reason``.

    ``reason`` is the first validation rule that the line fails, or null. The id and timestamp rules
    apply only to issue events.
    """
    is_object = col("event").isNotNull().alias("is_object")
    parsed = _add_parsed_event(lines).select(*lines.columns, is_object, "event.*")
    is_issue_event = col("event_type") == ISSUE_EVENT_TYPE
    reason = (
        when(~col("is_object"), "malformed_json")
        .when(is_issue_event & col("event_id").isNull(), "bad_event_id")
        .when(is_issue_event & col("issue_id").isNull(), "bad_issue_id")
        .when(is_issue_event & col("event_created_at").isNull(), "bad_time")
    )
    return parsed.withColumn("reason", reason)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNotNull()).select(
        "file_name", "line", "reason"
    )


def clean_events(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid lines, unchanged, and rejected lines with their reason."""
    parsed = parse_lines(lines)
    return parsed.filter(col("reason").isNull()).select(
        *lines.columns
    ), get_rejected_lines(parsed)


def is_accepted(actions: Sequence[str] = ACTIONS) -> Column:
    """Check whether a parsed line is a valid issue event with one of ``actions`` or its alias."""
    action_names = [
        *actions,
        *(alias for alias, name in ACTION_ALIASES.items() if name in actions),
    ]
    return (
        (col("event_type") == ISSUE_EVENT_TYPE)
        & col("action").isin(action_names)
        & col("reason").isNull()
    )


def filter_issue_events(
    parsed: DataFrame, actions: Sequence[str] = ACTIONS
) -> DataFrame:
    """Return the accepted lines with ``action`` normalized. Duplicates are not removed."""
    return parsed.filter(is_accepted(actions)).replace(ACTION_ALIASES, subset="action")


def parse_accepted_events(lines: DataFrame) -> DataFrame:
    """Prefilter raw lines, parse only the candidates and apply :func:`filter_issue_events`."""
    line = col("line")
    is_candidate = line.contains(ISSUE_EVENT_TYPE) | line.contains("\\u00")
    return filter_issue_events(parse_lines(lines.filter(is_candidate)))


def dedup_events(accepted: DataFrame, *columns: str, **measures: Column) -> DataFrame:
    """Deduplicate by ``event_id``, returning ``columns`` from each event's latest version.

    ``measures`` aggregate over all versions of an event and may reference those columns.
    """
    required_columns = dict.fromkeys(("event_id", *VERSION_ORDER, *columns))
    deduped = greatest_per_key(
        accepted.select(*required_columns), ["event_id"], VERSION_ORDER, **measures
    )
    return deduped.select("event_id", *columns, *measures)


def nullify_unneeded_lines(accepted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set ``line`` to null unless it is a tiebreaker for ``columns``, to avoid shuffling it.

    The raw line only breaks ties between versions of an event with the same timestamp, and those
    rarely conflict. Finding the conflicts takes a pass over ``accepted``, which should therefore be
    materialized. If there are too many conflicts to broadcast, all lines are kept.
    """
    row_hash = xxhash64(to_json(struct(*columns), MICROSECOND_TIMESTAMP_OPTIONS))
    versions = accepted.groupBy(*EVENT_ORDER).agg(
        (F.min(row_hash) < F.max(row_hash)).alias("differ")
    )
    conflicts = versions.filter("differ").limit(MAX_CONTESTED_EVENTS + 1).toArrow()
    if conflicts.num_rows > MAX_CONTESTED_EVENTS:
        return accepted
    if conflicts.num_rows == 0:
        return accepted.withColumn("line", lit(None).cast("string"))
    conflict_flags = broadcast(accepted.sparkSession.createDataFrame(conflicts))
    flagged = accepted.join(conflict_flags, list(EVENT_ORDER), "left")
    return flagged.withColumn("line", when(col("differ"), col("line"))).drop("differ")


def line_hash() -> Column:
    return xxhash64("line").alias("line_hash")


def add_tiebreaker_lines(
    keys: DataFrame,
    lines: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``line`` onto materialized rows by ``line_hash``, only where a tiebreaker is needed.

    That is where versions of an event have the same timestamp and ``group_by`` values but differ in
    ``columns``. Such conflicts are rare, and if there are none, ``lines`` isn't read at all.
    """
    group_keys = [*group_by, *EVENT_ORDER]
    row_hash = xxhash64(to_json(struct(*columns), MICROSECOND_TIMESTAMP_OPTIONS))
    versions = keys.groupBy(*group_keys).agg(
        (F.min(row_hash) < F.max(row_hash)).alias("differ")
    )
    conflicts = versions.filter("differ")
    if conflicts.isEmpty():
        return keys.withColumn("line", lit(None).cast("string"))
    conflict_hashes = checkpointed(
        keys.join(conflicts, group_keys, "left_semi").select("line_hash").distinct()
    )
    if conflict_hashes.count() <= MAX_CONTESTED_EVENTS:
        conflict_hashes = broadcast(conflict_hashes)
    tiebreakers = (
        lines.select(line_hash(), "line")
        .join(conflict_hashes, "line_hash", "left_semi")
        .distinct()
    )
    return keys.join(checkpointed(tiebreakers), "line_hash", "left")


def parse_accepted_keys(
    lines: DataFrame, columns: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Run :func:`parse_accepted_events` once and checkpoint it, for jobs that need few ``columns``.

    A raw line is stored or shuffled only if it breaks a tie between conflicting values of those
    columns.
    """
    required_columns = dict.fromkeys(
        (*EVENT_ORDER, "issue_updated_at", *columns, *extra_columns)
    )
    keys = checkpointed(
        parse_accepted_events(lines).select(*required_columns, line_hash())
    )
    return add_tiebreaker_lines(keys, lines, columns)


def project_wide_fact(accepted: DataFrame) -> DataFrame:
    """Build one wide fact row per accepted event."""
    deduped = dedup_events(
        accepted,
        *(name for name in WIDE_FACT.schema.names[1:] if name in accepted.columns),
        "line",
    )
    snapshots = deduped.withColumn("snapshot", from_json("line", _SNAPSHOT_SCHEMA))
    issue = col("snapshot")["payload"]["issue"]
    return snapshots.withColumns(
        {
            "issue_title": parse_text(issue["title"]),
            "issue_body": parse_text(issue["body"]),
            "author_association": parse_text(issue["author_association"]),
            "issue_state_reason": parse_text(issue["state_reason"]),
            "issue_creator": extract_creator(issue["user"]),
            "issue_comment_count": parse_integer(issue["comments"]),
            "num_assignees": assignee_count(issue["assignees"]),
            "labels": extract_labels(issue["labels"]),
            "milestone": extract_milestone(issue["milestone"]),
        }
    ).select(*WIDE_FACT.schema.names)


def project_narrow_fact(events: DataFrame) -> DataFrame:
    """Select the narrow fact columns from already deduplicated events, such as wide fact rows."""
    renamed = events.withColumnRenamed("event_created_at", "created_at")
    return renamed.select(*NARROW_FACT.schema.names)


def build_narrow_fact(accepted: DataFrame) -> DataFrame:
    """Build one narrow fact row per accepted event, without parsing any issue text."""
    return project_narrow_fact(
        dedup_events(accepted, *NARROW_COLUMNS, "event_created_at")
    )
