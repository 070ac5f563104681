"""Schemas of the warehouse tables and the model job inputs."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Issue actions recorded in the fact tables.
ACTIONS = ("opened", "closed", "reopened")

# An issue's events are ordered by event time, with the event id as the tiebreaker.
EVENT_ORDER = ("event_created_at", "event_id")

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()

_UNDECLARED_COMMENT = "Found in the files, but not declared"


@dataclass(frozen=True)
class Table:
    """A table definition. Uniqueness of ``key`` is enforced by the writers, not by storage."""

    name: str
    schema: StructType
    comment: str
    key: str | None = None
    partition_by: tuple[str, ...] = ()

    def describing(self, actual_schema: StructType) -> Table:
        """Return a copy of this table with ``actual_schema`` and the declared column comments."""
        return replace(self, schema=_with_declared_comments(actual_schema, self.schema))


def _with_declared_comments(actual: DataType, declared: DataType | None) -> DataType:
    if isinstance(actual, ArrayType):
        return ArrayType(
            _with_declared_comments(
                actual.elementType, getattr(declared, "elementType", None)
            )
        )
    if not isinstance(actual, StructType):
        # Some writers store timestamps without a time zone; all of ours are UTC.
        return TIMESTAMP if isinstance(actual, TimestampNTZType) else actual
    declared_fields = {field.name: field for field in getattr(declared, "fields", ())}
    fields = []
    for actual_field in actual:
        declared_field = declared_fields.get(actual_field.name, actual_field)
        comment = declared_field.metadata.get("comment", _UNDECLARED_COMMENT)
        fields.append(
            (
                actual_field.name,
                _with_declared_comments(actual_field.dataType, declared_field.dataType),
                comment,
            )
        )
    return _build_struct(*fields)


def _build_struct(*fields: tuple[str, DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, data_type, metadata={"comment": comment})
            for name, data_type, comment in fields
        ]
    )


CREATOR = _build_struct(
    ("id", BIGINT, "The author's account"),
    ("login", STRING, "The author's account name at the time of the event"),
    ("url", STRING, "Where the site's API serves the account"),
    ("is_bot", INT, "1 for an automated account, else 0"),
)

LABEL = _build_struct(
    ("color", STRING, "Display color as six hexadecimal digits"),
    (
        "default",
        BooleanType(),
        "Whether the site gives this label to every new repository",
    ),
    ("description", STRING, "What the maintainers use the label for"),
    ("id", BIGINT, "Identifies the label; equal names differ between repositories"),
    ("name", STRING, "Text shown on the label, in the maintainers' spelling"),
    ("node_id", STRING, "The site's opaque global identifier"),
    ("url", STRING, "Where the site's API serves the label"),
)

MILESTONE = _build_struct(
    ("id", BIGINT, "Identifies the milestone"),
    ("title", STRING, "Short name, often a version number"),
    ("description", STRING, "What the milestone is meant to deliver"),
    ("state", STRING, "open while work goes on, then closed"),
    ("closed_issues", BIGINT, "How many of its issues were done"),
    ("open_issues", BIGINT, "How many of its issues were left"),
    ("due_on", TIMESTAMP, "Planned end; null if none was set"),
    ("created_at", TIMESTAMP, "When it was set up"),
    ("updated_at", TIMESTAMP, "Its last change, which orders its snapshots"),
    ("closed_at", TIMESTAMP, "When it ended; null until then"),
)

WIDE_FACT = Table(
    "fct_issue_event",
    _build_struct(
        ("event_id", BIGINT, "Key of the table; a redelivered event keeps its id"),
        ("action", STRING, "What happened: opened, closed or reopened"),
        ("issue_title", STRING, "Headline as the event showed it"),
        ("issue_body", STRING, "Full text as the event showed it"),
        (
            "author_association",
            STRING,
            "The author's tie to the repository, such as MEMBER",
        ),
        (
            "issue_state",
            STRING,
            "open or closed; trusted over action where they disagree",
        ),
        (
            "issue_state_reason",
            STRING,
            "Why the state last changed, such as not_planned",
        ),
        ("issue_creator", CREATOR, "Who filed the issue; not always who acted"),
        ("issue_comment_count", BIGINT, "Comments up to the event"),
        ("num_assignees", INT, "People assigned at the event"),
        ("labels", ArrayType(LABEL), "Labels at the event, in the order delivered"),
        (
            "milestone",
            MILESTONE,
            "The issue's milestone as it then stood; null if it had none",
        ),
        (
            "issue_created_at",
            TIMESTAMP,
            "When the issue was filed; durations start here",
        ),
        ("issue_closed_at", TIMESTAMP, "The issue's last close; durations end here"),
        ("issue_updated_at", TIMESTAMP, "The issue's last change"),
        (
            "event_created_at",
            TIMESTAMP,
            "When the event was recorded; used only for ordering",
        ),
        ("issue_id", BIGINT, "Refers to dim_issue"),
        ("user_id", BIGINT, "Who acted; refers to dim_user"),
        ("org_id", BIGINT, "Refers to dim_org; null for personal repositories"),
    ),
    "One row per issue event, with a snapshot of the issue",
    key="event_id",
    partition_by=("action",),
)

NARROW_FACT = Table(
    "fct_issue_events",
    StructType(
        [
            WIDE_FACT.schema[name]
            for name in ("event_id", "action", "issue_id", "user_id", "org_id")
        ]
        + _build_struct(("created_at", TIMESTAMP, "When the event was recorded")).fields
    ),
    "One row per issue event, keys only",
    key="event_id",
    partition_by=("action",),
)


def _named_dimension(name: str, entity: str, name_col: str) -> Table:
    schema = _build_struct(
        ("id", BIGINT, f"Identifies the {entity} across renames"),
        (name_col, STRING, f"What the {entity} was last called"),
        ("url", STRING, f"Where the site's API serves the {entity}"),
    )
    return Table(name, schema, f"One row per {entity}", key="id")


DIM_REPO = _named_dimension("dim_repo", "repository", "name")
DIM_ORG = _named_dimension("dim_org", "organization", "name")
DIM_USER = _named_dimension("dim_user", "user", "login")

DIM_ISSUE = Table(
    "dim_issue",
    _build_struct(
        ("id", BIGINT, "Identifies the issue across repositories"),
        ("repo_id", BIGINT, "Where it was first seen; refers to dim_repo"),
        ("creator_id", BIGINT, "Who filed it"),
        ("created_at", TIMESTAMP, "When it was filed"),
    ),
    "One row per issue, with what never changes about it",
    key="id",
)

ARCHIVE_LINES = Table(
    "archive_lines",
    _build_struct(
        ("file_name", STRING, "The hourly file that delivered the line"),
        ("line", STRING, "The line, unchanged"),
    ),
    "One row per line of the hourly event files",
)

QUARANTINE = Table(
    "quarantine",
    StructType(
        ARCHIVE_LINES.schema.fields
        + _build_struct(
            ("reason", STRING, "The first rule that the line breaks")
        ).fields
    ),
    "Archive lines that could not be loaded, repeats included",
)

DAMAGED_FILES = Table(
    "quarantined_files",
    _build_struct(
        ("file_name", STRING, "The hourly file to fetch again"),
        ("status", STRING, "truncated if its first lines were loaded, else unreadable"),
        ("reason", STRING, "cut_off, stray_end, empty, not_gzip or corrupt"),
        ("whole_lines", BIGINT, "The lines that could be read"),
        ("file_size_in_bytes", BIGINT, "Its size when it was checked"),
        (
            "modified_millis",
            BIGINT,
            "Its modification time then, which tells a new copy",
        ),
    ),
    "Hourly files that could not be read in full, until a sound copy is loaded",
    key="file_name",
)

_LINE_HASH = ("line_hash", BIGINT, "Tells the versions of one event apart")

SIGHTINGS = Table(
    "sightings",
    _build_struct(
        ("dimension", STRING, "The dimension's table"),
        ("id", BIGINT, "The row of that dimension"),
        ("event_created_at", TIMESTAMP, "When the event behind the row was recorded"),
        ("event_id", BIGINT, "That event"),
        _LINE_HASH,
        ("revision", INT, "From 1 for each row; the greatest stands"),
    ),
    "The events that the rows of the dimensions were taken from",
    key="id",
    partition_by=("dimension",),
)

SIGHTED_LINES = Table(
    "sighted_lines",
    _build_struct(
        ("event_id", BIGINT, "The event"),
        _LINE_HASH,
        ("line", STRING, "Its line, unchanged"),
    ),
    "The archive lines behind the sightings",
    key="event_id",
)

WAREHOUSE_FILES = Table(
    "warehouse_files",
    _build_struct(
        ("file_path", STRING, "Where the data file lies"),
        ("table_name", STRING, "The table it belongs to"),
        ("partition_action", STRING, "Its partition; null in unpartitioned tables"),
        ("record_count", BIGINT, "Rows in the file"),
        ("file_size_in_bytes", BIGINT, "Size on storage"),
    ),
    "One row per data file of a warehouse",
    key="file_path",
)

# Issue attributes captured in each event, and therefore available as model inputs.
SNAPSHOT_COLUMNS = (
    "issue_title",
    "issue_body",
    "author_association",
    "issue_creator",
    "issue_comment_count",
    "num_assignees",
    "labels",
    "milestone",
    "issue_created_at",
)

TRAINING_ISSUES = Table(
    "training_issues",
    StructType(
        _build_struct(
            ("issue_id", BIGINT, "Identifies the issue"),
            ("repo_id", BIGINT, "Its repository"),
        ).fields
        + [WIDE_FACT.schema[name] for name in (*SNAPSHOT_COLUMNS, "issue_closed_at")]
    ),
    "One row per issue as it was opened, with its last known close",
    key="issue_id",
)

WORD_VECTORS = Table(
    "word_vectors",
    _build_struct(
        ("word", STRING, "The word, matched exactly"),
        ("vector", ArrayType(FloatType()), "Its embedding"),
    ),
    "Pretrained word vectors",
    key="word",
)

LOGGED_PREDICTIONS = Table(
    "logged_predictions",
    _build_struct(
        ("config", STRING, "The model configuration"),
        ("issue_id", BIGINT, "The scored issue"),
        ("repo_id", BIGINT, "Its repository"),
        ("split", STRING, "train, validation or test"),
        ("actual_hours", DoubleType(), "Its resolution time; null while open"),
        ("predicted_hours", DoubleType(), "What the model said"),
    ),
    "One row per configuration and scored issue",
    partition_by=("config",),
)

LIVE_PREDICTIONS = Table(
    "live_predictions",
    _build_struct(
        ("event_id", BIGINT, "The opening that was scored"),
        ("issue_id", BIGINT, "Its issue"),
        ("predicted_hours", DoubleType(), "Expected time to resolution"),
    ),
    "One row per opening, scored when it arrived",
    key="event_id",
)
