"""Conform the nested fields of a parsed issue payload to the wide fact table's schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_size, struct, transform, when
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from issueclock.functions.columns import flag, or_zero
from issueclock.functions.parsing import (
    parse_boolean,
    parse_integer,
    parse_text,
    parse_timestamps,
)
from issueclock.schemas import CREATOR, LABEL, MILESTONE

_CONVERSIONS = {
    BooleanType(): parse_boolean,
    LongType(): parse_integer,
    StringType(): parse_text,
}


def _conform_to_schema(raw: Column, schema: StructType) -> Column:
    timestamp_fields = [
        field.name for field in schema if field.dataType == TimestampType()
    ]

    def build_struct(timestamps: Column | None) -> Column:
        values = (
            (
                timestamps[timestamp_fields.index(f.name)]
                if f.name in timestamp_fields
                else _CONVERSIONS[f.dataType](raw[f.name])
            )
            for f in schema
        )
        return struct(*(value.alias(name) for value, name in zip(values, schema.names)))

    if not timestamp_fields:
        return when(raw.isNotNull(), build_struct(None))
    # Bind the timestamps to a lambda argument so they are parsed once rather than once per field.
    wrapped_timestamps = array(
        parse_timestamps(*(raw[name] for name in timestamp_fields))
    )
    return when(raw.isNotNull(), transform(wrapped_timestamps, build_struct)[0])


def extract_creator(user: Column) -> Column:
    """Extract the issue's author, flagging bots by account type or a ``[bot]`` login suffix."""
    login = parse_text(user["login"])
    is_bot = (user["type"] == "Bot") | login.endswith("[bot]")
    creator = struct(
        parse_integer(user["id"]).alias("id"),
        login.alias("login"),
        parse_text(user["url"]).alias("url"),
        flag(is_bot).alias("is_bot"),
    )
    return when(user.isNotNull(), creator).cast(CREATOR.simpleString())


def extract_labels(labels: Column) -> Column:
    """Conform labels to ``LABEL``, preserving order, null elements, and null vs. empty arrays."""
    return transform(labels, lambda label: _conform_to_schema(label, LABEL))


def extract_milestone(milestone: Column) -> Column:
    return _conform_to_schema(milestone, MILESTONE)


def assignee_count(assignees: Column) -> Column:
    return or_zero(array_size(assignees))
