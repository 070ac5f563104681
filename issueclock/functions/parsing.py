"""Strict parsers for JSON values. Malformed input returns null instead of raising an error.

Spark's casts alone are too lenient: they accept ``" 7"`` as a number and ``"2024"`` as a timestamp.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr, schema_of_variant, when

_INTEGER = r"\A-?\d+\z"

# Regex fragments for an ISO-8601 timestamp in extended format.
_DATETIME_TO_MINUTE = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_FRACTION = r"(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# (pattern, replacement) pairs, applied in order, that normalize other ISO-8601 variants.
_NORMALIZATION_RULES = (
    (r"\A(\d{4}W?\d{3,4}T\d\d)(\d\d)(\d\d)", "$1:$2:$3"),
    (r"\A(\d{4}W?\d{3,4}T\d\d)(\d\d)(?=[Z+-]|\z)", "$1:$2"),
    (r"\A(\d{4})(\d\d)(\d\d)T", "$1-$2-$3T"),
    (r"\A(\d{4})(\d{3})T", "$1-$2T"),
    (r"\A(\d{4})(W\d\d)(\d)T", "$1-$2-$3T"),
    (r"T\d\d(?=[Z+-]|\z)", "$0:00"),
    (r"T\d\d:\d\d(?=[Z+-]|\z)", "$0:00"),
    (",", "."),
    (r"T[\d:.]+\z", "$0Z"),
)

# Other variants are parsed in three SQL steps: normalize to extended format, convert to a calendar
# date, and cast to a timestamp. Each step receives the previous step's output as ``time``.
_EXTENDED_FORMAT_SQL = reduce(
    lambda sql, rule: f"regexp_replace({sql}, r'{rule[0]}', r'{rule[1]}')",
    _NORMALIZATION_RULES,
    # Reject a basic-format date combined with an extended-format time.
    r"CASE WHEN time NOT RLIKE r'\A[\dW]+T\d\d:' THEN time END",
)

_YEAR_START_SQL = "try_cast(left(time, 4) || '-01-01' AS date)"
_DAY_OF_YEAR_SQL = r"try_cast(regexp_extract(time, r'\A\d{4}-(\d{3})T') AS int)"
_WEEK_SQL = r"try_cast(regexp_extract(time, r'\A\d{4}-W(\d\d)-[1-7]T') AS int)"
_WEEKDAY_SQL = "try_cast(substr(time, 10, 1) AS int)"
_ORDINAL_DATE_SQL = f"date_add({_YEAR_START_SQL}, {_DAY_OF_YEAR_SQL} - 1)"
# ISO week 1 is the week containing 4 January.
_WEEK_DATE_SQL = f"date_add(trunc(date_add({_YEAR_START_SQL}, 3), 'week'), 7 * {_WEEK_SQL} + {_WEEKDAY_SQL} - 8)"
_CALENDAR_DATE_SQL = f"""CASE
    WHEN dayofyear({_ORDINAL_DATE_SQL}) = {_DAY_OF_YEAR_SQL} THEN string({_ORDINAL_DATE_SQL}) || substr(time, 9)
    WHEN weekofyear({_WEEK_DATE_SQL}) = {_WEEK_SQL} THEN string({_WEEK_DATE_SQL}) || substr(time, 11)
    ELSE time
END"""

_LEAP_SECOND_SQL = (
    "(try_cast(overlay(time PLACING '59' FROM 18) AS timestamp) + INTERVAL 1 SECOND)"
)
_TO_TIMESTAMP_SQL = rf"""CASE
    WHEN time NOT RLIKE r'\A{_DATETIME_TO_MINUTE}:\d\d{_FRACTION}{_ZONE}\z' THEN NULL
    WHEN substr(time, 18, 2) <> '60' THEN try_cast(time AS timestamp)
    WHEN unix_seconds({_LEAP_SECOND_SQL}) % 86400 <> 0 THEN NULL
    WHEN day(date_from_unix_date(int(unix_seconds({_LEAP_SECOND_SQL}) div 86400))) = 1 THEN {_LEAP_SECOND_SQL}
END"""

_PARSE_TIMESTAMP_SQL = rf"""CASE
    WHEN time RLIKE r'\A{_DATETIME_TO_MINUTE}:[0-5]\d{_FRACTION}{_ZONE}\z'
        THEN try_cast(time AS timestamp)
    WHEN time IS NOT NULL THEN transform(
        transform(array({_EXTENDED_FORMAT_SQL}), time -> {_CALENDAR_DATE_SQL}),
        time -> {_TO_TIMESTAMP_SQL}
    )[0]
END"""


def parse_integer(text: Column) -> Column:
    """Parse a decimal string as a 64-bit integer."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_boolean(text: Column) -> Column:
    return when(text.isin("true", "false"), text == "true")


def parse_text(value: Column) -> Column:
    """Cast a variant holding a JSON scalar to a string. Objects and arrays return null."""
    # Only OBJECT<...> and ARRAY<...> schemas end in ">".
    return when(~schema_of_variant(value).endswith(">"), value.cast("string"))


def parse_timestamps(*columns: Column) -> Column:
    """Parse ISO-8601 string columns into an array of timestamps.

    Supports calendar, ordinal and week dates in basic or extended format. Minutes and seconds
    default to 0 and the time zone to UTC. A leap second is accepted at the end of any month and
    rolls over to the next second. The expression is large and slow to plan, so parse all of a
    row's timestamps in a single call.
    """
    return call_function(
        "transform", array(*columns), expr(f"time -> {_PARSE_TIMESTAMP_SQL}")
    )


def parse_time(text: Column) -> Column:
    """Parse a single ISO-8601 timestamp. See :func:`parse_timestamps`."""
    return parse_timestamps(text)[0]
