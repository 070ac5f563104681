"""Expressions for the prediction target: the time from an issue's creation to its last close."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from issueclock.functions.columns import ColumnOrName, as_column
from issueclock.functions.times import MICROS_PER_HOUR, micros_between

# Bin edges, in hours, for the resolution classes: under a day, under a week, a week or more.
CLASS_EDGES = (24, 168)


def micros_to_close() -> Column:
    """Return microseconds from creation to close, or null if negative or a timestamp is missing."""
    micros = micros_between("issue_created_at", "issue_closed_at")
    return when(micros >= 0, micros)


def hours_to_close() -> Column:
    """Return hours to close for rows without a state, where a close timestamp implies resolved."""
    return micros_to_close() / MICROS_PER_HOUR


def resolution_micros() -> Column:
    """Return :func:`micros_to_close` if the event's issue state is ``closed``, otherwise null."""
    return when(col("issue_state") == "closed", micros_to_close())


def resolution_hours() -> Column:
    return resolution_micros() / MICROS_PER_HOUR


def is_open() -> Column:
    return col("issue_state").eqNullSafe("open")


def resolution_class(
    hours: ColumnOrName, edges: Sequence[float] = CLASS_EDGES
) -> Column:
    """Return the bin index of ``hours`` (the number of edges <= it), or null for null input."""
    return sum((as_column(hours) >= edge).cast("int") for edge in edges)
