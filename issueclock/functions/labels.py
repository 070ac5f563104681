"""Column expressions for an issue's labels array. A null array is treated as empty."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    lower,
    transform,
)

from issueclock.functions.columns import ColumnOrName, as_column, flag, or_zero


def label_count(labels: ColumnOrName = "labels") -> Column:
    """Count the labels, including duplicates."""
    return or_zero(array_size(as_column(labels)["name"]))


def label_names(labels: ColumnOrName = "labels") -> Column:
    """Return distinct label names, lowercased because case varies by repo (``bug``, ``Bug``)."""
    names = transform(
        array_compact(as_column(labels)["name"]), lambda name: lower(name)
    )
    return coalesce(array_distinct(names), array().cast("array<string>"))


def label_presence(
    labels: ColumnOrName = "labels", names: Iterable[str] = ()
) -> list[Column]:
    """Return ``label_count``, ``has_labels`` and a 0/1 ``label_<name>`` column for each name."""
    count = label_count(labels)
    issue_labels = label_names(labels)
    return [
        count.alias("label_count"),
        flag(count > 0).alias("has_labels"),
        *(
            flag(array_contains(issue_labels, name.lower())).alias(f"label_{name}")
            for name in names
        ),
    ]
