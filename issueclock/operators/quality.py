"""Data quality checks for fact table errors that would distort resolution times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from issueclock.functions.columns import null_safe_not_equal, or_zero
from issueclock.operators.lifecycle import order_issue_history, select_issue_events
from issueclock.operators.ordered import Lag


def run_fact_quality_checks(fact: DataFrame) -> DataFrame:
    """Return one row per check with counts of distinct failing events and affected issues."""
    state = col("issue_state")
    closed_at = col("issue_closed_at")
    expected_state = when(col("action") == "closed", "closed").otherwise("open")
    row_checks = {
        "missing_created_at": col("issue_created_at").isNull(),
        "closed_without_time": (state == "closed") & closed_at.isNull(),
        "closed_before_created": closed_at < col("issue_created_at"),
        "state_mismatch": null_safe_not_equal(state, expected_state),
    }
    flagged = select_issue_events(
        fact,
        "action",
        *(is_invalid.alias(name) for name, is_invalid in row_checks.items()),
    )
    events = flagged.groupBy(*flagged.columns).agg(count("*").alias("copies"))
    events = order_issue_history(events).annotate(events, previous=Lag("action"))

    was_opened = bool_or(col("action") == "opened")
    failure_counts = {
        "repeated_row": count_if(col("copies") > 1),
        **{name: count_if(name) for name in row_checks},
        "repeated_action": count_if(col("action") == col("previous.action")),
        "never_opened": when(was_opened, 0).otherwise(count("*")),
    }
    per_issue = events.groupBy("issue_id").agg(
        *(n.alias(name) for name, n in failure_counts.items())
    )
    check_results = [
        struct(
            lit(name).alias("check_name"),
            or_zero(F.sum(name)).alias("events"),
            count_if(col(name) > 0).alias("issues"),
        )
        for name in failure_counts
    ]
    return per_issue.agg(array(*check_results).alias("checks")).select(inline("checks"))
