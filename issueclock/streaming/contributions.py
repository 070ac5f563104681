"""Track each issue's last contribution in Spark's keyed state, and emit only the deltas.

Each state row holds one block of consecutive issue IDs. IDs are assigned sequentially, so a batch
touches few blocks, and block size is bounded regardless of the total number of issues.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftright, unix_micros, when
from pyspark.sql.streaming.state import GroupStateTimeout

from issueclock.functions.columns import flag
from issueclock.functions.resolution import is_open, resolution_micros

# Each block spans 2 ** _BLOCK_BITS IDs. Changing this value invalidates existing checkpoints.
_BLOCK_BITS = 10

# An event's sort key, then the issue's contribution. All are non-null, since pandas would convert
# an integer column with nulls to floats.
_ORDER_COLUMNS = ("issue_id", "event_micros", "event_id")
_OUTCOME_COLUMNS = ("has_org", "org_id", "is_open", "is_resolved", "micros")


def _encode_events(events: DataFrame) -> DataFrame:
    columns = (
        col("issue_id"),
        unix_micros(col("event_created_at").cast("timestamp")),
        col("event_id"),
        flag(col("org_id").isNotNull()),
        col("org_id"),
        flag(is_open()),
        flag(resolution_micros().isNotNull()),
        resolution_micros(),
    )
    long_columns = (coalesce(column.cast("long"), lit(0)) for column in columns)
    return events.select(*long_columns).toDF(*_ORDER_COLUMNS, *_OUTCOME_COLUMNS)


def compute_contribution_deltas(events: DataFrame) -> DataFrame:
    """Convert an event stream into deltas to the totals per ``org_id``, which may be null.

    An issue's latest event determines its contribution. A newer event retracts the previous one,
    so ``issues``, ``open_issues``, ``resolved_issues`` and ``micros`` may be negative.
    Duplicate and stale events emit no rows. A replayed batch emits the same rows again.
    """
    state_columns = [*_ORDER_COLUMNS, *_OUTCOME_COLUMNS]
    outcome_slice = slice(len(_ORDER_COLUMNS), None)
    delta_columns = [*_OUTCOME_COLUMNS, "sign"]

    # Nested functions are pickled by value, so executors don't need the package installed.
    def get_latest_per_issue(rows: np.ndarray) -> np.ndarray:
        rows = rows[np.lexsort(rows.T[::-1])]
        return rows[np.append(rows[1:, 0] != rows[:-1, 0], True)] if len(rows) else rows

    def deduplicate_batches(batches):
        for batch in batches:
            yield pd.DataFrame(
                get_latest_per_issue(batch.to_numpy(np.int64)), columns=state_columns
            )

    def update_state(_, batches, state):
        state_bytes = state.get[0] if state.exists else b""
        previous = current = np.frombuffer(state_bytes, np.int64).reshape(
            -1, len(state_columns)
        )
        for batch in batches:
            current = get_latest_per_issue(
                np.vstack([current, batch[state_columns].to_numpy(np.int64)])
            )
        if current.tobytes() == state_bytes:
            return
        state.update((current.tobytes(),))
        indices = np.searchsorted(current[:, 0], previous[:, 0])
        is_unchanged = (
            current[indices, outcome_slice] == previous[:, outcome_slice]
        ).all(axis=1)
        additions = np.delete(current, indices[is_unchanged], axis=0)
        retractions = previous[~is_unchanged]
        signs = np.repeat([1, -1], [len(additions), len(retractions)])
        deltas = np.column_stack(
            [np.vstack([additions, retractions])[:, outcome_slice], signs]
        )
        yield pd.DataFrame(deltas, columns=delta_columns)

    encoded_df = _encode_events(events)
    # Stateful operators have no map-side combine, so deduplicate hot issues before the shuffle.
    deltas_df = (
        encoded_df.mapInPandas(deduplicate_batches, encoded_df.schema)
        .withColumn("block", shiftright("issue_id", _BLOCK_BITS))
        .groupBy("block")
        .applyInPandasWithState(
            update_state,
            ", ".join(f"{name} long" for name in delta_columns),
            "issues binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    sign = col("sign")
    return deltas_df.select(
        when(col("has_org") == 1, col("org_id")).alias("org_id"),
        sign.alias("issues"),
        (sign * col("is_open")).alias("open_issues"),
        (sign * col("is_resolved")).alias("resolved_issues"),
        (sign * col("micros")).cast("decimal(38, 0)").alias("micros"),
    )
