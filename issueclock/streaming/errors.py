"""Join the prediction and event streams to maintain daily error metrics.

Either side may arrive first, with unbounded delay, and an issue may reopen and close again. Spark's
stream-stream join can neither wait indefinitely for an outer match nor retract a row. Instead, the
streams are merged in keyed state, which holds each issue's latest event and its prediction in
blocks of consecutive IDs. Each batch emits only the deltas for the issues it affects.

Spark converts every column to pandas separately for each block, which costs more than processing
the block. Each entry is therefore packed into a single binary value before the stateful operator.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    rint,
    unix_date,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from issueclock.functions.resolution import resolution_micros
from issueclock.functions.times import MICROS_PER_HOUR, utc_date
from issueclock.shipping import ship_package

# Each block spans 2 ** _BLOCK_BITS IDs. Changing this value invalidates existing checkpoints.
_BLOCK_BITS = 10

_OUTCOME, _PREDICTION, _UNRESOLVED = 0, 1, -1

# The current entry per (issue_id, kind) is the one with the highest (first_rank, second_rank).
# All values are integers, with durations in microseconds, so that retractions are exact.
_ENTRY_COLUMNS = ["issue_id", "kind", "first_rank", "second_rank", "day", "micros"]
_DELTA_COLUMNS = pd.Index(["day", "actual", "is_scored", "predicted", "sign"])


def _encode_entries(df: DataFrame, kind: int, *columns: Column) -> DataFrame:
    long_columns = (
        column.cast("long") for column in (col("issue_id"), lit(kind), *columns)
    )
    return df.select(*long_columns).toDF(*_ENTRY_COLUMNS).dropna()


def _select_current_entries(entries: np.ndarray) -> np.ndarray:
    """Return the top-ranked entry per issue and kind, sorted by issue with the outcome first."""
    entries, is_last = entries[np.lexsort(entries.T[::-1])], np.ones(len(entries), bool)
    is_last[:-1] = (entries[1:, :2] != entries[:-1, :2]).any(axis=1)
    return entries[is_last]


def _pack_current_entries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize the current entries within each batch as ``(block, entry)`` rows."""
    for batch in batches:
        entries = _select_current_entries(
            np.column_stack([column.to_numpy() for column in batch.columns])
        )
        entry_type = pa.binary(entries.itemsize * len(_ENTRY_COLUMNS))
        buffer = pa.py_buffer(entries.tobytes())
        packed = pa.Array.from_buffers(entry_type, len(entries), [None, buffer]).cast(
            pa.binary()
        )
        yield pa.record_batch(
            [entries[:, 0] >> _BLOCK_BITS, packed], ["block", "entry"]
        )


def _unpack_entries(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.int64).reshape(-1, len(_ENTRY_COLUMNS))


def _build_contributions(entries: np.ndarray, sign: int) -> np.ndarray:
    """Return ``(issue_id, day, actual, is_scored, predicted, sign)`` for each resolved issue."""
    resolved_indices = np.flatnonzero(
        (entries[:, 1] == _OUTCOME) & (entries[:, -1] != _UNRESOLVED)
    )
    issue_id, _, _, _, day, actual = entries[resolved_indices].T
    next_issue_id, next_kind, _, _, _, predicted = entries.take(
        resolved_indices + 1, axis=0, mode="clip"
    ).T
    is_scored = (next_issue_id == issue_id) & (next_kind == _PREDICTION)
    signs = np.full(len(resolved_indices), sign)
    return np.array([issue_id, day, actual, is_scored, is_scored * predicted, signs]).T


def _update_error_state(
    _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    state_bytes = state.get[0] if state.exists else b""
    previous = current = _unpack_entries(state_bytes)
    for batch in batches:
        current = _select_current_entries(
            np.vstack([current, _unpack_entries(b"".join(batch["entry"].tolist()))])
        )
    if current.tobytes() == state_bytes:
        return
    state.update((current.tobytes(),))
    deltas = np.vstack(
        [_build_contributions(current, 1), _build_contributions(previous, -1)]
    )
    deltas = deltas[deltas[:, 0].argsort()]
    # An unchanged contribution produces two rows that differ only in sign, which cancel out.
    is_changed = np.ones(len(deltas), bool)
    matches_next = (deltas[1:, :-1] == deltas[:-1, :-1]).all(axis=1)
    is_changed[1:][matches_next] = is_changed[:-1][matches_next] = False
    yield pd.DataFrame(deltas[is_changed, 1:], columns=_DELTA_COLUMNS)


def compute_error_deltas(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Combine the two streams into signed deltas to the totals per ``closed_on`` date.

    An issue contributes to its UTC close date as long as its latest event shows it as resolved.
    ``predictions`` has ``issue_id``, ``predicted_hours`` and the ``event_id`` of the scored
    ``opened`` event. If an issue has several predictions, the one with the lowest event ID is used;
    null and non-finite predictions are ignored. Duplicate and stale rows have no effect.
    """
    outcome_entries_df = _encode_entries(
        events,
        _OUTCOME,
        unix_micros(col("event_created_at").cast("timestamp")),
        col("event_id"),
        coalesce(unix_date(utc_date("issue_closed_at")), lit(0)),
        coalesce(resolution_micros(), lit(_UNRESOLVED)),
    )
    micros = rint(col("predicted_hours") * MICROS_PER_HOUR).try_cast("long")
    prediction_entries_df = _encode_entries(
        predictions, _PREDICTION, bitwise_not("event_id"), lit(0), lit(0), micros
    )

    ship_package(events.sparkSession)
    # Stateful operators have no map-side combine, so deduplicate hot issues before the shuffle.
    deltas_df = (
        outcome_entries_df.union(prediction_entries_df)
        .mapInArrow(_pack_current_entries, "block long, entry binary")
        .groupBy("block")
        .applyInPandasWithState(
            _update_error_state,
            ", ".join(f"{name} long" for name in _DELTA_COLUMNS),
            "entries binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    scored_delta = col("sign") * col("is_scored")
    predicted = col("predicted").cast("decimal(20, 0)")
    return deltas_df.select(
        date_from_unix_date(col("day").cast("int")).alias("closed_on"),
        col("sign").alias("resolved_issues"),
        scored_delta.alias("scored_issues"),
        (scored_delta * F.abs(predicted - col("actual"))).alias("error_micros"),
        (scored_delta * predicted).alias("predicted_micros"),
    )
