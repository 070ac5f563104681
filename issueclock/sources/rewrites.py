"""Commit protocol that makes writes to file-based tables recoverable and atomic to readers.

Each write stages its new files in its own directory. The table's single marker file is then
renamed to record that directory and each phase in turn: ``CLEARING`` while Spark overwrites the
data being replaced, ``MOVING`` while the staged files are moved in, and ``APPLIED``. Each phase is
idempotent and can be retried after an interruption. Only the table's writer runs this recovery.

A reader checks the marker before and after listing the table's files, and reads only those files.
Files are immutable and names are never reused, so it either gets a consistent snapshot or fails
on a missing file.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

from issueclock.sources import storage

CLEARING = "clearing"
MOVING = "moving"
APPLIED = "applied"

# Backoff in seconds before each read attempt. An in-progress write finishes quickly.
PAUSES = (0, 0.1, 0.4, 1.5)

Seen = TypeVar("Seen")


class UnfinishedRewriteError(RuntimeError):
    """Raised when a table may hold partial data because a write has not finished."""


class WriteMarker:
    """Tracks the state of the latest write to ``table_name`` in the warehouse at ``location``."""

    def __init__(self, spark: SparkSession, location: str, table_name: str):
        self.spark, self.table_name = spark, table_name
        self.folder = f"{location.rstrip('/')}/_rewrites/{table_name}"

    def state(self) -> tuple[str | None, str]:
        """Return the latest write's staging directory (None before the first write) and phase."""
        for name in storage.list_child_names(self.spark, self.folder):
            write_id, _, phase = name.partition(".")
            if phase in (CLEARING, MOVING, APPLIED):
                return f"{self.folder}/{write_id}", phase
        return None, APPLIED

    def advance(self, staging_dir: str, phase: str) -> None:
        last_dir, last_phase = self.state()
        if last_dir is None:
            storage.write_bytes(self.spark, f"{staging_dir}.{phase}")
        else:
            storage.rename(
                self.spark, f"{last_dir}.{last_phase}", f"{staging_dir}.{phase}"
            )

    def between_writes(self, read_fn: Callable[[], Seen]) -> Seen:
        """Return the result of ``read_fn``, retrying if a write is in progress or overlaps it."""
        for delay in PAUSES:
            time.sleep(delay)
            initial_state = self.state()
            if initial_state[1] == APPLIED:
                result = read_fn()
                if self.state() == initial_state:
                    return result
        raise UnfinishedRewriteError(
            f"{self.table_name} is being written; if that run stopped, its next writer completes it"
        )


def list_data_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the data files and partition directories directly under a table or partition path."""
    return [
        name
        for name in storage.list_child_names(spark, folder)
        if not name.startswith(("_", "."))
    ]


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move data files, recursing into partitions. The emptied source directories are kept."""
    storage.make_folder(spark, target)
    for name in list_data_entries(spark, source):
        move = move_files if "=" in name else storage.rename
        move(spark, f"{source}/{name}", f"{target}/{name}")
