"""Incrementally update the dimension tables from batches that may arrive out of order.

Dimensions have no event timestamps, so the ``sightings`` lineage table records the source event of
each row. Incoming events are compared with the stored event for the same id, so late-arriving data
can't restore a stale name. Versions of an event with the same timestamp are ordered by their raw
lines, which are stored in ``sighted_lines`` and compared only to break such ties.

A batch appends only its new winning records to both tables, so replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from issueclock.concurrency import run_concurrently
from issueclock.functions.columns import or_zero
from issueclock.operators import events
from issueclock.operators.dimensions import get_dimension_spec
from issueclock.operators.keyed import greatest_per_key, filter_by_keys, union_all
from issueclock.schemas import DIM_ISSUE, EVENT_ORDER, SIGHTED_LINES, SIGHTINGS, Table
from issueclock.sources.buckets import BucketedDimension
from issueclock.sources.storage import checkpointed
from issueclock.sources.warehouse import Warehouse

_SUBJECT = ["id", "dimension"]
_LINE = ["event_id", "line_hash"]


def _get_latest_sightings(lineage_df: DataFrame) -> DataFrame:
    return greatest_per_key(lineage_df, _SUBJECT, ["revision"])


def _select_candidates(lines_df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the batch's top-ranked record per ``dimension`` and ``id``, with its attributes."""
    required_cols = *EVENT_ORDER, *events.KEY_COLUMNS, "line_hash", "line"
    keys_df = checkpointed(
        events.nullify_unneeded_lines(lines_df, ["line_hash"]).select(*required_cols)
    )

    def select_for_dimension(table: Table) -> DataFrame:
        spec = get_dimension_spec(table)
        candidates_df = spec.standing(
            spec.sightings(keys_df, "line", "line_hash")
        ).drop("line")
        return candidates_df.withColumn("dimension", lit(table.name))

    return checkpointed(
        union_all(map(select_for_dimension, tables), allow_missing=True)
    )


def _compare_with_stored(
    candidates_df: DataFrame, lines_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Join each candidate to its stored lineage record, added as the ``known`` struct.

    ``wins`` is true if the candidate matches or supersedes that record, or if there is none.
    """
    stored_df = _get_latest_sightings(
        filter_by_keys(warehouse.read(SIGHTINGS), candidates_df, *_SUBJECT)
    )
    stored_struct = struct(*EVENT_ORDER, "line_hash", "revision").alias("known")
    joined_df = checkpointed(
        candidates_df.join(stored_df.select(*_SUBJECT, stored_struct), _SUBJECT, "left")
    )
    candidate_order = struct(*EVENT_ORDER)
    stored_order = struct(*(f"known.{name}" for name in EVENT_ORDER))
    is_same_line = col("line_hash") == col("known.line_hash")
    is_later = candidate_order > stored_order

    ties_df = joined_df.filter((candidate_order == stored_order) & ~is_same_line)
    if not ties_df.isEmpty():

        def lookup_tied_lines(
            source_df: DataFrame, hash_col: str, output_col: str
        ) -> DataFrame:
            keys_df = ties_df.select(*_SUBJECT, "event_id", hash_col)
            matched_df = filter_by_keys(source_df, keys_df, *_LINE).select(
                *_LINE, col("line").alias(output_col)
            )
            return keys_df.join(matched_df.distinct(), _LINE).drop(*_LINE)

        stored_lines_df = lookup_tied_lines(
            warehouse.read(SIGHTED_LINES), "known.line_hash", "theirs"
        )
        line_pairs_df = lookup_tied_lines(lines_df, "line_hash", "ours").join(
            stored_lines_df, _SUBJECT
        )
        tiebreak_df = checkpointed(
            line_pairs_df.selectExpr(*_SUBJECT, "ours > theirs AS is_greater")
        )
        joined_df = joined_df.join(tiebreak_df, _SUBJECT, "left")
        is_later = coalesce("is_greater", is_later)
    keep_earliest = col("dimension") == DIM_ISSUE.name
    takes_precedence = (
        col("known").isNull() | is_same_line | (is_later != keep_earliest)
    )
    return joined_df.withColumn("wins", takes_precedence)


def _exclude_loaded_issues(
    candidates_df: DataFrame, issue_dim: BucketedDimension
) -> DataFrame:
    """Drop candidates for issues that are already stored without a lineage record.

    Those issues were written by a batch load, which counts as their first occurrence.
    """
    is_untracked_issue = (col("dimension") == DIM_ISSUE.name) & col("known").isNull()
    loaded_df = issue_dim.stored(candidates_df.filter(is_untracked_issue)).select(
        "id", lit(DIM_ISSUE.name)
    )
    return candidates_df.join(loaded_df.toDF(*_SUBJECT), _SUBJECT, "left_anti")


def _record(
    candidates_df: DataFrame, lines_df: DataFrame, warehouse: Warehouse
) -> None:
    changes_df = candidates_df.filter("wins AND NOT line_hash <=> known.line_hash")
    if changes_df.isEmpty():
        return
    stored_keys_df = filter_by_keys(
        warehouse.read(SIGHTED_LINES), changes_df, *_LINE
    ).select(*_LINE)
    missing_keys_df = checkpointed(changes_df.select(*_LINE).subtract(stored_keys_df))
    if not missing_keys_df.isEmpty():
        new_lines_df = filter_by_keys(lines_df, missing_keys_df, *_LINE).select(
            *SIGHTED_LINES.schema.names
        )
        warehouse.append(SIGHTED_LINES, new_lines_df.distinct())
    revisions_df = changes_df.withColumn("revision", or_zero("known.revision") + 1)
    warehouse.append(
        SIGHTINGS, revisions_df.select(*SIGHTINGS.schema.names).hint("rebalance")
    )


def update_dimensions(
    accepted: DataFrame, warehouse: Warehouse, tables: Sequence[Table]
) -> dict[str, DataFrame]:
    """Upsert a batch of stored, accepted events into ``tables`` and return the changes per table.

    Lineage is written first, so a batch replayed after a failure matches its own records and
    completes the dimension updates. A superseded candidate is still inserted if its id is missing.
    """
    warehouse.prepare(SIGHTINGS, SIGHTED_LINES)
    targets = {table.name: BucketedDimension(warehouse, table) for table in tables}
    lines_df = accepted.select("*", events.line_hash())
    candidates_df = _compare_with_stored(
        _select_candidates(lines_df, tables), lines_df, warehouse
    )
    if DIM_ISSUE.name in targets:
        candidates_df = _exclude_loaded_issues(candidates_df, targets[DIM_ISSUE.name])
    candidates_df = checkpointed(candidates_df)
    _record(candidates_df, lines_df, warehouse)

    def merge_dimension(target: BucketedDimension) -> DataFrame:
        source_df = candidates_df.filter(col("dimension") == target.table.name)
        return target.merge(
            source_df.select(*target.table.schema.names, col("wins").alias("replaces"))
        )

    merge_tasks = (partial(merge_dimension, target) for target in targets.values())
    return dict(zip(targets, run_concurrently(warehouse.spark, *merge_tasks)))


def prune_superseded(warehouse: Warehouse) -> None:
    """Delete superseded lineage records and raw lines that are no longer referenced."""
    warehouse.prepare(SIGHTINGS, SIGHTED_LINES)

    def prune_table(table: Table, retained_df: DataFrame) -> None:
        if retained_df.count() < warehouse.read(table).count():
            warehouse.replace(
                table, retained_df.repartitionByRange(*table.partition_by, table.key)
            )

    prune_table(SIGHTINGS, _get_latest_sightings(warehouse.read(SIGHTINGS)))
    lines_df = warehouse.read(SIGHTED_LINES)
    prune_table(
        SIGHTED_LINES, lines_df.join(warehouse.read(SIGHTINGS), _LINE, "left_semi")
    )
