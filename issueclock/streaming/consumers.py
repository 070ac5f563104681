"""Streaming queries over hourly files, issue events and predictions.

Each consumer starts one query and returns it. Its checkpoint is stored in the warehouse alongside
its output, so calling it again resumes where the last run stopped. Without ``every``, a query
processes the available data and stops; with a trigger interval such as ``"5 minutes"`` it keeps
running.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, try_divide
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from issueclock import loader
from issueclock.functions.times import MICROS_PER_HOUR, truncate_to_hour
from issueclock.models.learners import predict_resolution
from issueclock.operators.events import project_narrow_fact
from issueclock.operators.lifecycle import STATE_COLUMNS, get_latest_events
from issueclock.schemas import LIVE_PREDICTIONS, NARROW_FACT, QUARANTINE
from issueclock.sightings import update_dimensions
from issueclock.sources.archive import WatchedArchive
from issueclock.sources.warehouse import Warehouse
from issueclock.streaming.contributions import compute_contribution_deltas
from issueclock.streaming.errors import compute_error_deltas
from issueclock.streaming.live_table import LiveTable

_DISTINCT_EVENTS = "distinct_events"
_INGESTED_TABLES = (*loader.FACTS, QUARANTINE)


def _configure_writer(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    checkpoint_name: str,
    every: str | None,
) -> DataStreamWriter:
    writer = writer.option(
        "checkpointLocation", warehouse.path(f"checkpoints/{checkpoint_name}")
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def _start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    checkpoint_name: str,
    every: str | None,
) -> StreamingQuery:
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _configure_writer(writer, warehouse, checkpoint_name, every).start()


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, before any shuffle.

    Streaming ``dropDuplicates`` has no map-side combine, so every duplicate of a hot key would
    otherwise be shuffled to a single task.
    """

    def deduplicate(batches):
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).select(batch.schema.names).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def _start_archive_load(
    archive: WatchedArchive,
    warehouse: Warehouse,
    checkpoint_name: str,
    every: str | None,
    **options,
) -> StreamingQuery:
    def load_batch(new_files_df: DataFrame, _: int) -> None:
        file_names = {row.file_name for row in new_files_df.collect()}
        with loader.salvaged(
            archive.folder, warehouse, file_names, watching=True
        ) as batch:
            loader.load_lines(batch.lines, warehouse, _INGESTED_TABLES, **options)

    return _start_foreach_batch(
        archive.arrivals, load_batch, warehouse, checkpoint_name, every
    )


def ingest(
    archive: WatchedArchive, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load hourly files into both fact tables as they arrive, and quarantine invalid lines.

    There is no watermark: events are deduplicated against stored IDs, so files may arrive
    arbitrarily late and batch replays are idempotent. A corrupt file is recorded and its complete
    lines are loaded; once it has been replaced, the next batch loads the rest.
    """
    warehouse.prepare(*_INGESTED_TABLES)
    return _start_archive_load(archive, warehouse, "ingest", every)


def keep_star_schema(
    archive: WatchedArchive, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load files like :func:`ingest`, updating the four dimensions before each batch's facts.

    The resulting dimensions match a single full load, regardless of arrival order. Each batch
    appends its new IDs and rewrites only the buckets that contain updated rows.
    """
    warehouse.prepare(*loader.STAR_SCHEMA)
    pre_load_hook = partial(update_dimensions, tables=loader.DIMENSIONS)
    return _start_archive_load(
        archive, warehouse, "star_schema", every, first=pre_load_hook
    )


def pass_on_once(
    events: DataFrame,
    warehouse: Warehouse,
    delay: str = "2 hours",
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate events and write them for :func:`read_distinct_events` to read.

    Each event is emitted in the first batch that contains it. IDs are retained for ``delay`` of
    event time, which keeps state bounded. Events older than the watermark may be dropped.
    """
    deduplicated_df = (
        _deduplicate_arrow_batches(project_narrow_fact(events))
        .withWatermark("created_at", delay)
        .dropDuplicatesWithinWatermark(["event_id"])
    )
    writer = _configure_writer(
        deduplicated_df.writeStream.format("parquet"),
        warehouse,
        _DISTINCT_EVENTS,
        every,
    )
    return writer.start(warehouse.path(_DISTINCT_EVENTS))


def read_distinct_events(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.read.schema(NARROW_FACT.schema).parquet(
        warehouse.path(_DISTINCT_EVENTS)
    )


def issue_state_table(warehouse: Warehouse) -> LiveTable:
    columns = (
        "issue_id bigint, event_id bigint, action string, issue_state string, "
        "issue_state_reason string, issue_comment_count bigint, num_assignees int, "
        "issue_closed_at timestamp, event_created_at timestamp"
    )
    return LiveTable(warehouse, "issue_state", ["issue_id"], columns)


def track_issue_state(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each issue's latest event into ``issue_state``; older events never overwrite it.

    Any issue may reopen, so state is never evicted. It excludes free text to stay small.
    """
    latest_df = get_latest_events(events, "action", *STATE_COLUMNS, "issue_closed_at")
    upsert = issue_state_table(warehouse).upsert
    return _start_foreach_batch(latest_df, upsert, warehouse, "issue_state", every)


def hourly_activity_table(warehouse: Warehouse) -> LiveTable:
    columns = "hour_start timestamp, action string, events bigint, bot_events bigint"
    return LiveTable(warehouse, "hourly_activity", ["hour_start", "action"], columns)


def count_hourly_activity(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain distinct event counts per hour and action in ``hourly_activity``.

    Events are counted by event time however late they arrive, so IDs are never evicted from state.
    """
    activity_df = events.select(
        "event_id",
        truncate_to_hour("event_created_at").alias("hour_start"),
        "action",
        (col("issue_creator.is_bot") == 1).alias("by_bot"),
    )
    counts_df = (
        _deduplicate_arrow_batches(activity_df)
        .dropDuplicates(["event_id"])
        .groupBy("hour_start", "action")
        .agg(count("*").alias("events"), count_if("by_bot").alias("bot_events"))
    )
    upsert = hourly_activity_table(warehouse).upsert
    return _start_foreach_batch(counts_df, upsert, warehouse, "hourly_activity", every)


class OrgBacklog:
    """Issue totals per organization, updated incrementally by per-issue additions and retractions.

    Streaming state stores each issue's last contribution, so a batch reads and writes only the
    issues and organizations it affects. Durations are summed as integer microseconds so that
    retractions are exact.
    """

    _COUNTS = ("issues", "open_issues", "resolved_issues")

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.totals = LiveTable(
            warehouse,
            "org_totals",
            ["org_id"],
            "org_id bigint, issues bigint, open_issues bigint, resolved_issues bigint, "
            "micros decimal(38, 0)",
        )

    def track(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        self.warehouse.prepare(self.totals.versions)
        deltas_df = compute_contribution_deltas(events)
        return _start_foreach_batch(
            deltas_df, self.totals.add, self.warehouse, "org_backlog", every
        )

    def read(self) -> DataFrame:
        total_hours = col("micros").cast("double") / MICROS_PER_HOUR
        mean_hours = try_divide(total_hours, "resolved_issues")
        totals_df = self.totals.read().filter(col("issues") > 0)
        return totals_df.select("org_id", *self._COUNTS, mean_hours.alias("mean_hours"))


class PredictionError:
    """Daily error metrics for the live predictions, exposed as the ``daily_error`` view.

    For each close date, reports the number of currently resolved issues and how many were scored,
    plus the mean absolute error and mean prediction in hours over the scored issues. A reopened
    issue is retracted from its close date.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.totals = LiveTable(
            warehouse,
            "error_totals",
            ["closed_on"],
            "closed_on date, resolved_issues bigint, scored_issues bigint, "
            "error_micros decimal(38, 0), predicted_micros decimal(38, 0)",
        )
        mean_aliases = {
            "error_micros": "mae",
            "predicted_micros": "mean_predicted_hours",
        }
        self._shown = ["closed_on", "resolved_issues", "scored_issues"] + [
            f"try_divide(double({total_column}) / {MICROS_PER_HOUR}, scored_issues) AS {alias}"
            for total_column, alias in mean_aliases.items()
        ]
        source_sql = f"({self.totals.current_rows_sql()}) WHERE resolved_issues > 0"
        warehouse.create_view(
            "daily_error", f"SELECT {', '.join(self._shown)} FROM {source_sql}"
        )

    def track(
        self, events: DataFrame, predictions: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Update the metrics from both streams. ``predictions`` has the ``live_predictions`` schema."""
        self.warehouse.prepare(self.totals.versions)
        deltas_df = compute_error_deltas(events, predictions)
        return _start_foreach_batch(
            deltas_df, self.totals.add, self.warehouse, "daily_error", every
        )

    def read(self) -> DataFrame:
        return self.totals.read().filter("resolved_issues > 0").selectExpr(*self._shown)


def score_openings(
    events: DataFrame,
    model: PipelineModel,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Write one prediction per ``opened`` event to ``live_predictions``, using a fixed model."""
    warehouse.create(LIVE_PREDICTIONS)

    def score_batch(batch_df: DataFrame, _: int) -> None:
        scored_df = predict_resolution(model, batch_df, "event_id", "issue_id")
        warehouse.append_new(LIVE_PREDICTIONS, scored_df.dropDuplicates(["event_id"]))

    opened_df = events.filter(col("action") == "opened")
    return _start_foreach_batch(
        opened_df, score_batch, warehouse, LIVE_PREDICTIONS.name, every
    )
