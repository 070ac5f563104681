"""Backfill the streaming consumers from stored tables.

Each job replays a full table in time order, split into ``deliveries`` micro-batches, and returns
the consumer's final state.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from issueclock import loader
from issueclock.models.runs import ModelRun, load_model
from issueclock.models.tfidf import MODEL_VOCAB_SIZE
from issueclock.operators.keyed import union_all
from issueclock.operators.lifecycle import (
    OUTCOME_COLUMNS,
    STATE_COLUMNS,
    select_issue_events,
)
from issueclock.plans.inputs import archive_lines, read_issue_texts
from issueclock.plans.training import save_trained_model
from issueclock.schemas import (
    LIVE_PREDICTIONS,
    NARROW_FACT,
    SNAPSHOT_COLUMNS,
    WIDE_FACT,
    Table,
)
from issueclock.sources.archive import file_hour
from issueclock.sources.tables import read_table
from issueclock.sources.warehouse import Warehouse
from issueclock.streaming import consumers
from issueclock.streaming.replay import (
    Consumer,
    split_by_time,
    replay_archive,
    replay_rows,
)

DEFAULT_MICRO_BATCHES = 3


def _replay_fact(
    spark: SparkSession,
    data_dir: str,
    deliveries: int,
    consume: Consumer,
    *columns: str,
) -> None:
    """Replay all wide fact events, selecting only the columns that the consumer reads."""
    events = select_issue_events(read_table(spark, data_dir, WIDE_FACT), *columns)
    replay_rows(split_by_time(events, col("event_created_at"), deliveries), consume)


def _replay_lines(
    spark: SparkSession, data_dir: str, deliveries: int, consume: Consumer
) -> None:
    hour = file_hour(col("file_name"))
    replay_archive(
        split_by_time(archive_lines(spark, data_dir), hour, deliveries), consume
    )


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_MICRO_BATCHES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Stream archive files into both fact tables and return the narrow fact's keys."""
    warehouse = warehouse or Warehouse.scratch(spark)
    _replay_lines(
        spark, data_dir, deliveries, partial(consumers.ingest, warehouse=warehouse)
    )
    return warehouse.read(NARROW_FACT).drop("created_at")


def read_warehouse_keys(warehouse: Warehouse) -> DataFrame:
    """Return one row per id in each fact and dimension table, including dimension attributes."""
    column_types = {"id": "bigint", "name": "string", "url": "string"}
    column_types |= {
        "repo_id": "bigint",
        "creator_id": "bigint",
        "created_at": "timestamp",
    }

    def read_with_common_schema(table: Table) -> DataFrame:
        df = warehouse.read(table).withColumnRenamed("login", "name")
        df = df.select(col("event_id").alias("id")) if table in loader.FACTS else df
        columns = (
            (col(name) if name in df.columns else lit(None)).cast(data_type).alias(name)
            for name, data_type in column_types.items()
        )
        return df.select(lit(table.name).alias("table_name"), *columns)

    return union_all(map(read_with_common_schema, (*loader.FACTS, *loader.DIMENSIONS)))


def stream_star_schema(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_MICRO_BATCHES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Incrementally load facts, dimensions and quarantine; return the fact and dimension ids."""
    warehouse = warehouse or Warehouse.scratch(spark)
    consume = partial(consumers.keep_star_schema, warehouse=warehouse)
    _replay_lines(spark, data_dir, deliveries, consume)
    return read_warehouse_keys(warehouse)


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_MICRO_BATCHES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Deduplicate events, keeping only recent ids in state, and return all emitted events."""
    warehouse = warehouse or Warehouse.scratch(spark)
    consume = partial(consumers.pass_on_once, warehouse=warehouse)
    _replay_fact(spark, data_dir, deliveries, consume, "action", "user_id", "org_id")
    return consumers.read_distinct_events(warehouse)


def stream_issue_state(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_MICRO_BATCHES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Maintain the latest state of each issue as its events arrive."""
    warehouse = warehouse or Warehouse.scratch(spark)
    consume = partial(consumers.track_issue_state, warehouse=warehouse)
    _replay_fact(
        spark,
        data_dir,
        deliveries,
        consume,
        "action",
        *STATE_COLUMNS,
        "issue_closed_at",
    )
    return consumers.issue_state_table(warehouse).read()


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_MICRO_BATCHES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Count distinct events per hour and action, in total and for bot-created issues."""
    warehouse = warehouse or Warehouse.scratch(spark)
    consume = partial(consumers.count_hourly_activity, warehouse=warehouse)
    _replay_fact(spark, data_dir, deliveries, consume, "action", "issue_creator")
    return consumers.hourly_activity_table(warehouse).read()


def stream_org_backlog(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_MICRO_BATCHES,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Maintain each organization's open issue count and mean resolution time."""
    backlog = consumers.OrgBacklog(warehouse or Warehouse.scratch(spark))
    _replay_fact(spark, data_dir, deliveries, backlog.track, "org_id", *OUTCOME_COLUMNS)
    return backlog.read()


def _load_or_train_model(
    spark: SparkSession,
    data_dir: str,
    path: str | None,
    terms: int,
    warehouse: Warehouse,
) -> PipelineModel:
    if path is None:
        path = save_trained_model(
            read_issue_texts(spark, data_dir), ModelRun(warehouse, "live"), terms
        )
    return load_model(spark, path)


def stream_score_new_issues(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_MICRO_BATCHES,
    model_path: str | None = None,
    terms: int = MODEL_VOCAB_SIZE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Score issues as they open, first training and saving a model if ``model_path`` is None."""
    warehouse = warehouse or Warehouse.scratch(spark)
    model = _load_or_train_model(spark, data_dir, model_path, terms, warehouse)
    consume = partial(consumers.score_openings, model=model, warehouse=warehouse)
    _replay_fact(spark, data_dir, deliveries, consume, "action", *SNAPSHOT_COLUMNS)
    return warehouse.read(LIVE_PREDICTIONS)


def stream_model_error(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_MICRO_BATCHES,
    model_path: str | None = None,
    terms: int = MODEL_VOCAB_SIZE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Score issues as they open and update the daily prediction error as they close."""
    warehouse = warehouse or Warehouse.scratch(spark)
    model = _load_or_train_model(spark, data_dir, model_path, terms, warehouse)
    monitor = consumers.PredictionError(warehouse)

    def consume(events: DataFrame) -> StreamingQuery:
        consumers.score_openings(events, model, warehouse).awaitTermination()
        return monitor.track(events, warehouse.read_stream(LIVE_PREDICTIONS))

    columns = dict.fromkeys(("action", *SNAPSHOT_COLUMNS, *OUTCOME_COLUMNS))
    _replay_fact(spark, data_dir, deliveries, consume, *columns)
    return monitor.read()
