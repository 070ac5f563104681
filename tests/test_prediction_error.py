"""Streaming error metrics must match batch results despite out-of-order, duplicate or late data."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from issueclock.plans import live
from issueclock.plans.shared_sql import FACT_CTES
from issueclock.schemas import LIVE_PREDICTIONS, WIDE_FACT
from issueclock.sources.tables import read_table
from issueclock.streaming.consumers import PredictionError
from issueclock.streaming.errors import compute_error_deltas
from issueclock.streaming.replay import replay_streams
from tests.support.builders import make_event, make_fact_df
from tests.support.compare import assert_matches_sql
from tests.support.warehouses import table_folder
from tests.test_streaming import with_simulated_crash


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def batch_error_sql(predictions_sql):
    return f"""
        WITH {FACT_CTES},
        said AS (
            SELECT issue_id, arg_min(predicted_hours, event_id) AS predicted
            FROM ({predictions_sql}) GROUP BY issue_id
        )
        SELECT issue_closed_at::DATE AS closed_on, count(*) AS resolved_issues,
            count(predicted) AS scored_issues, avg(abs(hours - predicted)) AS mae,
            avg(predicted) AS mean_predicted_hours
        FROM latest LEFT JOIN said USING (issue_id) WHERE hours IS NOT NULL GROUP BY ALL
    """


def test_each_batch_publishes_current_error_metrics(spark, warehouse):
    monitor = PredictionError(warehouse)
    snapshots = []

    def track_and_snapshot(*streams):
        query = monitor.track(*streams)
        query.awaitTermination()
        snapshots.append(
            sorted(spark.table(f"{warehouse.namespace}.daily_error").collect())
        )
        return query

    close_event = make_event(2, 9, "closed", 3)
    invalid_predictions = [(0, 9, float("nan")), (0, 9, None), (0, 9, 1e300)]
    batches = [
        ([close_event], [(1, 8, 4.0), *invalid_predictions]),
        ([], [(5, 9, 99.0), (1, 9, 5.0)]),
        (
            [make_event(3, 9, "reopened", 4), make_event(7, 8, "closed", 4)],
            [(1, 9, 5.0)],
        ),
        ([make_event(4, 9, "closed", 30), close_event], [(6, 9, 77.0)]),
    ]
    batch_dfs = [
        (
            make_fact_df(spark, *events),
            spark.createDataFrame(predictions, LIVE_PREDICTIONS.schema),
        )
        for events, predictions in batches
    ]
    replay_streams(batch_dfs, track_and_snapshot)
    first_day = date(2024, 12, 1)
    second_day = date(2024, 12, 2)
    assert snapshots == [
        [(first_day, 1, 0, None, None)],
        [(first_day, 1, 1, 2, 5)],
        [(first_day, 1, 1, 0, 4)],
        [(first_day, 1, 1, 0, 4), (second_day, 1, 1, 25, 5)],
    ]


def test_out_of_order_and_replayed_input_matches_batch_result(
    spark, hostile_dir, warehouse, configure
):
    configure({"spark.sql.session.timeZone": "Pacific/Chatham"})
    fact = read_table(spark, hostile_dir, WIDE_FACT)
    bucket = pmod(F.hash("event_id"), 4)
    predictions_sql = (
        "SELECT *, event_id % 97 / 4 AS predicted_hours FROM {} WHERE action = 'opened'"
    )
    source_dfs = fact, spark.sql(predictions_sql.format("{fact}"), fact=fact)
    overlapping_buckets = (0, 1), (1, 2), (3, 0)
    batches = [
        [df.where(bucket.isin(*buckets)) for df in source_dfs]
        for buckets in overlapping_buckets
    ]
    monitor = PredictionError(warehouse)
    monitor.totals.compact_every = 2
    replay_streams(batches, with_simulated_crash(monitor.track, warehouse))
    assert_matches_sql(
        monitor.read(),
        batch_error_sql(predictions_sql.format(WIDE_FACT.name)),
        hostile_dir,
    )


def test_tracks_error_of_live_model_predictions(spark, sample_dir, warehouse):
    actual = live.stream_model_error(
        spark, sample_dir, 2, terms=50, warehouse=warehouse
    )
    predictions_sql = f"FROM '{table_folder(warehouse, LIVE_PREDICTIONS)}/*.parquet'"
    assert_matches_sql(actual, batch_error_sql(predictions_sql), sample_dir)


def test_stateful_operator_takes_one_payload_column_and_emits_only_deltas(
    spark, tmp_path
):
    emitted, state_input_cols = [], set()

    def start_query(events, predictions):
        deltas = compute_error_deltas(events, predictions)
        plan_node = deltas._jdf.queryExecution().analyzed()
        while plan_node.nodeName() != "FlatMapGroupsInPandasWithState":
            plan_node = plan_node.child()
        state_input_cols.update(plan_node.child().schema().fieldNames())

        def record_batch(batch_df, _):
            emitted.append(
                sorted(batch_df.select("resolved_issues", "scored_issues").collect())
            )

        writer = deltas.writeStream.outputMode("update").foreachBatch(record_batch)
        return writer.trigger(availableNow=True).start(checkpointLocation=str(tmp_path))

    # These IDs span state block boundaries. Issue 0 is closed twice with the same outcome.
    issue_ids = (-1, 0, 1, 1023, 1024)
    batches = [
        (
            [
                make_event(n, issue_id, "closed", 3)
                for n, issue_id in enumerate(issue_ids)
            ],
            [(9, -1, 4.0)],
        ),
        (
            [make_event(10, 0, "closed", 3), make_event(11, 1023, "reopened", 4)],
            [(12, 1024, 1.0)],
        ),
    ]
    batch_dfs = [
        (
            make_fact_df(spark, *events),
            spark.createDataFrame(predictions, LIVE_PREDICTIONS.schema),
        )
        for events, predictions in batches
    ]
    replay_streams(batch_dfs, start_query)
    assert emitted == [[(1, 0)] * 4 + [(1, 1)], [(-1, 0), (-1, 0), (1, 1)]]
    assert state_input_cols == {"block", "entry"}
