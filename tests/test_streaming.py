"""Streaming results must match the batch jobs regardless of event order, batching or restarts."""

import os
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from issueclock import loader
from issueclock.models.learners import predict_resolution
from issueclock.operators.lifecycle import resolution_time
from issueclock.plans import live, live_sql, reports
from issueclock.schemas import DIM_ISSUE, DIM_REPO, NARROW_FACT, QUARANTINE, WIDE_FACT
from issueclock.sources.archive import watch_archive
from issueclock.sources.tables import read_table
from issueclock.streaming import consumers
from issueclock.streaming.live_table import LiveTable
from issueclock.streaming.replay import replay_archive, replay_rows
from tests.support import scores
from tests.support.builders import (
    make_event,
    event_line,
    make_fact_df,
    make_lines_df,
    write_hourly_file,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_records,
)


def delete_last_commit(warehouse):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    checkpoint_dir = Path(urlparse(warehouse.path("checkpoints")).path)
    last_commit = max(
        checkpoint_dir.glob("*/commits/[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def with_simulated_crash(consumer, warehouse):
    """Wrap a consumer so that its second run reprocesses a batch after a simulated crash."""
    runs = []

    def run(*streams):
        runs.append(streams)
        if len(runs) == 2:
            consumer(*streams).awaitTermination()
            delete_last_commit(warehouse)
        return consumer(*streams)

    return run


@pytest.fixture
def scrambled(spark, hostile_dir):
    """Return overlapping, out-of-order batches that contain late and duplicate events."""
    fact_df = read_table(spark, hostile_dir, WIDE_FACT)
    bucket = pmod(F.hash("event_id"), 4)
    return [
        fact_df.where(bucket.isin(*buckets)) for buckets in ((0, 1), (1, 2), (3, 0))
    ]


def test_issue_state_handles_out_of_order_events(
    spark, hostile_dir, warehouse, scrambled
):
    consumer = partial(consumers.track_issue_state, warehouse=warehouse)
    replay_rows(scrambled, with_simulated_crash(consumer, warehouse))
    view_df = spark.table(f"{warehouse.namespace}.issue_state")
    assert_matches_sql(
        consumers.issue_state_table(warehouse).read(),
        live_sql.ISSUE_STATES,
        hostile_dir,
    )
    assert_matches_sql(view_df, live_sql.ISSUE_STATES, hostile_dir)


def test_hourly_activity_handles_out_of_order_events(hostile_dir, warehouse, scrambled):
    consumer = partial(consumers.count_hourly_activity, warehouse=warehouse)
    replay_rows(scrambled, with_simulated_crash(consumer, warehouse))
    counts_df = consumers.hourly_activity_table(warehouse).read()
    assert_matches_sql(counts_df, live_sql.HOURLY_ACTIVITY, hostile_dir)


def test_org_backlog_handles_out_of_order_events_and_compaction(
    hostile_dir, warehouse, scrambled
):
    backlog = consumers.OrgBacklog(warehouse)
    backlog.totals.compact_every = 2
    replay_rows(scrambled, with_simulated_crash(backlog.track, warehouse))
    assert_matches_sql(backlog.read(), live_sql.ORG_BACKLOG, hostile_dir)


def backlog_history(warehouse, *batches):
    """Return the published totals and the number of updated state rows after each batch."""
    backlog = consumers.OrgBacklog(warehouse)
    history = []

    def track_and_record(events_df):
        query = backlog.track(events_df)
        query.awaitTermination()
        (state_metrics,) = query.lastProgress["stateOperators"]
        history.append(
            (set(map(tuple, backlog.read().collect())), state_metrics["numRowsUpdated"])
        )
        return query

    replay_rows(
        [make_fact_df(warehouse.spark, *events) for events in batches], track_and_record
    )
    return history


def test_transferred_issue_is_retracted_from_previous_org(warehouse):
    closed = make_event(1, 9, "closed", 3, org_id=1)
    transferred = make_event(2, 9, "reopened", 4)
    history = backlog_history(warehouse, [closed], [transferred], [closed, transferred])
    assert history == [
        ({(1, 1, 0, 1, 3.0)}, 1),
        ({(None, 1, 1, 0, None)}, 1),
        ({(None, 1, 1, 0, None)}, 0),
    ]


def test_backlog_updates_state_only_for_issues_in_batch(warehouse):
    large_id = 2**62 + 1
    issue_ids = [-5, 0, 1, 10**6, large_id, large_id + 1]
    opened = [
        make_event(n, issue_id, "opened", 0, org_id=large_id)
        for n, issue_id in enumerate(issue_ids)
    ]
    opened.append(make_event(7, 2, "opened", 0, org_id=0))
    history = backlog_history(
        warehouse, opened, [make_event(8, large_id, "closed", 2, org_id=large_id)]
    )
    assert history == [
        ({(large_id, 6, 6, 0, None), (0, 1, 1, 0, None)}, 4),
        ({(large_id, 6, 5, 1, 2.0), (0, 1, 1, 0, None)}, 1),
    ]


def test_compaction_drops_only_superseded_versions(spark, warehouse):
    table = LiveTable(
        warehouse, "gauge", ["name"], "name string, value int", compact_every=3
    )
    for batch_id in range(3):
        batch_df = spark.createDataFrame([(None, batch_id)], "name string, value int")
        table.upsert(batch_df, batch_id)
    assert sorted(row.value for row in warehouse.read(table.versions).collect()) == [
        1,
        2,
    ]
    assert (table.read().first().value, table.before(2, batch_df).first().value) == (
        2,
        1,
    )


def test_deduplicates_across_batches_and_evicts_expired_ids(spark, warehouse):
    early = make_event(1, 9, "opened", 0)
    recent = make_event(4, 9, "closed", 100)
    batches = [
        make_fact_df(spark, early, early, make_event(2, 9, "closed", 1.5)),
        make_fact_df(spark, early, make_event(3, 9, "reopened", 0.1), recent),
        make_fact_df(spark, recent),
    ]
    queries = []

    def consume(events_df):
        queries.append(consumers.pass_on_once(events_df, warehouse))
        return queries[-1]

    replay_rows(batches, with_simulated_crash(consume, warehouse))
    assert sorted(
        row.event_id for row in consumers.read_distinct_events(warehouse).collect()
    ) == [1, 2, 3, 4]
    assert queries[-1].lastProgress.stateOperators[0].numRowsTotal == 1


def test_ingest_loads_late_files_and_is_idempotent_on_replay(
    spark, tmp_path, warehouse
):
    def run_ingest():
        consumers.ingest(
            watch_archive(spark, str(tmp_path)), warehouse
        ).awaitTermination()

    original_line = event_line(2, issue={"title": "first seen"})
    write_hourly_file(
        tmp_path, "2024-12-31-0.json.gz", original_line, "a made-up broken line"
    )
    run_ingest()
    redelivered_line = event_line(2, hour=9, issue={"title": "redelivered"})
    write_hourly_file(
        tmp_path, "2024-12-01-0.json.gz", event_line(1), redelivered_line, "{"
    )
    os.utime(tmp_path / "2024-12-01-0.json.gz", (1e9, 1e9))
    run_ingest()
    delete_last_commit(warehouse)
    run_ingest()

    wide_by_id = collect_by_key(warehouse.read(WIDE_FACT), "event_id")
    assert (
        set(wide_by_id)
        == set(collect_by_key(warehouse.read(NARROW_FACT), "event_id"))
        == {1, 2}
    )
    assert wide_by_id[2]["issue_title"] == "first seen"
    assert warehouse.read(QUARANTINE).count() == 2


def test_late_file_does_not_restore_stale_repo_name(spark, warehouse):
    def make_line(event_id, hour, repo_id, name, **fields):
        return event_line(
            event_id, hour=hour, repo={"id": repo_id, "name": name}, **fields
        )

    loader.load_lines(
        make_lines_df(spark, make_line(9, 0, 8, "loaded", issue={"id": 1})), warehouse
    )
    batches = [
        make_lines_df(
            spark,
            make_line(2, 5, 5, "new"),
            make_line(3, 5, 7, "z", issue={"id": 1}),
            "{",
        ),
        make_lines_df(
            spark,
            make_line(1, 1, 6, "first"),
            make_line(4, 2, 5, "old"),
            file_name="late.json.gz",
        ),
        make_lines_df(
            spark,
            make_line(3, 5, 7, "a", issue={"id": 1}),
            make_line(1, 1, 6, "first!"),
            file_name="x",
        ),
    ]
    consumer = partial(consumers.keep_star_schema, warehouse=warehouse)
    replay_archive(batches, with_simulated_crash(consumer, warehouse))
    repo_names = dict(warehouse.read(DIM_REPO).select("id", "name").collect())
    assert repo_names == {5: "new", 6: "first", 7: "z", 8: "loaded"}
    assert dict(warehouse.read(DIM_ISSUE).select("id", "repo_id").collect()) == {
        1: 8,
        100: 6,
    }
    assert reports.orphan_keys(spark, warehouse.location).isEmpty()
    assert [row.file_name for row in warehouse.read(QUARANTINE).collect()] == [
        "2024-12-01-0.json.gz"
    ]


def test_streaming_predictions_match_batch_predictions(spark, sample_dir, warehouse):
    streamed_df = live.stream_score_new_issues(spark, sample_dir, warehouse=warehouse)
    model = PipelineModel.load(str(scores.run_folder(warehouse) / "model"))
    fact_df = read_table(spark, sample_dir, WIDE_FACT)
    batch_df = predict_resolution(
        model, fact_df.where("action = 'opened'"), "event_id", "issue_id"
    )
    assert_same_rows(collect_records(streamed_df), collect_records(batch_df.distinct()))

    actuals_df = resolution_time(fact_df).withColumnRenamed(
        "resolution_hours", "actual_hours"
    )
    scored_pdf = pd.merge(streamed_df.toPandas(), actuals_df.toPandas())
    scores.assert_valid_hours(scored_pdf, "event_id")
    assert scores.rank_correlation(scored_pdf) > 0.5

    replay_rows(
        [fact_df], partial(consumers.score_openings, model=model, warehouse=warehouse)
    )
    assert warehouse.read(live.LIVE_PREDICTIONS).count() == len(scored_pdf)
