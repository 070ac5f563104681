"""Test that skewed keys are spread across tasks and plans avoid unnecessary reads and shuffles."""

import math
import random
import re
import statistics
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from issueclock.operators import events, keyed, lifecycle, skew
from issueclock.operators.ordered import (
    Lead,
    OrderedGroups,
    Lag,
    RunningSum,
    GroupTotal,
    add_median_candidates,
)
from issueclock.plans import evaluation, features, loading, maintenance, reports
from issueclock.schemas import WIDE_FACT
from issueclock.sources import storage
from issueclock.sources.tables import repartition_to_cores
from tests.support.builders import make_event, event_line, make_fact_df
from tests.support.compare import collect_by_key, executed_plan
from tests.support.hostile import write_tables


def largest_task_share(df):
    task_counts = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count().collect()
    )
    return max(row["count"] for row in task_counts) / sum(
        row["count"] for row in task_counts
    )


@pytest.fixture
def skewed(spark, configure):
    """Return 300,000 rows with a constant value; a third have key 0 and a third a null key."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(300_000).select("id", key.alias("key"), lit(1.5).alias("value"))


@pytest.mark.parametrize("sample_every", [3, 1_000_000])
def test_tiebreaker_columns_order_rows_within_slices(spark, configure, sample_every):
    configure({skew.SAMPLE_INTERVAL_CONF_KEY: str(sample_every)})
    rows = [("hot", n % 100, f"text {n * 7 % 300}") for n in range(300)]
    df = spark.createDataFrame(rows, "key string, step int, text string")
    ordered_groups = OrderedGroups(df, ["key"], ["step"], ties=["text"])
    actual = ordered_groups.annotate(df, place=RunningSum(lit(1)), previous=Lag("text"))
    expected = zip(
        sorted(rows), range(1, 301), [None, *((row[2],) for row in sorted(rows))]
    )
    assert actual.orderBy("place").collect() == [
        (*row, *window_values) for row, *window_values in expected
    ]


@pytest.mark.parametrize("sample_every", [1, 7, 1_000_000])
def test_sliced_windows_match_python_reference(spark, configure, sample_every):
    configure({skew.SAMPLE_INTERVAL_CONF_KEY: str(sample_every)})
    choice = random.Random(sample_every).choice
    # (None, "a") and ("a", None) are different groups with the same hash.
    group_keys = [(None, "a"), ("a", None), (None, None), *[("hot", "é")] * 4]
    values = [None, -math.inf, -1.0, 0.0, 2.5, 2.5, math.inf]
    rows = [
        (*choice([*group_keys, ("cold", str(n))]), choice(values), n, choice([None, 3]))
        for n in range(900)
    ]
    df = spark.createDataFrame(
        rows, "a string, b string, value double, id int, amount int"
    )
    annotated_df = OrderedGroups(df, ["a", "b"], ["value", "id"]).annotate(
        df,
        previous=Lag("id"),
        following=Lead("id"),
        running=RunningSum(col("amount")),
        total=GroupTotal(col("amount")),
    )
    actual_by_id = collect_by_key(annotated_df, "id")
    rows_by_group = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[2] is not None, row[2] or 0, row[3])):
        rows_by_group[row[:2]].append(row)

    assert len(actual_by_id) == len(rows)
    for group in rows_by_group.values():
        neighbors = [None, *({"id": row[3]} for row in group), None]
        amounts = [row[4] or 0 for row in group]
        for index, row in enumerate(group):
            actual = actual_by_id[row[3]]
            assert (actual["previous"], actual["following"]) == (
                neighbors[index],
                neighbors[index + 2],
            )
            assert (actual["running"], actual["total"]) == (
                sum(amounts[: index + 1]),
                sum(amounts),
            )


def test_medians_are_exact(strained_spark):
    choice = random.Random(3).choice
    values = {
        n: [choice([None, 1.0, 2.0, 7.0, 40.5]) for _ in range(n)] for n in range(1, 60)
    }
    rows = [
        (key, n, value)
        for key, group in values.items()
        for n, value in enumerate(group)
    ]
    df = strained_spark.createDataFrame(rows, "key int, id int, value double")
    actual = dict(
        add_median_candidates(df, ["key"], "value", "id")
        .groupBy("key")
        .avg("middle")
        .collect()
    )
    non_null = {
        key: [value for value in group if value is not None]
        for key, group in values.items()
    }
    assert actual == {
        key: statistics.median(group) if group else None
        for key, group in non_null.items()
    }


def test_skewed_group_with_tied_values_is_spread_across_tasks(skewed):
    ordered_groups = OrderedGroups(skewed, ["key"], ["value", "id"])
    ranked_df = ordered_groups.annotate(skewed, rank=RunningSum(lit(1)))
    assert largest_task_share(ranked_df.filter("rank > 0")) < 0.2
    assert ranked_df.filter("key = 0 AND rank != id / 3 + 1").isEmpty()
    assert "from_json" not in executed_plan(ranked_df.filter("rank = 0"))


def test_skewed_and_null_join_keys_are_spread_across_tasks(spark, skewed):
    dimension_df = spark.range(200_000).select(
        col("id").alias("key"), (-col("id")).alias("name")
    )
    joined_df = skew.lookup(skewed, dimension_df, "key", ["id"])
    assert largest_task_share(joined_df) < 0.1
    assert joined_df.exceptAll(skewed.join(dimension_df, "key", "left")).isEmpty()
    assert joined_df.count() == skewed.count()


@pytest.mark.parametrize(
    ("rows_per_group", "is_shuffled"), [(1_000_000, True), (10_000, False)]
)
def test_single_large_row_group_is_repartitioned_across_cores(
    spark, configure, tmp_path, rows_per_group, is_shuffled
):
    configure({"spark.sql.files.maxPartitionBytes": "500k"})
    path = str(tmp_path / "one.parquet")
    arrow_table = pa.table({"number": np.random.default_rng(1).random(600_000)})
    pq.write_table(arrow_table, path, row_group_size=rows_per_group)
    df = spark.read.parquet(path)
    repartitioned_df = repartition_to_cores(df, path)
    has_enough_cores = spark.sparkContext.defaultParallelism >= 4
    assert (repartitioned_df is not df) == (is_shuffled and has_enough_cores)
    assert repartitioned_df.count() == 600_000


def test_sample_size_is_bounded(spark, configure):
    configure({skew.SAMPLE_INTERVAL_CONF_KEY: "1"})
    assert (
        skew.sample_rows(spark.range(400_000), ["id"]).count() <= skew.MAX_SAMPLE_ROWS
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = executed_plan(reports.oldest_open_issues(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (features.engineered_features, 0),
        (features.tfidf_vectors, 0),
        (features.assemble_features, 0),
        (features.split_by_repo, 0),
        (reports.resolution_times, 1),
        (reports.snapshot_drift, 1),
        (reports.issue_state_as_of, 1),
        (reports.issue_state_spans, 2),
    ],
)
def test_number_of_shuffles(spark, sample_dir, job, shuffles):
    assert executed_plan(job(spark, sample_dir)).count(" ShuffleQueryStage") == shuffles


@pytest.mark.parametrize(
    "job",
    [
        reports.resolution_times,
        reports.top_closers,
        reports.event_labels,
        reports.enriched_events,
    ],
)
def test_reports_prune_unused_issue_body_column(spark, configure, sample_dir, job):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    assert "issue_body" not in executed_plan(job(spark, sample_dir))


@pytest.mark.parametrize(
    "job",
    [
        loading.load_narrow_fact,
        loading.load_archive_range,
        loading.upsert_dim_repo,
        loading.upsert_dim_org,
        loading.upsert_dim_user,
        reports.org_resolution_report,
    ],
)
def test_key_only_jobs_do_not_checkpoint_or_shuffle_raw_lines(
    spark, tmp_path, monkeypatch, job
):
    lines = [event_line(n % 3, issue={"title": f"version {n}"}) for n in range(6)]
    rows = [{"file_name": "2024-12-09-0.json.gz", "line": line} for line in lines]
    captured_dfs = []
    for module, name in ((events, "checkpointed"), (keyed, "_extreme_per_key")):

        def capture_inputs(*args, original=getattr(module, name)):
            captured_dfs.extend(arg for arg in args if isinstance(arg, DataFrame))
            return original(*args)

        monkeypatch.setattr(module, name, capture_inputs)
    job(spark, write_tables(tmp_path, {"archive_lines": rows})).collect()
    dfs_with_line_col = [df for df in captured_dfs if "line" in df.columns]
    assert dfs_with_line_col and all(
        df.dropna(subset="line").isEmpty() for df in dfs_with_line_col
    )


def test_filters_are_pushed_down_to_scan(spark, configure, sample_dir):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    assert "EqualTo(table_name," in executed_plan(
        maintenance.fact_size_gb(spark, sample_dir)
    )
    assert "EqualTo(split,test)" in executed_plan(
        evaluation.gain_over_baseline(spark, sample_dir)
    )


def test_opening_events_use_partition_pruning(spark, warehouse):
    fact = make_fact_df(
        spark, make_event(1, 9, "opened", 0), make_event(2, 9, "closed", 1)
    )
    warehouse.fill_if_empty(WIDE_FACT, fact)
    plan = executed_plan(
        lifecycle.get_opening_events(warehouse.read(WIDE_FACT), "issue_body")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*opened", plan)


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(storage.CHECKPOINT_SETTING)
    assert storage.scratch_path(spark, "anything").startswith(checkpoint_dir)
    with storage.staged(spark.range(3)) as staged_df:
        files = staged_df.inputFiles()
        assert files and all(checkpoint_dir in file for file in files)
    assert not any(storage.exists(spark, file) for file in files)
