"""Tests that incremental merges write only affected data and match a full load."""

import random

import pyarrow.parquet as pq
import pytest

from issueclock import cli, loader, merging, sightings
from issueclock.operators.dimensions import get_dimension_spec
from issueclock.operators.events import parse_accepted_events
from issueclock.plans import reports
from issueclock.schemas import (
    DIM_ISSUE,
    DIM_REPO,
    QUARANTINE,
    SIGHTED_LINES,
    SIGHTINGS,
    WIDE_FACT,
)
from issueclock.sources import buckets
from issueclock.sources.archive import watch_archive
from issueclock.sources.buckets import BucketedDimension
from issueclock.sources.storage import checkpointed
from issueclock.sources.warehouse import Warehouse
from issueclock.streaming import consumers
from tests.support.builders import (
    make_event,
    event_line,
    make_fact_df,
    make_lines_df,
    write_hourly_file,
)
from tests.support.compare import assert_same_rows, collect_records
from tests.support.warehouses import (
    SimulatedCrash,
    stored_files,
    stored_ids,
    with_fresh_catalog,
)
from tests.test_streaming import delete_last_commit


def make_repos_df(spark, name, start, stop):
    return spark.range(start, stop).selectExpr(
        "id", f"'{name}' AS name", "string(NULL) AS url"
    )


def make_sighting_line(event_id, hour, repo_id, name, issue_id=100, **fields):
    repo = {"id": repo_id, "name": name}
    return event_line(event_id, hour=hour, issue={"id": issue_id}, repo=repo, **fields)


def names(warehouse):
    return dict(warehouse.read(DIM_REPO).select("id", "name").collect())


def rows_in(files):
    return sum(pq.read_metadata(file).num_rows for file, _ in files)


def test_update_rewrites_one_bucket_and_insert_only_appends(spark, warehouse):
    dimension = BucketedDimension(warehouse, DIM_REPO)
    dimension.merge(make_repos_df(spark, "old", 0, 20_000))
    initial_files = stored_files(warehouse)
    assert dimension.buckets() == len(initial_files) == 32

    assert dimension.merge(make_repos_df(spark, "new", 7, 8)).collect() == [
        (7, "new", None, "updated")
    ]
    updated_files = stored_files(warehouse)
    assert len(initial_files - updated_files) == len(updated_files - initial_files) == 1
    assert len(dimension.stored(make_repos_df(spark, "", 7, 8)).inputFiles()) == 1

    dimension.merge(make_repos_df(spark, "old", 19_990, 20_001))
    final_files = stored_files(warehouse)
    assert updated_files < final_files and rows_in(final_files - updated_files) == 1
    assert dimension.merge(make_repos_df(spark, "old", 10, 20_001)).isEmpty()
    assert stored_files(warehouse) == final_files
    assert names(warehouse) == dict.fromkeys(range(20_001), "old") | {7: "new"}
    catalog_df = spark.table(warehouse.identifier(DIM_REPO))
    assert (catalog_df.columns, catalog_df.count()) == (["id", "name", "url"], 20_001)


def test_rebuckets_after_unbucketed_append_and_table_growth(spark, warehouse):
    dimension = BucketedDimension(warehouse, DIM_REPO)
    dimension.merge(make_repos_df(spark, "a", 0, 100))
    warehouse.append(DIM_REPO, make_repos_df(spark, "b", 99, 101))
    assert dimension.buckets() is None
    dimension.merge(make_repos_df(spark, "c", 0, 1))
    assert names(warehouse) == dict.fromkeys(range(99), "a") | {
        0: "c",
        99: "b",
        100: "b",
    }

    for stop, expected_buckets in ((200, 8), (17_000, 32)):
        dimension.merge(make_repos_df(spark, "d", 101, stop))
        dimension.compact()
        non_empty_files = [file for file in stored_files(warehouse) if rows_in([file])]
        assert dimension.buckets() == len(non_empty_files) == expected_buckets
        assert stored_ids(warehouse, DIM_REPO) == list(range(stop))
    assert buckets.bucket_count(10**8) == 2_048


def test_out_of_order_batches_match_full_load(spark, warehouse):
    # Use few event IDs and hours so that most conflicts need the raw line as a tie-breaker. The
    # actor is serialized first, so the highest-sorting line may share a name with a lower one.
    rng = random.Random(6)
    tables = (DIM_REPO, DIM_ISSUE)
    lines = [
        make_sighting_line(
            n % 2,
            n % 3 // 2,
            n % 13,
            rng.choice("abc"),
            rng.randrange(13),
            actor={"id": n},
        )
        for n in rng.sample(range(1_000), 150)
    ]
    for batch in (lines[:50], lines[100:], lines[40:100], lines[:50]):
        files_before = stored_files(warehouse)
        accepted_df = checkpointed(
            parse_accepted_events(make_lines_df(spark, *batch).coalesce(2))
        )
        sightings.update_dimensions(accepted_df, warehouse, tables)
    assert stored_files(warehouse) == files_before
    all_events_df = checkpointed(parse_accepted_events(make_lines_df(spark, *lines)))
    for table in tables:
        expected = get_dimension_spec(table).build(all_events_df)
        assert_same_rows(
            collect_records(warehouse.read(table)), collect_records(expected)
        )

    assert warehouse.read(SIGHTINGS).count() > 26
    sightings.prune_superseded(warehouse)
    referenced_hashes = [row.line_hash for row in warehouse.read(SIGHTINGS).collect()]
    stored_hashes = [row.line_hash for row in warehouse.read(SIGHTED_LINES).collect()]
    assert len(referenced_hashes) == 26 and sorted(set(referenced_hashes)) == sorted(
        stored_hashes
    )


def test_merge_recovers_from_crash_and_reports_batch_counts(
    spark, tmp_path, warehouse, monkeypatch
):
    BucketedDimension(warehouse, DIM_REPO).merge(make_repos_df(spark, "stored", 0, 400))
    write_hourly_file(
        tmp_path, "2024-12-01-9.json.gz", make_sighting_line(9, 9, 1, "latest"), "{"
    )
    write_hourly_file(
        tmp_path,
        "2024-12-01-5.json.gz",
        make_sighting_line(5, 5, 1, "old"),
        make_sighting_line(6, 5, 2, "b", 7),
    )
    write_buckets = Warehouse.write_buckets

    def crash_on_repo_write(self, table, *args):
        if table == DIM_REPO:
            raise SimulatedCrash
        write_buckets(self, table, *args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "write_buckets", crash_on_repo_write)
        merging.merge_archive(str(tmp_path), warehouse, ["2024-12-01-9.json.gz"])
    warehouse = with_fresh_catalog(warehouse)
    period_args = ["--period", "2024-12-01T09:00", "2024-12-01T10:00"]
    cli.main(["merge", str(tmp_path), warehouse.namespace, *period_args])

    def merge_all():
        report = merging.merge_archive(str(tmp_path), warehouse).collect()
        return {row.table_name: row[1:] for row in report}

    files_before = stored_files(warehouse, DIM_REPO)
    report = merge_all()
    rows_written = rows_in(stored_files(warehouse, DIM_REPO) - files_before)
    assert rows_written < 100 and report == {
        "fct_issue_event": (2, 0, 3, 2),
        "fct_issue_events": (2, 0, 3, 2),
        "dim_issue": (1, 0, 2, 1),
        "dim_repo": (0, 1, 400, rows_written),
        "dim_org": (0, 0, 1, 0),
        "dim_user": (0, 0, 1, 0),
    }
    assert names(warehouse) == dict.fromkeys(range(400), "stored") | {
        1: "latest",
        2: "b",
    }
    assert warehouse.read(QUARANTINE).collect() == [
        ("2024-12-01-9.json.gz", "{", "malformed_json")
    ]
    assert reports.orphan_keys(spark, warehouse.location).isEmpty()

    files_before = stored_files(warehouse)
    assert merge_all() == {
        name: (0, 0, counts[2], 0) for name, counts in report.items()
    }
    assert stored_files(warehouse) == files_before


def test_micro_batch_writes_only_new_rows_and_replay_is_idempotent(
    spark, tmp_path, warehouse
):
    def run_stream():
        archive = watch_archive(spark, str(tmp_path))
        consumers.keep_star_schema(archive, warehouse).awaitTermination()
        return stored_files(warehouse)

    write_hourly_file(
        tmp_path,
        "first.json.gz",
        *(make_sighting_line(n, 0, n, "a", n) for n in range(300)),
    )
    initial_files = run_stream()
    write_hourly_file(
        tmp_path, "next.json.gz", make_sighting_line(300, 1, 5, "a", 300), "{"
    )
    final_files = run_stream()
    # Two fact rows, one issue, four sightings, their shared raw line, and one quarantined line.
    assert initial_files < final_files and rows_in(final_files - initial_files) == 9
    delete_last_commit(warehouse)
    assert run_stream() == final_files


def test_compaction_skips_large_files_and_already_compact_partitions(spark, warehouse):
    def append_events(action, ids, body=""):
        events = (make_event(n, n, action, 0, issue_body=body) for n in ids)
        warehouse.append(WIDE_FACT, make_fact_df(spark, *events).coalesce(1))

    warehouse.create(WIDE_FACT)
    append_events("opened", [0], random.Random(1).randbytes(200_000).hex())
    append_events("closed", [1])
    unchanged_files = stored_files(warehouse)
    for event_id, action in enumerate(["opened", "opened", "opened", "", ""], start=2):
        append_events(action, [event_id])
    loader.compact(warehouse, WIDE_FACT, target_bytes=200_000)
    assert (
        unchanged_files < stored_files(warehouse) and len(stored_files(warehouse)) == 4
    )
    assert stored_ids(warehouse) == list(range(7))
