"""Reads during a write must return a consistent snapshot or fail, and must not modify the table."""

from itertools import count

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from issueclock import cli, loader
from issueclock.schemas import ACTIONS, DIM_REPO, WIDE_FACT
from issueclock.sources import rewrites, storage
from issueclock.sources.buckets import BucketedDimension
from issueclock.sources.rewrites import UnfinishedRewriteError
from issueclock.sources.tables import read_table
from issueclock.sources.warehouse import Warehouse
from tests.support.builders import make_event, make_fact_df, make_df
from tests.support.warehouses import SimulatedCrash, stored_files, with_fresh_catalog


@pytest.fixture(autouse=True)
def impatient_and_careless(monkeypatch, configure):
    monkeypatch.setattr(rewrites, "PAUSES", [0])
    configure({"spark.sql.files.ignoreMissingFiles": "true"})


def make_events_df(spark, *ids):
    return make_fact_df(
        spark, *(make_event(n, 9, ACTIONS[n % 2], 0) for n in ids)
    ).coalesce(1)


def make_repos_df(spark, name, *ids):
    return make_df(spark, DIM_REPO, [{"id": n, "name": name} for n in ids])


def appending(warehouse):
    warehouse.fill_if_empty(WIDE_FACT, make_events_df(warehouse.spark, 1))
    return WIDE_FACT, lambda: warehouse.append(
        WIDE_FACT, make_events_df(warehouse.spark, 2, 3)
    )


def compacting(warehouse):
    warehouse.fill_if_empty(WIDE_FACT, make_events_df(warehouse.spark, 1, 2))
    warehouse.append(WIDE_FACT, make_events_df(warehouse.spark, 3, 4))
    return WIDE_FACT, lambda: loader.compact(warehouse, WIDE_FACT)


def merging(warehouse):
    dimension = BucketedDimension(warehouse, DIM_REPO)
    dimension.merge(make_repos_df(warehouse.spark, "old", *range(6)))
    return DIM_REPO, lambda: dimension.merge(
        make_repos_df(warehouse.spark, "new", 0, 50, 51)
    )


def content(read_df):
    """Return the first two columns, sorted, or None on an unfinished rewrite or missing file."""
    try:
        return sorted(row[:2] for row in read_df().collect())
    except UnfinishedRewriteError:
        return None
    except (PySparkException, Py4JJavaError) as error:
        assert "FILE_NOT_EXIST" in str(error)
        return None


def hook_write_steps(patch, callback):
    """Invoke ``callback`` after each file rename or Spark write."""

    def with_callback(step):
        def wrapper(*args, **kwargs):
            step(*args, **kwargs)
            callback()

        return wrapper

    for target, name in (
        (storage, "rename"),
        (Warehouse, "_empty"),
        (Warehouse, "_save"),
    ):
        patch.setattr(target, name, with_callback(getattr(target, name)))


@pytest.mark.parametrize("setup", [appending, compacting, merging])
def test_reads_between_write_steps_never_see_partial_data(
    spark, warehouse, monkeypatch, setup
):
    table, write = setup(warehouse)
    pre_write_df = warehouse.read(table)
    snapshots = []
    old_rows = content(lambda: pre_write_df)

    def check_reads():
        files_before = stored_files(warehouse)
        reader_warehouse = with_fresh_catalog(warehouse)
        reader_warehouse.create(table)
        snapshots.append(content(lambda: reader_warehouse.read(table)))
        snapshots.append(content(lambda: read_table(spark, warehouse.location, table)))
        assert content(lambda: pre_write_df.select("*")) in (old_rows, None)
        if snapshots[-1] is None:
            with pytest.raises(UnfinishedRewriteError):
                cli.main(["size", reader_warehouse.namespace, table.name])
        assert stored_files(warehouse) == files_before

    with monkeypatch.context() as patch:
        hook_write_steps(patch, check_reads)
        write()
    new_rows = content(lambda: warehouse.read(table))
    assert len(new_rows) == {appending: 3, compacting: 4, merging: 8}[setup]
    assert all(rows in (old_rows, new_rows, None) for rows in snapshots)
    assert (snapshots[0], snapshots[-1]) == (old_rows, new_rows) and None in snapshots
    catalog_df = spark.table(warehouse.identifier(table))
    assert content(lambda: catalog_df.select(*table.schema.names)) == new_rows


@pytest.mark.parametrize("setup", [appending, compacting, merging])
def test_write_recovers_from_crash_after_each_step(warehouse, monkeypatch, setup):
    """Each restart runs one more step than the previous attempt before crashing."""
    table, write = setup(warehouse)
    marker = rewrites.WriteMarker(warehouse.spark, warehouse.location, table.name)
    for allowed_steps in count():
        remaining_steps = iter(range(allowed_steps))

        def crash_at_step_limit():
            if (
                marker.state()[1] != rewrites.APPLIED
                and next(remaining_steps, None) is None
            ):
                raise SimulatedCrash

        try:
            with monkeypatch.context() as patch:
                hook_write_steps(patch, crash_at_step_limit)
                (
                    write()
                    if allowed_steps == 0
                    else with_fresh_catalog(warehouse).prepare(table)
                )
            break
        except SimulatedCrash:
            continue
    reference_warehouse = Warehouse.scratch(warehouse.spark)
    setup(reference_warehouse)[1]()
    assert allowed_steps >= 2
    assert content(lambda: warehouse.read(table)) == content(
        lambda: reference_warehouse.read(table)
    )


def test_file_listing_is_retried_when_concurrent_write_completes(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(rewrites, "PAUSES", [0, 0])
    _, write = appending(warehouse)
    attempts = iter([write, lambda: "second look"])
    marker = rewrites.WriteMarker(spark, warehouse.location, WIDE_FACT.name)
    assert marker.between_writes(lambda: next(attempts)()) == "second look"
