"""Tests for the warehouse file inventory against the files on disk."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from issueclock import cli, loader
from issueclock.plans import maintenance
from issueclock.schemas import DIM_REPO, WAREHOUSE_FILES, WIDE_FACT
from issueclock.sources import inventory
from issueclock.sources.buckets import BucketedDimension
from issueclock.sources.tables import read_table
from issueclock.sources.warehouse import Warehouse
from tests.support.compare import collect_by_key
from tests.support.warehouses import stored_files


def populate_warehouse(warehouse, data_dir):
    repos = read_table(warehouse.spark, data_dir, DIM_REPO)
    warehouse.fill_if_empty(WIDE_FACT, read_table(warehouse.spark, data_dir, WIDE_FACT))
    BucketedDimension(warehouse, DIM_REPO).merge(repos)
    warehouse.append(DIM_REPO, repos.limit(0))


def test_inventory_matches_stored_files_and_storage_report(
    spark, sample_dir, warehouse
):
    populate_warehouse(warehouse, sample_dir)
    cli.main(["stock", warehouse.namespace])
    warehouse.append(WIDE_FACT, warehouse.read(WIDE_FACT).limit(5))
    loader.compact(warehouse, WIDE_FACT)
    files = stored_files(warehouse, WIDE_FACT) | stored_files(warehouse, DIM_REPO)
    report = collect_by_key(
        maintenance.refresh_file_inventory(warehouse), "table_name", "partition_action"
    )
    assert files == stored_files(warehouse) - stored_files(warehouse, WAREHOUSE_FILES)

    listing = warehouse.read(WAREHOUSE_FILES).collect()
    assert sorted(
        (Path(urlparse(row.file_path).path), *row[3:]) for row in listing
    ) == sorted(
        (file, pq.ParquetFile(file).read().num_rows, file.stat().st_size)
        for file, _ in files
    )
    action_counts = warehouse.read(WIDE_FACT).groupBy("action").count().collect()
    expected = {
        (WIDE_FACT.name, action): (row_count, 0) for action, row_count in action_counts
    }
    expected[DIM_REPO.name, None] = warehouse.read(DIM_REPO).count(), 1
    assert {
        key: (r["record_count"], r["empty_files"]) for key, r in report.items()
    } == expected
    by_partition = maintenance.storage_by_partition(spark, warehouse.location)
    for key, row in collect_by_key(
        by_partition, "table_name", "partition_action"
    ).items():
        assert report[key].items() <= row.items()


@pytest.mark.parametrize("is_reachable", [True, False])
def test_reads_only_parquet_footers(
    spark, tmp_path, sample_dir, monkeypatch, is_reachable
):
    if not is_reachable:
        monkeypatch.setattr(inventory, "can_open", lambda _: False)
    location = tmp_path / "o'clock 100%"
    warehouse = Warehouse(spark, f"footers_{is_reachable}", str(location))
    populate_warehouse(warehouse, sample_dir)
    expected = []
    for file in location.rglob("*.parquet"):
        # Corrupt the data pages so that any attempt to read a row fails.
        footer = pq.read_metadata(file)
        content = file.read_bytes()
        footer_bytes = content[-footer.serialized_size - 8 :]
        file.write_bytes(footer_bytes.rjust(len(content), b"\xff"))
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
        expected.append(footer.num_rows)
    listing = inventory.list_data_files(warehouse, [WIDE_FACT, DIM_REPO]).collect()
    assert sorted(row.record_count for row in listing) == sorted(expected)
