"""Helpers for inspecting a warehouse's tables and files in tests."""

from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

from issueclock.schemas import WIDE_FACT
from issueclock.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def table_folder(warehouse, table):
    return Path(urlparse(warehouse.path(table.name)).path)


def stored_ids(warehouse, table=WIDE_FACT):
    return sorted(row[0] for row in warehouse.read(table).select(table.key).collect())


def stored_files(warehouse, table=None):
    """Return (path, mtime) pairs for the data files of ``table``, or of all tables if omitted."""
    root_dir = (
        table_folder(warehouse, table)
        if table
        else Path(urlparse(warehouse.location).path)
    )
    return {(path, path.stat().st_mtime_ns) for path in root_dir.rglob("*.parquet")}


def with_fresh_catalog(warehouse):
    """Reopen the same files in a new database, simulating a restart with an in-memory catalog."""
    return Warehouse(warehouse.spark, f"again_{uuid4().hex}", warehouse.location)
