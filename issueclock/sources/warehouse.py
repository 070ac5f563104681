"""Catalog tables in one namespace, with writes that can be interrupted and retried.

Plain file tables have no transactions, so this module assumes one writer per table. Every write is
staged, then committed using a write marker (see :mod:`issueclock.sources.rewrites`). Readers may
run concurrently with the writer: they get a consistent snapshot or an error, and modify nothing.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import dropwhile, takewhile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, expr, lit
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from issueclock.functions.columns import sql_literal
from issueclock.operators.keyed import build_key_range_filter
from issueclock.schemas import Table
from issueclock.sources import storage
from issueclock.sources.rewrites import (
    APPLIED,
    CLEARING,
    MOVING,
    WriteMarker,
    list_data_entries,
    move_files,
)
from issueclock.sources.tables import file_options, scan, create_local_df

# Providers whose tables are plain directories of files. Any other, such as Iceberg, is expected to
# commit atomically and to expose a ``files`` metadata table.
FILE_PROVIDERS = ("parquet", "orc")

# Optional column that assigns each row of an unpartitioned file table to a bucket directory.
BUCKET = "bucket"

# In a write's staging directory: the plan of what to clear and retain, and the replacement buckets.
_PLAN, _NEW_BUCKETS = "_plan.json", "_buckets"

# A partition spec, mapping columns to values. An empty spec selects the whole table.
Partition = Mapping[str, str | None]


class SchemaMismatchError(ValueError):
    """A stored table or incoming DataFrame does not match the table's declared schema."""


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _unique_attempt_options() -> dict[str, str]:
    """Return options with a random attempt ID, to avoid committing a killed job's task output."""
    return {"mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))}


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _require_schema(table: Table, schema: StructType, description: str) -> None:
    expected = _column_types(table.schema)
    actual = _column_types(schema)
    if mismatched := sorted(
        name for name in expected | actual if expected.get(name) != actual.get(name)
    ):
        raise SchemaMismatchError(
            f"{description} differs from the declaration of {table.name} in {mismatched}"
        )


def _flatten_fields(
    data_type: DataType, prefix: str = ""
) -> Iterator[tuple[str, str, str | None]]:
    """Recursively yield the path, outer type name and comment of every field."""
    if isinstance(data_type, ArrayType):
        yield from _flatten_fields(data_type.elementType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type:
            path = prefix + field.name
            type_name = field.dataType.simpleString().partition("<")[0]
            yield path, type_name, field.metadata.get("comment")
            yield from _flatten_fields(field.dataType, f"{path}.")


class Warehouse:
    """Manages the tables in ``namespace``, which is created at ``location`` if it doesn't exist."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str | None = None,
        provider: str = "parquet",
    ):
        self.spark = spark
        self.namespace = namespace
        self.provider = provider
        location_clause = f" LOCATION {sql_literal(location)}" if location else ""
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)}{location_clause}"
        )
        self.location = spark.catalog.getDatabase(
            _quote_identifier(namespace)
        ).locationUri.rstrip("/")
        self._folders: dict[str, str] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's scratch directory."""
        return cls(
            spark, f"issueclock_{uuid4().hex}", storage.scratch_path(spark, "warehouse")
        )

    @property
    def is_file_based(self) -> bool:
        return self.provider.lower() in FILE_PROVIDERS

    def identifier(self, table: Table) -> str:
        return _quote_identifier(f"{self.namespace}.{table.name}")

    def path(self, name: str) -> str:
        """Return a path under the warehouse root, for artifacts such as models and checkpoints."""
        return f"{self.location}/{name}"

    def exists(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.identifier(table))

    def create(self, *tables: Table) -> None:
        """Create any missing tables, leaving existing ones unchanged.

        Files whose catalog entry was lost, as happens with Spark's in-memory catalog, are
        re-registered. No data file is modified, so a reader may call this during a write.
        """
        for table in tables:
            table_dir = self.path(table.name)
            has_files = self.is_file_based and bool(
                storage.list_child_names(self.spark, table_dir)
            )
            clauses = [
                f"USING {self.provider}",
                f"COMMENT {sql_literal(table.comment)}",
            ]
            if table.partition_by:
                clauses.append(f"PARTITIONED BY ({', '.join(table.partition_by)})")
            elif self.is_file_based:
                clauses.append("OPTIONS (recursiveFileLookup 'true')")
            if has_files:
                clauses.append(f"LOCATION {sql_literal(table_dir)}")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.identifier(table)} "
                f"({table.schema.toDDL()}) {' '.join(clauses)}"
            )
            # Spark registers a partition only after it has committed the partition's files.
            if has_files and self._partition_columns(table):
                self.spark.catalog.recoverPartitions(self.identifier(table))

    def prepare(self, *tables: Table) -> None:
        """Call :meth:`create`, then complete any interrupted writes. For writers only."""
        self.create(*tables)
        for table in tables:
            self._finish_write(table)

    def create_view(self, name: str, query: str) -> None:
        view = _quote_identifier(f"{self.namespace}.{name}")
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {query}")

    def drop(self, table: Table) -> None:
        """Drop the table and its data, if it exists."""
        if self.is_file_based:
            # DROP TABLE alone would leave an external table's files behind and not notify readers.
            self.prepare(table)
            self._write(table, cleared=[{}])
        self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier(table)} PURGE")
        self._folders.pop(table.name, None)

    def read(self, table: Table, entries: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of selected :meth:`entries`, with the declared schema.

        The DataFrame never reflects later writes; if one has replaced its files, actions on it
        fail. Raises an error if the stored schema differs or a write was only partially committed.
        """
        if not self.is_file_based:
            self.spark.catalog.refreshTable(self.identifier(table))
            return self._checked(table).select(*table.schema.names)

        def scan_files() -> DataFrame:
            paths = [self._folder(table)]
            if entries is not None:
                paths = [
                    f"{paths[0]}/{name}"
                    for name in self.entries(table)
                    if name in entries
                ]
            return scan(self.spark, table, paths, self.provider)

        self._checked(table)
        snapshot_df = self._marker(table).between_writes(scan_files)
        # Partition paths don't distinguish "" from null, and partition values are never null.
        return (
            snapshot_df.fillna("", list(table.partition_by))
            if table.partition_by
            else snapshot_df
        )

    def read_stream(self, table: Table) -> DataFrame:
        """Stream existing rows and later appends. Rewritten rows are delivered again."""
        self._checked(table)
        return self.spark.readStream.table(self.identifier(table)).select(
            *table.schema.names
        )

    def entries(self, table: Table) -> list[str]:
        """List the top-level data files and directories of a file table."""
        return (
            list_data_entries(self.spark, self._folder(table))
            if self.is_file_based
            else []
        )

    def is_empty(self, table: Table) -> bool:
        marker = self._marker(table)
        if self.is_file_based and not marker.between_writes(
            lambda: self.entries(table)
        ):
            return True
        return self.read(table).isEmpty()

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df``, matching columns by name."""
        self._write(table, df)

    def fill_if_empty(self, table: Table, df: DataFrame) -> None:
        """Create the table if needed, and seed it with ``df`` if it is empty."""
        self.prepare(table)
        if self.is_empty(table):
            self.append(table, df)

    def append_new(self, table: Table, df: DataFrame) -> None:
        """Append the rows whose key doesn't exist in any partition. Keys in ``df`` must be unique.

        Only existing keys within the incoming key ranges are compared. IDs increase over time and
        files are sorted by key, so a small load skips nearly all row groups of a large table.
        """
        self._finish_write(table)
        if not self.is_empty(table):
            in_key_range = build_key_range_filter(df, table.key)
            if in_key_range is None:
                return
            existing_df = self.read(table).filter(in_key_range)
            df = df.join(existing_df.select(table.key), table.key, "left_anti")
            # For an unpartitioned table, Spark writes a file even if the DataFrame is empty.
            if not table.partition_by and (df := storage.checkpointed(df)).isEmpty():
                return
        self.append(table, df)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        New files are written once and fully staged before the old ones are touched. If the run is
        interrupted after that, readers get an error until the next writer completes the commit.
        """
        self._write(table, df, cleared=[{}])

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        values: Sequence[str | None],
        retained_files: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions matching ``values``, or the whole table if it is unpartitioned.

        Works like :meth:`replace`, but preserves the files whose paths are in ``retained_files``.
        """
        cleared = [dict.fromkeys(table.partition_by, value or None) for value in values]
        depth = len(table.partition_by) + 1
        self._write(
            table,
            df,
            cleared,
            ["/".join(path.split("/")[-depth:]) for path in retained_files],
        )

    def write_buckets(
        self, table: Table, append_df: DataFrame, overwrite_df: DataFrame | None
    ) -> None:
        """Append ``append_df`` and overwrite the buckets in ``overwrite_df`` in a single commit."""
        self._write(table, append_df, new_buckets=overwrite_df)

    def publish(self, name: str, df: DataFrame, comment: str) -> DataFrame:
        """Create or overwrite a derived table with ``df``'s schema and rows, and read it back."""
        columns = [
            StructField(field.name, field.dataType) for field in df.schema.toNullable()
        ]
        table = Table(name, StructType(columns), comment)
        self.create(table)
        self.replace(table, df)
        return self.read(table)

    def files(self, table: Table) -> DataFrame:
        """Return ``(file_path, partition, file_size_in_bytes)`` per data file, without opening any.

        ``partition`` maps the partition columns to their values. ``record_count`` is included for
        formats that track it.
        """
        metric_columns = ["file_size_in_bytes"]
        if self.is_file_based:
            # The binary reader takes path and length from the listing and skips marker files.
            reader = self.spark.read.format("binaryFile").options(**file_options(table))
            listing_df = self._marker(table).between_writes(
                lambda: reader.load(self._folder(table))
            )
            files_df = listing_df.withColumnsRenamed(
                {"path": "file_path", "length": metric_columns[0]}
            )
        else:
            files_df = self.spark.table(f"{self.identifier(table)}.files")
            metric_columns.append("record_count")
            if table.partition_by:
                files_df = files_df.select("file_path", *metric_columns, "partition.*")
        partition_columns = [
            name for name in table.partition_by if name in files_df.columns
        ]
        map_args = [
            arg
            for name in partition_columns
            for arg in (lit(name), col(name).cast("string"))
        ]
        partition = create_map(*map_args).cast("map<string,string>")
        return files_df.select(
            "file_path", partition.alias("partition"), *metric_columns
        )

    def dictionary(self, table: Table) -> DataFrame:
        """Return catalog metadata for the table (path ``*``), its columns and nested fields."""
        identifier = self.identifier(table)
        partition_columns = self._partition_columns(table)
        rows = [
            ("*", "table", False, self.spark.catalog.getTable(identifier).description)
        ]
        for path, type_name, comment in _flatten_fields(
            self.spark.table(identifier).schema
        ):
            rows.append((path, type_name, path in partition_columns, comment))
        schema = "path string, data_type string, is_partition boolean, comment string"
        return create_local_df(self.spark, rows, schema)

    def _checked(self, table: Table) -> DataFrame:
        table_df = self.spark.table(self.identifier(table))
        _require_schema(table, table_df.schema, f"the stored table in {self.namespace}")
        return table_df

    def _described(self, table: Table, heading: str) -> dict[str, str]:
        """Return the section of ``DESCRIBE TABLE EXTENDED`` under ``heading``."""
        rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.identifier(table)}"
        ).collect()
        remaining_rows = dropwhile(lambda row: row.col_name != heading, rows)
        section = takewhile(lambda row: row.col_name, remaining_rows)
        return {
            row.col_name: row.data_type
            for row in section
            if not row.col_name.startswith("#")
        }

    def _partition_columns(self, table: Table) -> list[str]:
        return list(self._described(table, "# Partition Information"))

    def _folder(self, table: Table) -> str:
        if table.name not in self._folders:
            details = self._described(table, "# Detailed Table Information")
            self._folders[table.name] = details["Location"]
        return self._folders[table.name]

    def _marker(self, table: Table) -> WriteMarker:
        return WriteMarker(self.spark, self.location, table.name)

    def _laid_out(self, table: Table, df: DataFrame) -> tuple[DataFrame, Sequence[str]]:
        """Validate the schema and return the DataFrame to write, with its partition columns.

        Rows of a keyed table are sorted within each task to keep file min/max statistics selective.
        """
        columns = table.schema.names
        partition_columns = table.partition_by
        if BUCKET in df.columns and BUCKET not in columns:
            _require_schema(table, df.drop(BUCKET).schema, "the new rows' schema")
            df = df.select(*columns, BUCKET).hint("rebalance", BUCKET)
            partition_columns = [BUCKET]
        else:
            _require_schema(table, df.schema, "the new rows' schema")
            df = df.select(*columns)
        return (
            df.sortWithinPartitions(*partition_columns, table.key) if table.key else df
        ), partition_columns

    def _save(self, table: Table, df: DataFrame, path: str, **options: str) -> None:
        df, partition_columns = self._laid_out(table, df)
        df.write.save(path, self.provider, partitionBy=partition_columns, **options)

    def _write(
        self,
        table: Table,
        df: DataFrame | None = None,
        cleared: Sequence[Partition] = (),
        retained_files: Sequence[str] = (),
        new_buckets: DataFrame | None = None,
    ) -> None:
        if df is not None:
            self._checked(table)
        if not self.is_file_based:
            self._write_in_transaction(table, self._laid_out(table, df)[0], cleared)
            return
        self._finish_write(table)
        marker = self._marker(table)
        cleared = cleared if cleared and self.entries(table) else ()
        staging_dir = storage.OwnedFolder(self.spark, marker.folder)
        try:
            if df is not None:
                self._save(table, df, staging_dir.path)
            if new_buckets is not None:
                self._save(
                    table, new_buckets, f"{staging_dir.path}/{_NEW_BUCKETS}/rows"
                )
            if needs_clearing := bool(cleared) or new_buckets is not None:
                plan = json.dumps({"cleared": cleared, "kept": retained_files})
                storage.write_bytes(
                    self.spark, f"{staging_dir.path}/{_PLAN}", plan.encode()
                )
        except Exception:
            staging_dir.remove()
            raise
        marker.advance(staging_dir.path, CLEARING if needs_clearing else MOVING)
        self._finish_write(table)
        staging_dir.remove()

    def _write_in_transaction(
        self, table: Table, df: DataFrame, cleared: Sequence[Partition]
    ) -> None:
        def build_predicate(partition: Partition) -> str:
            conditions = (
                f"{name} <=> {sql_literal(value)}" for name, value in partition.items()
            )
            return " AND ".join(conditions) or "true"

        writer = df.writeTo(self.identifier(table))
        if cleared:
            writer.overwrite(expr(" OR ".join(map(build_predicate, cleared))))
        else:
            writer.append()

    def _finish_write(self, table: Table) -> None:
        marker = self._marker(table)
        staging_path, phase = marker.state()
        if phase == APPLIED:
            return
        if phase == CLEARING:
            self._clear(table, staging_path)
            marker.advance(staging_path, MOVING)
        move_files(self.spark, staging_path, self._folder(table))
        if table.partition_by and self.entries(table):
            self.spark.catalog.recoverPartitions(self.identifier(table))
        marker.advance(staging_path, APPLIED)
        self.spark.catalog.refreshTable(self.identifier(table))

    def _clear(self, table: Table, staging_path: str) -> None:
        spark, table_dir = self.spark, self._folder(table)
        plan = json.loads(storage.read_bytes(spark, f"{staging_path}/{_PLAN}"))
        # Spark overwrites whole partitions, so move retained files to the staging directory first.
        for name in plan["kept"]:
            if storage.exists(spark, f"{table_dir}/{name}"):
                storage.make_folder(spark, f"{staging_path}/{name}".rpartition("/")[0])
                storage.rename(spark, f"{table_dir}/{name}", f"{staging_path}/{name}")
        for partition in plan["cleared"]:
            self._empty(table, partition)
        if storage.exists(spark, buckets_path := f"{staging_path}/{_NEW_BUCKETS}/rows"):
            schema = f"{table.schema.toDDL()}, {BUCKET} string"
            buckets_df = spark.read.load(buckets_path, self.provider, schema)
            options = {"mode": "overwrite", "partitionOverwriteMode": "dynamic"}
            self._save(
                table, buckets_df, table_dir, **options, **_unique_attempt_options()
            )

    def _empty(self, table: Table, partition: Partition) -> None:
        # DataFrameWriter.insertInto would drop the options.
        options = _unique_attempt_options() | {"partitionOverwriteMode": "static"}
        options_sql = ", ".join(
            f"'{name}' = '{value}'" for name, value in options.items()
        )
        partition_spec = ", ".join(
            f"{name} = {sql_literal(value)}" for name, value in partition.items()
        )
        columns = self.spark.table(self.identifier(table)).drop(*partition).schema
        self.spark.sql(
            f"INSERT OVERWRITE {self.identifier(table)} WITH ({options_sql}) "
            + (f"PARTITION ({partition_spec}) " if partition_spec else "")
            + f"SELECT {', '.join('NULL' for _ in columns)} LIMIT 0"
        )
