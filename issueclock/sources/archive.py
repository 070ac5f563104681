"""Readers for the raw event archive, which has one gzipped JSON Lines file per hour.

The source is either the downloaded files or a Parquet table of their lines. Both produce
``(file_name, line)`` rows, which :mod:`issueclock.operators.events` parses.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, when

from issueclock.functions.times import as_utc
from issueclock.schemas import ARCHIVE_LINES
from issueclock.sources import storage
from issueclock.sources.tables import read_parquet_table, repartition_to_cores

log = logging.getLogger(__name__)

# Files are named YYYY-MM-DD-H.json.gz after their UTC delivery hour. The hour is not zero-padded.
FILE_SUFFIX = ".json.gz"
_FILE_NAME_PATTERN = r"\A(\d{4}-\d\d-\d\d)-(\d|1\d|2[0-3])\.json\.gz\z"

# Several times the size of a typical hourly file.
MAX_FILE_BYTES = 512 * 1024 * 1024

FILE_OPTIONS = {"pathGlobFilter": "*.gz", "recursiveFileLookup": "true"}
# A carriage return is whitespace within a JSON line, not a line separator.
TEXT_OPTIONS = FILE_OPTIONS | {"lineSep": "\n"}


class MissingHoursError(FileNotFoundError):
    """Raised when hourly files are missing from the requested time range."""

    def __init__(self, file_names: list[str]):
        super().__init__(
            f"{len(file_names)} hourly files are absent: {', '.join(file_names)}"
        )
        self.file_names = file_names


def hourly_files(start: datetime, end: datetime) -> dict[str, datetime]:
    """Map file name to start time for every hour that begins in ``[start, end)``, in order."""
    start, end = as_utc(start), as_utc(end)
    hour = start.replace(minute=0, second=0, microsecond=0)
    files = {}
    while hour < end:
        if hour >= start:
            files[f"{hour:%Y-%m-%d}-{hour.hour}{FILE_SUFFIX}"] = hour
        hour += timedelta(hours=1)
    return files


def file_hour(file_name: Column) -> Column:
    """Parse the hour's start time from a file name, or return null if the name doesn't match."""
    timestamp_str = regexp_replace(file_name, _FILE_NAME_PATTERN, "$1T$2:00:00Z")
    return when(
        file_name.rlike(_FILE_NAME_PATTERN), timestamp_str.try_cast("timestamp")
    )


def is_table_path(path: str) -> bool:
    return path.rstrip("/").endswith((".parquet", f"/{ARCHIVE_LINES.name}"))


def to_archive_lines(text: DataFrame) -> DataFrame:
    """Convert a text scan to ``(file_name, line)`` rows.

    Gzip is not splittable, so lines from oversized files are repartitioned for parallel parsing.
    """
    is_oversized = col("_metadata.file_size") > MAX_FILE_BYTES
    columns = col("_metadata.file_name"), col("value").alias("line")
    parallelism = text.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = (
        text.filter(is_oversized).select(*columns).repartition(parallelism)
    )
    return text.filter(~is_oversized).select(*columns).unionByName(repartitioned_df)


def _read_table_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_table(spark, path, ARCHIVE_LINES)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines from a directory of hourly files, or a ``.parquet`` or warehouse table."""
    if is_table_path(path):
        return repartition_to_cores(_read_table_lines(spark, path), path)
    return to_archive_lines(spark.read.options(**TEXT_OPTIONS).text(path))


def read_archive_range(
    spark: SparkSession,
    path: str,
    start: datetime,
    end: datetime,
    on_missing: Literal["error", "warn"] = "error",
) -> DataFrame:
    """Read the lines delivered in the hours of ``[start, end)``, opening no other hourly files.

    Missing hours raise :class:`MissingHoursError`, or are logged if ``on_missing`` is ``"warn"``.
    """
    if on_missing not in ("error", "warn"):
        raise ValueError(f"on_missing must be 'error' or 'warn', not {on_missing!r}")
    expected = list(hourly_files(start, end))
    if is_table_path(path):
        lines_df = _read_table_lines(spark, path).filter(
            col("file_name").isin(expected)
        )
        existing = {
            row.file_name for row in lines_df.select("file_name").distinct().collect()
        }
        lines_df = repartition_to_cores(lines_df, path)
    else:
        existing = set(storage.list_child_names(spark, path))
        lines_df = _read_files(
            spark, [f"{path}/{name}" for name in expected if name in existing]
        )

    if missing := [name for name in expected if name not in existing]:
        error = MissingHoursError(missing)
        if on_missing == "error":
            raise error
        log.warning("%s", error)
    return lines_df


def _read_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], ARCHIVE_LINES.schema)
    return to_archive_lines(spark.read.options(**TEXT_OPTIONS).text(paths))


@dataclass(frozen=True)
class WatchedArchive:
    """A ``folder`` of hourly files and its ``arrivals`` stream, one ``file_name`` per new file."""

    folder: str
    arrivals: DataFrame


def watch_archive(
    spark: SparkSession, folder: str, files_per_batch: int = 744
) -> WatchedArchive:
    """Stream the names of new hourly files in a directory without opening them.

    Each file is emitted once, however late it arrives. ``files_per_batch`` limits the micro-batch
    size when processing a backlog; the default is one month of files.
    """
    # Spark ignores files modified over a week before the newest one, and download tools preserve
    # the server's modification times.
    options = FILE_OPTIONS | {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
    }
    schema = "path string, modificationTime timestamp, length long, content binary"
    files_df = spark.readStream.load(folder, "binaryFile", schema, **options)
    return WatchedArchive(folder, files_df.select("_metadata.file_name"))
