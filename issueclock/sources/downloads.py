"""Validate and read downloaded hourly files, which may be truncated or not gzip at all.

Spark's reader either fails on such files or silently ignores the corruption, so each file is first
validated by decompressing it in chunks on an executor. Valid files are then read strictly,
truncated files are read up to their last complete line, and unreadable files are skipped.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from typing import BinaryIO
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, unix_millis

from issueclock.functions.columns import sql_literal
from issueclock.sources.archive import FILE_OPTIONS, TEXT_OPTIONS, to_archive_lines
from issueclock.sources.task_files import can_open, inspect_files, file_uri

OK = "ok"
TRUNCATED = "truncated"
UNREADABLE = "unreadable"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_PIECE_BYTES = 1024 * 1024
_EMPTY_FILE_RESULT = (UNREADABLE, "empty", 0)


def check_gzip(source: BinaryIO) -> tuple[str, str | None, int]:
    """Validate a gzip file and return its status, the reason, and the number of complete lines.

    Corrupt data or a checksum mismatch could affect any line, so the count is zero in that case.
    """
    line_count = 0
    last_byte = b"\n"
    decompressor = None
    pending = b""
    while pending or (pending := source.read(_PIECE_BYTES)):
        # A file may contain multiple concatenated gzip streams.
        if decompressor is None or decompressor.eof:
            if not _GZIP_MAGIC.startswith(pending[:2]):
                return (
                    (TRUNCATED, "stray_end", line_count)
                    if decompressor
                    else (UNREADABLE, "not_gzip", 0)
                )
            decompressor = zlib.decompressobj(_GZIP_WINDOW)
        try:
            chunk = decompressor.decompress(pending, _PIECE_BYTES)
        except zlib.error:
            return UNREADABLE, "corrupt", 0
        line_count = line_count + chunk.count(b"\n")
        last_byte = chunk[-1:] or last_byte
        pending = (
            decompressor.unused_data
            if decompressor.eof
            else decompressor.unconsumed_tail
        )
    if decompressor is None:
        return _EMPTY_FILE_RESULT
    if not decompressor.eof:
        return TRUNCATED, "cut_off", line_count + decompressor.flush().count(b"\n")
    return OK, None, line_count + (last_byte != b"\n")


@dataclass(frozen=True)
class HourlyFile:
    """A file's listing metadata and validation result (``status``, ``reason``, ``whole_lines``).

    Empty files have no modification time.
    """

    uri: str
    size: int = 0
    modified_millis: int = 0
    status: str | None = None
    reason: str | None = None
    whole_lines: int = 0

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def checked(self, status: str, reason: str | None, whole_lines: int) -> HourlyFile:
        return replace(self, status=status, reason=reason, whole_lines=whole_lines)


def _build_file_filter(files: Iterable[HourlyFile]) -> Column:
    """Build a predicate that prunes a scan to the given files."""
    uris = ", ".join(sql_literal(file.uri) for file in files)
    return expr(f"_metadata.file_path IN ({uris})") if uris else lit(False)


class Download:
    """A snapshot of a directory's ``files``. Only the listing, one entry per hour, is collected."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._listing = (
            spark.read.options(**FILE_OPTIONS).format("binaryFile").load(folder)
        )
        metadata_df = self._listing.select(
            file_uri(), "length", unix_millis("modificationTime")
        )
        # Scans skip empty files, which appear only in inputFiles().
        files = [*map(HourlyFile, self._listing.inputFiles())]
        files += [HourlyFile(*row) for row in metadata_df.collect()]
        self.files = list(
            {unquote(urlsplit(file.uri).path): file for file in files}.values()
        )

    def check(self, files: Collection[HourlyFile]) -> list[HourlyFile]:
        """Validate the given files by content alone and return them with their status set."""
        results = {}
        if non_empty := [file for file in files if file.size]:
            content_cols = [] if can_open(non_empty[0].uri) else ["content"]
            files_df = self._listing.filter(_build_file_filter(non_empty)).select(
                file_uri(), *content_cols
            )
            results_df = inspect_files(
                files_df, check_gzip, "status string, reason string, lines long"
            )
            results = {uri: result for uri, *result in results_df.collect()}
        return [
            file.checked(*(results[file.uri] if file.size else _EMPTY_FILE_RESULT))
            for file in files
        ]

    def lines(self, checked_files: Collection[HourlyFile]) -> DataFrame:
        """Return a ``(file_name, line)`` row for every complete line in ``checked_files``."""

        def read_by_status(status: str) -> DataFrame:
            reader = self.spark.read.options(
                **TEXT_OPTIONS, ignoreCorruptFiles=status != OK
            )
            has_status = _build_file_filter(
                file for file in checked_files if file.status == status
            )
            return to_archive_lines(reader.text(self.folder).filter(has_status))

        return read_by_status(OK).unionByName(read_by_status(TRUNCATED))
