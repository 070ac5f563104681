"""Tests for loading truncated or corrupt hourly files. All corruption is synthetic."""

import gzip
import io
import random
import zlib
from collections import Counter

import pytest

from issueclock import cli, loader
from issueclock.schemas import DAMAGED_FILES, NARROW_FACT, QUARANTINE, WIDE_FACT
from issueclock.sources import downloads
from issueclock.sources.archive import watch_archive
from issueclock.sources.downloads import Download, check_gzip
from issueclock.streaming import consumers
from tests.support.builders import event_line, write_hourly_file
from tests.support.warehouses import stored_files, stored_ids

VALID_GZIP = gzip.compress(b"one\n\nthree\n")
ERROR_PAGE = b"<html>Not found</html>\n"


def truncate_at_line(lines, line_index):
    """Return gzip bytes truncated partway through the line at zero-based ``line_index``."""
    text = "".join(f"{line}\n" for line in lines[:line_index]) + lines[line_index][:40]
    compressor = zlib.compressobj(wbits=31)
    return compressor.compress(text.encode()) + compressor.flush(zlib.Z_SYNC_FLUSH)


def quarantine_reasons(warehouse):
    return {
        row.file_name: row.reason for row in warehouse.read(DAMAGED_FILES).collect()
    }


CASES = {
    "sound": (VALID_GZIP, ("ok", None, 3)),
    "no lines": (gzip.compress(b""), ("ok", None, 0)),
    "open last line": (gzip.compress(b"one\ntwo"), ("ok", None, 2)),
    "two streams": (VALID_GZIP * 2, ("ok", None, 6)),
    "no checksum": (VALID_GZIP[:-8], ("truncated", "cut_off", 3)),
    "one byte": (VALID_GZIP[:1], ("truncated", "cut_off", 0)),
    "second cut": (VALID_GZIP + VALID_GZIP[:11], ("truncated", "cut_off", 3)),
    "page at the end": (VALID_GZIP + ERROR_PAGE, ("truncated", "stray_end", 3)),
    "padded": (VALID_GZIP + bytes(50), ("truncated", "stray_end", 3)),
    "wrong checksum": (VALID_GZIP[:-8] + bytes(8), ("unreadable", "corrupt", 0)),
    "page": (ERROR_PAGE, ("unreadable", "not_gzip", 0)),
    "empty": (b"", ("unreadable", "empty", 0)),
}


@pytest.mark.parametrize("piece", [1, 7, 2**20])
def test_check_gzip_detects_corruption_at_any_chunk_size(monkeypatch, piece):
    monkeypatch.setattr(downloads, "_PIECE_BYTES", piece)
    actual = {
        name: check_gzip(io.BytesIO(content)) for name, (content, _) in CASES.items()
    }
    assert actual == {name: expected for name, (_, expected) in CASES.items()}
    truncated = gzip.compress(b"\n" * 5_000)[:-9]
    assert check_gzip(io.BytesIO(truncated))[2] == zlib.decompressobj(31).decompress(
        truncated
    ).count(b"\n")


@pytest.mark.parametrize("is_reachable", [True, False])
def test_lines_read_match_reported_line_counts(
    spark, tmp_path, monkeypatch, is_reachable
):
    if not is_reachable:
        monkeypatch.setattr(downloads, "can_open", lambda _: False)
    rng = random.Random(1)
    folder = tmp_path / "o'clock 100%"
    lines = [rng.randbytes(rng.randrange(300)).hex() for _ in range(1_500)]
    compressed = gzip.compress("".join(f"{line}\n" for line in lines).encode())
    contents = [compressed[: rng.randrange(len(compressed))] for _ in range(12)]
    contents += [content for content, _ in CASES.values()]
    folder.mkdir()
    for i, content in enumerate(contents):
        (folder / f"{i}.gz").write_bytes(content)

    download = Download(spark, str(folder))
    files = download.check(download.files)
    assert {
        file.name: (file.status, file.reason, file.whole_lines) for file in files
    } == {
        f"{i}.gz": check_gzip(io.BytesIO(content)) for i, content in enumerate(contents)
    }
    rows = download.lines(files).collect()
    expected_counts = Counter({file.name: file.whole_lines for file in files})
    assert Counter(row.file_name for row in rows) == expected_counts
    assert {row.line for row in rows} <= {*lines, "one", "two", "three", ""}


def test_loads_complete_lines_and_backfills_from_repaired_file(
    spark, tmp_path, warehouse
):
    lines = [
        event_line(1),
        "{",
        event_line(1),
        event_line(2),
        event_line(3),
        event_line(4),
    ]
    write_hourly_file(tmp_path, "2024-12-01-0.json.gz", event_line(2), "")
    (tmp_path / "2024-12-01-1.json.gz").write_bytes(truncate_at_line(lines, 4))
    (tmp_path / "2024-12-01-2.json.gz").write_bytes(ERROR_PAGE)
    (tmp_path / "2024-12-01-3.json.gz").touch()
    assert sorted(loader.load_with_file_report(str(tmp_path), warehouse).collect()) == [
        ("2024-12-01-0.json.gz", "ok", 2, 1),
        ("2024-12-01-1.json.gz", "truncated", 4, 2),
        ("2024-12-01-2.json.gz", "unreadable", 0, 0),
        ("2024-12-01-3.json.gz", "unreadable", 0, 0),
    ]
    assert stored_ids(warehouse) == stored_ids(warehouse, NARROW_FACT) == [1, 2]
    assert sorted(quarantine_reasons(warehouse).values()) == [
        "cut_off",
        "empty",
        "not_gzip",
    ]

    write_hourly_file(tmp_path, "2024-12-01-1.json.gz", *lines)
    files_before = stored_files(warehouse, WIDE_FACT)
    cli.main(["salvage", str(tmp_path), warehouse.namespace])
    assert stored_ids(warehouse) == stored_ids(warehouse, NARROW_FACT) == [1, 2, 3, 4]
    assert files_before < stored_files(warehouse, WIDE_FACT)
    assert sorted(quarantine_reasons(warehouse)) == [
        "2024-12-01-2.json.gz",
        "2024-12-01-3.json.gz",
    ]
    assert sorted(row.line for row in warehouse.read(QUARANTINE).collect()) == ["", "{"]


def test_stream_tolerates_corrupt_files_and_ingests_repaired_ones(
    spark, tmp_path, warehouse
):
    def run_stream():
        consumers.ingest(
            watch_archive(spark, str(tmp_path)), warehouse
        ).awaitTermination()
        return stored_ids(warehouse), quarantine_reasons(warehouse)

    lines = [event_line(1), event_line(2)]
    (tmp_path / "a.json.gz").write_bytes(truncate_at_line(lines, 1))
    (tmp_path / "b.json.gz").write_bytes(ERROR_PAGE)
    (tmp_path / "c.json.gz").touch()
    reasons = {"a.json.gz": "cut_off", "b.json.gz": "not_gzip", "c.json.gz": "empty"}
    assert run_stream() == ([1], reasons)

    write_hourly_file(tmp_path, "a.json.gz", *lines)
    write_hourly_file(tmp_path, "c.json.gz", event_line(3))
    write_hourly_file(tmp_path, "d.json.gz", event_line(4))
    assert run_stream() == ([1, 2, 3, 4], {"b.json.gz": "not_gzip"})
