"""Test reading directories of hourly archive files."""

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from issueclock.functions.times import utc
from issueclock.plans import loading
from issueclock.sources import archive
from issueclock.sources.archive import (
    MissingHoursError,
    hourly_files,
    read_archive,
    read_archive_range,
)
from tests.support.builders import event_line, write_hourly_file
from tests.support.compare import collect_by_key


def test_hourly_files_uses_unpadded_hours_and_exclusive_end():
    files = hourly_files(utc(2024, 12, 31, 22).replace(minute=30), utc(2025, 1, 1, 2))
    assert list(files) == [
        "2024-12-31-23.json.gz",
        "2025-01-01-0.json.gz",
        "2025-01-01-1.json.gz",
    ]


def test_reads_raw_lines_with_file_name(spark, tmp_path):
    lines = ["", '{"a":\r1}', "速度 🐛"]
    write_hourly_file(tmp_path, "2024-12-01-0.json.gz", *lines)
    (tmp_path / "notes.txt").write_text("not part of the archive")
    actual = sorted(map(tuple, read_archive(spark, str(tmp_path)).collect()))
    assert actual == sorted(("2024-12-01-0.json.gz", line) for line in lines)


def test_oversized_file_is_split_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "MAX_FILE_BYTES", 500)
    write_hourly_file(tmp_path, "2024-12-01-0.json.gz", *map(event_line, range(400)))
    write_hourly_file(tmp_path, "2024-12-01-1.json.gz", "{}", "{}")
    lines_df = read_archive(spark, str(tmp_path)).withColumn(
        "task", spark_partition_id()
    )
    file_stats_df = lines_df.groupBy("file_name").agg(
        count("*"), count_distinct("task") > 1
    )
    assert sorted(tuple(row[1:]) for row in file_stats_df.collect()) == [
        (2, False),
        (400, True),
    ]


def test_range_load_prunes_files_and_orders_hours_chronologically(spark, tmp_path):
    write_hourly_file(
        tmp_path, "2024-12-01-10.json.gz", event_line(1, hour=10), event_line(2)
    )
    write_hourly_file(tmp_path, "2024-12-01-9.json.gz", event_line(1, hour=9))
    # These out-of-range files are not valid gzip, so opening either would fail the job.
    (tmp_path / "2024-12-01-8.json.gz").write_text("made-up garbage")
    (tmp_path / "2024-12-01-11.json.gz").write_text("made-up garbage")

    period = utc(2024, 12, 1, 9), utc(2024, 12, 1, 11)
    events = collect_by_key(
        loading.load_archive_range(spark, str(tmp_path), *period, "error"), "event_id"
    )
    assert events[1]["first_file"] == "2024-12-01-9.json.gz"
    assert events[1]["created_at"].hour == 10
    assert events[2]["first_file"] == "2024-12-01-10.json.gz"


def test_missing_hours_raise_or_warn(spark, tmp_path, caplog):
    write_hourly_file(tmp_path, "2024-12-01-0.json.gz", event_line(1))
    period = utc(2024, 12, 1), utc(2024, 12, 1, 2)
    with pytest.raises(MissingHoursError) as exc_info:
        read_archive_range(spark, str(tmp_path), *period)
    assert exc_info.value.file_names == ["2024-12-01-1.json.gz"]

    assert read_archive_range(spark, str(tmp_path), *period, "warn").count() == 1
    assert "2024-12-01-1.json.gz" in caplog.text
    empty_period = utc(2025, 1, 1), utc(2025, 1, 2)
    assert read_archive_range(spark, str(tmp_path), *empty_period, "warn").count() == 0
