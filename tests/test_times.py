"""Test parsing of ISO-8601 timestamp formats against Python's datetime."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from issueclock.functions.parsing import parse_time
from issueclock.operators.events import clean_events
from tests.support.builders import event_line, make_lines_df
from tests.support.compare import collect_records


@pytest.fixture(params=["spark", "strained_spark"])
def parse(request):
    session = request.getfixturevalue(request.param)

    def parse_timestamps(timestamps):
        df = session.createDataFrame(
            [(timestamp,) for timestamp in timestamps], "time string"
        )
        parsed = collect_records(df.withColumn("parsed", parse_time(col("time"))))
        return {row["time"]: row["parsed"] for row in parsed}

    return parse_timestamps


def test_parses_calendar_ordinal_and_week_dates_over_twelve_years(parse):
    expected = {}
    for day in (date(2015, 12, 20) + timedelta(days=n) for n in range(12 * 366)):
        for date_format in ("%Y-%m-%d", "%Y-%j", "%G-W%V-%u"):
            extended = f"{day:{date_format}}T07:30:05+01:00"
            for timestamp in (extended, extended.replace("-", "").replace(":", "")):
                expected[timestamp] = datetime(day.year, day.month, day.day, 6, 30, 5)
    assert parse(expected) == expected


def test_parses_reduced_precision_times_and_leap_seconds(parse):
    expected = {
        "2024-340T07": datetime(2024, 12, 5, 7),
        "20241205T07Z": datetime(2024, 12, 5, 7),
        "2024340T0730": datetime(2024, 12, 5, 7, 30),
        "2024W494T0730-02": datetime(2024, 12, 5, 9, 30),
        "2024-W49-4T07:30:00,25Z": datetime(2024, 12, 5, 7, 30, 0, 250_000),
        "2016-12-31T23:59:60Z": datetime(2017, 1, 1),
        "2016366T235960.5": datetime(2017, 1, 1, 0, 0, 0, 500_000),
        "2015-07-01T05:29:60+05:30": datetime(2015, 7, 1),
    }
    assert parse(expected) == expected


def test_invalid_timestamps_parse_to_null(parse):
    dates = (
        "2023-366",
        "2024-000",
        "2024-367",
        "2024-999",
        "2024-02-30",
        "20241205",
        "2024340",
    )
    week_dates = (
        "2024-W00-1",
        "2024-W53-1",
        "2020-W54-1",
        "2024-W49-0",
        "2024-W49-8",
        "2024-W49",
    )
    timestamps = [
        *(f"{day}T07:30:00Z" for day in (*dates, *week_dates)),
        *("2024-12-05T07:30:60Z", "2024-12-05T23:59:60Z", "2016-12-31T23:59:60+01:00"),
        *("2016-12-31T23:59:61Z", "2024-340", "2024-W49-4", "2024", "soon", "", None),
    ]
    assert parse(timestamps) == dict.fromkeys(timestamps)


def test_rejects_only_lines_with_invalid_timestamps(spark):
    timestamps = ("2024-340T07:30:00Z", "2024-W49-4T07:30:00Z", "2016-12-31T23:59:60Z")
    valid_lines = [event_line(1, created_at=timestamp) for timestamp in timestamps]
    invalid_line = event_line(2, created_at="2023-366T07:30:00Z")
    valid_df, rejected_df = clean_events(
        make_lines_df(spark, *valid_lines, invalid_line)
    )
    assert {row.line for row in valid_df.collect()} == set(valid_lines)
    assert [(row.line, row.reason) for row in rejected_df.collect()] == [
        (invalid_line, "bad_time")
    ]
