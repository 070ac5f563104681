"""Tests for parsing archive lines into events. All malformed lines are synthetic."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from issueclock.functions.parsing import parse_integer, parse_time
from issueclock.operators import dimensions, events
from issueclock.schemas import WIDE_FACT
from tests.support.builders import at, event_line, iso, make_lines_df
from tests.support.compare import collect_by_key, executed_plan, collect_records
from tests.support.hostile import BROKEN_LINES


def collect_conversions(spark, convert, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    records = collect_records(df.select("text", convert(col("text")).alias("value")))
    return {row["text"]: row["value"] for row in records}


def collect_wide_rows(spark, *lines):
    accepted_df = events.parse_accepted_events(make_lines_df(spark, *lines))
    return collect_by_key(events.project_wide_fact(accepted_df), "event_id")


def test_integers_are_parsed_strictly(spark):
    expected = {"7": 7, "-7": -7, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys([str(2**63), "", " 7", "7\n", "7.0", "1e3", "٣", None])
    assert collect_conversions(spark, parse_integer, expected) == expected


def test_timestamps_are_parsed_strictly_in_utc(strained_spark):
    expected_time = datetime(2024, 12, 5, 7, 30)
    expected = dict.fromkeys(
        [
            "2024-12-05T07:30:00Z",
            "2024-12-05T07:30:00",
            "2024-12-05T07:30Z",
            "2024-12-05T09:30:00+02:00",
            "2024-12-05T06:30:00-0100",
            "20241205T073000Z",
            "20241205T0830+01",
            "2024-12-05T08+00:30",
        ],
        expected_time,
    )
    expected["2024-12-05T07:30:00.25Z"] = expected_time.replace(microsecond=250_000)
    expected["2024-12-05T07:30:00,5Z"] = expected_time.replace(microsecond=500_000)
    expected |= dict.fromkeys(
        ["20241205", "20241205T07:30:00Z", "2024-12-05T07:30:00Z,"]
    )
    expected |= dict.fromkeys(
        ["2024", "2024-12-05", "2023-02-29T00:00:00Z", "now", "", None]
    )
    assert collect_conversions(strained_spark, parse_time, expected) == expected


def test_rejected_lines_report_first_failed_check(spark):
    reasons = dict.fromkeys(
        (line for line in BROKEN_LINES if line != "{}"), "malformed_json"
    )
    reasons |= {
        event_line("x", issue={"id": None}, created_at="soon"): "bad_event_id",
        event_line(
            1, "labeled", issue={"id": "n/a"}, created_at="soon"
        ): "bad_issue_id",
        event_line(1, payload="none"): "bad_issue_id",
        event_line(1, created_at="2024-12-32T00:00:00Z"): "bad_time",
    }
    valid_lines = [
        "{}",
        event_line("x", type="PushEvent"),
        event_line(1, actor=[1], repo="gone"),
    ]
    valid_df, rejected_df = events.clean_events(
        make_lines_df(spark, *reasons, *valid_lines)
    )
    assert {row.line: row.reason for row in rejected_df.collect()} == reasons
    assert sorted(row.line for row in valid_df.collect()) == sorted(valid_lines)


def is_json_object(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(line, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_is_object_matches_json_parser_on_fuzzed_lines(spark):
    rng, valid_line = random.Random(1), event_line(1)
    insertions = [
        *'{}[]",: \\0-e.\t',
        "null",
        "],",
        '],"x":[1',
        '],"values":[',
        ',{"seal":""}',
        "]}",
    ]
    lines = {
        valid_line + '],"x":[1',
        valid_line + '],"complete":true} junk',
        f'1],"values":[{{}},{valid_line}',
    }
    while len(lines) < 5_000:
        line = rng.choice([valid_line, "{}", '{"actor":[1],"repo":"x"}'])
        for _ in range(rng.randint(1, 3)):
            pos = rng.choice([0, len(line), rng.randint(0, len(line))])
            line = (
                line[:pos]
                + rng.choice(["", *insertions])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.add(line)
    parsed = (
        events.parse_lines(make_lines_df(spark, *lines))
        .select("line", "is_object")
        .collect()
    )
    assert [
        line for line, is_object in parsed if is_object != is_json_object(line)
    ] == []
    assert 200 < sum(is_object for _, is_object in parsed) < 4_800


def test_raw_lines_are_fetched_only_for_conflicting_duplicates(spark, monkeypatch):
    matching = [event_line(1, issue={"title": title}) for title in "ab"]
    conflicting = [event_line(2, org={"id": org_id}) for org_id in (3, 4)]
    keys_df = events.parse_accepted_keys(
        make_lines_df(spark, *matching), events.NARROW_COLUMNS
    )
    assert "from_json" not in executed_plan(events.build_narrow_fact(keys_df))
    assert [row.line for row in keys_df.collect()] == [None, None]
    for max_conflicts in (0, 9):
        monkeypatch.setattr(events, "MAX_CONTESTED_EVENTS", max_conflicts)
        keys_df = events.parse_accepted_keys(
            make_lines_df(spark, *matching, *conflicting), events.NARROW_COLUMNS
        )
        assert sorted(row.line or "" for row in keys_df.collect()) == [
            "",
            "",
            *conflicting,
        ]
        assert (
            collect_by_key(events.build_narrow_fact(keys_df), "event_id")[2]["org_id"]
            == 4
        )


def test_created_maps_to_opened_only_for_issue_events(spark):
    rows = collect_wide_rows(
        spark,
        event_line(1, "created"),
        event_line(2, "created", type="IssueCommentEvent"),
        event_line(3, "Opened"),
        event_line(4, "labeled"),
    )
    assert {event_id: row["action"] for event_id, row in rows.items()} == {1: "opened"}


def test_deduplication_keeps_latest_event_version(spark):
    def make_version(event_id, title, hour=0, updated_at=None):
        return event_line(
            event_id, hour=hour, issue={"title": title, "updated_at": updated_at}
        )

    rows = collect_wide_rows(
        spark,
        make_version(1, "recorded later", hour=1),
        make_version(1, "updated later", updated_at=iso(at(9))),
        make_version(2, "a: has an update time", updated_at=iso(at(0))),
        make_version(2, "z: has none"),
        make_version(3, "ｚ"),
        make_version(3, "𝒛"),
    )
    titles = [rows[event_id]["issue_title"] for event_id in (1, 2, 3)]
    assert titles == ["recorded later", "a: has an update time", "𝒛"]


@pytest.mark.parametrize(("most_contested", "with_lines"), [(1, {2}), (0, {1, 2, 3})])
def test_raw_lines_are_retained_only_for_tie_breaking(
    spark, monkeypatch, most_contested, with_lines
):
    monkeypatch.setattr(events, "MAX_CONTESTED_EVENTS", most_contested)
    lines_df = make_lines_df(
        spark,
        *(event_line(1, issue={"title": title}) for title in "ab"),
        *(event_line(2, org={"id": 3, field: "x"}) for field in ("login", "url")),
        *(event_line(3, hour=hour, org={"id": hour}) for hour in (1, 2)),
    )
    keys_df = events.nullify_unneeded_lines(
        events.parse_accepted_events(lines_df), events.KEY_COLUMNS
    )
    assert {row.event_id for row in keys_df.collect() if row.line} == with_lines
    assert keys_df.count() == 6


@pytest.mark.parametrize(
    ("issue", "column", "expected"),
    [
        ({}, "issue_creator", None),
        ({"user": {"login": "ci[bot]"}}, "issue_creator.is_bot", 1),
        ({"user": {"login": "ci", "type": "Bot"}}, "issue_creator.is_bot", 1),
        ({"user": {"id": 1}}, "issue_creator.is_bot", 0),
        ({"title": {"a": 1}}, "issue_title", None),
        ({"title": '{"a":1}', "body": [1]}, "issue_title", '{"a":1}'),
        ({"labels": [{"name": ["x"]}, {"name": "[x]"}]}, "labels.name", [None, "[x]"]),
        ({"user": {"login": {}, "id": 4}}, "issue_creator.login", None),
        ({"state": {"name": "open"}}, "issue_state", None),
        ({"assignees": None}, "num_assignees", 0),
        ({"labels": []}, "labels", []),
        ({"labels": None}, "labels", None),
        (
            {"labels": [{"name": "b"}, None, {"name": "a"}]},
            "labels.name",
            ["b", None, "a"],
        ),
        ({"milestone": {"id": "4", "due_on": "soon"}}, "milestone.id", 4),
    ],
)
def test_nested_fields(spark, issue, column, expected):
    wide_df = events.project_wide_fact(
        events.parse_accepted_events(make_lines_df(spark, event_line(1, issue=issue)))
    )
    assert wide_df.schema.simpleString() == WIDE_FACT.schema.simpleString()
    assert wide_df.select(column).first()[0] == expected


def test_objects_and_arrays_in_string_fields_become_null(spark):
    cases = [
        ({"a": 1}, None),
        (["a"], None),
        ('{"a":1}', '{"a":1}'),
        ("[x]", "[x]"),
        ("", ""),
    ]
    lines = []
    for event_id, (name, _) in enumerate(cases):
        entity = {"id": 1, "login": name, "name": name, "url": name}
        fields = json.loads(event_line(event_id)) | dict.fromkeys(
            ("actor", "repo", "org"), entity
        )
        lines.append(json.dumps(fields))
    accepted_df = events.parse_accepted_events(make_lines_df(spark, *lines)).orderBy(
        "event_id"
    )
    columns = "user_login", "user_url", "repo_name", "repo_url", "org_name", "org_url"
    actual = list(map(tuple, accepted_df.select(*columns).collect()))
    assert actual == [(expected,) * len(columns) for _, expected in cases]


def test_dimensions_keep_latest_name_and_first_issue_repo(spark):
    accepted_df = events.parse_accepted_events(
        make_lines_df(
            spark,
            event_line(1, hour=0, repo={"id": 5, "name": "old"}),
            event_line(2, hour=1, repo={"id": 5, "name": "new"}),
            event_line(3, hour=2, repo={"id": 6, "name": "moved"}, org=None),
        )
    )
    names = {
        row.id: row.name for row in dimensions.build_dim_repo(accepted_df).collect()
    }
    assert names == {5: "new", 6: "moved"}
    assert [row.id for row in dimensions.build_dim_org(accepted_df).collect()] == [3]
    assert dimensions.build_dim_issue(accepted_df).first().repo_id == 5
