import pytest

from issueclock import cli
from issueclock.functions.times import utc
from issueclock.sources.archive import MissingHoursError
from tests.support.builders import at, event_line, iso, write_hourly_file


def test_batch_load_and_report_end_to_end(spark, tmp_path, capsys):
    archive_dir, warehouse_dir, report_dir = (
        tmp_path / name for name in ("archive", "tables", "report")
    )
    closed_issue = {"state": "closed", "closed_at": iso(at(2))}
    write_hourly_file(archive_dir, "2024-12-01-0.json.gz", event_line(1))
    write_hourly_file(
        archive_dir, "2024-12-01-2.json.gz", event_line(2, "closed", 2, closed_issue)
    )
    load_args = [
        "load",
        str(archive_dir),
        "command_line",
        "--location",
        str(warehouse_dir),
    ]
    load_args += ["--period", "2024-12-01", "2024-12-01T03:00"]

    with pytest.raises(MissingHoursError):
        cli.main(load_args)
    cli.main([*load_args, "--allow-missing"])
    cli.main(["size", "command_line", "fct_issue_event"])
    assert "table_size_gb" in capsys.readouterr().out

    cli.main(
        [
            "run",
            "repo_resolution_stats",
            str(warehouse_dir),
            "--output",
            str(report_dir),
        ]
    )
    row = spark.read.parquet(str(report_dir)).first()
    assert (row.repo_name, row.median_hours) == ("acme/anvil", 2)


def test_streaming_pipeline_end_to_end(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    warehouse_dir = tmp_path / "tables"
    warehouse_args = ["live_tables", "--location", str(warehouse_dir)]
    closed_issue = {"state": "closed", "closed_at": iso(at(2))}
    cli.main(["track", *warehouse_args])

    write_hourly_file(archive_dir, "2024-12-01-0.json.gz", event_line(1))
    write_hourly_file(
        archive_dir, "2024-12-01-2.json.gz", event_line(2, "closed", 2, closed_issue)
    )
    cli.main(["watch", str(archive_dir), *warehouse_args])
    cli.main(["train", *warehouse_args])
    write_hourly_file(
        archive_dir, "2024-12-01-3.json.gz", event_line(3, hour=3, issue={"id": 101})
    )
    cli.main(["watch", str(archive_dir), *warehouse_args])
    (model_dir,) = warehouse_dir.glob("runs/*/*/model")
    cli.main(["track", *warehouse_args, "--model", str(model_dir)])

    def read_as_dict(table, *columns):
        return dict(spark.table(f"live_tables.{table}").select(*columns).collect())

    assert read_as_dict("issue_state", "issue_id", "action") == {
        100: "closed",
        101: "opened",
    }
    assert read_as_dict("org_totals", "org_id", "open_issues") == {3: 1}
    assert spark.table("live_tables.hourly_activity").count() == 3
    assert read_as_dict(
        "live_predictions", "event_id", "predicted_hours"
    ) == pytest.approx({1: 2, 3: 2})

    cli.main(["compact", *warehouse_args])
    assert len(list(warehouse_dir.glob("fct_issue_event/action=opened/*.parquet"))) == 1
    cli.main(["score", warehouse_args[0], str(model_dir), *warehouse_args[1:]])
    assert read_as_dict("scored_predictions", "issue_id", "is_open") == {
        100: False,
        101: True,
    }
    assert read_as_dict("dim_issue", "id", "repo_id") == {100: 5, 101: 5}


def test_word_vectors_are_imported(spark, tmp_path):
    input_path = tmp_path / "vectors.txt"
    output_path = str(tmp_path / "vectors.parquet")
    input_path.write_text("slow 1 2 3\n")
    cli.main(["vectors", str(input_path), output_path, "--width", "3"])
    assert spark.read.parquet(output_path).collect() == [("slow", [1, 2, 3])]


def test_predict_and_rebuild_accept_hourly_files(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    warehouse_args = ["one_run", "--location", str(tmp_path / "tables")]
    closed_issue = {"state": "closed", "closed_at": iso(at(2))}
    write_hourly_file(archive_dir, "2024-12-01-0.json.gz", event_line(1))
    write_hourly_file(
        archive_dir, "2024-12-01-2.json.gz", event_line(2, "closed", 2, closed_issue)
    )
    cli.main(
        ["predict", str(archive_dir), *warehouse_args, "--test-from", "2024-12-02"]
    )
    assert spark.table(
        "one_run.archive_predictions"
    ).first().predicted_hours == pytest.approx(2)

    write_hourly_file(tmp_path / "other", "2024-12-02-0.json.gz", event_line(7))
    cli.main(["rebuild", str(tmp_path / "other"), *warehouse_args])
    assert [
        row.event_id for row in spark.table("one_run.fct_issue_event").collect()
    ] == [7]
