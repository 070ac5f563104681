"""The command line: load, watch and measure a warehouse, train on it, or run any job by name."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import is_dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from issueclock import loader, merging
from issueclock.models.runs import load_model
from issueclock.operators import sizes
from issueclock.plans import (
    evaluation,
    experiments,
    features,
    live,
    loading,
    maintenance,
    reports,
    training,
)
from issueclock.schemas import LIVE_PREDICTIONS, WIDE_FACT
from issueclock.session import build_session
from issueclock.sources.archive import hourly_files, read_archive_range, watch_archive
from issueclock.sources.warehouse import Warehouse
from issueclock.sources.word_vectors import import_word_vectors
from issueclock.streaming import consumers

Arguments = argparse.Namespace

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        loading,
        maintenance,
        reports,
        features,
        training,
        experiments,
        evaluation,
        live,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
}

_TABLES = {table.name: table for table in loader.STAR_SCHEMA}


def _parse_option_value(default: Any, text: str) -> Any:
    """An option's value, of the same kind as the job's default for it."""
    if isinstance(default, datetime):
        return datetime.fromisoformat(text)
    if isinstance(default, tuple):
        return tuple(_parse_option_value(default[0], part) for part in text.split(","))
    if is_dataclass(default):
        return replace(default, **json.loads(text))
    if isinstance(default, dict):
        example = type(next(iter(default.values())))
        return {name: example(**values) for name, values in json.loads(text).items()}
    return json.loads(text) if isinstance(default, int | float) else text


def parse_job_options(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Keyword arguments for a job from ``name=value`` texts."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if name not in ("spark", "data_dir", "warehouse")
    }
    options = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise SystemExit(
                f"{job.__name__} has no option {name!r}; it has {list(defaults)}"
            )
        options[name] = _parse_option_value(defaults[name], text)
    return options


def _create_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    return Warehouse(spark, arguments.namespace, arguments.location, arguments.provider)


def _resolve_period_files(
    spark: SparkSession, arguments: Arguments
) -> Collection[str] | None:
    """The names of the period's files, once they are known to be there; None without a period."""
    if not arguments.period:
        return None
    on_missing = "warn" if arguments.allow_missing else "error"
    read_archive_range(spark, arguments.archive, *arguments.period, on_missing)
    return hourly_files(*arguments.period)


def _load(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load hourly files into the star schema. Safe to repeat."""
    names = _resolve_period_files(spark, arguments)
    return loader.load_archive(
        arguments.archive, _create_warehouse(spark, arguments), names
    )


def _merge(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Merge hourly files, in any order, into a filled warehouse; shows what each table took."""
    names = _resolve_period_files(spark, arguments)
    return merging.merge_archive(
        arguments.archive, _create_warehouse(spark, arguments), names
    )


def _salvage(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load hourly files, and show for each whether it is whole, cut off or unreadable."""
    return loader.load_with_file_report(
        arguments.archive, _create_warehouse(spark, arguments)
    )


def _watch(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load hourly files into the star schema as they arrive, in any order."""
    warehouse = _create_warehouse(spark, arguments)
    archive = watch_archive(spark, arguments.archive)
    consumers.keep_star_schema(archive, warehouse, arguments.every).awaitTermination()
    return loader.row_counts(warehouse, *loader.STAR_SCHEMA)


def _track(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Follow the wide fact: keep issue states, hourly activity and backlogs current."""
    warehouse = _create_warehouse(spark, arguments)
    every = arguments.every
    warehouse.create(WIDE_FACT)
    events = warehouse.read_stream(WIDE_FACT)
    backlog = consumers.OrgBacklog(warehouse)
    queries = [
        consumers.track_issue_state(events, warehouse, every),
        consumers.count_hourly_activity(events, warehouse, every),
        backlog.track(events, every),
    ]
    if arguments.model:
        model = load_model(spark, arguments.model)
        queries.append(consumers.score_openings(events, model, warehouse, every))
        if not every:
            queries[-1].awaitTermination()
        predictions = warehouse.read_stream(LIVE_PREDICTIONS)
        queries.append(
            consumers.PredictionError(warehouse).track(events, predictions, every)
        )
    # Waiting on each in turn, briefly, lets the failure of any one end the command.
    while not all([query.awaitTermination(1) for query in queries]):
        pass
    return backlog.read()


def _rebuild(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Drop the wide fact with its data and load it anew from hourly files."""
    warehouse = _create_warehouse(spark, arguments)
    with loader.salvaged(arguments.archive, warehouse) as delivery:
        loader.rebuild_wide_fact(delivery.lines, warehouse)
    return loader.row_counts(warehouse, WIDE_FACT)


def _predict(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """From hourly files to a saved model, predictions and their error, in one run."""
    warehouse = _create_warehouse(spark, arguments)
    return training.predict_from_archive(
        arguments.archive, warehouse, arguments.test_from
    )


def _train(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Train on the warehouse's resolved issues, save the model, and score every issue."""
    warehouse = _create_warehouse(spark, arguments)
    warehouse.create(WIDE_FACT)
    return training.train_and_score(warehouse.read(WIDE_FACT), warehouse)


def _score(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Score the warehouse's issues with a saved model, fitting nothing."""
    warehouse = _create_warehouse(spark, arguments)
    warehouse.create(WIDE_FACT)
    return training.score_issues(warehouse.read(WIDE_FACT), arguments.model, warehouse)


def _compact(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Merge the small files that frequent loads leave in all tables; shows the wide fact's."""
    warehouse = _create_warehouse(spark, arguments)
    target_bytes = arguments.megabytes * 1024 * 1024
    report = maintenance.compact_fact(warehouse, target_bytes)
    merging.compact_warehouse(warehouse, target_bytes)
    return report


def _stock(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """List every data file with its records in warehouse_files; shows the totals."""
    return maintenance.refresh_file_inventory(_create_warehouse(spark, arguments))


def _vectors(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Import a text file of word vectors as a table whose path ends in .parquet."""
    return import_word_vectors(spark, arguments.file, arguments.width, arguments.table)


def _size(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Project a table's storage from its data files."""
    warehouse = _create_warehouse(spark, arguments)
    table = _TABLES[arguments.table]
    warehouse.create(table)
    return sizes.table_size_gb(warehouse.files(table), arguments.factor)


def _run(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a job on a data folder: Parquet tables, a warehouse's location, or hourly files."""
    job = JOBS[arguments.job]
    options = parse_job_options(job, arguments.options)
    if arguments.namespace and "warehouse" in inspect.signature(job).parameters:
        options["warehouse"] = _create_warehouse(spark, arguments)
    return job(spark, arguments.data_dir, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="issueclock", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("jobs", help="List the jobs.").set_defaults(command=None)

    def add(command: Callable, *positionals: str) -> argparse.ArgumentParser:
        own = commands.add_parser(command.__name__.strip("_"), help=command.__doc__)
        own.set_defaults(command=command)
        for name in positionals:
            own.add_argument(name)
        own.add_argument("--location", help="where a new namespace keeps its tables")
        own.add_argument(
            "--provider", default="parquet", help="table format of new tables"
        )
        own.add_argument("--master", help="Spark master, unless spark-submit sets one")
        own.add_argument("--output", help="write the result to this new Parquet folder")
        return own

    time = datetime.fromisoformat
    for load in (
        add(_load, "archive", "namespace"),
        add(_merge, "archive", "namespace"),
    ):
        load.add_argument(
            "--period", nargs=2, type=time, metavar=("START", "END"), help="in UTC"
        )
        load.add_argument(
            "--allow-missing", action="store_true", help="only warn of absent hours"
        )
    add(_salvage, "archive", "namespace")
    add(_stock, "namespace")
    watch = add(_watch, "archive", "namespace")
    track = add(_track, "namespace")
    for stream in (watch, track):
        stream.add_argument(
            "--every", help='keep running at this interval, such as "5 minutes"'
        )
    track.add_argument(
        "--model", help="score new issues with this saved model; track its error"
    )
    add(_rebuild, "archive", "namespace")
    add(_predict, "archive", "namespace").add_argument(
        "--test-from", type=time, required=True
    )
    add(_train, "namespace")
    add(_score, "namespace", "model")
    add(_compact, "namespace").add_argument(
        "--megabytes", type=int, default=128, help="per file"
    )
    add(_vectors, "file", "table").add_argument("--width", type=int, required=True)
    size = add(_size, "namespace")
    size.add_argument("table", choices=_TABLES)
    size.add_argument("--factor", type=float, default=sizes.PROJECTION_FACTOR)
    run = add(_run)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.add_argument("options", nargs="*", metavar="name=value")
    run.add_argument(
        "--namespace", help="keep the job's tables here, not in scratch space"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command is None:
        for name, job in JOBS.items():
            print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("issueclock").setLevel(logging.INFO)
    result = arguments.command(build_session(arguments.master), arguments)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)
