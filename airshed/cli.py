"""Compute the air-pollution exposure of schools from monitoring-station readings."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from airshed.jobs.archive import check_exposure_csv
from airshed.jobs.exchange import import_station_layer
from airshed.jobs.incremental import ReadingStore
from airshed.jobs.ingest import import_inputs, run_from_csv
from airshed.jobs.run import STAGES, read_check_results, run_all, run_summary
from airshed.jobs.validation import validate
from airshed.jobs.workspace import ChecksFailedError, PublishHeld, Workspace
from airshed.plans.study import Study
from airshed.queries import get_query_registry
from airshed.rules import Settings
from airshed.session import build_session
from airshed.sources.inputs import InputError, read_input, load_standard_pollutants
from airshed.sources.tables import LayoutMismatchError, TableNotPublishedError
from airshed.streaming import readings
from airshed.streaming.deliveries import stream_deliveries
from airshed.streaming.inbox import run_available_now, read_file_stream

log = logging.getLogger(__name__)

FAILURE = 2


def _build_settings(args: argparse.Namespace) -> Settings:
    field_names = (field.name for field in fields(Settings))
    return Settings(
        **{name: getattr(args, name) for name in field_names if name in args}
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish every table from the Parquet inputs; resume or refresh an earlier run."""
    workspace = run_all(
        spark, args.input, args.output, args.settings, args.strict, args.hold
    )
    run_summary(workspace).show(truncate=False)
    read_check_results(workspace).filter("NOT passed").show(truncate=False)


def _import_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a folder of raw CSV files into an input folder for the other commands."""
    import_inputs(spark, args.input, args.output)


def _run_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish clean daily exposure from a folder of raw CSV files."""
    run_from_csv(spark, args.input, args.output, args.settings)


def _import_stations(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make an input folder's station catalog from a Parquet layer of WKB points."""
    import_station_layer(
        Workspace(spark, args.input), spark.read.parquet(args.layer), args.id
    )


def _check_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the clean rows, quality report and weekly means of daily exposure in CSV."""
    _, bounds = load_standard_pollutants(spark)
    check_exposure_csv(
        Workspace(spark, args.output), args.input, bounds, args.min_coverage_pct
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the published tables of a run; fail unless all checks pass."""
    validate(Workspace(spark, args.output, strict=True), args.settings.min_coverage_pct)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new reading files into the stored hourly and daily tables."""
    wide_df = read_input(spark, args.input, "air_readings_wide")
    codes = read_input(spark, args.input, "pollutant_codes")
    ReadingStore(Workspace(spark, args.output), args.buckets).load(wide_df, codes)


_STREAM_WRITERS: dict[
    str, Callable[[DataFrame, Workspace, Study], DataStreamWriter]
] = {
    "hourly": lambda df, workspace, _: readings.stream_hourly(
        df, ReadingStore(workspace)
    ),
    "daily": lambda df, workspace, study: readings.stream_daily(
        df, ReadingStore(workspace), study.codes
    ),
    "weekly": lambda df, workspace, study: readings.follow_weekly_exposure(
        df, workspace, study.school_map, study.codes, study.bounds
    ),
    "alerts": lambda df, workspace, study: readings.stream_alerts(
        df, workspace, study.school_map, study.codes, study.bounds
    ),
    "latest": lambda df, workspace, _: readings.stream_latest_readings(df, workspace),
    "deliveries": lambda df, workspace, _: stream_deliveries(df, workspace),
}


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files that land in a folder."""
    source_table = "csv_deliveries" if args.job == "deliveries" else "air_readings_wide"
    stream_df = read_file_stream(spark, args.landing, source_table)
    writer = _STREAM_WRITERS[args.job](
        stream_df, Workspace(spark, args.output), Study(spark, args.input)
    )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query, and show its first rows or publish all of them."""
    result_df = get_query_registry()[args.name](spark, args.input)
    if args.output:
        Workspace(spark, args.output).write(args.name, result_df)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airshed", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(name: str, handler, *dir_args: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for dir_arg in dir_args:
            subparser.add_argument(dir_arg, help=f"the {dir_arg} folder")
        return subparser

    run_parser = add_command("run", _run, "input", "output")
    add_command("import-csv", _import_csv, "input", "output")
    run_csv_parser = add_command("run-csv", _run_csv, "input", "output")
    stations_parser = add_command("import-stations", _import_stations, "layer", "input")
    stations_parser.add_argument(
        "--id", default="station_id", help="the layer's column of station ids"
    )
    check_csv_parser = add_command("check-csv", _check_csv, "input", "output")
    validate_parser = add_command("validate", _validate, "output")
    load_parser = add_command("load", _load, "input", "output")
    load_parser.add_argument(
        "--buckets", type=int, help="station buckets of new tables; default: by size"
    )
    follow_parser = add_command("follow", _run_stream, "landing", "input", "output")
    follow_parser.add_argument(
        "--job", choices=_STREAM_WRITERS, default="daily", help="the table to keep"
    )
    follow_parser.add_argument(
        "--every", help="such as '10 minutes'; without it, stop when caught up"
    )
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=get_query_registry(), metavar="name", help="see 'list'"
    )
    query_parser.add_argument("input", help="the input folder")
    query_parser.add_argument(
        "output", nargs="?", help="the folder to publish the result in"
    )

    defaults = Settings()
    for subparser in (run_parser, run_csv_parser):
        subparser.add_argument("--municipality", default=defaults.municipality)
    for subparser in (run_parser, run_csv_parser, check_csv_parser, validate_parser):
        subparser.add_argument(
            "--min-coverage",
            dest="min_coverage_pct",
            type=float,
            default=defaults.min_coverage_pct,
        )
    run_parser.add_argument(
        "--pollutant", default=defaults.pollutant, help="the pollutant to map"
    )
    run_parser.add_argument("--week", default=defaults.week, help="YYYY-WW or latest")
    run_parser.add_argument(
        "--strict", action="store_true", help="stop at the first failed check"
    )
    tables = [stage.table for stage in STAGES]
    run_parser.add_argument(
        "--hold", choices=tables, metavar="TABLE", help="stop before publishing it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.settings = _build_settings(args)
    except ValueError as error:
        parser.error(str(error))
    if args.command == "list":
        for name, query in get_query_registry().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.action(build_session(), args)
    except PublishHeld as hold:
        log.info("%s", hold)
    except (
        InputError,
        TableNotPublishedError,
        LayoutMismatchError,
        ChecksFailedError,
    ) as error:
        log.error("%s", error)
        return FAILURE
    return 0
