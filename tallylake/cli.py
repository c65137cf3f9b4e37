"""The command line: refresh a lakehouse, catch up with its streams, or run one job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallylake.bronze.landed import BronzeBackedTables
from tallylake.directory import discover_queries
from tallylake.errors import DataError, RunInProgressError
from tallylake.load import Load
from tallylake.plans.refresh import refresh
from tallylake.plans.stages import exclusive_run
from tallylake.session import build_session
from tallylake.sources.delimited import read_raw_csv
from tallylake.sources.landing_folder import LandingFolder, read_manifest
from tallylake.sources.raw import RawTables
from tallylake.storage.lakehouse import Lakehouse
from tallylake.streaming.feeds import follow_checks, ingest_folder, follow_landing
from tallylake.streaming.inbox import read_inbox
from tallylake.streaming.respondents import follow_sheets

MAX_DISPLAY_ROWS = 50


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_queries().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    result_df = discover_queries()[args.job](build_session(), args.input)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS)


def _landing_folder(spark: SparkSession, args: argparse.Namespace) -> LandingFolder:
    manifest = read_manifest(spark, args.manifest) if args.manifest else None
    return LandingFolder(spark, args.files, manifest)


def _refresh(args: argparse.Namespace) -> None:
    spark = build_session()
    lake = Lakehouse(spark, args.output, args.name)
    raw = (
        BronzeBackedTables(lake, args.input)
        if args.files
        else RawTables(spark, args.input)
    )
    if args.files:
        raw.landing_files = _landing_folder(spark, args)
    if args.crosswalk:
        raw.arrangement_crosswalk = read_raw_csv(spark, args.crosswalk)
    refresh(Load(raw, lake, args.run_id, args.strict), args.take_over).show(
        MAX_DISPLAY_ROWS, False
    )


def _stream(args: argparse.Namespace) -> None:
    spark = build_session()
    lake = Lakehouse(spark, args.output, args.name)
    load = Load(RawTables(spark, args.input), lake, args.run_id, args.strict)
    with exclusive_run(lake.folder, args.take_over):
        if args.table == "check_log":
            follow_checks(load, read_inbox(lake, args.table))
        elif args.table == "survey_responses":
            follow_sheets(load, read_inbox(lake, args.table))
        elif args.files:
            ingest_folder(load, _landing_folder(spark, args))
        else:
            follow_landing(load, read_inbox(lake, args.table))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallylake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run one job straight from the raw tables"
    )
    run_parser.add_argument("job", choices=list(discover_queries()), metavar="JOB")
    run_parser.add_argument("--input", required=True, help="the folder of raw tables")
    run_parser.add_argument(
        "--output", help="a new folder for the result; without it rows are shown"
    )
    run_parser.set_defaults(command=_run_job)

    load_parser = argparse.ArgumentParser(add_help=False)
    load_parser.add_argument("--input", required=True, help="the folder of raw tables")
    load_parser.add_argument("--output", required=True, help="the lakehouse's folder")
    load_parser.add_argument(
        "--run-id", required=True, help="new for a new run, the same to resume one"
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="stop at the first finding"
    )
    load_parser.add_argument(
        "--name", default="tallylake", help="the prefix of the three schemas"
    )
    load_parser.add_argument(
        "--files", help="take the deliveries from this folder of CSV and JSON files"
    )
    load_parser.add_argument(
        "--manifest", help="a CSV file that says what those files should hold"
    )
    load_parser.add_argument(
        "--take-over", action="store_true", help="go on after a launch was killed"
    )

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[load_parser], help="run or resume the whole load"
    )
    refresh_parser.add_argument(
        "--crosswalk", help="take the crosswalk from this CSV file"
    )
    refresh_parser.set_defaults(command=_refresh)

    stream_parser = subparsers.add_parser(
        "stream", parents=[load_parser], help="apply what has arrived, then stop"
    )
    stream_parser.add_argument(
        "table", choices=["landing_files", "survey_responses", "check_log"]
    )
    stream_parser.set_defaults(command=_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 on a data error or a concurrent run, else 0."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    try:
        args.command(args)
    except (DataError, RunInProgressError) as error:
        print(f"stopped: {error}", file=sys.stderr)
        return 1
    return 0
