"""Command-line interface for refreshing the data zones or running a single job."""

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from caremarts.plans.refresh import (
    MART_INPUTS,
    RAW_FORMATS,
    read_raw,
    run_curated,
    run_refresh,
    run_staging,
)
from caremarts.plans.updates import run_updates
from caremarts.raw import RawTables
from caremarts.registry import Job, discover_all_jobs
from caremarts.schemas import STAGED_TABLES
from caremarts.session import build_session
from caremarts.sources.zones import Zone

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    datetime.date: {"type": datetime.date.fromisoformat},
}


def _build_zone(spark: SparkSession, args: argparse.Namespace, zone_name: str) -> Zone:
    return Zone(spark, getattr(args, zone_name), getattr(args, f"{zone_name}_database"))


def _handle_stage(spark: SparkSession, args: argparse.Namespace) -> None:
    counts_by_table = run_staging(
        read_raw(spark, args.raw, args.raw_format), _build_zone(spark, args, "staging")
    )
    print(
        json.dumps(
            {
                table_name: counts._asdict()
                for table_name, counts in counts_by_table.items()
            }
        )
    )


def _handle_update(spark: SparkSession, args: argparse.Namespace) -> None:
    run_updates(RawTables(spark, args.raw), _build_zone(spark, args, "staging"))


def _handle_curate(spark: SparkSession, args: argparse.Namespace) -> None:
    for table_name in MART_INPUTS if args.staging else ():
        _build_zone(spark, args, "staging").attach(
            table_name, STAGED_TABLES[table_name]
        )
    print(
        json.dumps(
            run_curated(args.staging_database, _build_zone(spark, args, "curated"))
        )
    )


def _handle_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    staging = _build_zone(spark, args, "staging")
    curated = _build_zone(spark, args, "curated")
    print(
        json.dumps(
            run_refresh(args.raw, args.raw_format, staging, curated, args.run_id)
        )
    )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters after ``spark`` and ``data_dir``."""
    return list(inspect.signature(job).parameters.values())[2:]


def _handle_run(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    result = args.job(spark, args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _add_raw_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--raw", required=True, help="folder or database of the raw tables"
    )
    parser.add_argument("--raw-format", choices=RAW_FORMATS, default="parquet")


def _add_zone_arguments(parser: argparse.ArgumentParser, *zone_names: str) -> None:
    for name in zone_names:
        parser.add_argument(
            f"--{name}", required=True, help=f"folder of the {name} zone"
        )
        parser.add_argument(
            f"--{name}-database", default=name, help="its name in the catalog"
        )


def _add_job_subparsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_all_jobs().items():
        summary = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--data-dir", required=True, help="folder of the raw tables"
        )
        job_parser.add_argument("--save", help="new Parquet folder for the result")
        for option in _get_job_options(job):
            job_parser.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=option.default,
                help="default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE.get(option.annotation, {}),
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="caremarts", description=__doc__)
    parser.add_argument(
        "--job-name", default="caremarts", help="name of the Spark application"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    stage_parser = subparsers.add_parser(
        "stage", help="refresh the staging zone from the raw tables"
    )
    stage_parser.set_defaults(handle=_handle_stage)
    _add_raw_arguments(stage_parser)
    _add_zone_arguments(stage_parser, "staging")

    update_parser = subparsers.add_parser(
        "update", help="apply the late feeds to the staging zone"
    )
    update_parser.set_defaults(handle=_handle_update)
    update_parser.add_argument(
        "--raw", required=True, help="folder of the update feeds and coding sheets"
    )
    _add_zone_arguments(update_parser, "staging")

    curate_parser = subparsers.add_parser(
        "curate", help="refresh the marts from the staging zone"
    )
    curate_parser.set_defaults(handle=_handle_curate)
    curate_parser.add_argument(
        "--staging-database", default="staging", help="the database to read"
    )
    curate_parser.add_argument(
        "--staging", help="its folder, if the catalog does not know it"
    )
    _add_zone_arguments(curate_parser, "curated")

    refresh_parser = subparsers.add_parser("refresh", help="stage, then curate")
    refresh_parser.set_defaults(handle=_handle_refresh)
    _add_raw_arguments(refresh_parser)
    _add_zone_arguments(refresh_parser, "staging", "curated")
    refresh_parser.add_argument(
        "--run-id", help="restart under the same id to skip finished staging"
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job, and show or save its result"
    )
    run_parser.set_defaults(handle=_handle_run)
    _add_job_subparsers(run_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("caremarts").setLevel(logging.INFO)
    args.handle(build_session(args.job_name), args)
