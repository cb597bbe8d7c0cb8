"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from typing import get_args

from remitlake.clock import parse_instant
from remitlake.jobs import JOBS
from remitlake.plans.privacy.lineage import record_job
from remitlake.session import build_session
from remitlake.sources.streams import TriggerConfig

# Secrets come from the session config because command-line arguments are visible to all users on a host.
_SECRETS = ("salt", "key")


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    flag = "--" + parameter.name.replace("_", "-")
    if param_type is TriggerConfig:
        subparser.add_argument(
            "--every", help='keep running, a batch every "5 minutes" for example'
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="default: all that have arrived"
        )
    elif param_type is bool:
        subparser.add_argument(flag, action="store_true")
    else:
        converter = {date: date.fromisoformat, datetime: parse_instant}.get(
            param_type, param_type
        )
        subparser.add_argument(
            flag, type=converter, default=parameter.default, help="default: %(default)s"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="remitlake", description="Run a report or job on a lake."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("source", help="the folder to read")
        subparser.add_argument(
            "--save", help="a new folder for the result, instead of a preview"
        )
        subparser.add_argument(
            "--lineage",
            help="the lake in which to record what this run reads and writes",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name not in _SECRETS:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save its result as Parquet or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save")
    lineage_lake = options.pop("lineage")
    if "every" in options:
        options["pace"] = TriggerConfig(
            options.pop("every"), options.pop("files_per_batch")
        )
    spark = build_session()
    run_job = partial(JOBS[job_name], spark, **options)
    result_df = (
        record_job(spark, lineage_lake, job_name, run_job)
        if lineage_lake
        else run_job()
    )
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
