"""Command-line interface: `python -m upkeep JOB --input FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from upkeep.jobs import JOBS
from upkeep.session import build_session
from upkeep.sources.outputs import OutputFolder
from upkeep.streaming.runner import FILES_PER_BATCH, ROWS_PER_BATCH, TriggerConfig

Jobs = Mapping[str, Callable[..., DataFrame]]

# Type annotations of job parameters that can be set from the CLI, mapped to their `add_argument` kwargs.
_OPTION_KWARGS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "str": {"required": True},
    "str | None": {},
}


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        param
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
        and param.annotation in _OPTION_KWARGS_BY_TYPE
    ]


def _accepts_parameter(job: Callable[..., DataFrame], name: str) -> bool:
    return name in inspect.signature(job).parameters


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form KEY=VALUE")
    return key, value


def build_parser(jobs: Jobs = JOBS, program: str = "upkeep") -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(function=job)
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for this job's outputs"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting, as KEY=VALUE",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print that many rows of the result",
        )
        for option in _get_job_options(job):
            flag = f"--{option.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                default=option.default,
                **_OPTION_KWARGS_BY_TYPE[option.annotation],
            )
        if _accepts_parameter(job, "pace"):
            subparser.add_argument(
                "--every",
                metavar="INTERVAL",
                help="keep running at an interval like '5 seconds'",
            )
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                default=FILES_PER_BATCH,
                help="the most input files that one batch takes",
            )
            subparser.add_argument(
                "--rows-per-batch",
                type=int,
                default=ROWS_PER_BATCH,
                help="the most rows in one batch of a monitor",
            )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it takes no `output_dir`, write its result to a table named after the job."""
    job = args.function
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if _accepts_parameter(job, "pace"):
        options["pace"] = TriggerConfig(
            args.every, args.files_per_batch, rows_per_batch=args.rows_per_batch
        )
    if _accepts_parameter(job, "output_dir"):
        return job(spark, args.input, args.output, **options)
    return OutputFolder(spark, args.output).write_table(
        args.job, job(spark, args.input, **options)
    )


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, program: str = "upkeep"
) -> None:
    args = build_parser(jobs, program).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("upkeep").setLevel(logging.INFO)
    result_df = run_job(build_session(args.master, dict(args.conf)), args)
    if args.show:
        result_df.show(args.show, truncate=60)
