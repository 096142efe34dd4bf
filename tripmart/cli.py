"""Command-line interface for running a job on a directory of monthly files."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, replace

from tripmart.audits.gate import delivery_quality_gate, enforce_quality_gate
from tripmart.config import STANDARD, MonthlyFile, RunConfig
from tripmart.errors import TripmartError
from tripmart.jobs import JOB_GROUPS, JOBS, Job
from tripmart.session import build_session
from tripmart.streaming.arrivals import AVAILABLE_NOW, Pacing

log = logging.getLogger(__name__)

_FORWARDED_OPTIONS = ("location", "file", "redelivered", "preview_rows")


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    options = parser.parse_args(argv)
    job = JOBS[options.job]
    try:
        job_kwargs = build_job_kwargs(job, options)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    spark = build_session()
    try:
        if options.gate:
            config = job_kwargs.get("config", STANDARD)
            enforce_quality_gate(delivery_quality_gate(spark, options.source, config))
        result_df = job(spark, options.source, **job_kwargs)
    except TripmartError as error:
        log.error("%s", error)
        return 1
    if options.output:
        result_df.write.mode("errorifexists").parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripmart",
        description="Layers, marts and audits for monthly taxi trip files.",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        _add_options(subparsers.add_parser(name, description=inspect.getdoc(job)), job)
    return parser


def build_job_kwargs(job: Job, options: argparse.Namespace) -> dict[str, object]:
    """Convert CLI options to job keyword arguments. Omitted options keep the job's defaults."""
    parameters = inspect.signature(job).parameters
    provided = {
        name: value for name, value in vars(options).items() if value is not None
    }
    job_kwargs = {
        name: provided[name] for name in _FORWARDED_OPTIONS if name in provided
    }
    if "config" in parameters:
        overrides = {
            f.name: provided[f.name] for f in fields(RunConfig) if f.name in provided
        }
        if "last_month" in overrides:
            overrides.setdefault("passenger_month", overrides["last_month"])
        job_kwargs["config"] = replace(parameters["config"].default, **overrides)
    if "pacing" in parameters:
        job_kwargs["pacing"] = Pacing(options.files_per_batch, options.every)
    return job_kwargs


def _format_job_list() -> str:
    lines = []
    for group, jobs in JOB_GROUPS.items():
        lines += ["", f"{group}:"]
        lines += [
            f"  {job.__name__}\n      {inspect.getdoc(job).splitlines()[0]}"
            for job in jobs
        ]
    return "\n".join(lines)


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    add = subparser.add_argument
    parameters = inspect.signature(job).parameters
    add(
        "source",
        help="the folder of monthly files, on any file system that Spark reads",
    )
    add(
        "--output",
        help="write the result as Parquet to this new folder, instead of showing it",
    )
    add(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows to show (default: 50)",
    )
    add(
        "--gate",
        action="store_true",
        help="stop first if the delivery fails its quality gate",
    )
    if "config" in parameters:
        add("--year", type=int)
        add("--first-month", type=int)
        add("--last-month", type=int)
        add(
            "--fleets",
            type=lambda text: tuple(text.split(",")),
            help="separated by commas",
        )
        add("--revenue-fleet", help="the fleet of the revenue mart")
        add(
            "--passenger-month",
            type=int,
            help="the month of the passenger mart (default: last)",
        )
    if "location" in parameters:
        add(
            "--store",
            dest="location",
            required=True,
            help="the folder of the stored tables",
        )
    if "file" in parameters:
        add(
            "--file",
            type=MonthlyFile.named,
            help=f"default: {parameters['file'].default.name}",
        )
    if "redelivered" in parameters:
        add("--redelivered", type=MonthlyFile.named, nargs="+", metavar="FILE")
    if "preview_rows" in parameters:
        add(
            "--preview-rows",
            type=int,
            help=f"default: {parameters['preview_rows'].default}",
        )
    if "pacing" in parameters:
        add(
            "--every",
            metavar="INTERVAL",
            help='keep running, a batch every "30 seconds", say',
        )
        add("--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch)
