"""Command-line interface: ``python -m shelftally list``, ``python -m shelftally run JOB ...``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from shelftally.jobs import JOBS, JOBS_BY_AREA
from shelftally.rules import Rules
from shelftally.session import build_session
from shelftally.sinks.tables import FORMAT_OPTIONS, publish_table
from shelftally.sources.schemas import STANDARD_LAYOUT
from shelftally.sources.tables import MissingInputError


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelftally")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it is for")
    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--input", required=True, help="folder with the input tables or workbooks"
    )
    run.add_argument("--output", required=True, help="folder for the job's tables")
    run.add_argument(
        "--format", choices=FORMAT_OPTIONS, help="format of the published tables"
    )
    run.add_argument(
        "--settings", type=Path, help="JSON file with rules, layout and job options"
    )
    run.add_argument("--master", help="Spark master, if not set by spark-submit")
    run.add_argument("--show", type=int, default=20, help="rows of the result to print")
    return parser


def get_job_options(job: Callable, settings: dict) -> dict:
    """Build a job's keyword arguments from settings that may be shared by several jobs.

    ``rules`` overrides rule fields, ``layout`` overrides fields of the named workbook inputs, and
    the section named after the job supplies job-specific options.
    """
    if unknown := set(settings) - {"rules", "layout", *JOBS}:
        raise ValueError(
            f"There is no job or section called {', '.join(sorted(unknown))}"
        )
    overrides = settings.get("layout", {})
    if unknown := set(overrides) - {spec.name for spec in STANDARD_LAYOUT}:
        raise ValueError(f"The layout has no input called {', '.join(sorted(unknown))}")
    shared_options = {
        "rules": Rules(**settings.get("rules", {})),
        "layout": tuple(
            replace(spec, **overrides.get(spec.name, {})) for spec in STANDARD_LAYOUT
        ),
    }
    job_params = inspect.signature(job).parameters
    options = {
        name: value for name, value in shared_options.items() if name in job_params
    }
    job_options = settings.get(job.__name__, {})
    if unknown := set(job_options) - set(job_params):
        raise ValueError(
            f"{job.__name__} has no option called {', '.join(sorted(unknown))}"
        )
    return options | job_options


def _list_jobs() -> None:
    for area, jobs in JOBS_BY_AREA.items():
        print(area)
        for job in jobs:
            print(f"  {job.__name__}: {inspect.getdoc(job).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return 0

    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    writes_tables = "output_dir" in job_params
    try:
        settings = json.loads(args.settings.read_text("utf-8")) if args.settings else {}
        options = get_job_options(job, settings)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"cannot use {args.settings}: {error}")
    if writes_tables:
        options["output_dir"] = args.output
    if writes_tables and args.format:
        if "file_format" not in job_params:
            parser.error(f"{args.job} has no choice of format")
        options["file_format"] = args.format

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelftally").setLevel(logging.INFO)
    try:
        result = job(build_session(args.master), args.input, **options)
    except MissingInputError as error:
        print(error, file=sys.stderr)
        return 1
    if not writes_tables:
        result = publish_table(
            result, args.output, args.job, file_format=args.format or "parquet"
        )
    if args.show:
        result.show(args.show)
    return 0
