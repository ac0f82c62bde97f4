"""Command-line interface with one subcommand per job, exposing the job's parameters as options."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from tierwright.plans.catalog import Job, discover_jobs
from tierwright.session import build_session

_FORMATS = ["parquet", "orc", "json", "csv"]
_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
_HELP = {
    "data_dir": "the folder of the source tables, or an output folder that stands in for it",
    "out_dir": "the folder that keeps the job's tables and progress from run to run",
    "arrivals_dir": "the folder in which new Parquet files appear",
    "extract_dir": "the folder of the CSV extracts",
    "export_dir": "the new folder for the documents",
    "market": "only this market",
    "target_id": "the order system's id as a SQL expression over the delivery, like \"concat('WEB-', detail.id)\"",
}
# These parameters have defaults for trial runs, but must be set explicitly when results are persisted.
_REQUIRED_WITH_OUT_DIR = (
    "run_date",
    "campaign",
    "last_campaign",
    "mailplan",
    "mailplans",
    "closing_markets",
    "cutoff",
)


def _format_flag(parameter_name: str) -> str:
    return f"--{parameter_name.replace('_', '-')}"


def _build_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    arg_type = parameter.annotation
    options = {
        "default": argparse.SUPPRESS,
        "required": parameter.default is parameter.empty,
    }
    if get_origin(arg_type) is UnionType:
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    if get_origin(arg_type) is Sequence:
        (arg_type,), options["nargs"] = get_args(arg_type), "+"
    default_help = (
        ""
        if parameter.default in (None, parameter.empty)
        else f"(default: {parameter.default})"
    )
    return options | {
        "type": _PARSERS.get(arg_type, arg_type),
        "help": f"{_HELP.get(parameter.name, '')} {default_help}".strip(),
    }


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tierwright", description="Run one job on a folder of source tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job_name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                _format_flag(parameter.name), **_build_argument_options(parameter)
            )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder, not the screen",
        )
        subparser.add_argument(
            "--format",
            choices=_FORMATS,
            default="parquet",
            help="the file format for --save",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    jobs = jobs or discover_jobs()
    arguments = vars(build_parser(jobs).parse_args(argv))
    job_name, save_dir, file_format = (
        arguments.pop(option) for option in ("job", "save", "format")
    )
    unset_params = (
        inspect.signature(jobs[job_name]).parameters.keys() - arguments.keys()
    )
    if "out_dir" in arguments and (
        missing_flags := [
            _format_flag(param)
            for param in _REQUIRED_WITH_OUT_DIR
            if param in unset_params
        ]
    ):
        raise SystemExit(
            f"tierwright {job_name}: with --out-dir, also give {' and '.join(missing_flags)}"
        )
    try:
        result_df = jobs[job_name](build_session(f"tierwright {job_name}"), **arguments)
    except ValueError as error:
        raise SystemExit(f"tierwright {job_name}: {error}") from error
    if save_dir:
        result_df.write.save(save_dir, file_format, header=True)
    else:
        result_df.show(truncate=40)
