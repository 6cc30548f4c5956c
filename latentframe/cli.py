"""Command-line interface: `python -m latentframe <job> [inputs] [parameters]`.

A job's options are generated from its keyword-only parameters. A dataclass parameter, such as
`als`, expands to one option per field, such as `--als-rank`.
"""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Iterator, Sequence

from latentframe import report
from latentframe.jobs import Job, get_all_jobs
from latentframe.session import build_session
from latentframe.sources.inputs import SCHEMAS, table_path

SIMPLE_TYPES = (int, float, str)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, print its reports, and show or write its result."""
    run(get_all_jobs(), list(SCHEMAS), argv)


def run(
    jobs: dict[str, Job], tables: Sequence[str], argv: Sequence[str] | None
) -> None:
    """Run the CLI for the given jobs and their input tables."""
    options = vars(build_parser(jobs, tables).parse_args(argv))
    logging.basicConfig(format="%(message)s")
    report.logger.setLevel(logging.INFO)

    job = jobs[options["job"]]
    inputs = _resolve_input_paths(options, tables)
    result = job(
        build_session(options["master"]),
        inputs,
        **_resolve_job_parameters(job, options),
    )
    if options["result"]:
        result.write.parquet(options["result"])
    else:
        result.show(options["show"], truncate=60)


def build_parser(
    jobs: dict[str, Job], tables: Sequence[str]
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="latentframe", description="Run a latentframe job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="<job>")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            allow_abbrev=False,
        )
        _add_common_arguments(subparser, tables)
        parameter_group = subparser.add_argument_group("parameters")
        for option, option_type, default in _iter_job_options(job):
            _add_job_option(parameter_group, option, option_type, default)
    return parser


def _add_common_arguments(
    parser: argparse.ArgumentParser, tables: Sequence[str]
) -> None:
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--result",
        metavar="PATH",
        help="store the result as Parquet in this new folder",
    )
    parser.add_argument(
        "--show", type=int, default=40, metavar="N", help="otherwise, rows to print"
    )
    input_group = parser.add_argument_group(
        "inputs", "A path that ends in .parquet is a table; any other names raw files."
    )
    input_group.add_argument(
        "--data", metavar="FOLDER", help="holds <input>.parquet for inputs not given"
    )
    for table in tables:
        input_group.add_argument(_to_cli_flag(table), metavar="PATH")


def _get_keyword_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _iter_job_options(job: Job) -> Iterator[tuple[str, type, object]]:
    """Yield `(name, type, default)` for each of a job's options."""
    for parameter in _get_keyword_parameters(job):
        if dataclasses.is_dataclass(parameter.default):
            for field in dataclasses.fields(parameter.default):
                yield f"{parameter.name}_{field.name}", field.type, getattr(
                    parameter.default, field.name
                )
        elif not callable(parameter.default) or parameter.default is parameter.empty:
            yield parameter.name, parameter.annotation, parameter.default


def _add_job_option(group, name: str, option_type: type, default: object) -> None:
    if default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": default, "help": f"default: {default}"}
    if option_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = next(
            t for t in (option_type, *typing.get_args(option_type)) if t in SIMPLE_TYPES
        )
        kwargs["nargs"] = "+" if typing.get_origin(option_type) is Sequence else None
    group.add_argument(_to_cli_flag(name), **kwargs)


def _resolve_input_paths(options: dict, tables: Sequence[str]) -> dict[str, str]:
    defaults = {
        table: table_path(options["data"], table) for table in tables if options["data"]
    }
    return defaults | {table: options[table] for table in tables if options[table]}


def _resolve_job_parameters(job: Job, options: dict) -> dict[str, object]:
    kwargs = {}
    for parameter in _get_keyword_parameters(job):
        name, default = parameter.name, parameter.default
        if dataclasses.is_dataclass(default):
            fields = {
                field.name: options[f"{name}_{field.name}"]
                for field in dataclasses.fields(default)
            }
            kwargs[name] = dataclasses.replace(default, **fields)
        elif name in options:
            kwargs[name] = options[name]
    return kwargs


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
