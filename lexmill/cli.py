"""Run a job from an input folder to an output folder."""

import argparse
import inspect
import json
import sys
from collections.abc import Mapping, Sequence
from typing import get_args, get_type_hints

from lexmill.plans.catalog import Job, jobs
from lexmill.session import build_session
from lexmill.sources.corpus import Inputs
from lexmill.sources.tables import InputError


def _value(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _parse_option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, _value(value)


def _build_parser(catalog: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lexmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and their options")
    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=catalog, metavar="JOB", help="a name from the list")
    run.add_argument("input", help="the folder that holds the input tables")
    run.add_argument(
        "--works", type=_value, help="a catalogue condition, or a JSON list of ids"
    )
    run.add_argument(
        "--books", help="the folder that holds book_lines, if not the input folder"
    )
    run.add_argument("--output", help="the folder for the tables that the job stores")
    run.add_argument(
        "--result", help="write the result here as Parquet instead of showing it"
    )
    run.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option; the value is read as JSON, or else as text",
    )
    return parser


def _get_job_options(job: Job) -> dict[str, str]:
    """Map each job option to its formatted default, if the job's signature declares one."""
    options = {}
    for param in inspect.signature(job).parameters.values():
        if param.kind is param.KEYWORD_ONLY:
            options[param.name] = (
                "" if param.default is param.empty else f"={param.default!r}"
            )
        elif param.kind is param.VAR_KEYWORD:
            options |= dict.fromkeys(
                get_type_hints(*get_args(param.annotation)), "=..."
            )
    return options


def _format_job_help(name: str, job: Job) -> str:
    options = ", ".join(
        option + default for option, default in _get_job_options(job).items()
    )
    return f"{name}({options})\n    {inspect.getdoc(job).splitlines()[0]}"


def main(
    argv: Sequence[str] | None = None, catalog: Mapping[str, Job] | None = None
) -> int:
    """Run the CLI and return the exit code. ``catalog`` defaults to the built-in jobs."""
    catalog = catalog or jobs()
    parser = _build_parser(catalog)
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(_format_job_help(name, job) for name, job in catalog.items()))
        return 0

    job, options = catalog[args.job], dict(args.set)
    if args.output:
        options["output"] = args.output
    try:
        inspect.signature(job).bind(None, args.input, **options)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    if unknown := options.keys() - _get_job_options(job).keys():
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown))}")

    inputs = args.input
    if args.works is not None or args.books:
        inputs = Inputs(args.input, args.works, args.books)
    try:
        result_df = job(build_session(f"lexmill {args.job}"), inputs, **options)
    except InputError as error:
        print(f"lexmill: {error}", file=sys.stderr)
        return 1
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()
    return 0
