"""Command-line interface: one subcommand per job, with options derived from the job function's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from siftworks.catalog import all_jobs
from siftworks.errors import InputError
from siftworks.session import build_session

PREVIEW_ROWS = 20

_PARSERS = {"str": str, "int": int, "float": float}


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Callable[..., DataFrame]] | None = None,
) -> int:
    """Run the job named in ``argv`` and return the exit status. ``jobs`` defaults to all jobs in the catalog."""
    jobs = jobs or all_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("siftworks").setLevel(logging.INFO)
    job_func = jobs[args.job]
    try:
        result_df = job_func(
            build_session(args.master), **_resolve_arguments(job_func, args)
        )
    except InputError as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(PREVIEW_ROWS)
    return 0


def _parameters(job_func: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job_func).parameters.values())[1:]


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="siftworks", description="Run one data or model job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_func in jobs.items():
        description = inspect.getdoc(job_func)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        input_param, *option_params = _parameters(job_func)
        subparser.add_argument(input_param.name, help="the input folder")
        for param in option_params:
            if is_dataclass(param.default):
                for field in fields(param.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(param.default, field.name),
                    )
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
        subparser.add_argument(
            "--result",
            help="a new folder for the returned rows; otherwise a few are shown",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: str, default: Any
) -> None:
    """Add a CLI option. Numbers and strings are parsed directly; other types are resolved from ``module:name``."""
    converter = _PARSERS.get(annotation.removesuffix(" | None"))
    is_required = default is inspect.Parameter.empty
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=converter or pkgutil.resolve_name,
        metavar=None if converter else "MODULE:NAME",
        required=is_required,
        default=None if is_required else default,
        help=None if is_required or default is None else "default: %(default)s",
    )


def _resolve_arguments(
    job_func: Callable[..., DataFrame], args: argparse.Namespace
) -> dict[str, Any]:
    def resolve_value(param: inspect.Parameter) -> Any:
        if is_dataclass(param.default):
            overrides = {
                field.name: getattr(args, field.name) for field in fields(param.default)
            }
            return replace(param.default, **overrides)
        return getattr(args, param.name)

    return {param.name: resolve_value(param) for param in _parameters(job_func)}
