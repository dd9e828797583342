"""Command-line interface: one subcommand per job, generated from its signature, plus ``report``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

import kerbline
from kerbline import catalog
from kerbline.session import build_session
from kerbline.sources.tables import write_table
from kerbline.streaming.runs import Run, Until


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


# argparse options by type annotation. All other parameters are parsed as strings, mostly paths.
_ARGPARSE_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "bool": {"action": "store_true"},
    "timedelta": {"type": _seconds, "metavar": "SECONDS"},
    "datetime": {"type": _instant, "metavar": "ISO_TIME"},
    "Sequence[str]": {"nargs": "+"},
}


def report(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a report on a directory of tables, and write the result or print its first rows."""
    result_df = catalog.reports()[name](spark, tables)
    if output is None:
        result_df.show(truncate=False)
    else:
        write_table(result_df, output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbline", description=kerbline.__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default, spark-submit decides"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in {
        "report": report,
        **dict(sorted(catalog.discover_jobs().items())),
    }.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            epilog=_format_report_list() if job is report else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    return parser


def _format_report_list() -> str:
    entries = (
        f"  {name}\n      {inspect.getdoc(function).splitlines()[0]}".replace("``", "")
        for name, function in catalog.reports().items()
    )
    return "\n".join(["reports:", *entries])


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
            parameter.annotation.removesuffix(" | None"), {}
        )
        if job is report and name == "name":
            parser.add_argument(
                name, choices=list(catalog.reports()), metavar="name", help="see below"
            )
        elif parameter.annotation == "Run":
            _add_run_arguments(parser)
        elif parameter.default is parameter.empty:
            parser.add_argument(name, **kwargs)
        else:
            option = f"--{name.replace('_', '-')}"
            parser.add_argument(
                option, default=parameter.default, help="default: %(default)s", **kwargs
            )


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="runs with the same one continue each other"
    )
    parser.add_argument(
        "--until",
        choices=[condition.value for condition in Until],
        default=Run.until.value,
        help="follow the input, process what is there (default), or also close all windows for good",
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="default: all that are there"
    )
    parser.add_argument("--trigger-seconds", type=float, default=Run.trigger_seconds)
    parser.add_argument(
        "--overlap-seconds",
        type=float,
        default=Run.overlap_seconds,
        help="wait for slower files",
    )
    parser.add_argument(
        "--accept-disorder",
        action="store_true",
        help="use rows that come too late for an exact result",
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job, master = args.pop("job"), args.pop("master")
    if "checkpoint" in args:
        run_options = {
            field.name: args.pop(field.name) for field in dataclasses.fields(Run)
        }
        args["run"] = Run(**{**run_options, "until": Until(run_options["until"])})
    spark = SparkSession.getActiveSession() or build_session(
        f"kerbline {job.__name__}", master
    )
    job(spark, **args)
