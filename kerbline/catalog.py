"""Discover the jobs and reports in :mod:`kerbline.plans` by name and signature."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from kerbline import plans

Report = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Callable[..., object]]:
    """Return the path-based entry points: batch jobs (``run_*``) and streaming jobs (``stream_*``)."""
    return {
        name: job
        for name, job in _iter_plan_functions()
        if name.startswith(("run_", "stream_"))
    }


def reports() -> dict[str, Report]:
    """Return the report functions, which build a DataFrame from a session and a table directory."""
    return {
        name: report
        for name, report in _iter_plan_functions()
        if list(inspect.signature(report).parameters) == ["spark", "tables"]
    }


def get_reference_sql(report: Report) -> str | None:
    """Return the report's equivalent DuckDB query, or None if it has no SQL equivalent."""
    package = report.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{report.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _iter_plan_functions() -> Iterator[tuple[str, Callable]]:
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            if function.__module__ == module_info.name and not name.startswith("_"):
                yield name, function
