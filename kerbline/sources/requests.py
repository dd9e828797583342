"""Parsers for dispatcher requests: a location, a duration in minutes, or a ride event filter."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.numbers import next_double
from kerbline.sources.layouts import INT_PATTERN, NUMBER_PATTERN, matches_pattern

# Columns that a filter request may reference.
FILTER_COLUMNS = (
    "is_start",
    "passenger_cnt",
    "start_lon",
    "start_lat",
    "end_lon",
    "end_lat",
    "age_minutes",
)

_COMPARISON_PATTERN = f"(?:{'|'.join(FILTER_COLUMNS)}) (?:<=|>=|<|>|=) {NUMBER_PATTERN}"

# Regex that the body must match, by request kind.
BODY_PATTERNS = {
    "nearest": rf"({NUMBER_PATTERN}),\s*({NUMBER_PATTERN})",
    "ongoing": INT_PATTERN,
    "filter": f"{_COMPARISON_PATTERN}(?: AND {_COMPARISON_PATTERN})*+",
}


def _is_valid_body(kind: str) -> Column:
    return F.coalesce(matches_pattern(F.col("body"), BODY_PATTERNS[kind]), F.lit(False))


def _select_valid_requests(
    requests_df: DataFrame, kind: str, *parsed_cols: Column
) -> DataFrame:
    valid_df = requests_df.filter((F.col("kind") == kind) & _is_valid_body(kind))
    return valid_df.select("request_id", "issued_at", *parsed_cols)


def get_malformed_requests(requests_df: DataFrame, kind: str) -> DataFrame:
    """Return requests of the given kind that have an invalid body, with a ``reason`` column."""
    reason = F.when(F.length("body") > 0, f"not a valid {kind} request").otherwise(
        "empty body"
    )
    return requests_df.filter(
        (F.col("kind") == kind) & ~_is_valid_body(kind)
    ).withColumn("reason", reason)


def parse_nearest_requests(requests_df: DataFrame) -> DataFrame:
    """Requests such as ``-73.98, 40.75``, with ``lon`` and ``lat`` as 32-bit floats."""
    lon, lat = (
        F.regexp_extract("body", BODY_PATTERNS["nearest"], group).try_cast("float")
        for group in (1, 2)
    )
    return _select_valid_requests(
        requests_df, "nearest", lon.alias("lon"), lat.alias("lat")
    )


def parse_ongoing_requests(requests_df: DataFrame) -> DataFrame:
    """Parse requests such as ``30`` into an integer ``minutes`` column."""
    return _select_valid_requests(
        requests_df, "ongoing", F.col("body").try_cast("int").alias("minutes")
    )


def parse_filter_requests(requests_df: DataFrame) -> DataFrame:
    """Requests such as ``is_start = 1 AND age_minutes > 20``. A filter is data, never run as code.

    Its comparisons come down to one closed range of doubles per name. The arrays ``lowest`` and
    ``highest`` hold these in the order of the names, with null for a name that isn't compared.
    """

    def build_bounds(
        operator: str, select_tightest: Callable[[Column], Column], direction: int
    ) -> Column:
        def get_column_bound(column_name: Column) -> Column:
            exclusive = _extract_bounds(column_name, operator)
            inclusive = _extract_bounds(column_name, f"{operator}?=")
            adjusted = F.transform(
                exclusive, lambda bound: next_double(bound, direction)
            )
            tightest_bound = select_tightest(
                F.array_append(F.concat(adjusted, inclusive), -direction * math.inf)
            )
            return F.when(F.contains("body", column_name), tightest_bound)

        return F.transform(F.lit(list(FILTER_COLUMNS)), get_column_bound)

    lower_bounds = build_bounds(">", F.array_max, 1)
    upper_bounds = build_bounds("<", F.array_min, -1)
    return _select_valid_requests(
        requests_df,
        "filter",
        lower_bounds.alias("lowest"),
        upper_bounds.alias("highest"),
    )


def _extract_bounds(column_name: Column, operator_pattern: str) -> Column:
    """Extract the numbers compared with ``column_name`` by operators matching ``operator_pattern``."""
    literals = F.regexp_extract_all(
        "body", F.concat(column_name, F.lit(f" {operator_pattern} ([^ ]+)"))
    )
    return literals.try_cast("array<double>")


def is_within_filter_bounds() -> Column:
    """Build a predicate that checks a row's filter columns against its ``lowest`` and ``highest``.

    The row must have all ``FILTER_COLUMNS``. A null in a bounded column fails the check, as does
    NaN, which Spark sorts above infinity.
    """
    conditions = (
        f"(lowest[{i}] IS NULL OR lowest[{i}] <= double({name}) AND double({name}) <= highest[{i}])"
        for i, name in enumerate(FILTER_COLUMNS)
    )
    return F.expr(" AND ".join(conditions))
