"""Test that parsed filter requests match their comparison operators exactly, including at and near bounds."""

from __future__ import annotations

import math
import operator

from pyspark.sql import functions as F

from kerbline.sources.requests import (
    FILTER_COLUMNS,
    parse_filter_requests,
    is_within_filter_bounds,
)
from kerbline.sources.tables import TAXI_REQUESTS
from tests.inputs import create_df, request
from tests.support import assert_rows_equal

COMPARISON_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    ">=": operator.ge,
    ">": operator.gt,
}
BOUNDS = [0, 1, -1, 64, -64, 0.1, 40.75, -73.99, 127.99999999999999, 999999999]


def test_filters_are_exact_at_boundary_values(spark):
    comparisons = [(op, bound) for op in COMPARISON_OPERATORS for bound in BOUNDS]
    requests = [
        request(n, "filter", 0, "end_lat {} {}".format(*parts))
        for n, parts in enumerate(comparisons)
    ]
    values = [
        math.nextafter(bound, toward)
        for bound in BOUNDS
        for toward in (-math.inf, bound, math.inf)
    ]
    values += [math.nan, math.inf, -math.inf]
    df = (
        parse_filter_requests(create_df(spark, TAXI_REQUESTS, requests))
        .withColumns(
            {name: F.lit(None) for name in FILTER_COLUMNS if name != "end_lat"}
        )
        .select("*", F.posexplode(F.lit(values)).alias("value_no", "end_lat"))
    )
    assert_rows_equal(
        df.filter(is_within_filter_bounds()).select("request_id", "value_no"),
        [
            (request_id, value_no)
            for request_id, (op, bound) in enumerate(comparisons)
            for value_no, value in enumerate(values)
            if COMPARISON_OPERATORS[op](value, bound)
        ],
    )
