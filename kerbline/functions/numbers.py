"""Helpers for safe floating-point handling and exact monetary sums."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def is_finite(*values: Column | str) -> Column:
    """Check that all values are finite. Spark sorts NaN above infinity, so one comparison rejects both."""
    all_finite = F.lit(True)
    for value in values:
        all_finite &= F.abs(value) < float("inf")
    return all_finite


def finite_or_zero(value: Column | str) -> Column:
    return F.when(is_finite(value), as_double(value)).otherwise(0.0)


def next_double(value: Column, direction: int) -> Column:
    """Return the next representable double above (``direction`` 1) or below (-1) a finite value.

    The step is between 0.5 and 1.5 ULP, so the sum rounds to the adjacent double.
    """
    return value + direction * F.greatest(
        F.abs(value) * (1.25 * 2.0**-53), F.lit(math.ulp(0.0))
    )


def sum_money(amount: Column | str) -> Column:
    """Sum a decimal column, returning 0 instead of null. The result is independent of row order."""
    return F.coalesce(F.sum(amount), F.lit(0))
