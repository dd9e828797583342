"""Exact medians for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.ordered import FOLLOWING_ROWS, BEFORE, SlicedKeyOrder, total


def with_middle_flag(
    value_counts: DataFrame, ordering: SlicedKeyOrder, count_col: str
) -> DataFrame:
    """Add ``is_middle``, which flags the one or two values that determine each key's median.

    ``value_counts`` has one row per key and distinct value, with its frequency in ``count_col``.
    Spark's built-in median buffers all of a group's distinct values; this only needs cumulative counts.
    """
    cumulative_df = ordering.scan(
        value_counts,
        _below=(total(count_col), BEFORE),
        _above=(total(count_col), FOLLOWING_ROWS),
    )
    imbalance = F.abs(F.coalesce("_below", F.lit(0)) - F.coalesce("_above", F.lit(0)))
    return cumulative_df.withColumn("is_middle", imbalance <= F.col(count_col)).drop(
        "_below", "_above"
    )


def median_of_flagged(value: Column | str) -> Column:
    """Return an aggregate expression for the median of a key's rows from :func:`with_middle_flag`."""
    return F.avg(
        F.when(F.col("is_middle"), F.col(value) if isinstance(value, str) else value)
    )
