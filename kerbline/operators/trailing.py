"""Rolling sums over a trailing time window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.times import shift_timestamp
from kerbline.operators.ordered import SlicedKeyOrder, total


def trailing_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    amount: Column | str,
    window_size: timedelta,
    output_col: str,
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key and timestamp, with the sum of ``amount`` over the trailing window.

    Both bounds are inclusive. Each amount is added to a running total at its timestamp and
    subtracted ``window_size`` later, so the cost is linear, whereas a sliding range frame re-sums the
    whole window for every row. ``fit_on`` is a cheaper DataFrame with similar keys and timestamps,
    used to detect hot keys.
    """
    amounts_df = df.groupBy(*keys, time_col).agg(F.sum(amount).alias("_amount"))

    def build_delta(timestamp: Column, is_expiry: bool) -> Column:
        delta = -F.col("_amount") if is_expiry else F.col("_amount")
        return F.struct(
            timestamp.alias(time_col),
            F.lit(is_expiry).alias("_leaves"),
            delta.alias("_change"),
        )

    deltas_df = amounts_df.select(
        *keys,
        F.inline(
            F.array(
                build_delta(F.col(time_col), False),
                build_delta(shift_timestamp(time_col, window_size), True),
            )
        ),
    )
    fit_df = (df if fit_on is None else fit_on).withColumn("_leaves", F.lit(False))
    ordering = SlicedKeyOrder.fit(fit_df, keys, [time_col, "_leaves"])
    totals_df = ordering.running(deltas_df, **{output_col: total("_change")})
    return totals_df.filter(~F.col("_leaves")).select(*keys, time_col, output_col)
