"""Point-in-range joins, implemented as equi-joins on bins."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.frames import broadcast_if_small


@dataclass(frozen=True)
class Bins:
    """``count`` bins for a numeric column: equal-width over most values, plus an open bin at each end.

    ``quantiles`` are evenly spaced quantiles of the ``row_count`` values the bins were fitted on.
    """

    quantiles: tuple[float, ...]
    row_count: int
    count: int = 1024

    def resized(self, num_bins: int) -> Bins:
        return replace(self, count=num_bins)

    def of(self, value: Column | str) -> Column:
        """Return the 0-based bin index. Edges come from the middle 90% of values, to ignore outliers."""
        tail_size = len(self.quantiles) // 20
        low, high = (
            (self.quantiles[tail_size], self.quantiles[-1 - tail_size])
            if self.quantiles
            else (0, 0)
        )
        margin = (high - low) / 4 or 1 + abs(low)
        return F.width_bucket(
            value, F.lit(low - margin), F.lit(high + margin), self.count - 2
        )

    def covering(self, low: Column | str, high: Column | str) -> Column:
        """Return the array of bin indices from ``low`` to ``high``. A null end is unbounded."""
        first_bin = F.lit(0)
        last_bin = F.lit(self.count - 1)
        return F.sequence(
            F.coalesce(self.of(low), first_bin), F.coalesce(self.of(high), last_bin)
        )

    def next_quantiles(self, value: Column) -> Column:
        """Return the array of quantiles greater than or equal to ``value``."""
        return F.filter(
            _double_array_literal(self.quantiles), lambda quantile: quantile >= value
        )


def fit_bins(df: DataFrame, *cols: Column, quantiles: int = 20) -> list[Bins]:
    """Fit bins for each column in one scan. Values must be finite; 20 quantiles suffice to set the edges."""
    probabilities = _double_array_literal(
        [round(step / quantiles, 6) for step in range(1, quantiles)]
    )
    sketches = (
        F.percentile_approx(column.cast("double"), probabilities, 5 * quantiles)
        for column in cols
    )
    row_count, *quantiles_per_col = (
        df.agg(F.struct(F.count("*"), *sketches).alias("fit")).first().fit
    )
    return [
        Bins(tuple(col_quantiles or ()), row_count)
        for col_quantiles in quantiles_per_col
    ]


def range_join(
    points: DataFrame,
    value: Column,
    ranges: DataFrame,
    low: Column,
    high: Column,
    bins: Bins,
    on: Sequence[str] = (),
    range_count: int | None = None,
) -> DataFrame:
    """Join points to ranges on ``low <= value <= high`` and the ``on`` keys. A null end is unbounded.

    Each range is replicated to the bins it overlaps, so it is compared with its matching points and
    at most two bins of non-matching ones. ``range_count``, an upper bound on the number of ranges,
    lets a small set of them be broadcast. Apart from ``on``, the sides must not share column names.
    """
    covered_bins = F.when(
        F.expr("coalesce(_low <= _high, true)"), bins.covering("_low", "_high")
    )
    binned_ranges = ranges.withColumns({"_low": low, "_high": high}).withColumn(
        "_bin", F.explode(covered_bins)
    )
    binned_ranges = broadcast_if_small(
        binned_ranges, None if range_count is None else range_count * bins.count
    )
    return (
        points.withColumns({"_value": value, "_bin": bins.of(value)})
        .join(binned_ranges, ["_bin", *on])
        .filter("coalesce(_low <= _value, true) AND coalesce(_value <= _high, true)")
        .drop("_bin", "_low", "_high", "_value")
    )


def _double_array_literal(values: Sequence[float]) -> Column:
    """Build an array from a single literal, since ``lit`` would create one expression per value."""
    return F.from_json(F.lit(json.dumps(values)), "array<double>")
