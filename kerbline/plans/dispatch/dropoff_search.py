"""Exact nearest-neighbour search for drop-offs around requested locations, using only equi-joins.

A *watch* is an active request. It holds the location, the ``since`` and ``until`` bounds on drop-off
time (inclusive, in microseconds; a null ``until`` is unbounded), and the distance ``best_km`` and
time ``best_at`` of the closest drop-off so far, if any.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.frames import broadcast_if_small, with_column_evaluated_once
from kerbline.functions.geo import Point, latitude_bounds, planar_km
from kerbline.functions.numbers import is_finite
from kerbline.functions.rides import END_POINT, is_end
from kerbline.functions.times import floor_div
from kerbline.operators.ordered import SlicedKeyOrder, min_aggregate
from kerbline.operators.ranges import fit_bins, range_join
from kerbline.storage import checkpoint_to_parquet

# Bin counts for the range joins: quantiles for the initial search by time, then periods and
# bands for the search by latitude.
TIME_QUANTILES = 500
PERIODS = 16
LATITUDE_BANDS = 128

REPORT_COLUMNS = ["request_id", "ride_id", "taxi_id", "end_time", "km"]
_WATCH_COLUMNS = ["request_id", "lon", "lat", "since", "until", "best_km"]


def is_dropoff() -> Column:
    return is_end() & is_finite(*END_POINT)


def dropoff_time_micros() -> Column:
    return F.unix_micros("end_time")


def select_dropoffs(rides: DataFrame) -> DataFrame:
    return rides.filter(is_dropoff()).select(
        "ride_id", "taxi_id", "end_time", *END_POINT
    )


class DropoffSearch:
    """Finds the candidate drop-offs for each watch without a cross join.

    A watch with no best distance is first joined to the drop-offs just after its start. The closest
    of those bounds the distance of later candidates, so the rest of the search covers only a narrow
    latitude band around the watch's location. Drop-offs exactly at the bound require ``keep_ties``.
    """

    def __init__(self, dropoffs: DataFrame, keep_ties: bool = False):
        self._dropoffs = dropoffs
        self._keep_ties = keep_ties
        self._times, latitude_bins = fit_bins(
            dropoffs, dropoff_time_micros(), F.col("end_lat"), quantiles=TIME_QUANTILES
        )
        self._bands = latitude_bins.resized(LATITUDE_BANDS)
        self._periods = self._times.resized(PERIODS)

    def all_pairs(self, watches: DataFrame, watch_count: int) -> DataFrame:
        """Join each watch to every drop-off in its time range, with the distance in ``km``."""
        unlimited_watches = watches.select(
            *_WATCH_COLUMNS, F.lit(None).cast("double").alias("limit")
        )
        return self._by_time(unlimited_watches, F.col("until"), watch_count)

    def contenders(self, watches: DataFrame, watch_count: int) -> DataFrame:
        """Return candidate pairs with their ``km``: a superset of those closer than every earlier pair."""
        since = F.col("since")
        until = F.col("until")
        horizon = F.col("horizon")
        watches = watches.select(*_WATCH_COLUMNS, F.col("best_km").alias("limit"))
        candidate_dfs = []
        pass_horizons = self._horizons()
        for pass_horizon in pass_horizons:
            effective_horizon = F.when(F.isnull("best_km"), pass_horizon).otherwise(
                since - 1
            )
            watches = with_column_evaluated_once(watches, "horizon", effective_horizon)
            pairs = self._by_time(watches, F.least(until, horizon), watch_count)
            # Every later pass rereads these pairs, so checkpoint them to avoid repeating a large scan.
            candidate_dfs.append(
                checkpoint_to_parquet(pairs) if len(pass_horizons) > 1 else pairs
            )
            min_distances = (
                candidate_dfs[-1].groupBy("request_id").agg(F.min("km").alias("met"))
            )
            watches = (
                watches.filter(horizon < F.coalesce(until, horizon + 1))
                .join(
                    broadcast_if_small(min_distances, watch_count), "request_id", "left"
                )
                .withColumns({"since": horizon + 1, "limit": F.least("limit", "met")})
                .drop("met")
            )
        candidate_dfs.append(self._by_latitude(watches, watch_count))
        return reduce(DataFrame.union, candidate_dfs)

    def _horizons(self) -> list[Column]:
        """Return the upper time bound of each pass of the search by time; null is unbounded.

        Searching up to the second quantile after a watch's start finds drop-offs even if the watch
        starts in a gap in the data. The square root of the total drop-off count balances the pairs
        before and after the bound, so if that range holds far more, a shorter pass runs first.
        """
        since = F.col("since")
        second_quantile = F.get(self._times.next_quantiles(since), 1).cast("bigint")
        oversize_factor = math.isqrt(self._times.row_count) // TIME_QUANTILES
        if oversize_factor < 2:
            return [second_quantile]
        return [
            since + floor_div(second_quantile - since, 2 * oversize_factor),
            second_quantile,
        ]

    def _by_time(self, watches: DataFrame, last: Column, watch_count: int) -> DataFrame:
        pairs = range_join(
            self._dropoffs,
            dropoff_time_micros(),
            watches,
            F.col("since"),
            last,
            self._times,
            range_count=watch_count,
        )
        return self._within_limit(pairs)

    def _by_latitude(self, watches: DataFrame, watch_count: int) -> DataFrame:
        pairs = range_join(
            self._dropoffs.withColumn(
                "period", self._periods.of(dropoff_time_micros())
            ),
            F.col("end_lat"),
            watches.withColumn(
                "period", F.explode(self._periods.covering("since", "until"))
            ),
            *latitude_bounds("lat", F.col("limit")),
            self._bands,
            on=["period"],
            range_count=watch_count * PERIODS,
        )
        in_time_range = dropoff_time_micros().between(
            F.col("since"), F.coalesce("until", dropoff_time_micros())
        )
        return self._within_limit(pairs.filter(in_time_range))

    def _within_limit(self, pairs: DataFrame) -> DataFrame:
        km, limit = F.col("km"), F.col("limit")
        return (
            pairs.withColumn("km", planar_km(Point("lon", "lat"), END_POINT))
            .filter(limit.isNull() | (km <= limit if self._keep_ties else km < limit))
            .select(*REPORT_COLUMNS, "best_km")
        )

    def improvements(self, watches: DataFrame, watch_count: int) -> DataFrame:
        """Return the pairs that are closer than both their watch's best distance and every earlier pair."""
        pairs = checkpoint_to_parquet(self.contenders(watches, watch_count).distinct())
        order = SlicedKeyOrder.fit(pairs, ["request_id"], ["end_time", "ride_id"])
        previous_min_km = F.least("earlier", "best_km", F.lit(math.inf))
        return (
            order.before(pairs, earlier=min_aggregate("km"))
            .filter(F.col("km") < previous_min_km)
            .select(*REPORT_COLUMNS)
        )
