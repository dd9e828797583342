"""Find where a watch's best distance expires, without iterating over its reports sequentially.

A best distance expires when no strictly closer drop-off occurs within its TTL. Such a drop-off is
called *unbeaten*. This property doesn't depend on where the watch started, and the first unbeaten
drop-off after any start is always reported. A watch therefore restarts one TTL after its first
unbeaten drop-off, and the same rule repeats over the few that remain.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.frames import broadcast_if_small
from kerbline.functions.times import floor_div, to_micros
from kerbline.plans.dispatch.dropoff_search import DropoffSearch, dropoff_time_micros
from kerbline.storage import checkpoint_to_parquet

_BINS_PER_TTL = 100


def split_at_best_expiry(
    search: DropoffSearch, watches: DataFrame, ttl: timedelta
) -> DataFrame:
    """Split each watch into consecutive segments, numbered in ``part``, within which no best distance expires.

    ``until`` must not be null. The drop-offs are scanned twice, regardless of the number of expiries.
    """
    ttl_micros = to_micros(ttl)
    initial_start = F.coalesce("best_at", "since")
    long_watches = watches.filter(initial_start + ttl_micros < F.col("until"))
    if not (long_watch_count := long_watches.count()):
        return watches.withColumn("part", F.lit(0))
    current_best = long_watches.filter(F.isnotnull("best_at")).select(
        "request_id", "best_at", "best_km"
    )
    pairs = search.all_pairs(long_watches, long_watch_count).select(
        "request_id", dropoff_time_micros().alias("at"), "km"
    )
    unbeaten_times = (
        _filter_unbeaten_pairs(pairs.union(current_best), ttl_micros)
        .groupBy("request_id")
        .agg(F.collect_set("at").alias("ats"))
    )

    def append_restart(acc: Column, dropoff_time: Column) -> Column:
        return F.when(
            dropoff_time >= F.element_at(acc, -1),
            F.array_append(acc, dropoff_time + ttl_micros + 1),
        ).otherwise(acc)

    segment_starts = F.coalesce(
        F.aggregate(F.array_sort("ats"), F.array(initial_start), append_restart),
        F.array(initial_start),
    )
    part = F.col("part")
    segment_columns = {
        "since": F.greatest("since", "beginning"),
        "until": F.least("until", F.get("beginnings", part + 1) - 1),
        **{name: F.when(part == 0, F.col(name)) for name in ("best_km", "best_at")},
    }
    return (
        watches.join(unbeaten_times, "request_id", "left")
        .withColumn("beginnings", segment_starts)
        .select("*", F.posexplode("beginnings").alias("part", "beginning"))
        .withColumns(segment_columns)
        .filter("since <= until")
        .select(*watches.columns, "part")
    )


def _filter_unbeaten_pairs(pairs: DataFrame, ttl_micros: int) -> DataFrame:
    """Return the pairs with no closer pair for the same request in the following ``ttl_micros``.

    The minimum distance per time bin prunes all but a few bins. A remaining pair only needs to be
    compared with later pairs in its own bin, and with pairs up to the same offset in the bin one TTL later.
    """
    bins_per_ttl = math.gcd(ttl_micros, _BINS_PER_TTL)
    km, bin_index = F.col("km"), F.col("bin")
    binned = pairs.withColumn("bin", floor_div(F.col("at"), ttl_micros // bins_per_ttl))
    request_window = Window.partitionBy("request_id")
    intervening_min_km = F.coalesce(
        F.min(km).over(request_window.orderBy("bin").rangeBetween(1, bins_per_ttl - 1)),
        F.lit(math.inf),
    )
    candidate_bins = checkpoint_to_parquet(
        binned.groupBy("request_id", "bin")
        .agg(F.min(km).alias("km"))
        .withColumns(
            {"limit": intervening_min_km, "last": F.max(bin_index).over(request_window)}
        )
        .filter((km <= F.col("limit")) & (bin_index + bins_per_ttl <= F.col("last")))
        .select(
            "request_id",
            "limit",
            bin_index.alias("own"),
            F.explode(F.array(bin_index, bin_index + bins_per_ttl)).alias("bin"),
        )
    )

    is_own_bin = bin_index == F.col("own")
    bin_window = Window.partitionBy("request_id", "own")
    bin_offset = F.pmod("at", F.lit(ttl_micros // bins_per_ttl))
    boundary_min_km = F.least(
        F.min(F.when(is_own_bin, km)).over(bin_window.orderBy(bin_offset.desc())),
        F.min(F.when(~is_own_bin, km)).over(bin_window.orderBy(bin_offset)),
    )
    bin_lookup = broadcast_if_small(candidate_bins, candidate_bins.count())
    candidate_pairs = binned.join(bin_lookup, ["request_id", "bin"]).filter(
        km <= F.col("limit")
    )
    return (
        candidate_pairs.distinct()
        .withColumn("rival", boundary_min_km)
        .filter(is_own_bin & (km <= F.col("rival")))
    )
