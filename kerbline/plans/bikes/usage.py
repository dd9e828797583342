"""Bike usage analytics: rankings, itineraries, relocations and distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.geo import Point, great_circle_km
from kerbline.functions.numbers import is_finite
from kerbline.operators.ordered import SlicedKeyOrder, nearest_non_null, total
from kerbline.sources.tables import BIKE_STATIONS, BIKE_TRIPS, write_table
from kerbline.storage import checkpoint_to_parquet, make_scratch_path

LONG_TRIP_SECONDS = 3 * 60 * 60

# HyperLogLog with 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
SKETCH_LG_K = 14

_TRIP_ORDER = ["start_date", "trip_id"]


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Drop duplicate trips. The key includes ``bike_id`` so filters on it are pushed below the shuffle."""
    return trips.dropDuplicates(["trip_id", "bike_id"])


def _drop_null_bike_ids(trips: DataFrame) -> DataFrame:
    return trips.filter(F.isnotnull("bike_id"))


def _duration_seconds() -> Column:
    return F.coalesce("duration", F.lit(0))


def filter_long_trips(trips: DataFrame, seconds: int = LONG_TRIP_SECONDS) -> DataFrame:
    """Return the trips that last strictly longer than ``seconds``."""
    return trips.filter(F.col("duration") > seconds)


def busiest_bike(trips: DataFrame) -> DataFrame:
    """Return the bike with the highest ``total_duration``, breaking ties by the larger id."""
    usage = (
        _drop_null_bike_ids(trips)
        .groupBy("bike_id")
        .agg(F.sum(_duration_seconds()).alias("total_duration"))
    )
    return usage.orderBy(F.desc("total_duration"), F.desc("bike_id")).limit(1)


def get_busiest_bike_trips(trips: DataFrame) -> DataFrame:
    return trips.join(F.broadcast(busiest_bike(trips)), "bike_id", "left_semi")


def build_busiest_bike_itinerary(trips: DataFrame) -> DataFrame:
    """Return the busiest bike's trips, numbered chronologically, with a running total of duration."""
    order = SlicedKeyOrder.fit(trips, ["bike_id"], _TRIP_ORDER)
    itinerary = order.running(
        get_busiest_bike_trips(deduplicate_trips(trips)),
        step=total(F.lit(1)),
        seconds_so_far=total(_duration_seconds()),
    )
    return itinerary.select(
        *(
            "trip_id",
            "bike_id",
            "step",
            "start_date",
            "start_terminal",
            "end_date",
            "end_terminal",
        ),
        *("duration", "seconds_so_far"),
    )


def rank_bikes(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Rank bikes by total trip duration, with their trip counts and station-to-station kilometres."""
    station_coords = stations.filter(is_finite("lon", "lat")).select(
        "station_id", F.struct("lon", "lat")
    )
    km = great_circle_km(
        Point("origin.lon", "origin.lat"), Point("goal.lon", "goal.lat")
    )
    usage = checkpoint_to_parquet(
        deduplicate_trips(_drop_null_bike_ids(trips))
        .join(station_coords.toDF("start_terminal", "origin"), "start_terminal", "left")
        .join(station_coords.toDF("end_terminal", "goal"), "end_terminal", "left")
        .groupBy("bike_id")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum(_duration_seconds()).alias("total_duration"),
            F.count_if(F.col("duration") > LONG_TRIP_SECONDS).alias("long_trip_count"),
            F.coalesce(F.sum(km), F.lit(0.0)).alias("total_km"),
        )
    )
    desc_sort_keys = {
        f"_{name}": F.bitwise_not(name) for name in ("total_duration", "bike_id")
    }
    sortable = usage.withColumns(desc_sort_keys)
    order = SlicedKeyOrder.fit(sortable, [], list(desc_sort_keys))
    return order.numbered(sortable, "place").drop(*desc_sort_keys)


def count_relocations(trips: DataFrame) -> DataFrame:
    """Count, per terminal pair, the trips that start somewhere other than where the bike's previous trip ended."""
    order = SlicedKeyOrder.fit(trips, ["bike_id"], _TRIP_ORDER)
    # Wrap the terminal in a struct so that a null is carried forward instead of being skipped.
    lagged_trips = order.before(
        deduplicate_trips(_drop_null_bike_ids(trips)),
        previous=nearest_non_null(F.struct("end_terminal")),
    )
    from_terminal = F.col("previous.end_terminal")
    to_terminal = F.col("start_terminal")
    return (
        lagged_trips.filter(from_terminal != to_terminal)
        .groupBy(from_terminal.alias("from_terminal"), to_terminal.alias("to_terminal"))
        .agg(
            F.count("*").alias("relocation_count"),
            F.count_distinct("bike_id").alias("bike_count"),
        )
    )


def build_bike_sketches(trips: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the distinct bikes per start terminal and month."""
    month = F.substring_index(F.col("start_date").cast("date").cast("string"), "-", 2)
    return (
        _drop_null_bike_ids(trips)
        .groupBy("start_terminal", month.alias("month"))
        .agg(F.hll_sketch_agg("bike_id", SKETCH_LG_K).alias("bikes"))
    )


def estimate_distinct_bikes(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct bikes per terminal, per month and overall."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("bikes")).alias("bike_estimate")

    def label_level(name: str, key: Column, estimates: DataFrame) -> DataFrame:
        label_columns = (
            F.lit(name).alias("level"),
            key.cast("string").alias("group_key"),
        )
        return estimates.select(*label_columns, "bike_estimate")

    terminal_estimates = (
        sketches.filter(F.isnotnull("start_terminal"))
        .groupBy("start_terminal")
        .agg(estimate)
    )
    return (
        label_level("terminal", F.col("start_terminal"), terminal_estimates)
        .union(
            label_level(
                "month", F.col("month"), sketches.groupBy("month").agg(estimate)
            )
        )
        .union(label_level("all", F.lit("all"), sketches.agg(estimate)))
    )


def run_bike_sketches(spark: SparkSession, trips: str, output: str) -> DataFrame:
    """Write one distinct-bike sketch per terminal and month, and return estimates for every rollup level."""
    return estimate_distinct_bikes(
        write_table(build_bike_sketches(BIKE_TRIPS.read(spark, trips)), output)
    )


def bike_usage_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all bikes from most to least used, with trip counts and kilometres, to schedule servicing."""
    return rank_bikes(BIKE_TRIPS.load(spark, tables), BIKE_STATIONS.load(spark, tables))


def busiest_bike_itinerary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the busiest bike's trips with a running total of duration."""
    return build_busiest_bike_itinerary(BIKE_TRIPS.load(spark, tables))


def bike_relocations(spark: SparkSession, tables: str) -> DataFrame:
    """Count bike relocations between terminals, inferred from terminal mismatches in consecutive trips."""
    return count_relocations(BIKE_TRIPS.load(spark, tables))


def approx_bike_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate distinct bike counts per start terminal, per month and overall."""
    return run_bike_sketches(
        spark, BIKE_TRIPS.path_in(tables), make_scratch_path(spark, "sketches")
    )
