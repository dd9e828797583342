"""The bike-share report, built from raw trip and station text files without deduplication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.frames import run_concurrently
from kerbline.plans.bikes.distances import find_farthest_pair
from kerbline.plans.bikes.stations import SIDES, explode_trip_sides
from kerbline.plans.bikes.usage import (
    busiest_bike,
    filter_long_trips,
    get_busiest_bike_trips,
)
from kerbline.plans.ingest.feeds import run_bike_station_files, run_bike_trip_files
from kerbline.sources.tables import write_table
from kerbline.sources.text import read_archived_feed, unpack
from kerbline.storage import make_scratch_path


def _format_section(
    df: DataFrame,
    report_name: Column,
    value_col: str,
    id_col: str | None = None,
    other_id_col: str | None = None,
) -> DataFrame:
    def cast_id(name: str | None) -> Column:
        return (F.lit(None) if name is None else F.col(name)).cast("bigint")

    return df.select(
        report_name.alias("report"),
        cast_id(id_col).alias("id"),
        cast_id(other_id_col).alias("other_id"),
        F.col(value_col).cast("double").alias("value"),
    )


def compute_join_sizes(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the trip-station join's row count (``pairs``) per ``side``, without materialising the join."""
    trip_counts = (
        explode_trip_sides(trips)
        .groupBy("side", "station_id")
        .agg(F.count("*").alias("trips"))
    )
    station_counts = stations.groupBy("station_id").agg(F.count("*").alias("listings"))
    pair_count = F.col("trips") * F.col("listings")
    join_sizes = (
        F.coalesce(F.sum(F.when(F.col("side") == side, pair_count)), F.lit(0)).alias(
            side
        )
        for side in SIDES
    )
    return (
        trip_counts.join(station_counts, "station_id")
        .agg(*join_sizes)
        .unpivot([], list(SIDES), "side", "pairs")
    )


def build_report_sections(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Union all sections into one DataFrame with ``report``, ``id``, ``other_id`` and ``value``."""
    bike_count = trips.agg(F.count_distinct("bike_id").alias("bikes"))
    sections = [
        _format_section(
            compute_join_sizes(trips, stations),
            F.concat("side", F.lit("_join")),
            "pairs",
        ),
        _format_section(
            busiest_bike(trips), F.lit("busiest_bike"), "total_duration", "bike_id"
        ),
        _format_section(
            get_busiest_bike_trips(trips),
            F.lit("busiest_bike_trip"),
            "duration",
            "trip_id",
        ),
        _format_section(
            filter_long_trips(trips), F.lit("long_trip"), "duration", "trip_id"
        ),
        _format_section(bike_count, F.lit("bike_count"), "bikes"),
        _format_section(
            find_farthest_pair(stations),
            F.lit("farthest_stations"),
            "km",
            "from_id",
            "to_id",
        ),
    ]
    return reduce(DataFrame.union, sections)


def run_bike_report(
    spark: SparkSession, trips: str, stations: str, output: str
) -> DataFrame:
    """Write the report to ``<output>/reports``, partitioned by section.

    The input files are parsed once, into ``<output>/trips`` and ``<output>/stations``, each with its
    own quarantine.
    """
    ingest_jobs = [
        lambda: run_bike_trip_files(spark, trips, f"{output}/trips"),
        lambda: run_bike_station_files(spark, stations, f"{output}/stations"),
    ]
    return write_table(
        build_report_sections(*run_concurrently(spark, ingest_jobs)),
        f"{output}/reports",
        ["report"],
    )


def bike_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the busiest bike and its trips, long trips, fleet size and farthest stations from text files."""
    trips_path, stations_path = (
        unpack(read_archived_feed(spark, tables_dir, feed))
        for feed in ("bike_trip", "bike_station")
    )
    return run_bike_report(
        spark, trips_path, stations_path, make_scratch_path(spark, "bike-report")
    )
