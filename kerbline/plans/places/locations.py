"""Batch jobs that compute per-event and per-ride geometry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.geo import (
    Point,
    approach_angle,
    cell_centre,
    direction_bucket,
    grid_cell,
    in_city,
    planar_km,
)
from kerbline.functions.numbers import is_finite
from kerbline.functions.rides import END_POINT, START_POINT, event_point
from kerbline.functions.times import millis_between
from kerbline.plans.rides.cleansing import deduplicate_events, get_finished_rides
from kerbline.sources.tables import RIDE_EVENTS


def locate_events(rides: DataFrame) -> DataFrame:
    """Return each event's coordinates, in-city flag, grid cell and cell centre.

    Any valid coordinate pair has a cell, but the centre is null outside the city.
    """
    event_location = event_point()
    point = Point("lon", "lat")
    has_valid_coordinates = (F.abs("lon") <= 180) & (F.abs("lat") <= 90)
    centre = cell_centre(F.when(F.col("in_box"), F.col("cell")))
    return (
        deduplicate_events(
            rides.select(
                "ride_id",
                "is_start",
                event_location.lon.alias("lon"),
                event_location.lat.alias("lat"),
            )
        )
        .withColumns(
            {
                "in_box": F.coalesce(in_city(point), F.lit(False)),
                "cell": F.when(has_valid_coordinates, grid_cell(point)),
            }
        )
        .withColumns({"centre_lon": centre.lon, "centre_lat": centre.lat})
    )


def measure_rides(rides: DataFrame, true_scale: bool = False) -> DataFrame:
    """Compute each finished ride's planar distance, direction and duration."""
    has_finite_coordinates = is_finite(*START_POINT, *END_POINT)
    angle = F.when(
        has_finite_coordinates, approach_angle(START_POINT, END_POINT, true_scale)
    )
    duration = millis_between("start_time", "end_time")
    return get_finished_rides(rides).select(
        "ride_id",
        F.when(
            has_finite_coordinates, planar_km(START_POINT, END_POINT, true_scale)
        ).alias("km"),
        angle.alias("angle"),
        direction_bucket(angle).alias("direction_bucket"),
        duration.alias("duration_millis"),
        (duration / 60_000).alias("duration_minutes"),
    )


def event_grid_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the in-city flag, grid cell and cell centre of every stored ride event."""
    return locate_events(RIDE_EVENTS.load(spark, tables))


def ride_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distance, direction and duration of every stored ride."""
    return measure_rides(RIDE_EVENTS.load(spark, tables))
