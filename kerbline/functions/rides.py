"""Column expressions for ride events. A ride emits a START and an END event, each with both endpoints."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.geo import Point, in_city

START_POINT = Point("start_lon", "start_lat")
END_POINT = Point("end_lon", "end_lat")

# Ride events and fares normally reach the queue within this delay of their event time.
TAXI_ALLOWED_LATENESS = timedelta(seconds=60)


def _start_or_end_column(start_column: str, end_column: str) -> Column:
    return F.when(F.col("is_start"), F.col(start_column)).otherwise(F.col(end_column))


def is_end() -> Column:
    return ~F.col("is_start")


def event_time() -> Column:
    """Return the start time for START events and the end time for END events."""
    return _start_or_end_column("start_time", "end_time")


def event_point() -> Point:
    """Return the start location for START events and the end location for END events."""
    return Point(
        _start_or_end_column("start_lon", "end_lon"),
        _start_or_end_column("start_lat", "end_lat"),
    )


def is_ride_within_city() -> Column:
    """Check if the ride both starts and ends inside the city bounding box."""
    return in_city(START_POINT) & in_city(END_POINT)
