"""Driving style classification for segments of car telemetry."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.numbers import finite_or_zero

# Readings normally reach the queue within this time.
CAR_ALLOWED_LATENESS = timedelta(seconds=30)

# Inclusive lower bounds on throttle standard deviation, in percent, for the busy and crazy styles.
BUSY_FROM, CRAZY_FROM = 2.5, 5.0
STYLES = ("calm", "busy", "crazy")

RATED_SEGMENT_SCHEMA = (
    "car_id string, start_time timestamp, event_count bigint, max_speed int, "
    "erraticness double, style string"
)


def select_readings(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Select car, time, speed and throttle, replacing null or non-finite sensor values with 0."""
    sensor_cols = (finite_or_zero(name).alias(name) for name in ("speed", "throttle"))
    return events.select("car_id", "ts", *sensor_cols, *extra_cols)


def throttle_stddev() -> Column:
    """Aggregate throttle to its population standard deviation, exactly 0 if it is constant."""
    return F.when(
        F.min("throttle") < F.max("throttle"), F.stddev_pop("throttle")
    ).otherwise(0.0)


def classify_style(erraticness: Column) -> Column:
    calm, busy, crazy = STYLES
    return (
        F.when(erraticness < BUSY_FROM, calm)
        .when(erraticness < CRAZY_FROM, busy)
        .otherwise(crazy)
    )


def rate_segments(segments: DataFrame) -> DataFrame:
    """Project aggregated segments to the output schema, with speed in whole km/h and a style."""
    return segments.select(
        "car_id",
        "start_time",
        "event_count",
        F.col("top_speed").try_cast("int").alias("max_speed"),
        "erraticness",
        classify_style(F.col("erraticness")).alias("style"),
    )
