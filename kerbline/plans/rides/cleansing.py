"""Ride event filtering and deduplication shared by the other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.rides import (
    TAXI_ALLOWED_LATENESS,
    event_time,
    is_end,
    is_ride_within_city,
)
from kerbline.functions.times import arrived_within
from kerbline.sources.tables import RIDE_EVENTS
from kerbline.streaming.replay import make_table_replay_source, replay_in_place
from kerbline.streaming.runs import Run, Sink, run_stream
from kerbline.streaming.sinks import resolve_sink
from kerbline.streaming.watermarks import apply_watermark

CLEANSED_SCHEMA = RIDE_EVENTS.schema.removesuffix(", arrival_time timestamp")


def cleanse_rides(rides: DataFrame) -> DataFrame:
    """Return the events of rides that both start and end inside the city."""
    return rides.filter(is_ride_within_city())


def filter_start_events(
    rides: DataFrame, hold_out_every: int | None = None
) -> DataFrame:
    """Return START events, optionally dropping every n-th ride id to simulate unmatched fares."""
    starts = rides.filter("is_start")
    return (
        starts
        if hold_out_every is None
        else starts.filter(F.col("ride_id") % hold_out_every != 0)
    )


def deduplicate_events(rides: DataFrame, *pushdown_columns: str) -> DataFrame:
    """Drop duplicate events caused by queue redelivery.

    Duplicates are identical in every column, so adding ``pushdown_columns`` to the key doesn't change
    the result. It lets Spark push downstream filters on those columns below the shuffle.
    """
    return rides.dropDuplicates(["ride_id", "is_start", *pushdown_columns])


def get_finished_rides(rides: DataFrame, *pushdown_columns: str) -> DataFrame:
    """Return END events, deduplicated as in :func:`deduplicate_events`. Each has the full ride details."""
    return rides.filter(is_end()).dropDuplicates(["ride_id", *pushdown_columns])


def read_on_time_ride_stream(spark: SparkSession, rides: str, run: Run) -> DataFrame:
    """Read the events that arrived within the allowed lateness, with a watermark on ``event_time``."""
    events = RIDE_EVENTS.stream(spark, rides, run).withColumn(
        "event_time", event_time()
    )
    watermarked = apply_watermark(events, "event_time", TAXI_ALLOWED_LATENESS, run)
    return watermarked.filter(arrived_within("event_time", TAXI_ALLOWED_LATENESS))


def stream_ride_cleansing(
    spark: SparkSession, rides: str, output: Sink | str, run: Run
) -> None:
    """Write the events of rides that both start and end inside the city."""
    cleansed = cleanse_rides(RIDE_EVENTS.stream(spark, rides, run)).drop("arrival_time")
    run_stream(cleansed, resolve_sink(output), run)


def ride_cleansing_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return ride events with both endpoints inside the city, which filters out invalid coordinates."""
    rides = make_table_replay_source(spark, tables, RIDE_EVENTS)
    return replay_in_place(stream_ride_cleansing, rides).appended(CLEANSED_SCHEMA)
