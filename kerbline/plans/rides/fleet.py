"""Fleet status and utilization: each taxi's latest event, its idle gaps, and the load per minute."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.geo import Point, in_city, planar_km
from kerbline.functions.rides import START_POINT, event_point, event_time, is_end
from kerbline.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    elapsed,
    floor_div,
    to_micros,
    micros_between,
)
from kerbline.operators.ordered import SlicedKeyOrder, nearest_non_null
from kerbline.plans.rides.cleansing import get_finished_rides
from kerbline.sources.tables import RIDE_EVENTS
from kerbline.streaming.replay import make_table_replay_source, replay
from kerbline.streaming.runs import Run, run_stream
from kerbline.streaming.upserts import UpsertTable, merge_sink

FLEET_STATUS_SCHEMA = (
    "taxi_id bigint, ride_id bigint, is_start boolean, event_time timestamp, "
    "lon float, lat float, passenger_cnt smallint, driver_id bigint"
)


def latest_per_taxi(events: DataFrame) -> DataFrame:
    """Return each taxi's latest row by ``event_time``. Ties prefer the END, then the higher ride id."""
    sort_key = F.struct("event_time", is_end().alias("is_end"), "ride_id")
    latest = F.max_by(F.struct(*events.columns), sort_key).alias("latest")
    return events.groupBy("taxi_id").agg(latest).select("latest.*")


def compute_idle_gaps(rides: DataFrame) -> DataFrame:
    """Compute the idle time and empty distance between each taxi's consecutive rides."""
    order = SlicedKeyOrder.fit(rides, ["taxi_id"], ["start_time", "ride_id"])
    ride_details = F.struct("ride_id", "driver_id", "end_time", "end_lon", "end_lat")
    with_previous = order.before(
        get_finished_rides(rides, "taxi_id"), previous=nearest_non_null(ride_details)
    )
    previous_dropoff = Point("previous.end_lon", "previous.end_lat")
    empty_km = F.when(
        in_city(previous_dropoff) & in_city(START_POINT),
        planar_km(previous_dropoff, START_POINT),
    )
    return with_previous.filter(F.isnotnull("previous")).select(
        "ride_id",
        "taxi_id",
        F.col("previous.ride_id").alias("previous_ride_id"),
        elapsed("previous.end_time", "start_time", SECOND).alias("idle_seconds"),
        (F.col("previous.driver_id") != F.col("driver_id")).alias("driver_changed"),
        empty_km.alias("empty_km"),
    )


def compute_load_per_minute(
    rides: DataFrame, max_duration: timedelta = DAY
) -> DataFrame:
    """Count rides in progress and passengers on board at each minute boundary.

    Rides longer than ``max_duration`` are dropped as invalid. Rides that span the same minutes are
    pre-aggregated, so only those totals are exploded into per-minute rows.
    """

    def ceil_epoch_minute(time_column: str) -> Column:
        return -floor_div(-F.unix_micros(time_column), to_micros(MINUTE))

    valid_rides = rides.filter(
        micros_between("start_time", "end_time").between(1, to_micros(max_duration))
    )
    spans = (
        get_finished_rides(valid_rides)
        .groupBy(
            ceil_epoch_minute("start_time").alias("first"),
            (ceil_epoch_minute("end_time") - 1).alias("last"),
        )
        .agg(F.count("*").alias("rides"), F.sum("passenger_cnt").alias("aboard"))
        .filter(F.col("first") <= F.col("last"))
    )
    return (
        spans.withColumn("minute", F.explode(F.sequence("first", "last")))
        .groupBy(
            F.timestamp_micros(F.col("minute") * to_micros(MINUTE)).alias("at_time")
        )
        .agg(F.sum("rides").alias("ride_count"), F.sum("aboard").alias("passengers"))
    )


def stream_fleet_status(spark: SparkSession, rides: str, output: str, run: Run) -> None:
    """Upsert the ride stream into a table that holds each taxi's latest event."""
    location = event_point()
    events = RIDE_EVENTS.stream(spark, rides, run).select(
        "taxi_id",
        "ride_id",
        "is_start",
        event_time().alias("event_time"),
        location.lon.alias("lon"),
        location.lat.alias("lat"),
        "passenger_cnt",
        "driver_id",
    )
    status_table = UpsertTable(output, ["taxi_id"])
    run_stream(
        events,
        merge_sink(lambda batch: status_table.absorb(batch, latest_per_taxi)),
        run,
    )


def latest_taxi_event_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Return each taxi's last location and occupancy, from a table upserted on every micro-batch."""
    rides = make_table_replay_source(spark, tables, RIDE_EVENTS)
    return replay(stream_fleet_status, rides, at_least=3).upserted(FLEET_STATUS_SCHEMA)


def taxi_idle_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return each taxi's idle time and empty distance before a ride, to measure deadheading."""
    return compute_idle_gaps(RIDE_EVENTS.load(spark, tables))


def rides_in_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ride and passenger counts at each minute boundary covered by the stored rides."""
    return compute_load_per_minute(RIDE_EVENTS.load(spark, tables))
