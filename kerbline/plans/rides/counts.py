"""Ride event counts per driver, and approximate counts of active taxis and drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.rides import is_end
from kerbline.operators.copies import COPIES_COLUMN, count_copies, number_rows
from kerbline.operators.ordered import SlicedKeyOrder
from kerbline.plans.rides.cleansing import read_on_time_ride_stream
from kerbline.sources.tables import RIDE_EVENTS
from kerbline.streaming.replay import make_table_replay_source, replay
from kerbline.streaming.runs import Run, Sink, run_stream
from kerbline.streaming.sinks import resolve_sink
from kerbline.streaming.steps import ARRIVAL_ORDER, MicroBatch, run_micro_batches
from kerbline.streaming.upserts import upsert_sink

# HyperLogLog with 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
SKETCH_LG_K = 14

# Lets a task hold a week of windows (at most 64 MB) before Spark falls back to sort-based aggregation.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"
}

DRIVER_COUNT_SCHEMA = "driver_id bigint, event_count bigint"
RUNNING_COUNT_SCHEMA = (
    "driver_id bigint, running_count bigint, ride_id bigint, is_start boolean, "
    "arrival_time timestamp"
)

_COUNTED_COLUMNS = ("driver_id", "ride_id", "is_start", "arrival_time")


def count_driver_events(rides: DataFrame) -> DataFrame:
    """Count events per driver. A finished ride counts twice, once for its START and once for its END."""
    return rides.groupBy("driver_id").agg(F.count("*").alias("event_count"))


def with_running_counts(
    rides: DataFrame, previous_counts: DataFrame | None = None
) -> DataFrame:
    """Return each event with its driver's running event count, in arrival order.

    ``previous_counts`` holds per-driver counts of earlier events, from :func:`count_driver_events`.
    """
    events = rides.select(*_COUNTED_COLUMNS, is_end().alias("is_end"))
    order = SlicedKeyOrder.fit(
        events, ["driver_id"], ["arrival_time", "ride_id", "is_end"]
    )
    offsets = (
        None
        if previous_counts is None
        else previous_counts.withColumnRenamed("event_count", COPIES_COLUMN)
    )
    return number_rows(count_copies(events), order, "running_count", offsets).select(
        "driver_id", "running_count", "ride_id", "is_start", "arrival_time"
    )


def estimate_active_fleet(events: DataFrame) -> DataFrame:
    """Estimate distinct taxis and drivers per 15-minute window, sliding every 5 minutes."""
    taxi_estimate, driver_estimate = (
        F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_LG_K))
        for column in ("taxi_id", "driver_id")
    )
    return (
        events.groupBy(F.window("event_time", "15 minutes", "5 minutes"))
        .agg(
            taxi_estimate.alias("taxi_estimate"),
            driver_estimate.alias("driver_estimate"),
        )
        .select(
            F.col("window.end").alias("window_end"), "taxi_estimate", "driver_estimate"
        )
    )


def stream_driver_event_counts(
    spark: SparkSession, rides: str, output: str, run: Run
) -> None:
    """Upsert each driver's event count into the output table."""
    counts = count_driver_events(RIDE_EVENTS.stream(spark, rides, run))
    run_stream(counts, upsert_sink(output, ["driver_id"]), run, "update")


def stream_running_counts(
    spark: SparkSession, rides: str, output: str, run: Run
) -> None:
    """Append every ride event with its driver's running count, in arrival order.

    An event delivered out of order, such as a replay, is assigned its driver's next count.
    """

    def process_batch(batch: MicroBatch) -> None:
        previous_counts = batch.recall("counted", DRIVER_COUNT_SCHEMA)
        batch.emit(output, with_running_counts(batch.rows, previous_counts))
        combined_counts = previous_counts.union(count_driver_events(batch.rows))
        batch.keep(
            "counted",
            combined_counts.groupBy("driver_id").agg(
                F.sum("event_count").alias("event_count")
            ),
        )

    events = RIDE_EVENTS.stream(spark, rides, run).select(*_COUNTED_COLUMNS)
    run_micro_batches([events], process_batch, run, ARRIVAL_ORDER)


def stream_active_fleet(
    spark: SparkSession, rides: str, output: Sink | str, run: Run
) -> None:
    """Append the estimated numbers of active taxis and drivers as each window closes."""
    estimates = estimate_active_fleet(read_on_time_ride_stream(spark, rides, run))
    run_stream(estimates, resolve_sink(output), run, conf=_SKETCH_AGGREGATION_CONF)


def driver_event_counts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return each driver's total START and END count, from a table upserted on every micro-batch."""
    result = replay(
        stream_driver_event_counts, make_table_replay_source(spark, tables, RIDE_EVENTS)
    )
    return result.upserted(DRIVER_COUNT_SCHEMA)


def running_driver_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return every stored ride event with its driver's running count."""
    return with_running_counts(RIDE_EVENTS.load(spark, tables))


def running_driver_counts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return every ride event with its driver's running count, as emitted by the streaming job."""
    return replay(
        stream_running_counts, make_table_replay_source(spark, tables, RIDE_EVENTS)
    ).appended(RUNNING_COUNT_SCHEMA)


def approx_active_taxis_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate counts of active taxis and drivers per 15-minute sliding window."""
    result = replay(
        stream_active_fleet, make_table_replay_source(spark, tables, RIDE_EVENTS)
    )
    return result.appended(
        "window_end timestamp, taxi_estimate bigint, driver_estimate bigint"
    )
