"""Alerts for rides that don't end in time.

A ride's START and END are aggregated into one row, kept in streaming state until the START's deadline.
Unlike a join of two deduplicated streams, this needs one shuffle, and duplicates are combined map-side.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.rides import TAXI_ALLOWED_LATENESS, event_time, is_end
from kerbline.functions.times import (
    MICROSECOND,
    SECOND,
    arrived_within,
    elapsed,
    shift_timestamp,
)
from kerbline.plans.rides.cleansing import cleanse_rides
from kerbline.sources.tables import RIDE_EVENTS
from kerbline.streaming.replay import make_table_replay_source, replay
from kerbline.streaming.runs import OutOfOrderError, Run, Sink, run_stream
from kerbline.streaming.sinks import resolve_sink
from kerbline.streaming.steps import MicroBatch, run_micro_batches
from kerbline.streaming.watermarks import apply_watermark

MAX_RIDE_DURATION = timedelta(hours=2)

_START_COLUMNS = (
    "taxi_id",
    "driver_id",
    "start_time",
    "start_lon",
    "start_lat",
    "passenger_cnt",
)
ALERT_SCHEMA = (
    "ride_id bigint, taxi_id bigint, driver_id bigint, start_time timestamp, "
    "start_lon float, start_lat float, passenger_cnt smallint"
)


def long_rides(rides: DataFrame, limit: timedelta = MAX_RIDE_DURATION) -> DataFrame:
    """Return STARTs with no END by their deadline (batch). An END timestamped before its START is on time."""
    return (
        _join_starts_with_ends(rides, limit)
        .filter(~_ended_within(limit))
        .select("ride_id", *_START_COLUMNS)
    )


def timed_out_rides(
    rides: DataFrame, limit: timedelta = MAX_RIDE_DURATION
) -> DataFrame:
    """Return the STARTs that aren't followed by their END in strictly less than ``limit``."""
    deadline = shift_timestamp("start_time", limit)
    ended_in_time = (F.col("ended_at") >= F.col("start_time")) & (
        F.col("ended_at") < deadline
    )
    timed_out = _join_starts_with_ends(rides, limit).filter(
        ~F.coalesce(ended_in_time, F.lit(False))
    )
    return timed_out.select("ride_id", *_START_COLUMNS, deadline.alias("timed_out_at"))


def _to_partial_rides(rides: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Project each event to a partial ride row, with nulls in the other event type's columns."""
    start_columns = (
        F.when(F.col("is_start"), F.col(name)).alias(name) for name in _START_COLUMNS
    )
    return rides.select(
        "ride_id",
        *start_columns,
        F.when(is_end(), F.col("end_time")).alias("ended_at"),
        *extra_columns,
    )


def _ended_within(limit: timedelta, time_column: str = "ended_at") -> Column:
    return F.coalesce(
        F.col(time_column) <= shift_timestamp("start_time", limit), F.lit(False)
    )


def _join_starts_with_ends(rides: DataFrame, limit: timedelta) -> DataFrame:
    """Return one row per START, with ``ended_at`` from its END. Streaming input requires ``watched_from``."""
    group_keys, extra_columns = [F.col("ride_id")], []
    if rides.isStreaming:
        session_end = F.greatest(shift_timestamp("start_time", limit), event_time())
        extra_columns = [
            "watched_from",
            (F.floor(elapsed("watched_from", session_end, SECOND)) + 1).alias(
                "seconds"
            ),
        ]
        group_keys.append(
            F.session_window("watched_from", F.make_interval(secs="seconds"))
        )
    aggregates = (F.max(name).alias(name) for name in (*_START_COLUMNS, "ended_at"))
    return (
        _to_partial_rides(rides, *extra_columns)
        .groupBy(*group_keys)
        .agg(*aggregates)
        .filter(F.isnotnull("start_time"))
    )


def _emit_alerts(
    partial_rides: DataFrame,
    batch: MicroBatch,
    output: str,
    timeout: timedelta,
    ended_in_time: Column,
) -> None:
    """Evict rides once ``clock`` is over ``timeout`` past their START, alerting on those not ended in time.

    An END with no matching START stays in state.
    """
    aggregates = (F.max(name).alias(name) for name in partial_rides.columns[1:])
    rides = batch.reuse(
        batch.with_recalled("open", partial_rides).groupBy("ride_id").agg(*aggregates)
    )
    is_expired = F.isnotnull("start_time") & batch.has_reached(
        "clock", shift_timestamp("start_time", timeout + MICROSECOND)
    )
    batch.emit(
        output,
        rides.filter(is_expired & ~ended_in_time).select("ride_id", *_START_COLUMNS),
    )
    batch.keep("open", rides.filter(~is_expired))


def stream_long_ride_alerts(
    spark: SparkSession,
    rides: str,
    output: str,
    run: Run,
    limit: timedelta = MAX_RIDE_DURATION,
) -> None:
    """Append an alert for each ride that has not ended by its deadline.

    To suppress the alert, an END must also arrive no later than the START's deadline plus the allowed
    lateness; it may arrive any time before the START. Events that arrive, or are delivered, more than
    the allowed lateness after their own deadline are dropped.
    """
    max_arrival_delay = limit + TAXI_ALLOWED_LATENESS
    timeout = max_arrival_delay + run.overlap
    events = _to_partial_rides(
        RIDE_EVENTS.stream(spark, rides, run),
        F.when(is_end(), F.col("arrival_time")).alias("end_arrived_at"),
        F.col("arrival_time").alias("clock"),
        F.when(
            arrived_within("start_time", max_arrival_delay),
            shift_timestamp("start_time", timeout),
        ).alias("counts_until"),
    )

    def process_batch(batch: MicroBatch) -> None:
        on_time_events = batch.rows.filter(
            F.col("counts_until") >= F.greatest("clock", batch.newest_before("clock"))
        )
        ended_in_time = _ended_within(limit) & _ended_within(
            max_arrival_delay, "end_arrived_at"
        )
        _emit_alerts(
            on_time_events.drop("clock", "counts_until"),
            batch,
            output,
            timeout,
            ended_in_time,
        )

    run_micro_batches([events], process_batch, run, clocks=["clock"])


def stream_timed_out_rides(
    spark: SparkSession,
    rides: str,
    output: Sink | str,
    run: Run,
    limit: timedelta = MAX_RIDE_DURATION,
) -> None:
    """Match each START to a subsequent END in event time, and append the STARTs that time out."""
    events = RIDE_EVENTS.stream(spark, rides, run)
    timestamped = events.withColumn(
        "watched_from", F.least("start_time", event_time(), "arrival_time")
    )
    watermarked = apply_watermark(
        timestamped, "watched_from", TAXI_ALLOWED_LATENESS, run
    )
    run_stream(timed_out_rides(watermarked, limit), resolve_sink(output), run)


def stream_city_ride_alerts(
    spark: SparkSession,
    rides: str,
    output: str,
    run: Run,
    limit: timedelta = MAX_RIDE_DURATION,
) -> None:
    """Write long-ride alerts for cleansed events exactly once, across any number of restarts.

    Input must be in event-time order. If an event occurred by its ride's deadline but is delivered
    after the job has passed that deadline, the job fails unless ``run.accept_disorder`` is set.
    """
    timeout = limit + TAXI_ALLOWED_LATENESS + run.overlap
    is_within_deadline = event_time() <= shift_timestamp("start_time", limit)
    events = _to_partial_rides(
        cleanse_rides(RIDE_EVENTS.stream(spark, rides, run)),
        F.least(event_time(), "arrival_time").alias("clock"),
        F.when(is_within_deadline, shift_timestamp("start_time", timeout)).alias(
            "needed_by"
        ),
    )

    def process_batch(batch: MicroBatch) -> None:
        late_events = batch.rows.filter(
            F.col("needed_by") < batch.newest_before("clock")
        )
        if not (run.accept_disorder or late_events.isEmpty()):
            raise OutOfOrderError("event time")
        _emit_alerts(
            batch.rows.drop("clock", "needed_by"),
            batch,
            output,
            timeout,
            _ended_within(limit),
        )

    run_micro_batches([events], process_batch, run, clocks=["clock"])


def long_ride_alerts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rides with no END two hours after their START, for dispatchers to follow up."""
    return replay(
        stream_long_ride_alerts, make_table_replay_source(spark, tables, RIDE_EVENTS)
    ).appended(ALERT_SCHEMA)


def timed_out_rides_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return the STARTs not followed by an END in under two hours, with their timeout timestamp."""
    result = replay(
        stream_timed_out_rides,
        make_table_replay_source(spark, tables, RIDE_EVENTS, event_time()),
    )
    return result.appended(f"{ALERT_SCHEMA}, timed_out_at timestamp")


def resumable_long_ride_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the city rides longer than two hours, from a job that is stopped midway and restarted."""
    rides = make_table_replay_source(spark, tables, RIDE_EVENTS, event_time())
    return replay(stream_city_ride_alerts, rides).appended(ALERT_SCHEMA)


def long_rides_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Return the stored rides that exceeded the limit, taking late-arriving ENDs into account."""
    return long_rides(RIDE_EVENTS.load(spark, tables))
