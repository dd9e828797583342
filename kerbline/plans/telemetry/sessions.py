"""Sessionize each car's readings into driving sessions, split at gaps of more than 15 seconds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.times import (
    SECOND,
    arrived_within,
    format_interval,
    to_micros,
    micros_between,
)
from kerbline.operators.ordered import SlicedKeyOrder, max_aggregate
from kerbline.plans.telemetry.style import (
    CAR_ALLOWED_LATENESS,
    RATED_SEGMENT_SCHEMA,
    STYLES,
    rate_segments,
    select_readings,
    classify_style,
    throttle_stddev,
)
from kerbline.sources.tables import CAR_EVENTS
from kerbline.storage import stored
from kerbline.streaming.replay import make_table_replay_source, replay
from kerbline.streaming.runs import Run, Sink, run_stream
from kerbline.streaming.sinks import resolve_sink
from kerbline.streaming.watermarks import apply_watermark

SESSION_GAP = timedelta(seconds=15)

# Merge sessions within each partition before the shuffle, so a high-volume car shuffles few rows.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def sessions(
    readings: DataFrame, gap: timedelta = SESSION_GAP, fit_on: DataFrame | None = None
) -> DataFrame:
    """Aggregate the output of :func:`select_readings` into one row per session.

    A gap of exactly ``gap`` does not start a new session. Streaming input needs a watermark on
    ``ts``. Batch input uses sliced scans, because a session window would sort a car's entire
    history in one task. ``fit_on`` is a cheaper DataFrame with the same cars and timestamps, used
    to compute the slice boundaries.
    """
    if readings.isStreaming:
        grouped = readings.groupBy(
            "car_id", F.session_window("ts", format_interval(gap))
        )
    else:
        order_cols = [name for name in ("ts", "event_id") if name in readings.columns]
        order = SlicedKeyOrder.fit(
            readings if fit_on is None else fit_on, ["car_id"], order_cols
        )
        is_same_session = micros_between("previous", "ts") <= to_micros(gap)
        session_start = F.when(is_same_session, None).otherwise(F.col("ts"))
        with_previous_ts = order.before(readings, previous=max_aggregate("ts"))
        if order.is_busy is not None:
            # A sliced scan reads its input twice, so materialize it to avoid rerunning the first scan.
            with_previous_ts = stored(with_previous_ts)
        grouped = order.running(
            with_previous_ts, opened=max_aggregate(session_start)
        ).groupBy("car_id", "opened")
    return grouped.agg(
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
        F.count("*").alias("event_count"),
        F.max("speed").alias("top_speed"),
        throttle_stddev().alias("erraticness"),
    )


def build_style_profiles(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute each car's session counts by style, total driving time and maximum speed."""
    deduplicated = select_readings(events, "event_id").distinct()
    style = classify_style(F.col("erraticness"))
    session_seconds = F.sum(micros_between("start_time", "end_time")) / to_micros(
        SECOND
    )
    return (
        sessions(deduplicated, gap, fit_on=events)
        .groupBy("car_id")
        .agg(
            F.sum("event_count").alias("event_count"),
            *(F.count_if(style == name).alias(f"{name}_sessions") for name in STYLES),
            session_seconds.alias("session_seconds"),
            F.max("top_speed").try_cast("int").alias("max_speed"),
        )
    )


def stream_driving_sessions(
    spark: SparkSession,
    cars: str,
    output: Sink | str,
    run: Run,
    gap: timedelta = SESSION_GAP,
) -> None:
    """Append each rated session when it closes. Late readings are dropped."""
    events = apply_watermark(
        CAR_EVENTS.stream(spark, cars, run), "ts", CAR_ALLOWED_LATENESS, run
    )
    on_time = select_readings(events.filter(arrived_within("ts", CAR_ALLOWED_LATENESS)))
    run_stream(
        rate_segments(sessions(on_time, gap)),
        resolve_sink(output),
        run,
        conf=_LOCAL_SESSION_MERGE_CONF,
    )


def driving_sessions_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return each driving session with its maximum speed and driving style."""
    result = replay(
        stream_driving_sessions, make_table_replay_source(spark, tables, CAR_EVENTS)
    )
    return result.appended(RATED_SEGMENT_SCHEMA)


def car_style_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return each car's calm, busy and crazy session counts, driving time and maximum speed."""
    return build_style_profiles(CAR_EVENTS.load(spark, tables))
