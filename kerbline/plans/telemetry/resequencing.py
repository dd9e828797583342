"""Emit each car's out-of-order readings in event-time order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans.telemetry.style import CAR_ALLOWED_LATENESS
from kerbline.sources.tables import CAR_EVENTS
from kerbline.streaming.replay import make_table_replay_source, replay
from kerbline.streaming.runs import Run
from kerbline.streaming.sorting import stream_sorted

SORTED_READING_SCHEMA = (
    "car_id string, seq_no bigint, event_id string, ts timestamp, lon float, lat float, "
    "speed float, throttle float, engine_load float"
)


def stream_sorted_readings(
    spark: SparkSession,
    cars: str,
    output: str,
    run: Run,
    allowance: timedelta = CAR_ALLOWED_LATENESS,
) -> None:
    """Append each car's readings in event-time order, numbered from 1. Late readings are dropped."""
    events = CAR_EVENTS.stream(spark, cars, run)
    stream_sorted(events, ["car_id"], allowance, output, run, may_repeat=True)


def car_event_sort_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return each car's readings numbered by event time, dropping those 30 seconds or more out of order."""
    result = replay(
        stream_sorted_readings, make_table_replay_source(spark, tables, CAR_EVENTS)
    )
    return result.appended(SORTED_READING_SCHEMA)
