"""Sort an out-of-order stream globally by event time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.frames import union_all_columns
from kerbline.functions.times import SECOND
from kerbline.sources.tables import USER_EVENTS
from kerbline.streaming.replay import make_table_replay_source, replay
from kerbline.streaming.runs import Run
from kerbline.streaming.sorting import stream_sorted

SORTED_EVENT_SCHEMA = "event_id bigint, ts timestamp, seq_no bigint"


def stream_sorted_events(
    spark: SparkSession,
    events: str,
    output: str,
    run: Run,
    allowance: timedelta = SECOND,
) -> None:
    """Append events in event-time order with sequence numbers from 1. Late events are dropped."""
    stream_sorted(USER_EVENTS.stream(spark, events, run), [], allowance, output, run)


def stream_sorted_and_late_events(
    spark: SparkSession,
    events: str,
    output: str,
    run: Run,
    allowance: timedelta = SECOND / 2,
) -> None:
    """Append sorted events to ``<output>/sorted``, and late events to ``<output>/late``."""
    stream = USER_EVENTS.stream(spark, events, run)
    stream_sorted(
        stream, [], allowance, f"{output}/sorted", run, late_output=f"{output}/late"
    )


def event_time_sort_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number user events in event-time order, dropping those out of order by a second or more."""
    result = replay(
        stream_sorted_events, make_table_replay_source(spark, tables_dir, USER_EVENTS)
    )
    return result.appended(SORTED_EVENT_SCHEMA)


def sort_with_late_output_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number user events in event-time order, or mark them late if out of order by 500 ms or more."""
    result = replay(
        stream_sorted_and_late_events,
        make_table_replay_source(spark, tables_dir, USER_EVENTS),
    )
    on_time_df = result.appended(SORTED_EVENT_SCHEMA, "sorted").withColumn(
        "status", F.lit("ON_TIME")
    )
    late_df = result.appended("event_id bigint, ts timestamp", "late").withColumn(
        "status", F.lit("LATE")
    )
    return union_all_columns(on_time_df, late_df).select(
        "event_id", "ts", "status", "seq_no"
    )
