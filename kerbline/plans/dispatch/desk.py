"""Shared utilities for the request-driven streaming jobs.

Requests are a second file stream, so a running job picks up new ones. Results depend only on event
times and ``issued_at``, never on arrival order: an event or request that arrives after its time has
been processed makes the job recompute that interval. Results are therefore written as a
:mod:`revised output <kerbline.streaming.revised>`. Malformed requests go to ``<output>/quarantine``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.rides import event_time
from kerbline.functions.times import timestamp_from_micros, to_micros
from kerbline.sources.requests import get_malformed_requests
from kerbline.sources.tables import RIDE_EVENTS, TAXI_REQUESTS, Table
from kerbline.streaming.replay import (
    ReplayResult,
    StreamJob,
    make_table_replay_source,
    replay,
)
from kerbline.streaming.runs import END_OF_INPUT_TIME, Run
from kerbline.streaming.steps import MicroBatch, run_micro_batches


@dataclass(frozen=True)
class StepInterval:
    """The event-time interval ``[since, until)`` that a micro-batch processes, in microseconds.

    Earlier batches have processed up to ``answered``. The interval starts there, or at the oldest new
    request or event if that is earlier. ``asked_since`` is where it would start if events were ignored.
    """

    since: int
    asked_since: int
    answered: int
    until: int

    @property
    def is_revision(self) -> bool:
        return self.since < self.answered

    def holds(self, time_col: str) -> Column:
        return (F.col(time_col) >= timestamp_from_micros(self.since)) & (
            F.col(time_col) < timestamp_from_micros(self.until)
        )


def set_malformed_aside(batch: MicroBatch, kind: str, output: str) -> None:
    if batch.control_count:
        batch.emit(f"{output}/quarantine", get_malformed_requests(batch.control, kind))


def read_request_stream(
    spark: SparkSession, requests_path: str, kind: str, run: Run
) -> DataFrame:
    return TAXI_REQUESTS.stream(spark, requests_path, run).filter(F.col("kind") == kind)


def log_and_load_requests(batch: MicroBatch, new_requests: DataFrame) -> DataFrame:
    """Append the new parsed requests to the request log, and return them with all earlier ones."""
    if batch.control_count:
        batch.log("requests", new_requests)
    return batch.reuse(
        new_requests.unionByName(batch.logged("requests", new_requests.schema))
    )


def serve_in_event_time(
    events: DataFrame,
    requests: DataFrame,
    process_interval: Callable[[MicroBatch, StepInterval], None],
    run: Run,
    disorder: timedelta,
) -> None:
    """Call ``process_interval`` with each micro-batch and its ``event_time`` interval.

    Output is delayed by ``disorder`` to wait for late events. This only reduces the number of
    revisions and does not affect the final result.
    """

    def get_watermark(marks: dict[str, int]) -> int:
        return (
            marks["clock"] - to_micros(disorder)
            if "clock" in marks
            else -END_OF_INPUT_TIME
        )

    def get_earliest_time(df: DataFrame, time_col: str, upper_bound: int) -> int:
        if upper_bound == -END_OF_INPUT_TIME:
            return upper_bound
        return df.agg(
            F.least(F.min(F.unix_micros(time_col)), F.lit(upper_bound))
        ).first()[0]

    def process_batch(batch: MicroBatch) -> None:
        (min_event_time, _), (_, max_clock) = (
            batch.spans["event_time"],
            batch.spans["clock"],
        )
        batch.raise_marks({"clock": max_clock})
        batch.rows = batch.rows.drop("clock")
        previous_watermark = get_watermark(batch.marks_before)
        requests_since = get_earliest_time(
            batch.control, "issued_at", previous_watermark
        )
        since = (
            requests_since
            if min_event_time is None
            else min(min_event_time, requests_since)
        )
        until = END_OF_INPUT_TIME if batch.is_last else get_watermark(batch.marks)
        process_interval(
            batch, StepInterval(since, requests_since, previous_watermark, until)
        )

    # Cap at the arrival time so that a producer's clock skew can't advance the watermark early.
    events_with_clock = events.withColumn(
        "clock", F.least("event_time", "arrival_time")
    ).drop("arrival_time")
    spans = {time_col: F.unix_micros(time_col) for time_col in ("event_time", "clock")}
    run_micro_batches(
        [events_with_clock], process_batch, run, control=requests, spans=spans
    )


def replay_requests(
    job: StreamJob,
    spark: SparkSession,
    tables: str,
    ride_order: Column | str | None = None,
    requests: Table = TAXI_REQUESTS,
) -> ReplayResult:
    """Replay the stored ride events (in event-time order by default) and requests through ``job``."""
    rides = make_table_replay_source(
        spark, tables, RIDE_EVENTS, event_time() if ride_order is None else ride_order
    )
    return replay(
        job, rides, make_table_replay_source(spark, tables, requests, "issued_at")
    )
