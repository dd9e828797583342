"""Event counts in one-second tumbling windows, with late-event metrics and diagnostics.

A window closes as soon as an event at or after its end has arrived, from any user or source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.times import MILLISECOND, SECOND, elapsed, period_end
from kerbline.operators.lateness import (
    arrival_order,
    is_late_for_window,
    with_max_event_time,
)
from kerbline.sources.tables import QUEUED_TABLES, USER_EVENTS
from kerbline.streaming.replay import make_table_replay_source, replay
from kerbline.streaming.runs import Run
from kerbline.streaming.sorting import run_micro_batches_with_clock
from kerbline.streaming.steps import MicroBatch

CANDIDATE_DELAYS_MS = (0, 200, 500, 1000, 5000)
QUANTILES = (0.5, 0.9, 0.99, 0.999)

# The quantile sketch's relative rank error is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000


def count_on_time_events(events: DataFrame, size: timedelta = SECOND) -> DataFrame:
    """Compute ``event_count`` per user and window in batch mode, excluding late events."""
    on_time_df = _select_on_time_by_user(
        with_max_event_time(events, arrival_order(events)), size
    )
    return on_time_df.groupBy(*on_time_df.columns).agg(
        F.count("*").alias("event_count")
    )


def count_late_events(events: DataFrame, size: timedelta = SECOND) -> DataFrame:
    """Count events that missed their window as ``late_count`` per arrival-time window, in batch mode."""
    late_df = _select_late_by_arrival(
        with_max_event_time(events, arrival_order(events)), size
    )
    return late_df.groupBy(*late_df.columns).agg(F.count("*").alias("late_count"))


def _select_on_time_by_user(events: DataFrame, size: timedelta) -> DataFrame:
    return events.filter(~is_late_for_window(size)).select(
        "user_id", period_end("ts", size).alias("window_end")
    )


def _select_late_by_arrival(events: DataFrame, size: timedelta) -> DataFrame:
    window_end = period_end("arrival_time", size).alias("arrival_window_end")
    return events.filter(is_late_for_window(size)).select(window_end)


def count_late_by_partition(
    events: DataFrame,
    delays_ms: Sequence[int] = CANDIDATE_DELAYS_MS,
    size: timedelta = SECOND,
) -> DataFrame:
    """Count late rows per source partition and delay, under global and per-partition watermarks.

    A gap between the two counts means that other partitions run ahead; a longer delay or per-partition
    watermarks would help. Rows late under their own partition's watermark were out of order at the source.
    """
    row_count = events.count()
    global_order = arrival_order(events, row_count=row_count)
    partition_order = arrival_order(events, ["source_partition"], row_count)
    with_max_times_df = with_max_event_time(
        with_max_event_time(events, global_order, "shared"), partition_order, "own"
    )

    def build_delay_stats(delay_ms: int) -> Column:
        late_counts = (
            F.count_if(
                is_late_for_window(size, delay_ms * MILLISECOND, max_time_column)
            ).alias(f"late_{max_time_column}")
            for max_time_column in ("shared", "own")
        )
        return F.struct(
            F.lit(delay_ms).alias("delay_ms"),
            F.count("*").alias("event_count"),
            *late_counts,
        )

    stats_df = with_max_times_df.groupBy("source_partition").agg(
        F.array(*map(build_delay_stats, delays_ms)).alias("trials")
    )
    return stats_df.select("source_partition", F.inline("trials"))


def estimate_delay_quantiles(
    streams: Mapping[str, tuple[DataFrame, Column | str]],
    quantiles: Sequence[float] = QUANTILES,
) -> DataFrame:
    """Estimate arrival delay quantiles per table, given a mapping of name to (DataFrame, event time)."""
    delays_df = reduce(
        DataFrame.union,
        (
            df.select(
                F.lit(name).alias("source_table"),
                elapsed(event_time, "arrival_time", MILLISECOND).alias("delay"),
            )
            for name, (df, event_time) in streams.items()
        ),
    )
    quantiles_df = delays_df.groupBy("source_table").agg(
        F.lit(list(quantiles)).alias("quantile"),
        F.count("*").alias("row_count"),
        F.percentile_approx("delay", list(quantiles), QUANTILE_ACCURACY).alias(
            "delay_ms"
        ),
    )
    exploded_df = quantiles_df.select(
        "source_table", "row_count", F.inline(F.arrays_zip("quantile", "delay_ms"))
    )
    return exploded_df.select(*quantiles_df.columns)


def _emit_closed_window_counts(
    batch: MicroBatch,
    df: DataFrame,
    time_column: str,
    window_end_column: str,
    count_column: str,
    output: str,
) -> None:
    """Count rows grouped by all columns, and emit the windows whose end ``time_column`` has reached."""
    partial_counts = batch.with_recalled(
        "open", df.withColumn(count_column, F.lit(1).cast("bigint"))
    )
    is_closed = batch.has_reached(time_column, F.col(window_end_column))
    open_counts, closed_counts = (
        partial_counts.filter(condition)
        .groupBy(*df.columns)
        .agg(F.sum(count_column).alias(count_column))
        for condition in (~is_closed, is_closed)
    )
    batch.keep("open", open_counts)
    batch.emit(output, closed_counts)


def stream_on_time_counts(
    spark: SparkSession, events: str, output: str, run: Run, size: timedelta = SECOND
) -> None:
    """Append counts per user and window to ``<output>/counts``, and late events to ``<output>/late``."""

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        batch_df = batch.reuse(batch_df)
        batch.emit(f"{output}/late", batch_df.filter(is_late_for_window(size)))
        on_time_df = _select_on_time_by_user(batch_df, size)
        _emit_closed_window_counts(
            batch, on_time_df, "ts", "window_end", "event_count", f"{output}/counts"
        )

    run_micro_batches_with_clock(
        USER_EVENTS.stream(spark, events, run), process_batch, run
    )


def stream_late_counts(
    spark: SparkSession, events: str, output: str, run: Run, size: timedelta = SECOND
) -> None:
    """Append the number of events that missed their event-time window, per arrival-time window.

    Events delivered after their arrival window was emitted add another row for it; sum those rows.
    """

    def process_batch(batch: MicroBatch, batch_df: DataFrame) -> None:
        late_df = _select_late_by_arrival(batch_df, size)
        _emit_closed_window_counts(
            batch, late_df, "arrival_time", "arrival_window_end", "late_count", output
        )

    timestamps_df = USER_EVENTS.stream(spark, events, run).select(
        "event_id", "ts", "arrival_time"
    )
    run_micro_batches_with_clock(timestamps_df, process_batch, run)


def on_time_user_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each user's events per second, excluding those that arrived after their window closed."""
    result = replay(
        stream_on_time_counts, make_table_replay_source(spark, tables_dir, USER_EVENTS)
    )
    return result.appended(
        "user_id string, window_end timestamp, event_count bigint", "counts"
    )


def late_event_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count late user events per second of arrival time, to monitor data loss."""
    result = replay(
        stream_late_counts, make_table_replay_source(spark, tables_dir, USER_EVENTS)
    )
    return result.appended("arrival_window_end timestamp, late_count bigint")


def lateness_by_source_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the stored user events that each source partition would drop at each candidate delay."""
    return count_late_by_partition(USER_EVENTS.load(spark, tables_dir))


def approx_arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles for all stored streams, to tune each job's allowed lateness."""
    streams = {
        table.name: (table.load(spark, tables_dir), F.expr(table.event_time))
        for table in QUEUED_TABLES
    }
    return estimate_delay_quantiles(streams)
