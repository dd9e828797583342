"""Driving segments: periods of car movement, each closed by a stop.

A reading with speed 0 is a stop. Stops, and readings with the same timestamp as a stop, belong to
no segment. Gaps between readings don't split a segment.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.frames import union_all_columns
from kerbline.functions.times import arrived_within
from kerbline.operators.copies import COPIES_COLUMN, count_copies
from kerbline.operators.ordered import SlicedKeyOrder, max_aggregate
from kerbline.plans.telemetry.style import (
    CAR_ALLOWED_LATENESS,
    RATED_SEGMENT_SCHEMA,
    rate_segments,
    select_readings,
)
from kerbline.sources.tables import CAR_EVENTS
from kerbline.streaming.replay import make_table_replay_source, replay
from kerbline.streaming.runs import Run
from kerbline.streaming.steps import ReorderBuffer, MicroBatch, run_micro_batches

# Per-segment state. ``after_stop`` is the preceding stop's timestamp, or null for a car's first segment.
_SEGMENT_STATE_SCHEMA = (
    "car_id string, after_stop timestamp, is_closed boolean, start_time timestamp, "
    "event_count bigint, top_speed double, mean double, variance double, low double, high double"
)


def aggregate_segments(
    counted_readings: DataFrame,
    open_segments: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Aggregate readings between stops, weighted by ``copies``, continuing each car's open segment.

    Every car has exactly one open segment, and segments may be empty.
    """
    readings = counted_readings.withColumn("is_moving", F.col("speed") != 0)
    order = SlicedKeyOrder.fit(
        readings, ["car_id"], ["ts", "is_moving", "speed", "throttle"], row_count
    )
    if open_segments is not None:
        last_stops = open_segments.filter(F.isnotnull("after_stop")).select(
            "car_id", F.col("after_stop").alias("ts"), F.lit(False).alias("is_moving")
        )
        readings = union_all_columns(readings, last_stops)
    is_moving, ts = F.col("is_moving"), F.col("ts")
    with_last_stop = order.before(
        readings, last_stop=max_aggregate(F.when(~is_moving, ts))
    ).filter(F.isnotnull(COPIES_COLUMN) & ~ts.eqNullSafe(F.col("last_stop")))

    # A stop closes the current segment and opens the next one.
    current_segment = F.struct(
        F.col("last_stop").alias("after_stop"), (~is_moving).alias("closes")
    )
    next_segment = F.struct(ts.alias("after_stop"), F.lit(False).alias("closes"))
    segment_assignments = F.when(is_moving, F.array(current_segment)).otherwise(
        F.array(current_segment, next_segment)
    )
    throttle = F.when(is_moving, F.col("throttle"))
    partial_aggs = (
        with_last_stop.select("*", F.inline(segment_assignments))
        .groupBy("car_id", "after_stop", COPIES_COLUMN)
        .agg(
            F.max("closes").alias("is_closed"),
            F.min(F.when(is_moving, ts)).alias("start_time"),
            (F.count(throttle) * F.col(COPIES_COLUMN)).alias("event_count"),
            F.max(F.when(is_moving, F.col("speed"))).alias("top_speed"),
            F.avg(throttle).alias("mean"),
            F.var_pop(throttle).alias("variance"),
            F.min(throttle).alias("low"),
            F.max(throttle).alias("high"),
        )
        .drop(COPIES_COLUMN)
    )
    return _merge_partial_aggregates(
        partial_aggs
        if open_segments is None
        else partial_aggs.unionByName(open_segments)
    )


def _merge_partial_aggregates(partial_aggs: DataFrame) -> DataFrame:
    """Merge each segment's few partial aggregates: one per ``copies`` value, plus any prior state."""
    segment_window = Window.partitionBy("car_id", "after_stop")
    weight = F.col("event_count")
    weighted_mean = F.try_divide(
        F.sum(weight * F.col("mean")).over(segment_window),
        F.sum(weight).over(segment_window),
    )
    mean_squared_deviation = F.col("variance") + F.pow(
        F.col("mean") - F.col("overall"), 2
    )
    return (
        partial_aggs.withColumn("overall", weighted_mean)
        .groupBy("car_id", "after_stop")
        .agg(
            F.max("is_closed").alias("is_closed"),
            F.min("start_time").alias("start_time"),
            F.sum(weight).alias("event_count"),
            F.max("top_speed").alias("top_speed"),
            F.max("overall").alias("mean"),
            F.try_divide(F.sum(weight * mean_squared_deviation), F.sum(weight)).alias(
                "variance"
            ),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )


def get_closed_segments(segments: DataFrame, from_stop: bool = False) -> DataFrame:
    """Rate the non-empty segments that ended at a stop. With ``from_stop``, they must also start at one."""
    closed_segments = segments.filter(F.col("is_closed") & (F.col("event_count") > 0))
    if from_stop:
        closed_segments = closed_segments.filter(F.isnotnull("after_stop"))
    throttle_stddev = F.when(
        F.col("low") < F.col("high"), F.sqrt("variance")
    ).otherwise(0.0)
    return rate_segments(closed_segments.withColumn("erraticness", throttle_stddev))


def compute_driving_segments(events: DataFrame, from_stop: bool = False) -> DataFrame:
    """Compute rated segments from a table of readings (batch). Duplicate readings are counted."""
    return get_closed_segments(
        aggregate_segments(count_copies(select_readings(events))), from_stop
    )


def stream_driving_segments(
    spark: SparkSession, cars: str, output: str, run: Run, from_stop: bool = False
) -> None:
    """Append each rated segment once its closing stop is final. Late readings are dropped.

    Segment state between micro-batches is one summary row per car, however long it has been moving.
    """

    def process_batch(batch: MicroBatch) -> None:
        segments = batch.reuse(
            aggregate_segments(
                batch.rows, batch.recall("open", _SEGMENT_STATE_SCHEMA), batch.row_count
            )
        )
        batch.keep("open", segments.filter(~F.col("is_closed")))
        batch.emit(output, get_closed_segments(segments, from_stop))

    events = select_readings(CAR_EVENTS.stream(spark, cars, run), "arrival_time")
    reorder_buffer = ReorderBuffer(
        "ts",
        CAR_ALLOWED_LATENESS,
        "arrival_time",
        only=arrived_within("ts", CAR_ALLOWED_LATENESS),
    )
    run_micro_batches([events], process_batch, run, reorder_buffer, count_copies)


def driving_segments_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return each driving segment that ends at a stop, with its top speed and driving style."""
    result = replay(
        stream_driving_segments, make_table_replay_source(spark, tables, CAR_EVENTS)
    )
    return result.appended(RATED_SEGMENT_SCHEMA)


def stop_to_stop_segments_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return each driving segment between consecutive stops, with its top speed and driving style."""
    job = partial(stream_driving_segments, from_stop=True)
    return replay(job, make_table_replay_source(spark, tables, CAR_EVENTS)).appended(
        RATED_SEGMENT_SCHEMA
    )


def driving_segments_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Return the driving segments for the full stored history, including late readings."""
    return compute_driving_segments(CAR_EVENTS.load(spark, tables))
