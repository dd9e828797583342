"""Join each ride's START event to its fare, with either an unbounded or a bounded wait.

Both streams are unioned and aggregated into one row per ride, with separate columns for each side.
Unlike in a stream-stream join, duplicates are merged before the shuffle and can't fan out.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.frames import union_all_columns
from kerbline.functions.rides import TAXI_ALLOWED_LATENESS
from kerbline.functions.times import (
    SECOND,
    arrived_within,
    format_interval,
    to_micros,
    micros_between,
    shift_timestamp,
)
from kerbline.plans.rides.cleansing import filter_start_events
from kerbline.sources.feeds import AMOUNTS, COORDINATES
from kerbline.sources.tables import FARE_EVENTS, RIDE_EVENTS, write_table
from kerbline.storage import HadoopPath
from kerbline.streaming.carryover import read_latest_state
from kerbline.streaming.replay import (
    ReplayResult,
    StreamJob,
    make_table_replay_source,
    replay,
)
from kerbline.streaming.runs import Run, run_stream
from kerbline.streaming.sinks import parquet_sink
from kerbline.streaming.steps import MicroBatch, run_micro_batches
from kerbline.streaming.watermarks import apply_watermark

PAIR_SCHEMA = (
    "ride_id bigint, taxi_id bigint, driver_id bigint, start_time timestamp, start_lon float, "
    "start_lat float, end_lon float, end_lat float, passenger_cnt smallint, fare_time timestamp, "
    "payment_type string, tip decimal(12,2), tolls decimal(12,2), total_fare decimal(12,2)"
)
RECONCILED_SCHEMA = (
    "ride_id bigint, status string, driver_id bigint, ride_time timestamp, fare_time timestamp, "
    "total_fare decimal(12,2)"
)

_SHARED_COLUMNS = ("taxi_id", "driver_id", "start_time")


def join_rides_with_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Return one row per ride that has both a START event and a fare, in batch mode."""
    return _pairs(_merge_sides(union_all_columns(*_build_join_sides(rides, fares))))


def _build_join_sides(rides: DataFrame, fares: DataFrame) -> list[DataFrame]:
    ride = F.struct(*_SHARED_COLUMNS, *COORDINATES, "passenger_cnt").alias("ride")
    fare = F.struct(*_SHARED_COLUMNS, "payment_type", *AMOUNTS).alias("fare")
    return [
        filter_start_events(rides).select("ride_id", ride),
        fares.select("ride_id", fare),
    ]


def _merge_sides(unioned_df: DataFrame) -> DataFrame:
    """Merge both sides into one row per ride. Duplicates are identical, so any non-null value will do."""
    return unioned_df.groupBy("ride_id").agg(
        *(F.first(side, True).alias(side) for side in ("ride", "fare"))
    )


def _pairs(merged_df: DataFrame) -> DataFrame:
    return merged_df.filter(F.isnotnull("ride") & F.isnotnull("fare")).select(
        "ride_id",
        "ride.*",
        F.col("fare.start_time").alias("fare_time"),
        *(f"fare.{name}" for name in ("payment_type", *AMOUNTS)),
    )


def read_unmatched_from_checkpoint(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the unmatched START events and fares using only a pairing job's checkpoint."""
    ride, fare = F.col("ride"), F.col("fare")
    return read_latest_state(HadoopPath(spark, checkpoint), "unpaired").select(
        "ride_id",
        F.when(fare.isNull(), "ride").otherwise("fare").alias("waiting"),
        *(F.coalesce(ride[name], fare[name]).alias(name) for name in _SHARED_COLUMNS),
        fare["total_fare"].alias("total_fare"),
    )


def reconcile_fares(
    start_events: DataFrame,
    fares: DataFrame,
    tolerance: timedelta = TAXI_ALLOWED_LATENESS,
) -> DataFrame:
    """Report every START event and every fare exactly once, as matched or unmatched.

    They match if both arrived within the allowed lateness and their event times differ by at most
    ``tolerance``. Streaming inputs must come from :func:`waiting_from`.
    """
    on_time = arrived_within("start_time", TAXI_ALLOWED_LATENESS).alias("on_time")
    watermark_columns = ["waiting_from"] if start_events.isStreaming else []

    def select_side(df: DataFrame, prefix: str, *extra_columns: str) -> DataFrame:
        prefixed_columns = (
            F.col("driver_id").alias(f"{prefix}_driver"),
            F.col("start_time").alias(f"{prefix}_time"),
        )
        return df.select(
            "ride_id", *watermark_columns, on_time, *prefixed_columns, *extra_columns
        )

    unioned_df = union_all_columns(
        select_side(start_events, "ride"), select_side(fares, "fare", "total_fare")
    )
    session_windows = [
        F.session_window(column, format_interval(tolerance + SECOND))
        for column in watermark_columns
    ]
    value_columns = (
        "ride_driver",
        "ride_time",
        "fare_driver",
        "fare_time",
        "total_fare",
    )
    merged_df = unioned_df.groupBy("ride_id", *session_windows).agg(
        F.bool_and("on_time").alias("on_time"),
        *(F.max(name).alias(name) for name in value_columns),
    )

    is_within_tolerance = F.abs(micros_between("ride_time", "fare_time")) <= to_micros(
        tolerance
    )
    unmatched_statuses = (
        F.when(F.isnotnull(f"{side}_time"), f"unmatched_{side}")
        for side in ("ride", "fare")
    )
    statuses = F.when(
        F.col("on_time") & is_within_tolerance, F.array(F.lit("matched"))
    ).otherwise(F.array_compact(F.array(*unmatched_statuses)))
    has_ride = F.col("status") != "unmatched_fare"
    has_fare = F.col("status") != "unmatched_ride"
    return merged_df.withColumn("status", F.explode(statuses)).select(
        "ride_id",
        "status",
        F.when(has_ride, F.col("ride_driver"))
        .otherwise(F.col("fare_driver"))
        .alias("driver_id"),
        F.when(has_ride, F.col("ride_time")).alias("ride_time"),
        *(
            F.when(has_fare, F.col(name)).alias(name)
            for name in ("fare_time", "total_fare")
        ),
    )


def waiting_from(stream: DataFrame, run: Run) -> DataFrame:
    """Add the watermarked ``waiting_from`` column, the time at which a row starts waiting for a match.

    For a late row it is based on the arrival time, so the row is reported rather than dropped by Spark.
    """
    wait_start = F.greatest(
        "start_time", shift_timestamp("arrival_time", -TAXI_ALLOWED_LATENESS)
    )
    return apply_watermark(
        stream.withColumn("waiting_from", wait_start),
        "waiting_from",
        TAXI_ALLOWED_LATENESS,
        run,
    )


def stream_rides_with_fares(
    spark: SparkSession, rides: str, fares: str, output: str, run: Run
) -> None:
    """Append each ride with its fare as soon as both have arrived. Unmatched rows never expire.

    Only unmatched rows are kept in state. The ids of matched rides are logged to detect later
    duplicates, and each micro-batch reads only the part of that log within its own id range.
    """

    def process_batch(batch: MicroBatch) -> None:
        min_ride_id, max_ride_id = batch.spans["ride_id"]
        matched_ids = batch.logged("paired", "ride_id bigint").filter(
            F.col("ride_id").between(min_ride_id, max_ride_id)
        )
        merged_df = _merge_sides(batch.with_recalled("unpaired", batch.rows))
        candidates_df = batch.reuse(merged_df.join(matched_ids, "ride_id", "left_anti"))
        batch.emit(output, _pairs(candidates_df))
        batch.log("paired", _pairs(candidates_df).select("ride_id"))
        batch.keep(
            "unpaired",
            candidates_df.filter(F.isnull("ride") | F.isnull("fare")),
            even_if_last=True,
        )

    join_sides = _build_join_sides(
        RIDE_EVENTS.stream(spark, rides, run), FARE_EVENTS.stream(spark, fares, run)
    )
    run_micro_batches(
        join_sides, process_batch, run, spans={"ride_id": F.col("ride_id")}
    )


def stream_fare_reconciliation(
    spark: SparkSession,
    rides: str,
    fares: str,
    output: str,
    run: Run,
    tolerance: timedelta = TAXI_ALLOWED_LATENESS,
    hold_out_every: int | None = None,
) -> None:
    """Write matches, unmatched rides and unmatched fares, partitioned by ``status``."""
    start_events = filter_start_events(
        waiting_from(RIDE_EVENTS.stream(spark, rides, run), run), hold_out_every
    )
    fare_events = waiting_from(FARE_EVENTS.stream(spark, fares, run), run)
    run_stream(
        reconcile_fares(start_events, fare_events, tolerance),
        parquet_sink(output, ["status"]),
        run,
    )


def run_pending_pairs(
    spark: SparkSession, pairing_checkpoint: str, output: str
) -> DataFrame:
    """Write the rides and fares that are still unmatched in a stopped pairing job's checkpoint."""
    return write_table(
        read_unmatched_from_checkpoint(spark, pairing_checkpoint), output
    )


def _replay_rides_and_fares(
    job: StreamJob, spark: SparkSession, tables_dir: str
) -> ReplayResult:
    ride_source, fare_source = (
        make_table_replay_source(spark, tables_dir, table)
        for table in (RIDE_EVENTS, FARE_EVENTS)
    )
    return replay(job, ride_source, fare_source)


def rides_with_fares_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join every started ride to its fare, regardless of the gap between their arrival times."""
    return _replay_rides_and_fares(stream_rides_with_fares, spark, tables_dir).appended(
        PAIR_SCHEMA
    )


def pending_pairs_from_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the unmatched rows left in the checkpoint after joining the stored ride events and fares."""
    return read_unmatched_from_checkpoint(
        spark,
        _replay_rides_and_fares(stream_rides_with_fares, spark, tables_dir).checkpoint,
    )


def fare_reconciliation_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile START events and fares with a one-minute tolerance, to find billing gaps."""
    return _replay_rides_and_fares(
        stream_fare_reconciliation, spark, tables_dir
    ).appended(RECONCILED_SCHEMA)
