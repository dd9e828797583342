"""Hourly tip totals per driver, and the top driver by tips in each hour.

Windows are identified by their end time. Sums stay decimal until they are output, so the top driver
doesn't depend on the order of the fares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.frames import distinct_rows
from kerbline.functions.numbers import sum_money
from kerbline.functions.rides import TAXI_ALLOWED_LATENESS
from kerbline.functions.times import DAY, HOUR, arrived_within, period_index
from kerbline.sources.tables import FARE_EVENTS
from kerbline.streaming.replay import make_table_replay_source, replay
from kerbline.streaming.runs import Run, Sink, run_stream
from kerbline.streaming.sinks import resolve_sink
from kerbline.streaming.upserts import UpsertTable, merge_sink
from kerbline.streaming.watermarks import apply_watermark

LEADER_SCHEMA = "window_end timestamp, driver_id bigint, tips double"
DRIVER_HOUR_SCHEMA = (
    "window_end timestamp, driver_id bigint, fare_count bigint, tips double"
)


def aggregate_hourly_tips(fares: DataFrame) -> DataFrame:
    """Aggregate ``fare_count`` and ``tips`` per ``window`` and driver, in batch or streaming mode."""
    return fares.groupBy(F.window("start_time", "1 hour"), "driver_id").agg(
        F.count("*").alias("fare_count"), sum_money("tip").alias("tips")
    )


def find_hourly_leaders(hourly_tips: DataFrame) -> DataFrame:
    """Return each hour's top driver from :func:`aggregate_hourly_tips`; ties go to the smallest id."""
    top_driver = F.min(
        F.struct((-F.col("tips")).alias("shortfall"), "driver_id")
    ).alias("best")
    return (
        hourly_tips.groupBy("window")
        .agg(top_driver)
        .select(
            F.col("window.end").alias("window_end"),
            "best.driver_id",
            (-F.col("best.shortfall")).cast("double").alias("tips"),
        )
    )


class HourlyTipsTable:
    """Incrementally maintains ``<path>/tips`` by recomputing the hours that receive new fares.

    ``<path>/fares`` stores the deduplicated fares partitioned by hour, so replaying a fare or reloading
    a whole increment is idempotent. Partitions for other hours aren't rewritten.
    """

    def __init__(self, path: str):
        self._fares = UpsertTable(
            f"{path}/fares", ["ride_id", "start_time"], period_index("start_time", HOUR)
        )
        self._tips = UpsertTable(
            f"{path}/tips", ["window_end"], period_index("window_end", HOUR)
        )

    def load(self, fares: DataFrame) -> None:
        new_fares = fares.select("ride_id", "driver_id", "start_time", "tip")
        affected_hour_fares = self._fares.absorb(new_fares, distinct_rows)
        totals_df = aggregate_hourly_tips(affected_hour_fares).select(
            F.col("window.end").alias("window_end"),
            "driver_id",
            "fare_count",
            F.col("tips").cast("double"),
        )
        self._tips.replace(totals_df)


def stream_hourly_top_driver(
    spark: SparkSession, fares: str, output: Sink | str, run: Run
) -> None:
    """Append each hour's top driver by tips when the window closes. Late fares are dropped."""
    stream = apply_watermark(
        FARE_EVENTS.stream(spark, fares, run), "start_time", TAXI_ALLOWED_LATENESS, run
    )
    on_time_df = stream.filter(arrived_within("start_time", TAXI_ALLOWED_LATENESS))
    run_stream(
        find_hourly_leaders(aggregate_hourly_tips(on_time_df)),
        resolve_sink(output),
        run,
    )


def stream_hourly_tips(spark: SparkSession, fares: str, output: str, run: Run) -> None:
    """Upsert hourly totals into ``<output>/tips`` as fares arrive, handling late and duplicate fares."""
    run_stream(
        FARE_EVENTS.stream(spark, fares, run),
        merge_sink(HourlyTipsTable(output).load),
        run,
    )


def stream_live_leaders(spark: SparkSession, fares: str, output: str, run: Run) -> None:
    """Upsert each hour's current leader into ``<output>/leaders``, without waiting for the window to close.

    A refund can put the leader behind any other driver, so all totals are stored in ``<output>/sums``.
    """
    totals_table = UpsertTable(
        f"{output}/sums", ["window", "driver_id"], period_index("window.start", HOUR)
    )
    leaders_table = UpsertTable(
        f"{output}/leaders", ["window_end"], period_index("window_end", DAY)
    )

    def upsert_batch(updated_totals: DataFrame) -> None:
        leaders_table.replace(find_hourly_leaders(totals_table.replace(updated_totals)))

    run_stream(
        aggregate_hourly_tips(FARE_EVENTS.stream(spark, fares, run)),
        merge_sink(upsert_batch),
        run,
        "update",
    )


def hourly_top_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each hour's final top driver from the deduplicated stored fares, including late ones."""
    return find_hourly_leaders(
        aggregate_hourly_tips(
            FARE_EVENTS.load(spark, tables_dir).dropDuplicates(["ride_id"])
        )
    )


def hourly_top_driver_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each hour's top driver by tips, as emitted when the window closed."""
    return replay(
        stream_hourly_top_driver,
        make_table_replay_source(spark, tables_dir, FARE_EVENTS),
    ).appended(LEADER_SCHEMA)


def hourly_driver_tips_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return fare counts and tips per driver and hour, refreshed incrementally as late fares arrive."""
    result = replay(
        stream_hourly_tips,
        make_table_replay_source(spark, tables_dir, FARE_EVENTS),
        at_least=3,
    )
    return result.upserted(DRIVER_HOUR_SCHEMA, "tips")


def live_hourly_leader_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each hour's top driver by tips, from a leaderboard updated in every micro-batch."""
    result = replay(
        stream_live_leaders,
        make_table_replay_source(spark, tables_dir, FARE_EVENTS),
        at_least=3,
    )
    return result.upserted(LEADER_SCHEMA, "leaders")
