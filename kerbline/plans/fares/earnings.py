"""Daily ride and earnings totals per driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.numbers import sum_money
from kerbline.functions.times import MINUTE, elapsed, utc_date
from kerbline.plans.rides.cleansing import get_finished_rides
from kerbline.sources.tables import FARE_EVENTS, RIDE_EVENTS


def with_fare(finished_rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Add ``tip``, ``total_fare`` and ``is_paid`` to each ride. They are null for rides without a fare."""
    deduplicated_fares = fares.dropDuplicates(["ride_id"]).select(
        "ride_id", "tip", "total_fare", F.lit(True).alias("is_paid")
    )
    return finished_rides.join(deduplicated_fares, "ride_id", "left")


def compute_daily_earnings(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Aggregate rides with a positive duration into counts, occupied time and revenue per driver and UTC date."""
    finished_rides = get_finished_rides(
        rides.filter(F.col("end_time") > F.col("start_time"))
    )
    return (
        with_fare(finished_rides, fares)
        .groupBy("driver_id", utc_date("start_time").alias("ride_date"))
        .agg(
            F.count("*").alias("ride_count"),
            F.count_if(F.isnull("is_paid")).alias("unpaid_count"),
            F.sum(elapsed("start_time", "end_time", MINUTE)).alias("occupied_minutes"),
            sum_money("total_fare").cast("double").alias("takings"),
            sum_money("tip").cast("double").alias("tips"),
        )
        .withColumn(
            "takings_per_hour", 60 * F.col("takings") / F.col("occupied_minutes")
        )
    )


def driver_daily_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each driver's daily ride and earnings totals, including the number of unpaid rides."""
    return compute_daily_earnings(
        RIDE_EVENTS.load(spark, tables_dir), FARE_EVENTS.load(spark, tables_dir)
    )
