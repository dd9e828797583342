"""Distance and fuel per car and day, integrated from its speed and consumption readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.numbers import finite_or_zero
from kerbline.functions.times import HOUR, elapsed, shift_timestamp, utc_date
from kerbline.operators.ordered import SlicedKeyOrder, nearest_non_null
from kerbline.sources.tables import CAR_EVENTS

# After a longer gap between readings, the car is assumed to have been switched off.
MAX_READING_GAP = timedelta(seconds=15)


def compute_daily_fuel(
    events: DataFrame, max_gap: timedelta = MAX_READING_GAP
) -> DataFrame:
    """Compute ``km``, ``litres`` and ``standing_litres`` (fuel used at speed 0) per car and UTC date.

    Each reading is weighted by the time until the car's next one, or by zero if that exceeds
    ``max_gap``. The whole interval is attributed to the reading's own date. Timestamp ties are broken
    by ``event_id``, duplicates are dropped, and missing values are treated as 0.
    """
    sensor_columns = (
        finite_or_zero(name).alias(name) for name in ("speed", "consumption")
    )
    readings = events.select("car_id", "ts", "event_id", *sensor_columns)
    order = SlicedKeyOrder.fit(readings, ["car_id"], ["ts", "event_id"])
    is_within_gap = F.col("next_ts") <= shift_timestamp("ts", max_gap)
    hours = F.when(is_within_gap, elapsed("ts", "next_ts", HOUR)).otherwise(0.0)
    litres = F.col("consumption") * hours
    return (
        order.after(readings.distinct(), next_ts=nearest_non_null("ts"))
        .groupBy("car_id", utc_date("ts").alias("drive_date"))
        .agg(
            F.sum(F.col("speed") * hours).alias("km"),
            F.sum(litres).alias("litres"),
            F.sum(F.when(F.col("speed") == 0, litres).otherwise(0.0)).alias(
                "standing_litres"
            ),
        )
        .withColumn("litres_per_100km", F.try_divide(100 * F.col("litres"), "km"))
    )


def car_daily_fuel(spark: SparkSession, tables: str) -> DataFrame:
    """Return each car's daily distance, total fuel consumption and fuel used while idling."""
    return compute_daily_fuel(CAR_EVENTS.load(spark, tables))
