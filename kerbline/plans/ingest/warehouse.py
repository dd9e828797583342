"""Load raw trip and fare files into one ride table, matching their lines on a natural key.

Unlike the conversion to feeds, this doesn't require the files to be aligned. Among lines with the
same taxi, driver and pickup time, the n-th trip is matched with the n-th fare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.frames import cached, union_all_columns
from kerbline.functions.times import utc_date
from kerbline.operators.ordered import SlicedKeyOrder
from kerbline.sources.feeds import AMOUNTS, COORDINATES, RAW_FARE, RAW_TRIP
from kerbline.sources.layouts import parse_lines, drop_valid_raw_text
from kerbline.sources.tables import write_table, write_tables
from kerbline.sources.text import (
    read_archived_feed,
    add_line_numbers,
    read_ordered_lines,
)
from kerbline.storage import StagingDir, HadoopPath, make_scratch_path

_LAYOUTS = {"trip": RAW_TRIP, "fare": RAW_FARE}
_RIDE_KEY = ("taxi_id", "driver_id", "pickup_time")


def load_warehouse(
    trip_lines: DataFrame, fare_lines: DataFrame, output: str
) -> DataFrame:
    """Atomically publish three tables to the new directory ``output``, and return the rides.

    ``rides`` is partitioned by ``pickup_date``. It has a row for each matched pair and each unmatched
    line, distinguished by ``status``. ``quarantine`` holds headers and malformed lines, and ``report``
    each feed's line counts by outcome. Reloading the same input is a no-op; different input is rejected.
    """
    spark = trip_lines.sparkSession
    target = HadoopPath(spark, output)
    with cached(
        union_all_columns(*map(_parse_feed, _LAYOUTS, (trip_lines, fare_lines)))
    ) as lines:
        rides = _pair_trips_with_fares(lines.filter(F.isnull("reason")))
        (checksum,) = lines.agg(F.coalesce(F.bit_xor("checksum"), F.lit(0))).first()
        if not target.exists():
            staging = StagingDir(target.parent())
            stored_rides = write_table(rides, f"{staging.path}/rides", ["pickup_date"])
            quarantine = lines.filter(F.isnotnull("reason")).drop(*_LAYOUTS, "checksum")
            write_tables(
                staging.path,
                quarantine=quarantine,
                report=_build_load_report(stored_rides, quarantine),
            )
            (staging / "_checksum").write_text(str(checksum))
            staging.publish(target)
    if (
        not (target / "_checksum").exists()
        or (target / "_checksum").read_json() != checksum
    ):
        raise FileExistsError(
            f"{output} holds something other than the load of these lines"
        )
    return (
        spark.read.schema(rides.schema).parquet(f"{output}/rides").drop("pickup_date")
    )


def _parse_feed(feed: str, lines: DataFrame) -> DataFrame:
    tagged = lines.withColumns(
        {"feed": F.lit(feed), "checksum": F.xxhash64(F.lit(feed), "line_id", "line")}
    )
    return drop_valid_raw_text(parse_lines(tagged, _LAYOUTS[feed])).withColumnRenamed(
        "record", feed
    )


def _pair_trips_with_fares(lines: DataFrame) -> DataFrame:
    key_columns = (
        F.coalesce(f"trip.{name}", f"fare.{name}").alias(name) for name in _RIDE_KEY
    )
    keyed = lines.select("feed", *key_columns, "line_id", *_LAYOUTS)
    numbered = SlicedKeyOrder.fit(keyed, ["feed", *_RIDE_KEY], ["line_id"]).numbered(
        keyed, "turn"
    )
    pairs = numbered.groupBy(*_RIDE_KEY, "turn").agg(
        *(
            F.max(F.when(F.col("feed") == feed, F.col("line_id"))).alias(
                f"{feed}_line_id"
            )
            for feed in _LAYOUTS
        ),
        *(F.first(feed, True).alias(feed) for feed in _LAYOUTS),
    )
    status = (
        F.when(F.isnull("fare"), "trip_only")
        .when(F.isnull("trip"), "fare_only")
        .otherwise("matched")
    )
    return pairs.select(
        *(
            "trip_line_id",
            "fare_line_id",
            status.alias("status"),
            "taxi_id",
            "driver_id",
        ),
        F.col("pickup_time").alias("start_time"),
        F.col("trip.dropoff_time").alias("end_time"),
        *(f"trip.{name}" for name in ("passenger_cnt", *COORDINATES)),
        *(f"fare.{name}" for name in ("payment_type", *AMOUNTS)),
        utc_date("pickup_time").alias("pickup_date"),
    )


def _build_load_report(rides: DataFrame, quarantine: DataFrame) -> DataFrame:
    def summarize_feed(feed: str) -> Column:
        outcomes = {
            "paired": "matched",
            "left_over": f"{feed}_only",
            "quarantined": feed,
        }
        counts = (
            F.count_if(F.col("status") == status).alias(name)
            for name, status in outcomes.items()
        )
        lines_read = F.count_if(F.col("status").isin(*outcomes.values())).alias(
            "lines_read"
        )
        return F.struct(F.lit(feed).alias("feed"), lines_read, *counts)

    statuses = rides.select("status").union(quarantine.select("feed"))
    return statuses.agg(F.array(*map(summarize_feed, _LAYOUTS)).alias("feeds")).select(
        F.inline("feeds")
    )


def run_warehouse_load(
    spark: SparkSession, trips: str, fares: str, output: str
) -> DataFrame:
    """Load raw trip and fare files into one ride table, numbering each feed's lines in file name order."""

    def read_numbered_lines(path: str) -> DataFrame:
        lines = add_line_numbers(read_ordered_lines(spark, path), "number")
        return lines.withColumn("line_id", F.col("number")).drop("number")

    return load_warehouse(
        read_numbered_lines(trips), read_numbered_lines(fares), output
    )


def raw_taxi_warehouse_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the archived raw trips and fares into a ride table, including unmatched lines."""
    trips, fares = (
        read_archived_feed(spark, tables, feed) for feed in ("raw_trip", "raw_fare")
    )
    return load_warehouse(trips, fares, make_scratch_path(spark, "warehouse"))
