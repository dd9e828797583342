"""Table schemas, with batch and streaming readers and Parquet writers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.frames import rebalance_for_write, run_concurrently
from kerbline.streaming.runs import Run, create_file_stream_reader


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema, stored as ``<name>.parquet`` in a tables directory.

    Tables ingested from a queue have an ``arrival_time`` column, and ``event_time`` is the SQL
    expression for a row's event time.
    """

    name: str
    schema: str
    event_time: str | None = None

    def path_in(self, tables: str) -> str:
        return f"{str(tables).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(path)

    def load(self, spark: SparkSession, tables: str) -> DataFrame:
        return self.read(spark, self.path_in(tables))

    def stream(self, spark: SparkSession, path: str, run: Run) -> DataFrame:
        """Read the table as a stream.

        A null ``arrival_time``, as in rows loaded from files, defaults to the event time.
        """
        stream_df = (
            create_file_stream_reader(spark, run).schema(self.schema).parquet(path)
        )
        if self.event_time is None:
            return stream_df
        return stream_df.withColumn(
            "arrival_time", F.coalesce("arrival_time", F.expr(self.event_time))
        )


# Deduplication key: (ride_id, is_start). On START events, end_time is a placeholder.
RIDE_EVENTS = Table(
    "ride_events",
    "ride_id bigint, is_start boolean, start_time timestamp, end_time timestamp, "
    "start_lon float, start_lat float, end_lon float, end_lat float, passenger_cnt smallint, "
    "taxi_id bigint, driver_id bigint, arrival_time timestamp",
    event_time="IF(is_start, start_time, end_time)",
)

# Deduplication key: ride_id.
FARE_EVENTS = Table(
    "fare_events",
    "ride_id bigint, taxi_id bigint, driver_id bigint, start_time timestamp, payment_type string, "
    "tip decimal(12,2), tolls decimal(12,2), total_fare decimal(12,2), arrival_time timestamp",
    event_time="start_time",
)

TAXI_REQUESTS = Table(
    "taxi_requests", "request_id bigint, kind string, issued_at timestamp, body string"
)

TAXI_QUERIES = Table(
    "taxi_queries", "query_id bigint, issued_at timestamp, body string"
)

# Deduplication key: event_id.
CAR_EVENTS = Table(
    "car_events",
    "event_id string, car_id string, ts timestamp, lon float, lat float, consumption float, "
    "speed float, throttle float, engine_load float, arrival_time timestamp",
    event_time="ts",
)

TRADES = Table(
    "trades",
    "trade_id bigint, customer_id bigint, ts timestamp, trade_info string, arrival_time timestamp",
    event_time="ts",
)

CUSTOMER_UPDATES = Table(
    "customer_updates",
    "update_id bigint, customer_id bigint, ts timestamp, customer_info string, "
    "arrival_time timestamp",
    event_time="ts",
)

USER_EVENTS = Table(
    "user_events",
    "event_id bigint, user_id string, source_partition bigint, ts timestamp, "
    "arrival_time timestamp",
    event_time="ts",
)

QUEUED_TABLES = (
    RIDE_EVENTS,
    FARE_EVENTS,
    CAR_EVENTS,
    TRADES,
    CUSTOMER_UPDATES,
    USER_EVENTS,
)

# Clicks, views and purchases. Timestamps are stored without a time zone and read as UTC.
EVENTS = Table(
    "events",
    "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
)

PAIR_RULES = Table("pair_rules", "rule_id int, first_type string, second_type string")

# Deduplication key: trip_id.
BIKE_TRIPS = Table(
    "bike_trips",
    "trip_id bigint, duration int, start_date timestamp_ntz, start_station string, "
    "start_terminal bigint, end_date timestamp_ntz, end_station string, end_terminal bigint, "
    "bike_id bigint, subscription_type string, zip_code string",
)

BIKE_STATIONS = Table(
    "bike_stations",
    "station_id bigint, name string, lat double, lon double, dock_count int, landmark string, "
    "installation string",
)

# Archived text files, one row per line; line_id defines the line order.
POST_LINES = Table("post_lines", "line_id bigint, file_name string, line string")
LANGUAGE_LINES = Table("language_lines", "line_id bigint, line string")
FEED_LINES = Table(
    "feed_lines", "line_id bigint, feed string, file_name string, line string"
)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    if partition_by:
        rows = rebalance_for_write(rows, partition_by)
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_tables(base_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write new tables concurrently, each to ``<base_dir>/<name>``, and return them by name."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, df, f"{base_dir}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks)))
