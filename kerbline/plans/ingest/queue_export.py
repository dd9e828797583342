"""Bulk export and import of rides and fares as queue messages.

Messages are stored as Parquet with one binary ``value`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.sources.feeds import records, ride_records
from kerbline.sources.layouts import RecordLayout, malformed, filter_valid_lines
from kerbline.sources.messages import (
    FARE_MESSAGE_LAYOUT,
    RIDE_MESSAGE_LAYOUT,
    fare_messages,
    is_fare_serializable,
    parse_messages,
    ride_messages,
)
from kerbline.sources.tables import FARE_EVENTS, RIDE_EVENTS, write_table, write_tables
from kerbline.storage import make_scratch_path


def _read_messages(spark: SparkSession, path: str, layout: RecordLayout) -> DataFrame:
    return parse_messages(spark.read.schema("value binary").parquet(path), layout)


def run_ride_export(spark: SparkSession, rides: str, output: str) -> DataFrame:
    """Write every ride event as a message."""
    return write_table(ride_messages(RIDE_EVENTS.read(spark, rides)), output)


def run_fare_export(spark: SparkSession, fares: str, output: str) -> DataFrame:
    """Write fares to ``<output>/messages``, and those that can't be serialized to ``quarantine``."""
    fares_df = FARE_EVENTS.read(spark, fares)
    rejected_df = fares_df.filter(~is_fare_serializable()).withColumn(
        "reason", F.lit("separator in payment_type")
    )
    return write_tables(
        output, messages=fare_messages(fares_df), quarantine=rejected_df
    )["messages"]


def run_ride_import(spark: SparkSession, messages: str, output: str) -> DataFrame:
    """Deserialize ride messages into ``<output>/table``; invalid ones go to ``quarantine``."""
    parsed_df = _read_messages(spark, messages, RIDE_MESSAGE_LAYOUT)
    records_df = ride_records(filter_valid_lines(parsed_df))
    return write_tables(output, table=records_df, quarantine=malformed(parsed_df))[
        "table"
    ]


def run_fare_import(spark: SparkSession, messages: str, output: str) -> DataFrame:
    """Deserialize fare messages into ``<output>/table``; invalid ones go to ``quarantine``."""
    parsed_df = _read_messages(spark, messages, FARE_MESSAGE_LAYOUT)
    records_df = records(filter_valid_lines(parsed_df))
    return write_tables(output, table=records_df, quarantine=malformed(parsed_df))[
        "table"
    ]


def ride_message_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export ride events as messages and read them back, adding each message's first four fields."""
    messages_path = make_scratch_path(spark, "ride-messages")
    run_ride_export(spark, RIDE_EVENTS.path_in(tables_dir), messages_path)
    valid_df = filter_valid_lines(
        _read_messages(spark, messages_path, RIDE_MESSAGE_LAYOUT), strict=True
    )
    message_head = F.substring_index("line", ",", 4)
    return ride_records(
        valid_df.withColumn("message_head", message_head), "message_head"
    ).drop("event_time")


def fare_message_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export fares and return the messages as text. Fails if any message can't be parsed back."""
    messages_df = run_fare_export(
        spark,
        FARE_EVENTS.path_in(tables_dir),
        make_scratch_path(spark, "fare-messages"),
    )
    valid_df = filter_valid_lines(
        parse_messages(messages_df, FARE_MESSAGE_LAYOUT), strict=True
    )
    return valid_df.select("record.ride_id", F.col("line").alias("message"))
