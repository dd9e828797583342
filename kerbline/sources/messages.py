"""Serialize and parse ride events and fares as CSV bytes in the queue connectors' ``value`` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.numbers import is_finite, as_double
from kerbline.functions.rides import event_time
from kerbline.functions.times import format_utc_timestamp
from kerbline.sources.feeds import AMOUNTS, COORDINATES, FARE, RIDE
from kerbline.sources.layouts import (
    FLOAT,
    ID,
    MONEY_FORMAT,
    SMALLINT,
    RecordLayout,
    parse_lines,
)

# Messages can carry any number a column can hold, so the file formats' digit limits are lifted.
_UNBOUNDED_PATTERNS = {
    ID.pattern: "-?[0-9]+",
    SMALLINT.pattern: "-?[0-9]+",
    FLOAT.pattern: r"-?[0-9]+(?:\.[0-9]+)?",
    MONEY_FORMAT.pattern: r"-?[0-9]+(?:\.[0-9]{1,2})?",
}
RIDE_MESSAGE_LAYOUT = RIDE.with_patterns(_UNBOUNDED_PATTERNS)
FARE_MESSAGE_LAYOUT = FARE.with_patterns(_UNBOUNDED_PATTERNS)


def ride_messages(rides: DataFrame) -> DataFrame:
    """Serialize each ride event to a message, with the event time first as in a ride file."""
    is_start = F.col("is_start")
    other_time = F.when(is_start, F.col("end_time")).otherwise(F.col("start_time"))
    return _serialize_messages(
        rides,
        F.col("ride_id"),
        F.when(is_start, "START").otherwise("END"),
        format_utc_timestamp(event_time()),
        format_utc_timestamp(other_time),
        *map(_format_coordinate, COORDINATES),
        *map(F.col, ["passenger_cnt", "taxi_id", "driver_id"]),
    )


def is_fare_serializable() -> Column:
    """Return whether the payment type has no comma or line break, since messages have no quoting."""
    return F.coalesce(~F.col("payment_type").rlike(r"[,\r\n]"), F.lit(True))


def fare_messages(fares: DataFrame) -> DataFrame:
    """Serialize each fare to a message, skipping fares that can't be serialized."""
    return _serialize_messages(
        fares.filter(is_fare_serializable()),
        *map(F.col, ["ride_id", "taxi_id", "driver_id"]),
        format_utc_timestamp("start_time"),
        *map(F.col, ["payment_type", *AMOUNTS]),
    )


def parse_messages(messages: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse and validate messages in the same way as the lines of a file."""
    return parse_lines(
        messages.select(F.col("value").cast("string").alias("line")), layout
    )


def _serialize_messages(df: DataFrame, *fields: Column) -> DataFrame:
    string_fields = (F.coalesce(field.cast("string"), F.lit("")) for field in fields)
    return df.select(F.concat_ws(",", *string_fields).cast("binary").alias("value"))


def _format_coordinate(name: str) -> Column:
    """Format a float in plain decimal notation that round-trips, or return null if not finite."""
    shortest_repr = F.col(name).cast("string")
    fixed_point = F.regexp_replace(
        F.format_string("%.60f", as_double(name)), r"\.?0+\z", ""
    )
    return F.when(
        is_finite(name),
        F.when(shortest_repr.contains("E"), fixed_point).otherwise(shortest_repr),
    )
