"""Record layouts for the text feeds, and projections from parsed lines to typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.sources.layouts import (
    DOUBLE_FORMAT,
    FLOAT,
    ID,
    INT,
    LOCAL_MINUTE_FORMAT,
    MONEY_FORMAT,
    SMALLINT,
    UTC_TIMESTAMP_FORMAT,
    ZONED_TIMESTAMP_FORMAT,
    Field,
    FieldFormat,
    RecordLayout,
)

COORDINATES = ("start_lon", "start_lat", "end_lon", "end_lat")
AMOUNTS = ("tip", "tolls", "total_fare")


def _consecutive_fields(
    start_position: int, names: tuple[str, ...], field_format: FieldFormat
) -> tuple[Field, ...]:
    return tuple(
        Field(position, name, field_format)
        for position, name in enumerate(names, start_position)
    )


RIDE = RecordLayout(
    11,
    (
        Field(1, "ride_id", ID),
        Field(2, "event_type", FieldFormat("string", "START|END")),
        Field(3, "event_time", UTC_TIMESTAMP_FORMAT),
        Field(4, "other_time", UTC_TIMESTAMP_FORMAT),
        *_consecutive_fields(5, COORDINATES, FLOAT.or_empty()),
        Field(9, "passenger_cnt", SMALLINT),
        Field(10, "taxi_id", ID),
        Field(11, "driver_id", ID),
    ),
)

FARE = RecordLayout(
    8,
    (
        Field(1, "ride_id", ID),
        Field(2, "taxi_id", ID),
        Field(3, "driver_id", ID),
        Field(4, "start_time", UTC_TIMESTAMP_FORMAT),
        Field(5, "payment_type"),
        *_consecutive_fields(6, AMOUNTS, MONEY_FORMAT.or_empty()),
    ),
)

RAW_TRIP = RecordLayout(
    14,
    (
        Field(1, "taxi_id", ID),
        Field(2, "driver_id", ID),
        Field(6, "pickup_time", UTC_TIMESTAMP_FORMAT),
        Field(7, "dropoff_time", UTC_TIMESTAMP_FORMAT),
        Field(8, "passenger_cnt", SMALLINT),
        *_consecutive_fields(11, COORDINATES, FLOAT.or_empty()),
    ),
)

RAW_FARE = RecordLayout(
    11,
    (
        Field(1, "taxi_id", ID),
        Field(2, "driver_id", ID),
        Field(4, "pickup_time", UTC_TIMESTAMP_FORMAT),
        Field(5, "payment_type"),
        *_consecutive_fields(9, AMOUNTS, MONEY_FORMAT.or_empty()),
    ),
)

CAR = RecordLayout(
    23,
    (
        Field(2, "event_id"),
        Field(1, "car_id"),
        Field(23, "ts", ZONED_TIMESTAMP_FORMAT),
        Field(21, "lon", FLOAT.or_empty()),
        Field(22, "lat", FLOAT.or_empty()),
        Field(8, "consumption", FLOAT.or_empty()),
        Field(10, "speed", FLOAT.or_empty()),
        Field(13, "throttle", FLOAT.or_empty()),
        Field(20, "engine_load", FLOAT.or_empty()),
    ),
    separator=r"[,;]\s*",
)

BIKE_TRIP = RecordLayout(
    11,
    (
        Field(1, "trip_id", ID),
        Field(2, "duration", INT),
        Field(3, "start_date", LOCAL_MINUTE_FORMAT),
        Field(4, "start_station"),
        Field(5, "start_terminal", ID),
        Field(6, "end_date", LOCAL_MINUTE_FORMAT),
        Field(7, "end_station"),
        Field(8, "end_terminal", ID),
        Field(9, "bike_id", ID),
        Field(10, "subscription_type"),
        Field(11, "zip_code"),
    ),
)

BIKE_STATION = RecordLayout(
    7,
    (
        Field(1, "station_id", ID),
        Field(2, "name"),
        Field(3, "lat", DOUBLE_FORMAT),
        Field(4, "lon", DOUBLE_FORMAT),
        Field(5, "dock_count", INT),
        Field(6, "landmark"),
        Field(7, "installation"),
    ),
    allows_more=True,
)


def records(lines: DataFrame) -> DataFrame:
    """Select the typed fields of well-formed lines, in layout order."""
    return lines.select("record.*")


def station_records(lines: DataFrame) -> DataFrame:
    """Select station records, adding a null ``notes`` column that the source files don't provide."""
    return records(lines).withColumn("notes", F.lit(None).cast("string"))


def ride_records(lines: DataFrame, *also: str) -> DataFrame:
    """Select ride events. Lines list the event time first, so END lines have start and end swapped."""
    is_start = F.col("event_type") == "START"
    event_time = F.col("event_time")
    other_time = F.col("other_time")
    return lines.select("record.*", *also).select(
        "ride_id",
        is_start.alias("is_start"),
        F.when(is_start, event_time).otherwise(other_time).alias("start_time"),
        F.when(is_start, other_time).otherwise(event_time).alias("end_time"),
        *COORDINATES,
        "passenger_cnt",
        "taxi_id",
        "driver_id",
        "event_time",
        *also,
    )
