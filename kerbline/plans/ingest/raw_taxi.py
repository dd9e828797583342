"""Convert the raw trip and fare records into the ride and fare feeds.

The raw files have no ride id. A ride's id is its line number, so the n-th trip line and the n-th
fare line are the same ride. Headers and malformed lines are numbered too, or one bad line would
shift all later ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.frames import run_concurrently
from kerbline.sources.feeds import (
    AMOUNTS,
    COORDINATES,
    FARE,
    RAW_FARE,
    RAW_TRIP,
    RIDE,
    ride_records,
)
from kerbline.sources.layouts import (
    RecordLayout,
    malformed,
    parse_lines,
    filter_valid_lines,
)
from kerbline.sources.tables import write_table
from kerbline.sources.text import (
    read_archived_feed,
    add_line_numbers,
    read_lines,
    read_ordered_lines,
    write_lines,
)
from kerbline.storage import checkpoint_to_parquet, make_scratch_path

# Placeholder end time for START events.
END_TIME_PLACEHOLDER = "1970-01-01 00:00:00"


def format_ride_event_lines(trips: DataFrame) -> DataFrame:
    """Format a START and an END ``line`` for each valid trip. Expects numbered, parsed raw trips."""
    field_text = RAW_TRIP.text_of
    common_fields = [
        field_text(name)
        for name in (*COORDINATES, "passenger_cnt", "taxi_id", "driver_id")
    ]

    def build_event(event_type: str, time_field: str, other_time: Column) -> Column:
        line = F.concat_ws(
            ",",
            "ride_id",
            F.lit(event_type),
            field_text(time_field),
            other_time,
            *common_fields,
        )
        return F.struct(
            F.col("record")[time_field].alias("event_time"),
            F.lit(event_type == "END").alias("is_end"),
            line.alias("line"),
        )

    start_event = build_event("START", "pickup_time", F.lit(END_TIME_PLACEHOLDER))
    end_event = build_event("END", "dropoff_time", field_text("pickup_time"))
    return filter_valid_lines(trips).select(
        "ride_id", F.inline(F.array(start_event, end_event))
    )


def format_fare_lines(fares: DataFrame) -> DataFrame:
    """Format a ``line`` for each valid fare. Expects numbered, parsed raw fares."""
    output_fields = ("taxi_id", "driver_id", "pickup_time", "payment_type", *AMOUNTS)
    line = F.concat_ws(",", "ride_id", *map(RAW_FARE.text_of, output_fields))
    return filter_valid_lines(fares).select("ride_id", line.alias("line"))


def convert_trip_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write ride files globally sorted by event time, and return their lines."""
    trips = _number_and_parse(lines, RAW_TRIP)
    written_lines = _write_sorted(
        format_ride_event_lines(trips),
        ["event_time", "ride_id", "is_end"],
        trips,
        output,
    )
    events = ride_records(
        filter_valid_lines(parse_lines(written_lines, RIDE), strict=True), "line"
    )
    return events.select("ride_id", "is_start", "event_time", "line")


def convert_fare_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write fare files globally sorted by ride id, and return their lines."""
    fares = _number_and_parse(lines, RAW_FARE)
    written_lines = _write_sorted(format_fare_lines(fares), ["ride_id"], fares, output)
    return filter_valid_lines(parse_lines(written_lines, FARE), strict=True).select(
        "record.ride_id", "line"
    )


def align_lines(trip_lines: DataFrame, raw_fare_lines: DataFrame) -> DataFrame:
    """Join the two feeds on line number, with a ``status`` showing whether each pair is the same ride."""

    def prepare_join_side(
        lines: DataFrame, layout: RecordLayout, name: str
    ) -> DataFrame:
        ride_key = F.struct(
            "record.taxi_id", "record.driver_id", "record.pickup_time"
        ).alias("ride")
        parsed = parse_lines(add_line_numbers(lines, "ride_id"), layout)
        return parsed.select(
            "ride_id", F.struct(ride_key, "reason", "line").alias(name)
        )

    pairs = prepare_join_side(trip_lines, RAW_TRIP, "trip").join(
        prepare_join_side(raw_fare_lines, RAW_FARE, "fare"), "ride_id", "full"
    )
    is_trip_malformed = F.isnotnull("trip.reason")
    is_fare_malformed = F.isnotnull("fare.reason")
    status = (
        F.when(F.isnull("fare"), "trip_only")
        .when(F.isnull("trip"), "fare_only")
        .when(is_trip_malformed & is_fare_malformed, "both_malformed")
        .when(is_trip_malformed, "trip_malformed")
        .when(is_fare_malformed, "fare_malformed")
        .when(F.col("trip.ride") != F.col("fare.ride"), "misaligned")
        .otherwise("aligned")
    )
    needs_review = F.col("status") != "aligned"
    return pairs.withColumn("status", status).select(
        "ride_id",
        "status",
        F.when(needs_review, F.col("trip.line")).alias("trip_line"),
        F.when(needs_review, F.col("fare.line")).alias("fare_line"),
    )


def check_alignment(
    trip_lines: DataFrame, raw_fare_lines: DataFrame, output: str
) -> DataFrame:
    """Write the line pairs that are not aligned, and return the status of every pair."""
    pairs = checkpoint_to_parquet(align_lines(trip_lines, raw_fare_lines))
    write_table(pairs.filter(F.col("status") != "aligned"), output)
    return pairs.select("ride_id", "status")


def _number_and_parse(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Number, parse and checkpoint lines for reuse by range-partition sampling, the output and the quarantine."""
    parsed = parse_lines(add_line_numbers(lines, "ride_id").drop("line_id"), layout)
    return checkpoint_to_parquet(
        parsed.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
    )


def _write_sorted(
    lines: DataFrame, sort_columns: Sequence[str], parsed: DataFrame, output: str
) -> DataFrame:
    """Write ``<output>/lines`` and ``<output>/quarantine``, and return the stored lines."""
    sorted_lines = lines.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    writes = [
        partial(write_lines, sorted_lines, f"{output}/lines"),
        partial(write_table, malformed(parsed), f"{output}/quarantine"),
    ]
    run_concurrently(lines.sparkSession, writes)
    return read_lines(lines.sparkSession, f"{output}/lines")


def run_trip_conversion(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Convert raw trip files, read in file name order, into numbered START and END event files."""
    return convert_trip_lines(read_ordered_lines(spark, source), output)


def run_fare_conversion(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Convert raw fare files, read in file name order, into numbered fare files."""
    return convert_fare_lines(read_ordered_lines(spark, source), output)


def run_alignment_check(
    spark: SparkSession, trips: str, fares: str, output: str
) -> DataFrame:
    """Verify that raw trip and fare files are aligned line by line before converting them."""
    return check_alignment(
        read_ordered_lines(spark, trips), read_ordered_lines(spark, fares), output
    )


def convert_raw_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the archived raw trips into ride event lines."""
    return convert_trip_lines(
        read_archived_feed(spark, tables, "raw_trip"), make_scratch_path(spark, "rides")
    )


def convert_raw_fares(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the archived raw fares into fare lines."""
    return convert_fare_lines(
        read_archived_feed(spark, tables, "raw_fare"), make_scratch_path(spark, "fares")
    )


def raw_trip_fare_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each pair of archived raw trip and fare lines describes the same ride."""
    trips, fares = (
        read_archived_feed(spark, tables, feed) for feed in ("raw_trip", "raw_fare")
    )
    return check_alignment(trips, fares, make_scratch_path(spark, "misaligned"))
