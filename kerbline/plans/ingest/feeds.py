"""Load text feeds into typed tables.

Every job writes valid records to ``<output>/table``, and malformed lines with their rejection reasons
to ``<output>/quarantine``, so no input line is lost. With ``strict``, a malformed line fails the
job instead.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbline.frames import cached, run_concurrently
from kerbline.sources import feeds
from kerbline.sources.layouts import (
    RecordLayout,
    malformed,
    parse_lines,
    filter_valid_lines,
    drop_valid_raw_text,
)
from kerbline.sources.tables import write_tables
from kerbline.sources.text import read_archived_feed, read_lines, stream_lines, unpack
from kerbline.storage import make_scratch_path
from kerbline.streaming.replay import make_text_replay_source, replay
from kerbline.streaming.runs import Run, run_stream
from kerbline.streaming.sinks import append_batch, foreach_batch_sink

RIDE_TABLE_SCHEMA = (
    "ride_id bigint, is_start boolean, start_time timestamp, end_time timestamp, "
    "start_lon float, start_lat float, end_lon float, end_lat float, passenger_cnt smallint, "
    "taxi_id bigint, driver_id bigint, event_time timestamp"
)
FARE_TABLE_SCHEMA = (
    "ride_id bigint, taxi_id bigint, driver_id bigint, start_time timestamp, payment_type string, "
    "tip decimal(12,2), tolls decimal(12,2), total_fare decimal(12,2)"
)

RowTransform = Callable[[DataFrame], DataFrame]


def _ingest_batch(
    lines: DataFrame,
    layout: RecordLayout,
    transform: RowTransform,
    output: str,
    strict: bool,
) -> DataFrame:
    with cached(drop_valid_raw_text(parse_lines(lines, layout))) as parsed_df:
        records_df = transform(filter_valid_lines(parsed_df, strict))
        return write_tables(output, table=records_df, quarantine=malformed(parsed_df))[
            "table"
        ]


def _ingest_stream(
    lines: DataFrame,
    layout: RecordLayout,
    transform: RowTransform,
    output: str,
    run: Run,
    strict: bool,
) -> None:
    def write_batch(parsed_df: DataFrame, batch_id: int) -> None:
        records_df = transform(filter_valid_lines(parsed_df, strict))
        writes = [partial(append_batch, records_df, f"{output}/table", batch_id)]
        if not strict:
            writes.append(
                partial(
                    append_batch, malformed(parsed_df), f"{output}/quarantine", batch_id
                )
            )
        run_concurrently(parsed_df.sparkSession, writes)

    run_stream(
        drop_valid_raw_text(parse_lines(lines, layout)),
        foreach_batch_sink(write_batch),
        run,
    )


def stream_ride_files(
    spark: SparkSession, source: str, output: str, run: Run, strict: bool = False
) -> None:
    """Append ride event files, plain or gzipped, to a typed table as they land."""
    _ingest_stream(
        stream_lines(spark, source, run),
        feeds.RIDE,
        feeds.ride_records,
        output,
        run,
        strict,
    )


def stream_fare_files(
    spark: SparkSession, source: str, output: str, run: Run, strict: bool = False
) -> None:
    """Append fare files, plain or gzipped, to a typed table as they land."""
    _ingest_stream(
        stream_lines(spark, source, run), feeds.FARE, feeds.records, output, run, strict
    )


def stream_car_files(
    spark: SparkSession, source: str, output: str, run: Run, strict: bool = False
) -> None:
    """Append telemetry files to a typed table as they land."""
    _ingest_stream(
        stream_lines(spark, source, run), feeds.CAR, feeds.records, output, run, strict
    )


def run_ride_files(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Load ride event files in one batch."""
    return _ingest_batch(
        read_lines(spark, source), feeds.RIDE, feeds.ride_records, output, strict
    )


def run_fare_files(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Load fare files in one batch."""
    return _ingest_batch(
        read_lines(spark, source), feeds.FARE, feeds.records, output, strict
    )


def run_car_files(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Load telemetry files, which mix comma and semicolon delimiters and use timestamps with a UTC offset."""
    return _ingest_batch(
        read_lines(spark, source), feeds.CAR, feeds.records, output, strict
    )


def run_bike_trip_files(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Load headerless bike trip files."""
    return _ingest_batch(
        read_lines(spark, source), feeds.BIKE_TRIP, feeds.records, output, strict
    )


def run_bike_station_files(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Load headerless bike station files."""
    lines = read_lines(spark, source)
    return _ingest_batch(
        lines, feeds.BIKE_STATION, feeds.station_records, output, strict
    )


def ride_files_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the archived ride feed as gzipped files and return the ride table."""
    replay_source = make_text_replay_source(
        read_archived_feed(spark, tables_dir, "ride")
    )
    return replay(stream_ride_files, replay_source).appended(RIDE_TABLE_SCHEMA, "table")


def fare_files_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the archived fare feed as gzipped files and return the fare table."""
    replay_source = make_text_replay_source(
        read_archived_feed(spark, tables_dir, "fare")
    )
    return replay(stream_fare_files, replay_source).appended(FARE_TABLE_SCHEMA, "table")


def car_files_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the archived car files and return the telemetry table."""
    source_path = unpack(read_archived_feed(spark, tables_dir, "car"))
    return run_car_files(spark, source_path, make_scratch_path(spark, "cars"))


def bike_trip_files_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the archived bike trip files and return the trip table."""
    source_path = unpack(read_archived_feed(spark, tables_dir, "bike_trip"))
    return run_bike_trip_files(spark, source_path, make_scratch_path(spark, "trips"))


def bike_station_files_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the archived bike station files and return the station table."""
    source_path = unpack(read_archived_feed(spark, tables_dir, "bike_station"))
    return run_bike_station_files(
        spark, source_path, make_scratch_path(spark, "stations")
    )
