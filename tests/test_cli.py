"""Tests for the CLI and the batch entry points that take table paths."""

from __future__ import annotations

import pytest

from kerbline import catalog
from kerbline.cli import main
from kerbline.sources.tables import BIKE_STATIONS, BIKE_TRIPS, FARE_EVENTS, RIDE_EVENTS
from tests.inputs import end, fare, start, write_tables
from tests.support import assert_rows_equal, at


@pytest.fixture
def command(spark, tmp_path):
    """Return a function that runs a CLI command and reads its output. ``@name`` expands to ``tmp_path/name``."""
    trips = [{"trip_id": 1, "start_terminal": 1, "end_terminal": 2}]
    write_tables(
        tmp_path,
        {
            RIDE_EVENTS: [start(1, 0), end(1, 0, 10), end(2, 0, 21), start(3, 30)],
            FARE_EVENTS: [fare(1, 0, tip=3)],
            BIKE_TRIPS: trips,
            BIKE_STATIONS: [{"station_id": 1}],
        },
    )

    def run_command(command_line: str, output_dir: str):
        main([arg.replace("@", f"{tmp_path}/") for arg in command_line.split()])
        return spark.read.parquet(str(tmp_path / output_dir))

    return run_command


@pytest.mark.parametrize("name", ["report", *catalog.discover_jobs()])
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name.replace("_", "-"), "--help"])
    assert "usage: kerbline" in capsys.readouterr().out


def test_report_command_writes_output(command):
    assert_rows_equal(
        command("report hourly_top_driver @ --output @out", "out"), [(at(60), 1, 3.0)]
    )


def test_stream_command_accepts_run_and_job_specific_options(command):
    command_line = (
        "stream-long-ride-alerts @ride_events.parquet @out --checkpoint @state"
    )
    assert_rows_equal(
        command(f"{command_line} --until drained --limit 300", "out").select("ride_id"),
        [(1,), (3,)],
    )


def test_standing_report_is_selected_by_name(command):
    command_line = "stream-standing-report fare-totals @out --fares @fare_events.parquet --checkpoint @state"
    assert_rows_equal(
        command(f"{command_line} --until drained", "out"),
        [(at(0), "CARD", 1, 3.0, 0.0, 13.0)],
    )


def test_saved_models_score_new_rides(command):
    command("run-model-fit @ride_events.parquet @models", "models")
    scored_df = command("run-model-scoring @ride_events.parquet @models @out", "out")
    assert_rows_equal(
        scored_df.select("ride_id", "predicted_minutes"), [(1, 15), (3, 15)]
    )


def test_taxi_query_accepts_timestamp_argument(command):
    result_df = command(
        "run-taxi-query @ride_events.parquet is_start 2024-03-04T08:05 @out", "out"
    )
    assert_rows_equal(
        result_df.select("ride_id", "phase"), [(1, "snapshot"), (3, "live")]
    )


def test_feed_audit_writes_summary_counts(command):
    summary_df = command(
        "run-feed-audit @ride_events.parquet @fare_events.parquet @out", "out/summary"
    )
    assert_rows_equal(summary_df, [("no_start", 1), ("no_end", 1), ("no_fare", 2)])


def test_station_join_counts_start_and_end_matches(command):
    counts_df = command(
        "run-station-join @bike_trips.parquet @bike_stations.parquet @out", "out/counts"
    )
    assert_rows_equal(counts_df, [("start", 1), ("end", 0)])
