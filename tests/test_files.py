"""Tests for jobs that read and write text files and messages, run via their path-based entry points.

All input lines, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import gzip
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from kerbline.plans.bikes.report import run_bike_report
from kerbline.plans.fares.tips import stream_hourly_top_driver
from kerbline.plans.ingest import feeds, queue_export, raw_taxi, warehouse
from kerbline.plans.posts import dump, languages
from kerbline.sources.feeds import COORDINATES
from kerbline.sources.posts import parse_posts
from kerbline.sources.tables import FARE_EVENTS, RIDE_EVENTS
from kerbline.streaming.runs import Run
from kerbline.streaming.upserts import read_upsert_table
from tests.inputs import end, fare, write_tables
from tests.support import (
    assert_rows_equal,
    at,
    snapshot_files,
    collect_sorted_rows,
    settings,
)


def write_file(path: Path, *lines: str) -> str:
    """Write the lines to ``path`` (gzipped for ``.gz``) and return its parent directory."""
    path.parent.mkdir(exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path.parent)


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for part_file in sorted(output_dir.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


RIDE_LINE = "7,END,2024-03-04 08:05:00,2024-03-04 08:00:00,,40.75,-73.5,40.5,2,11,12"


def test_ride_lines_are_parsed_or_quarantined_across_restarts(spark, tmp_path):
    source = tmp_path / "in"
    output = tmp_path / "out"
    run = Run(str(tmp_path / "checkpoint"))
    write_file(source / "a.csv.gz", f"{RIDE_LINE}\r", "", f"{RIDE_LINE},")
    feeds.stream_ride_files(spark, str(source), str(output), run)
    corruptions = [("END", "end"), ("03-04 08:05", "02-30 08:05"), ("40.75", "4e1")]
    write_file(
        source / "b.csv.gz",
        RIDE_LINE,
        *(RIDE_LINE.replace(*corruption) for corruption in corruptions),
    )
    feeds.stream_ride_files(spark, str(source), str(output), run)

    expected_row = (7, False, at(0), at(5), 0.0, 40.75, -73.5, 40.5, 2, 11, 12, at(5))
    assert_rows_equal(
        spark.read.parquet(str(output / "table")).drop("batch"),
        [expected_row, expected_row],
    )
    assert_rows_equal(
        spark.read.parquet(str(output / "quarantine")).selectExpr(
            "right(file_name, 8)", "reason"
        ),
        [("a.csv.gz", "empty line"), ("a.csv.gz", "12 fields instead of 11")]
        + [
            ("b.csv.gz", f"bad {field}")
            for field in ("event_type", "event_time", "start_lat")
        ],
    )


@pytest.mark.parametrize(
    ("load", "follow", "line"),
    [
        (feeds.run_ride_files, feeds.stream_ride_files, RIDE_LINE),
        (
            feeds.run_car_files,
            feeds.stream_car_files,
            f"van; e1{',' * 21}2024-03-04T09:00:00+01:00",
        ),
    ],
)
def test_batch_and_streaming_ingestion_match(spark, tmp_path, load, follow, line):
    source = write_file(tmp_path / "in/a.csv", line, "junk")
    batch_rows = collect_sorted_rows(load(spark, source, f"{tmp_path}/batch"))
    follow(spark, source, f"{tmp_path}/stream", Run(f"{tmp_path}/checkpoint"))
    assert len(batch_rows) == 1
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/stream/table").drop("batch"), batch_rows
    )


def test_ingested_table_is_readable_as_streaming_source(spark, tmp_path):
    fare_lines = [
        f"{n},1,{n},2024-03-04 {hour:02}:30:00,CASH,{n},,"
        for n, hour in enumerate([8, 8, 9])
    ]
    feeds.run_fare_files(
        spark, write_file(tmp_path / "in/a.csv.gz", *fare_lines), f"{tmp_path}/fares"
    )
    run = Run(f"{tmp_path}/checkpoint")
    stream_hourly_top_driver(spark, f"{tmp_path}/fares/table", f"{tmp_path}/out", run)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), [(at(60), 1, 1.0)])


def test_strict_mode_fails_before_appending_rows(spark, tmp_path):
    source = write_file(
        tmp_path / "in/a.csv.gz", "1,2,3,2024-03-04 08:00:00,CASH,1.5,,", "1,2,3"
    )
    output = str(tmp_path / "out")
    run = Run(str(tmp_path / "checkpoint"))
    with pytest.raises(StreamingQueryException, match="3 fields instead of 8"):
        feeds.stream_fare_files(spark, source, output, run, strict=True)
    assert not list(tmp_path.glob("out/table/batch=*"))
    feeds.stream_fare_files(spark, source, output, run)
    assert_rows_equal(
        spark.read.parquet(f"{output}/table").select("tip", "total_fare"),
        [(Decimal("1.5"), 0)],
    )


def test_raw_line_numbers_are_preserved_across_files_and_splits(spark, tmp_path):
    def format_pickup_time(taxi_id: int) -> str:
        return f"2024-03-04 08:{taxi_id * 7 % 60:02}:00"

    trip_lines = [
        f"{n},2,V,1,N,{format_pickup_time(n)},{format_pickup_time(n + 3)},1,60,1,,40.7,-73.8,40.8"
        for n in range(2, 302)
    ]
    fare_lines = [
        f"{n},2,V,{format_pickup_time(n)},CASH,5,0,0,1,,6" for n in range(2, 301)
    ]
    fare_lines[8] = fare_lines[9]
    write_file(tmp_path / "trips/a.csv", "header", *trip_lines[:100])
    trips_dir = write_file(tmp_path / "trips/b.csv", *trip_lines[100:])
    fares_dir = write_file(tmp_path / "fares/a.csv", "header", *fare_lines)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": 2000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.kerbline.sliceRows": 20,
    }
    with settings(spark, small_partition_conf):
        raw_taxi.run_trip_conversion(spark, trips_dir, str(tmp_path / "rides"))
        raw_taxi.run_fare_conversion(spark, fares_dir, str(tmp_path / "charges"))
        raw_taxi.run_alignment_check(
            spark, trips_dir, fares_dir, str(tmp_path / "misaligned")
        )

    events = [line.split(",") for line in read_output_lines(tmp_path / "rides/lines")]
    assert len(list(tmp_path.glob("rides/lines/part-*"))) > 1
    assert len(events) == 600 and all(event[0] == event[9] for event in events)
    assert [event[2] for event in events] == sorted(event[2] for event in events)
    expected_fare_lines = [
        f"{n},{n},2,{format_pickup_time(n)},CASH,1,,6" for n in range(2, 301)
    ]
    expected_fare_lines[8] = f"10,11,2,{format_pickup_time(11)},CASH,1,,6"
    assert read_output_lines(tmp_path / "charges/lines") == expected_fare_lines
    quarantine_df = spark.read.parquet(str(tmp_path / "rides/quarantine"))
    assert_rows_equal(quarantine_df.select("ride_id", "line"), [(1, "header")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "misaligned")).select("ride_id", "status"),
        [(1, "both_malformed"), (10, "misaligned"), (301, "trip_only")],
    )


def test_warehouse_load_joins_misaligned_files_by_key_and_is_idempotent(
    spark, tmp_path
):
    trip_template = "{},2,V,1,N,2024-03-0{} 23:59:59,2024-03-07 00:10:00,{},60,1.0,,40.5,-73.5,40.75"
    fare_template = "{},2,V,2024-03-0{} 23:59:59,,5,0,0.5,{},,6.5"
    trip_lines = [
        "header",
        trip_template.format(1, 4, 1),
        trip_template.format("01", 4, 2),
        trip_template.format(5, 5, 3),
    ]
    trips_dir = write_file(tmp_path / "trips/a.csv", *trip_lines)
    fares_dir = write_file(
        tmp_path / "fares/a.csv",
        fare_template.format(5, 5, 7),
        fare_template.format(1, 4, 8),
        fare_template.format(9, 5, 9),
    )
    output = tmp_path / "warehouse"

    rides_df = warehouse.run_warehouse_load(spark, trips_dir, fares_dir, str(output))
    assert_rows_equal(
        rides_df.select(
            "trip_line_id", "fare_line_id", "status", "passenger_cnt", "tip"
        ),
        [
            (2, 2, "matched", 1, 8),
            (3, None, "trip_only", 2, None),
            (4, 1, "matched", 3, 7),
            (None, 3, "fare_only", None, 9),
        ],
    )
    assert sorted(
        partition_dir.name[-2:] for partition_dir in output.glob("rides/pickup_date=*")
    ) == ["04", "05"]
    assert_rows_equal(
        spark.read.parquet(str(output / "report")),
        [("trip", 4, 2, 1, 1), ("fare", 3, 2, 1, 0)],
    )
    assert_rows_equal(
        spark.read.parquet(str(output / "quarantine")).select("feed", "line"),
        [("trip", "header")],
    )

    initial_snapshot = snapshot_files(output)
    assert_rows_equal(
        warehouse.run_warehouse_load(spark, trips_dir, fares_dir, str(output)),
        collect_sorted_rows(rides_df),
    )
    with pytest.raises(FileExistsError):
        warehouse.run_warehouse_load(spark, trips_dir, trips_dir, str(output))
    assert snapshot_files(output) == initial_snapshot


def test_finite_coordinates_round_trip_through_messages(spark, tmp_path):
    floats = (
        np.random.default_rng(0).integers(0, 2**32, (500, 4), "uint32").view("float32")
    )
    points = floats[np.isfinite(floats).all(axis=1)].tolist()
    rides = [
        end(n, 0, 5, origin=point[:2], goal=point[2:]) for n, point in enumerate(points)
    ]
    rides_path = RIDE_EVENTS.path_in(write_tables(tmp_path, {RIDE_EVENTS: rides}))
    queue_export.run_ride_export(spark, rides_path, str(tmp_path / "messages"))
    decoded_df = queue_export.run_ride_import(
        spark, str(tmp_path / "messages"), str(tmp_path / "back")
    )
    assert [
        list(row[1:])
        for row in collect_sorted_rows(decoded_df.select("ride_id", *COORDINATES))
    ] == points
    assert_rows_equal(
        decoded_df.select("start_time", "end_time").distinct(), [(at(0), at(5))]
    )


def test_unserializable_fares_are_quarantined(spark, tmp_path):
    fares = [fare(1, 0, tip=-12), {**fare(2, 0), "payment_type": "half,half"}]
    fares_path = FARE_EVENTS.path_in(write_tables(tmp_path, {FARE_EVENTS: fares}))
    messages_df = queue_export.run_fare_export(spark, fares_path, str(tmp_path / "out"))
    assert_rows_equal(messages_df, [(b"1,1,1,2024-03-04 08:00:00,CARD,-12.00,,-2.00",)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/quarantine")).select("ride_id"), [(2,)]
    )
    decoded_df = queue_export.run_fare_import(
        spark, str(tmp_path / "out/messages"), str(tmp_path / "back")
    )
    assert_rows_equal(decoded_df, [(1, 1, 1, at(), "CARD", -12, 0, -2)])


def test_post_parsing_follows_xml_syntax_rules(spark):
    invalid_row_result = (None, None, "not a row element")
    expected = {
        """<row Title = 'say "hi"' Id='1'/>""": (1, 'say "hi"', None),
        '<row Title=" &#x1F6B2;&#65;&amp;lt; " id="2" TITLE="x" />': (
            None,
            " 🚲A&lt; ",
            None,
        ),
        '<row Id="1.0" Title="" />': (None, "", "bad Id"),
        '<row Id="1" Id="2" />': invalid_row_result,
        '<row Title="&nbsp;" />': invalid_row_result,
        '<row Title="a < b" />': invalid_row_result,
        '<row Id="1" /><row Id="2" />': invalid_row_result,
    }
    wrapper_lines = ['\ufeff<?xml version="1.0"?>', "<posts>\r", "</posts>"]
    parsed_df = parse_posts(
        spark.createDataFrame(zip([*expected, *wrapper_lines]), "line string")
    )
    actual_df = parsed_df.select("line", "record.id", "record.title", "reason")
    assert_rows_equal(actual_df, [(line, *result) for line, result in expected.items()])


@pytest.mark.parametrize(
    ("keep_nulls", "expected"),
    [(False, (0, "null", datetime(2020, 5, 1))), (True, (None,) * 3)],
)
def test_post_conversion_prints_preview_and_optionally_fills_nulls(
    spark, tmp_path, capsys, keep_nulls, expected
):
    source = write_file(
        tmp_path / "in/posts.xml",
        "<posts>",
        '<row Id="4242" />',
        "<row Id=",
        "</posts>",
    )
    posts_df = dump.run_post_conversion(
        spark, source, str(tmp_path / "out"), datetime(2020, 5, 1), keep_nulls
    )
    assert_rows_equal(posts_df.select("score", "title", "creation_date"), [expected])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/quarantine")).select("line"),
        [("<row Id=",)],
    )
    assert "4242" in capsys.readouterr().out


def test_post_merge_is_order_independent_and_idempotent(spark, tmp_path):
    last_activity_attr = 'LastActivityDate="2020-01-01T00:00:00"'
    write_file(
        tmp_path / "a.xml",
        f'<row Id="1" Title="active" {last_activity_attr} />',
        '<row Id="2" Title="a" />',
    )
    write_file(
        tmp_path / "b.xml",
        '<row Id="1" Title="idle" />',
        '<row Id="2" Title="b" />',
        "<row />",
    )
    for file_name in ("b.xml", "a.xml", "b.xml"):
        posts_df = dump.run_post_merge(
            spark, str(tmp_path / file_name), str(tmp_path / "out")
        )
    assert_rows_equal(posts_df.select("id", "title"), [(1, "active"), (2, "b")])
    assert_rows_equal(
        read_upsert_table(spark, str(tmp_path / "out/quarantine"), "reason string"),
        [("missing Id",)],
    )


def test_language_reports_from_files(spark, tmp_path):
    post_template = '<row CreationDate="{}-01-01" Tags="&lt;c#&gt;&lt;go&gt;&lt;Go&gt;&lt;web&gt;" />'
    posts_dir = write_file(
        tmp_path / "posts/dump.xml",
        post_template.format(2009),
        post_template.format(2010),
    )
    languages_dir = write_file(
        tmp_path / "languages/list.csv", "name,link", "Go,x", "C#,y", "GO,z"
    )
    report_df = languages.run_top_languages(
        spark, posts_dir, languages_dir, str(tmp_path / "top"), places=1
    )
    assert_rows_equal(report_df, [(2010, "c#", 1, 1)])
    index_df = languages.run_tag_index(
        spark, posts_dir, languages_dir, str(tmp_path / "index")
    )
    assert_rows_equal(
        index_df.filter("is_language AND post_year = 2009").select("tag_no"),
        [(1,), (2,)],
    )
    assert len(list(tmp_path.glob("index/post_year=*"))) == 2


def test_bike_report_is_partitioned_by_section(spark, tmp_path):
    trip_template = "{},{},2023-01-01 9:5,A,1,2023-01-01 9:6,B,3,{},Member,"
    trips_dir = write_file(
        tmp_path / "trips/a.csv",
        trip_template.format(1, 10801, 5),
        trip_template.format(2, 10801, 6),
        "?",
    )
    stations_dir = write_file(
        tmp_path / "stations/a.csv", "1,A,0,0,9,T,", "1,A,0,90,9,T,", "2,B,0,180,9,T,,x"
    )
    assert_rows_equal(
        run_bike_report(spark, trips_dir, stations_dir, str(tmp_path / "out")),
        [
            *[("start_join", None, None, 4.0), ("end_join", None, None, 0.0)],
            *[
                ("busiest_bike", 6, None, 10801.0),
                ("busiest_bike_trip", 2, None, 10801.0),
            ],
            *[("long_trip", 1, None, 10801.0), ("long_trip", 2, None, 10801.0)],
            *[
                ("bike_count", None, None, 2.0),
                ("farthest_stations", 2, 1, np.pi * 6372.795),
            ],
        ],
    )
    assert len(list(tmp_path.glob("out/reports/report=*"))) == 7
    assert spark.read.parquet(str(tmp_path / "out/trips/quarantine")).count() == 1
