"""Test reports against hand-computed results on small synthetic inputs covering ties, nulls and boundaries."""

from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pytest

from kerbline import catalog
from kerbline.sources import tables
from tests.inputs import (
    MUSEUM,
    NORTH_POLE,
    STATION,
    end,
    fare,
    make_sensor_reading,
    request,
    start,
    make_user_event,
    write_tables,
)
from tests.support import assert_rows_equal, at

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
MIDNIGHT_MINUTE = 16 * 60
STATION_CELL, MUSEUM_CELL = 49789, 47551

# Distance between two points 1/16 of a degree apart on the same meridian.
STEP_KM = 110.25 / 16


def north(steps: int) -> tuple[float, float]:
    return -73.875, 40.75 + steps / 16


def to_float32(*values: float) -> list[float]:
    return np.array(values, np.float32).tolist()


def trip(
    trip_id, bike_id, start_day, origin, destination, duration=60, end_day=None
) -> dict:
    dates = {
        "start_date": datetime(2023, 1, start_day),
        "end_date": end_day and datetime(2023, 1, end_day, 23, 59),
    }
    terminals = {"start_terminal": origin, "end_terminal": destination}
    return {
        "trip_id": trip_id,
        "bike_id": bike_id,
        "duration": duration,
        **dates,
        **terminals,
    }


def make_archive_rows(*lines: str | None) -> list[dict]:
    return [
        {"line_id": line_id, "file_name": "dump", "line": line}
        for line_id, line in enumerate(lines)
    ]


def make_post_line(tags: str, year: int = 2015) -> str:
    escaped_tags = "".join(f"&lt;{tag}&gt;" for tag in tags.split())
    return f'<row CreationDate="{year}" Tags="{escaped_tags}" />'


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, **rows_by_table: list[dict]):
        inputs = {
            getattr(tables, table_name.upper()): rows
            for table_name, rows in rows_by_table.items()
        }
        return catalog.reports()[name](spark, write_tables(tmp_path, inputs))

    return run_report


def test_driver_daily_earnings(report):
    rides = [
        *[end(1, 0, 30)] * 2,
        end(2, 40, 55),
        end(3, MIDNIGHT_MINUTE - 5, MIDNIGHT_MINUTE + 10),
        end(4, 9, 9),
        start(5, 0),
    ]
    fares = [
        *[fare(1, 0, tip=-2)] * 2,
        {**fare(2, 0), "tip": None, "total_fare": None},
        fare(4, 9),
        fare(5, 0),
    ]
    result_df = report(
        "driver_daily_earnings",
        ride_events=[*rides, end(6, MIDNIGHT_MINUTE, MIDNIGHT_MINUTE + 0.5)],
        fare_events=fares,
    )
    assert_rows_equal(
        result_df,
        [
            (1, MONDAY, 3, 1, 60.0, 8.0, -2.0, 8.0),
            (1, TUESDAY, 1, 1, 0.5, 0.0, 0.0, 0.0),
        ],
    )


def test_taxi_idle_gaps(report):
    rides = [
        *[end(7, 0, 10, goal=north(1))] * 2,
        end(3, 12, 20, origin=north(0), goal=(None, 40.75), driver=2),
        end(4, 12, 30, driver=2),
        start(5, 40),
        end(6, 50, 60, taxi=2),
    ]
    assert_rows_equal(
        report("taxi_idle_gaps", ride_events=rides),
        [(3, 1, 7, 120.0, True, STEP_KM), (4, 1, 3, -480.0, False, None)],
    )


def test_rides_in_progress(report):
    short_rides = [
        *[end(1, 0, 2)] * 2,
        {**end(2, 0.5, 2.5), "passenger_cnt": 4},
        end(3, 5.1, 5.9),
        end(4, 7, 7),
        start(5, 0),
    ]
    day_long_rides = [end(6, 100, 1540), end(7, 100, 1540.01)]
    expected_day_long = [(at(minute), 1, 1) for minute in range(100, 1540)]
    result_df = report("rides_in_progress", ride_events=short_rides + day_long_rides)
    assert_rows_equal(
        result_df, [(at(0), 1, 1), (at(1), 2, 5), (at(2), 1, 4), *expected_day_long]
    )


def test_origin_destination_flows(report):
    museum_rides = [end(1, 0, -4), end(2, 0, 0), *[end(3, 0, 3)] * 3, end(4, 0, 50)]
    other_rides = [
        end(5, 0, 7, origin=MUSEUM, goal=STATION),
        end(6, 0, 1, goal=STATION),
        end(7, 0, 9, goal=NORTH_POLE),
    ]
    fares = [*[fare(1, 0, tip=3)] * 2, fare(2, 0), {**fare(3, 0), "total_fare": None}]
    assert_rows_equal(
        report(
            "origin_destination_flows",
            ride_events=museum_rides + other_rides,
            fare_events=fares,
        ),
        [
            (STATION_CELL, MUSEUM_CELL, 4, 4, 1.5, 11.5),
            (MUSEUM_CELL, STATION_CELL, 1, 1, 7.0, None),
            (STATION_CELL, STATION_CELL, 1, 1, 1.0, None),
        ],
    )


def test_busy_zones(report):
    # (grid column, grid row, minute, event count). The last cell of a row is not adjacent to the first of the next.
    cells = [
        (5, 5, 0, 20),
        (6, 6, 0, 21),
        (5, 7, 0, 20),
        (7, 7, 0, 19),
        (8, 8, 0, 20),
        (5, 6, MIDNIGHT_MINUTE, 20),
    ]
    cells += [(249, 1, 0, 20), (0, 2, 0, 20)]
    rides = [
        start(
            100 * cell_index + ride_index,
            minute,
            origin=(-74.0493 + 0.0014 * x, 40.9994 - 0.00125 * y),
        )
        for cell_index, (x, y, minute, event_count) in enumerate(cells)
        for ride_index in [0, *range(event_count)]
    ]
    connected = [
        (MONDAY, cell, event_count, 1255, 3, 61)
        for cell, event_count in ((1255, 20), (1506, 21), (1755, 20))
    ]
    isolated = [(MONDAY, 2008), (MONDAY, 499), (MONDAY, 500), (TUESDAY, 1505)]
    assert_rows_equal(
        report("busy_zones", ride_events=rides),
        connected + [(day, cell, 20, cell, 1, 20) for day, cell in isolated],
    )


def test_event_grid_locations(report):
    points = [
        (-73.9947, 41.0),
        (-73.9947, 41.001),
        (73.9947, 40.750626),
        (None, 40.75),
        (math.nan, 40.75),
        (-180.5, 40.75),
    ]
    rides = [start(9, 0), *[end(9, 0, 5, goal=STATION, origin=MUSEUM)] * 2]
    rides += [start(ride_id, 0, origin=point) for ride_id, point in enumerate(points)]
    assert_rows_equal(
        report("event_grid_locations", ride_events=rides).drop("lon", "lat"),
        [
            *(
                (9, is_start, True, STATION_CELL, *to_float32(-73.9947, 40.750625))
                for is_start in (True, False)
            ),
            (0, True, True, 39, *to_float32(-73.9947, 40.999375)),
            (1, True, False, -211, None, None),
            (2, True, False, STATION_CELL, None, None),
            *((ride_id, True, False, None, None, None) for ride_id in (3, 4, 5)),
        ],
    )


def test_nearest_free_taxis(report):
    rides = [
        *[end(1, 0, 5, taxi=1, goal=north(0)), start(2, 10, taxi=1)],
        *[start(4, 10, taxi=2), end(3, 0, 10, taxi=2, goal=north(1))],
        *[
            end(5, 0, 8, taxi=3, goal=north(0)),
            *[end(6, 0, 8, taxi=3, goal=north(-1))] * 2,
        ],
        *[
            end(7, 0, 6, taxi=4, goal=north(0)),
            end(8, 0, 7, taxi=4, goal=(math.nan, 40.75)),
        ],
        *[end(9, 0, 9, taxi=5, goal=north(2)), end(10, 0, 9, taxi=6, goal=north(3))],
    ]
    request_args = [
        (10, "-73.875,40.75"),
        (5, "-73.875, 40.75"),
        (4, "-73.875,40.75"),
        (10, "0,40.75"),
        (10, "here"),
    ]
    requests = [
        request(request_id, "nearest", *args)
        for request_id, args in enumerate(request_args)
    ]
    assert_rows_equal(
        report("nearest_free_taxis", ride_events=rides, taxi_requests=requests),
        [
            (0, 1, 2, at(10), STEP_KM),
            (0, 2, 3, at(8), STEP_KM),
            (0, 3, 5, at(9), 2 * STEP_KM),
            (1, 1, 1, at(5), 0.0),
        ],
    )


STATIONS = [
    {"station_id": 1, "lon": 0.0, "lat": 0.0, "landmark": "Town"},
    {"station_id": 2, "lon": 90.0, "lat": 0.0},
    {"station_id": 3, "lon": math.nan, "lat": 0.0},
]


def test_station_daily_flows(report):
    trips = [
        *[trip(1, 1, 1, 1, 2, end_day=2)] * 2,
        trip(2, 1, 1, 1, 1),
        trip(3, 1, 3, 99, 1, end_day=3),
        trip(4, 1, 2, 2, None),
    ]
    assert_rows_equal(
        report("station_daily_flows", bike_trips=trips, bike_stations=STATIONS),
        [
            (1, date(2023, 1, 1), "Town", 2, 0, -2),
            (1, date(2023, 1, 3), "Town", 0, 1, -1),
            (2, date(2023, 1, 2), None, 1, 1, 0),
        ],
    )


TIED_BIKE_TRIPS = [
    *[trip(1, 7, 1, 1, 2, 10_800)] * 2,
    trip(2, 7, 2, 1, 3, 1),
    *[
        trip(5, 8, 1, 2, 2, None),
        trip(4, 8, 2, 1, 99, 10_801),
        trip(3, 8, 2, None, 1, 0),
    ],
    trip(6, 9, 1, 1, 1, None),
    trip(7, None, 1, 1, 2, 99_999),
]


def test_bike_usage_ranking(report):
    assert_rows_equal(
        report(
            "bike_usage_ranking", bike_trips=TIED_BIKE_TRIPS, bike_stations=STATIONS
        ),
        [
            (8, 3, 10_801, 1, 0.0, 1),
            (7, 2, 10_801, 0, 6372.795 * math.pi / 2, 2),
            (9, 1, 0, 0, 0.0, 3),
        ],
    )


def test_busiest_bike_itinerary(report):
    result_df = report("busiest_bike_itinerary", bike_trips=TIED_BIKE_TRIPS)
    assert_rows_equal(
        result_df.drop("start_date", "end_date"),
        [
            (5, 8, 1, 2, 2, None, 0),
            (3, 8, 2, None, 1, 0, 0),
            (4, 8, 3, 1, 99, 10_801, 10_801),
        ],
    )


def test_bike_relocations(report):
    first_bike_trips = [
        *[trip(2, 7, 1, 2, 1)] * 2,
        trip(1, 7, 1, 5, 1),
        trip(3, 7, 2, 2, None),
        trip(4, 7, 3, 9, 3),
        trip(5, 7, 4, 3, 4),
    ]
    other_trips = [
        trip(6, 8, 1, 1, 1),
        trip(7, 8, 2, 2, 98),
        trip(8, 8, 3, 99, 1),
        trip(9, None, 1, 1, 1),
        trip(10, None, 2, 2, 2),
    ]
    assert_rows_equal(
        report("bike_relocations", bike_trips=first_bike_trips + other_trips),
        [(1, 2, 3, 2), (98, 99, 1, 1)],
    )


LANGUAGE_ROWS = make_archive_rows(
    "name,link", "Fern,x", "FERN,y", "Élan,x", " Moss,x", "Reed,x", None
)


def test_language_trends(report):
    posts = make_archive_rows(
        make_post_line("fern fern élan Fern moss", 2010),
        make_post_line("fern", 2010),
        make_post_line("élan", 2021),
        make_post_line("reed", 2009),
        None,
    )
    empty_years = [
        (name, year, 0, None, 0)
        for name in ("fern", "élan")
        for year in range(2012, 2021)
    ]
    fern = [
        ("fern", 2010, 3, 0.75, None),
        ("fern", 2011, 0, None, -3),
        ("fern", 2021, 0, 0.0, 0),
    ]
    elan = [
        ("élan", 2010, 1, 0.25, None),
        ("élan", 2011, 0, None, -1),
        ("élan", 2021, 1, 1.0, 1),
    ]
    assert_rows_equal(
        report("language_trends", post_lines=posts, language_lines=LANGUAGE_ROWS),
        empty_years + fern + elan,
    )


def test_language_companion_tags(report):
    posts = make_archive_rows(
        *[make_post_line("fern web web")] * 2,
        make_post_line("fern élan Fern"),
        make_post_line("web"),
        make_post_line("reed"),
        make_post_line(""),
        "<row",
    )
    fern = [
        ("fern", "web", 1, 2, 3, 3, 10 / 9),
        ("fern", "Fern", 2, 1, 3, 1, 5 / 3),
        ("fern", "élan", 3, 1, 3, 1, 5 / 3),
    ]
    elan = [("élan", "Fern", 1, 1, 1, 1, 5.0), ("élan", "fern", 2, 1, 1, 3, 5 / 3)]
    assert_rows_equal(
        report(
            "language_companion_tags", post_lines=posts, language_lines=LANGUAGE_ROWS
        ),
        fern + elan,
    )


def test_car_style_profile(report):
    busy_readings = [
        *[make_sensor_reading(0, -3.9, 0)] * 3,
        make_sensor_reading(15, -7, 5),
    ]
    aggressive_readings = [
        make_sensor_reading(31, -9, 10),
        make_sensor_reading(32, -9, math.nan),
    ]
    other_car_reading = {**make_sensor_reading(99, None), "car_id": "Car"}
    result_df = report(
        "car_style_profile",
        car_events=[
            *busy_readings,
            *aggressive_readings,
            make_sensor_reading(48, -5),
            other_car_reading,
        ],
    )
    assert_rows_equal(
        result_df, [("car", 5, 1, 1, 1, 16.0, -3), ("Car", 1, 1, 0, 0, 0.0, 0)]
    )


def test_car_daily_fuel(report):
    def fuel_reading(
        second: float, event_id: str, speed: float | None, consumption: float | None
    ) -> dict:
        return {
            **make_sensor_reading(60 * MIDNIGHT_MINUTE + second, speed),
            "event_id": event_id,
            "consumption": consumption,
        }

    monday = [
        *[fuel_reading(-20, "a", 120, 24)] * 2,
        fuel_reading(-5, "b", 500, 500),
        fuel_reading(-5, "c", math.inf, 36),
    ]
    tuesday = [
        fuel_reading(5, "d", 90, 9),
        fuel_reading(20.5, "e", None, None),
        fuel_reading(21, "f", 90, 9),
    ]
    assert_rows_equal(
        report("car_daily_fuel", car_events=monday + tuesday),
        [("car", MONDAY, 0.5, 0.2, 0.1, 40.0), ("car", TUESDAY, 0.0, 0.0, 0.0, None)],
    )


def test_lateness_by_source_partition(report):
    early_event = {**make_user_event(1, 1.5, 0), "source_partition": 1, "user_id": None}
    events = [
        early_event,
        make_user_event(2, 0.1, 0),
        make_user_event(3, 1.2, 1),
        make_user_event(4, 0.999, 2),
    ]
    expected_late = [
        (0, 0, 3, 1, 1),
        (0, 200, 3, 1, 1),
        (0, 500, 3, 1, 0),
        (0, 1000, 3, 0, 0),
        (0, 5000, 3, 0, 0),
    ]
    result_df = report("lateness_by_source_partition", user_events=events)
    assert_rows_equal(
        result_df,
        expected_late + [(1, delay, 1, 0, 0) for delay in (0, 200, 500, 1000, 5000)],
    )


TWO_DAY_RIDES = [
    *[end(1, 0, 10), end(1, 0, 10), end(2, 0, 20)],
    *[
        end(3, 0, 5, goal=STATION),
        end(4, 0, 6, goal=STATION),
        end(5, 0, 9, origin=MUSEUM, goal=STATION),
    ],
    *[
        end(6, MIDNIGHT_MINUTE - 12, MIDNIGHT_MINUTE),
        end(7, MIDNIGHT_MINUTE, MIDNIGHT_MINUTE + 22),
    ],
    *[
        end(8, MIDNIGHT_MINUTE, MIDNIGHT_MINUTE, goal=STATION),
        end(9, 0, MIDNIGHT_MINUTE, goal=NORTH_POLE),
    ],
]


def test_travel_time_backtest(report):
    single_sample_ride = end(
        10, MIDNIGHT_MINUTE, MIDNIGHT_MINUTE + 5, origin=MUSEUM, goal=STATION
    )
    result_df = report(
        "travel_time_backtest", ride_events=[*TWO_DAY_RIDES, single_sample_ride]
    )
    assert_rows_equal(
        result_df, [(MONDAY, 5, 0, None, None), (TUESDAY, 4, 2, -2.0, 5.0)]
    )


def test_travel_time_scoring(report):
    start_events = [
        *[start(1, 0)] * 2,
        start(3, 0, goal=STATION),
        start(5, 0, MUSEUM, STATION),
        start(20, 0, goal=north(1)),
    ]
    result_df = report(
        "travel_time_scoring",
        ride_events=[*TWO_DAY_RIDES, *start_events, start(9, 0, goal=NORTH_POLE)],
    )
    assert_rows_equal(
        result_df.select("ride_id", "sample_count", "estimate", "predicted_minutes"),
        [(1, 4, 16.0, 16), (3, 3, None, -1), (5, 1, None, -1), (20, 0, None, -1)],
    )
