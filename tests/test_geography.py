"""Tests for the geospatial helpers and the searches that use them to prune candidates."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from kerbline.catalog import get_reference_sql
from kerbline.functions import geo
from kerbline.functions.rides import END_POINT, START_POINT
from kerbline.functions.sql import register_functions
from kerbline.functions.times import millis_between
from kerbline.plans.bikes.distances import build_distance_table, find_farthest_pair
from kerbline.plans.dispatch import dropoff_search, nearest
from kerbline.plans.places.locations import measure_rides
from kerbline.plans.places.routes import explode_route_cells
from kerbline.sources.tables import BIKE_STATIONS, RIDE_EVENTS, TAXI_REQUESTS
from tests.inputs import end, create_df
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    get_sample_tables_dir,
)


def test_cell_centre_maps_back_to_same_cell(spark):
    cells_df = spark.range(250 * 401).select(F.col("id").cast("int").alias("cell"))
    assert cells_df.filter(
        geo.grid_cell(geo.cell_centre(F.col("cell"))) != F.col("cell")
    ).isEmpty()


def test_sql_functions_match_python_helpers(spark, awkward_tables):
    register_functions(spark)
    rides_df = RIDE_EVENTS.load(spark, awkward_tables)
    cell = geo.grid_cell(START_POINT)
    sql_to_column = {
        "in_city(start_lon, start_lat)": F.coalesce(
            geo.in_city(START_POINT), F.lit(False)
        ),
        "grid_cell(start_lon, start_lat)": cell,
        "cell_centre(grid_cell(start_lon, start_lat)).lon": geo.cell_centre(cell).lon,
        "cell_centre(grid_cell(start_lon, start_lat)).lat": geo.cell_centre(cell).lat,
        "planar_km(start_lon, start_lat, end_lon, end_lat)": geo.planar_km(
            START_POINT, END_POINT
        ),
        "millis_between(start_time, end_time)": millis_between(
            "start_time", "end_time"
        ),
    }
    for sql, column in sql_to_column.items():
        assert rides_df.filter(~F.expr(sql).eqNullSafe(column)).isEmpty(), sql


def test_true_scale_approximates_great_circle_distance(spark):
    rides_df = create_df(
        spark, RIDE_EVENTS, [end(1, 0, 10, origin=(-74.0, 40.75), goal=(-73.9, 40.75))]
    )
    (expected_km,) = rides_df.select(
        geo.great_circle_km(START_POINT, END_POINT)
    ).first()
    assert measure_rides(rides_df, true_scale=True).first().km == pytest.approx(
        expected_km, rel=0.01
    )
    assert measure_rides(rides_df).first().km == pytest.approx(10.98, abs=0.01)


def _compute_expected_route(dx: int, dy: int) -> list[tuple[int, int]]:
    """Return the grid cells from (0, 0) to (dx, dy), computed one step at a time."""
    route = [(0, 0)]
    while route[-1] != (dx, dy):
        x, y = route[-1]
        error_term = 10 * ((2 * x + 1) * dy - (2 * y + 1) * dx)
        route.append((x + (error_term <= dx), y + (error_term > -dx)))
    return route


def test_route_cells_match_iterative_reference(spark):
    def get_cell_centre(x: int, y: int) -> tuple[float, float]:
        return -74.05 + 0.0014 * (x + 0.5), 41 - 0.00125 * (y + 0.5)

    offsets = [
        (dx, dy) for dx in [*range(22), 40, 249] for dy in [*range(-22, 23), -200, 199]
    ]
    rides = [
        end(
            ride_id,
            0,
            1,
            origin=get_cell_centre(0, 200),
            goal=get_cell_centre(dx, 200 + dy),
        )
        for ride_id, (dx, dy) in enumerate(offsets)
    ]
    assert_rows_equal(
        explode_route_cells(create_df(spark, RIDE_EVENTS, rides)),
        [
            (ride_id, step, x + 250 * (200 + (y if dy > 0 else -y)))
            for ride_id, (dx, dy) in enumerate(offsets)
            for step, (x, y) in enumerate(_compute_expected_route(dx, abs(dy)))
        ],
    )


@pytest.mark.parametrize("quantiles", [2, 8])
def test_pruning_with_few_time_quantiles_matches_reference_sql(
    spark, monkeypatch, quantiles
):
    monkeypatch.setattr(dropoff_search, "TIME_QUANTILES", quantiles)
    report = nearest.nearest_taxi_improvements
    tables_dir = get_sample_tables_dir("sf0.01")
    assert_matches_sql(
        report(spark, tables_dir).toArrow(), get_reference_sql(report), tables_dir
    )


def test_nearest_search_prunes_most_candidate_pairs(spark):
    tables_dir = get_sample_tables_dir("sf0.01")
    dropoffs_df = dropoff_search.select_dropoffs(RIDE_EVENTS.load(spark, tables_dir))
    watches_df = nearest.create_watches(TAXI_REQUESTS.load(spark, tables_dir))
    candidates_df = dropoff_search.DropoffSearch(dropoffs_df).contenders(
        watches_df, watches_df.count()
    )
    assert candidates_df.count() < 0.1 * dropoffs_df.count() * watches_df.count()


@pytest.mark.parametrize(
    "place",
    [
        lambda rng: (rng.uniform(21, 22), rng.uniform(44, 45)),
        lambda rng: (rng.uniform(-400, 400), rng.uniform(-120, 120)),
        lambda rng: (float(rng.randrange(3)), 0.0),
        lambda rng: (5.0, 5.0),
    ],
    ids=["town", "globe", "ties", "one spot"],
)
@pytest.mark.parametrize("ids", [1, 2, 1000])
def test_farthest_pair_matches_distance_table_maximum(spark, place, ids):
    rng = Random(ids)
    station_rows = [
        {"station_id": rng.randrange(ids), **dict(zip(("lon", "lat"), place(rng)))}
        for _ in range(300)
    ]
    stations_df = create_df(spark, BIKE_STATIONS, station_rows)
    pairs_df = (
        build_distance_table(stations_df)
        .filter("from_id > to_id")
        .select("from_id", "to_id", "km")
    )
    expected_df = pairs_df.orderBy(
        F.desc("km"), F.desc("from_id"), F.desc("to_id")
    ).limit(1)
    assert_rows_equal(find_farthest_pair(stations_df), collect_sorted_rows(expected_df))
