"""Tests that validate approximate reports against exact counts, brute-force results or held-out rides."""

from __future__ import annotations

import math
import re
from collections import Counter
from xml.etree import ElementTree

import numpy as np
import pytest

from kerbline.plans.bikes.stations import station_flow_rank
from kerbline.plans.bikes.usage import approx_bike_counts
from kerbline.plans.events.lateness import QUANTILES, approx_arrival_delay_quantiles
from kerbline.plans.places.stands import pickup_stand_clusters, propose_stands
from kerbline.plans.posts.languages import approx_frequent_tags, estimate_frequent_tags
from kerbline.plans.rides.counts import approx_active_taxis_stream
from kerbline.plans.travel_time.regression import (
    run_city_regression,
    travel_time_regression,
)
from kerbline.settings import REPLAY_DELIVERIES
from kerbline.sources.tables import RIDE_EVENTS
from tests.inputs import end, create_df, start, write_tables
from tests.support import (
    assert_rows_equal,
    at,
    connect_duckdb,
    collect_sorted_rows,
    get_sample_tables_dir,
    settings,
)

KM_PER_DEGREE = np.array([84, 110.25])


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request):
    if request.param == "sample":
        return get_sample_tables_dir("sf0.01")
    return request.getfixturevalue(f"{request.param}_tables")


def test_approx_bike_counts_are_close_to_exact_counts(spark, tables):
    exact_counts = connect_duckdb(tables).sql("""
        WITH trips AS (FROM bike_trips WHERE bike_id IS NOT NULL)
        SELECT 'terminal', start_terminal::VARCHAR, count(DISTINCT bike_id) FROM trips
            WHERE start_terminal IS NOT NULL GROUP BY 2
        UNION ALL SELECT 'month', strftime(start_date, '%Y-%m'), count(DISTINCT bike_id) FROM trips
            GROUP BY 2
        UNION ALL SELECT 'all', 'all', count(DISTINCT bike_id) FROM trips
    """)
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(approx_bike_counts(spark, tables))
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact_counts.fetchall()}, rel=0.05, abs=2
    )


def test_approx_active_taxis_are_close_to_exact_counts(spark, tables):
    exact_counts = connect_duckdb(tables).sql("""
        SELECT to_timestamp(closes), count(DISTINCT taxi_id), count(DISTINCT driver_id)
        FROM (SELECT *, if(is_start, start_time, end_time) AS happened,
                     300 * (epoch_us(happened) // 300000000 + unnest([1, 2, 3])) AS closes
              FROM ride_events)
        WHERE arrival_time <= happened + INTERVAL 60 SECONDS
        GROUP BY 1
    """)
    with settings(spark, {REPLAY_DELIVERIES.key: 3}):
        estimates = collect_sorted_rows(approx_active_taxis_stream(spark, tables))
    for estimate, expected in zip(
        estimates, collect_sorted_rows(exact_counts.to_arrow_table()), strict=True
    ):
        assert estimate[0] == expected[0]
        assert estimate[1:] == pytest.approx(expected[1:], rel=0.05, abs=3)


def test_delay_quantiles_have_small_rank_error(spark, tables):
    event_time_exprs = dict.fromkeys(
        ["car_events", "trades", "customer_updates", "user_events"], "ts"
    )
    event_time_exprs.update(
        ride_events="if(is_start, start_time, end_time)", fare_events="start_time"
    )
    estimates = (
        approx_arrival_delay_quantiles(spark, tables).orderBy("quantile").collect()
    )
    for table, time_expr in event_time_exprs.items():
        query = f"SELECT (epoch_us(arrival_time) - epoch_us({time_expr})) / 1000 AS ms FROM {table}"
        delays = connect_duckdb(tables).sql(query).fetchnumpy()["ms"]
        rows, row_count = [row for row in estimates if row.source_table == table], len(
            delays
        )
        assert [row.quantile for row in rows] == (list(QUANTILES) if row_count else [])
        for row in rows:
            assert row.row_count == row_count and row.delay_ms in delays
            assert (delays < row.delay_ms).sum() <= (
                row.quantile + 0.0005
            ) * row_count + 1
            assert (delays <= row.delay_ms).sum() >= (
                row.quantile - 0.0005
            ) * row_count - 1


def _assert_frequent_tag_estimates(
    estimates: list[tuple], exact_counts: Counter
) -> None:
    total = exact_counts.total()
    assert {tag for tag, count in exact_counts.items() if count >= 0.005 * total} <= {
        row[0] for row in estimates
    }
    for tag, estimate, reported_total in estimates:
        assert reported_total == total and exact_counts[tag] >= 0.003 * total
        assert abs(estimate - exact_counts[tag]) <= math.ceil(0.001 * total)


def test_frequent_tags_match_xml_parser_counts(spark, tables):
    exact_counts = Counter()
    for (line,) in (
        connect_duckdb(tables)
        .sql("SELECT coalesce(line, '') FROM post_lines")
        .fetchall()
    ):
        try:
            exact_counts.update(
                re.findall("<([^>]+)>", ElementTree.fromstring(line).get("Tags", ""))
            )
        except ElementTree.ParseError:
            continue
    _assert_frequent_tag_estimates(
        collect_sorted_rows(approx_frequent_tags(spark, tables)), exact_counts
    )


def test_frequent_tags_stay_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    tags_df = spark.range(300_000).selectExpr(
        "string(if(id % 4 = 0, -(id % 180), id)) AS tag"
    )
    _assert_frequent_tag_estimates(
        collect_sorted_rows(estimate_frequent_tags(tags_df)),
        Counter(tags_df.toArrow()["tag"].to_pylist()),
    )


def test_station_pagerank_matches_stationary_distribution(spark, tables):
    connection = connect_duckdb(tables)
    stations = [
        row[0]
        for row in connection.sql(
            "SELECT station_id FROM bike_stations ORDER BY 1"
        ).fetchall()
    ]
    trip_counts = np.zeros((len(stations), len(stations)))
    query = "SELECT DISTINCT trip_id, start_terminal, end_terminal FROM bike_trips"
    for _, origin, destination in connection.sql(query).fetchall():
        if origin in stations and destination in stations:
            trip_counts[stations.index(origin), stations.index(destination)] += 1
    departures = trip_counts.sum(axis=1)
    transition_matrix = 0.85 * trip_counts / np.maximum(departures, 1)[:, None]
    transition_matrix += (1 - transition_matrix.sum(axis=1, keepdims=True)) / max(
        len(stations), 1
    )
    stationary_probs = np.linalg.matrix_power(transition_matrix, 512).diagonal()
    assert_rows_equal(
        station_flow_rank(spark, tables),
        zip(stations, map(int, departures), stationary_probs.tolist()),
    )


def _assert_stand_clustering(stands: list[tuple], pickups: np.ndarray) -> None:
    assert [stand[0] for stand in stands] == list(
        range(1, min(20, len(np.unique(pickups, axis=0))) + 1)
    )
    if not stands:
        return
    assert stands == sorted(stands, key=lambda stand: stand[1:3])
    points = pickups * KM_PER_DEGREE
    centroids = np.array([stand[1:3] for stand in stands]) * KM_PER_DEGREE
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    for cluster_index, (*_, count, squared_km) in enumerate(stands):
        in_cluster = squared_distances.argmin(axis=1) == cluster_index
        assert count == in_cluster.sum() >= 1
        assert squared_km == pytest.approx(
            squared_distances[in_cluster, cluster_index].sum(), abs=1e-6
        )
        assert (
            np.hypot(*(points[in_cluster].mean(axis=0) - centroids[cluster_index]))
            <= 0.1
        )
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.1 * ((points - points.mean(axis=0)) ** 2).sum() + 1e-9
    )


def test_stands_are_centroids_of_pickup_clusters(spark, tables):
    pickups = connect_duckdb(tables).sql("""
        SELECT lon, lat
        FROM (SELECT DISTINCT ride_id, start_lon::DOUBLE AS lon, start_lat::DOUBLE AS lat
              FROM ride_events WHERE is_start)
        WHERE lon BETWEEN -74.05 AND -73.7 AND lat BETWEEN 40.5 AND 41
    """)
    _assert_stand_clustering(
        collect_sorted_rows(pickup_stand_clusters(spark, tables)),
        np.array(pickups.fetchall()),
    )


@pytest.mark.parametrize("distinct", [1, 5])
def test_nearby_distinct_points_form_separate_clusters(spark, distinct):
    pickups = np.array(
        [(-73.98, 40.75 + 1e-5 * (i % distinct)) for i in range(12)], "float32"
    )
    rides_df = create_df(
        spark,
        RIDE_EVENTS,
        [start(ride_id, 0, origin=point) for ride_id, point in enumerate(pickups)],
    )
    _assert_stand_clustering(
        collect_sorted_rows(propose_stands(rides_df)), pickups.astype(float)
    )


def test_regression_outperforms_mean_baseline_on_holdout_set(spark, tmp_path):
    tables_dir = get_sample_tables_dir("sf0.01")
    prediction_rows = collect_sorted_rows(
        run_city_regression(spark, RIDE_EVENTS.path_in(tables_dir), str(tmp_path))
    )
    rides = connect_duckdb(tables_dir).sql("""
        SELECT DISTINCT ride_id, (epoch_us(end_time) - epoch_us(start_time)) / 6e7 AS minutes,
               end_time < '2024-03-06' AS trains, start_time >= '2024-03-06' AS is_later
        FROM ride_events
        WHERE NOT is_start AND minutes > 0 AND minutes <= 120
          AND least(start_lon, end_lon)::DOUBLE >= -74.05 AND least(start_lat, end_lat) >= 40.5
          AND greatest(start_lon, end_lon)::DOUBLE <= -73.7 AND greatest(start_lat, end_lat) <= 41
          AND start_lon + start_lat + end_lon + end_lat IS NOT NULL
        ORDER BY ride_id
    """).df()
    holdout = rides[rides.is_later]
    ride_ids, actual, predicted = map(np.array, zip(*prediction_rows))
    assert list(ride_ids) == list(holdout.ride_id) and actual == pytest.approx(
        holdout.minutes
    )
    model_mae = abs(predicted - actual).mean()
    baseline_mae = abs(rides[rides.trains].minutes.mean() - actual).mean()
    assert predicted.min() >= 0 and model_mae <= 0.8 * baseline_mae
    errors_df = spark.read.parquet(str(tmp_path / "errors"))
    assert_rows_equal(errors_df, [(len(holdout), model_mae, baseline_mae)])


def test_regression_predictions_are_within_valid_range(spark, tables):
    assert all(
        0 <= row[2] <= 120
        for row in collect_sorted_rows(travel_time_regression(spark, tables))
    )


@pytest.mark.parametrize(
    ("training", "expected"), [([], None), ([10], 10.0), ([10, 20], 15.0)]
)
def test_regression_handles_empty_or_tiny_training_set(
    spark, tmp_path, training, expected
):
    rides = [end(minutes, 0, minutes) for minutes in training] + [end(99, 60, 67)]
    rides_path = RIDE_EVENTS.path_in(write_tables(tmp_path, {RIDE_EVENTS: rides}))
    predictions_df = run_city_regression(
        spark, rides_path, str(tmp_path / "output"), cutoff=at(60)
    )
    assert collect_sorted_rows(predictions_df) == [
        (99, 7.0, pytest.approx(expected, abs=0.01))
    ]
