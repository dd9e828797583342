"""Tests that requests are answered as of their issue time, regardless of request and event arrival order."""

from __future__ import annotations

import math
import uuid
from importlib import resources
from random import Random

import pytest

from kerbline import catalog
from kerbline.plans.dispatch import conditions, nearest, snapshots
from kerbline.plans.dispatch.statuses import (
    SnapshotTimes,
    select_taxi_events,
    taxi_statuses,
)
from kerbline.sources.tables import RIDE_EVENTS, TAXI_QUERIES, TAXI_REQUESTS
from tests.awkward import generate_edge_case_rows
from tests.inputs import MUSEUM, STATION, make_query, end, create_df, request, start
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    connect_duckdb,
    collect_sorted_rows,
    get_sample_tables_dir,
    settings,
)

STATION_REQUEST_BODY = "{}, {}".format(*STATION)


def test_early_requests_are_buffered_and_late_requests_are_answered_as_of_issue_time(
    pipeline,
):
    job = pipeline(snapshots.stream_ongoing_rides, RIDE_EVENTS, TAXI_REQUESTS)
    answer_schema = "request_id bigint, ride_id bigint, elapsed_minutes bigint"
    requests = [request(1, "ongoing", 20, "15"), request(2, "ongoing", 20, "soon")]
    job.deliver([start(1, 0), start(2, 0, taxi=2), start(3, 10, taxi=3)], requests)
    assert_rows_equal(job.revised(answer_schema), [])
    assert_rows_equal(job.appended("request_id bigint", "quarantine"), [(2,)])
    job.deliver([end(2, 0, 20, taxi=2), start(4, 30, taxi=4), start(5, 40, taxi=5)])
    assert_rows_equal(job.revised(answer_schema), [(1, 1, 20)])
    assert job.kept("current").num_rows == 5
    job.deliver([], [request(3, "ongoing", 5, "5")])
    assert_rows_equal(job.revised(answer_schema), [(1, 1, 20), (3, 1, 5), (3, 2, 5)])
    job.deliver([end(1, 0, 12, arrives=50)])
    assert_rows_equal(job.revised(answer_schema), [(3, 1, 5), (3, 2, 5)])


def test_filter_emits_snapshot_then_live_matches_until_replaced(pipeline):
    job = pipeline(snapshots.stream_taxi_filters, RIDE_EVENTS, TAXI_REQUESTS)
    job.deliver(
        [start(1, 0), start(2, 10, taxi=2), end(1, 0, 20)],
        [request(1, "filter", 5, "is_start = 1")],
    )
    later_requests = [
        request(2, "filter", 25, "wheels = 4"),
        request(3, "filter", 40, "is_start = 0"),
    ]
    job.drain(
        [start(3, 30, taxi=3), start(4, 50, taxi=4), end(2, 10, 60, taxi=2)],
        later_requests,
    )
    assert_rows_equal(
        job.appended("request_id bigint, ride_id bigint, phase string", "answers"),
        [
            (1, 1, "snapshot"),
            (1, 2, "live"),
            (1, 3, "live"),
            (3, 1, "snapshot"),
            (3, 2, "live"),
        ],
    )
    assert not (job.output / "withdrawn").exists()


@pytest.mark.parametrize(
    ("stream", "report", "schema"),
    [
        (
            snapshots.stream_ongoing_rides,
            snapshots.ongoing_rides_stream,
            snapshots.ONGOING_RIDE,
        ),
        (
            snapshots.stream_taxi_filters,
            snapshots.taxi_filter_requests_stream,
            snapshots.FILTER_MATCH,
        ),
        (
            nearest.stream_expiring_nearest_taxi,
            nearest.nearest_taxi_expiring_stream,
            nearest.REPORT_SCHEMA,
        ),
    ],
)
def test_late_and_replayed_data_converges_to_reference_sql(
    pipeline, awkward_tables, stream, report, schema
):
    rng = Random(7)
    rows_by_table = generate_edge_case_rows(seed=1)
    batches = [([], []) for _ in range(4)]
    for source_index, (table, time_col) in enumerate(
        {RIDE_EVENTS: "start_time", TAXI_REQUESTS: "issued_at"}.items()
    ):
        for row in rows_by_table[table]:
            batch_index = sum(row[time_col] > at(minute) for minute in (15, 700, 1500))
            batches[min(batch_index + rng.choice([0, 0, 0, 1]), 3)][
                source_index
            ].append(row)
    job = pipeline(stream, RIDE_EVENTS, TAXI_REQUESTS)
    for batch in batches[:-1]:
        job.deliver(*batch)
    job.drain(*batches[-1])
    assert job.appended(schema, "withdrawn").count() > 0
    assert_matches_sql(
        job.revised(schema).toArrow(), catalog.get_reference_sql(report), awkward_tables
    )


def test_status_is_replicated_only_for_request_times_in_its_validity_interval(spark):
    events = [
        start(100 * taxi + minute, minute, taxi=taxi)
        for taxi in range(20)
        for minute in range(100)
    ]
    requests_df = create_df(
        spark,
        TAXI_REQUESTS,
        [
            request(request_id, "ongoing", minute, "0")
            for request_id, minute in enumerate([3, 3, 80.5])
        ],
    )
    assert (
        SnapshotTimes(requests_df)
        .spread(
            taxi_statuses(select_taxi_events(create_df(spark, RIDE_EVENTS, events)))
        )
        .count()
        == 40
    )


def test_query_taxis_accepts_arbitrary_sql_condition(spark):
    events = [
        start(1, 0),
        end(1, 0, 5),
        start(2, 7),
        end(2, 7, 9, goal=STATION),
        end(3, 0, 9, taxi=2),
    ]
    near_museum = "NOT is_start AND planar_km({}, {}, end_lon, end_lat) < 1".format(
        *MUSEUM
    )
    result_df = snapshots.query_taxis(
        create_df(spark, RIDE_EVENTS, events * 2), near_museum, at(6)
    )
    assert_rows_equal(
        result_df.select("ride_id", "phase", "age_minutes"),
        [(1, "snapshot", 1), (3, "live", 0)],
    )


def test_running_job_accepts_conditions_and_quarantines_invalid_ones(spark, pipeline):
    job = pipeline(conditions.stream_taxi_queries, RIDE_EVENTS, TAXI_QUERIES)
    match_schema = "query_id bigint, ride_id bigint, phase string"
    near_museum = make_query(
        1, 6, "NOT is_start AND distance_km({}, {}, lon, lat) < 1".format(*MUSEUM)
    )
    events = [
        end(1, 0, 5),
        end(2, 7, 9, goal=STATION),
        end(3, 0, 9, taxi=2),
        end(4, 0, 30, taxi=3),
        start(5, 60),
    ]
    job.deliver(events, [near_museum, make_query(2, 7, "is_start AND")])
    assert_rows_equal(
        job.revised(match_schema), [(1, 1, "snapshot"), (1, 3, "live"), (1, 4, "live")]
    )
    assert_rows_equal(
        job.appended("query_id bigint, reason string", "quarantine"),
        [(2, "PARSE_SYNTAX_ERROR")],
    )

    late_query = make_query(
        3,
        20,
        "hour(watermark) = 8 AND (1 / (taxi_id - 1) = 1 OR lon IS NULL) -- zone, zero, NaN",
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        job.drain(
            [end(6, 0, 25, taxi=9, goal=(math.nan, 40.0), arrives=70)], [late_query]
        )
        assert spark.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert_rows_equal(
        job.revised(match_schema),
        [(1, 1, "snapshot"), (1, 3, "live"), (3, 3, "snapshot"), (3, 6, "live")],
    )


def test_condition_must_be_single_deterministic_boolean_expression_on_event(spark):
    valid = [
        "TRUE",
        " Is_Start /* or now() */ ",
        "'select' != '--'",
        "extract(hour FROM watermark) > 1 -- )",
    ]
    invalid = [
        *[
            None,
            "",
            "-- nothing",
            "is_start AND",
            "is_start AS x",
            "is_start) OR (true",
            "is_start, true",
        ],
        *[
            "is_start; SELECT 1",
            "passenger_cnt + 1",
            "arrival_time IS NULL",
            "distance_km(lon, lat) < 1",
        ],
        *[
            "count(*) > 3",
            "rank() OVER (ORDER BY lon) = 1",
            "explode(array(true))",
            "rand() < 0.5",
        ],
        *[
            "(SELECT true)",
            "event_time < current_timestamp",
            "NOW() > watermark",
            "unix_timestamp( ) > 0",
        ],
        "reflect('java.lang.System', 'nanoTime') != ''",
    ]
    assert list(conditions.find_invalid_conditions(spark, valid + invalid)) == invalid


def test_stored_condition_results_match_duckdb(spark):
    tables_dir = get_sample_tables_dir("sf0.001")
    connection = connect_duckdb(tables_dir)
    connection.sql("""
        CREATE MACRO single(x) AS x::DOUBLE::FLOAT::DOUBLE;
        CREATE MACRO distance_km(x, y, u, v) AS
            110.25 * sqrt(pow(single(y) - single(v), 2) + pow((single(x) - single(u)) * cos(single(v)), 2));
    """)
    queries = collect_sorted_rows(
        connection.sql(
            "SELECT issued_at, query_id, body FROM taxi_queries"
        ).to_arrow_table()
    )
    invalid_conditions = conditions.find_invalid_conditions(
        spark, [body for _, _, body in queries]
    )
    valid_queries = [row for row in queries if row[2] not in invalid_conditions]
    assert (len(valid_queries), len(queries)) == (23, 36)

    expected = []
    sql = (
        resources.files(conditions.__package__) / "matches_of_one_condition.sql"
    ).read_text()
    for (issued_at, query_id, body), (replaced_at, *_) in zip(
        valid_queries, [*valid_queries[1:], [None]]
    ):
        matches = connection.execute(
            sql.format(body), {"issued_at": issued_at, "replaced_at": replaced_at}
        )
        expected += [(query_id, *match) for match in matches.fetchall()]
    result_df = conditions.taxi_query_sql(spark, tables_dir)
    assert_rows_equal(
        result_df.select("query_id", "ride_id", "is_start", "phase"), expected
    )


def test_nearest_taxi_is_upserted_as_dropoffs_arrive(pipeline):
    job = pipeline(nearest.stream_nearest_taxi, RIDE_EVENTS, TAXI_REQUESTS)
    job.deliver([end(1, 0, 1, taxi=1, goal=STATION), end(2, 0, 6, taxi=2)])
    job.deliver([], [request(1, "nearest", 5, STATION_REQUEST_BODY)])
    assert_rows_equal(
        job.upserted("request_id bigint, taxi_id bigint", "answers"), [(1, 2)]
    )
    job.deliver(
        [
            end(3, 0, 7, taxi=9, goal=STATION, arrives=300),
            end(4, 0, 300, taxi=8, goal=STATION),
        ]
    )
    assert_rows_equal(
        job.upserted(nearest.NEAREST_TAXI_SCHEMA, "answers"), [(1, 8, 0.0)]
    )


def test_late_request_joins_previously_received_dropoffs(pipeline):
    job = pipeline(nearest.stream_nearest_taxi, RIDE_EVENTS, TAXI_REQUESTS)
    job.deliver([end(1, 0, 6, taxi=1, goal=STATION), end(2, 0, 2000, taxi=2)])
    job.deliver([], [request(1, "nearest", 5, STATION_REQUEST_BODY)])
    assert_rows_equal(
        job.upserted(nearest.NEAREST_TAXI_SCHEMA, "answers"), [(1, 1, 0.0)]
    )


def test_best_distances_and_requests_expire(pipeline):
    job = pipeline(nearest.stream_expiring_nearest_taxi, RIDE_EVENTS, TAXI_REQUESTS)
    dropoffs = [
        end(1, 0, 10),
        end(2, 0, 20, goal=STATION),
        end(3, 0, 500),
        end(4, 0, 501),
        start(8, 502),
    ]
    job.deliver(
        dropoffs,
        [
            request(1, "nearest", 0, STATION_REQUEST_BODY),
            request(2, "nearest", 15, "0, 0"),
        ],
    )
    job.deliver(
        [end(5, 0, 600, goal=STATION), start(9, 700)],
        [request(3, "nearest", 600, "0, 0")],
    )
    assert_rows_equal(
        job.appended("request_id bigint, ride_id bigint", "answers"),
        [(1, 1), (1, 2), (1, 4)],
    )
    assert job.kept("recent").num_rows == 0


def test_expiring_reports_match_sequential_scan_with_bounded_job_count(spark):
    def verify_and_count_jobs(days: int) -> int:
        rng = Random(days)
        # Bursts one TTL apart place competing dropoffs just before, at and just after the expiry time.
        minutes = sorted(
            160 * rng.randrange(9 * days) + rng.randrange(4) for _ in range(25 * days)
        )
        dropoffs = [
            (ride_id, minute, rng.randrange(6))
            for ride_id, minute in enumerate(minutes)
        ]
        expected = []
        for dropoff in dropoffs:
            if (
                not expected
                or dropoff[2] < expected[-1][2]
                or dropoff[1] > expected[-1][1] + 480
            ):
                expected.append(dropoff)

        events = [
            end(ride_id, 0, minute, goal=(STATION[0], STATION[1] + distance / 100))
            for ride_id, minute, distance in dropoffs
        ]
        input_dfs = create_df(spark, RIDE_EVENTS, events), create_df(
            spark, TAXI_REQUESTS, [request(1, "nearest", 0, STATION_REQUEST_BODY)]
        )
        job_group = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(job_group, "counted by a test")
        assert_rows_equal(
            nearest.build_expiring_reports(*input_dfs).select("ride_id"),
            [report[:1] for report in expected],
        )
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert verify_and_count_jobs(days=60) <= verify_and_count_jobs(days=2) + 3
