"""Test the taxi streams batch by batch: output rows, emission timing and state eviction."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from kerbline.plans.analyst.views import stream_sql
from kerbline.plans.fares import pairing, tips
from kerbline.plans.places import arrivals, popular
from kerbline.plans.rides import alerts, cleansing
from kerbline.plans.travel_time import slopes
from kerbline.sources.tables import FARE_EVENTS, RIDE_EVENTS
from kerbline.streaming.runs import Run
from tests.inputs import MIDTOWN, NORTH_POLE, STATION, end, fare, create_df, start
from tests.support import assert_rows_equal, at, snapshot_files

STATION_CELL, MUSEUM_CELL = 49789, 47551


def test_cleansing_keeps_only_rides_within_the_city(spark):
    routes = [
        (STATION, STATION),
        (STATION, NORTH_POLE),
        (NORTH_POLE, STATION),
        (NORTH_POLE, NORTH_POLE),
    ]
    rides_df = create_df(
        spark,
        RIDE_EVENTS,
        [start(ride_id, 0, *route) for ride_id, route in enumerate(routes)],
    )
    assert_rows_equal(cleansing.cleanse_rides(rides_df).select("ride_id"), [(0,)])


def test_hourly_top_driver_is_emitted_once_when_window_closes(pipeline):
    job = pipeline(tips.stream_hourly_top_driver, FARE_EVENTS)
    job.deliver([fare(1, 0, tip=1), fare(2, 15, tip=5)])
    assert_rows_equal(job.appended(tips.LEADER_SCHEMA), [])
    job.deliver(
        [
            fare(3, 90, tip=10),
            fare(4, 90, tip=20, driver=2),
            fare(5, 30, tip=99, arrives=91),
        ]
    )
    assert_rows_equal(job.appended(tips.LEADER_SCHEMA), [(at(60), 1, 6.0)])
    job.drain()
    assert_rows_equal(
        job.appended(tips.LEADER_SCHEMA), [(at(60), 1, 6.0), (at(120), 2, 20.0)]
    )


def test_future_dated_fare_does_not_close_window_early(pipeline):
    job = pipeline(tips.stream_hourly_top_driver, FARE_EVENTS)
    job.deliver([fare(1, 5, tip=1), fare(2, 6000, tip=2, arrives=6)])
    job.drain([fare(3, 10, tip=4, driver=2)])
    assert_rows_equal(
        job.appended(tips.LEADER_SCHEMA), [(at(60), 2, 4.0), (at(6060), 1, 2.0)]
    )


def test_refund_updates_live_leader(pipeline):
    job = pipeline(tips.stream_live_leaders, FARE_EVENTS)
    job.deliver([fare(1, 0, tip=5), fare(2, 1, tip=3, driver=2), fare(3, 70, tip=1)])
    assert_rows_equal(
        job.upserted(tips.LEADER_SCHEMA, "leaders"),
        [(at(60), 1, 5.0), (at(120), 1, 1.0)],
    )
    job.deliver([fare(4, 2, tip=-4, arrives=200)])
    assert_rows_equal(
        job.upserted(tips.LEADER_SCHEMA, "leaders"),
        [(at(60), 2, 3.0), (at(120), 1, 1.0)],
    )


def test_late_and_replayed_fares_rewrite_only_affected_hour(pipeline):
    job = pipeline(tips.stream_hourly_tips, FARE_EVENTS)
    job.deliver([fare(hour, 60 * hour, tip=5) for hour in range(300)])
    job.deliver([fare(0, 0, tip=5), fare(999, 10, tip=2, arrives=20_000)])
    unchanged_rows = [(at(60 * hour), 1, 1, 5.0) for hour in range(2, 301)]
    assert_rows_equal(
        job.upserted(tips.DRIVER_HOUR_SCHEMA, "tips"),
        [(at(60), 1, 2, 7.0), *unchanged_rows],
    )
    rewritten_counts = {
        name: pq.read_table(job.output / name / "version=2").num_rows
        for name in ("fares", "tips")
    }
    assert rewritten_counts == {"fares": 2, "tips": 1}


def test_popular_places_in_sliding_windows(pipeline):
    job = pipeline(popular.stream_popular_places, RIDE_EVENTS, threshold=2)
    job.drain([event for n in (0, 6, 14) for event in (start(n, n), end(n, n, 15))])
    starts = [
        (STATION_CELL, at(minute), True, count)
        for minute, count in ((10, 2), (15, 3), (20, 2))
    ]
    ends = [(MUSEUM_CELL, at(minute), False, 3) for minute in (20, 25, 30)]
    assert_rows_equal(
        job.appended(popular.POPULAR_PLACE_SCHEMA).drop("lon", "lat"), starts + ends
    )


def test_trailing_counts_wait_for_late_events_and_span_batches(pipeline):
    job = pipeline(arrivals.stream_cell_arrivals, RIDE_EVENTS)
    count_schema = "event_time timestamp, arrivals bigint"
    job.deliver([end(1, 0, 0, goal=MIDTOWN), end(2, 0, 10, goal=MIDTOWN)])
    assert_rows_equal(job.appended(count_schema), [(at(0), 1)])
    job.deliver(
        [
            end(3, 0, 10, goal=MIDTOWN, arrives=11),
            end(4, 0, 21, goal=MIDTOWN),
            start(5, 30),
        ]
    )
    assert_rows_equal(
        job.appended(count_schema), [(at(0), 1), (at(10), 3), (at(10), 3), (at(21), 1)]
    )
    assert job.kept("recent").num_rows == 1


VARIED_DURATION_RIDES = [
    *[start(1, 0), end(1, 0, 1)],
    *[end(2, 0, 1), start(2, 0, arrives=2)],
    end(3, 0, 1),
    start(4, 0),
    *[start(5, 0), end(5, 0, 180)],
    *[start(6, 0), end(6, 0, 120)],
    *[start(7, 0), end(7, 0, -5)],
]


@pytest.mark.parametrize(
    ("find", "expected"),
    [(alerts.long_rides, [4, 5]), (alerts.timed_out_rides, [4, 5, 6, 7])],
)
def test_long_ride_and_timeout_alerts_differ_on_edge_cases(spark, find, expected):
    alerts_df = find(create_df(spark, RIDE_EVENTS, VARIED_DURATION_RIDES))
    assert_rows_equal(alerts_df.select("ride_id"), zip(expected))


def test_alerts_fire_at_deadline_and_evict_state(pipeline):
    job = pipeline(alerts.stream_long_ride_alerts, RIDE_EVENTS)
    job.deliver([start(1, 0), start(2, 0), start(2, 0), start(3, 100)])
    job.deliver([start(4, 121)])
    assert_rows_equal(job.appended("ride_id bigint"), [])
    job.deliver([end(1, 0, 120, arrives=121), start(5, 125)])
    assert_rows_equal(job.appended("ride_id bigint"), [(2,)])
    assert_rows_equal(job.kept("open").select(["ride_id"]), [(3,), (4,), (5,)])


@pytest.mark.parametrize(
    "stream", [alerts.stream_long_ride_alerts, alerts.stream_city_ride_alerts]
)
def test_end_event_stays_in_state_until_start_arrives(pipeline, stream):
    job = pipeline(stream, RIDE_EVENTS)
    job.deliver([end(1, 0, 10), start(2, 2000)])
    job.drain([start(1, 3000)])
    assert_rows_equal(job.appended("ride_id bigint"), [(2,)])


def test_alert_fires_when_end_event_arrives_after_deadline(pipeline):
    job = pipeline(alerts.stream_long_ride_alerts, RIDE_EVENTS)
    job.drain(
        [
            start(1, 0),
            end(1, 60, 100, arrives=121),
            start(2, 0),
            end(2, 60, 100, arrives=121.01),
        ]
    )
    assert_rows_equal(job.appended("ride_id bigint"), [(2,)])


def test_restart_does_not_reread_processed_files(pipeline):
    job = pipeline(alerts.stream_city_ride_alerts, RIDE_EVENTS)
    job.deliver([start(1, 0), start(2, 0), start(3, 0, origin=NORTH_POLE)])
    (job.inboxes[0] / "0.parquet").write_text("no longer Parquet")
    job.drain([end(1, 0, 30)])
    assert_rows_equal(job.appended("ride_id bigint"), [(2,)])


def test_pairs_are_emitted_once_and_checkpoint_exposes_unmatched_rows(spark, pipeline):
    job = pipeline(pairing.stream_rides_with_fares, RIDE_EVENTS, FARE_EVENTS)
    job.deliver([start(1, 0), start(3, 0), end(4, 0, 9)], [fare(2, 0), fare(4, 0)])
    job.deliver([start(2, 0)], [fare(1, 5000)])
    job.deliver([start(1, 0)], [fare(2, 0)])
    assert_rows_equal(
        job.appended("ride_id bigint, fare_time timestamp"), [(1, at(5000)), (2, at(0))]
    )
    assert_rows_equal(job.kept("unpaired").select(["ride_id"]), [(3,), (4,)])
    assert_rows_equal(
        pq.read_table(job.checkpoint / "history/paired").drop_columns("batch"),
        [(1,), (2,)],
    )

    files_before = snapshot_files(job.checkpoint)
    unmatched_df = pairing.run_pending_pairs(
        spark, str(job.checkpoint), f"{job.output}-waiting"
    )
    assert_rows_equal(
        unmatched_df.select("ride_id", "waiting", "total_fare"),
        [(3, "ride", None), (4, "fare", 10)],
    )
    assert snapshot_files(job.checkpoint) == files_before


def test_reconciliation_emits_unmatched_rows_and_evicts_their_state(spark, pipeline):
    job = pipeline(
        pairing.stream_fare_reconciliation,
        RIDE_EVENTS,
        FARE_EVENTS,
        hold_out_every=1000,
    )
    job.deliver([start(1, 0), start(3, 0), start(1000, 0)], [fare(2, 0), fare(1000, 0)])
    job.deliver([start(4, 30)], [fare(1, 1), fare(4, 30)])
    job.deliver([start(5, 60)], [fare(3, 0, arrives=40), fare(5, 60)])
    unmatched = [
        (3, "unmatched_ride"),
        *((ride_id, "unmatched_fare") for ride_id in (2, 3, 1000)),
    ]
    assert_rows_equal(
        job.appended("ride_id bigint, status string"),
        [(1, "matched"), (4, "matched"), *unmatched],
    )
    assert len(list(job.output.glob("status=*"))) == 3
    state_df = spark.read.format("statestore").load(str(job.checkpoint))
    assert_rows_equal(state_df.select("key.ride_id"), [(5,)])


def test_predictions_require_two_completed_rides(pipeline):
    job = pipeline(slopes.stream_travel_time_predictions, RIDE_EVENTS)
    job.deliver([start(1, 0), end(1, 0, 10), start(2, 20)])
    job.drain([end(2, 20, 41), start(3, 41), start(4, 42)])
    predictions_df = job.appended(
        "ride_id bigint, sample_count bigint, predicted_minutes bigint"
    )
    assert_rows_equal(predictions_df, [(1, 0, -1), (2, 1, -1), (3, 1, -1), (4, 2, 15)])


def test_sql_update_mode_keeps_latest_row_per_key(pipeline):
    def stream_payment_counts(spark, fares, output, run):
        sql = "SELECT payment_type, count(*) AS fares FROM fares GROUP BY 1;"
        stream_sql(
            spark, sql, output, run, fares=fares, mode="update", keys=["payment_type"]
        )

    job = pipeline(stream_payment_counts, FARE_EVENTS)
    null_payment_fare = {**fare(2, 0), "payment_type": None}
    job.deliver([fare(1, 0), null_payment_fare])
    job.deliver([null_payment_fare])
    assert_rows_equal(
        job.upserted("payment_type string, fares bigint"), [("CARD", 1), (None, 2)]
    )


def test_sql_can_join_rides_and_fares_views(pipeline):
    def stream_unpaid_rides(spark, rides, fares, output, run):
        sql = """
            SELECT r.ride_id FROM rides r LEFT JOIN fares f ON r.ride_id = f.ride_id
              AND f.event_time >= r.event_time AND f.event_time <= r.event_time + INTERVAL 5 MINUTES
            WHERE r.is_start AND f.ride_id IS NULL
        """
        stream_sql(spark, sql, output, run, rides, fares)

    job = pipeline(stream_unpaid_rides, RIDE_EVENTS, FARE_EVENTS)
    job.drain([start(1, 0), start(2, 0)], [fare(1, 1)])
    assert_rows_equal(job.appended("ride_id bigint"), [(2,)])


def test_sql_rejects_non_query_statements(spark, tmp_path):
    spark.range(1).createOrReplaceTempView("precious")
    with pytest.raises(AnalysisException):
        stream_sql(
            spark, "DROP VIEW precious", str(tmp_path / "output"), Run(str(tmp_path))
        )
    assert spark.catalog.dropTempView("precious")
