"""Tests for the telemetry, trade and event streams, one micro-batch at a time."""

from __future__ import annotations

import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from kerbline.frames import create_literal_df
from kerbline.plans.events import lateness, ordering, rules, smoke
from kerbline.plans.telemetry import segments, sessions
from kerbline.plans.telemetry.style import (
    RATED_SEGMENT_SCHEMA,
    rate_segments,
    select_readings,
)
from kerbline.plans.trades import enrichment, history
from kerbline.settings import SLICE_ROWS
from kerbline.sources.tables import (
    CAR_EVENTS,
    CUSTOMER_UPDATES,
    EVENTS,
    PAIR_RULES,
    TRADES,
    USER_EVENTS,
)
from kerbline.streaming.runs import Run, Until
from kerbline.streaming.sinks import foreach_batch_sink
from tests.inputs import (
    create_df,
    make_sensor_reading,
    make_trade,
    update,
    make_user_event,
    write_tables,
)
from tests.support import assert_rows_equal, at, settings


def test_session_closes_only_when_gap_exceeds_fifteen_seconds(pipeline):
    job = pipeline(sessions.stream_driving_sessions, CAR_EVENTS)
    job.deliver([make_sensor_reading(0)])
    job.deliver(
        [make_sensor_reading(15), make_sensor_reading(31), make_sensor_reading(70)]
    )
    assert_rows_equal(
        job.appended("start_time timestamp, event_count bigint"), [(at(), 2)]
    )
    job.drain()
    assert_rows_equal(job.appended("event_count bigint"), [(2,), (1,), (1,)])


@pytest.mark.parametrize(
    ("throttle", "erraticness", "style"),
    [(10, 0.0, "calm"), (15, 2.5, "busy"), (20, 5.0, "crazy")],
)
def test_driving_style_thresholds_are_inclusive(spark, throttle, erraticness, style):
    moving_readings = [
        make_sensor_reading(0, throttle=10),
        make_sensor_reading(5, throttle=throttle),
    ]
    expected = [("car", at(), 2, 30, erraticness, style)]
    assert_rows_equal(
        rate_segments(
            sessions.sessions(
                select_readings(create_df(spark, CAR_EVENTS, moving_readings))
            )
        ),
        expected,
    )
    with_stop_df = create_df(
        spark, CAR_EVENTS, [*moving_readings, make_sensor_reading(10, speed=0)]
    )
    assert_rows_equal(segments.compute_driving_segments(with_stop_df), expected)


@pytest.mark.parametrize(("from_stop", "top_speeds"), [(False, [20, 40]), (True, [40])])
def test_segments_continue_across_batches(pipeline, from_stop, top_speeds):
    job = pipeline(segments.stream_driving_segments, CAR_EVENTS, from_stop=from_stop)
    readings = [
        make_sensor_reading(60 * n, speed)
        for n, speed in enumerate([10, 20, 0, 0, 30, 40.9, 0, 50])
    ]
    job.deliver(readings[:6])
    assert job.kept("open").num_rows == 1
    job.drain(readings[6:])
    actual_df = job.appended(RATED_SEGMENT_SCHEMA).select("event_count", "max_speed")
    assert_rows_equal(actual_df, [(2, speed) for speed in top_speeds])


def test_sorted_output_is_monotonic_across_batches(pipeline):
    job = pipeline(
        ordering.stream_sorted_and_late_events,
        USER_EVENTS,
        allowance=timedelta(seconds=5),
    )
    job.deliver(
        [
            make_user_event(1, 3, 0),
            make_user_event(2, 1, 1),
            make_user_event(3, 10, 2),
            make_user_event(4, 5, 10),
        ]
    )
    assert_rows_equal(
        job.appended("event_id bigint, seq_no bigint", "sorted"), [(2, 1), (1, 2)]
    )
    job.drain([make_user_event(5, 30, 10), make_user_event(6, 6, 10)])
    expected_sorted = [(2, 1), (1, 2), (6, 3), (3, 4), (5, 5)]
    assert_rows_equal(
        job.appended("event_id bigint, seq_no bigint", "sorted"), expected_sorted
    )
    assert_rows_equal(job.appended("event_id bigint", "late"), [(4,)])


def test_out_of_order_events_go_to_sorted_or_late_output(pipeline):
    job = pipeline(ordering.stream_sorted_and_late_events, USER_EVENTS)
    job.deliver(
        [
            make_user_event(1, 10, 10),
            make_user_event(2, 50, 50),
            make_user_event(3, 90, 90),
        ]
    )
    job.drain([make_user_event(1, 10, 10), make_user_event(4, 70, 20)])
    assert_rows_equal(
        job.appended("event_id bigint, seq_no bigint", "sorted"),
        [(1, 1), (2, 2), (4, 3), (3, 4)],
    )
    assert_rows_equal(job.appended("event_id bigint", "late"), [(1,)])


def test_output_is_globally_sorted_across_part_files(spark, pipeline):
    job = pipeline(ordering.stream_sorted_events, USER_EVENTS)
    with settings(
        spark,
        {SLICE_ROWS.key: 10, "spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        job.drain([make_user_event(i, i, i) for i in range(300)])
    files = sorted(job.output.glob("batch=*/part-*"))
    assert len(files) > 1
    seq_numbers = [
        seq_no for file in files for seq_no in pq.read_table(file)["seq_no"].to_pylist()
    ]
    assert seq_numbers == list(range(1, 301))


def test_window_counts_and_late_output_account_for_all_events(pipeline):
    job = pipeline(lateness.stream_on_time_counts, USER_EVENTS)
    counts_schema = "window_end timestamp, event_count bigint"
    job.deliver(
        [
            make_user_event(1, 0.9, 1),
            make_user_event(2, 0.1, 2),
            make_user_event(3, 1, 3),
            make_user_event(4, 1.5, 9),
        ]
    )
    assert_rows_equal(job.appended(counts_schema, "counts"), [(at(seconds=1), 2)])
    job.drain([make_user_event(5, 0.5, 10)])
    assert_rows_equal(
        job.appended(counts_schema, "counts"), [(at(seconds=1), 2), (at(seconds=2), 2)]
    )
    assert_rows_equal(job.appended("event_id bigint", "late"), [(5,)])


def test_rules_load_from_table_and_pending_events_survive_restart(pipeline, tmp_path):
    def make_events(first_id: int, event_types: str) -> list[dict]:
        return [
            {
                "event_id": event_id,
                "ts": at(10 * event_id),
                "user_id": 1,
                "event_type": event_type,
            }
            for event_id, event_type in enumerate(event_types.split(), first_id)
        ]

    write_tables(
        tmp_path,
        {PAIR_RULES: [{"rule_id": 7, "first_type": "box", "second_type": "cone"}]},
    )
    job = pipeline(
        rules.stream_rule_matches, EVENTS, rules=PAIR_RULES.path_in(tmp_path)
    )
    job.deliver(make_events(1, "cone box ball box ball"))
    job.drain(make_events(6, "cone cone box"))
    assert_rows_equal(
        job.appended(rules.MATCH_SCHEMA, "answers"), [(7, 1, 2, 6), (7, 1, 4, 6)]
    )
    assert not (job.output / "withdrawn").exists()


def test_late_and_replayed_events_add_and_retract_matches(spark, pipeline):
    def make_event(minute: int, user_id: int, event_type: str) -> dict:
        return {
            "event_id": minute,
            "ts": at(minute),
            "user_id": user_id,
            "event_type": event_type,
        }

    default_rules_df = create_literal_df(spark, rules.DEFAULT_RULES, PAIR_RULES.schema)
    job = pipeline(rules.stream_rule_matches, EVENTS, rules=default_rules_df)
    job.deliver(
        [
            make_event(0, 1, "view"),
            make_event(10, 2, "view"),
            make_event(1, 3, "click"),
            make_event(9, 3, "click"),
        ]
    )
    job.deliver(
        [
            make_event(5, 1, "purchase"),
            make_event(4, 3, "click"),
            make_event(1, 3, "click"),
        ]
    )
    job.drain(
        [
            make_event(20, 1, "purchase"),
            make_event(21, 3, "click"),
            make_event(0, 1, "view"),
        ]
    )
    assert_rows_equal(
        job.revised(rules.MATCH_SCHEMA),
        [(1, 1, 0, 5), (2, 3, 1, 4), (2, 3, 4, 9), (2, 3, 9, 21)],
    )
    assert_rows_equal(job.appended(rules.MATCH_SCHEMA, "withdrawn"), [(2, 3, 1, 9)])


def test_smoke_job_accepts_custom_source_and_sink(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers/a.txt").write_text(f"1\n10\n-10\n{2**63 - 1}\n")
    output_values = []
    sink = foreach_batch_sink(
        lambda batch_df, _: output_values.extend(
            row.value_out for row in batch_df.collect()
        )
    )
    source = spark.readStream.text(str(tmp_path / "numbers"))
    smoke.stream_increments(
        spark, source, sink, Run(str(tmp_path / "checkpoint")), "value"
    )
    assert output_values == [2, 11, -9, -(2**63)]


@pytest.mark.parametrize(
    ("stream", "at_first", "in_the_end"),
    [
        (
            enrichment.stream_trades_asof,
            [],
            [(10, 5), (12, 5), (15, 15), (17, 16), (20, 16)],
        ),
        (
            enrichment.stream_trades_last_arrived,
            [(10, 0)],
            [(10, 0), (12, 15), (15, 15), (17, 15), (20, 15)],
        ),
    ],
)
def test_trades_join_to_asof_or_last_arrived_version(
    pipeline, stream, at_first, in_the_end
):
    job = pipeline(stream, TRADES, CUSTOMER_UPDATES)
    job.deliver(
        [make_trade(10, arrives=11)], [update(0, 1), update(5, 12), update(15, 16)]
    )
    assert_rows_equal(job.appended("trade_id bigint, update_id bigint"), at_first)
    job.drain(
        [make_trade(second, arrives=21) for second in (12, 15, 17, 20)],
        [update(16, 22), update(21, 23)],
    )
    assert_rows_equal(job.appended("trade_id bigint, update_id bigint"), in_the_end)


def test_arrival_time_tie_resolves_to_higher_update_id_across_batches(pipeline):
    job = pipeline(enrichment.stream_trades_last_arrived, TRADES, CUSTOMER_UPDATES)
    job.deliver([], [update(9, 10)])
    job.deliver([make_trade(20, 20), make_trade(5, 5)], [update(3, 10)])
    assert_rows_equal(
        job.appended("trade_id bigint, update_id bigint"), [(20, 9), (5, 9)]
    )


@pytest.mark.parametrize(
    "stream", [enrichment.stream_trades_asof, enrichment.stream_trade_corrections]
)
def test_idle_update_source_does_not_block_trades(pipeline, stream):
    job = pipeline(stream, TRADES, CUSTOMER_UPDATES)
    job.deliver([make_trade(10, 10), make_trade(3600, 3600)], [update(1, 1)])
    job.deliver([make_trade(7200, 7200), make_trade(9000, 9000)])
    assert_rows_equal(
        job.appended("trade_id bigint, update_id bigint"),
        [(10, 1), (3600, 1), (7200, 1)],
    )
    assert job.kept("held")["trade_id"].to_pylist() == [9000]


def test_trades_wait_for_queued_update_files(pipeline):
    job = pipeline(enrichment.stream_trades_asof, TRADES, CUSTOMER_UPDATES)
    job.land([make_trade(500, 500), make_trade(900, 900)], [update(1, 1)])
    time.sleep(0.02)
    job.land([], [update(400, 400)])
    job.run(Until.DRAINED, files_per_batch=1)
    assert_rows_equal(
        job.appended("trade_id bigint, update_id bigint"), [(500, 400), (900, 400)]
    )


def test_corrections_stream_processes_out_of_order_rows(pipeline):
    job = pipeline(enrichment.stream_trade_corrections, TRADES, CUSTOMER_UPDATES)
    job.deliver(
        [make_trade(10, 10), make_trade(50, 50), make_trade(90, 90)], [update(2, 2)]
    )
    job.drain([make_trade(4, 4)], [update(20, 20)])
    assert_rows_equal(
        job.appended("trade_id bigint, revision int, update_id bigint"),
        [(4, 0, 2), (10, 0, 2), (50, 0, 2), (50, 1, 20), (90, 0, 20)],
    )


def test_asof_stream_state_keeps_one_version_per_customer(pipeline):
    job = pipeline(enrichment.stream_trades_asof, TRADES, CUSTOMER_UPDATES)
    job.deliver(
        [make_trade(900, 900)], [update(second, second) for second in (1, 2, 3, 1000)]
    )
    assert job.kept("current")["update_id"].to_pylist() == [3]


def test_newer_asof_version_revises_emitted_trade(pipeline):
    job = pipeline(enrichment.stream_trade_corrections, TRADES, CUSTOMER_UPDATES)
    revision_schema = "trade_id bigint, revision int, update_id bigint"
    job.deliver([make_trade(10, 10), make_trade(50, 50)], [update(40, 40)])
    assert_rows_equal(job.appended(revision_schema), [(10, 0, None)])
    job.drain([], [update(8, 9000), update(7, 9001), update(9, 9002), update(10, 9002)])
    assert_rows_equal(
        job.appended(revision_schema),
        [(10, 0, None), (10, 1, 8), (10, 2, 10), (50, 0, 40)],
    )


def test_late_update_shortens_existing_validity_interval(pipeline):
    job = pipeline(history.stream_customer_history, CUSTOMER_UPDATES)
    job.deliver([update(0, 0), update(120, 120)])
    job.deliver([update(60, 500), {**update(120, 500), "update_id": 121}, update(0, 0)])
    assert_rows_equal(
        job.upserted(
            "update_id bigint, valid_from timestamp, valid_to timestamp, is_current boolean"
        ),
        [(0, at(0), at(1), False), (60, at(1), at(2), False), (121, at(2), None, True)],
    )
