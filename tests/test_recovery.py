"""Test that running, stopping and crashing streams never loses, duplicates or overwrites data."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from kerbline import storage
from kerbline.plans.events.ordering import stream_sorted_events
from kerbline.plans.fares import pairing, tips
from kerbline.plans.rides import alerts, counts, facts, fleet
from kerbline.plans.travel_time.slopes import stream_travel_time_predictions
from kerbline.plans.upkeep.retention import run_retention_list
from kerbline.settings import BUCKET_ROWS
from kerbline.sources.tables import FARE_EVENTS, RIDE_EVENTS, USER_EVENTS, write_table
from kerbline.streaming.replay import make_table_replay_source, replay
from kerbline.streaming.runs import Until
from kerbline.streaming.upserts import (
    UpsertTable,
    read_upsert_table,
    list_superseded_versions,
)
from tests.inputs import end, fare, start, make_user_event, write_tables
from tests.support import (
    assert_rows_equal,
    at,
    snapshot_files,
    collect_sorted_rows,
    settings,
)

DELIVERIES = {
    RIDE_EVENTS: (
        [start(1, 0), start(2, 5)],
        [end(1, 0, 10), start(3, 20), start(4, 30)],
    ),
    FARE_EVENTS: ([fare(1, 0, tip=2), fare(3, 20, tip=1)], [fare(2, 5, tip=4)]),
}


@pytest.mark.parametrize(
    ("stream", "tables", "table_folder"),
    [
        (counts.stream_driver_event_counts, [RIDE_EVENTS], ""),
        (fleet.stream_fleet_status, [RIDE_EVENTS], ""),
        (facts.stream_ride_facts, [RIDE_EVENTS, FARE_EVENTS], ""),
        (tips.stream_hourly_tips, [FARE_EVENTS], "tips"),
        (tips.stream_live_leaders, [FARE_EVENTS], "leaders"),
        (pairing.stream_rides_with_fares, [RIDE_EVENTS, FARE_EVENTS], None),
        (stream_travel_time_predictions, [RIDE_EVENTS], None),
    ],
)
def test_reprocessing_a_batch_is_idempotent(
    spark, pipeline, stream, tables, table_folder
):
    job = pipeline(stream, *tables)

    def read_job_output():
        if table_folder is None:
            return spark.read.parquet(str(job.output))
        return read_upsert_table(spark, str(job.output / table_folder))

    for delivery in zip(*(DELIVERIES[table] for table in tables)):
        job.deliver(*delivery)
    first_run_rows = collect_sorted_rows(read_job_output())
    job.forget_last_commit()
    job.run()
    assert first_run_rows
    assert_rows_equal(read_job_output(), first_run_rows)


def test_recovers_from_crash_between_output_and_state_commits(pipeline, monkeypatch):
    job = pipeline(stream_sorted_events, USER_EVENTS)
    events = [
        make_user_event(event_id, 10 * event_id, 10 * event_id)
        for event_id in range(1, 13)
    ]
    job.deliver(events[:4])
    original_publish = storage.StagingDir.publish

    def publish_only_output(staging_dir, target):
        if "step=" in target.path:
            raise OSError("made-up loss of the disk")
        original_publish(staging_dir, target)

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(storage.StagingDir, "publish", publish_only_output)
        job.deliver(events[4:8])
    job.drain(events[8:])
    assert_rows_equal(
        job.appended("event_id bigint, seq_no bigint"), [(n, n) for n in range(1, 13)]
    )


def test_drain_waits_for_queued_files(pipeline):
    job = pipeline(tips.stream_hourly_top_driver, FARE_EVENTS)
    for hour in range(4):
        job.land([fare(hour, 60 * hour, tip=1)])
        time.sleep(0.02)
    job.run(Until.DRAINED, files_per_batch=1)
    assert_rows_equal(
        job.appended("window_end timestamp"), [(at(60 * hour),) for hour in range(1, 5)]
    )


def test_out_of_order_rows_fail_job_unless_accept_disorder_is_set(pipeline):
    job = pipeline(stream_travel_time_predictions, RIDE_EVENTS)
    job.deliver([start(1, 0), start(2, 30)])
    with pytest.raises(
        StreamingQueryException, match="too far out of event_time order"
    ):
        job.deliver([start(3, 10), end(1, 0, 5), start(4, 29)])
    job.run(Until.DRAINED, accept_disorder=True)
    assert_rows_equal(
        job.appended("ride_id bigint, sample_count bigint"),
        [(1, 0), (2, 1), (3, 1), (4, 1)],
    )


def test_end_event_arriving_after_its_alert_fails_job(pipeline):
    job = pipeline(alerts.stream_city_ride_alerts, RIDE_EVENTS)
    job.deliver([start(1, 0), start(2, 200)])
    with pytest.raises(
        StreamingQueryException, match="too far out of event time order"
    ):
        job.deliver([end(1, 0, 30, arrives=201)])


def test_replayed_event_increments_driver_running_count(pipeline):
    job = pipeline(counts.stream_running_counts, RIDE_EVENTS)
    job.deliver([start(1, 0), start(2, 10), start(3, 20)])
    job.drain([start(1, 0)])
    assert_rows_equal(
        job.appended("running_count bigint, ride_id bigint"),
        [(1, 1), (2, 2), (3, 1), (4, 3)],
    )


def test_replay_restores_state_across_restart_even_for_small_input(spark, tmp_path):
    tables = write_tables(tmp_path, {RIDE_EVENTS: [start(1, 0), start(2, 10)]})
    result = replay(
        counts.stream_running_counts,
        make_table_replay_source(spark, tables, RIDE_EVENTS),
    )
    assert storage.HadoopPath(spark, f"{result.checkpoint}/steps").numbered("step") == [
        0,
        1,
    ]


def test_drained_job_rejects_new_input(pipeline):
    job = pipeline(stream_travel_time_predictions, RIDE_EVENTS)
    job.drain([start(1, 0)])
    job.drain()
    with pytest.raises(ValueError, match="has been drained"):
        job.deliver([start(2, 60)])
    with pytest.raises(StreamingQueryException, match="has been drained"):
        job.drain()
    assert_rows_equal(job.appended("ride_id bigint"), [(1,)])


def test_long_running_job_processes_new_files_until_stopped(spark, pipeline):
    job = pipeline(stream_travel_time_predictions, RIDE_EVENTS)

    def wait_for_commit(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (job.checkpoint / f"commits/{batch_id}").exists():
            assert time.monotonic() < deadline
            time.sleep(0.05)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, Until.STOPPED, trigger_seconds=0.1)
        try:
            for batch_id in range(3):
                job.land([start(batch_id, 10 * batch_id)])
                wait_for_commit(batch_id)
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()
    assert_rows_equal(job.appended("ride_id bigint"), [(0,), (1,)])
    assert [step.name for step in job.checkpoint.glob("steps/step=*")] == ["step=2"]


def test_stream_does_not_modify_session_conf(spark, pipeline):
    conf_before = spark.conf.getAll
    pipeline(counts.stream_driver_event_counts, RIDE_EVENTS).deliver([start(1, 0)])
    assert spark.conf.getAll == conf_before


def test_upserts_delete_only_versions_written_by_same_run(spark, tmp_path):
    def upsert(table: UpsertTable, value: int) -> None:
        table.replace(spark.range(4).withColumn("value", F.lit(value)))

    upsert(UpsertTable(str(tmp_path), ["id"], F.col("id")), 0)
    previous_run_files = snapshot_files(tmp_path)
    table = UpsertTable(str(tmp_path), ["id"], F.col("id"))
    for value in (1, 2, 3):
        upsert(table, value)
    assert_rows_equal(
        read_upsert_table(spark, str(tmp_path)), [(key, 3) for key in range(4)]
    )
    assert previous_run_files.items() <= snapshot_files(tmp_path).items()
    assert sorted(
        version_dir.name[-1] for version_dir in tmp_path.glob("version=*")
    ) == ["1", "3", "4"]

    table.replace(spark.range(1).withColumn("value", F.lit(4)))
    assert list_superseded_versions(spark, str(tmp_path)) == [f"{tmp_path}/version=1"]


def test_merge_resolves_only_changed_keys_and_scales_bucket_count(spark, tmp_path):
    def sum_values(existing_df, updates_df):
        resolved_rows.append(collect_sorted_rows(existing_df))
        return (
            existing_df.union(updates_df)
            .groupBy("id")
            .agg(F.sum("value").alias("value"))
        )

    table = UpsertTable(str(tmp_path), ["id"])
    resolved_rows = []
    with settings(spark, {BUCKET_ROWS.key: 30}):
        for start_id, stop_id in ((0, 5), (5, 100), (7, 8)):
            table.merge(
                spark.range(start_id, stop_id).withColumn("value", F.col("id")),
                sum_values,
            )
    assert resolved_rows == [[], [], [(7, 7)]]
    assert [
        len(list(tmp_path.glob(f"version={version}/part=*"))) for version in (2, 3)
    ] == [4, 1]
    assert_rows_equal(
        read_upsert_table(spark, str(tmp_path)),
        [(key, 14 if key == 7 else key) for key in range(100)],
    )


def test_retention_list_reports_stale_versions_left_by_restarts(spark, pipeline):
    job = pipeline(fleet.stream_fleet_status, RIDE_EVENTS)
    for minute in range(4):
        job.deliver([start(minute, minute)])
    stale_paths = run_retention_list(spark, str(job.checkpoint), [str(job.output)])
    assert stale_paths == [f"{job.output}/version={version}" for version in (1, 2, 3)]


def test_sink_rejects_batches_from_another_checkpoint(pipeline):
    job = pipeline(stream_travel_time_predictions, RIDE_EVENTS)
    job.drain([start(1, 0)])
    job.checkpoint = job.checkpoint.with_name("another")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        job.drain([start(2, 0)])


def test_write_table_does_not_overwrite_existing_output(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in storage.make_scratch_path(
        spark, "probe"
    )


def test_temporary_table_deletes_only_its_own_files(spark):
    persisted_df = storage.stored(spark.range(3))
    with storage.stored_briefly(persisted_df) as temp_df:
        temp_file = storage.HadoopPath(spark, temp_df.inputFiles()[0])
        assert temp_df.count() == 3 and temp_file.exists()
    assert persisted_df.count() == 3 and not temp_file.exists()


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.make_scratch_path(spark, "probe")
