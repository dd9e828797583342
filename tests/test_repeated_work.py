"""Test that micro-batches avoid redundant scans and recomputation, and handle edge-case rows correctly."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.plans.dispatch import conditions, snapshots, statuses
from kerbline.plans.fares import pairing
from kerbline.sources.tables import (
    FARE_EVENTS,
    RIDE_EVENTS,
    TAXI_QUERIES,
    TAXI_REQUESTS,
)
from kerbline.storage import HadoopPath
from kerbline.streaming.carryover import BatchStateStore
from kerbline.streaming.revised import write_revisions
from kerbline.streaming.sinks import read_output
from tests.inputs import make_query, end, fare, request, start
from tests.support import assert_rows_equal


def with_row_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``counter`` each time a row is computed."""

    def increment() -> bool:
        counter.add(1)
        return True

    return df.filter(F.udf(increment, "boolean", useArrow=False).asNondeterministic()())


def count_spark_jobs(spark: SparkSession) -> int:
    """Count the Spark jobs in this thread's job group. Each streaming query run has its own group."""
    group_id = spark.sparkContext.getLocalProperty("spark.jobGroup.id")
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group_id))


def record_before_calls(
    monkeypatch, target: object, function_name: str, measure: Callable[[], int]
) -> list[int]:
    """Patch a function to record ``measure()`` before each call, and return the list of recorded values."""
    measurements = []
    original = getattr(target, function_name)

    def wrapper(*args):
        measurements.append(measure())
        return original(*args)

    monkeypatch.setattr(target, function_name, wrapper)
    return measurements


def test_revision_scans_status_log_once(spark, pipeline, monkeypatch):
    job = pipeline(conditions.stream_taxi_queries, RIDE_EVENTS, TAXI_QUERIES)
    match_schema = "ride_id bigint, phase string"
    null_taxi_event = {**start(7, 1), "taxi_id": None}
    events = [
        start(1, 0),
        start(1, 0),
        start(2, 20),
        end(2, 20, 30),
        start(3, 60, taxi=2),
        null_taxi_event,
    ]
    job.deliver(events, [make_query(1, 10, "is_start"), make_query(2, 11, None)])
    assert_rows_equal(
        job.revised(match_schema), [(1, "snapshot"), (2, "live"), (7, "snapshot")]
    )

    counter = spark.sparkContext.accumulator(0)
    original_logged = BatchStateStore.logged

    def logged_with_counter(state_store, name, schema):
        df = original_logged(state_store, name, schema)
        return with_row_counter(df, counter) if name == "statuses" else df

    monkeypatch.setattr(BatchStateStore, "logged", logged_with_counter)
    job.drain([end(1, 0, 5, arrives=70), start(2, 20), null_taxi_event])
    assert_rows_equal(
        job.revised(match_schema), [(2, "live"), (3, "live"), (7, "snapshot")]
    )
    assert_rows_equal(job.appended(match_schema, "withdrawn"), [(1, "snapshot")])
    assert counter.value == 2


def test_revision_counts_duplicates_with_null_and_nan_safe_equality(spark, tmp_path):
    schema = "id bigint, value float"
    output_path = str(tmp_path / "output")
    unchanged_rows = [(None, None), (1, math.nan), (2, 1.0), (3, None)]
    before_df = spark.createDataFrame(
        [*unchanged_rows, (2, 1.0), (2, 1.0), (None, 4.0)], schema
    )
    after_df = spark.createDataFrame(
        [*unchanged_rows, (3, None), (3, None), (5, 5.0)], schema
    )
    with BatchStateStore(
        HadoopPath(spark, str(tmp_path / "checkpoint")), 0, is_last=True
    ) as state_store:
        write_revisions(
            state_store, output_path, before_df.select("value", "id"), after_df
        )
        state_store.commit()
    assert_rows_equal(
        read_output(spark, f"{output_path}/answers", schema),
        [(3, None), (3, None), (5, 5.0)],
    )
    assert_rows_equal(
        read_output(spark, f"{output_path}/withdrawn", schema),
        [(2, 1.0), (2, 1.0), (None, 4.0)],
    )


def test_validates_multiple_conditions_in_at_most_one_job(spark):
    predicates = [f"distance_km(-73.98, 40.75, lon, lat) < {km}" for km in range(6)]
    spark.sparkContext.setJobGroup(uuid.uuid4().hex, "counted by a test")
    assert conditions.find_invalid_conditions(spark, predicates) == {}
    assert count_spark_jobs(spark) <= 1


def test_condition_failing_at_runtime_does_not_invalidate_others(spark):
    failing = "string(ride_id) RLIKE concat('(', string(taxi_id))"
    assert list(
        conditions.find_invalid_conditions(
            spark, ["is_start", failing, None, "lon < 0"]
        )
    ) == [failing, None]
    assert conditions.find_invalid_conditions(spark, []) == {}


def test_pairing_computes_batch_stats_in_one_pass_for_any_input(
    spark, pipeline, monkeypatch
):
    jobs_before_commit = record_before_calls(
        monkeypatch, BatchStateStore, "commit", lambda: count_spark_jobs(spark)
    )
    job = pipeline(pairing.stream_rides_with_fares, RIDE_EVENTS, FARE_EVENTS)
    job.deliver(
        [start(1, 0), start(1, 0), start(5, 0), start(9, 0)], [fare(1, 0), fare(9, 0)]
    )
    job.deliver([start(1, 0)], [fare(9, 0), fare(7, 0), fare(7, 0)])
    job.deliver([{**start(2, 0), "ride_id": None}])
    job.drain()
    assert_rows_equal(job.appended("ride_id bigint"), [(1,), (9,)])
    unmatched_df = pairing.read_unmatched_from_checkpoint(spark, str(job.checkpoint))
    assert_rows_equal(
        unmatched_df.select("ride_id", "waiting"),
        [(None, "ride"), (5, "ride"), (7, "fare")],
    )
    # One job caches the batch, and two aggregate it.
    assert 0 < max(jobs_before_commit) <= 3


def test_filter_and_event_stats_are_computed_once_for_any_input(
    spark, pipeline, monkeypatch
):
    job_counts = record_before_calls(
        monkeypatch, snapshots, "set_malformed_aside", lambda: count_spark_jobs(spark)
    )
    fit_calls = record_before_calls(monkeypatch, statuses, "fit_bins", lambda: 1)
    job = pipeline(snapshots.stream_taxi_filters, RIDE_EVENTS, TAXI_REQUESTS)
    match_schema = "request_id bigint, ride_id bigint, phase string"
    null_time_event = {**start(8, 0, taxi=8), "start_time": None, "arrival_time": None}
    job.deliver(
        [
            start(1, 0),
            start(1, 0),
            start(2, 10, taxi=None),
            start(3, 30, taxi=3),
            null_time_event,
        ]
    )
    job.drain(
        [], [request(1, "filter", 5, "is_start = 1"), request(2, "filter", 6, None)]
    )
    assert_rows_equal(
        job.revised(match_schema), [(1, 1, "snapshot"), (1, 2, "live"), (1, 3, "live")]
    )
    assert_rows_equal(job.appended("request_id bigint", "quarantine"), [(2,)])
    assert (job_counts[0], sum(fit_calls)) == (3, 2)


def test_statuses_are_materialized_before_dependent_writes(
    spark, pipeline, monkeypatch
):
    counter = spark.sparkContext.accumulator(0)
    original = statuses.taxi_statuses
    monkeypatch.setattr(
        statuses,
        "taxi_statuses",
        lambda df, fit_on: with_row_counter(original(df, fit_on), counter),
    )
    rows_before_commit = record_before_calls(
        monkeypatch, BatchStateStore, "commit", lambda: counter.value
    )
    job = pipeline(snapshots.stream_taxi_filters, RIDE_EVENTS, TAXI_REQUESTS)
    job.deliver(
        [start(1, 0), end(1, 0, 10), start(2, 30)],
        [request(1, "filter", 5, "is_start = 1")],
    )
    assert rows_before_commit == [counter.value] == [3]
