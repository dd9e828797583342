"""Ride fact table and feed audit, built from each ride's START, END and fare records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.frames import union_all_columns
from kerbline.functions.rides import (
    TAXI_ALLOWED_LATENESS,
    event_time,
    is_end,
    is_ride_within_city,
)
from kerbline.functions.times import (
    arrived_within,
    floor_div,
    to_micros,
    micros_between,
)
from kerbline.sources.tables import FARE_EVENTS, RIDE_EVENTS, write_table
from kerbline.storage import make_scratch_path
from kerbline.streaming.replay import make_table_replay_source, replay
from kerbline.streaming.runs import Run, run_stream
from kerbline.streaming.upserts import UpsertTable, merge_sink

RIDE_FACTS_SCHEMA = (
    "ride_id bigint, has_start boolean, has_end boolean, has_fare boolean, taxi_id bigint, "
    "driver_id bigint, start_time timestamp, end_time timestamp, payment_type string, "
    "tip decimal(12,2), total_fare decimal(12,2)"
)

# Ride ids increase over time, so a batch touches only the few partitions with the latest id ranges.
RIDES_PER_PARTITION = 250_000

_FLAG_COLUMNS = ("has_start", "has_end", "has_fare")
_SHARED_COLUMNS = ("taxi_id", "driver_id", "start_time")
_FARE_COLUMNS = ("payment_type", "tip", "total_fare")


def build_partial_facts(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Return one partial fact row per input record, populated only with that record's fields."""
    event_facts = rides.select(
        "ride_id",
        F.col("is_start").alias("has_start"),
        is_end().alias("has_end"),
        F.lit(False).alias("has_fare"),
        *_SHARED_COLUMNS,
        F.when(is_end(), F.col("end_time")).alias("end_time"),
    )
    fare_flags = (F.lit(flag == "has_fare").alias(flag) for flag in _FLAG_COLUMNS)
    return union_all_columns(
        event_facts,
        fares.select("ride_id", *fare_flags, *_SHARED_COLUMNS, *_FARE_COLUMNS),
    )


def combine_facts(facts: DataFrame) -> DataFrame:
    """Merge partial facts into one row per ride. On conflict, precedence is START, then END, then fare."""
    precedence = F.when(F.col("has_start"), 2).when(F.col("has_end"), 1).otherwise(0)
    return facts.groupBy("ride_id").agg(
        *(F.max(flag).alias(flag) for flag in _FLAG_COLUMNS),
        *(F.max_by(name, precedence).alias(name) for name in _SHARED_COLUMNS),
        *(F.max(name).alias(name) for name in ("end_time", *_FARE_COLUMNS)),
    )


def build_audit_findings(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Return one row per ride and ``finding``: a missing, duplicate, late or invalid record."""
    is_start = F.col("is_start")
    event_records = rides.select(
        "ride_id",
        F.when(is_start, F.col("start_time")).alias("started"),
        F.when(is_end(), F.col("end_time") < F.col("start_time")).alias("backwards"),
        arrived_within(event_time(), TAXI_ALLOWED_LATENESS).alias("on_time"),
        F.coalesce(is_ride_within_city(), F.lit(False)).alias("in_city"),
    )
    fare_records = fares.select(
        "ride_id",
        F.col("start_time").alias("charged"),
        arrived_within("start_time", TAXI_ALLOWED_LATENESS).alias("on_time"),
    )
    start_count = F.count("started")
    end_count = F.count("backwards")
    fare_count = F.count("charged")
    time_gap = F.abs(micros_between(F.max("started"), F.max("charged")))
    checks = {
        "no_start": start_count == 0,
        "no_end": end_count == 0,
        "no_fare": fare_count == 0,
        "repeated": F.greatest(start_count, end_count, fare_count) > 1,
        "late": ~F.bool_and("on_time"),
        "outside_box": ~F.bool_and("in_city"),
        "negative_duration": F.bool_or("backwards"),
        "fare_time_off": time_gap > to_micros(TAXI_ALLOWED_LATENESS),
    }
    return (
        union_all_columns(event_records, fare_records)
        .groupBy("ride_id")
        .agg(*(check.alias(finding) for finding, check in checks.items()))
        .unpivot("ride_id", list(checks), "finding", "applies")
        .filter("applies")
        .drop("applies")
    )


def stream_ride_facts(
    spark: SparkSession, rides: str, fares: str, output: str, run: Run
) -> None:
    """Upsert each START, END and fare into a table with one row per ride as it arrives."""
    partial_facts = build_partial_facts(
        RIDE_EVENTS.stream(spark, rides, run), FARE_EVENTS.stream(spark, fares, run)
    )
    fact_table = UpsertTable(
        output, ["ride_id"], floor_div(F.col("ride_id"), RIDES_PER_PARTITION)
    )
    run_stream(
        partial_facts,
        merge_sink(lambda batch: fact_table.absorb(batch, combine_facts)),
        run,
    )


def run_feed_audit(
    spark: SparkSession, rides: str, fares: str, output: str
) -> DataFrame:
    """Write audit findings to ``<output>/findings`` and ride counts per finding to ``<output>/summary``."""
    findings = build_audit_findings(
        RIDE_EVENTS.read(spark, rides), FARE_EVENTS.read(spark, fares)
    )
    written_findings = write_table(findings, f"{output}/findings")
    summary = written_findings.groupBy("finding").agg(F.count("*").alias("ride_count"))
    write_table(summary, f"{output}/summary")
    return written_findings


def ride_facts_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per ride, built by upserting its START, END and fare as they arrive."""
    rides, fares = (
        make_table_replay_source(spark, tables, table)
        for table in (RIDE_EVENTS, FARE_EVENTS)
    )
    return replay(stream_ride_facts, rides, fares, at_least=3).upserted(
        RIDE_FACTS_SCHEMA
    )


def ride_feed_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Return data quality findings for rides with missing, duplicate, late or invalid records."""
    rides = RIDE_EVENTS.path_in(tables)
    fares = FARE_EVENTS.path_in(tables)
    return run_feed_audit(spark, rides, fares, make_scratch_path(spark, "audit"))
