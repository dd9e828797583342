"""A minimal streaming job to smoke test that a deployment can read, compute and write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.sources.tables import EVENTS
from kerbline.streaming.replay import make_table_replay_source, replay_in_place
from kerbline.streaming.runs import Run, Sink, run_stream
from kerbline.streaming.sinks import resolve_sink


def increment(df: DataFrame, column: str) -> DataFrame:
    """Return ``column`` as ``value_in`` and its value plus one as ``value_out``, wrapping on 64-bit overflow."""
    value = F.col(column).cast("bigint")
    incremented = F.when(value == 2**63 - 1, -(2**63)).otherwise(value + 1)
    return df.select(value.alias("value_in"), incremented.alias("value_out"))


def stream_increments(
    spark: SparkSession,
    source: DataFrame | str,
    output: Sink | str,
    run: Run,
    column: str = "event_id",
) -> None:
    """Increment ``column`` in a streaming DataFrame or an events directory, and write to any sink."""
    source_df = EVENTS.stream(spark, source, run) if isinstance(source, str) else source
    run_stream(increment(source_df, column), resolve_sink(output), run)


def increment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every event id and its incremented value, to verify that a stream runs end to end."""
    result = replay_in_place(
        stream_increments, make_table_replay_source(spark, tables_dir, EVENTS)
    )
    return result.appended("value_in bigint, value_out bigint")
