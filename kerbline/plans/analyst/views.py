"""Run ad hoc SQL over the ride and fare streams.

The ``rides`` and ``fares`` views expose their table's columns plus two more:

* ``event_time``, the only watermarked column, for use in ``window(...)`` and joins;
* ``on_time``, true if the row arrived within the allowed lateness. Windowed queries should filter
  on it so that their results don't depend on micro-batch boundaries.

The functions in :mod:`kerbline.functions.sql` are also available.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from kerbline.functions.rides import TAXI_ALLOWED_LATENESS
from kerbline.functions.sql import register_functions
from kerbline.functions.times import arrived_within
from kerbline.sources.tables import FARE_EVENTS, RIDE_EVENTS
from kerbline.streaming.runs import Run, Sink, run_stream
from kerbline.streaming.sinks import resolve_sink
from kerbline.streaming.upserts import upsert_sink
from kerbline.streaming.watermarks import apply_watermark

# Jobs in a session share temp view names, so each must resolve its query before another replaces them.
_view_binding_lock = threading.Lock()


def register_views(
    spark: SparkSession, rides: str | None, fares: str | None, run: Run
) -> list[str]:
    """Register the SQL functions and a temp view for each stream with a path. Return the view names."""
    register_functions(spark)
    streams = {"rides": (RIDE_EVENTS, rides), "fares": (FARE_EVENTS, fares)}
    configured_streams = {
        name: stream for name, stream in streams.items() if stream[1] is not None
    }
    for name, (table, path) in configured_streams.items():
        events_df = table.stream(spark, path, run).withColumn(
            "event_time", F.expr(table.event_time)
        )
        on_time = arrived_within("event_time", TAXI_ALLOWED_LATENESS)
        view_df = apply_watermark(
            events_df, "event_time", TAXI_ALLOWED_LATENESS, run
        ).withColumn("on_time", on_time)
        view_df.createOrReplaceTempView(name)
    return list(configured_streams)


def stream_sql(
    spark: SparkSession,
    sql: str,
    output: Sink | str,
    run: Run,
    rides: str | None = None,
    fares: str | None = None,
    mode: str = "append",
    keys: Sequence[str] = (),
) -> None:
    """Run a query over the ``rides`` and ``fares`` streaming views.

    In ``append`` mode, finalised rows are appended to the output. In ``update`` mode, rows written
    to an output directory are upserted on ``keys``, which must be the query's grouping columns.
    """
    if mode not in ("append", "update"):
        raise ValueError(f"mode must be append or update, not {mode}")
    is_upsert = mode == "update" and isinstance(output, str) and output != "console"
    if is_upsert and not keys:
        raise ValueError("update mode needs the key columns of the result")
    with _view_binding_lock:
        view_names = register_views(spark, rides, fares, run)
        # Wrap the SQL in a subquery to reject commands, which Spark would execute eagerly.
        try:
            result_df = spark.sql(f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)")
        finally:
            # Drop the views so that a later job can't accidentally read this job's input.
            for view_name in view_names:
                spark.catalog.dropTempView(view_name)
    if not result_df.isStreaming:
        raise ValueError("the query must read the rides or the fares view")
    run_stream(
        result_df,
        upsert_sink(output, keys) if is_upsert else resolve_sink(output),
        run,
        mode,
    )
