"""Watermarks that tolerate fast producer clocks and advance to end of input when a run is drained."""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.frames import union_all_columns
from kerbline.functions.times import MILLISECOND, format_interval
from kerbline.streaming.runs import END_OF_INPUT_TIME, Run, create_end_of_input_stream


def apply_watermark(
    events: DataFrame,
    time_col: str,
    delay: timedelta,
    run: Run,
    arrival_col: str = "arrival_time",
) -> DataFrame:
    """Set a watermark on ``time_col`` that trails both the max event time and max arrival time by ``delay``.

    A row that arrives within ``delay`` is therefore never dropped, even if another
    producer's clock is years ahead.
    """
    end_markers = create_end_of_input_stream(events.sparkSession, run).toDF(time_col)
    # Spark treats a row exactly on the watermark as late.
    threshold = format_interval(delay + MILLISECOND)
    event_time_df = union_all_columns(events, end_markers).withWatermark(
        time_col, threshold
    )
    arrival_time_df = (
        events.select(F.col(arrival_col).alias(time_col))
        .union(end_markers)
        .withWatermark(time_col, threshold)
    )
    # A query uses the minimum of its watermarks. The second branch adds a watermark but no rows.
    watermarked_df = union_all_columns(
        event_time_df.filter(F.unix_micros(time_col) < END_OF_INPUT_TIME),
        arrival_time_df.filter(F.unix_micros(time_col) > END_OF_INPUT_TIME),
    )
    # observe() blocks pushdown of downstream filters, which would otherwise hold back the watermark.
    return watermarked_df.observe(
        f"input_{uuid.uuid4().hex[:8]}", F.count("*").alias("rows")
    )
