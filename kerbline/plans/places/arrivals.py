"""Rolling ten-minute drop-off counts per grid cell, evaluated at each drop-off."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.geo import grid_cell, in_city
from kerbline.functions.rides import (
    END_POINT,
    TAXI_ALLOWED_LATENESS,
    event_time,
    is_end,
)
from kerbline.functions.times import arrived_within, shift_timestamp
from kerbline.operators.copies import COPIES_COLUMN, count_copies, expand_copies
from kerbline.operators.trailing import trailing_sum
from kerbline.sources.tables import RIDE_EVENTS
from kerbline.streaming.replay import make_table_replay_source, replay
from kerbline.streaming.runs import Run
from kerbline.streaming.steps import ReorderBuffer, MicroBatch, run_micro_batches

# A cell in Midtown Manhattan.
MIDTOWN_CELL = 50801

TRAILING_SPAN = timedelta(minutes=10)


def count_trailing_arrivals(
    rides: DataFrame, span: timedelta = TRAILING_SPAN
) -> DataFrame:
    """Return each city drop-off with its cell's ``arrivals`` over the trailing ``span``, bounds inclusive."""
    end_events = rides.filter(is_end() & in_city(END_POINT)).select(
        "ride_id", grid_cell(END_POINT).alias("cell"), "end_time"
    )
    # Filter null join keys up front so both sides of the join reuse one scan and shuffle.
    dropoffs = end_events.filter(
        F.isnotnull("cell") & F.isnotnull("end_time")
    ).distinct()
    counts = trailing_sum(
        dropoffs, ["cell"], "end_time", F.lit(1), span, "arrivals", fit_on=end_events
    )
    return dropoffs.join(counts, ["cell", "end_time"]).select(
        *end_events.columns, "arrivals"
    )


def stream_cell_arrivals(
    spark: SparkSession,
    rides: str,
    output: str,
    run: Run,
    cell: int = MIDTOWN_CELL,
    span: timedelta = TRAILING_SPAN,
) -> None:
    """Append the trailing count for each drop-off in one cell, once the watermark passes it.

    Late drop-offs are dropped, and duplicates are counted. The state kept between micro-batches
    holds the drop-off times of the last ``span``.
    """
    is_watched = (
        is_end()
        & (grid_cell(END_POINT) == cell)
        & arrived_within("end_time", TAXI_ALLOWED_LATENESS)
    )
    events = RIDE_EVENTS.stream(spark, rides, run).select(
        event_time().alias("event_time"), "arrival_time", is_watched.alias("is_watched")
    )

    def process_batch(batch: MicroBatch) -> None:
        new_rows = batch.rows.select("event_time", COPIES_COLUMN)
        recent = batch.with_recalled("recent", new_rows)
        batch.keep(
            "recent",
            recent.filter(
                ~batch.has_reached("event_time", shift_timestamp("event_time", span))
            ),
        )
        counts = trailing_sum(recent, [], "event_time", COPIES_COLUMN, span, "arrivals")
        dropoffs = expand_copies(new_rows.join(counts, "event_time"))
        batch.emit(
            output,
            dropoffs.select(F.lit(str(cell)).alias("cell"), "event_time", "arrivals"),
        )

    reorder_buffer = ReorderBuffer(
        "event_time", TAXI_ALLOWED_LATENESS, "arrival_time", only=F.col("is_watched")
    )
    run_micro_batches(
        [events],
        process_batch,
        run,
        reorder_buffer,
        count_copies,
        clocks=["event_time"],
    )


def trailing_arrivals_all_cells(spark: SparkSession, tables: str) -> DataFrame:
    """For each city drop-off, count the drop-offs in its cell over the last ten minutes."""
    return count_trailing_arrivals(RIDE_EVENTS.load(spark, tables))


def cell_trailing_arrivals_stream(spark: SparkSession, tables: str) -> DataFrame:
    """For each drop-off in the Midtown cell, count that cell's drop-offs over the last ten minutes."""
    result = replay(
        stream_cell_arrivals, make_table_replay_source(spark, tables, RIDE_EVENTS)
    )
    return result.appended("cell string, event_time timestamp, arrivals bigint")
