"""Sort an out-of-order stream by event time, per key or globally.

Events have ``event_id``, ``ts`` and ``arrival_time``, and are delivered in arrival order. If an event
is delivered out of order, as in a replay, its lateness is based on the max event time at delivery.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.times import shift_timestamp
from kerbline.operators.copies import (
    COPIES_COLUMN,
    copy_count,
    count_copies,
    expand_copies,
    number_rows,
)
from kerbline.operators.lateness import (
    arrival_order,
    exceeds_allowed_lateness,
    with_max_event_time,
)
from kerbline.operators.ordered import SlicedKeyOrder
from kerbline.streaming.runs import Run
from kerbline.streaming.steps import ARRIVAL_ORDER, MicroBatch, run_micro_batches

_SORT_ORDER = ["ts", "event_id"]


def run_micro_batches_with_clock(
    events: DataFrame,
    process_batch: Callable[[MicroBatch, DataFrame], None],
    run: Run,
    preprocess: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Call ``process_batch(batch, df)`` with ``clock`` set to the max event time when each row arrived."""

    def process_with_clock(batch: MicroBatch) -> None:
        df = with_max_event_time(
            batch.rows, arrival_order(batch.rows, row_count=batch.row_count)
        )
        process_batch(
            batch,
            df.withColumn("clock", F.greatest("clock", batch.newest_before("ts"))),
        )

    run_micro_batches(
        [events],
        process_with_clock,
        run,
        ARRIVAL_ORDER,
        preprocess,
        clocks=["ts", "arrival_time"],
    )


def sort_events(
    events: DataFrame, keys: Sequence[str], allowed_lateness: timedelta
) -> DataFrame:
    """Return the batch equivalent of the main output of :func:`stream_sorted`."""
    with_clock_df = with_max_event_time(count_copies(events), arrival_order(events))
    on_time_df = with_clock_df.filter(~exceeds_allowed_lateness(allowed_lateness)).drop(
        "clock", "arrival_time"
    )
    return number_rows(
        on_time_df, SlicedKeyOrder.fit(events, keys, _SORT_ORDER), "seq_no"
    )


def stream_sorted(
    events: DataFrame,
    keys: Sequence[str],
    allowed_lateness: timedelta,
    output_path: str,
    run: Run,
    late_output: str | None = None,
    may_repeat: bool = False,
) -> None:
    """Append events once their order is final, numbered per key in ``seq_no``.

    A row is late if an earlier arrival of any key is at least ``allowed_lateness`` ahead of it in
    event time. Late rows are written to ``late_output`` if set and dropped otherwise. The state
    between micro-batches is the rows within the last ``allowed_lateness`` plus one count per key.
    Duplicates are always preserved; ``may_repeat`` adds two shuffles to prevent heavily duplicated
    rows from skewing a single task.
    """
    is_late = exceeds_allowed_lateness(allowed_lateness)

    def process_batch(batch: MicroBatch, df: DataFrame) -> None:
        df = batch.reuse(df)
        if late_output is not None:
            late_df = df.filter(is_late)
            batch.emit(
                late_output,
                expand_copies(late_df).drop("copy_no") if may_repeat else late_df,
            )

        buffered_df = batch.with_recalled(
            "waiting", df.filter(~is_late).drop("clock", "arrival_time")
        )
        is_ready = batch.has_reached("ts", shift_timestamp("ts", allowed_lateness))
        ready_df = buffered_df.filter(is_ready)
        batch.keep("waiting", buffered_df.filter(~is_ready))

        counts = ready_df.select(*keys, copy_count(ready_df).alias(COPIES_COLUMN))
        prev_counts = batch.recall("counted", counts.schema)
        batch.keep(
            "counted",
            counts.union(prev_counts)
            .groupBy(*keys)
            .agg(F.sum(COPIES_COLUMN).alias(COPIES_COLUMN)),
        )
        order = SlicedKeyOrder.fit(batch.rows, keys, _SORT_ORDER, batch.row_count)
        numbered_df = batch.reuse(number_rows(ready_df, order, "seq_no", prev_counts))
        batch.emit(output_path, numbered_df.orderBy(*keys, "seq_no"))

    run_micro_batches_with_clock(
        events, process_batch, run, count_copies if may_repeat else None
    )
