"""Per-row lateness checks that don't depend on how a stream is split into micro-batches.

Events have an event time ``ts`` and an ``arrival_time``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.times import period_end, shift_timestamp
from kerbline.operators.ordered import SlicedKeyOrder, max_aggregate


def arrival_order(
    events: DataFrame, keys: Sequence[str] = (), row_count: int | None = None
) -> SlicedKeyOrder:
    """Return the ordering of events by arrival time within ``keys``.

    Rows with the same arrival time are ordered by ``ts``, so they never advance the maximum event
    time past each other's ``ts`` and never make each other late.
    """
    return SlicedKeyOrder.fit(
        events, keys, ["arrival_time", "ts", "event_id"], row_count
    )


def with_max_event_time(
    events: DataFrame, ordering: SlicedKeyOrder, output_col: str = "clock"
) -> DataFrame:
    """Add the maximum ``ts`` seen up to and including each row, in arrival order."""
    return ordering.running(events, **{output_col: max_aggregate("ts")})


def exceeds_allowed_lateness(
    allowed_lateness: timedelta, max_event_time_col: str = "clock"
) -> Column:
    """Return whether an earlier arrival's event time was at least ``allowed_lateness`` past this row's."""
    if allowed_lateness <= timedelta(0):
        raise ValueError("the allowed disorder must be positive")
    return F.col(max_event_time_col) >= shift_timestamp("ts", allowed_lateness)


def is_late_for_window(
    window_size: timedelta,
    delay: timedelta = timedelta(0),
    max_event_time_col: str = "clock",
) -> Column:
    """Return whether a watermark with the given ``delay`` had already closed the row's tumbling window."""
    return F.col(max_event_time_col) >= shift_timestamp(
        period_end("ts", window_size), delay
    )
