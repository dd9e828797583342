"""Run order-dependent streaming jobs as a series of small batch jobs.

Streaming DataFrames don't support window functions, and a per-key state function processes all
rows of a key in one Python task. These jobs instead apply ordinary DataFrame operators to each
micro-batch, which can distribute a hot key across the cluster, and persist state for the next
micro-batch as Parquet tables in the checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kerbline.frames import create_empty_df, union_all_columns
from kerbline.functions.times import timestamp_from_micros, to_micros
from kerbline.storage import StagingDir, HadoopPath
from kerbline.streaming.carryover import BatchStateStore
from kerbline.streaming.runs import (
    AlreadyDrainedError,
    OutOfOrderError,
    Run,
    create_end_of_input_stream,
    run_stream,
)
from kerbline.streaming.sinks import foreach_batch_sink

# Identifies each row's source: the index of an input stream, or one of the sentinels below.
_ORIGIN_COLUMN = "_origin"
_CONTROL, _END_OF_INPUT = -1, -2


class MicroBatch(BatchStateStore):
    """A micro-batch with access to the state saved by the previous one.

    ``rows`` holds the new events and ``row_count`` their count. ``control`` and ``control_count``
    are the equivalents for the control stream. ``spans`` holds the (min, max) of each requested
    numeric expression over the delivered rows, or (None, None) if there are no values.
    """

    rows: DataFrame
    row_count: int
    control: DataFrame
    control_count: int
    spans: Mapping[str, tuple[int | None, int | None]]

    def newest(self, time_col: str) -> Column:
        """Return the max of ``time_col`` up to and including this batch, or null if there is none."""
        return timestamp_from_micros(self.marks.get(time_col))

    def newest_before(self, time_col: str) -> Column:
        """Return the max of ``time_col`` over previous batches, or null if there is none."""
        return timestamp_from_micros(self.marks_before.get(time_col))

    def has_reached(self, time_col: str, timestamp: Column) -> Column:
        """Check whether the max of ``time_col`` is at or past ``timestamp``. Always true at end of input."""
        if self.is_last:
            return F.lit(True)
        return F.coalesce(timestamp <= self.newest(time_col), F.lit(False))


@dataclass(frozen=True, eq=False)
class ReorderBuffer:
    """Buffer rows until the input has advanced more than ``delay`` past their ``time``.

    Each batch is then complete up to its max time and strictly later than the previous batch. A row
    that arrives after its time was released fails the job. If ``takes_stragglers`` is set or the run
    accepts out-of-order input, it goes into the next batch instead. Late rows are never dropped.

    If ``arrival`` is set, that column must advance equally far, so a row that arrives within ``delay``
    is never late, even if another producer's clock is years ahead. Rows that fail the ``only`` filter
    advance the watermark but are excluded from the batches. The ``arrival`` column is dropped too.
    """

    time: str
    delay: timedelta = timedelta(0)
    arrival: str | None = None
    only: Column | None = None
    takes_stragglers: bool = False

    def measures(self) -> list[Column]:
        """Return the aggregates that :meth:`release` needs over each input's new rows."""
        filtered_time = (
            self.time if self.only is None else F.when(self.only, F.col(self.time))
        )
        return [
            F.min(F.unix_micros(filtered_time)).alias("oldest"),
            _max_unix_micros(self.time).alias("time"),
            _max_unix_micros(self.arrival or self.time).alias("arrival"),
        ]

    def release(
        self, batch: MicroBatch, events: DataFrame, input_stats: Sequence[Row], run: Run
    ) -> DataFrame:
        """Return the new and buffered rows that are older than the watermark, and buffer the rest.

        ``input_stats`` holds the aggregates of the inputs that delivered rows. Idle inputs have no
        pending files, so they don't hold back the watermark. Active inputs only hold it back if the
        run limits the number of files per batch.
        """
        combine = min if run.files_per_batch else max
        mark_fields = {"input time": "time", "input arrival": "arrival"}
        batch.raise_marks(
            {
                name: combine((row[field] for row in input_stats), default=None)
                for name, field in mark_fields.items()
            }
        )

        def compute_watermark(marks: Mapping[str, int]) -> int | None:
            max_times = [marks.get(name) for name in mark_fields]
            return (
                None
                if None in max_times
                else min(max_times) - to_micros(self.delay + run.overlap)
            )

        prev_watermark = compute_watermark(batch.marks_before)
        oldest = min(
            (row.oldest for row in input_stats if row.oldest is not None),
            default=prev_watermark,
        )
        if (
            prev_watermark is not None
            and oldest < prev_watermark
            and not (self.takes_stragglers or run.accept_disorder)
        ):
            raise OutOfOrderError(self.time)

        if self.only is not None:
            events = events.filter(self.only)
        buffered_df = batch.with_recalled(
            "held", events.drop(self.arrival) if self.arrival else events
        )
        if batch.is_last:
            return buffered_df
        is_ready = F.coalesce(
            F.col(self.time) < timestamp_from_micros(compute_watermark(batch.marks)),
            F.lit(False),
        )
        batch.keep("held", buffered_df.filter(~is_ready))
        return buffered_df.filter(is_ready)


# Keeps rows with the same arrival time in the same batch. Replayed rows are accepted on delivery.
ARRIVAL_ORDER = ReorderBuffer("arrival_time", takes_stragglers=True)


def run_micro_batches(
    inputs: Sequence[DataFrame],
    process_batch: Callable[[MicroBatch], None],
    run: Run,
    reorder_buffer: ReorderBuffer | None = None,
    preprocess: Callable[[DataFrame], DataFrame] | None = None,
    clocks: Sequence[str] = (),
    control: DataFrame | None = None,
    spans: Mapping[str, Column] | None = None,
) -> None:
    """Call ``process_batch`` for every non-empty micro-batch of the input streams.

    The inputs are unioned by column name, passed through ``reorder_buffer`` and ``preprocess`` if
    given, and cached. ``clocks`` lists the time columns whose max value is tracked across batches.
    ``control`` is a low-volume stream, such as requests, whose rows are passed on immediately and
    never delay the events.

    ``spans`` are numeric expressions whose min and max are computed in the pass that counts the
    delivered rows. Without ``reorder_buffer``, ``preprocess`` and ``clocks``, that is the only pass,
    and ``process_batch`` reads the cached batch directly.
    """
    spans = spans or {}
    sources = dict(enumerate(inputs))
    sources[_END_OF_INPUT] = create_end_of_input_stream(
        inputs[0].sparkSession, run
    ).select()
    if control is not None:
        sources[_CONTROL] = control.select(F.struct("*").alias("_control"))
    tagged_streams = (
        df.withColumn(_ORIGIN_COLUMN, F.lit(origin)) for origin, df in sources.items()
    )
    agg_exprs = [
        F.count("*").alias("rows"),
        *(reorder_buffer.measures() if reorder_buffer else ()),
    ]
    agg_exprs += [
        F.array(F.min(value), F.max(value)).alias(f"span_{name}")
        for name, value in spans.items()
    ]
    committed_dirs: list[StagingDir] = []

    def populate_batch(
        batch: MicroBatch, batch_df: DataFrame, origin_stats: Mapping[int, Row]
    ) -> None:
        batch.control_count = (
            origin_stats[_CONTROL].rows if _CONTROL in origin_stats else 0
        )
        if batch.control_count:
            batch.control = batch.reuse(
                batch_df.filter(F.col(_ORIGIN_COLUMN) == _CONTROL).select("_control.*")
            )
        elif control is not None:
            batch.control = create_empty_df(batch.spark, control.schema)

        events = batch_df.filter(F.col(_ORIGIN_COLUMN) >= 0).drop(
            _ORIGIN_COLUMN, "_control"
        )
        input_stats = [row for origin, row in origin_stats.items() if origin >= 0]
        batch.spans = {name: _get_time_range(name, input_stats) for name in spans}
        if reorder_buffer is None and preprocess is None and not clocks:
            batch.rows, batch.row_count = events, sum(row.rows for row in input_stats)
            return

        if reorder_buffer is not None:
            events = reorder_buffer.release(batch, events, input_stats, run)
        batch.rows = batch.reuse(events if preprocess is None else preprocess(events))
        batch.row_count, *max_times = batch.rows.agg(
            F.count("*"), *map(_max_unix_micros, clocks)
        ).first()
        batch.raise_marks(dict(zip(clocks, max_times)))

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        origin_stats = {
            row[_ORIGIN_COLUMN]: row
            for row in batch_df.groupBy(_ORIGIN_COLUMN).agg(*agg_exprs).collect()
        }
        checkpoint = HadoopPath(batch_df.sparkSession, run.checkpoint)
        with MicroBatch(
            checkpoint, batch_id, is_last=_END_OF_INPUT in origin_stats
        ) as batch:
            if not origin_stats or batch.is_committed():
                return
            if batch.follows_last:
                raise AlreadyDrainedError(run)
            populate_batch(batch, batch_df, origin_stats)
            process_batch(batch)
            committed_dirs.append(batch.commit())
        if len(committed_dirs) > 1:
            committed_dirs.pop(0).discard()

    run_stream(
        reduce(union_all_columns, tagged_streams), foreach_batch_sink(handle_batch), run
    )


def _get_time_range(
    name: str, input_stats: Sequence[Row]
) -> tuple[int | None, int | None]:
    bounds = [
        bound
        for row in input_stats
        for bound in row[f"span_{name}"]
        if bound is not None
    ]
    return min(bounds, default=None), max(bounds, default=None)


def _max_unix_micros(time: str) -> Column:
    return F.max(F.unix_micros(time))
