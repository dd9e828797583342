"""Point-in-time taxi statuses, and filters that evaluate a status snapshot and then live events.

An event is its taxi's status from its event time until the taxi's next event. Requests are joined to
these validity intervals, so cost scales with events plus results rather than with their product.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kerbline.frames import broadcast_if_small, union_all_columns
from kerbline.functions.rides import event_time, is_end
from kerbline.functions.times import timestamp_from_micros
from kerbline.operators.ordered import SlicedKeyOrder, nearest_non_null
from kerbline.operators.ranges import fit_bins, range_join
from kerbline.operators.search import RangeBoundaries
from kerbline.plans.dispatch.desk import StepInterval
from kerbline.plans.rides.cleansing import deduplicate_events
from kerbline.streaming.revised import write_revisions, read_results_before_batch
from kerbline.streaming.runs import END_OF_INPUT_TIME
from kerbline.streaming.steps import MicroBatch

# Maximum number of snapshot time buckets. Requests in the same bucket share a `moment` index.
MAX_MOMENTS = 16_384


def select_taxi_events(rides: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns needed to order each taxi's events, plus ``extra_columns``."""
    return rides.select(
        "taxi_id",
        "ride_id",
        "is_start",
        event_time().alias("event_time"),
        *extra_columns,
    )


def taxi_statuses(events: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Add ``replaced_at``, the time of the taxi's next event if any, to deduplicated taxi events."""
    fit_df = (events if fit_on is None else fit_on).withColumn("is_end", is_end())
    order = SlicedKeyOrder.fit(fit_df, ["taxi_id"], ["event_time", "is_end", "ride_id"])
    flagged_df = events.withColumn("is_end", is_end())
    return order.after(flagged_df, replaced_at=nearest_non_null("event_time")).drop(
        "is_end"
    )


class SnapshotTimes:
    """Request times grouped into indexed buckets for point-in-time status lookups."""

    def __init__(self, requests: DataFrame):
        issued_micros = F.unix_micros("issued_at")
        (bins,) = fit_bins(requests, issued_micros)
        bounds_df = requests.groupBy(bins.resized(MAX_MOMENTS).of(issued_micros)).agg(
            F.min(issued_micros), F.max(issued_micros)
        )
        buckets = sorted(bounds_df.collect())
        self.bins = bins
        self._firsts, self._lasts = (
            RangeBoundaries([str(row[i]) for row in buckets], LongType())
            for i in (1, 2)
        )

    def spread(self, statuses: DataFrame) -> DataFrame:
        """Explode each status into one row per ``moment`` bucket it overlaps. Most overlap none."""
        end_micros = F.coalesce(F.unix_micros("replaced_at"), F.lit(END_OF_INPUT_TIME))
        with_first_df = self._lasts.locate(
            statuses, F.unix_micros("event_time"), "_first"
        )
        with_range_df = self._firsts.locate(with_first_df, end_micros, "_stop")
        bucket_ids = F.when(
            F.col("_first") < F.col("_stop"), F.sequence("_first", F.col("_stop") - 1)
        )
        return with_range_df.select(
            *statuses.columns, F.explode(bucket_ids).alias("moment")
        )

    def join(
        self, requests: DataFrame, statuses: DataFrame, band_count: int = 0
    ) -> DataFrame:
        """Join requests to the statuses valid at ``issued_at``, also on ``band`` if ``band_count`` is set."""
        bucketed_requests = self._lasts.locate(
            requests, F.unix_micros("issued_at"), "moment"
        )
        hinted_requests = broadcast_if_small(
            bucketed_requests, self.bins.row_count * max(band_count, 1)
        )
        return (
            self.spread(statuses)
            .join(hinted_requests, ["moment", "band"] if band_count else "moment")
            .filter(
                "event_time <= issued_at AND (replaced_at IS NULL OR issued_at < replaced_at)"
            )
            .drop("moment")
        )


def get_active_filters(
    filters: DataFrame, id_column: str, interval: StepInterval
) -> DataFrame:
    """Return the filters active in ``interval``, with ``superseded_at``, the next filter's time if any."""
    order = SlicedKeyOrder.fit(filters, [], ["issued_at", id_column])
    has_ended = F.coalesce(
        F.col("superseded_at") < timestamp_from_micros(interval.since), F.lit(False)
    )
    has_started = F.col("issued_at") < timestamp_from_micros(interval.until)
    return order.after(filters, superseded_at=nearest_non_null("issued_at")).filter(
        has_started & ~has_ended
    )


def join_filters_with_events(statuses: DataFrame, filters: DataFrame) -> DataFrame:
    """Join each filter from :func:`get_active_filters` to the events it evaluates, adding ``as_of``.

    The "snapshot" ``phase`` holds the statuses valid when the filter was issued. The "live" phase holds
    all later events, up to and including the time of the next filter. ``as_of`` is the evaluation time.
    """
    snapshot_times = SnapshotTimes(filters)
    # Each event matches at most one filter, so the bins only need to separate the filters.
    time_bins = snapshot_times.bins
    live_bounds = F.unix_micros("issued_at") + 1, F.unix_micros("superseded_at")
    live_df = range_join(
        statuses,
        F.unix_micros("event_time"),
        filters,
        *live_bounds,
        time_bins,
        [],
        time_bins.row_count,
    )
    snapshot_df = snapshot_times.join(filters, statuses)
    return snapshot_df.withColumns(
        {"phase": F.lit("snapshot"), "as_of": F.col("issued_at")}
    ).unionByName(
        live_df.withColumns({"phase": F.lit("live"), "as_of": F.col("event_time")})
    )


def update_output_from_statuses(
    step: MicroBatch,
    interval: StepInterval,
    compute_results: Callable[[DataFrame], DataFrame],
    output: str,
) -> None:
    """Update the output with ``compute_results(statuses)``, which must have ``taxi_id`` and ``as_of``.

    Current statuses are kept as state for the next micro-batch, and superseded ones are logged. The log
    is read only for revisions; before the oldest late request, it is read only for taxis with a late event.
    """
    late_taxis = None
    if interval.since < interval.asked_since:
        late_events = step.rows.filter(
            F.col("event_time") < timestamp_from_micros(interval.asked_since)
        )
        late_taxis = step.reuse(
            late_events.select("taxi_id", F.lit(True).alias("is_late")).distinct()
        )
        late_taxis = broadcast_if_small(late_taxis, late_taxis.count())

    def filter_to_scope(df: DataFrame, time_column: str) -> DataFrame:
        df = df.filter(interval.holds(time_column))
        if late_taxis is None:
            return df
        is_affected = F.col("is_late") | (
            F.col(time_column) >= timestamp_from_micros(interval.asked_since)
        )
        return (
            df.join(late_taxis, "taxi_id", "left")
            .filter(is_affected)
            .select(*df.columns)
        )

    events = step.with_recalled("current", step.rows).withColumn(
        "is_logged", F.lit(False)
    )
    if interval.is_revision:
        logged_statuses = step.logged(
            "statuses", f"{step.rows.schema.toDDL()}, replaced_at timestamp"
        )
        # Cache these rows, or counting, sampling and sorting them would each rescan the log.
        logged_events = step.reuse(
            filter_to_scope(logged_statuses, "replaced_at").drop("replaced_at")
        )
        events = union_all_columns(
            events, logged_events.withColumn("is_logged", F.lit(True))
        )
    statuses = step.reuse(
        taxi_statuses(deduplicate_events(events, "taxi_id"), fit_on=events)
    )
    # Materialize the cache first, or the concurrent writes below would each compute the uncached statuses.
    statuses.count()
    is_superseded = F.coalesce(
        F.col("replaced_at") < timestamp_from_micros(interval.until), F.lit(False)
    )
    step.keep("current", statuses.filter(~is_superseded).select(*step.rows.columns))
    step.log(
        "statuses",
        statuses.filter(is_superseded & ~F.col("is_logged")).drop("is_logged"),
    )

    new_results = filter_to_scope(compute_results(statuses), "as_of")
    previous_results = (
        read_results_before_batch(step, output, new_results.schema.toDDL())
        if interval.is_revision
        else None
    )
    write_revisions(
        step,
        output,
        previous_results and filter_to_scope(previous_results, "as_of"),
        new_results,
    )
