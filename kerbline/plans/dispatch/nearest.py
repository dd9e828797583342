"""Find the drop-offs closest to a requested location, from the time of the request onwards.

Requests are represented as watches; see :mod:`kerbline.plans.dispatch.dropoff_search`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.frames import union_all_columns
from kerbline.functions.rides import END_POINT, TAXI_ALLOWED_LATENESS, event_time
from kerbline.functions.times import timestamp_from_micros, to_micros, shift_timestamp
from kerbline.operators.ordered import SlicedKeyOrder, nearest_non_null
from kerbline.plans.dispatch.desk import (
    StepInterval,
    log_and_load_requests,
    replay_requests,
    read_request_stream,
    serve_in_event_time,
    set_malformed_aside,
)
from kerbline.plans.dispatch.dropoff_search import (
    DropoffSearch,
    select_dropoffs,
    dropoff_time_micros,
    is_dropoff,
)
from kerbline.plans.dispatch.lapses import split_at_best_expiry
from kerbline.sources.requests import parse_nearest_requests
from kerbline.sources.tables import RIDE_EVENTS, TAXI_REQUESTS
from kerbline.storage import checkpoint_to_parquet
from kerbline.streaming.revised import write_revisions, read_results_before_batch
from kerbline.streaming.runs import Run
from kerbline.streaming.steps import MicroBatch, run_micro_batches
from kerbline.streaming.upserts import UpsertTable

NEAREST_TAXI_SCHEMA = "request_id bigint, taxi_id bigint, km double"
REPORT_SCHEMA = (
    "request_id bigint, ride_id bigint, taxi_id bigint, end_time timestamp, km double"
)

# A request expires when another is issued more than this long after it.
REQUEST_TTL = timedelta(minutes=15)

# A best distance expires if it hasn't improved for this long.
BEST_DISTANCE_TTL = timedelta(hours=8)


def create_watches(requests: DataFrame) -> DataFrame:
    """Create an open-ended watch for each valid location request."""
    return parse_nearest_requests(requests).withColumns(
        {
            "since": F.unix_micros("issued_at"),
            "until": F.lit(None).cast("bigint"),
            "best_km": F.lit(None).cast("double"),
            "best_at": F.lit(None).cast("bigint"),
        }
    )


def select_nearest_pairs(pairs: DataFrame) -> DataFrame:
    """Return the closest pair for each request, breaking ties by the smallest taxi id."""
    nearest = pairs.groupBy("request_id").agg(
        F.min(F.struct("km", "taxi_id")).alias("nearest")
    )
    return nearest.select("request_id", "nearest.taxi_id", "nearest.km")


def find_nearest_taxis(rides: DataFrame, requests: DataFrame) -> DataFrame:
    """Find the taxi with the closest drop-off since each location request was issued, in batch mode."""
    watches = create_watches(requests)
    search = DropoffSearch(select_dropoffs(rides), keep_ties=True)
    return select_nearest_pairs(search.contenders(watches, watches.count()))


def find_closer_dropoffs(rides: DataFrame, requests: DataFrame) -> DataFrame:
    """For each location request, find every subsequent drop-off that sets a new minimum distance."""
    watches = create_watches(requests)
    return DropoffSearch(select_dropoffs(rides)).improvements(watches, watches.count())


def with_expiry(watches: DataFrame) -> DataFrame:
    """Set each watch's ``until`` to just before the first request issued more than ``REQUEST_TTL`` after it."""
    expiries = watches.withColumns(
        {"at": shift_timestamp("issued_at", REQUEST_TTL), "is_watch": F.lit(True)}
    )
    issue_times = watches.select(
        F.col("issued_at").alias("at"), F.lit(False).alias("is_watch")
    )
    timeline = union_all_columns(expiries, issue_times)
    cutoff_micros = F.when(~F.col("is_watch"), F.unix_micros("at") - 1)
    with_until = SlicedKeyOrder.fit(timeline, [], ["at", "is_watch"]).after(
        timeline, until=nearest_non_null(cutoff_micros)
    )
    return with_until.filter("is_watch").select(*watches.columns)


def build_reports_with_best_expiry(
    dropoffs: DataFrame, watches: DataFrame
) -> DataFrame:
    """Return each watch's successively closer drop-offs, resetting its best distance on expiry.

    Watches at longitude 0 produce no reports.
    """
    search, (max_dropoff_time,) = (
        DropoffSearch(dropoffs),
        dropoffs.agg(F.max(dropoff_time_micros())).first(),
    )
    bounded_watches = watches.withColumn(
        "until", F.least("until", F.lit(max_dropoff_time))
    )
    active_watches = checkpoint_to_parquet(
        bounded_watches.filter("lon != 0 AND since <= until")
    )
    segments = split_at_best_expiry(search, active_watches, BEST_DISTANCE_TTL)
    segments = checkpoint_to_parquet(
        segments.withColumn("request_id", F.struct("request_id", "part"))
    )
    return search.improvements(segments, segments.count()).withColumn(
        "request_id", F.col("request_id.request_id")
    )


def build_expiring_reports(rides: DataFrame, requests: DataFrame) -> DataFrame:
    """Return successively closer drop-offs per request in batch mode, expiring requests and best distances."""
    return build_reports_with_best_expiry(
        select_dropoffs(rides), with_expiry(create_watches(requests))
    )


def stream_nearest_taxi(
    spark: SparkSession, rides: str, requests: str, output: str, run: Run
) -> None:
    """Upsert, for each request, the taxi with the closest drop-off since the request was issued.

    Drop-offs are logged, so a request is matched against all relevant ones however late it arrives.
    """
    answers_table = UpsertTable(f"{output}/answers", ["request_id"])

    def process_batch(batch: MicroBatch) -> None:
        set_malformed_aside(batch, "nearest", output)
        dropoffs = select_dropoffs(batch.rows)
        batch.log("dropoffs", dropoffs)
        if batch.control_count:
            (min_issued_at,) = batch.control.agg(
                F.min(F.unix_micros("issued_at"))
            ).first()
            logged_dropoffs = batch.logged("dropoffs", dropoffs.schema)
            dropoffs = dropoffs.union(
                logged_dropoffs.filter(
                    F.col("end_time") >= timestamp_from_micros(min_issued_at)
                )
            )
        watches = batch.with_recalled("watches", create_watches(batch.control))
        batch.keep("watches", watches)

        previous_nearest = batch.recall("nearest", NEAREST_TAXI_SCHEMA)
        best_distances = previous_nearest.select(
            "request_id", F.col("km").alias("best_km")
        )
        pairs = DropoffSearch(dropoffs, keep_ties=True).contenders(
            watches.drop("best_km").join(best_distances, "request_id", "left"),
            watches.count(),
        )
        nearest = checkpoint_to_parquet(
            select_nearest_pairs(
                pairs.select(*previous_nearest.columns).union(previous_nearest)
            )
        )
        batch.keep("nearest", nearest)
        batch.perform(lambda: answers_table.replace(nearest.subtract(previous_nearest)))

    events = RIDE_EVENTS.stream(spark, rides, run).filter(is_dropoff())
    projected_events = events.select(
        "ride_id", "is_start", "taxi_id", "end_time", *END_POINT, "arrival_time"
    )
    request_stream = read_request_stream(spark, requests, "nearest", run)
    run_micro_batches([projected_events], process_batch, run, control=request_stream)


def stream_expiring_nearest_taxi(
    spark: SparkSession,
    rides: str,
    requests: str,
    output: str,
    run: Run,
    disorder: timedelta = TAXI_ALLOWED_LATENESS,
) -> None:
    """Append successively closer drop-offs per request, expiring old requests and best distances.

    A request at longitude 0 produces no reports and only expires older requests.
    """

    def process_interval(batch: MicroBatch, interval: StepInterval) -> None:
        set_malformed_aside(batch, "nearest", output)
        end_time = F.col("end_time")
        ttl_micros = to_micros(BEST_DISTANCE_TTL)
        dropoffs = batch.with_recalled(
            "held",
            select_dropoffs(batch.rows.withColumnRenamed("event_time", "end_time")),
        )
        batch.keep(
            "held", dropoffs.filter(end_time >= timestamp_from_micros(interval.until))
        )
        batch.log(
            "dropoffs",
            dropoffs.filter(end_time < timestamp_from_micros(interval.until)),
        )
        previous_reports = batch.recall("recent", REPORT_SCHEMA)
        retractions = None
        if interval.is_revision:
            dropoffs = dropoffs.union(batch.logged("dropoffs", dropoffs.schema))
            previous_reports = read_results_before_batch(batch, output, REPORT_SCHEMA)
            retractions = previous_reports.filter(interval.holds("end_time"))

        recent_reports = previous_reports.filter(
            end_time.between(
                timestamp_from_micros(interval.since - ttl_micros),
                timestamp_from_micros(interval.since - 1),
            )
        )
        watches = _resume_watches(
            with_expiry(log_and_load_requests(batch, create_watches(batch.control))),
            recent_reports,
            interval,
        )
        reports = batch.reuse(
            build_reports_with_best_expiry(
                dropoffs.filter(interval.holds("end_time")), watches
            )
        )
        write_revisions(batch, output, retractions, reports)
        active_request_ids = watches.filter(
            F.col("until") == interval.until - 1
        ).select("request_id")
        unexpired_reports = recent_reports.union(reports).filter(
            end_time >= timestamp_from_micros(interval.until - ttl_micros)
        )
        batch.keep(
            "recent",
            unexpired_reports.join(active_request_ids, "request_id", "left_semi"),
        )

    events = RIDE_EVENTS.stream(spark, rides, run).select(
        "ride_id",
        "is_start",
        "taxi_id",
        event_time().alias("event_time"),
        *END_POINT,
        "arrival_time",
    )
    serve_in_event_time(
        events,
        read_request_stream(spark, requests, "nearest", run),
        process_interval,
        run,
        disorder,
    )


def _resume_watches(
    watches: DataFrame, recent_reports: DataFrame, interval: StepInterval
) -> DataFrame:
    """Clip the watches to the interval and restore each one's best distance from its latest recent report."""
    current_best = recent_reports.groupBy("request_id").agg(
        F.max_by("km", F.struct("end_time", "ride_id")).alias("best_km"),
        F.max(dropoff_time_micros()).alias("best_at"),
    )
    bounds = {
        "since": F.greatest("since", F.lit(interval.since)),
        "until": F.least("until", F.lit(interval.until - 1)),
    }
    return (
        watches.withColumns(bounds)
        .drop("best_km", "best_at")
        .join(current_best, "request_id", "left")
    )


def nearest_taxi_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Replay ride events in arrival order and return the nearest taxi for each stored request."""
    result = replay_requests(stream_nearest_taxi, spark, tables, "arrival_time")
    return result.upserted(NEAREST_TAXI_SCHEMA, "answers")


def nearest_taxi_expiring_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return each new closest drop-off per request, until a newer request expires it."""
    return replay_requests(stream_expiring_nearest_taxi, spark, tables).revised(
        REPORT_SCHEMA
    )


def nearest_taxi_improvements(spark: SparkSession, tables: str) -> DataFrame:
    """Return every drop-off that set a new minimum distance to a requested location."""
    return find_closer_dropoffs(
        RIDE_EVENTS.load(spark, tables), TAXI_REQUESTS.load(spark, tables)
    )
