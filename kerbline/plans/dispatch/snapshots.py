"""Point-in-time queries on every taxi's latest event: ongoing rides, filters, and nearby free taxis."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.geo import Point, latitude_bounds, planar_km
from kerbline.functions.numbers import is_finite
from kerbline.functions.rides import (
    END_POINT,
    TAXI_ALLOWED_LATENESS,
    event_time,
    is_end,
)
from kerbline.functions.sql import register_functions
from kerbline.functions.times import MINUTE, floor_div, to_micros, micros_between
from kerbline.operators.ranges import fit_bins
from kerbline.plans.dispatch.desk import (
    StepInterval,
    log_and_load_requests,
    replay_requests,
    read_request_stream,
    serve_in_event_time,
    set_malformed_aside,
)
from kerbline.plans.dispatch.statuses import (
    SnapshotTimes,
    update_output_from_statuses,
    join_filters_with_events,
    get_active_filters,
    select_taxi_events,
    taxi_statuses,
)
from kerbline.plans.rides.cleansing import deduplicate_events
from kerbline.plans.rides.fleet import latest_per_taxi
from kerbline.sources.feeds import COORDINATES
from kerbline.sources.requests import (
    parse_filter_requests,
    parse_nearest_requests,
    parse_ongoing_requests,
    is_within_filter_bounds,
)
from kerbline.sources.tables import RIDE_EVENTS, TAXI_REQUESTS, write_table
from kerbline.streaming.runs import Run
from kerbline.streaming.steps import MicroBatch

ONGOING_RIDE = (
    "request_id bigint, taxi_id bigint, ride_id bigint, driver_id bigint, start_time timestamp, "
    "elapsed_minutes bigint"
)
FILTER_MATCH = (
    "request_id bigint, ride_id bigint, is_start boolean, phase string, taxi_id bigint, "
    "event_time timestamp"
)

LATITUDE_BANDS = 256


def _age_minutes(at: str = "issued_at") -> Column:
    return floor_div(micros_between("event_time", at), to_micros(MINUTE))


def find_ongoing_rides(statuses: DataFrame, requests: DataFrame) -> DataFrame:
    """For each parsed request, find the rides that had been in progress for at least its ``minutes``."""
    active_rides = SnapshotTimes(requests).join(requests, statuses.filter("is_start"))
    return active_rides.filter(_age_minutes() >= F.col("minutes")).select(
        "request_id",
        "taxi_id",
        "ride_id",
        "driver_id",
        F.col("event_time").alias("start_time"),
        _age_minutes().alias("elapsed_minutes"),
        F.col("issued_at").alias("as_of"),
    )


def find_filter_matches(statuses: DataFrame, filters: DataFrame) -> DataFrame:
    """Match each parsed filter against every taxi's latest event at issue time, and against later events."""
    candidates = join_filters_with_events(statuses, filters).withColumn(
        "age_minutes", _age_minutes("as_of")
    )
    return candidates.filter(is_within_filter_bounds()).select(
        "request_id", "ride_id", "is_start", "phase", "taxi_id", "event_time", "as_of"
    )


def query_taxis(
    rides: DataFrame, condition: Column | str, issued_at: datetime
) -> DataFrame:
    """Return the events matching an arbitrary condition that typed filters can't express, such as a distance.

    Like a filter, the condition is evaluated on each taxi's latest event as of ``issued_at`` and then
    on all later events. It can use the ride columns, ``event_time``, ``issued_at``, ``age_minutes`` and
    the SQL helpers. A string condition is executed as Spark SQL, so it must come from a trusted source.
    """
    register_functions(rides.sparkSession)
    events = rides.withColumns(
        {"event_time": event_time(), "issued_at": F.lit(issued_at)}
    )
    is_past = F.col("event_time") <= F.col("issued_at")
    snapshot = latest_per_taxi(events.filter(is_past)).withColumns(
        {"phase": F.lit("snapshot"), "age_minutes": _age_minutes()}
    )
    live = events.filter(~is_past).withColumns(
        {"phase": F.lit("live"), "age_minutes": F.lit(0)}
    )
    return snapshot.filter(condition).union(deduplicate_events(live.filter(condition)))


def find_closest_free_taxis(
    rides: DataFrame, requests: DataFrame, count: int = 3
) -> DataFrame:
    """For each parsed location request, find the ``count`` closest taxis whose latest event was an END.

    A first pass over the request's latitude band and the two adjacent bands gives an upper bound on
    the distance. A second pass then searches only the bands within that distance.
    """
    events = select_taxi_events(rides, *END_POINT)
    is_free = is_end() & is_finite(*END_POINT)
    bands = fit_bins(events.filter(is_free), F.col("end_lat"))[0].resized(
        LATITUDE_BANDS
    )
    statuses = taxi_statuses(deduplicate_events(events, "taxi_id"), fit_on=events)
    free_taxis = statuses.filter(is_free).withColumn("band", bands.of(F.col("end_lat")))
    snapshot_times = SnapshotTimes(requests)

    def find_closest_in_bands(
        search_requests: DataFrame, search_bands: Column
    ) -> DataFrame:
        # Spark applies the top-k limit within each task before this window's shuffle.
        distance_rank = F.row_number().over(
            Window.partitionBy("request_id").orderBy("km", "taxi_id")
        )
        return (
            snapshot_times.join(
                search_requests.withColumn("band", F.explode(search_bands)),
                free_taxis,
                bands.count,
            )
            .withColumn("km", planar_km(Point("lon", "lat"), END_POINT))
            .withColumn("place", distance_rank)
            .filter(F.col("place") <= count)
        )

    request_band = bands.of(F.col("lat"))
    nearby_taxis = find_closest_in_bands(
        requests, F.sequence(request_band - 1, request_band + 1)
    )
    distance_limits = nearby_taxis.filter(F.col("place") == count).select(
        "request_id", F.col("km").alias("limit")
    )
    bands_within_limit = bands.covering(*latitude_bounds("lat", F.col("limit")))
    return find_closest_in_bands(
        requests.join(distance_limits, "request_id", "left"), bands_within_limit
    ).select(
        "request_id", "place", "taxi_id", F.col("event_time").alias("free_since"), "km"
    )


def stream_ongoing_rides(
    spark: SparkSession,
    rides: str,
    requests: str,
    output: str,
    run: Run,
    disorder: timedelta = TAXI_ALLOWED_LATENESS,
) -> None:
    """Serve requests for the taxis whose current ride has lasted at least the requested number of minutes."""

    def process_interval(batch: MicroBatch, interval: StepInterval) -> None:
        set_malformed_aside(batch, "ongoing", output)
        due_requests = log_and_load_requests(
            batch, parse_ongoing_requests(batch.control)
        ).filter(interval.holds("issued_at"))
        update_output_from_statuses(
            batch,
            interval,
            lambda statuses: find_ongoing_rides(statuses, due_requests),
            output,
        )

    events = select_taxi_events(
        RIDE_EVENTS.stream(spark, rides, run), "driver_id", "arrival_time"
    )
    serve_in_event_time(
        events,
        read_request_stream(spark, requests, "ongoing", run),
        process_interval,
        run,
        disorder,
    )


def stream_taxi_filters(
    spark: SparkSession,
    rides: str,
    requests: str,
    output: str,
    run: Run,
    disorder: timedelta = TAXI_ALLOWED_LATENESS,
) -> None:
    """Apply each new filter to every taxi's latest event, then to new events until it's replaced."""

    def process_interval(batch: MicroBatch, interval: StepInterval) -> None:
        set_malformed_aside(batch, "filter", output)
        all_filters = log_and_load_requests(batch, parse_filter_requests(batch.control))
        active_filters = batch.reuse(
            get_active_filters(all_filters, "request_id", interval)
        )
        update_output_from_statuses(
            batch,
            interval,
            lambda statuses: find_filter_matches(statuses, active_filters),
            output,
        )

    events = select_taxi_events(
        RIDE_EVENTS.stream(spark, rides, run),
        "passenger_cnt",
        *COORDINATES,
        "arrival_time",
    )
    serve_in_event_time(
        events,
        read_request_stream(spark, requests, "filter", run),
        process_interval,
        run,
        disorder,
    )


def run_taxi_query(
    spark: SparkSession, rides: str, condition: str, issued_at: datetime, output: str
) -> DataFrame:
    """Apply a SQL condition to the latest events as of ``issued_at`` and all later ones, and write the matches."""
    return write_table(
        query_taxis(RIDE_EVENTS.read(spark, rides), condition, issued_at), output
    )


def ongoing_rides_stream(spark: SparkSession, tables: str) -> DataFrame:
    """For each stored request, return the taxis that had been occupied for at least the requested minutes."""
    return replay_requests(stream_ongoing_rides, spark, tables).revised(ONGOING_RIDE)


def taxi_filter_requests_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return the events each typed filter matched, in the initial fleet snapshot and while it was active."""
    return replay_requests(stream_taxi_filters, spark, tables).revised(FILTER_MATCH)


def nearest_free_taxis(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three closest free taxis for each stored location request, skipping those at longitude 0."""
    requests = parse_nearest_requests(TAXI_REQUESTS.load(spark, tables)).filter(
        F.col("lon") != 0
    )
    return find_closest_free_taxis(RIDE_EVENTS.load(spark, tables), requests)
