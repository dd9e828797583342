"""Predefined streaming SQL reports over the ride and fare views."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans.analyst.views import stream_sql
from kerbline.sources.tables import FARE_EVENTS, RIDE_EVENTS
from kerbline.streaming.replay import make_table_replay_source, replay
from kerbline.streaming.runs import Run, Sink

POPULAR_PLACES_QUERY = """
WITH located AS (
    SELECT event_time, is_start,
           IF(is_start, grid_cell(start_lon, start_lat), grid_cell(end_lon, end_lat)) AS cell
    FROM rides
    WHERE on_time AND in_city(start_lon, start_lat) AND in_city(end_lon, end_lat)
), counted AS (
    SELECT cell, window, is_start, count(*) AS event_count
    FROM located
    GROUP BY cell, window(event_time, '15 minutes', '5 minutes'), is_start
)
SELECT cell, window.start AS window_start, window.end AS window_end, is_start,
       cell_centre(cell).lon AS lon, cell_centre(cell).lat AS lat, event_count
FROM counted
WHERE event_count > 20
"""

HOURLY_EVENT_COUNTS_QUERY = """
SELECT window.start AS window_start, is_start, count(*) AS event_count
FROM rides
WHERE on_time
GROUP BY window(event_time, '1 hour'), is_start
"""

HOURLY_FARE_TOTALS_QUERY = """
SELECT window.start AS window_start, payment_type, count(*) AS fare_count,
       double(coalesce(sum(tip), 0)) AS tips,
       double(coalesce(sum(tolls), 0)) AS tolls,
       double(coalesce(sum(total_fare), 0)) AS total
FROM fares
WHERE on_time
GROUP BY window(event_time, '1 hour'), payment_type
"""

DURATION_BY_PASSENGERS_QUERY = """
SELECT passenger_cnt, count(*) AS ride_count,
       avg(millis_between(start_time, end_time)) AS mean_millis
FROM rides
WHERE NOT is_start
GROUP BY passenger_cnt
"""

# Hourly distance of completed in-city rides, alongside fare revenue.
HOURLY_DISTANCE_AND_REVENUE_QUERY = """
WITH activity AS (
    SELECT event_time, planar_km(start_lon, start_lat, end_lon, end_lat) AS km, NULL AS total_fare
    FROM rides
    WHERE on_time AND NOT is_start AND in_city(start_lon, start_lat) AND in_city(end_lon, end_lat)
    UNION ALL
    SELECT event_time, NULL, total_fare
    FROM fares
    WHERE on_time
)
SELECT window.start AS window_start, count(km) AS ride_count, coalesce(sum(km), 0) AS km,
       double(coalesce(sum(total_fare), 0)) AS takings
FROM activity
GROUP BY window(event_time, '1 hour')
"""

_TABLES = {"rides": RIDE_EVENTS, "fares": FARE_EVENTS}


@dataclass(frozen=True)
class SqlReport:
    """A SQL query with its input views and output schema. Runs in update mode if ``keys`` is set."""

    sql: str
    views: tuple[str, ...]
    schema: str
    keys: tuple[str, ...] = ()

    def stream(
        self, spark: SparkSession, output: Sink | str, run: Run, **paths: str | None
    ) -> None:
        mode = "update" if self.keys else "append"
        stream_sql(spark, self.sql, output, run, mode=mode, keys=self.keys, **paths)

    def replay(self, spark: SparkSession, tables_dir: str) -> DataFrame:
        """Replay the stored tables through the streaming query and return the final result."""

        def run_job(session: SparkSession, *args: str | Run) -> None:
            *paths, output, run = args
            self.stream(session, output, run, **dict(zip(self.views, paths)))

        result = replay(
            run_job,
            *(
                make_table_replay_source(spark, tables_dir, _TABLES[view])
                for view in self.views
            ),
        )
        return (
            result.upserted(self.schema) if self.keys else result.appended(self.schema)
        )


PREDEFINED_REPORTS = {
    "popular-places": SqlReport(
        POPULAR_PLACES_QUERY,
        ("rides",),
        "cell int, window_start timestamp, window_end timestamp, is_start boolean, "
        "lon float, lat float, event_count bigint",
    ),
    "event-counts": SqlReport(
        HOURLY_EVENT_COUNTS_QUERY,
        ("rides",),
        "window_start timestamp, is_start boolean, event_count bigint",
    ),
    "fare-totals": SqlReport(
        HOURLY_FARE_TOTALS_QUERY,
        ("fares",),
        "window_start timestamp, payment_type string, fare_count bigint, "
        "tips double, tolls double, total double",
    ),
    "durations": SqlReport(
        DURATION_BY_PASSENGERS_QUERY,
        ("rides",),
        "passenger_cnt smallint, ride_count bigint, mean_millis double",
        keys=("passenger_cnt",),
    ),
    "takings": SqlReport(
        HOURLY_DISTANCE_AND_REVENUE_QUERY,
        ("rides", "fares"),
        "window_start timestamp, ride_count bigint, km double, takings double",
    ),
}


def stream_standing_report(
    spark: SparkSession,
    title: str,
    output: Sink | str,
    run: Run,
    rides: str | None = None,
    fares: str | None = None,
) -> None:
    """Run a predefined SQL report: popular-places, event-counts, fare-totals, durations or takings."""
    if title not in PREDEFINED_REPORTS:
        raise ValueError(
            f"there is no report {title}; choose from {', '.join(PREDEFINED_REPORTS)}"
        )
    PREDEFINED_REPORTS[title].stream(spark, output, run, rides=rides, fares=fares)


def popular_places_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return grid cells with more than 20 ride starts, or ride ends, in a 15-minute sliding window."""
    return PREDEFINED_REPORTS["popular-places"].replay(spark, tables_dir)


def hourly_event_counts_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count ride starts and ends per closed hourly window, using streaming SQL."""
    return PREDEFINED_REPORTS["event-counts"].replay(spark, tables_dir)


def hourly_fare_totals_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return fare count, tips, tolls and revenue per closed hour and payment type, using streaming SQL."""
    return PREDEFINED_REPORTS["fare-totals"].replay(spark, tables_dir)


def duration_by_passengers_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the running mean ride duration per passenger count, using streaming SQL."""
    return PREDEFINED_REPORTS["durations"].replay(spark, tables_dir)


def adhoc_sql_over_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return hourly distance and revenue from an ad hoc query over both views."""
    return PREDEFINED_REPORTS["takings"].replay(spark, tables_dir)
