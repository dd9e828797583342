"""Ad hoc SQL conditions on ride events, such as a distance to a point, submitted while a job runs.

A condition is a single boolean Spark SQL expression. It may use any ride event column except
``arrival_time``, as well as ``event_time``, ``lon`` and ``lat`` (the event's location), ``watermark``
(the time at which it is evaluated) and ``distance_km(lon1, lat1, lon2, lat2)``. Coordinates are doubles,
and null if not finite. Times are UTC, and division by zero returns null.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.frames import create_literal_df
from kerbline.functions.geo import KM_PER_DEGREE
from kerbline.functions.numbers import is_finite, as_double
from kerbline.functions.rides import TAXI_ALLOWED_LATENESS, event_point
from kerbline.plans.dispatch.desk import (
    StepInterval,
    log_and_load_requests,
    replay_requests,
    serve_in_event_time,
)
from kerbline.plans.dispatch.statuses import (
    update_output_from_statuses,
    join_filters_with_events,
    get_active_filters,
    select_taxi_events,
)
from kerbline.sources.feeds import COORDINATES
from kerbline.sources.tables import RIDE_EVENTS, TAXI_QUERIES
from kerbline.streaming.runs import Run
from kerbline.streaming.steps import MicroBatch

CONDITION_MATCH_SCHEMA = (
    "query_id bigint, ride_id bigint, is_start boolean, phase string, start_time timestamp, "
    "end_time timestamp, start_lon float, start_lat float, end_lon float, end_lat float, "
    "passenger_cnt smallint, taxi_id bigint, driver_id bigint"
)

_DETAIL_COLUMNS = ("start_time", "end_time", *COORDINATES, "passenger_cnt")
_CONDITION_SQL_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}

# Arguments are rounded to 32-bit floats to match the precision of the feed's coordinates.
_DISTANCE_KM_DDL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION distance_km(lon1 FLOAT, lat1 FLOAT, lon2 FLOAT, lat2 FLOAT)
    RETURNS DOUBLE RETURN {KM_PER_DEGREE}D * sqrt(
        pow(double(lat1) - double(lat2), 2) + pow((double(lon1) - double(lon2)) * cos(double(lat2)), 2))
"""

_COMMENT_OR_STRING_PATTERN = re.compile(
    r"""(--[^\n]*|/\*.*?\*/)|\br'[^']*'|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\"""",
    re.S | re.I,
)

# Keywords that pass Spark's analyzer but depend on state outside the event or deliberately raise errors.
_FORBIDDEN_KEYWORD_PATTERN = re.compile(
    r"\b(?:select|table|values|identifier|now|curdate|current_\w+|localtimestamp|user|session_user|version"
    r"|raise_error|assert_true)\b|\bunix_timestamp\W*?\(\s*\)|(?<!trim)\(\s*from\b",
    re.I,
)


def find_invalid_conditions(
    spark: SparkSession, conditions: Iterable[str | None]
) -> dict[str | None, str]:
    """Return a mapping from each invalid condition to the reason it was rejected.

    Conditions are parsed and evaluated on a sample event, in a session without the caller's views and functions.
    """
    sample_time = "2024-01-01T00:00:00Z"
    event = create_literal_df(
        spark.newSession(),
        [(1, True, sample_time, sample_time, *[1] * 7)],
        RIDE_EVENTS.schema,
    )
    sample_df = _prepare_condition_scope(
        select_taxi_events(event, *_DETAIL_COLUMNS, "driver_id").withColumn(
            "as_of", F.col("event_time")
        )
    )
    errors = {
        condition: _get_static_error(condition or "", sample_df)
        for condition in conditions
    }
    statically_valid = [condition for condition, error in errors.items() if not error]
    # Evaluate all conditions in one job. Only if it fails, evaluate each separately to isolate the failures.
    if statically_valid and _get_evaluation_error(statically_valid, sample_df):
        errors.update(
            {
                condition: _get_evaluation_error([condition], sample_df)
                for condition in statically_valid
            }
        )
    return {condition: error for condition, error in errors.items() if error}


def _get_static_error(condition: str, sample_df: DataFrame) -> str | None:
    """Validate a condition without executing it, and return the error if there is one."""
    code = _COMMENT_OR_STRING_PATTERN.sub(
        lambda match: " " if match[1] else "''", condition
    )
    if not code.strip():
        return "empty body"
    if keyword_match := _FORBIDDEN_KEYWORD_PATTERN.search(code):
        return f"not allowed: {keyword_match[0]}"
    try:
        # Bare text could end in an alias, and parenthesized text could close the parentheses early.
        # Only a single expression parses both ways.
        projected = sample_df.select(F.expr(condition), _parenthesize(condition))
        if {dtype for _, dtype in projected.dtypes} != {"boolean"}:
            return "not boolean"
        # Wrapping in an aggregate rejects aggregates, windows, generators and nondeterministic expressions.
        sample_df.agg(F.bool_or(_parenthesize(condition)))
    except (PySparkException, Py4JJavaError) as error:
        return _describe_error(error)
    return None


def _get_evaluation_error(
    conditions: Iterable[str], sample_df: DataFrame
) -> str | None:
    try:
        sample_df.agg(
            *(F.bool_or(_parenthesize(condition)) for condition in conditions)
        ).collect()
    except (PySparkException, Py4JJavaError) as error:
        return _describe_error(error)
    return None


def _describe_error(error: PySparkException | Py4JJavaError) -> str:
    if isinstance(error, PySparkException):
        return error.getCondition() or "not valid"
    return "fails when it is evaluated"


def stream_taxi_queries(
    spark: SparkSession,
    rides: str,
    conditions: str,
    output: str,
    run: Run,
    disorder: timedelta = TAXI_ALLOWED_LATENESS,
) -> None:
    """Evaluate each new SQL condition on every taxi's latest event, then on new events until it's replaced.

    An invalid condition is quarantined with the reason and does not replace the active one.
    """

    def process_interval(batch: MicroBatch, interval: StepInterval) -> None:
        new_conditions = (
            _get_valid_conditions(batch, output)
            if batch.control_count
            else batch.control
        )
        active_conditions = batch.reuse(
            get_active_filters(
                log_and_load_requests(batch, new_conditions), "query_id", interval
            )
        )
        update_output_from_statuses(
            batch,
            interval,
            lambda statuses: _match_conditions(statuses, active_conditions),
            output,
        )

    events = select_taxi_events(
        RIDE_EVENTS.stream(spark, rides, run),
        *_DETAIL_COLUMNS,
        "driver_id",
        "arrival_time",
    )
    serve_in_event_time(
        events,
        TAXI_QUERIES.stream(spark, conditions, run),
        process_interval,
        run,
        disorder,
    )


def _get_valid_conditions(batch: MicroBatch, output: str) -> DataFrame:
    """Return the micro-batch's valid conditions and quarantine the rest.

    The SQL text is collected to the driver because it becomes part of a query plan.
    """
    bodies = (
        row.body for row in batch.control.select("body").distinct().toLocalIterator()
    )
    errors = list(find_invalid_conditions(batch.spark, bodies).items())
    reasons = create_literal_df(batch.spark, errors, "text string, reason string")
    validated = batch.control.join(
        reasons, F.col("body").eqNullSafe(F.col("text")), "left"
    ).drop("text")
    if errors:
        batch.emit(f"{output}/quarantine", validated.filter(F.isnotnull("reason")))
    return validated.filter(F.isnull("reason")).drop("reason")


def _match_conditions(statuses: DataFrame, conditions: DataFrame) -> DataFrame:
    output_columns = (
        "query_id",
        "ride_id",
        "is_start",
        "phase",
        *_DETAIL_COLUMNS,
        "taxi_id",
        "driver_id",
        "as_of",
    )
    predicates = (
        F.when(F.col("_match.query_id") == query_id, _parenthesize(body))
        for query_id, body in conditions.select("query_id", "body").collect()
    )
    candidates = _prepare_condition_scope(
        join_filters_with_events(statuses, conditions.drop("body")),
        F.struct(*output_columns).alias("_match"),
    )
    return candidates.filter(F.coalesce(*predicates, F.lit(False))).select("_match.*")


def _prepare_condition_scope(events: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the columns a condition may use. This modifies the session, which must be a private copy."""
    for key, value in _CONDITION_SQL_CONF.items():
        events.sparkSession.conf.set(key, value)
    events.sparkSession.sql(_DISTANCE_KM_DDL)
    coordinate_columns = {
        **dict(zip(COORDINATES, COORDINATES)),
        **event_point()._asdict(),
    }
    return events.select(
        *(
            "ride_id",
            "is_start",
            "start_time",
            "end_time",
            "passenger_cnt",
            "taxi_id",
            "driver_id",
        ),
        *(
            F.when(is_finite(value), as_double(value)).alias(name)
            for name, value in coordinate_columns.items()
        ),
        *("event_time", F.col("as_of").alias("watermark"), *extra_columns),
    )


def _parenthesize(condition: str) -> Column:
    return F.expr(f"({condition} \n)")


def taxi_query_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Replay ride events in arrival order and return those matching each dispatcher's SQL condition."""
    result = replay_requests(
        stream_taxi_queries, spark, tables, "arrival_time", TAXI_QUERIES
    )
    return result.revised(CONDITION_MATCH_SCHEMA)
