"""Pace models (minutes per kilometre), fitted per destination cell and direction of approach.

Each model is a least-squares line through the origin. Three sums are its sufficient statistics, so
batch fitting is an aggregation and online learning is a running total.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.frames import distinct_rows, union_all_columns
from kerbline.functions.geo import (
    approach_angle,
    direction_bucket,
    grid_cell,
    planar_km,
)
from kerbline.functions.rides import (
    END_POINT,
    START_POINT,
    TAXI_ALLOWED_LATENESS,
    event_time,
    is_end,
)
from kerbline.functions.times import MINUTE, elapsed, utc_date
from kerbline.operators.ordered import SlicedKeyOrder, total
from kerbline.plans.rides.cleansing import (
    cleanse_rides,
    get_finished_rides,
    filter_start_events,
)
from kerbline.sources.tables import RIDE_EVENTS, write_table
from kerbline.storage import make_scratch_path
from kerbline.streaming.replay import make_table_replay_source, replay
from kerbline.streaming.runs import Run
from kerbline.streaming.steps import ReorderBuffer, MicroBatch, run_micro_batches

MODEL_SCHEMA = "cell int, direction_bucket int, sample_count bigint, slope double"
PREDICTION_SCHEMA = (
    "ride_id bigint, sample_count bigint, estimate double, predicted_minutes bigint"
)

NO_PREDICTION = -1

_MODEL_KEY = ["cell", "direction_bucket"]
_SUM_COLUMNS = ("sample_count", "km_minutes", "km_squared")


def build_observations(rides: DataFrame, *extra_cols: str) -> DataFrame:
    """Return city ride events with their model key and ``km``, plus ``minutes`` for END events."""
    return cleanse_rides(rides).select(
        "ride_id",
        is_end().alias("is_end"),
        event_time().alias("event_time"),
        grid_cell(END_POINT).alias("cell"),
        direction_bucket(approach_angle(START_POINT, END_POINT)).alias(
            "direction_bucket"
        ),
        planar_km(START_POINT, END_POINT).alias("km"),
        F.when(is_end(), elapsed("start_time", "end_time", MINUTE)).alias("minutes"),
        *extra_cols,
    )


def _with_regression_terms(observations: DataFrame) -> DataFrame:
    """Add each END event's contribution to its model's sums."""
    km = F.col("km")
    terms = (F.lit(1).cast("bigint"), km * F.col("minutes"), km * km)
    return observations.withColumns(
        {name: F.when(F.col("is_end"), term) for name, term in zip(_SUM_COLUMNS, terms)}
    )


def _sum_regression_terms(terms: DataFrame, *extra_keys: str) -> DataFrame:
    return terms.groupBy(*_MODEL_KEY, *extra_keys).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _slope() -> Column:
    """Return the slope, or null if there are fewer than two samples or all distances are zero."""
    return F.when(F.col("sample_count") >= 2, F.try_divide("km_minutes", "km_squared"))


def _build_predictions(
    starts: DataFrame, slope: Column, *extra_cols: str, decimals: int | None = None
) -> DataFrame:
    """Predict whole minutes, truncating toward zero after rounding to ``decimals`` if given."""
    estimate = F.col("km") * slope
    minutes = (estimate if decimals is None else F.round(estimate, decimals)).try_cast(
        "bigint"
    )
    return starts.select(
        "ride_id",
        *extra_cols,
        F.coalesce("sample_count", F.lit(0)).alias("sample_count"),
        estimate.alias("estimate"),
        F.coalesce(minutes, F.lit(NO_PREDICTION)).alias("predicted_minutes"),
    )


def fit_models(rides: DataFrame) -> DataFrame:
    """Fit one ``slope`` per destination cell and direction on all finished city rides."""
    sums = _sum_regression_terms(
        _with_regression_terms(build_observations(get_finished_rides(rides)))
    )
    return sums.select(*_MODEL_KEY, "sample_count", _slope().alias("slope"))


def predict_with_models(rides: DataFrame, models: DataFrame) -> DataFrame:
    """Predict the travel time for each city START event using previously fitted models.

    Estimates are rounded before truncation so that floating-point error cannot drop a whole minute.
    """
    starts = build_observations(filter_start_events(rides).dropDuplicates(["ride_id"]))
    return _build_predictions(
        starts.join(models, _MODEL_KEY, "left"),
        F.col("slope"),
        *_MODEL_KEY,
        "km",
        decimals=9,
    )


def predict_online(
    observations: DataFrame,
    prior_sums: DataFrame | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Predict the travel time for each START event from the END events strictly before it.

    ``observations`` must be deduplicated. ``prior_sums`` holds the models' sums over rides that
    precede these observations.
    """
    order = SlicedKeyOrder.fit(
        observations, _MODEL_KEY, ["event_time", "is_end", "ride_id"], row_count
    )
    terms = _with_regression_terms(observations)
    if prior_sums is not None:
        # These rows have a null event time, so they sort first.
        terms = union_all_columns(terms, prior_sums)
    running_sums = order.running(terms, **{name: total(name) for name in _SUM_COLUMNS})
    return _build_predictions(running_sums.filter(~F.col("is_end")), _slope())


def backtest_by_day(rides: DataFrame) -> DataFrame:
    """Compute prediction errors per UTC date, using models fitted on all earlier dates."""
    observations = build_observations(get_finished_rides(rides)).withColumn(
        "end_date", utc_date("event_time")
    )
    # There is one row per model and date, so window partitions stay small even for hot keys.
    prior_dates_window = (
        Window.partitionBy(*_MODEL_KEY)
        .orderBy("end_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    models = (
        _sum_regression_terms(_with_regression_terms(observations), "end_date")
        .withColumns(
            {name: F.sum(name).over(prior_dates_window) for name in _SUM_COLUMNS}
        )
        .select(*_MODEL_KEY, "end_date", _slope().alias("slope"))
    )
    error = F.col("km") * F.col("slope") - F.col("minutes")
    return (
        observations.join(models, [*_MODEL_KEY, "end_date"], "left")
        .groupBy("end_date")
        .agg(
            F.count("*").alias("ride_count"),
            F.count("slope").alias("scored_count"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
        )
    )


def run_model_fit(spark: SparkSession, rides: str, output: str) -> DataFrame:
    """Fit the travel-time models and write them as a table."""
    return write_table(fit_models(RIDE_EVENTS.read(spark, rides)), output)


def run_model_scoring(
    spark: SparkSession, rides: str, models_path: str, output: str
) -> DataFrame:
    """Predict the travel time for every START event using a stored table of models."""
    models = spark.read.schema(MODEL_SCHEMA).parquet(models_path)
    return write_table(
        predict_with_models(RIDE_EVENTS.read(spark, rides), models), output
    )


def stream_travel_time_predictions(
    spark: SparkSession,
    rides: str,
    output: str,
    run: Run,
    disorder: timedelta = TAXI_ALLOWED_LATENESS,
) -> None:
    """Append a prediction for each START event and update the checkpointed models on each END.

    Events may arrive up to ``disorder`` out of event-time order, and predictions are delayed by the
    same amount. Anything later fails the job, unless the run accepts out-of-order events.
    """

    def process_batch(batch: MicroBatch) -> None:
        terms = (
            _with_regression_terms(batch.rows)
            .filter("is_end")
            .select(*_MODEL_KEY, *_SUM_COLUMNS)
        )
        prior_sums = batch.recall("models", terms.schema)
        batch.keep("models", _sum_regression_terms(terms.union(prior_sums)))
        batch.emit(output, predict_online(batch.rows, prior_sums, batch.row_count))

    observations = build_observations(
        RIDE_EVENTS.stream(spark, rides, run), "arrival_time"
    )
    run_micro_batches(
        [observations],
        process_batch,
        run,
        ReorderBuffer("event_time", disorder, "arrival_time"),
        distinct_rows,
    )


def travel_time_model(spark: SparkSession, tables: str) -> DataFrame:
    """Return the pace in minutes per kilometre for each destination cell and direction."""
    return run_model_fit(
        spark, RIDE_EVENTS.path_in(tables), make_scratch_path(spark, "models")
    )


def travel_time_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each started city ride's travel time with stored models fitted on all finished rides."""
    rides_path = RIDE_EVENTS.path_in(tables)
    models_path = make_scratch_path(spark, "models")
    run_model_fit(spark, rides_path, models_path)
    return run_model_scoring(
        spark, rides_path, models_path, make_scratch_path(spark, "predictions")
    )


def travel_time_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Return each day's travel-time prediction errors, using models fitted only on earlier days."""
    return backtest_by_day(RIDE_EVENTS.load(spark, tables))


def travel_time_prediction_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each ride's travel time at its start, based on the rides finished by then."""
    rides = make_table_replay_source(spark, tables, RIDE_EVENTS, event_time())
    return replay(stream_travel_time_predictions, rides).appended(PREDICTION_SCHEMA)
