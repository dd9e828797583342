"""A single city-wide travel-time model, which also covers destinations unseen in training.

It is a linear regression on distance, with a pace that varies smoothly by time of day. The normal
equation solver fits it in one pass over the rides.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.geo import planar_km
from kerbline.functions.rides import END_POINT, START_POINT
from kerbline.functions.times import DAY, MINUTE, elapsed, to_micros
from kerbline.plans.rides.cleansing import cleanse_rides, get_finished_rides
from kerbline.sources.tables import RIDE_EVENTS, write_table
from kerbline.storage import checkpoint_to_parquet, make_scratch_path

TRAINING_CUTOFF = datetime(2024, 3, 6, tzinfo=timezone.utc)

# Longer rides are treated as data errors.
MAX_RIDE_MINUTES = 120.0

# Enough Fourier harmonics to capture the morning and evening rush hours.
DAILY_HARMONICS = 4


def _feature_vector() -> Column:
    km = planar_km(START_POINT, END_POINT, true_scale=True)
    phase = F.pmod(F.unix_micros("start_time"), F.lit(to_micros(DAY))) * (
        2 * math.pi / to_micros(DAY)
    )
    fourier_terms = (
        trig_fn(phase * n)
        for n in range(1, DAILY_HARMONICS + 1)
        for trig_fn in (F.sin, F.cos)
    )
    return array_to_vector(
        F.array(km, F.sqrt(km), *(km * term for term in fourier_terms))
    )


def filter_plausible_rides(rides: DataFrame) -> DataFrame:
    """Return finished city rides with ``actual_minutes`` added and within the plausible range."""
    with_duration = cleanse_rides(rides).withColumn(
        "actual_minutes", elapsed("start_time", "end_time", MINUTE)
    )
    minutes = F.col("actual_minutes")
    return get_finished_rides(
        with_duration.filter((minutes > 0) & (minutes <= MAX_RIDE_MINUTES))
    )


def train(rides: DataFrame) -> LinearRegressionModel:
    """Fit on one or more plausible rides. Light L2 regularization keeps tiny samples solvable."""
    regression = LinearRegression(
        labelCol="actual_minutes", solver="normal", regParam=0.01
    )
    return regression.fit(
        rides.select(_feature_vector().alias("features"), "actual_minutes")
    )


def predict(model: LinearRegressionModel, rides: DataFrame) -> DataFrame:
    """Add ``predicted_minutes``, based on each ride's start point, end point and start time."""
    scored = model.transform(rides.withColumn("features", _feature_vector()))
    clamped = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(MAX_RIDE_MINUTES))
    return scored.withColumn("predicted_minutes", clamped).drop(
        "features", "prediction"
    )


def run_city_regression(
    spark: SparkSession,
    rides_path: str,
    output_path: str,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on rides that ended before ``cutoff`` and score those that start at or after it.

    Writes ``model``, ``predictions`` and ``errors`` under ``output_path``. ``errors`` compares the
    model's mean absolute error with a baseline that always predicts the training mean.
    """
    plausible_rides = filter_plausible_rides(RIDE_EVENTS.read(spark, rides_path))
    training_cols = ["start_time", *START_POINT, *END_POINT, "actual_minutes"]
    training_rides = checkpoint_to_parquet(
        plausible_rides.filter(F.col("end_time") < cutoff).select(*training_cols)
    )
    test_rides = plausible_rides.filter(F.col("start_time") >= cutoff)
    (mean_minutes,) = training_rides.agg(F.avg("actual_minutes")).first()
    if mean_minutes is None:
        scored = test_rides.withColumn("predicted_minutes", F.lit(None).cast("double"))
    else:
        train(training_rides).save(f"{output_path}/model")
        scored = predict(LinearRegressionModel.load(f"{output_path}/model"), test_rides)

    output_cols = ["ride_id", "actual_minutes", "predicted_minutes"]
    predictions = write_table(scored.select(*output_cols), f"{output_path}/predictions")
    actual = F.col("actual_minutes")
    errors = predictions.agg(
        F.count("*").alias("ride_count"),
        F.avg(F.abs(F.col("predicted_minutes") - actual)).alias("model_error"),
        F.avg(F.abs(F.lit(mean_minutes) - actual)).alias("baseline_error"),
    )
    write_table(errors, f"{output_path}/errors")
    return predictions


def travel_time_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Return predicted and actual minutes for held-out rides, from a model trained on earlier ones."""
    return run_city_regression(
        spark, RIDE_EVENTS.path_in(tables), make_scratch_path(spark, "regression")
    )
