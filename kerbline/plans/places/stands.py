"""Propose taxi stands by clustering the pickup points.

K-means runs on pickups aggregated into 50 m bins, so the city's bounding box limits its input size.
The centroids are then refined on the exact points until each converges to its cluster's mean.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kerbline.frames import create_literal_df
from kerbline.functions.geo import KM_PER_DEGREE, SOUTH, WEST, in_city
from kerbline.functions.rides import START_POINT
from kerbline.plans.rides.cleansing import filter_start_events
from kerbline.sources.tables import RIDE_EVENTS, write_table
from kerbline.storage import checkpoint_to_parquet, make_scratch_path

STAND_COUNT = 20
STAND_SCHEMA = (
    "stand_id int, lon double, lat double, pickup_count bigint, squared_km double"
)

# At the latitude of the city.
KM_PER_DEGREE_OF_LON = 84.0

GRID_SIZE_KM = 0.05
CONVERGENCE_TOLERANCE_KM = 0.05

Position = tuple[float, float]


def propose_stands(
    rides: DataFrame, count: int = STAND_COUNT, seed: int = 7
) -> DataFrame:
    """Return ``count`` stands numbered from west to east, or fewer if there are too few distinct points.

    Each row includes the number of pickups nearest to the stand and their sum of squared distances.
    """
    lon, lat = START_POINT.doubles()
    pickups = (
        filter_start_events(rides)
        .filter(in_city(START_POINT))
        .dropDuplicates(["ride_id"])
    )
    points = checkpoint_to_parquet(
        pickups.groupBy(lon.alias("lon"), lat.alias("lat")).agg(
            F.count("*").alias("pickups")
        )
    )
    centroids, clusters = _fit_initial_centroids(points, count, seed), []
    while centroids:
        clusters = _summarize_clusters(points, centroids)
        means = [(cluster.lon, cluster.lat) for cluster in clusters]
        # Reseed missing or empty clusters at the pickups farthest from their centroid.
        farthest_points = sorted((cluster.worst for cluster in clusters), reverse=True)
        reseeded = [
            (point.lon, point.lat)
            for point in farthest_points[: count - len(means)]
            if point.squared > 1e-12
        ]
        has_converged = len(means) == len(centroids) and all(
            _distance_km(centroid, mean) <= CONVERGENCE_TOLERANCE_KM
            for centroid, mean in zip(centroids, means)
        )
        if has_converged and not reseeded:
            break
        centroids = sorted({*means, *reseeded})
    rows = [
        (
            cluster.stand + 1,
            *centroids[cluster.stand],
            cluster.pickups,
            cluster.squared_km,
        )
        for cluster in clusters
    ]
    return create_literal_df(rides.sparkSession, rows, STAND_SCHEMA)


def _distance_km(a: Position, b: Position) -> float:
    return math.hypot(
        (a[0] - b[0]) * KM_PER_DEGREE_OF_LON, (a[1] - b[1]) * KM_PER_DEGREE
    )


def _pickup_weighted_mean(column: str) -> Column:
    return (F.sum(F.col(column) * F.col("pickups")) / F.sum("pickups")).alias(column)


def _fit_initial_centroids(points: DataFrame, count: int, seed: int) -> list[Position]:
    projected_points = points.withColumns(
        {
            "east": (F.col("lon") - WEST) * KM_PER_DEGREE_OF_LON,
            "north": (F.col("lat") - SOUTH) * KM_PER_DEGREE,
        }
    )
    bins = checkpoint_to_parquet(
        projected_points.groupBy(
            *(F.floor(F.col(axis) / GRID_SIZE_KM) for axis in ("east", "north"))
        )
        .agg(
            _pickup_weighted_mean("east"),
            _pickup_weighted_mean("north"),
            F.sum("pickups").alias("weight"),
        )
        .select(array_to_vector(F.array("east", "north")).alias("features"), "weight")
    )
    centroids = [row.features for row in bins.take(min(count, 2))]
    if len(centroids) > 1:
        kmeans = KMeans(
            k=count,
            weightCol="weight",
            seed=seed,
            maxIter=100,
            tol=CONVERGENCE_TOLERANCE_KM / 2,
        )
        centroids = kmeans.fit(bins).clusterCenters()
    return sorted(
        {
            (
                WEST + float(east) / KM_PER_DEGREE_OF_LON,
                SOUTH + float(north) / KM_PER_DEGREE,
            )
            for east, north in centroids
        }
    )


def _summarize_clusters(points: DataFrame, centroids: list[Position]) -> list[Row]:
    """Assign points to their nearest centroid and summarize each non-empty cluster, in centroid order."""
    squared_distances = [
        F.pow((F.col("lon") - lon) * KM_PER_DEGREE_OF_LON, 2)
        + F.pow((F.col("lat") - lat) * KM_PER_DEGREE, 2)
        for lon, lat in centroids
    ]
    assigned = (
        points.withColumn("squares", F.array(*squared_distances))
        .withColumn("squared", F.array_min("squares"))
        .withColumn("stand", F.array_position("squares", F.col("squared")) - 1)
    )
    summaries = assigned.groupBy("stand").agg(
        _pickup_weighted_mean("lon"),
        _pickup_weighted_mean("lat"),
        F.sum("pickups").alias("pickups"),
        F.sum(F.col("squared") * F.col("pickups")).alias("squared_km"),
        F.max(F.struct("squared", "lon", "lat")).alias("worst"),
    )
    return sorted(summaries.collect())


def run_stand_proposal(
    spark: SparkSession, rides: str, output: str, count: int = STAND_COUNT
) -> DataFrame:
    """Write a table of proposed taxi stands."""
    return write_table(propose_stands(RIDE_EVENTS.read(spark, rides), count), output)


def pickup_stand_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Propose 20 taxi stand locations that minimize the squared distance from pickups to the nearest stand."""
    return run_stand_proposal(
        spark, RIDE_EVENTS.path_in(tables), make_scratch_path(spark, "stands")
    )
