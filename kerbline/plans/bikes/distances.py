"""Great-circle distances between stations: the all-pairs table and a separate farthest-pair search."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.frames import create_literal_df
from kerbline.functions.geo import Point, great_circle_km, unit_vector
from kerbline.functions.numbers import is_finite
from kerbline.operators.ranges import fit_bins
from kerbline.settings import get_shuffle_partitions
from kerbline.sources.tables import BIKE_STATIONS
from kerbline.storage import checkpoint_to_parquet

# The farthest-pair search groups stations into a grid with at most this many tiles per axis.
TILES_PER_AXIS = 32

_FROM = Point("from_lon", "from_lat")
_TO = Point("to_lon", "to_lat")


def _filter_valid_positions(stations: DataFrame) -> DataFrame:
    return stations.filter(is_finite("lon", "lat")).withColumnRenamed(
        "station_id", "id"
    )


def _prefix_columns(stations: DataFrame, prefix: str) -> DataFrame:
    return stations.toDF(*(f"{prefix}_{name}" for name in stations.columns))


def build_distance_table(stations: DataFrame) -> DataFrame:
    """Return the distance for every ordered pair of stations with valid coordinates, including self-pairs.

    The output is quadratic in the number of stations. The cross join is partitioned into square
    blocks, about one per task, so that each task needs only a subset of the stations.
    """
    num_partitions = get_shuffle_partitions(stations.sparkSession)
    num_blocks = math.isqrt(num_partitions) + 1
    block = F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int").alias("block")
    blocked_df = _filter_valid_positions(stations).select(
        "id", "name", "lon", "lat", block
    )
    join_keys = ["from_block", "to_block"]

    def replicate_side(side: str, other_side: str) -> DataFrame:
        all_blocks = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        return _prefix_columns(blocked_df, side).withColumn(
            f"{other_side}_block", all_blocks
        )

    pairs_df = (
        replicate_side("from", "to")
        .repartition(num_partitions, *join_keys)
        .join(replicate_side("to", "from"), join_keys)
    )
    km = great_circle_km(_FROM, _TO).alias("km")
    return pairs_df.select("from_id", "to_id", "from_name", "to_name", km)


def find_farthest_pair(stations: DataFrame) -> DataFrame:
    """The two stations farthest apart, as ``from_id > to_id`` and ``km``; ties go to larger ids.

    Stations are compared only where their tiles are far enough apart to hold the answer.
    """
    # Among stations with the same coordinates, only the two highest ids can be in the result.
    position_window = Window.partitionBy("lon", "lat").orderBy(F.desc("id"))
    ranked_df = _filter_valid_positions(stations).select("id", "lon", "lat").distinct()
    ranked_df = ranked_df.withColumn("rank", F.row_number().over(position_window))
    candidates_df = checkpoint_to_parquet(
        ranked_df.filter(F.col("rank") <= 2).drop("rank")
    )

    fitted_bins = fit_bins(candidates_df, F.col("lon"), F.col("lat"))
    lon_bins, lat_bins = (bins.resized(TILES_PER_AXIS) for bins in fitted_bins)
    tile_id = lon_bins.of("lon") * TILES_PER_AXIS + lat_bins.of("lat")
    tiled_df = candidates_df.withColumn("tile", tile_id)
    xyz = unit_vector(Point("lon", "lat"))
    tile_stats_df = tiled_df.groupBy("tile").agg(
        F.array(*map(F.min, xyz)).alias("low"),
        F.array(*map(F.max, xyz)).alias("high"),
        F.max("id").alias("last_id"),
        F.max_by(F.array(*xyz), "id").alias("last"),
        F.min("id").alias("first_id"),
        F.min_by(F.array(*xyz), "id").alias("first"),
    )
    tile_pairs_df = create_literal_df(
        stations.sparkSession,
        _find_candidate_tile_pairs(tile_stats_df.collect()),
        "from_tile long, to_tile long",
    )
    return (
        _prefix_columns(tiled_df, "from")
        .join(tile_pairs_df, "from_tile")
        .join(_prefix_columns(tiled_df, "to"), "to_tile")
        .filter(F.col("from_id") > F.col("to_id"))
        .select("from_id", "to_id", great_circle_km(_FROM, _TO).alias("km"))
        .orderBy(F.desc("km"), F.desc("from_id"), F.desc("to_id"))
        .limit(1)
    )


def _find_candidate_tile_pairs(tiles: list[Row]) -> list[list[int]]:
    """Return the tile pairs whose bounding boxes allow a chord at least as long as the longest known one."""
    if not tiles:
        return []
    tile_ids, low, high, last_id, last_xyz, first_id, first_xyz = map(
        np.array, zip(*tiles)
    )
    has_pairs = last_id[:, None] > first_id
    upper_bounds = (np.maximum(high[:, None] - low, high - low[:, None]) ** 2).sum(
        axis=2
    )
    lower_bound = (((last_xyz[:, None] - first_xyz) ** 2).sum(axis=2) * has_pairs).max()
    return tile_ids[
        np.argwhere(has_pairs & (upper_bounds >= lower_bound * (1 - 1e-9)))
    ].tolist()


def station_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a lookup table for planners of great-circle distances in km between all stations."""
    return build_distance_table(BIKE_STATIONS.load(spark, tables_dir))
