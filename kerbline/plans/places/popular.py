"""Hotspot detection: busy cells in sliding windows, and daily zones of connected busy cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.functions.geo import GRID_COLUMNS, cell_centre, cell_x, grid_cell
from kerbline.functions.rides import event_point, event_time
from kerbline.functions.times import utc_date
from kerbline.operators.graphs import ConnectedComponents
from kerbline.plans.rides.cleansing import (
    cleanse_rides,
    deduplicate_events,
    read_on_time_ride_stream,
)
from kerbline.sources.tables import RIDE_EVENTS
from kerbline.storage import checkpoint_to_parquet
from kerbline.streaming.replay import make_table_replay_source, replay
from kerbline.streaming.runs import Run, Sink, run_stream
from kerbline.streaming.sinks import resolve_sink

BUSY_THRESHOLD = 20

POPULAR_PLACE_SCHEMA = "cell int, window_end timestamp, is_start boolean, lon float, lat float, event_count bigint"

# Exceeds every city cell id by more than a grid row, so nodes from different days are never adjacent.
_NODES_PER_DAY = 1_000_000


def popular_places(events: DataFrame, threshold: int = BUSY_THRESHOLD) -> DataFrame:
    """Find cells with at least ``threshold`` starts, or ends, per 15-minute window sliding every 5 minutes.

    Accepts batch or streaming ride events with ``event_time``. Events are pre-aggregated into
    5-minute tumbling panes, so only the pane counts are expanded into the sliding windows.
    """
    centre = cell_centre(F.col("cell"))
    return (
        cleanse_rides(events)
        .withColumn("cell", grid_cell(event_point()))
        .groupBy("cell", F.window("event_time", "5 minutes").alias("pane"), "is_start")
        .count()
        .groupBy("cell", F.window("pane", "15 minutes", "5 minutes"), "is_start")
        .agg(F.sum("count").alias("event_count"))
        .filter(F.col("event_count") >= threshold)
        .select(
            "cell",
            F.col("window.end").alias("window_end"),
            "is_start",
            centre.lon.alias("lon"),
            centre.lat.alias("lat"),
            "event_count",
        )
    )


def cluster_daily_zones(rides: DataFrame, threshold: int = BUSY_THRESHOLD) -> DataFrame:
    """Label each day's busy cells with their zone, a connected component of adjacent busy cells."""
    event_cells = cleanse_rides(rides).select(
        "ride_id",
        "is_start",
        utc_date(event_time()).alias("event_date"),
        grid_cell(event_point()).alias("cell"),
    )
    busy_cells = checkpoint_to_parquet(
        deduplicate_events(event_cells)
        .groupBy("event_date", "cell")
        .agg(F.count("*").alias("event_count"))
        .filter(F.col("event_count") >= threshold)
        .withColumn(
            "node",
            F.unix_date("event_date").cast("bigint") * _NODES_PER_DAY + F.col("cell"),
        )
    )

    neighbour_offsets = F.array(*map(F.lit, (-1, 0, 1)))
    edges = (
        busy_cells.withColumn("east", F.explode(neighbour_offsets))
        .withColumn("south", F.explode(neighbour_offsets))
        .filter((cell_x(F.col("cell")) + F.col("east")).between(0, GRID_COLUMNS - 1))
        .select(
            F.col("node").alias("source"),
            (F.col("node") + F.col("east") + GRID_COLUMNS * F.col("south")).alias(
                "target"
            ),
        )
        .join(busy_cells.select(F.col("node").alias("target")), "target", "left_semi")
    )

    # Each window partition is bounded by the number of grid cells.
    zone_window = Window.partitionBy("component")
    return (
        ConnectedComponents(edges)
        .label(busy_cells, "node")
        .select(
            "event_date",
            "cell",
            "event_count",
            F.min("cell").over(zone_window).alias("zone_id"),
            F.count("*").over(zone_window).alias("zone_cells"),
            F.sum("event_count").over(zone_window).alias("zone_events"),
        )
    )


def stream_popular_places(
    spark: SparkSession,
    rides: str,
    output: Sink | str,
    run: Run,
    threshold: int = BUSY_THRESHOLD,
) -> None:
    """Append each window's popular cells when it closes. Late events are dropped."""
    places = popular_places(read_on_time_ride_stream(spark, rides, run), threshold)
    run_stream(places, resolve_sink(output), run)


def popular_places_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cells with at least 20 pickups, or drop-offs, in a 15-minute sliding window."""
    result = replay(
        stream_popular_places, make_table_replay_source(spark, tables, RIDE_EVENTS)
    )
    return result.appended(POPULAR_PLACE_SCHEMA)


def busy_zones(spark: SparkSession, tables: str) -> DataFrame:
    """Group each day's busy cells into zones, so a hotspot spanning several cells counts once."""
    return cluster_daily_zones(RIDE_EVENTS.load(spark, tables))


def popular_places_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute popular places in batch from deduplicated stored events, including late ones."""
    events = deduplicate_events(RIDE_EVENTS.load(spark, tables))
    return popular_places(events.withColumn("event_time", event_time()))
