"""Station analytics: trip-station joins, daily net flows and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.operators.graphs import pagerank
from kerbline.plans.bikes.usage import deduplicate_trips
from kerbline.sources.tables import BIKE_STATIONS, BIKE_TRIPS, write_table
from kerbline.storage import checkpoint_to_parquet, make_scratch_path

SIDES = ("start", "end")


def explode_trip_sides(trips: DataFrame) -> DataFrame:
    """Explode each trip into a start row and an end row, adding ``side``, ``station_id`` and ``side_date``."""
    side_structs = (
        F.struct(
            F.lit(side).alias("side"),
            F.col(f"{side}_terminal").alias("station_id"),
            F.col(f"{side}_date").alias("side_date"),
        )
        for side in SIDES
    )
    return trips.select("*", F.inline(F.array(*side_structs)))


def join_trips_with_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per trip and side with its station's details, dropping unmatched terminals."""
    return (
        explode_trip_sides(trips)
        .join(stations.withColumnRenamed("name", "station_name"), "station_id")
        .select(
            *("trip_id", "side", "bike_id", "duration"),
            *("station_id", "station_name", "lat", "lon", "dock_count", "landmark"),
        )
    )


def compute_daily_flows(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return departures, arrivals and cumulative net inflow per station and date."""
    flows_df = (
        explode_trip_sides(deduplicate_trips(trips))
        .filter(F.isnotnull("side_date"))
        .groupBy("station_id", F.col("side_date").cast("date").alias("flow_date"))
        .agg(
            F.count_if(F.col("side") == "start").alias("departures"),
            F.count_if(F.col("side") == "end").alias("arrivals"),
        )
    )
    # There is one row per date, so the window partition is small even for the busiest station.
    cumulative_window = Window.partitionBy("station_id").orderBy("flow_date")
    return flows_df.join(stations, "station_id").select(
        *("station_id", "flow_date", "landmark", "departures", "arrivals"),
        F.sum(F.col("arrivals") - F.col("departures"))
        .over(cumulative_window)
        .alias("net_so_far"),
    )


def rank_stations(
    trips: DataFrame, stations: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each station's PageRank on the trip graph, with edges weighted by trip count."""
    nodes = stations.select(F.col("station_id").alias("node"))
    edge_counts = checkpoint_to_parquet(
        deduplicate_trips(trips)
        .groupBy(
            F.col("start_terminal").alias("source"),
            F.col("end_terminal").alias("target"),
        )
        .agg(F.count("*").alias("trips"))
        .join(nodes.toDF("source"), "source", "left_semi")
        .join(nodes.toDF("target"), "target", "left_semi")
    )
    departure_counts = edge_counts.groupBy("source").agg(
        F.sum("trips").alias("departures")
    )
    edge_weight = (F.col("trips") / F.col("departures")).alias("share")
    edges = edge_counts.join(departure_counts, "source").select(
        "source", "target", edge_weight
    )
    return (
        pagerank(nodes, edges, damping)
        .join(departure_counts.withColumnRenamed("source", "node"), "node", "left")
        .select(
            F.col("node").alias("station_id"),
            F.coalesce("departures", F.lit(0)).alias("departures"),
            "score",
        )
    )


def run_station_join(
    spark: SparkSession, trips: str, stations: str, output: str
) -> DataFrame:
    """Write trips joined with stations to ``<output>/trips``, and row counts per side to ``<output>/counts``."""
    joined_df = join_trips_with_stations(
        BIKE_TRIPS.read(spark, trips), BIKE_STATIONS.read(spark, stations)
    )
    written_df = write_table(joined_df, f"{output}/trips")
    counts_df = written_df.agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in SIDES)
    )
    write_table(
        counts_df.unpivot([], list(SIDES), "side", "row_count"), f"{output}/counts"
    )
    return written_df


def bike_trips_with_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the stored trips enriched with their start and end station details."""
    trips_path = BIKE_TRIPS.path_in(tables_dir)
    stations_path = BIKE_STATIONS.path_in(tables_dir)
    return run_station_join(
        spark, trips_path, stations_path, make_scratch_path(spark, "station-join")
    )


def station_daily_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return daily departures and arrivals per station, with cumulative net inflow to guide rebalancing."""
    return compute_daily_flows(
        BIKE_TRIPS.load(spark, tables_dir), BIKE_STATIONS.load(spark, tables_dir)
    )


def station_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return station PageRank scores from the stored trips, showing where bikes tend to accumulate."""
    return rank_stations(
        BIKE_TRIPS.load(spark, tables_dir), BIKE_STATIONS.load(spark, tables_dir)
    )
