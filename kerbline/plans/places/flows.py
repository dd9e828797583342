"""Origin-destination flows between grid cells, and shortest travel times from a hub cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.times import MINUTE, SECOND, elapsed
from kerbline.operators.graphs import shortest_path_costs
from kerbline.operators.medians import median_of_flagged, with_middle_flag
from kerbline.operators.ordered import SlicedKeyOrder
from kerbline.plans.fares.earnings import with_fare
from kerbline.plans.places.arrivals import MIDTOWN_CELL
from kerbline.plans.places.routes import get_city_rides_with_cells, with_cells
from kerbline.sources.tables import FARE_EVENTS, RIDE_EVENTS

_EDGE_KEY = ["start_cell", "end_cell"]


def aggregate_cell_flows(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Compute ride and passenger counts, exact median duration and mean fare per origin-destination pair."""
    rides_with_duration = rides.withColumn(
        "minutes", elapsed("start_time", "end_time", MINUTE)
    )
    totals_by_duration = (
        with_fare(get_city_rides_with_cells(rides_with_duration), fares)
        .groupBy(*_EDGE_KEY, "minutes")
        .agg(
            F.count("*").alias("rides"),
            F.sum("passenger_cnt").alias("aboard"),
            F.sum("total_fare").alias("takings"),
            F.count("total_fare").alias("charged"),
        )
    )
    duration_order = SlicedKeyOrder.fit(
        with_cells(rides_with_duration), _EDGE_KEY, ["minutes"]
    )
    return (
        with_middle_flag(totals_by_duration, duration_order, "rides")
        .groupBy(*_EDGE_KEY)
        .agg(
            F.sum("rides").alias("ride_count"),
            F.sum("aboard").alias("passengers"),
            median_of_flagged("minutes").alias("median_minutes"),
            F.try_divide(F.sum("takings").cast("double"), F.sum("charged")).alias(
                "mean_fare"
            ),
        )
    )


def compute_shortest_travel_times(
    rides: DataFrame, hub: int = MIDTOWN_CELL
) -> DataFrame:
    """Compute the minimum ``travel_seconds`` to each cell reachable from ``hub`` via observed rides.

    Each edge is weighted by the mean duration of its rides. Waiting and the time of day are ignored.
    """
    edges = (
        get_city_rides_with_cells(rides.filter(F.col("end_time") > F.col("start_time")))
        .groupBy(F.col("start_cell").alias("source"), F.col("end_cell").alias("target"))
        .agg(F.avg(elapsed("start_time", "end_time", SECOND)).alias("cost"))
    )
    source_node = (
        rides.sparkSession.range(hub, hub + 1)
        .toDF("node")
        .withColumn("cost", F.lit(0.0))
    )
    return shortest_path_costs(edges, source_node).select(
        F.col("node").cast("int").alias("cell"), F.col("cost").alias("travel_seconds")
    )


def origin_destination_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Return ride and passenger counts, median duration and mean fare for each pair of cells."""
    return aggregate_cell_flows(
        RIDE_EVENTS.load(spark, tables), FARE_EVENTS.load(spark, tables)
    )


def fastest_times_from_hub(spark: SparkSession, tables: str) -> DataFrame:
    """Return the shortest travel time from the Midtown cell to each cell reachable via observed rides."""
    return compute_shortest_travel_times(RIDE_EVENTS.load(spark, tables))
