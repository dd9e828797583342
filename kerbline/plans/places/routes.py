"""Rasterize the straight line between a ride's endpoints into grid cells.

Routes are traced from west to east. If the line crosses a column boundary within 1/20 of a row of
a row boundary, the route steps diagonally; otherwise it passes through an edge-adjacent cell. This
gives the first and last row of each column in closed form, so no cell-by-cell traversal is
needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.geo import GRID_COLUMNS, cell_x, cell_y, grid_cell
from kerbline.functions.rides import END_POINT, START_POINT
from kerbline.plans.rides.cleansing import cleanse_rides, get_finished_rides
from kerbline.settings import get_shuffle_partitions
from kerbline.sources.tables import RIDE_EVENTS


def with_cells(rides: DataFrame) -> DataFrame:
    """Add ``start_cell`` and ``end_cell``."""
    return rides.withColumns(
        {"start_cell": grid_cell(START_POINT), "end_cell": grid_cell(END_POINT)}
    )


def get_city_rides_with_cells(rides: DataFrame) -> DataFrame:
    """Return one row per finished city ride, with its start and end cells."""
    return get_finished_rides(with_cells(cleanse_rides(rides)))


def explode_route_cells(rides: DataFrame) -> DataFrame:
    """Return one row per finished city ride and cell on its route, with a zero-based ``step``."""

    def cells_in_column(column_offset: Column) -> Column:
        west, stride = F.col("west"), F.col("stride")
        return F.sequence(
            *(west + column_offset + stride * row for row in _row_span(column_offset)),
            stride,
        )

    cells = F.flatten(F.transform(F.sequence(F.lit(0), "dx"), cells_in_column))
    routes = _repartition_for_explode(
        _with_line_geometry(get_city_rides_with_cells(rides)).select(
            "ride_id", "west", "dx", "dy", "stride"
        )
    )
    return routes.select(
        "ride_id", F.posexplode_outer(cells.cast("array<int>")).alias("step", "cell")
    )


def aggregate_cell_traffic(rides: DataFrame) -> DataFrame:
    """Count the rides and passengers crossing each cell. Identical routes are traced only once."""
    routes = (
        get_city_rides_with_cells(rides)
        .groupBy("start_cell", "end_cell")
        .agg(F.count("*").alias("rides"), F.sum("passenger_cnt").alias("aboard"))
    )
    return (
        _repartition_for_explode(_with_line_geometry(routes))
        .withColumn("column", F.explode(F.sequence(F.lit(0), "dx")))
        .withColumn("row", F.explode(F.sequence(*_row_span(F.col("column")))))
        .groupBy(F.expr("int(west + column + stride * row)").alias("cell"))
        .agg(F.sum("rides").alias("ride_count"), F.sum("aboard").alias("passengers"))
    )


def _with_line_geometry(routes: DataFrame) -> DataFrame:
    """Add the ``west`` and ``east`` cells, the extent ``dx`` and ``dy``, and the row ``stride``."""
    start = F.col("start_cell")
    end = F.col("end_cell")
    is_eastward = cell_x(start) <= cell_x(end)
    endpoints = {
        "west": F.when(is_eastward, start).otherwise(end),
        "east": F.when(is_eastward, end).otherwise(start),
    }
    west, east = F.col("west"), F.col("east")
    extent = {
        "dx": (cell_x(east) - cell_x(west)).cast("bigint"),
        "dy": F.abs(cell_y(east) - cell_y(west)).cast("bigint"),
        "stride": F.when(east < west, -GRID_COLUMNS).otherwise(GRID_COLUMNS),
    }
    return routes.withColumns(endpoints).withColumns(extent)


def _repartition_for_explode(routes: DataFrame) -> DataFrame:
    """Repartition for full parallelism even on small inputs, since each route explodes into dozens of cells."""
    return routes.repartition(
        get_shuffle_partitions(routes.sparkSession), *routes.columns
    )


def _row_span(column_offset: Column) -> tuple[Column, Column]:
    """Return the first and last row the route visits in a grid column, as offsets from its west cell."""
    dx, dy = F.col("dx"), F.col("dy")

    def row_at(half_columns: Column, bias_twentieths: int) -> Column:
        # Integer form of ceil(half_columns * dy / (2 * dx) - bias_twentieths / 20).
        numerator = 10 * half_columns * dy + (20 - bias_twentieths) * dx - 1
        return F.call_function("div", numerator, 20 * dx)

    first_row = F.when(column_offset == 0, 0).otherwise(
        row_at(2 * column_offset - 1, 9)
    )
    last_row = F.when(column_offset == dx, dy).otherwise(
        F.greatest(first_row, row_at(2 * column_offset + 1, 11))
    )
    return first_row, last_row


def route_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cells on each city ride's straight-line route, ordered from west to east."""
    return explode_route_cells(RIDE_EVENTS.load(spark, tables))


def route_cell_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rides and passengers whose straight-line route crosses each cell, for a heat map."""
    return aggregate_cell_traffic(RIDE_EVENTS.load(spark, tables))
