"""Geospatial and time helpers for Spark SQL, defined as SQL UDFs that Catalyst inlines."""

from __future__ import annotations

from pyspark.sql import SparkSession

from kerbline.functions.geo import (
    CELL_HEIGHT,
    CELL_WIDTH,
    EAST,
    GRID_COLUMNS,
    KM_PER_DEGREE,
    NORTH,
    SOUTH,
    WEST,
)

SQL_FUNCTIONS = {
    "in_city(lon DOUBLE, lat DOUBLE) RETURNS BOOLEAN": f"""
        coalesce(lon >= {WEST}D AND lon <= {EAST}D AND lat >= {SOUTH}D AND lat <= {NORTH}D, false)
    """,
    "grid_cell(lon DOUBLE, lat DOUBLE) RETURNS INT": f"""
        CASE WHEN abs(lon) + abs(lat) < double('inf') THEN try_cast(
            floor(({-WEST}D - abs(lon)) / {CELL_WIDTH}D)
            + {GRID_COLUMNS}D * floor(({NORTH}D - lat) / {CELL_HEIGHT}D) AS INT) END
    """,
    "cell_centre(cell INT) RETURNS STRUCT<lon: FLOAT, lat: FLOAT>": f"""
        named_struct(
            'lon', float(-({-WEST}D - {CELL_WIDTH}D * (cell % {GRID_COLUMNS}) - {CELL_WIDTH / 2}D)),
            'lat', float({NORTH}D - {CELL_HEIGHT}D * (cell div {GRID_COLUMNS}) - {CELL_HEIGHT / 2}D))
    """,
    "planar_km(lon DOUBLE, lat DOUBLE, to_lon DOUBLE, to_lat DOUBLE) RETURNS DOUBLE": f"""
        {KM_PER_DEGREE}D * sqrt(pow(lat - to_lat, 2) + pow((lon - to_lon) * cos(to_lat), 2))
    """,
    "millis_between(earlier TIMESTAMP, later TIMESTAMP) RETURNS BIGINT": """
        unix_millis(later) - unix_millis(earlier)
    """,
}


def register_functions(spark: SparkSession) -> None:
    """Register the helpers as temporary SQL functions, named after their Python equivalents."""
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
