"""Geospatial ride analytics: grid cells, routes, flows and taxi stands."""
