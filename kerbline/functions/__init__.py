"""Geospatial and time column expressions, and their SQL equivalents."""
