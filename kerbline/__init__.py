"""Batch and streaming analytics for taxi fleets, bike shares, telemetry and other event feeds."""

__version__ = "0.1.0"
