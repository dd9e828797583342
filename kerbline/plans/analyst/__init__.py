"""Streaming SQL over views of rides and fares."""
