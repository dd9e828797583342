"""Bike-share trips and stations."""
