"""Maintenance jobs for the other pipelines."""
