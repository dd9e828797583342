"""Schemas, readers and writers for tables, text feeds and queue messages."""
