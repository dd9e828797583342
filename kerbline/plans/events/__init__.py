"""General event streams: ordering, lateness, delays and rule matching."""
