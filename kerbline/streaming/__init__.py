"""Shared streaming utilities: watermarks, sinks, ordered micro-batch processing and table replay."""
