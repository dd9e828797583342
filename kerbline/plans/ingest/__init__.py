"""Convert text feeds and queue messages to and from typed tables."""
