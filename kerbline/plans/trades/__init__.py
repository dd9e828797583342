"""Enrichment of trades with versioned customer records."""
