"""Taxi fares: tips, earnings, and joins with rides."""
