"""Taxi ride events: cleansing, counts, alerts, fleet status and audits."""
