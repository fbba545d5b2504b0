"""Failure reports: counts, rankings and trends."""
