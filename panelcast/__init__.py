"""Forecast players' next-game statistics from their game logs using Spark."""

__version__ = "0.1.0"
