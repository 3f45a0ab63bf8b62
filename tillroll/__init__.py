"""Spark-native analytics for daily store sales panels.

Each store is its own daily time series. The package cleans and merges the
delivered feed into a current panel, rolls it up to ISO weeks, validates it,
and measures trend, seasonality and promotion/holiday lift against a seasonal
baseline. Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans it and the same code runs on a laptop
or a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
