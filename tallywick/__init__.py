"""Retail-banking event analytics on Spark.

The package masks change data capture (CDC) streams, maintains mergeable daily rollups, derives customer
baselines and counterpart profiles from them, and tags events with behavioural patterns and spending insights.
"""

__version__ = "0.1.0"
