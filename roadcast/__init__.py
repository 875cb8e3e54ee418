"""roadcast: road-monitor speed analytics and congestion forecasting on Spark.

Raw broker records of vehicle speeds become validated readings, per-minute
buckets, neighbour feature vectors, per-target speed classifiers and
clear-or-congested forecasts. Every step is a DataFrame transform, so the
same code serves batch tables and Structured Streaming micro-batches.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
