"""smogline: air-quality and weather time-series analytics on Spark.

Landing-zone responses are flattened to observations, enriched with daily
weather, turned into lag and rolling-window features, profiled, and used to
train, compare, store and apply regression models that forecast AQI.
"""

__version__ = "0.1.0"
