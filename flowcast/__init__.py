"""Traffic counting, weather features and volume forecasts on Apache Spark."""

__version__ = "0.1.0"
