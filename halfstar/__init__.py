"""Movie-rating analytics, models and feeds on Apache Spark."""

__version__ = "0.1.0"
