"""Sentiment scoring and reporting for discussion forums, built on Apache Spark."""

__version__ = "0.2.0"
