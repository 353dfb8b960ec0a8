"""Shopper analytics and purchase propensity on Apache Spark."""

__version__ = "0.1.0"
