"""Aforo: a water consumption and weather warehouse on Apache Spark."""

__version__ = "0.1.0"
