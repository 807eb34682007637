"""Batch and streaming analytics for fleets of temperature sensors, on Apache Spark."""

__version__ = "0.1.0"
