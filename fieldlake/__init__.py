"""Layered tables and agronomic indicators for field sensors and weather forecasts, on Spark."""

__version__ = "0.1.0"
