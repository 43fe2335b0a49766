"""Ingest, clean, store and report on hourly weather data with Spark."""

__version__ = "0.1.0"
