"""Taxi trips from request to revenue report, as PySpark batch and streaming jobs."""

__version__ = "0.1.0"
