"""Batch and streaming analytics for mobile top-up logs, built on PySpark."""

__version__ = "0.1.0"
