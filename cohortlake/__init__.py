"""Spark medallion pipelines that count new members by location and year."""

__version__ = "0.1.0"
