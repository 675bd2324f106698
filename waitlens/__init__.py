"""Ingestion, cleaning and analytics of amusement-park ride wait times on Apache Spark."""

__version__ = "0.1.0"
