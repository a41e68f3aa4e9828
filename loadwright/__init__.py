"""Warehouse loading, data quality and lineage analysis on Apache Spark."""

__version__ = "0.1.0"
