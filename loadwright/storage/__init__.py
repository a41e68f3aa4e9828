"""Parquet tables with atomic, idempotent loads, and scratch storage for long-running jobs."""
