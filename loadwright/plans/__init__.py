"""Warehouse ETL jobs that load landed files into dimension and fact tables.

A job with the signature `job(spark, data_dir)` reads its input tables from `data_dir`. Jobs that
persist data also accept a `warehouse` directory, and use scratch storage if it is omitted.
"""
