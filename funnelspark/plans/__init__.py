"""Warehouse models and the jobs that build them.

Each job takes a SparkSession and the raw source directory, and returns a DataFrame. Jobs that write
tables also take `warehouse_dir`, which defaults to a new directory in shared storage.
"""
