"""Warehouse-agnostic operators for DataFrames and stored tables."""
