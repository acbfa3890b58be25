"""Batch jobs for the shop data.

Each module implements its logic as DataFrame transformations that are independent of the data source.
Functions decorated with ``@job`` apply that logic to a directory of Parquet tables.
"""
