"""Batch jobs: each takes (spark, data_dir) plus optional parameters and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``.  The jobs only compose the
operators; nothing is collected on the driver.
"""
