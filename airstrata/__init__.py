"""Layered batch and streaming pipelines for air-quality sensor readings, built on plain PySpark and Parquet."""

__version__ = "0.1.0"
