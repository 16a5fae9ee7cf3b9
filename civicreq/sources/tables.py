"""Locating and reading the input tables.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``). Every job takes the folder as an
argument; nothing here names a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SERVICE_REQUESTS = "service_requests"
REQUEST_CHANGES = "request_changes"
AGENCIES = "agencies"
MATRIX_ENTRIES = "matrix_entries"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir``; columns and filters are pruned and pushed by Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))


def read_service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw request export, every field as delivered (dates still text)."""
    return read_table(spark, data_dir, SERVICE_REQUESTS)


def read_request_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed for requests, in arrival order of ``change_id``."""
    return read_table(spark, data_dir, REQUEST_CHANGES)


def read_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agency lookup: code, name and service area."""
    return read_table(spark, data_dir, AGENCIES)


def read_matrix_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate entries ``(entry_seq, tag, i, j, value)`` of matrices A and B."""
    return read_table(spark, data_dir, MATRIX_ENTRIES)
