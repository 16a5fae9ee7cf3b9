"""The streams run over all files that a folder's tables have so far; each returns the table that it keeps current.

A later run with the same target and checkpoint would take up only newer files. These jobs use fresh ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicreq.sources.tables import REQUEST_CHANGES, MATRIX_ENTRIES, SERVICE_REQUESTS, read_service_requests, table_path
from civicreq.sources.workspace import new_work_dir
from civicreq.streaming import changes, matrix, requests, stalled
from civicreq.streaming.sources import parquet_stream, table_schema


def arriving(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of the folder as a stream of its files."""
    path = table_path(data_dir, table)
    # A stream takes a single file only by a pattern, so the last letter becomes one.
    return parquet_stream(spark, f"{path[:-1]}[{path[-1]}]", table_schema(spark, path))


def stream_clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned requests, appended as export files arrive; the two sparse columns stay and come last."""
    work = new_work_dir(spark, "stream")
    stream = arriving(spark, data_dir, SERVICE_REQUESTS)
    requests.start_clean_stream(stream, f"{work}/cleaned", f"{work}/checkpoint").awaitTermination()
    cleaned = spark.read.parquet(f"{work}/cleaned")
    last = ["landmark", "facility_type"]
    return cleaned.select(*[c for c in cleaned.columns if c not in last], *last)


def stream_hourly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per creation hour and complaint type."""
    work = new_work_dir(spark, "stream")
    stream = arriving(spark, data_dir, SERVICE_REQUESTS)
    requests.start_hourly_type_counts(stream, f"{work}/hourly", f"{work}/checkpoint").awaitTermination()
    return requests.current_hourly_type_counts(spark, f"{work}/hourly")


def stream_borough_counts_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per borough and day, written once the watermark has closed a day."""
    work = new_work_dir(spark, "stream")
    stream = arriving(spark, data_dir, SERVICE_REQUESTS)
    requests.start_daily_borough_counts(stream, f"{work}/daily", f"{work}/checkpoint", lateness="2 days").awaitTermination()
    return spark.read.schema("borough string, day date, n bigint").parquet(f"{work}/daily")


def stream_request_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every request, from the export and the stream of changes."""
    work = new_work_dir(spark, "stream")
    stream = arriving(spark, data_dir, REQUEST_CHANGES)
    changes.start_request_state(stream, f"{work}/state", f"{work}/checkpoint").awaitTermination()
    return changes.current_state_from_table(spark, read_service_requests(spark, data_dir), f"{work}/state")


def stream_stalled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that stayed in one status for more than 30 days."""
    work = new_work_dir(spark, "stream")
    stream = arriving(spark, data_dir, REQUEST_CHANGES)
    stalled.start_stalled_requests(stream, f"{work}/stalled", f"{work}/checkpoint").awaitTermination()
    return stalled.stalled_requests(spark, f"{work}/stalled")


def stream_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product of both matrices, updated as entries arrive."""
    work = new_work_dir(spark, "stream")
    stream = arriving(spark, data_dir, MATRIX_ENTRIES)
    matrix.start_matrix_product(stream, f"{work}/product", f"{work}/checkpoint").awaitTermination()
    return matrix.current_product(spark, f"{work}/product")
