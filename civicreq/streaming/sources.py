"""Streaming readers for folders where new Parquet files of a table arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def parquet_stream(spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` (a folder or a glob) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def table_schema(spark: SparkSession, sample_path: str) -> StructType:
    """Schema of an existing Parquet table, to declare on a stream of the same table's files."""
    return spark.read.parquet(sample_path).schema
