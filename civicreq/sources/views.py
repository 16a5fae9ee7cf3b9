"""Exposing tables to SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame


def register(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` for ad hoc ``spark.sql`` queries; returns ``df``."""
    df.createOrReplaceTempView(name)
    return df
