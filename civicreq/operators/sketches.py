"""Bounded-memory summaries: distinct counts per key and heavy hitters.

Both are one pass over the data with a fixed-size summary per task that is merged after the shuffle, so
their memory does not grow with the rows, and a key holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_key(df: DataFrame, key: str, value: str, lg_config_k: int = 12) -> DataFrame:
    """``<key>, n_rows, n_<value>s``-style counts: exact rows and an HLL estimate of distinct ``value`` per key.

    Uses Spark's DataSketches HLL aggregate: small groups stay in the sketch's compact (near exact) list
    mode and large ones use ``2^lg_config_k`` registers, whose relative standard error is about
    ``1.04 / sqrt(2^lg_config_k)`` (1.6% at the default).
    """
    rows = df.where(F.col(key).isNotNull())
    # The sketch passes over empty text, so every value gets a first character.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), value), lg_config_k)
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(sketch).cast("bigint").alias("n_distinct"),
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01, max_error_share: float = 0.001) -> DataFrame:
    """``<column>, n_est``: every non-NULL value with at least ``min_share`` of all rows, in one pass.

    Spark's frequent-items sketch keeps ten times as many values as ``max_error_share`` calls for, so an estimate is off by
    less than that share of all rows. Every value at or above ``min_share`` is reported, and none below
    ``min_share - 2 * max_error_share``.
    """
    lowest = min_share - max_error_share
    kept = math.ceil(10 / max_error_share)
    summary = df.select(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(value, {math.ceil(1 / (lowest - max_error_share))}, {kept}) FILTER (WHERE value IS NOT NULL)").alias("top"))
    found = summary.select("total", F.inline("top").alias("value", "n"))
    return found.where(F.col("n") >= lowest * F.col("total")).select(F.col("value").alias(column), F.col("n").alias("n_est"))
