"""A table of cleaned requests laid out for searches by place and time.

Rows follow a Hilbert curve through latitude, longitude and creation time, so each file holds requests that are close in all
three. A list of the files' bounds then tells a search which few files it has to read.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AXES = ("latitude", "longitude", "created_date")
#: Cells along each axis, as a power of two.
BITS = 10


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place along the Hilbert curve of cells given as one row of coordinates per axis.

    From the highest bit down, each part of the cube is turned and mirrored so that the curve enters it where it left the last.
    """
    x = cells.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            upper = (x[axis] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def _number(axis: str) -> F.Column:
    """An axis as a number; NULL where it has no place on it."""
    c = F.col(axis)
    return F.unix_date(F.to_date(c)).cast("double") if axis == "created_date" else F.when(~F.isnan(c), c)


def write_by_place(cleaned: DataFrame, path: str, rows_per_file: int = 1_000_000, least_files: int = 256) -> None:
    """Write cleaned requests to ``<path>/requests`` along the curve and the files' bounds to ``<path>/files``, replacing both.

    Rows without a position or a creation time are kept, in files at the end. The cells divide the middle 98% of each axis evenly.
    """
    spark = cleaned.sparkSession
    stats = cleaned.agg(F.count(F.lit(1)).alias("n"), *[F.percentile_approx(_number(a), [0.01, 0.99]).alias(a) for a in AXES]).first()

    @F.pandas_udf("long")
    def along_curve(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.array([a, b, c])))

    cells = []
    for axis in AXES:
        low, high = stats[axis] or (0.0, 0.0)
        width = max(high - low, 1e-9) / (1 << BITS)
        cell = F.floor((_number(axis) - low) / width)
        cells.append(F.greatest(F.lit(0), F.least(F.lit((1 << BITS) - 1), cell)))
    known = reduce(lambda x, y: x & y, [_number(a).isNotNull() for a in AXES])
    place = F.when(known, along_curve(*[F.coalesce(c, F.lit(0)).cast("long") for c in cells])).otherwise(F.lit(1 << 3 * BITS))
    files = max(least_files, stats["n"] // rows_per_file)
    # The key parts the requests of one crowded place.
    placed = cleaned.withColumn("place", place).repartitionByRange(files, "place", "unique_key").sortWithinPartitions("place")
    placed.drop("place").write.mode("overwrite").parquet(f"{path}/requests")
    written = spark.read.schema(cleaned.schema).parquet(f"{path}/requests")
    bounds = [f(F.when(~F.isnan(a), F.col(a)) if a != "created_date" else F.col(a)).alias(f"{name}_{a}")
              for a in AXES for name, f in (("min", F.min), ("max", F.max))]
    written.groupBy(F.col("_metadata.file_path").alias("file")).agg(*bounds).write.mode("overwrite").parquet(f"{path}/files")


def files_in_area(spark: SparkSession, path: str, ranges: dict[str, tuple]) -> list[str]:
    """Files of the table that may hold requests within all ``ranges``."""
    meets = [(F.col(f"max_{a}") >= F.lit(low)) & (F.col(f"min_{a}") <= F.lit(high)) for a, (low, high) in ranges.items()]
    return [r["file"] for r in spark.read.parquet(f"{path}/files").where(reduce(lambda x, y: x & y, meets)).select("file").collect()]


def requests_in_area(
    spark: SparkSession, path: str, latitude: tuple[float, float], longitude: tuple[float, float], created: tuple[str, str]
) -> DataFrame:
    """Requests of a table from ``write_by_place`` in an area, borders included, created from the first time up to the second."""
    times = [F.lit(t).cast("timestamp_ntz") for t in created]
    files = files_in_area(spark, path, {"latitude": latitude, "longitude": longitude, "created_date": tuple(times)})
    table = spark.read.parquet(f"{path}/requests")
    found = spark.read.schema(table.schema).parquet(*files) if files else table.limit(0)
    return found.where(F.col("latitude").between(*latitude) & F.col("longitude").between(*longitude)
                       & (F.col("created_date") >= times[0]) & (F.col("created_date") < times[1]))
