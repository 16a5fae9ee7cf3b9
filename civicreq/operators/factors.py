"""The few complaint patterns behind what postal codes report: singular vectors of the table of counts.

Postal codes of the boroughs are a fixed set of under a thousand, complaint types are free text. So the table is tall and
narrow: blocks of its rows are reduced to triangles of the width of the table, and triangles are stacked and reduced again until
one is left. It has the singular values of the whole table, without the loss of precision that comes with products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicreq.operators.reports import TYPE
from civicreq.sources.workspace import new_work_dir

#: Rows of the table, and triangles, that are reduced together.
BLOCK_ROWS, FAN_IN = 1024, 8
#: A factor must have at least this share of the largest singular value.
LEAST_SHARE = 1e-9


def triangle(rows: np.ndarray, block: int) -> pd.DataFrame:
    """The rows of a smaller matrix with the same product with itself."""
    found = np.linalg.qr(rows, mode="r")
    return pd.DataFrame({"block": block, "row": list(found)})


def reduce_rows(counts: DataFrame, zips: list[int]) -> np.ndarray:
    """The triangle of the table with a row for each type and a column for each of ``zips``."""
    column = {code: i for i, code in enumerate(zips)}
    blocks = max(1, counts.select(TYPE).distinct().count() // BLOCK_ROWS)
    schema = "block long, row array<double>"

    def of_counts(cells: pd.DataFrame) -> pd.DataFrame:
        row = pd.factorize(cells[TYPE])[0]
        table = np.zeros((row.max() + 1, len(zips)))
        table[row, cells["zip"].map(column)] = cells["n"]
        return triangle(table, int(cells["block"].iat[0]))

    def of_triangles(rows: pd.DataFrame) -> pd.DataFrame:
        return triangle(np.stack(rows["row"]), int(rows["block"].iat[0]))

    found = counts.withColumn("block", F.pmod(F.xxhash64(TYPE), F.lit(blocks))).groupBy("block").applyInPandas(of_counts, schema)
    while blocks > 1:
        blocks = -(-blocks // FAN_IN)
        found = found.withColumn("block", F.col("block") % blocks).groupBy("block").applyInPandas(of_triangles, schema)
    return np.array([r["row"] for r in found.select("row").collect()])  # no larger than the square of the number of postal codes


def complaint_factors(counts: DataFrame, factors: int = 5) -> DataFrame:
    """``factor, side, item, singular_value, loading``: each postal code's and each complaint type's part in the main patterns.

    ``counts`` has a row for each postal code and complaint type that occur together (see ``incidents.zip_type_counts``); it is read
    several times. Factors are ordered by how much they explain. There are fewer than ``factors`` if the table has no more. A
    factor's largest loading of a type is positive. An empty table has no factors.
    """
    spark = counts.sparkSession
    schema = "factor int, side string, item string, singular_value double, loading double"
    zips = sorted(r["zip"] for r in counts.select("zip").distinct().collect())
    if not zips:
        return spark.createDataFrame([], schema)
    _, values, vectors = np.linalg.svd(reduce_rows(counts, zips), full_matrices=False)
    kept = [i for i in range(min(factors, len(values))) if values[i] > LEAST_SHARE * values[0]]
    by_zip = spark.createDataFrame(
        [(i + 1, code, float(values[i]), float(vectors[i, j])) for i in kept for j, code in enumerate(zips)],
        "factor int, zip int, singular_value double, loading double")
    folder = new_work_dir(spark, "complaint-factors")
    counts.join(F.broadcast(by_zip), "zip").groupBy("factor", TYPE, "singular_value").agg(
        (F.sum(F.col("n") * F.col("loading")) / F.col("singular_value")).alias("loading")).write.parquet(folder)
    by_type = spark.read.parquet(folder)
    signs = by_type.groupBy("factor").agg(F.signum(F.max_by("loading", F.abs("loading"))).alias("sign"))
    both = by_type.select("factor", F.lit("type").alias("side"), F.col(TYPE).alias("item"), "singular_value", "loading").unionByName(
        by_zip.select("factor", F.lit("zip").alias("side"), F.col("zip").cast("string").alias("item"), "singular_value", "loading"))
    return both.join(F.broadcast(signs), "factor").select(
        "factor", "side", "item", "singular_value", (F.col("loading") * F.col("sign")).alias("loading"))
