"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicreq.sources.workspace import new_work_dir


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (columns ``a`` and ``b``, both long).

    A component is named by its smallest node. Each round links every node's larger neighbours to its smallest one, then
    its smaller neighbours to the smallest (large-star and small-star steps), until each component is a star. A round's
    links are written to the session's shared checkpoint folder. Rounds grow with the logarithm of the number of nodes;
    ``RuntimeError`` if ``max_rounds`` do not suffice. Links of a node to itself keep that node in the result.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")
    written = f"{folder}/nodes"
    links.select("a", "b").distinct().write.parquet(written)
    nodes = spark.read.parquet(written)
    current, before = nodes.where("a <> b"), None
    for turn in range(max_rounds):
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        smallest = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(smallest, "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            smallest.select("a", F.col("low").alias("b")))
        small.where("a <> b").distinct().write.parquet(f"{folder}/{turn}")
        current = spark.read.parquet(f"{folder}/{turn}")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            every = nodes.select(F.col("a").alias("node")).unionByName(nodes.select(F.col("b").alias("node"))).distinct()
            found = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return every.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
        before = state
    raise RuntimeError(f"components have not settled after {max_rounds} rounds")
