"""Joins of rows with a table that has one row per key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicreq.operators.joins import join_per_key


@pytest.mark.parametrize("how", ["inner", "left"])
def test_equals_the_plain_join(spark, how):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 5 == 0, None).otherwise(F.col("id") % 90).alias("k"), F.col("id").alias("v"))
    per_key = rows.where("k <> 11").groupBy("k").agg(F.sum("v").alias("total"))
    found = join_per_key(rows, per_key, ["k"], how).select("k", "v", "total")
    plain = rows.join(per_key, "k", how).select("k", "v", "total")
    assert found.count() == plain.count()
    assert found.exceptAll(plain).isEmpty()
    assert join_per_key(rows.limit(0), per_key, ["k"], how).isEmpty()


def test_a_key_with_half_of_the_rows_is_spread_over_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "64"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(40_000).select(F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
        per_key = rows.groupBy("k").agg(F.count("*").alias("n"))
        in_task = join_per_key(rows, per_key, ["k"]).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"))
        assert in_task.agg(F.sum("n"), F.max("n") < 4_000).first() == (40_000, True)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
