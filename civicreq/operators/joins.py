"""Joins that stay even when one key holds a large share of the rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that are split, and into how many parts. Any other key has less than a thousandth of all rows.
SPLIT_KEYS, PARTS = 1_000, 256


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], how: str = "inner", few_keys: bool = False) -> DataFrame:
    """Join of ``rows`` with ``per_key``, which has one row for each combination of ``keys``; ``how`` is ``inner`` or ``left``.

    Spark does not split a large key where one side of a join comes straight from an aggregate. Here the keys with most
    ``rows`` are dealt out to ``PARTS`` parts by a hash of the whole row, and their row of ``per_key`` is copied to each part. Only
    the list of these keys, at most ``SPLIT_KEYS``, is broadcast. Rows with a null key match nothing, as in any join.

    ``few_keys`` says that ``per_key`` itself never has more than ``SPLIT_KEYS`` rows. It is broadcast then, and ``rows`` stay where
    they are.
    """
    if few_keys:
        return rows.join(F.broadcast(per_key), keys, how)
    largest = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), *keys).limit(SPLIT_KEYS)
    largest = F.broadcast(largest.select(*keys, F.lit(PARTS).cast("bigint").alias("split_into")))
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    into = F.when(no_key, PARTS).otherwise(F.coalesce("split_into", F.lit(1))).cast("bigint")
    part = F.pmod(F.xxhash64(*map(F.col, rows.columns)), into)
    dealt = rows.join(largest, keys, "left").withColumn("split_part", part).drop("split_into")
    parts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("split_into", F.lit(1)) - 1))
    copied = per_key.join(largest, keys, "left").withColumn("split_part", parts).drop("split_into")
    return dealt.join(copied, [*keys, "split_part"], how).drop("split_part")
