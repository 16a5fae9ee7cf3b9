"""Document fingerprints by winnowing.

A text's word k-grams are hashed, and of every window of neighbouring hashes the smallest is kept, the rightmost one if
several are equal. Texts that share a run of ``size + window - 1`` words therefore share a kept hash. Everything is a built-in
expression, so a text never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicreq.sources.workspace import new_work_dir

#: Positions are stored in the lower half of a long, counted down from here so that the rightmost is the smallest.
LAST_POSITION = (1 << 31) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def winnow(text: Column, size: int = 5, window: int = 6) -> Column:
    """The kept hashes of a text in order, each a long with the hash (31 bits) above the countdown of its position.

    Words are lower-case runs of letters and digits. A text of fewer words has one k-gram, one without words no hash.
    """
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    hashed = F.transform(words, lambda word: F.xxhash64(word))

    def places(values: Column, length: int) -> Column:
        """Where each run of this length begins, or 0 if all values are fewer."""
        return F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(values) - length))

    # get() is null beyond the end, which both the hash and the minimum pass over.
    def grams(hashed: Column) -> Column:
        return F.transform(places(hashed, size), lambda i: F.shiftleft(
            F.shiftrightunsigned(F.xxhash64(*[F.get(hashed, i + k) for k in range(size)]), 33), 32
        ) + F.lit(LAST_POSITION) - i)

    def smallest(grams: Column) -> Column:
        return F.transform(places(grams, window), lambda i: F.least(F.lit(None), *[F.get(grams, i + k) for k in range(window)]))

    return let(hashed, lambda hashed: F.when(
        F.size(hashed) > 0, F.array_distinct(let(grams(hashed), smallest))).otherwise(F.array().cast("array<bigint>")))


def hashes(kept: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(kept, lambda x: F.shiftright(x, 32).cast("int")))


def positions(kept: Column) -> Column:
    """Hash and word position (from 0) of each entry of a fingerprint, to find where two texts match."""
    return F.transform(kept, lambda x: F.struct(
        F.shiftright(x, 32).cast("int").alias("hash"),
        (F.lit(LAST_POSITION) - x.bitwiseAND(F.lit((1 << 32) - 1))).cast("int").alias("position")))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of hashes; 1 if both are empty."""
    common = F.size(F.array_intersect(a, b))
    return let(common, lambda n: F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(n / (F.size(a) + F.size(b) - n)))


def following(keys: DataFrame, key: str) -> DataFrame:
    """``keys`` with the next larger value of ``key`` in ``next``; the largest is followed by the smallest.

    The rows are dealt out by ranges of the key, and only the smallest key of each range goes to the driver.
    """
    spark, folder = keys.sparkSession, new_work_dir(keys.sparkSession, "following")
    keys.repartitionByRange(key).withColumn("part", F.spark_partition_id()).write.parquet(folder)
    placed = spark.read.parquet(folder)
    firsts = placed.groupBy("part").agg(F.min(key)).orderBy("part").collect()
    if not firsts:
        return placed.drop("part").withColumn("next", F.col(key))
    after = F.create_map(*[F.lit(x) for i, row in enumerate(firsts) for x in (row[0], firsts[(i + 1) % len(firsts)][1])])
    within = F.lead(key).over(Window.partitionBy("part").orderBy(key))
    return placed.withColumn("next", F.coalesce(within, after[F.col("part")])).drop("part")


def compare_with_next(df: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5, window: int = 6) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they are.

    The edited text has its last quarter (rounded down, in characters) replaced by as many first characters of the text with
    the next larger key, or all of them if it is shorter. Columns: ``key``, ``n_chars``, ``edited`` (text), ``kept`` and
    ``edited_kept`` (see ``winnow``), and the likeness of the text's hashes to the edited text's (``near_edited``) and to the next text's
    (``near_next``). A null text counts as empty; keys must be distinct; other columns of ``df`` are ignored.
    """
    texts = df.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("content"))
    order = following(texts.select("id", F.char_length("content").alias("n_chars")), "id")
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    wanted = order.select(F.col("next").alias("id"), F.col("id").alias("before"), quarter.alias("quarter"), "n_chars")
    heads = texts.join(wanted, "id").select(
        F.col("before").alias("id"), "n_chars", "quarter", F.substring("content", F.lit(1), F.col("quarter")).alias("head"),
        hashes(winnow(F.col("content"), size, window)).alias("next_hashes"))
    both = texts.join(heads, "id").withColumn(
        "edited", F.concat(F.substring("content", F.lit(1), F.col("n_chars") - F.col("quarter")), "head"))
    marked = both.withColumns({
        "kept": winnow(F.col("content"), size, window), "edited_kept": winnow(F.col("edited"), size, window)})
    marked = marked.withColumns({"own": hashes(F.col("kept")), "changed": hashes(F.col("edited_kept"))})
    return marked.select(
        F.col("id").alias(key), F.col("n_chars").cast("long").alias("n_chars"), "edited", "kept", "edited_kept", "own", "changed",
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_hashes")).alias("near_next"))
