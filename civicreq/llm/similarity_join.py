"""Self-join of texts on the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands; texts that agree in a band are candidates. How many bands and rows there are follows
from the similarity and the recall asked for. Candidates that hang together are brought to one place with their full
n-gram sets, in blocks of bounded size, and every pair of texts is verified there. Texts with equal sets are joined once, as
one class, and no pair is ever written as a row.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from civicreq.llm.batches import with_columns
from civicreq.llm.components import connected_components
from civicreq.llm.words import find_words, hash_ngrams, mix
from civicreq.sources.workspace import new_work_dir

#: Most texts, and n-grams, that a block of candidates has on average.
BLOCK_TEXTS, BLOCK_NGRAMS = 256, 1 << 20
#: Words of 64 bits in the table that tells which texts are needed.
MARK_WORDS = 1 << 20


def choose_bands(similarity: float, recall: float, rows: int = 5) -> int:
    """Fewest bands of ``rows`` hashes that bring together a pair of this similarity with at least this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def ngram_sets(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in ascending order, end to end, and the bounds between the texts."""
    grams, owner = hash_ngrams(find_words(texts), size, len(texts))
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def band_hashes(grams: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A row of band hashes for each text that has n-grams."""
    firsts = bounds[:-1][bounds[1:] > bounds[:-1]]
    low = (grams >> np.uint64(32)).astype(np.uint32)
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    found = np.zeros((len(firsts), bands), np.uint64)
    for i, factor in enumerate(factors if len(firsts) else ()):
        smallest = np.minimum.reduceat(low * factor, firsts)
        found[:, i // rows] = mix(found[:, i // rows] * np.uint64(31) + smallest + np.uint64(i))
    return found


def sketch(df: DataFrame, text: str, size: int, bands: int, rows: int) -> DataFrame:
    """``df`` with ``n_grams``, ``digest`` (equal for equal n-gram sets) and ``bands``; the last two null without words."""

    def make():
        def compute(texts: pa.Array) -> list[pa.Array]:
            grams, bounds = ngram_sets(texts.to_pylist(), size)
            counts = np.diff(bounds)
            digests = [
                hashlib.blake2b(grams[a:b].tobytes(), digest_size=16).digest() if b > a else None
                for a, b in zip(bounds[:-1], bounds[1:], strict=True)
            ]
            found = band_hashes(grams, bounds, bands, rows).view(np.int64)
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts > 0)]) * bands, pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))
            return [pa.array(counts), pa.array(digests, pa.binary()), lists]

        return compute

    fields = [StructField("n_grams", LongType()), StructField("digest", BinaryType()),
              StructField("bands", ArrayType(LongType()))]
    return with_columns(df, text, fields, make)


def add_ngrams(df: DataFrame, text: str, size: int) -> DataFrame:
    """``df`` with the full set of n-gram hashes in ``grams``."""

    def make():
        def compute(texts: pa.Array) -> list[pa.Array]:
            grams, bounds = ngram_sets(texts.to_pylist(), size)
            return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(grams.view(np.int64)))]

        return compute

    return with_columns(df, text, [StructField("grams", ArrayType(LongType()))], make)


def shared_ngrams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    column = np.concatenate([[0], np.cumsum(grams[1:] != grams[:-1])])
    common = np.bincount(column)[column] > 1
    column, owner = np.unique(column[common], return_inverse=True)[1], owner[common]
    found = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [first, first + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owner[low:high], column[low:high] - first] = 1
        found += present @ present.T
    return found


def verify(unit: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links of the texts of one pair of blocks (or one block with itself), and the smallest id that each hangs on to.

    With two blocks only pairs across them count, since each block is also verified with itself.
    """
    ids, blocks = unit["id"].to_numpy(), unit["block"].to_numpy()
    shared = shared_ngrams(list(unit["grams"]))
    sizes = unit["grams"].map(len).to_numpy()
    linked = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
    np.fill_diagonal(linked, False)
    if unit["low"].iat[0] != unit["high"].iat[0]:
        linked &= blocks[:, None] != blocks[None, :]
    root = ids.copy()
    while True:
        nearest = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (nearest == root).all():
            break
        root = nearest
    return pd.DataFrame({"id": ids, "links": linked @ unit["copies"].to_numpy(), "root": root})


def only_marked(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """``df`` without most rows whose ``id`` is not among the ``wanted`` ones, before any row is shuffled.

    Wanted ids set bits in words of a table that never has more than ``MARK_WORDS`` rows, so it can go to every task. Rows that share a
    bit with a wanted one stay, and a join has to follow.
    """
    place = F.xxhash64(F.lit("mark"), "id")
    word, bit = F.pmod(place, F.lit(MARK_WORDS)).alias("word"), F.expr("shiftleft(1L, cast(spread >> 58 & 63 as int))")
    marks = wanted.select(word, place.alias("spread")).groupBy("word").agg(F.bit_or(bit).alias("bits"))
    spread = df.withColumns({"word": word, "spread": place})
    return spread.join(F.broadcast(marks), (spread["word"] == marks["word"]) & (marks["bits"].bitwiseAND(bit) != 0), "left_semi").select(df.columns)


def similar_classes(
    df: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = 0.8, size: int = 5, recall: float = 0.9999
) -> DataFrame:
    """``key``, ``class_id`` and ``links`` for every row of ``df``.

    Two texts are linked if the Jaccard similarity of their sets of ``size``-word n-grams is at least ``similarity``. Words
    are runs of letters and digits, whatever their case. ``links`` counts the other rows that a row is linked to, and
    ``class_id`` is the smallest key of all rows that it is linked to directly or through others. ``recall`` is the
    probability that a pair of exactly that similarity is found; more similar pairs are missed far more rarely.

    A text of fewer words is one n-gram. A text that is null or has no word is linked to nothing. ``key`` is a whole number
    that no two rows share; other columns of ``df`` are ignored.
    """
    spark, rows = df.sparkSession, 5
    bands = choose_bands(similarity, recall, rows)
    folder = new_work_dir(spark, "similarity-join")
    texts = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("content"))
    sketch(texts, "content", size, bands, rows).drop("content").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    copies = sketches.where("digest is not null").groupBy("digest").agg(
        F.min(F.struct("id", "n_grams", "bands")).alias("one"), F.count(F.lit(1)).alias("copies"))
    copies.select("digest", "copies", "one.*").write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    banded = distinct.select("id", F.explode("bands").alias("band"))
    centres = banded.groupBy("band").agg(F.min("id").alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = banded.join(centres, "band").select(F.col("id").alias("a"), F.col("centre").alias("b"))
    groups = connected_components(near).select(F.col("node").alias("id"), F.col("component").alias("near_group"))

    members = groups.join(distinct.select("id", "copies", "n_grams"), "id")
    blocks = members.groupBy("near_group").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n_grams") / BLOCK_NGRAMS)).cast("int").alias("blocks"))
    members = members.join(blocks, "near_group").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    total = members.agg(F.sum(F.col("n_grams") * F.col("blocks"))).first()[0] or 0
    bins = max(spark.sparkContext.defaultParallelism, total // BLOCK_NGRAMS)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = add_ngrams(only_marked(texts, members).join(members, "id"), "content", size).drop("content").withColumn("other", other)
    placed = placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    # Small groups share a bin; a pair of blocks of a larger one has a bin of its own, most of the time.
    placed = placed.withColumn("bin", F.pmod(F.xxhash64("near_group", "low", "high"), F.lit(bins)))

    def verify_bin(rows: pd.DataFrame) -> pd.DataFrame:
        units = rows.groupby(["near_group", "low", "high"], sort=False)
        return pd.concat([verify(unit, similarity) for _, unit in units])

    needed = placed.select("bin", "near_group", "low", "high", "block", "id", "copies", "grams")
    found = needed.groupBy("bin").applyInPandas(verify_bin, "id long, links long, root long")
    found.write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")

    classes = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("others"))
    joined = distinct.select("digest", "id", "copies").join(links, "id", "left").join(
        classes.withColumnRenamed("node", "id"), "id", "left")
    by_digest = joined.select(
        "digest", F.coalesce("component", "id").alias("class_id"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return sketches.select("id", "digest").join(by_digest, "digest", "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
