"""Phrases whose words stand together far more often than apart, for each language of a corpus.

Tasks count the word sequences of their texts as automata (see ``phrase_counts``) and cut them at common bounds, so that each
range of sequences meets in one place, where the weights are summed. The bounds come from a bounded sample and only decide
which task counts what. Frequent sequences are then joined to those of their parts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicreq.llm import phrase_counts
from civicreq.llm.batches import pieces
from civicreq.sources.workspace import new_work_dir

#: Text that a task turns into automata at a time. It needs about thirty times as much memory.
SHARD_BYTES = 12 << 20
#: Ranges of sequences for each shuffle partition. A task adds up one range at a time, so more ranges take less memory.
RANGES = 4
#: Documents that are sampled for each range, and phrases from each of them, at most.
SAMPLED_DOCUMENTS, SAMPLED_PHRASES = 2, 40
#: A sequence of the sample: its language and words.
Bound = tuple[str, tuple[bytes, ...]]


def shards(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[dict[str, list[str | None]]]:
    """The texts of a task by language, in shards of about ``limit`` bytes or a single text."""
    texts, size = defaultdict(list), 0
    for batch in batches:
        for piece in pieces(batch, "content", limit // 4):
            for lang, text in zip(piece.column("lang").to_pylist(), piece.column("content").to_pylist(), strict=True):
                texts[lang].append(text)
            size += piece.column("content").nbytes
            if size >= limit:
                yield texts
                texts, size = defaultdict(list), 0
    if texts:
        yield texts


def choose_bounds(rows: DataFrame, ranges: int, longest: int) -> list[Bound]:
    """``ranges - 1`` or fewer sequences in ascending order that cut those of all texts into ranges of about equal size."""
    share = min(1.0, ranges * SAMPLED_DOCUMENTS / max(1, rows.count()))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("content").to_pylist(), strict=True):
                words = (text or "").encode().lower().translate(phrase_counts.AS_BREAKS).split()
                found = [b" ".join(words[i : i + longest]) for i in range(0, len(words), 1 + len(words) // SAMPLED_PHRASES)]
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(found), pa.string()),
                                                  "phrase": pa.array(found, pa.binary())})

    found = rows.sample(share, seed=1).mapInArrow(sample, "lang string, phrase binary").distinct().collect()
    phrases = sorted((r["lang"], tuple(bytes(r["phrase"]).split(b" "))) for r in found)
    return sorted({phrases[i * len(phrases) // ranges] for i in range(1, ranges)}) if phrases else []


def count_sequences(rows: DataFrame, longest: int, fewest: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``lang, size, phrase, n``: sequences of up to ``longest`` words that occur ``fewest`` times or more.

    For each range there is also a row of size 0 with the occurrences of all single words in it.
    """
    ranges = RANGES * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = choose_bounds(rows, ranges, longest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in shards(batches, shard_bytes):
            for lang, own in texts.items():
                first, last = bisect_left(bounds, (lang, ())), bisect_left(bounds, (lang + "\0", ()))
                slices = phrase_counts.cut(phrase_counts.count_phrases(own, longest), [words for _, words in bounds[first:last]])
                for i, part in slices:
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang], pa.string()), "part": pa.array([first + i], pa.int32()),
                                                      "states": pa.array([phrase_counts.pack(part)], pa.binary())})

    def add_up(group: pa.Table) -> pa.Table:
        waiting: list[phrase_counts.Automaton] = []
        for data in group["states"]:
            waiting.append(phrase_counts.unpack(data.as_py()))
            # Uniting those of like size keeps the work near the total size, and memory near that of the distinct sequences.
            while len(waiting) > 7 and len(waiting[-8].depth) < 8 * len(waiting[-1].depth):
                waiting[-8:] = [phrase_counts.unite(waiting[-8:])]
        whole = phrase_counts.unite(waiting)
        places = np.flatnonzero(whole.weight >= fewest)
        found = phrase_counts.phrases(whole, places)
        sizes = [len(words) for words in found]
        return pa.table({
            "lang": pa.array([group["lang"][0].as_py()] * (len(found) + 1), pa.string()),
            "size": pa.array([0, *sizes], pa.int32()),
            "phrase": pa.array([b"", *[b" ".join(words) for words in found]], pa.binary()).cast(pa.string()),
            "n": pa.array([int(whole.weight[whole.depth == 1].sum()), *whole.weight[places].tolist()], pa.int64())})

    slices = rows.mapInArrow(count, "lang string, part int, states binary")
    return slices.groupBy("lang", "part").applyInArrow(add_up, "lang string, size int, phrase string, n long")


def first_words(size: str) -> str:
    return f"substring_index(phrase, ' ', {size})"


def find_phrases(
    df: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, fewest: int = 30, inside: int = 80, top: int = 2000
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language by score.

    Words are separated by blanks and tabs and compare with A-Z in lower case; phrases do not cross ``.,;:!?`` or line breaks. A
    phrase has two to ``longest`` words and occurs ``a`` times, at least ``fewest``. Of all ways to cut it in two, the one counts
    where two million times ``a`` divided by the occurrences ``l`` and ``r`` of the parts is lowest; that is its ``score``,
    rounded down, and the shortest first part wins a tie. A phrase is left out if ``inside`` percent of its occurrences
    or more lie within one longer phrase. ``n`` is the number of words of the language. Ties of score go to the more frequent
    phrase, then the first in byte order. A null language is ``und`` and a null text empty.
    """
    spark, folder = df.sparkSession, new_work_dir(df.sparkSession, "collocations")
    rows = df.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("content"))
    count_sequences(rows, longest, fewest).write.parquet(f"{folder}/frequent")
    frequent = spark.read.schema("lang string, size int, phrase string, n long").parquet(f"{folder}/frequent")

    candidates = frequent.where("size > 1")
    cuts = candidates.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).selectExpr(
        "lang", "size", "phrase", "n as a", "k", f"{first_words('k')} as first", "substring_index(phrase, ' ', k - size) as rest")
    parts = frequent.where("size between 1 and " + str(longest - 1))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.selectExpr("lang", f"phrase as {part}", f"n as {count}"), ["lang", part])
    # Decimals hold the product whatever the counts.
    cuts = cuts.withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = frequent.where("size > 2").select("*", F.explode(F.expr("sequence(2, size - 1)")).alias("width")).select(
        "*", F.explode(F.expr("sequence(width, size)")).alias("end"))
    within = longer.selectExpr("lang", f"substring_index({first_words('end')}, ' ', -width) as phrase", "n").groupBy("lang", "phrase").agg(
        F.max("n").alias("most"))
    kept = scored.join(within, ["lang", "phrase"], "left").where(
        F.expr(f"most is null or cast(most as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {inside}"))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    words = frequent.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(words, "lang").selectExpr(
        "lang", "cast(rank as long) as rank", "phrase", "a", "cut.l as l", "cut.r as r", "n", "cut.score as score")
