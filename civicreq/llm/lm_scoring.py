"""How well each text fits the word sequences of the whole corpus, by a bigram model with stupid backoff.

Words and word pairs are known by 64-bit hashes. Texts are dealt into blocks of a few megabytes. A block sends the sorted hashes of its
distinct words and pairs, range by range, to where they are added up over all blocks, and gets back nothing but the totals in the
same order. So every word and pair counts, however rare, no table has to fit in one place, and a word that every text has is
still one number per block. What a text itself adds to the count of a pair is taken off when it is scored, so that its own
repetitions don't make it look familiar.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicreq.llm.words import mix

#: Ranges of hashes for each shuffle partition. A task adds up one range at a time.
RANGES = 4

#: Text in a block. Its task needs about thirty times as much memory.
BLOCK_BYTES = 8 << 20
#: What a row adds to a block besides its text.
ROW_BYTES = 64
#: Stands before and after each text. No word is empty.
MARK = ""
#: Hash under which all words and ends of texts are counted together.
ALL_WORDS = np.uint64(0)


def split_words(text: str | None) -> list[str]:
    """Lower-case words as white space separates them, so punctuation stays with its word."""
    return (text or "").lower().split()


def hash_word(word: str) -> int:
    return int.from_bytes(blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


@dataclass
class Terms:
    """What a block of texts has to have counted: all words together, each distinct word, each distinct pair of neighbours.

    ``hashes`` are in ascending order and ``n`` has the occurrences of each. ``owner``, ``first``, ``second``, ``pair`` and ``times`` are by
    distinct pair of each text: the text's index, the places of three terms, and occurrences.
    """

    hashes: np.ndarray
    n: np.ndarray
    owner: np.ndarray
    first: np.ndarray
    second: np.ndarray
    pair: np.ndarray
    times: np.ndarray


def find_terms(texts: list[str | None]) -> Terms:
    """The terms of a block. An empty text has one pair, of two marks; a mark counts once per text."""
    numbers = defaultdict(count().__next__)
    mark, rows, sizes = numbers[MARK], [], []
    for words in map(split_words, texts):
        rows.append(mark)
        rows.extend(map(numbers.__getitem__, words))
        rows.append(mark)
        sizes.append(len(words) + 2)
    hashes = np.array([hash_word(word) for word in numbers], np.uint64)
    rows, owner, size = np.array(rows, np.int64), np.repeat(np.arange(len(texts)), sizes), len(hashes)
    both = (owner[:-1] * size + rows[:-1]) * size + rows[1:]
    found, times = np.unique(both[owner[:-1] == owner[1:]], return_counts=True)
    owner, found = np.divmod(found, size * size)
    pairs, pair = np.unique(found, return_inverse=True)
    first, second = np.divmod(pairs, size)
    every = np.concatenate([[ALL_WORDS], hashes, mix(hashes[first] * np.uint64(0xD6E8FEB86659FD93) + mix(hashes[second]))])
    n = np.concatenate([[times.sum()], np.bincount(second[pair], times, size), np.bincount(pair, times)]).astype(np.int64)
    order = np.argsort(every)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return Terms(every[order], n[order], owner, place[1 + first[pair]], place[1 + second[pair]], place[1 + size + pair], times)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 as compressed bytes, the lowest byte of all of them first."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T)
    return np.array([len(values), width], "<i4").tobytes() + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    """What ``pack`` was given."""
    size, width = map(int, np.frombuffer(data, "<i4", 2))
    planes = np.frombuffer(pa.decompress(data[8:], size * width, "zstd"), np.uint8).reshape(width, size)
    values = np.zeros((size, 8), np.uint8)
    values[:, :width] = planes.T
    return values.view("<u8").ravel()


def list_terms(block: pa.Table, ranges: int) -> pa.Table:
    """A row for each range of hashes that the block has terms in: gaps between the sorted hashes, and occurrences."""
    terms = find_terms(block["content"].to_pylist())
    bounds = [int(i * (1 << 64) // ranges) for i in range(1, ranges)]
    edges = [0, *np.searchsorted(terms.hashes, np.array(bounds, np.uint64)).tolist(), len(terms.hashes)]
    rows = [(i, pack(np.diff(terms.hashes[low:high], prepend=np.uint64(0))), pack(terms.n[low:high]))
            for i, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if low < high]
    part, gaps, n = zip(*rows, strict=True)
    return pa.table({"part": pa.array(part, pa.int32()), "block": [block["block"][0].as_py()] * len(rows),
                     "gaps": pa.array(gaps, pa.binary()), "n": pa.array(n, pa.binary())})


def add_up(rows: pa.Table) -> pa.Table:
    """For each block with terms in a range, how often each of them occurs in all blocks together."""
    hashes = [np.cumsum(unpack(gaps.as_py()), dtype=np.uint64) for gaps in rows["gaps"]]
    _, place = np.unique(np.concatenate(hashes), return_inverse=True)
    total = np.bincount(place, np.concatenate([unpack(n.as_py()) for n in rows["n"]])).astype(np.int64)
    ends = np.cumsum([len(h) for h in hashes])
    found = [pack(total[place[end - len(h) : end]]) for h, end in zip(hashes, ends, strict=True)]
    return pa.table({"block": rows["block"], "part": rows["part"], "totals": pa.array(found, pa.binary())})


def score_block(block: pa.Table, counted: pa.Table, backoff: float) -> pa.Table:
    """``id``, ``steps`` and ``log_score`` of a block's texts; ``counted`` has the totals of its terms."""
    terms = find_terms(block["content"].to_pylist())
    order = np.argsort(counted["part"].to_numpy())
    parts = counted["totals"].to_pylist()
    total = np.concatenate([unpack(parts[i]) for i in order]).astype(float)
    # Occurrences of each pair, and of its first word, in other texts.
    _, start = np.unique(terms.owner * len(total) + terms.first, return_inverse=True)
    others = total[terms.pair] - terms.times
    firsts = total[terms.first] - np.bincount(start, terms.times)[start]
    every = total[np.searchsorted(terms.hashes, ALL_WORDS)]
    value = np.log(np.where(others > 0, others / np.maximum(firsts, 1), backoff * total[terms.second] / every))
    return pa.table({
        "id": block["id"], "steps": np.bincount(terms.owner, terms.times).astype(np.int64),
        "log_score": np.bincount(terms.owner, terms.times * value)})


def score(df: DataFrame, text: str = "text", key: str = "doc_id", backoff: float = 0.4) -> DataFrame:
    """``key``, ``n_words``, ``log_score`` (natural logarithm, of the whole text) and ``mean_log_score`` for every row.

    A word that follows another as it does in other texts scores count(pair) / count(first word), both counted in the other texts. Any
    other word scores ``backoff`` times its share of all words. The end of a text counts as a word, so an empty or null text is scored
    too. ``mean_log_score`` is per word and end. Keys are distinct whole numbers; other columns of ``df`` are ignored.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("content"))
    size = rows.agg(F.sum(F.coalesce(F.octet_length("content"), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    placed = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(1 + size // BLOCK_BYTES)))
    ranges = RANGES * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def terms_of(block: pa.Table) -> pa.Table:
        return list_terms(block, ranges)

    def score_texts(block: pa.Table, counted: pa.Table) -> pa.Table:
        return score_block(block, counted, backoff)

    terms = placed.groupBy("block").applyInArrow(terms_of, "part int, block long, gaps binary, n binary")
    totals = terms.groupBy("part").applyInArrow(add_up, "block long, part int, totals binary")
    scored = placed.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        score_texts, "id long, steps long, log_score double")
    return scored.select(
        F.col("id").alias(key), (F.col("steps") - 1).alias("n_words"), "log_score",
        (F.col("log_score") / F.col("steps")).alias("mean_log_score"))
