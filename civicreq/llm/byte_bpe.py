"""Byte-level BPE encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file.

A task encodes each distinct piece of text once. The pieces it has not met yet are laid out side by side, and an index
maps every pair of neighbouring symbols to all its positions in them. The pairs are merged in ascending rank; each merge
visits only the positions in its list and adds the pairs that it creates to theirs.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from civicreq.llm.batches import with_columns

#: How byte-level tokenizers split a text into pieces before merging.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct chunks of text that a task remembers before it starts afresh.
REMEMBERED_CHUNKS = 400_000


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if it is printable, else one from U+0100."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merges and added tokens of a byte-level BPE ``tokenizer.json``; other kinds raise ``ValueError``."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        if model.get("type") != "BPE" or split.get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("only byte-level BPE tokenizers without a normalizer are supported")
        if split.get("add_prefix_space") or not split.get("use_regex", True) or model.get("ignore_merges"):
            raise ValueError("this tokenizer splits or merges in a way that is not supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that depend on their surroundings are not supported")
        to_byte, ids = printable_bytes(), model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*ids.values(), *self.added.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in ids.items():
            self.token_bytes[i] = bytes(to_byte[c] for c in token)
        for token, i in self.added.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = [ids[c] for c, _ in sorted(to_byte.items(), key=lambda item: item[1])]
        self.merges: list[tuple[int, int, int]] = []
        self.ranks: dict[tuple[int, int], int] = {}
        made = {i: -1 for i in self.byte_ids}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = ids[left], ids[right], ids[left + right]
            if a not in made or b not in made:
                raise ValueError("a merge uses a token that only a later merge makes")
            made.setdefault(whole, rank)
            self.ranks[a, b] = rank
            self.merges.append((a, b, whole))


class Lists:
    """Lists of whole numbers, each known by its place, kept end to end in one array."""

    def __init__(self) -> None:
        self.starts, self.lengths, self.values = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def add(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.values = np.concatenate([self.values, values])

    def take(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists at these places end to end, and the bounds between them, from 0 to the number of all values."""
        lengths = self.lengths[places]
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        return self.values[np.arange(bounds[-1]) + np.repeat(self.starts[places] - bounds[:-1], lengths)], bounds


def numbering() -> defaultdict[str, int]:
    """A dictionary that gives each new key the next number."""
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


class Encoder:
    """Token ids of texts. It remembers the chunks between single spaces, the pieces in each, and the ids of each piece."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.find_pieces = regex.compile(PIECE_PATTERN).findall
        self.uneven_space = re.compile(r" \s|[^\S ] |\0").search
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self.added = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        self.forget()

    def forget(self) -> None:
        self.chunks, self.pieces = numbering(), numbering()
        self.pieces_of_chunk, self.ids_of_piece = Lists(), Lists()

    def split(self, text: str) -> list[str]:
        """Parts of a text that are encoded independently: a single space always begins a piece."""
        if self.added is not None and self.added.search(text):
            parts = self.added.split(text)
            return [c for i, part in enumerate(parts) for c in ([part] if i % 2 else self.find_pieces(part))]
        if self.uneven_space(text):
            return self.find_pieces(text)
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the bounds between the texts."""
        if len(self.chunks) > REMEMBERED_CHUNKS:
            self.forget()
        known = len(self.chunks)
        numbers = [np.array([*map(self.chunks.__getitem__, self.split(text or ""))], np.int64) for text in texts]
        self.learn([*islice(self.chunks, known, None)])
        pieces, chunk_bounds = self.pieces_of_chunk.take(np.concatenate(numbers))
        ids, piece_bounds = self.ids_of_piece.take(pieces)
        return ids, piece_bounds[chunk_bounds[np.cumsum([0, *map(len, numbers)])]]

    def learn(self, chunks: list[str]) -> None:
        """Encodes chunks that were not known, all together."""
        known = len(self.pieces)
        found = [[chunk] if chunk in self.vocabulary.added else self.find_pieces(chunk) for chunk in chunks]
        numbers = [self.pieces[piece] for own in found for piece in own]
        self.pieces_of_chunk.add(np.array(numbers, np.int32), np.array([*map(len, found)], np.int64))
        self.ids_of_piece.add(*merge_pairs([*islice(self.pieces, known, None)], self.vocabulary))


def merge_pairs(new: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the pieces end to end, and how many each piece has."""
    ranks, merges, added = vocabulary.ranks, vocabulary.merges, vocabulary.added
    # One list of symbols for all pieces; -1 stands between two pieces and for a symbol that was merged away.
    byte_ids = vocabulary.byte_ids
    symbols, counts = [-1], []
    for piece in new:
        own = [added[piece]] if piece in added else [byte_ids[b] for b in piece.encode("utf-8", "replace")]
        symbols += own
        symbols.append(-1)
        counts.append(len(own) + 1)
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    places: defaultdict[int, list[int]] = defaultdict(list)
    for i, rank in enumerate(map(ranks.get, zip(symbols, symbols[1:], strict=False))):
        if rank is not None:
            places[rank].append(i)
    active = list(places)
    heapify(active)
    while active:
        rank = heappop(active)
        left, right, whole = merges[rank]
        for i in sorted(places.pop(rank)):
            j = after[i]
            if symbols[i] != left or symbols[j] != right:
                continue  # a merge to the left took one of the two
            k, h = after[j], before[i]
            symbols[i], symbols[j] = whole, -1
            after[i], before[k] = k, i
            if (symbol := symbols[h]) >= 0 and (found := ranks.get((symbol, whole))) is not None:
                if found not in places:
                    heappush(active, found)
                places[found].append(h)
            if (symbol := symbols[k]) >= 0 and (found := ranks.get((whole, symbol))) is not None:
                if found not in places:
                    heappush(active, found)
                places[found].append(i)
    owners = np.concatenate([[0], np.repeat(np.arange(len(new)), np.array(counts, np.int64))])
    ids = np.array(symbols, np.int32)
    left_over = ids >= 0
    return ids[left_over], np.bincount(owners[left_over], minlength=len(new)).astype(np.int64)


@lru_cache(maxsize=1)
def load_vocabulary(content: str) -> Vocabulary:
    """The vocabulary in a ``tokenizer.json``; the tasks that one Python worker runs in turn share it."""
    return Vocabulary(content)


def read_tokenizer(path: str) -> str:
    """Text of a ``tokenizer.json`` file on the machine that starts the job; tasks receive it with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of each whole text in column ``ids``.

    ``tokenizer`` is the content of a ``tokenizer.json`` file (see ``read_tokenizer``). A null or empty text has no ids.
    The string of an added token inside a text becomes that token. Equal texts have equal ids, and an existing column
    named like ``ids`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    def make():
        encoder = Encoder(load_vocabulary(shared.value))

        def compute(texts: pa.Array) -> list[pa.Array]:
            found, bounds = encoder.encode(texts.to_pylist())
            return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found, pa.int32()))]

        return compute

    return with_columns(df, text, [StructField(ids, ArrayType(IntegerType()))], make, limit=2 << 20)


def decode(df: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``df`` with the text that the ids of each row stand for, in column ``text``.

    Bytes that are not valid UTF-8 become U+FFFD, null ids or no ids an empty text. An existing column named like
    ``text`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    def make():
        token_bytes = pa.array(load_vocabulary(shared.value).token_bytes, pa.binary())

        def compute(rows: pa.Array) -> list[pa.Array]:
            rows = pc.fill_null(rows, pa.scalar([], rows.type))
            offsets = pc.subtract(rows.offsets, rows.offsets[0])
            found = pa.ListArray.from_arrays(offsets, token_bytes.take(rows.flatten()))
            joined = pc.binary_join(found, b"")
            return [pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()], pa.string())]

        return compute

    return with_columns(df, ids, [StructField(text, StringType())], make)
