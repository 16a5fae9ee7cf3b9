"""Counts of word sequences as weighted acyclic automata that can be built in pieces, cut at any sequence and united.

An automaton is the tree of all sequences of up to a few words, each word an arc and each sequence a state that weighs its
number of occurrences. States are stored in the sorted order of their sequences, as a walk through the tree meets them:
depth, last word and weight say it all, since the words before stand above. So an automaton is a few small arrays,
a range of sequences is a slice of them, and a slice compresses to about three bytes for each sequence.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

#: Separators of pieces, which no phrase crosses, become line breaks. A separator cannot be part of a word, so it marks a break.
BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
AS_BREAKS = bytes(0x0A if byte in BREAKS else byte for byte in range(256))
MARK = b"."


@dataclass
class Automaton:
    """``words`` in ascending order; ``depth``, ``word`` (index of the last word) and ``weight`` of each state in sorted order."""

    words: list[bytes]
    depth: np.ndarray
    word: np.ndarray
    weight: np.ndarray


def sort_states(levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]], words: list[bytes]) -> Automaton:
    """An automaton from its states by depth: the place of the state above, last word and weight, in sorted order each."""
    sizes = [np.ones(len(word), np.int64) for _, word, _ in levels]
    for n in range(len(levels) - 1, 0, -1):
        sizes[n - 1] += np.bincount(levels[n][0], sizes[n], len(sizes[n - 1])).astype(np.int64)
    total = int(sizes[0].sum())
    found = Automaton(words, np.zeros(total, np.int8), np.zeros(total, np.int32), np.zeros(total, np.int64))
    above = np.zeros(0, np.int64)
    for n, (parent, word, weight) in enumerate(levels):
        before = np.cumsum(sizes[n]) - sizes[n]
        if n:  # a state follows the one above it and all that belongs to its earlier siblings
            first = np.ones(len(parent), bool)
            first[1:] = parent[1:] != parent[:-1]
            place = above[parent] + 1 + before - before[np.flatnonzero(first)][np.cumsum(first) - 1]
        else:
            place = before
        found.depth[place], found.word[place], found.weight[place] = n + 1, word, weight
        above = place
    return found


def count_phrases(texts: list[str | None], longest: int) -> Automaton:
    """The automaton of all runs of up to ``longest`` words within the pieces of the texts, A-Z in lower case."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    numbers[MARK]
    tokens: list[int] = [0]
    for text in texts:
        data = (text or "").encode().lower().translate(AS_BREAKS).replace(b"\n", b" . ")
        tokens.extend(map(numbers.__getitem__, data.split()))
        tokens.append(0)
    del numbers[MARK]
    words = sorted(numbers)
    rank = np.full(len(words) + 1, -1, np.int64)
    rank[np.fromiter((numbers[w] for w in words), np.int64, len(words))] = np.arange(len(words))
    row = rank[np.array(tokens, np.int64)]
    at = np.flatnonzero(row >= 0)
    state = row[at]
    levels = [(np.zeros(len(words), np.int64), np.arange(len(words)), np.bincount(state, minlength=len(words)))]
    for n in range(1, longest):
        inside = row[at + n] >= 0 if len(at) else np.zeros(0, bool)  # the row ends with a mark, which ends every run
        at, state = at[inside], state[inside]
        both, state, weight = np.unique(state * len(words) + row[at + n], return_inverse=True, return_counts=True)
        levels.append((*np.divmod(both, max(1, len(words))), weight))
    return sort_states(levels, words)


def states_above(depth: np.ndarray, levels: int) -> np.ndarray:
    """For each depth, the last state of that depth at or before each state."""
    place = np.arange(len(depth))
    return np.array([np.maximum.accumulate(np.where(depth == n, place, 0)) for n in range(1, levels + 1)])


def unite(parts: list[Automaton]) -> Automaton:
    """One automaton with the sum of all weights."""
    words = sorted(set().union(*[part.words for part in parts]))
    number = {word: i for i, word in enumerate(words)}
    depth = np.concatenate([part.depth for part in parts])
    word = np.concatenate([np.array([number[w] for w in part.words], np.int32)[part.word] for part in parts])
    weight = np.concatenate([part.weight for part in parts])
    merged, above, levels = np.zeros(len(depth), np.int64), np.zeros(len(depth), np.int64), []
    for n in range(1, int(depth.max(initial=0)) + 1):
        at = np.flatnonzero(depth == n)
        parent = merged[above[at]] if n > 1 else np.zeros(len(at), np.int64)
        both, place = np.unique(parent * len(words) + word[at], return_inverse=True)
        levels.append((*np.divmod(both, len(words)), np.bincount(place, weight[at]).astype(np.int64)))
        merged[at] = place
        above = np.maximum.accumulate(np.where(depth == n, np.arange(len(depth)), 0))
    return sort_states(levels, words) if levels else Automaton([], depth, word, weight)


def phrases(automaton: Automaton, places: np.ndarray) -> list[tuple[bytes, ...]]:
    """The words of the states at some places."""
    above = states_above(automaton.depth, int(automaton.depth.max(initial=0)))[:, places]
    return [tuple(automaton.words[automaton.word[i]] for i in path[:n])
            for path, n in zip(above.T, automaton.depth[places], strict=True)]


def find(automaton: Automaton, phrase: tuple[bytes, ...], begins: list[np.ndarray]) -> int:
    """Place of the first state that is not before a phrase. ``begins`` has the places of the states of each depth."""
    low, high = 0, len(automaton.depth)
    for n, word in enumerate(phrase):
        own = begins[n]
        first, last = np.searchsorted(own, [low, high])
        rank = bisect_left(automaton.words, word)
        at = first + np.searchsorted(automaton.word[own[first:last]], rank)
        if at == last:
            return high
        if rank == len(automaton.words) or automaton.words[automaton.word[own[at]]] != word:
            return int(own[at])
        low, high = int(own[at]), int(own[at + 1]) if at + 1 < last else high
        if n + 1 < len(phrase):
            low += 1
            if low == high:
                return high
    return low


def cut(automaton: Automaton, bounds: list[tuple[bytes, ...]]) -> list[tuple[int, Automaton]]:
    """The automaton in slices: number of the range and its states, where range i begins at phrase i - 1 of ``bounds``.

    The states above a slice's first one go with it, with weight 0. Empty slices are left out.
    """
    begins = [np.flatnonzero(automaton.depth == n) for n in range(1, int(automaton.depth.max(initial=0)) + 1)]
    edges = [0, *[find(automaton, phrase, begins) for phrase in bounds], len(automaton.depth)]
    found = []
    for i, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if low >= high:
            continue
        path = [own[np.searchsorted(own, low) - 1] for own in begins[: automaton.depth[low] - 1]]
        place = np.concatenate([np.array(path, np.int64), np.arange(low, high)])
        used, word = np.unique(automaton.word[place], return_inverse=True)
        weight = automaton.weight[place]
        weight[: len(path)] = 0
        found.append((i, Automaton([automaton.words[w] for w in used], automaton.depth[place], word, weight)))
    return found


def pack(automaton: Automaton) -> bytes:
    """The automaton as compressed bytes."""
    words = b"\n".join(automaton.words)
    arrays = [automaton.depth.astype(np.int8), *automaton.word.astype("<u4").view(np.uint8).reshape(-1, 4).T]
    most = int(automaton.weight.max(initial=0))
    width = 1 if most < 1 << 8 else 2 if most < 1 << 16 else 8
    arrays += list(automaton.weight.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width])
    data = b"".join([*[np.int64(x).tobytes() for x in (len(words), len(automaton.depth), width)], words,
                     *[np.ascontiguousarray(a).tobytes() for a in arrays]])
    return np.int64(len(data)).tobytes() + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes) -> Automaton:
    """What ``pack`` was given."""
    size = int(np.frombuffer(data, np.int64, 1)[0])
    data = pa.decompress(data[8:], size, "zstd", asbytes=True)
    letters, states, width = map(int, np.frombuffer(data, np.int64, 3))
    planes = np.frombuffer(data, np.uint8, offset=24 + letters).reshape(5 + width, states)
    word = np.ascontiguousarray(planes[1:5].T).view("<i4").ravel()
    weight = sum(planes[5 + i].astype(np.int64) << (8 * i) for i in range(width))
    words = data[24 : 24 + letters].split(b"\n") if states else []
    return Automaton(words, planes[0].astype(np.int8), word, weight)
