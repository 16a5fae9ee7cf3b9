"""Words of many texts at once, as numbers.

Texts are laid end to end as one array of code points. A lookup table turns each code point into its lower-case
letter or digit, or into 0 for anything else, so words are the runs of non-zero values.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

CODE_POINTS = 0x110000


@lru_cache(maxsize=2)
def folding_table(digits: bool) -> np.ndarray:
    """For each code point its lower case if it is a letter or mark (or a digit, if ``digits``), else 0."""
    kept = "LMN" if digits else "LM"
    table = np.zeros(CODE_POINTS, np.uint32)
    for code in range(CODE_POINTS):
        char = chr(code)
        if unicodedata.category(char)[0] in kept:
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


@dataclass
class Words:
    """Words of a list of texts. ``letters``: folded code points; ``starts`` and ``ends``: each word's place in them;
    ``text``: index of each word's text; ``begins``: where each text begins in ``letters``."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    begins: np.ndarray


def find_words(texts: list[str | None], digits: bool = True) -> Words:
    """The words of all texts; a null text has none."""
    texts = [t or "" for t in texts]
    codes = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = folding_table(digits)[codes]
    inside = letters != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])[: len(texts)]
    text = np.searchsorted(begins, starts, side="right") - 1
    return Words(letters, starts, ends, text, begins)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly, one to one (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    lengths = words.ends - words.starts
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    letters = words.letters[place + np.repeat(words.starts, lengths)].astype(np.uint64)
    letters = mix(letters + (place.astype(np.uint64) << np.uint64(32)) + np.uint64(0x9E3779B97F4A7C15))
    return mix(np.add.reduceat(letters, first))


def hash_ngrams(words: Words, size: int, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each text, and the index of its text.

    A text with fewer words, but at least one, has a single n-gram of all its words.
    """
    hashes = hash_words(words)
    counts = np.bincount(words.text, minlength=texts)
    firsts = np.cumsum(counts) - counts
    total = np.zeros(len(hashes), np.uint64)
    for k in range(min(size, len(hashes))):
        total[: len(hashes) - k] = total[: len(hashes) - k] * np.uint64(0xD6E8FEB86659FD93) + hashes[k:]
    place = np.arange(len(hashes)) - firsts[words.text]
    whole = place + size <= counts[words.text]
    grams, owner = mix(total[whole]), words.text[whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = []
        for i in short:
            value = np.array([counts[i]], np.uint64)
            for place in range(firsts[i], firsts[i] + counts[i]):
                value = mix(value + hashes[place : place + 1])
            extra.append(value)
        grams = np.concatenate([grams, *extra])
        owner = np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        grams, owner = grams[order], owner[order]
    return grams, owner
