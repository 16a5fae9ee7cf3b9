"""Languages of texts, with labelled spans where a text mixes several.

Every word gets a score for each language from its letter trigrams. The script of a word narrows the languages that it
may belong to. The best sequence of labels, with a penalty for each change of language, is then found by Viterbi.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from civicreq.llm.batches import pieces, with_columns
from civicreq.llm.words import Words, find_words

#: Label of a text without any letter.
UNDETERMINED = "und"
#: Trigrams are counted by a hash of this many bits, which bounds the size of a model.
TRIGRAM_BITS = 16
#: First code point of ranges and the script that their letters belong to; 0 is any other script.
SCRIPT_RANGES = [
    (0x0000, 1), (0x0370, 2), (0x0400, 3), (0x0530, 4), (0x0590, 5), (0x0600, 6), (0x0780, 0), (0x0900, 7),
    (0x0980, 8), (0x0A00, 0), (0x0B80, 9), (0x0C00, 10), (0x0C80, 0), (0x0E00, 11), (0x0E80, 0), (0x10A0, 12),
    (0x1100, 13), (0x1200, 14), (0x13A0, 0), (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x3040, 15), (0x3100, 0),
    (0x3400, 16), (0xA000, 0), (0xAC00, 13), (0xD7B0, 0), (0xF900, 16), (0xFB00, 1), (0xFB1D, 5), (0xFB50, 6),
    (0xFE00, 0), (0xFF21, 1), (0xFF66, 15), (0xFFA0, 13), (0xFFDD, 0), (0x20000, 16), (0x32000, 0),
]
SCRIPTS = 17
#: Score that a language gets for a word in a script that it does not use; lower than any real word's.
OUT_OF_SCRIPT = -1e4


@dataclass
class LanguageModel:
    """``languages``: names, most frequent first; ``trigrams``: log probability of each trigram hash per language;
    ``scripts``: whether a language is written in a script."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


def word_trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the trigrams of all words end to end, and where each word's begin.

    A word of n letters has n + 1 trigrams: those ending at each letter and at the character after the word, where
    characters outside the word count as blanks.
    """
    letters = words.letters
    one = np.concatenate([np.zeros(1, np.uint32), letters[:-1]])
    two = np.where(one > 0, np.concatenate([np.zeros(2, np.uint32), letters[:-2]])[: len(letters)], 0)
    used = (letters > 0) | (one > 0)
    hashes = (two * np.uint32(0x85EBCA6B) + one) * np.uint32(0xC2B2AE35) + letters
    hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x27D4EB2F)
    lengths = words.ends - words.starts + 1
    return (hashes >> np.uint32(32 - TRIGRAM_BITS))[used], np.cumsum(lengths) - lengths


def word_scripts(words: Words) -> np.ndarray:
    """Script of each word's first letter."""
    firsts, scripts = np.array(SCRIPT_RANGES).T
    return scripts[np.searchsorted(firsts, words.letters[words.starts], side="right") - 1]


def train(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = 3000
) -> LanguageModel:
    """A model of the languages in ``lang``.

    It learns from about ``per_language`` whole texts of each language, chosen by a hash of ``key``. Rows without a text
    or a language are left out; without any row that is left it raises ``ValueError``.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not sizes:
        raise ValueError("there is no labelled text to learn languages from")
    languages = sorted(sizes, key=lambda name: (-sizes[name], name))
    draw = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, per_language / sizes[name])])
    number = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams: defaultdict[int, np.ndarray] = defaultdict(lambda: np.zeros(1 << TRIGRAM_BITS, np.int64))
        scripts = np.zeros((len(languages), SCRIPTS), np.int64)
        for batch in batches:
            for piece in pieces(batch, text):
                names, texts = piece.column(lang).to_pylist(), piece.column(text).to_pylist()
                for name in set(names):
                    words = find_words([t for t, own in zip(texts, names, strict=True) if own == name], digits=False)
                    hashes, _ = word_trigrams(words)
                    trigrams[number[name]] += np.bincount(hashes, minlength=1 << TRIGRAM_BITS)
                    scripts[number[name]] += np.bincount(word_scripts(words), minlength=SCRIPTS)
        for i, counts in trigrams.items():
            both = np.concatenate([counts, scripts[i]])
            cells = np.flatnonzero(both)
            yield pa.RecordBatch.from_pydict({"language": np.full(len(cells), i), "cell": cells, "n": both[cells]})

    sample = rows.where(draw < share[F.col(lang)]).select(text, lang)
    counted = sample.mapInArrow(count, "language long, cell long, n long").groupBy("language", "cell").agg(F.sum("n"))
    table = np.zeros((len(languages), (1 << TRIGRAM_BITS) + SCRIPTS))
    found = counted.toPandas().to_numpy()
    table[found[:, 0], found[:, 1]] = found[:, 2]
    trigrams, scripts = table[:, :-SCRIPTS] + 0.1, table[:, -SCRIPTS:]
    return LanguageModel(
        languages,
        np.log(trigrams / trigrams.sum(axis=1, keepdims=True)).T.astype(np.float32).copy(),
        (scripts > 0.01 * scripts.sum(axis=1, keepdims=True)).T.copy(),
    )


def score_words(model: LanguageModel, words: Words) -> np.ndarray:
    """Log likelihood of each word in each language; all 0 if no language is written in the word's script."""
    if not len(words.starts):
        return np.zeros((0, len(model.languages)), np.float32)
    hashes, firsts = word_trigrams(words)
    scores = np.add.reduceat(model.trigrams[hashes], firsts, axis=0)
    possible = model.scripts[word_scripts(words)]
    scores[~possible] = OUT_OF_SCRIPT
    scores[~possible.any(axis=1)] = 0
    return scores


def scored_words(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word of the texts: index of its text, where it begins and ends there, and its scores."""
    found, first = [], 0
    for piece in pieces(pa.RecordBatch.from_arrays([texts], ["text"]), "text", limit=1 << 20):
        words = find_words(piece.column(0).to_pylist(), digits=False)
        begins = words.begins[words.text]
        found.append(((words.text + first).astype(np.int32), (words.starts - begins).astype(np.int32),
                      (words.ends - begins).astype(np.int32), score_words(model, words)))
        first += piece.num_rows
    owner, begin, end, scores = (np.concatenate(column) for column in zip(*found, strict=True))
    return owner, begin, end, scores


def best_labels(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Language of each word by Viterbi; ``counts`` has the number of words of each text, all texts end to end.

    One step handles the word at the same place of every text that is long enough. Ties keep the earlier language.
    """
    labels = np.zeros(len(scores), np.int8 if scores.shape[1] < 128 else np.int32)
    order = np.argsort(-counts, kind="stable")
    order = order[counts[order] > 0]
    if not len(order):
        return labels
    firsts, lengths = (np.cumsum(counts) - counts)[order], counts[order]
    # How many texts have a word at each place.
    active = len(order) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
    came_from = np.zeros(scores.shape, labels.dtype)
    own = np.arange(scores.shape[1], dtype=labels.dtype)
    best = scores[firsts].copy()
    for place in range(1, len(active)):
        now, at = best[: active[place]], firsts[: active[place]] + place
        top = now.argmax(axis=1)
        changed = now[np.arange(len(now)), top] - penalty
        change = changed[:, None] > now
        came_from[at] = np.where(change, top[:, None], own)
        best[: len(now)] = np.where(change, changed[:, None], now) + scores[at]
    current = best.argmax(axis=1)
    for place in range(len(active) - 1, -1, -1):
        at = firsts[: active[place]] + place
        labels[at] = current[: len(at)]
        current[: len(at)] = came_from[at, current[: len(at)]]
    return labels


def identify(df: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 12.0) -> DataFrame:
    """``df`` with the columns ``lang_pred``, ``score`` and ``spans``.

    ``spans`` has the runs of words of one language: begin and end in characters and the language. ``lang_pred`` is the
    language with most letters and ``score`` its share of them; a tie goes to the language with more training texts.
    ``penalty`` is what a change of language costs in log likelihood. A text that is null or has no letter is
    ``und`` with score 0 and no span. A text in scripts of which the model knows no language gets the most frequent
    language with score 0. Existing columns with these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    span = StructType([StructField("begin", IntegerType()), StructField("end", IntegerType()),
                       StructField("lang", StringType())])
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()),
              StructField("spans", ArrayType(span))]

    def make():
        model = shared.value
        names = pa.array([*model.languages, UNDETERMINED])

        def compute(texts: pa.Array) -> list[pa.Array]:
            owner, begin, end, scores = scored_words(model, texts)
            counts = np.bincount(owner, minlength=len(texts))
            lettered = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
            labels = best_labels(scores, counts, penalty)
            letters = np.zeros((len(texts), len(model.languages)))
            np.add.at(letters, (owner, labels), (end - begin) * scores.any(axis=1))
            total = np.bincount(owner, end - begin, minlength=len(texts))
            top = np.where(lettered, letters.argmax(axis=1), len(model.languages))
            share = np.where(lettered, letters.max(axis=1) / np.maximum(total, 1), 0.0)
            new = np.ones(len(labels), bool)
            new[1:] = (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(labels))[: len(first)] - 1
            meant = lettered[owner[first]]  # marks alone, as in some emoji, are no word of a language
            first, last = first[meant], last[meant]
            spans = pa.StructArray.from_arrays(
                [pa.array(begin[first]), pa.array(end[last]), names.take(pa.array(labels[first]))],
                names=["begin", "end", "lang"])
            bounds = np.searchsorted(owner[first], np.arange(len(texts) + 1))
            return [names.take(pa.array(top)), pa.array(share),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)]

        return compute

    return with_columns(df, text, fields, make, limit=12 << 20)
