"""Token counts of a unigram tokenizer, without producing the tokens.

An Aho-Corasick automaton lists every vocabulary piece inside a word. Going through the word once, the best score and the
number of pieces behind it are carried to each position. A task counts each distinct word once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField
from sentencepiece import SentencePieceProcessor

from civicreq.llm.batches import with_columns

#: Stands for a space in the vocabulary and begins every word.
SPACE = "▁"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Distinct words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 600_000


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece file with their log probabilities, most frequent first.

    The file orders its pieces by frequency but need not hold probabilities, so these follow Zipf's law: the piece of rank r
    has a probability in proportion to 1/r. Control and byte pieces are left out.
    """
    model = SentencePieceProcessor(model_file=path)
    usual = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    usual.sort(key=lambda i: -model.get_score(i))
    total = math.log(sum(1 / rank for rank in range(1, len(usual) + 1)))
    return [(model.id_to_piece(i), -math.log(rank) - total) for rank, i in enumerate(usual, 1)]


def word_counter(vocabulary: Iterable[tuple[str, float]], bytes_for_unknown: bool) -> Callable[[str], int]:
    """A function that counts the pieces of a word.

    Of segmentations with equal scores the one whose last piece begins first wins, and so on towards the front. An unknown
    character is as many pieces as it has bytes in UTF-8; without ``bytes_for_unknown`` a run of them is one piece.
    """
    automaton = ahocorasick.Automaton()
    worst = 0.0
    for piece, score in vocabulary:
        automaton.add_word(piece, (len(piece), score))
        worst = min(worst, score)
    automaton.make_automaton()
    unknown = worst - UNKNOWN_PENALTY

    def count(word: str) -> int:
        # Best score, pieces, and whether the last one is unknown, for each end in the word.
        best = [(0.0, 0, False)]
        matches = automaton.iter(word)
        end, match = next(matches, (-1, None))
        for at, char in enumerate(word):
            score, pieces, open_end = -math.inf, 0, False
            single = False
            while end == at:  # the longest match, which begins first, comes first
                length, gain = match
                before = best[at + 1 - length]
                single = single or length == 1
                if before[0] + gain > score:
                    score, pieces, open_end = before[0] + gain, before[1] + 1, False
                end, match = next(matches, (-1, None))
            if not single and best[at][0] + unknown > score:
                before = best[at]
                more = len(char.encode("utf-8", "replace")) if bytes_for_unknown else 1 - before[2]
                score, pieces, open_end = before[0] + unknown, before[1] + more, True
            best.append((score, pieces, open_end))
        return best[-1][1]

    return count


class RememberedCounts(dict):
    """Pieces of each word, counted when a word is first asked for."""

    def __init__(self, count: Callable[[str], int]) -> None:
        self.count = count

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = self.count(SPACE + word)
        return found


def count_tokens(
    df: DataFrame, vocabulary: list[tuple[str, float]], text: str = "text", tokens: str = "n_tokens", bytes_for_unknown: bool = True
) -> DataFrame:
    """``df`` with the number of tokens of each whole text in column ``tokens``; 0 for a null or empty text.

    A text is cut before every space and gets one in front if it has none, as unigram tokenizers with a metaspace do. An
    existing column named like ``tokens`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        counts = RememberedCounts(word_counter(shared.value, bytes_for_unknown))

        def total(text: str | None) -> int:
            if not text:
                return 0
            words = text.replace(SPACE, " ").split(" ")
            return sum(map(counts.__getitem__, words[1:] if words[0] == "" else words))

        return lambda texts: [pa.array(map(total, texts.to_pylist()), pa.int64())]

    return with_columns(df, text, [StructField(tokens, LongType())], make)
