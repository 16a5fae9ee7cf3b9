"""Line deduplication, filter audit and phrase mining against plain versions of the same rules, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from civicreq.llm import collocations, filter_audit, line_dedup, phrase_counts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = ["New", "york", "city", "ÉTÉ", "the", "of", "a", "ice-cream", " x", "hall"]


def made_up_texts(count: int, seed: int = 5) -> list[tuple[int, str | None, str | None, str]]:
    """``doc_id, text, lang, source`` with nulls, empty texts, repeated rows, one common line and one very long text."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        lines = [draw.choice(["", " ", ", ", ". "]).join(draw.choices(WORDS, k=draw.randint(0, 12))) for _ in range(draw.randint(1, 6))]
        if i % 3 == 0:
            lines.insert(draw.randint(0, len(lines)), draw.choice(["  All Rights reserved\t", "ALL RIGHTS RESERVED", "all rights reserved\r"]))
        rows.append("\n".join(lines))
    rows[1], rows[2], rows[3], rows[4] = None, "", "\n\n", rows[5]
    rows[6] = " ".join(draw.choices(WORDS, k=60_000)) + "\n all rights reserved"
    return [(7 * i, text, draw.choice(["en", "de", None, ""]), "made up") for i, text in enumerate(rows)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts(150)


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string, lang string, source string").repartition(5)


def line_key(line: str) -> str:
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


@pytest.mark.parametrize("batches", [1, 5])
def test_frequent_lines_go_from_every_document(documents, texts, batches):
    counts = Counter(key for _, text, *_ in texts for key in {line_key(line) for line in (text or "").split("\n")})
    expected = {}
    for key, text, *_ in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not line_key(line) or counts[line_key(line)] < 10]
        expected[key] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    clashing = documents.selectExpr("*", "1 as line", "2 as gone", "3 as content", "4 as id")
    found = line_dedup.drop_frequent_lines(clashing, min_documents=10, batches=batches)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
    assert any(n for *_, n in expected.values())


def test_runs_are_merged_and_leave_out_known_lines(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path), min_documents=3, fan_in=2)
    for _ in range(5):
        runs.add(spark.createDataFrame([(1,), (1,), (1,), (2,)], "line long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    stored = {r["line"]: r["n"] for run in runs.runs() for r in run.collect() if r["line"] == 1}
    assert stored == {1: 3}  # only the first batch stored the frequent line
    assert {r["line"] for r in runs.frequent().collect()} == {1, 2}
    runs.close()


def failed_filters(text: str, earlier: set[str]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
             "D": bool(re.search("[#$%&*|]", text)), "E": text in earlier}
    return {name for name, failed in tests.items() if failed}


def test_filter_audit_equals_filtering_in_every_order(spark, documents, texts):
    labels = [(key, i % 2, (i // 2) % 2) for i, (key, *_) in enumerate(texts) if i % 3]
    of = {key: (good, toxic) for key, good, toxic in labels}
    seen: set[str] = set()
    parts = defaultdict(list)
    for key, text, lang, _ in texts:
        parts[lang or ""].append((failed_filters(text or "", seen), *of.get(key, (0, 0))))
        seen.add(text or "")
    expected = {}
    for part, rows in parts.items():
        shapley, steps = Counter(), {}
        for order in map("".join, permutations("ABCDE")):
            left, gone = rows, []
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                steps[order, step] = (len(left), len(removed), sum(name in r[0] for r in gone), sum(r[0] == {name} for r in rows),
                                      sum(r[1] for r in removed), sum(r[2] for r in removed))
                gone += removed
                shapley[name] += len(removed)
        expected |= {(part, order, step): (*v, shapley[order[step - 1]]) for (order, step), v in steps.items()}
    found = filter_audit.audit_filters(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == expected


def plain_counts(texts, longest: int) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for _, text, lang, _ in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts["und" if lang is None else lang][tuple(words[i : i + size])] += 1
    return counts


def test_phrases_equal_a_plain_count(documents, texts):
    expected = []
    for lang, counts in plain_counts(texts, 4).items():
        frequent = {phrase: n for phrase, n in counts.items() if len(phrase) > 1 and n >= 30}
        inside = {phrase[i:j] for phrase, n in frequent.items() for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)
                  if j - i < len(phrase) and 100 * n >= 80 * counts[phrase[i:j]]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                cuts = [(2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        words = sum(n for phrase, n in counts.items() if len(phrase) == 1)
        expected += [(lang, i, text.decode(), -a, left, rest, words, -score)
                     for i, (score, a, text, left, rest) in enumerate(sorted(scored)[:50], 1)]
    assert expected
    assert sorted(map(tuple, collocations.find_phrases(documents, top=50).collect())) == sorted(expected)


def test_automata_cut_anywhere_unite_to_the_same_counts():
    draw = random.Random(3)
    texts = [(0, " ".join(draw.choices("abcdef.", k=400)), "en", "") for _ in range(6)]
    parts = [phrase_counts.count_phrases([text], 3) for _, text, *_ in texts]
    bounds = sorted({tuple(w.encode() for w in draw.choices(["", "a", "b", "bb", "e", "f", "z"], k=draw.randint(1, 3))) for _ in range(9)})
    ranges = defaultdict(list)
    for part in parts:
        for i, piece in phrase_counts.cut(part, bounds):
            ranges[i].append(phrase_counts.unpack(phrase_counts.pack(piece)))
    found = Counter()
    for i, pieces in ranges.items():
        whole = phrase_counts.unite(pieces)
        places = np.flatnonzero(whole.weight)
        for phrase, n in zip(phrase_counts.phrases(whole, places), whole.weight[places], strict=True):
            assert (i == 0 or bounds[i - 1] <= phrase) and (i == len(bounds) or phrase < bounds[i])
            found[tuple(w.decode() for w in phrase)] += int(n)
    assert found == plain_counts(texts, 3)["en"]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert line_dedup.drop_frequent_lines(none).collect() == []
    assert filter_audit.audit_filters(none, labels).collect() == []
    assert collocations.find_phrases(none).collect() == []
