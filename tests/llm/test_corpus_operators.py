"""Operators that relate documents, vectors or turns to one another, against brute force on small rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from civicreq.llm import chat_transcripts, fingerprints, lm_scoring, nearest_neighbours, similarity_join, source_mixing
from civicreq.llm.components import connected_components
from tests.conftest import table_folder


def made_up_documents():
    """Random words, and copies of some texts with a few words changed; nulls, empty and short texts among them."""
    draw = random.Random(3)
    texts = [" ".join(f"w{draw.randrange(400)}" for _ in range(draw.randrange(3, 90))) for _ in range(60)]
    for text in texts[:12]:
        for _ in range(6):
            words = text.split()
            words[draw.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [None, "", "!?", "one", "One.", "a b c", *texts[5:9]]
    return list(enumerate(texts, 100))


def five_grams(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [256, 4])
def test_similar_classes_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similarity_join, "BLOCK_TEXTS", block)
    rows = made_up_documents()
    sets = {key: five_grams(text) for key, text in rows}
    linked = {a: {b for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    df = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, links int")
    found = {r.doc_id: r for r in similarity_join.similar_classes(df).collect()}
    assert {k: r.links for k, r in found.items()} == {k: len(v) for k, v in linked.items()}
    for key in sets:
        seen, todo = {key}, [key]
        while todo:
            new = linked[todo.pop()] - seen
            seen |= new
            todo += new
        assert found[key].class_id == min(seen)


def test_similar_classes_of_an_empty_table(spark):
    assert similarity_join.similar_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 90), (71, 70)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(51)} | {90: 90, 70: 70, 71: 70}


def test_fingerprints(spark):
    texts = ["", None, "one two", "a b c d e f g h i j k l m n o p", "A b, c d e f g h i j k l m n o p", "x " * 3000]
    df = spark.createDataFrame([(9 - i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(df).collect()}
    ordered = sorted((9 - i, t or "") for i, t in enumerate(texts))
    for i, (key, text) in enumerate(ordered):
        cut = len(text) // 4
        assert rows[key].edited == text[: len(text) - cut] + ordered[(i + 1) % len(ordered)][1][:cut]
        assert rows[key].n_chars == len(text)
    assert rows[6].own == rows[5].own and rows[5].near_next == 1.0
    assert rows[9].own == [] and len(rows[7].own) == 1 and len(rows[4].own) == 1


def test_fingerprints_keep_the_rightmost_smallest_hash_of_each_window(spark):
    draw = random.Random(1)
    text = " ".join(draw.choice("abc") for _ in range(200))
    grams = fingerprints.winnow(F.col("t"), size=3, window=1)
    kept = fingerprints.winnow(F.col("t"), size=3, window=5)
    row = spark.createDataFrame([(text,)], "t string").select(
        fingerprints.positions(grams).alias("every"), fingerprints.positions(kept).alias("kept")).first()
    hashes = [x.hash for x in row.every]
    assert [x.position for x in row.every] == list(range(198))
    expected = {max(range(i, i + 5), key=lambda j: (-hashes[j], j)) for i in range(194)}
    assert {x.position for x in row.kept} == expected


@pytest.mark.parametrize("block", [8 << 20, 100])
def test_scores_equal_a_plain_count(spark, monkeypatch, block):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", block)
    texts = ["the cat sat", "The cat ran", "a dog", "", None, "the the the"]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, pair string")
    chains = [["<s>", *(t or "").lower().split(), "</s>"] for t in texts]
    pairs = [list(zip(c, c[1:], strict=False)) for c in chains]
    total = Counter(p for c in pairs for p in c)
    words = Counter(w for c in chains for w in c)
    every = sum(n for w, n in words.items() if w != "<s>")
    for row in lm_scoring.score(df).collect():
        own, firsts = Counter(pairs[row.doc_id]), Counter(a for a, _ in pairs[row.doc_id])
        expected = sum(
            math.log((total[a, b] - own[a, b]) / (words[a] - firsts[a]) if total[a, b] > own[a, b] else 0.4 * words[b] / every)
            for a, b in pairs[row.doc_id])
        assert row.log_score == pytest.approx(expected)
        assert row.n_words == len(chains[row.doc_id]) - 2


def test_rare_words_score_lower_than_common_ones_in_a_large_vocabulary(spark):
    # 70,000 made-up words that occur once, ten that every text has, and a text of words found nowhere else.
    texts = [" ".join([f"common{i % 10}", *(f"rare{i}x{k}" for k in range(700))]) for i in range(100)]
    texts += ["junk1 junk2 junk3 junk4", "common1 common5 common3 common7"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.log_score for row in lm_scoring.score(df).where("doc_id >= 100").collect()}
    every = sum(len(text.split()) + 1 for text in texts)
    assert found[100] == pytest.approx(4 * math.log(0.4 / every) + math.log(0.4 * len(texts) / every))
    assert found[101] > found[100] + 4


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "BLOCK_VECTORS", 300)
    monkeypatch.setattr(nearest_neighbours, "BLOCK_QUERIES", 20)
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((900, 16)) * draw.uniform(0.5, 2, (900, 1))
    vectors[500:530] = vectors[40]  # repeated rows are ties
    rows = [(i, v.tolist(), "old") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]
    rows += [(1000 + 20 * i, v, "old") for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = {}
    for row in nearest_neighbours.nearest(df, df.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
        assert row.score == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id])
    assert set(found) == set(range(0, 900, 20))
    recall = []
    for query, near in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        recall.append(len(set(near) & set(np.lexsort((np.arange(900), -scores))[:10])) / 10)
    assert np.mean(recall) >= 0.9
    assert [i for i in found[40] if i >= 500][:5] == [500, 501, 502, 503, 504]


def test_windows_are_opened_only_where_queries_need_them(monkeypatch):
    draw = np.random.default_rng(3)
    vectors = np.vstack([draw.standard_normal((300, 8)), np.ones((40, 8))])  # the last ones are equal
    index, queries, opened = nearest_neighbours.CollisionIndex(vectors, 40), vectors[::6], []
    places = index.places
    monkeypatch.setattr(index, "places", lambda at, shift, side: opened.append((len(at), shift)) or places(at, shift, side))
    found = list(index.candidates(queries, 0.6, 90))
    # By definition: the narrowest windows in which at least 90 vectors lie on 24 lines.
    at = (queries / np.linalg.norm(queries, axis=1, keepdims=True)) @ index.lines[:-1]
    projections = np.empty(index.ranks.shape)
    np.put_along_axis(projections, index.ranks.argsort(axis=1), index.sorted, axis=1)
    steps = []
    for x, near in zip(at, found, strict=True):
        inside = [((projections >= (x - 0.4 * 1.15**s)[:, None]) & (projections <= (x + 0.4 * 1.15**s)[:, None])).sum(axis=0) >= 24 for s in range(30)]
        steps.append(next(s for s, chosen in enumerate(inside) if chosen.sum() >= 90))
        assert np.array_equal(near, np.flatnonzero(inside[steps[-1]]))
    assert min(steps) > 1
    assert min(shift for count, shift in opened if count > 1 and shift > 0) >= 0.4 * 1.15 ** (min(steps) - 1)
    assert list(index.candidates(queries[:0], 0.6, 90)) == []


def test_recall_of_nearest_embeddings(spark, data_root):
    table = spark.read.parquet(f"{table_folder(data_root, 'sf0.1')}/embeddings.parquet").where("embedding is not null")
    rows = table.select("vec_id", F.col("embedding").cast("array<double>")).orderBy("vec_id").collect()
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    found = {}
    for row in nearest_neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=20).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    recall = []
    for query, near in found.items():
        scores = vectors @ vectors[ids == query][0]
        scores[ids == query] = -np.inf
        recall.append(len(near & set(ids[np.lexsort((ids, -scores))[:20]])) / 20)
    assert np.mean(recall) >= 0.97


def test_rates_meet_the_targets(spark):
    draw = np.random.default_rng(2)
    shares = draw.dirichlet([1, 0.6, 0.3], 500)
    rows = spark.createDataFrame([(i, 10 + i % 90, s.tolist()) for i, s in enumerate(shares)], "doc_id long, tokens long, shares array<double>")
    rated = source_mixing.fit_rates(rows, {"a": 2.0, "b": 1.0, "c": 1.0}, total=10_000.0)
    sums = rated.agg(*[F.sum(F.col("rate") * F.col("tokens") * F.col("shares")[k]) for k in range(3)], F.min("rate")).first()
    assert sums[:3] == pytest.approx([5000, 2500, 2500], abs=11)
    assert sums[3] >= 0
    assert source_mixing.fit_rates(rows.limit(0), {"a": 1.0, "b": 1.0, "c": 1.0}).count() == 0


def test_domain_shares_tell_held_out_documents_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("toxic = 0").select(
        "doc_id", F.when(F.col("quality") == 1, "good").otherwise("low").alias("domain"))
    held_out = F.col("doc_id") % 4 == 2
    found = source_mixing.domain_shares(documents, labels.where(~held_out), ["good", "low"]).join(labels.where(held_out), "doc_id")
    right = (F.col("shares")[0] > 0.5) == (F.col("domain") == "good")
    assert found.agg(F.avg(right.cast("int"))).first()[0] > 0.95
    with pytest.raises(ValueError):
        source_mixing.domain_shares(documents, labels, ["good", "missing"])


# Made-up chat turns; every third conversation has no role at all.
def made_up_chats():
    rows = []
    for conversation in range(60):
        for turn in range(9):
            role = ("user", "assistant")[turn % 2]
            text = "why is that?" if role == "user" else "because of this.\nAnd that, as a longer answer shows."
            rows.append((conversation, turn, None if conversation % 3 == 0 else role, text))
    return rows


@pytest.mark.parametrize("block", [128, 2])
def test_roles_are_recovered(spark, monkeypatch, block):
    monkeypatch.setattr(chat_transcripts, "BLOCK_TURNS", block)
    rows = [*made_up_chats(), (0, 0, None, "why is that?"), (70, None, None, None),
            (71, 0, None, "User: hello?\nBot: good day\nto you\nHuman: and now?")]
    found = chat_transcripts.recover_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(found) == 540 + 1 + 3
    for row in found:
        if row.conv_id < 60:
            assert row.role == ("user", "assistant")[row.turn % 2]
    inline = sorted((r.part, r.role, r.text) for r in found if r.conv_id == 71)
    assert inline == [(0, "user", "hello?"), (1, "assistant", "good day\nto you"), (2, "user", "and now?")]


def test_hidden_roles_are_recovered(spark, data_root):
    chats = spark.read.parquet(f"{table_folder(data_root, 'sf0.01')}/conversations.parquet")
    found = chat_transcripts.recover_turns(chats, hidden=F.crc32(F.col("conv_id").cast("string")) % 4 == 2).where("hidden")
    assert found.where("marked_role is not null").count() == 0
    total, right = found.agg(F.count("*"), F.count_if(F.col("role") == F.lower("given_role"))).first()
    assert total > 50
    assert right / total >= 0.95


def test_long_conversation_without_turn_numbers(spark, monkeypatch):
    monkeypatch.setattr(chat_transcripts, "BLOCK_TURNS", 16)
    rows = [(1, None, "user", f"made up {i:04}?", "extra") for i in range(1000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    blocks = chat_transcripts.in_blocks(chat_transcripts.utterances(df, "conv_id", "turn", "role", "text", F.lit(False)))
    assert blocks.groupBy("block").count().agg(F.max("count")).first()[0] <= 16
    assert blocks.orderBy("place").select("said").toPandas()["said"].tolist() == [r[3] for r in rows]
    assert chat_transcripts.recover_turns(df).where("role = 'user'").count() == 1000
    assert chat_transcripts.recover_turns(df.limit(0)).count() == 0
