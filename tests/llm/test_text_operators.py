"""Operators that compute something for each text: tokens, token counts, languages and records of web pages."""

from __future__ import annotations

import gzip
import json
import os
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from civicreq.llm import byte_bpe, language_id, token_counts, warc_derivatives

# Made up for the tests: spaces, contractions, added tokens, rare scripts, a very long text and repeats.
ODD_TEXTS = [
    None, "", " ", "a", "aaaaaaa", "it's  they'll\n\n x ", "<|endoftext|> a<|endoftext|>", "naïve ½²③ 漢字かな 👍🏽", "\x00 \x1c\u0085b",
    "▁a ▁ b", "ß" * 300, "the cat " * 5000, "same text", "same text",
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "old", "old") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, n_tokens string")


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_the_tokenizers_library(odd):
    path = tokenizer_path("byte_bpe_50k.json")
    content, library = byte_bpe.read_tokenizer(path), Tokenizer.from_file(path)
    encoded = byte_bpe.encode(odd, content)
    assert sorted(encoded.columns) == ["doc_id", "n_tokens", "text", "token_ids"]
    for row in byte_bpe.decode(encoded, content, text="back").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.back == library.decode(ids, skip_special_tokens=False) == (row.text or "")


def test_decoding_null_ids_and_broken_characters(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [222])], "id int, token_ids array<int>")
    decoded = byte_bpe.decode(rows, byte_bpe.read_tokenizer(tokenizer_path("byte_bpe_50k.json")))
    assert {r.id: r.text for r in decoded.collect()} == {1: "", 2: "", 3: "�"}


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        byte_bpe.Vocabulary(byte_bpe.read_tokenizer(tokenizer_path("word_bpe_49k.json")))


def test_token_counts_equal_a_unigram_tokenizer(odd):
    pieces = token_counts.read_vocabulary(tokenizer_path("piece_bpe_32k.model"))
    known = {piece for piece, _ in pieces}
    worst = min(score for _, score in pieces)
    all_bytes = [(f"<0x{b:02X}>", worst) for b in range(256)]
    library = Tokenizer(models.Unigram([*pieces, ("<unk>", worst), *all_bytes], unk_id=len(pieces), byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    library.decoder = decoders.Metaspace()
    assert "<unk>" not in known
    for row in token_counts.count_tokens(odd, pieces).collect():
        assert row.n_tokens == len(library.encode(row.text or "").ids), row.text


def test_equal_scores_and_unknown_runs():
    vocabulary = [("▁a", -1.0), ("b", -1.0), ("▁ab", -2.0), ("▁", -3.0)]
    assert token_counts.word_counter(vocabulary, True)("▁ab") == 1
    assert token_counts.word_counter(vocabulary, True)("▁aéé") == 5
    assert token_counts.word_counter(vocabulary, False)("▁aéé") == 2


# Made-up sentences in two languages and an unknown script.
ENGLISH, GERMAN = "the house and the garden of the other man ", "der Hund und das Haus sind nicht weit von der Stadt "


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, ENGLISH * 3, "en") for i in range(9)] + [(9 + i, GERMAN * 3, "de") for i in range(8)] + [(99, None, "en"), (98, "x", None)]
    return language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_languages_and_spans(spark, model):
    texts = [ENGLISH, GERMAN.upper(), ENGLISH * 2 + GERMAN, None, "", "123 !!", "漢字", ENGLISH * 20000, "\u2764\ufe0f 100"]
    rows = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    found = {r.doc_id: r for r in language_id.identify(rows, model).collect()}
    assert [found[i].lang_pred for i in range(9)] == ["en", "de", "en", "und", "und", "und", "en", "en", "und"]
    assert [found[i].score for i in (0, 3, 4, 5, 6, 7, 8)] == [1, 0, 0, 0, 0, 1, 0]
    assert found[8].spans == []
    mixed = [(s.lang, texts[2][s.begin : s.end]) for s in found[2].spans]
    assert mixed == [("en", (ENGLISH * 2).strip()), ("de", GERMAN.strip())]


def test_held_out_languages(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("lang is not null")
    held_out = F.col("doc_id") % 4 == 2
    found = language_id.identify(documents.where(held_out), language_id.train(documents.where(~held_out)))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_no_labels_raise(spark):
    with pytest.raises(ValueError):
        language_id.train(spark.createDataFrame([], "doc_id long, text string, lang string"))


PAGE = """<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- <a href="/no">no</a> -->
<h1>One</h1><p>two <b>thr</b>ee<br>four &lt;5<a class="x" href='/next?a=1&amp;b=2'>on</a></p><script>var a = "<p>";"""  # made up


def test_derived_records(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://x.org/a/b", PAGE, "old"), (2, None, None, "old")], "id long, url string, html string, date string")
    responses = warc_derivatives.as_responses(pages, captured="2017-01-31T00:00:00Z", key="id")
    records = warc_derivatives.derive(responses, "id")
    found = {(r.id, r.warc_type): r for r in records.collect()}
    assert len(found) == 4
    about, text = found[1, "metadata"], found[1, "conversion"]
    assert text.block == "A & B\nOne\ntwo three\nfour <5on"
    assert json.loads(about.block)["links"] == ["http://x.org/next?a=1&b=2"]
    assert json.loads(about.block)["title"] == "A & B"
    assert about.refers_to == text.refers_to == responses.where("id = 1").first().record_id
    assert text.payload_digest == warc_derivatives.digest(PAGE.encode())
    assert found[2, "conversion"].block == ""

    warc_derivatives.write_warc(records.coalesce(1), str(tmp_path / "warc"))
    content = b"".join(gzip.decompress(p.read_bytes()) for p in Path(tmp_path / "warc").glob("part*"))
    seen = 0
    while content:
        head, _, rest = content.partition(b"\r\n\r\n")
        size = int(dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])["Content-Length"])
        assert rest[size : size + 4] == b"\r\n\r\n"
        content, seen = rest[size + 4 :], seen + 1
    assert seen == 4


def test_equal_pages_have_records_of_their_own(spark):
    pages = spark.createDataFrame([(i, "http://x.org", PAGE) for i in range(3)], "id long, url string, html string")
    records = warc_derivatives.derive(warc_derivatives.as_responses(pages, captured="2017-01-31T00:00:00Z", key="id"), "id")
    assert records.select("record_id").distinct().count() == 6
    assert warc_derivatives.derive(warc_derivatives.as_responses(pages.limit(0), "2017-01-31T00:00:00Z", "id"), "id").count() == 0


@pytest.mark.parametrize("tag", ["<a ", "<a href=", "<a href=' ", "<script ", "</script", "<title ", "<p ", "<!-", "<!--", "< ", "&"])
def test_long_pages_of_open_tags_take_little_time(tag):
    page = tag * (1_000_000 // len(tag))  # made up
    started = time.process_time()
    warc_derivatives.page_text(page)
    warc_derivatives.page_links(page, "http://x.org")
    warc_derivatives.TITLE.search(page)
    assert time.process_time() - started < 5


def test_links_of_unusual_tags():
    page = """<A title=x HREF = 'a>b'>1</a><a name="n">2</a><a data-href="no" href=c>3</a><a href="d" """  # made up
    assert warc_derivatives.page_links(page, "http://x.org/") == ["http://x.org/a>b", "http://x.org/c", "http://x.org/d"]
    assert warc_derivatives.page_text("seen<br <b>more</b> <i never closed") == "seen\nmore"
