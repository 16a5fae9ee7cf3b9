"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicreq.llm import (
    byte_bpe,
    chat_transcripts,
    collocations,
    filter_audit,
    fingerprints,
    language_id,
    line_dedup,
    lm_scoring,
    nearest_neighbours,
    similarity_join,
    source_mixing,
    token_counts,
    warc_derivatives,
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model of three quarters of the labelled documents; the rest is held out."""
    documents = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(documents.where(~held_out))
    found = language_id.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the text decoded from them."""
    tokenizer = byte_bpe.read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    encoded = byte_bpe.encode(read(spark, data_dir, "documents").select("doc_id", "text"), tokenizer)
    decoded = byte_bpe.decode(encoded.select("doc_id", "token_ids"), tokenizer)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document, at a similarity of 0.8 over five-word n-grams."""
    return similarity_join.similar_classes(read(spark, data_dir, "documents"))


#: Share of tokens that each domain of documents should have in a training mixture.
DOMAIN_TARGETS = {"good": 0.90, "low": 0.08, "toxic": 0.02}


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id`` and ``domain`` of the labelled documents: toxic, or else of good or low quality."""
    quality = F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "low")
    return read(spark, data_dir, "labels").select("doc_id", F.when(F.col("toxic") == 1, "toxic").otherwise(quality).alias("domain"))


def document_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate at which to use every document so that quality domains meet their target weights."""
    rates = source_mixing.mixing_rates(
        read(spark, data_dir, "documents"), labelled_domains(spark, data_dir), DOMAIN_TARGETS)
    return rates.select("doc_id", "tokens", *[F.col("shares")[i].alias(f"{name}_share") for i, name in enumerate(DOMAIN_TARGETS)], "rate")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of a version whose end is replaced by the next document's beginning."""
    found = fingerprints.compare_with_next(read(spark, data_dir, "documents"))
    text = {name: F.array_join(F.transform(name, F.hex), " ") for name in ("own", "changed")}
    return found.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        text["own"].alias("fingerprint"), text["changed"].alias("edited_fingerprint"), "near_edited", "near_next")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    vocabulary = token_counts.read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(read(spark, data_dir, "documents").select("doc_id", "text"), vocabulary).select("doc_id", "n_tokens")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every document fits the word sequences of all documents."""
    return lm_scoring.score(read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def page_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and plain-text records of every crawled page."""
    responses = warc_derivatives.as_responses(read(spark, data_dir, "pages"), captured="2017-01-31T00:00:00Z", key="page_id")
    return warc_derivatives.derive(responses, "page_id")


def conversation_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of every conversation with its recovered role, in canonical chat format.

    The given roles of a quarter of the conversations are hidden from the model, to show how well it recovers them.
    """
    hidden = F.crc32(F.col("conv_id").cast("string")) % 4 == 2
    return chat_transcripts.recover_turns(read(spark, data_dir, "conversations"), hidden=hidden)


def documents_without_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that at least ten documents have: line counts and a digest of the text that stays."""
    found = line_dedup.drop_frequent_lines(read(spark, data_dir, "documents"), min_documents=10)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in every order, for each language."""
    return filter_audit.audit_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most exclusively."""
    return collocations.find_phrases(read(spark, data_dir, "documents"))
