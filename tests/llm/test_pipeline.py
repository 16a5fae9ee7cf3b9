"""The corpus pipeline as a whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from civicreq.llm import queries, source_mixing


def test_a_rare_domain_is_learned(spark):
    rows = [(i, f"plain words about number {i % 7}") for i in range(4000)] + [(5000 + i, "rare terms stand here") for i in range(8)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = documents.select("doc_id", F.when(F.col("doc_id") < 5000, "common").otherwise("rare").alias("domain"))
    found = source_mixing.domain_shares(documents, labels, ["common", "rare"], fit_on=400)
    wrong = found.where((F.col("shares")[1] > 0.5) != (F.col("doc_id") >= 5000))
    assert found.count() == len(rows)
    assert wrong.isEmpty()
