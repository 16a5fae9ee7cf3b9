"""What each of several document filters removes, alone, after others and in every order.

Each filter stores the ids of the documents that fail it. Documents that fail the same filters are then counted as one group,
so that the semi and anti joins which follow every order step by step handle a few dozen rows for each part of the corpus.
"""

from __future__ import annotations

import hashlib
import re
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructField

from civicreq.llm.batches import with_columns
from civicreq.sources.workspace import new_work_dir

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = re.compile(rb"[#$%&*|]")

#: A document fails a filter if its condition holds for the columns of ``measure``.
CONDITIONS: dict[str, Column | str] = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "has_symbol",
}
#: The filter that a document fails if an earlier one has the same text.
REPEATED = "E"


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with counts of words, distinct words, capitals A-Z and characters, ``has_symbol`` and a digest of the text.

    Words are separated by ASCII white space and compare as they are written. A null text counts as an empty one.
    """

    def make():
        def compute(texts: pa.Array) -> list[pa.Array]:
            found = []
            for text in texts.to_pylist():
                data = (text or "").encode()
                words = data.split()
                found.append((
                    len(words), len(set(words)), len(data) - len(data.translate(None, CAPITALS)), len(text or ""),
                    SYMBOLS.search(data) is not None, hashlib.blake2b(data, digest_size=16).digest()))
            columns = zip(*found, strict=True) if found else [()] * len(fields)
            return [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.bool_(), pa.binary()], strict=True)]

        return compute

    fields = [*[StructField(name, LongType()) for name in ("n_words", "n_distinct", "n_capitals", "n_chars")],
              StructField("has_symbol", BooleanType()), StructField("digest", BinaryType())]
    return with_columns(df, text, fields, make)


def repeated_ids(measured: DataFrame) -> DataFrame:
    """``id`` of every document whose text a smaller id has too."""
    first = measured.groupBy("digest").agg(F.min("id").alias("id")).select("id")
    return measured.select("id").join(first, "id", "left_anti")


def count_alike(documents: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """``part, fails, n, good, toxic``: documents of each part that fail exactly the filters named in ``fails``.

    ``documents`` has ``id, part, good, toxic``; ``failing`` has a table of distinct ids for each filter.
    """
    marked = documents
    for name, ids in failing.items():
        marked = marked.join(ids.select("id", F.lit(name).alias(f"fails_{name}")), "id", "left")
    fails = F.concat_ws("", *[f"fails_{name}" for name in failing])
    return marked.groupBy("part", fails.alias("fails")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))


def audit_orders(alike: DataFrame, names: str) -> DataFrame:
    """The result of every order of the filters, step by step, for each part; see ``audit_filters``."""
    letters = F.split(F.lit(" ".join(map("".join, permutations(names)))), " ")
    parts = alike.groupBy("part").agg(F.sum("n").alias("total"))
    steps = parts.select("part", "total", F.explode(letters).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(names)))).alias("step"))
    steps = steps.withColumns({"filter": F.expr("substring(filter_order, step, 1)"),
                               "earlier": F.expr("substring(filter_order, 1, step - 1)")})
    # The groups of documents that fail each filter.
    relation = alike.where("fails <> ''").select("*", F.explode(F.split("fails", "")).alias("filter"))
    place = ["part", "filter_order", "step", "fails"]
    failing = steps.join(relation, ["part", "filter"])
    gone = steps.where("step > 1").select("part", "filter_order", "step", F.explode(F.split("earlier", "")).alias("filter")).join(
        relation, ["part", "filter"]).select(place)
    removed = failing.join(gone, place, "left_anti").groupBy("part", "filter_order", "step").agg(
        F.sum("n").alias("removed"), F.sum("good").alias("good_lost"), F.sum("toxic").alias("toxic_lost"))
    redundant = failing.join(gone, place, "left_semi").groupBy("part", "filter_order", "step").agg(F.sum("n").alias("redundant"))
    alone = relation.where("fails = filter").select("part", "filter", F.col("n").alias("unique_fails"))
    counts = ["removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    found = steps.join(removed, ["part", "filter_order", "step"], "left").join(
        redundant, ["part", "filter_order", "step"], "left").join(alone, ["part", "filter"], "left").fillna(0, counts)
    return found.selectExpr(
        "part", "filter_order", "step",
        "total - sum(removed) over (partition by part, filter_order order by step) as kept", *counts,
        "sum(removed) over (partition by part, filter) as shapley")


def audit_filters(
    df: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", part: str = "lang",
    conditions: dict[str, Column | str] | None = None,
) -> DataFrame:
    """``part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley``.

    One row for each part of ``df`` (a null part is the empty one), each order of the filters and each step of it. ``removed``
    documents fail the step's filter and passed all earlier ones; ``redundant`` ones fail it but had gone before;
    ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` are removed documents with ``quality`` or ``toxic`` 1
    in ``labels``. ``shapley`` is what the filter removes in all orders together. ``conditions`` names one-letter filters and when
    a measured document fails them; the filter for repeated texts comes last. Keys are distinct whole numbers. An empty table
    gives no rows.
    """
    conditions = CONDITIONS if conditions is None else conditions
    folder = new_work_dir(df.sparkSession, "filter-audit")
    rows = df.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                     F.col(text).alias("content"))
    measure(rows, "content").drop("content").write.parquet(f"{folder}/measured")
    measured = df.sparkSession.read.parquet(f"{folder}/measured")
    failing = {name: measured.where(condition).select("id") for name, condition in conditions.items()}
    failing[REPEATED] = repeated_ids(measured)
    for name, ids in failing.items():
        ids.write.parquet(f"{folder}/fails-{name}")
        failing[name] = df.sparkSession.read.parquet(f"{folder}/fails-{name}")
    flags = labels.select(F.col(key).cast("long").alias("id"), (F.col("quality") == 1).cast("int").alias("good"),
                          (F.col("toxic") == 1).cast("int").alias("toxic"))
    documents = measured.select("id", "part").join(flags, "id", "left").fillna(0, ["good", "toxic"])
    count_alike(documents, failing).write.parquet(f"{folder}/alike")
    return audit_orders(df.sparkSession.read.parquet(f"{folder}/alike"), "".join(failing))
