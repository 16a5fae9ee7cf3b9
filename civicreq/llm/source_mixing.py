"""Rates at which to use documents so that the mixture of their domains meets target weights.

A document may belong to several domains in part. A classifier that learns from a labelled table gives each document its
share in every domain; projected-gradient least squares then finds a rate per document, never negative, for which the
expected tokens of the domains match the targets. Only sums over all documents reach the driver: one per domain and pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicreq.sources.workspace import new_work_dir


def word_list(text: str) -> Column:
    """Lower-case words of a text, runs of letters and digits; none if it is null."""
    found = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_remove(found, "")


def text_features(df: DataFrame, text: str) -> DataFrame:
    """``df`` with ``words`` and three measures of style: upper-case runs and symbols per character, and the share of
    words that are new to the text."""
    size = F.greatest(F.lit(1), F.length(text))
    return df.withColumn("words", word_list(text)).withColumns({
        "capitals": F.coalesce(F.regexp_count(text, F.lit(r"\p{Lu}{2,}")) / size, F.lit(0.0)),
        "symbols": F.coalesce(F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]")) / size, F.lit(0.0)),
        "new_words": F.size(F.array_distinct("words")) / F.greatest(F.lit(1), F.size("words")),
    })


def domain_shares(
    df: DataFrame,
    labelled: DataFrame,
    domains: list[str],
    text: str = "text",
    key: str = "doc_id",
    fit_on: int = 10_000,
    vocabulary: int = 1 << 14,
) -> DataFrame:
    """``key``, ``tokens`` (words) and ``shares`` (a share for each of ``domains``, 1 in all) of every row of ``df``.

    ``labelled`` has ``key`` and ``domain``; the classifier, a logistic regression on word frequencies and style, is fitted on about
    ``fit_on`` of its documents, chosen by a hash of the key. Of each domain it gets at least a tenth of that number, if there are so
    many, with less weight where this is more than the domain's due. It knows the ``vocabulary`` most frequent words that at least five of these documents have. Rows with another or no domain
    are left out. A domain without any document in ``df`` to learn from raises ``ValueError``. Null and empty texts get the shares that no word speaks for.
    """
    known = labelled.where(F.col("domain").isin(domains)).select(
        key, (F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1).cast("double").alias("label"))
    known = known.join(df.select(key), key, "left_semi")
    sizes = {int(r[0]): r[1] for r in known.groupBy("label").count().collect()}
    if missing := [name for i, name in enumerate(domains) if i not in sizes]:
        raise ValueError(f"no labelled document for {', '.join(missing)}")
    rates = {i: min(1.0, max(fit_on / sum(sizes.values()), fit_on / 10 / n)) for i, n in sizes.items()}
    rate = F.element_at(F.array(*[F.lit(rates[i]) for i in range(len(domains))]), F.col("label").cast("int") + 1)
    place = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000
    drawn = known.where(place < rate).withColumn("weight", min(rates.values()) / rate)
    possible = df.where(place < max(rates.values())).select(key, text)
    sample = text_features(possible.join(drawn, key), text).drop(text).persist()
    steps = [
        CountVectorizer(inputCol="words", outputCol="counts", vocabSize=vocabulary, minDF=5),
        Normalizer(inputCol="counts", outputCol="frequencies", p=1.0),
        VectorAssembler(inputCols=["frequencies", "capitals", "symbols", "new_words"], outputCol="features"),
        LogisticRegression(family="multinomial", weightCol="weight", maxIter=40, regParam=1e-3, elasticNetParam=1.0),
    ]
    model = Pipeline(stages=steps).fit(sample)
    sample.unpersist()
    return model.transform(text_features(df.select(key, text), text)).select(
        key, F.size("words").cast("long").alias("tokens"), vector_to_array("probability").alias("shares"))


def fit_rates(
    shares: DataFrame,
    targets: dict[str, float],
    total: float | None = None,
    max_rate: float | None = None,
    tolerance: float = 1e-3,
    max_passes: int = 60,
) -> DataFrame:
    """``shares`` (see ``domain_shares``, in the order of ``targets``) with the column ``rate``.

    The expected tokens of a domain are the sum of rate x tokens x share. They come as close as possible, in least squares,
    to the domain's target weight times ``total``. By default ``total`` is the largest number of tokens for which no domain
    has to be repeated. Every rate starts at 1 and stays between 0 and ``max_rate``. The search ends when no domain is off by
    more than ``tolerance`` of the total, or when another pass no longer changes the sums because the targets are out of
    reach; if neither happens within ``max_passes`` it raises ``RuntimeError``. A table without tokens keeps rate 1.
    """
    weights = np.array(list(targets.values()), float) / sum(targets.values())
    count = len(weights)
    share = [F.col("shares")[k] for k in range(count)]
    tokens = F.col("tokens").cast("double")
    moments = shares.agg(
        *[F.sum(tokens * s) for s in share], *[F.sum(tokens * a * b) for a in share for b in share]).first()
    if not moments[0]:
        return shares.withColumn("rate", F.lit(1.0))
    natural, products = np.array(moments[:count]), np.array(moments[count:]).reshape(count, count)
    wanted = weights * (total or min(n / w for n, w in zip(natural, weights, strict=True) if w > 0))
    # Errors are measured by the inverse of the domains' overlap, so that a full step is never too long.
    metric = np.linalg.pinv(products)
    rate, sums, before = F.lit(1.0), natural, None
    for _ in range(max_passes):
        off = np.abs(sums - wanted).max() / wanted.sum()
        if off <= tolerance or before is not None and np.abs(sums - before).max() <= 1e-2 * tolerance * wanted.sum():
            return shares.withColumn("rate", rate)
        step = metric @ (sums - wanted)
        moved = rate - sum((s * F.lit(float(x)) for s, x in zip(share, step, strict=True)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), moved)
        if max_rate is not None:
            rate = F.least(F.lit(float(max_rate)), rate)
        before, sums = sums, np.array(shares.agg(*[F.sum(tokens * s * rate) for s in share]).first())
    raise RuntimeError(f"rates have not settled after {max_passes} passes; the domains are off by {off:.2%} of the total")


def mixing_rates(
    df: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    text: str = "text",
    key: str = "doc_id",
    total: float | None = None,
    max_rate: float | None = None,
) -> DataFrame:
    """``key``, ``tokens``, ``shares`` and ``rate`` of every row of ``df``; see ``domain_shares`` and ``fit_rates``."""
    folder = new_work_dir(df.sparkSession, "mixing")
    domain_shares(df, labelled, list(targets), text, key).write.parquet(folder)
    return fit_rates(df.sparkSession.read.parquet(folder), targets, total, max_rate)
