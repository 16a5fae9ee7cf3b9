"""Sparse matrix jobs over coordinate entries ``(entry_seq, tag, i, j, value)``.

An entry belongs to A when its tag is exactly ``A`` and to B otherwise. Entries with a NULL or non-finite value
or a negative index are invalid and ignored. Within a matrix, the entry with the largest ``entry_seq`` for a
cell replaces earlier ones. Absent cells are zero and no dimensions are needed.

The product ``C = A x B`` is an equi-join on the inner index followed by a sum per output cell. Each entry
is joined by its inner index (instead of being copied once per output cell) and the sum is combined map-side. Every inner
index is split into as many parts as the products it makes call for, so one wide row or column cannot pin the join
to a single task.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicreq.operators.joins import SPLIT_KEYS, join_per_key

MATRIX_A = "A"
MATRIX_B = "B"

# Products of one inner index that a task makes before the index is split further.
PRODUCTS_PER_PART = 500_000


def classify_entries(entries: DataFrame) -> DataFrame:
    """``entry_seq, matrix, i, j, value, valid``: matrix assignment and validity of each raw entry."""
    v = F.col("value")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    valid = finite & (F.col("i") >= 0) & (F.col("j") >= 0)
    matrix = F.when(F.col("tag") == MATRIX_A, F.lit(MATRIX_A)).otherwise(F.lit(MATRIX_B))
    return entries.select("entry_seq", matrix.alias("matrix"), "i", "j", "value", F.coalesce(valid, F.lit(False)).alias("valid"))


def latest_cells(entries: DataFrame) -> DataFrame:
    """``matrix, i, j, value, entry_seq, n_entries``: per cell, the valid entry that arrived last.

    ``max_by`` aggregates partially in each task, so a cell repeated many times costs no shuffle volume.
    """
    valid = classify_entries(entries).where("valid")
    return valid.groupBy("matrix", "i", "j").agg(
        F.max_by("value", "entry_seq").alias("value"),
        F.max("entry_seq").alias("entry_seq"),
        F.count(F.lit(1)).alias("n_entries"),
    )


def entry_report(entries: DataFrame) -> DataFrame:
    """``entry_seq, matrix, i, j, value, valid, superseded`` for every raw entry.

    ``superseded`` marks a valid entry overridden by a later valid entry of the same cell. The last sequence
    number per cell is aggregated first and joined back on the cell key.
    """
    classified = classify_entries(entries)
    last = (
        classified.where("valid")
        .groupBy("matrix", "i", "j")
        .agg(F.max("entry_seq").alias("last_seq"))
    )
    joined = join_per_key(classified, last, ["matrix", "i", "j"], "left")
    superseded = F.col("valid") & F.coalesce(F.col("entry_seq") < F.col("last_seq"), F.lit(False))
    return joined.select("entry_seq", "matrix", "i", "j", "value", "valid", superseded.alias("superseded"))


def entry_quality(entries: DataFrame) -> DataFrame:
    """``matrix, outcome, n, n_cells``: entries per matrix by outcome ``invalid``, ``superseded`` or ``used``."""
    report = entry_report(entries)
    outcome = (
        F.when(~F.col("valid"), F.lit("invalid"))
        .when(F.col("superseded"), F.lit("superseded"))
        .otherwise(F.lit("used"))
    )
    return report.groupBy("matrix", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("i", "j").alias("n_cells")
    )


def matrix_cells(entries: DataFrame, matrix: str) -> DataFrame:
    """``i, j, value``: the counted cells of one matrix."""
    return latest_cells(entries).where(F.col("matrix") == matrix).select("i", "j", "value")


def dimensions(entries: DataFrame) -> DataFrame:
    """``matrix, n_rows, n_cols, nnz, n_zero``: shape inferred from the largest indices, and stored cells."""
    return latest_cells(entries).groupBy("matrix").agg(
        (F.max("i") + 1).alias("n_rows"),
        (F.max("j") + 1).alias("n_cols"),
        F.count(F.lit(1)).alias("nnz"),
        F.count_if(F.col("value") == 0).alias("n_zero"),
    )


def parts_per_key(left: DataFrame, right: DataFrame, key: str, products_per_part: int = PRODUCTS_PER_PART) -> DataFrame:
    """``key, parts`` for the keys of both sides: into how many parts the key's products are split.

    A key makes (rows on the left) x (rows on the right) products; a part has about ``products_per_part`` of them, and
    no more parts are made than there are rows on the left.
    """
    n_left = left.groupBy(key).agg(F.count(F.lit(1)).alias("n_left"))
    n_right = right.groupBy(key).agg(F.count(F.lit(1)).alias("n_right"))
    wanted = F.ceil(F.col("n_left").cast("double") * F.col("n_right") / F.lit(products_per_part))
    return n_left.join(n_right, key).select(key, F.least("n_left", wanted).cast("bigint").alias("parts"))


def balanced_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str, products_per_part: int = PRODUCTS_PER_PART
) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` on ``key`` whose work is split evenly, whatever a key's share of it.

    Rows of the left side go to one of their key's parts by a hash of ``spread_by``; rows of the right side go to all of
    them. The result equals the plain join.

    At most ``SPLIT_KEYS`` keys are split, those with the most parts. Only their list is broadcast, so each side is shuffled once.
    """
    parts = parts_per_key(left, right, key, products_per_part).where("parts > 1")
    split = parts.orderBy(F.desc("parts"), key).limit(SPLIT_KEYS)
    into = F.coalesce("parts", F.lit(1).cast("bigint"))
    dealt = join_per_key(left, split, [key], "left", few_keys=True).withColumn("part", F.pmod(F.xxhash64(spread_by), into)).drop("parts")
    copied = join_per_key(right, split, [key], "left", few_keys=True).withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), into - 1)))
    return dealt.join(copied.drop("parts"), [key, "part"]).drop("part")


def partial_products(a: DataFrame, b: DataFrame) -> DataFrame:
    """``i, k, j, product``: every pair ``A[i,k] * B[k,j]`` that the product sums, zero products included."""
    left = a.select(F.col("i"), F.col("j").alias("k"), F.col("value").alias("a_value"))
    right = b.select(F.col("i").alias("k"), F.col("j"), F.col("value").alias("b_value"))
    joined = balanced_join(left, right, "k", spread_by="i")
    return joined.select("i", "k", "j", (F.col("a_value") * F.col("b_value")).alias("product"))


def sum_cells(products: DataFrame) -> DataFrame:
    """``i, j, value``: partial products summed per output cell; zero sums are kept."""
    return products.groupBy("i", "j").agg(F.sum("product").alias("value"))


def matmul(a: DataFrame, b: DataFrame) -> DataFrame:
    """``i, j, value`` of ``A x B`` over coordinate cells; cells without a shared inner index are absent."""
    return sum_cells(partial_products(a, b))


def gram(b: DataFrame) -> DataFrame:
    """``j1, j2, value`` of ``B^T B``: inner products of every pair of B's columns sharing a row."""
    left = b.select(F.col("i").alias("k"), F.col("j").alias("j1"), F.col("value").alias("v1"))
    right = b.select(F.col("i").alias("k"), F.col("j").alias("j2"), F.col("value").alias("v2"))
    joined = balanced_join(left, right, "k", spread_by="j1")
    return joined.groupBy("j1", "j2").agg(F.sum(F.col("v1") * F.col("v2")).alias("value"))


def format_lines(product: DataFrame) -> DataFrame:
    """``line``: ``i j value`` with six decimals; negative zero prints as ``0.000000``."""
    value = F.when(F.col("value") == 0, F.lit(0.0)).otherwise(F.col("value"))
    return product.select(F.format_string("%d %d %.6f", "i", "j", value).alias("line"))


def _normal_matvec(b: DataFrame, v: DataFrame) -> DataFrame:
    """``j, y`` with ``y = B^T (B v)``; rows of ``B`` joined with the vector twice, no matrix formed."""
    u = (
        b.join(v, "j")
        .groupBy("i")
        .agg(F.sum(F.col("value") * F.col("x")).alias("u"))
    )
    return b.join(u, "i").groupBy("j").agg(F.sum(F.col("value") * F.col("u")).alias("y"))


def dominant_singular_value(
    b: DataFrame, rel_tol: float = 1e-12, max_iter: int = 300
) -> tuple[float, int]:
    """Largest singular value of ``B`` by Lanczos iteration on ``B^T B`` with distributed vectors.

    Each pass applies ``B`` and ``B^T`` with two joins and sums; vectors stay DataFrames keyed by column index
    and are checkpointed every pass to cut lineage. Only the tridiagonal coefficients (two numbers per pass)
    reach the driver, where the largest Ritz value is read off. Stops when that value settles to ``rel_tol``
    or the Krylov space is exhausted; ``RuntimeError`` if neither happens within ``max_iter`` passes. Returns ``(sigma, passes)``.
    """
    spark = b.sparkSession
    from civicreq.sources.workspace import checkpoint_root

    checkpoint_root(spark)
    b = b.select("i", "j", "value").checkpoint()
    cols = b.select("j").distinct()
    start = cols.select("j", (F.lit(1.0) + F.pmod(F.xxhash64("j"), F.lit(1000)) / F.lit(1000.0)).alias("x0"))
    norm0 = start.agg(F.sqrt(F.sum(F.col("x0") * F.col("x0")))).first()[0]
    if not norm0:
        return 0.0, 0
    frame = start.select("j", F.lit(0.0).alias("prev"), (F.col("x0") / F.lit(norm0)).alias("x")).checkpoint()
    alphas: list[float] = []
    betas: list[float] = []
    beta_prev = 0.0
    theta_prev = None
    theta = 0.0
    passes = 0
    stable = 0
    for _ in range(max_iter):
        passes += 1
        y = _normal_matvec(b, frame.select("j", "x"))
        step = frame.join(y, "j", "left").select("j", "prev", "x", F.coalesce("y", F.lit(0.0)).alias("y")).checkpoint()
        alpha = step.agg(F.sum(F.col("y") * F.col("x"))).first()[0] or 0.0
        r = F.col("y") - F.lit(alpha) * F.col("x") - F.lit(beta_prev) * F.col("prev")
        resid = step.select("j", "x", r.alias("r")).checkpoint()
        beta = math.sqrt(resid.agg(F.sum(F.col("r") * F.col("r"))).first()[0] or 0.0)
        alphas.append(alpha)
        t = np.diag(alphas) + np.diag(betas, 1) + np.diag(betas, -1)
        theta = float(np.linalg.eigvalsh(t)[-1])
        if beta <= 1e-12 * max(abs(theta), 1.0):
            break
        if theta_prev is not None and abs(theta - theta_prev) <= rel_tol * abs(theta):
            stable += 1
            if stable >= 2:
                break
        else:
            stable = 0
        theta_prev = theta
        betas.append(beta)
        frame = resid.select("j", F.col("x").alias("prev"), (F.col("r") / F.lit(beta)).alias("x"))
        beta_prev = beta
    else:
        raise RuntimeError(f"the singular value has not settled after {max_iter} passes")
    return math.sqrt(max(theta, 0.0)), passes
