"""Matrix jobs: reference SQL, brute-force NumPy products and hand-sized edge cases."""

from __future__ import annotations

import os

import numpy as np
import pytest

from pyspark.sql import functions as F
from civicreq.operators import matrix as mx
from civicreq.sources.matrices import read_matrices
from civicreq.plans import matrix_jobs as mj
from civicreq.plans import matrix_jobs_sql as sql
from tests.conftest import table_folder
from tests.oracle import assert_same_rows

CASES = [
    (mj.matrix_product, sql.MATRIX_PRODUCT_SQL),
    (mj.matrix_product_text, sql.MATRIX_PRODUCT_TEXT_SQL),
    (mj.partial_products, sql.PARTIAL_PRODUCTS_SQL),
    (mj.summed_partial_products, sql.SUMMED_PARTIAL_PRODUCTS_SQL),
    (mj.deduplicated_cells, sql.DEDUPLICATED_CELLS_SQL),
    (mj.matrix_entry_report, sql.ENTRY_REPORT_SQL),
    (mj.matrix_entry_quality, sql.ENTRY_QUALITY_SQL),
    (mj.matrix_dimensions, sql.MATRIX_DIMENSIONS_SQL),
    (mj.gram_matrix_b, sql.GRAM_MATRIX_B_SQL),
]


@pytest.mark.parametrize("job,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, folder, job, expected_sql):
    data_dir = table_folder(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, expected_sql)


def _entries(spark, rows):
    return spark.createDataFrame(rows, "entry_seq bigint, tag string, i bigint, j bigint, value double")


def _dense(cells, shape):
    m = np.zeros(shape)
    for i, j, v in cells:
        m[i, j] = v
    return m


def test_dense_product_matches_numpy(spark):
    a = [[1, 2, 3], [4, 5, 6]]
    b = [[7, 8], [9, 10], [11, 12]]
    rows, seq = [], 0
    for tag, m in (("A", a), ("B", b)):
        for i, r in enumerate(m):
            for j, v in enumerate(r):
                seq += 1
                rows.append((seq, tag, i, j, float(v)))
    entries = _entries(spark, rows)
    got = mx.matmul(mx.matrix_cells(entries, "A"), mx.matrix_cells(entries, "B")).collect()
    assert np.array_equal(_dense([(r.i, r.j, r.value) for r in got], (2, 2)), np.array(a) @ np.array(b))
    lines = sorted(r.line for r in mx.format_lines(spark.createDataFrame(got)).collect())
    assert lines[0] == "0 0 58.000000"


def test_sparse_edge_cases(spark):
    # Cells without a shared inner index are absent; later entries replace earlier ones; odd tags are B;
    # invalid values and negative indices are ignored.
    rows = [
        (1, "A", 0, 0, 1.0), (2, "A", 0, 1, 2.0), (3, "A", 1, 1, 3.0),
        (4, "b", 0, 0, 4.0), (5, "C", 1, 0, 5.0),
        (6, "A", 0, 0, 100.0), (7, "A", 0, 0, 1.0),  # cell (0,0) repeated: the last (seq 7) counts
        (8, "A", 2, 5, None), (9, "A", -1, 0, 1.0), (10, "B", 0, 0, float("nan")),
    ]
    entries = _entries(spark, rows)
    got = {(r.i, r.j): r.value for r in mx.matmul(mx.matrix_cells(entries, "A"), mx.matrix_cells(entries, "B")).collect()}
    assert got == {(0, 0): 14.0, (1, 0): 15.0}
    quality = {(r.matrix, r.outcome): r.n for r in mx.entry_quality(entries).collect()}
    assert quality == {("A", "used"): 3, ("A", "superseded"): 2, ("A", "invalid"): 2, ("B", "used"): 2, ("B", "invalid"): 1}


def test_empty_product(spark):
    entries = _entries(spark, [])
    assert mx.matmul(mx.matrix_cells(entries, "A"), mx.matrix_cells(entries, "B")).count() == 0


def test_zero_sums_kept_and_print_positive(spark):
    rows = [(1, "A", 0, 0, 1.0), (2, "A", 0, 1, -1.0), (3, "B", 0, 0, 2.0), (4, "B", 1, 0, 2.0),
            (5, "A", 1, 0, -0.5), (6, "B", 0, 1, 0.0)]
    entries = _entries(spark, rows)
    product = mx.matmul(mx.matrix_cells(entries, "A"), mx.matrix_cells(entries, "B"))
    lines = sorted(r.line for r in mx.format_lines(product).collect())
    assert lines == ["0 0 0.000000", "0 1 0.000000", "1 0 -1.000000", "1 1 0.000000"]


def test_balanced_join_equals_plain_join(spark):
    # One inner index makes over 90% of the products, so it is split into many parts.
    rows = [(n + 1, "A", n, 0, 1.0 + n % 3) for n in range(300)] + [(400 + j, "B", 0, j, 0.5 * j) for j in range(20)]
    rows += [(1000 + n, "A", n, 1 + n % 5, 1.0) for n in range(30)] + [(2000 + k, "B", k, 3, 2.0) for k in range(1, 6)]
    entries = _entries(spark, rows)
    a, b = mx.matrix_cells(entries, "A"), mx.matrix_cells(entries, "B")
    left, right = a.select("i", F.col("j").alias("k"), "value"), b.select(F.col("i").alias("k"), "j", F.col("value").alias("v"))
    parts = {r.k: r.parts for r in mx.parts_per_key(left, right, "k", products_per_part=100).collect()}
    assert parts == {0: 60, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1}
    joined = mx.balanced_join(left, right, "k", "i", products_per_part=100).select("k", "i", "value", "j", "v")
    assert sorted(joined.collect()) == sorted(left.join(right, "k").select("k", "i", "value", "j", "v").collect())
    plain = sorted(tuple(r) for r in mx.matmul(a, b).collect())
    dense = _dense([(r[0], r[1], r[2]) for r in plain], (300, 20))
    am = _dense([(r.i, r.j, r.value) for r in a.collect()], (300, 6))
    bm = _dense([(r.i, r.j, r.value) for r in b.collect()], (6, 20))
    assert np.allclose(dense, am @ bm)


def test_balanced_join_shuffles_each_side_once(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        left = spark.range(900).select((F.col("id") % 9).alias("k"), F.col("id").alias("i"))
        right = spark.range(90).select(F.when(F.col("id") > 5, F.col("id") % 7).alias("k"), F.col("id").alias("j"))
        joined = mx.balanced_join(left, right, "k", "i", products_per_part=100)
        plain = left.join(right, "k")
        assert joined.count() == plain.count() and joined.exceptAll(plain).isEmpty()
        # One for each side, and one for each side's number of rows by key.
        assert joined._jdf.queryExecution().executedPlan().toString().count(" Exchange hashpartitioning") == 4
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_dominant_singular_value_matches_numpy(spark, data_root):
    entries = spark.read.parquet(os.path.join(data_root, "sf0.001", "matrix_entries.parquet"))
    b = mx.matrix_cells(entries, "B")
    cells = b.collect()
    m = _dense([(r.i, r.j, r.value) for r in cells], (max(r.i for r in cells) + 1, max(r.j for r in cells) + 1))
    sigma, passes = mx.dominant_singular_value(b)
    expected = np.linalg.svd(m, compute_uv=False)[0]
    assert abs(sigma - expected) <= 1e-6 * expected
    assert passes >= 1


def test_singular_value_that_has_not_settled_raises(spark, data_root):
    entries = spark.read.parquet(os.path.join(data_root, "sf0.001", "matrix_entries.parquet"))
    with pytest.raises(RuntimeError):
        mx.dominant_singular_value(mx.matrix_cells(entries, "B"), max_iter=2)


def test_later_file_wins_even_if_larger(spark, tmp_path):
    (tmp_path / "part-0").write_text("A,0,0,1\n")
    (tmp_path / "part-1").write_text("A,0,0,2\n" + "".join(f"A,{n},1,1\n" for n in range(5000)))
    a, _ = read_matrices(spark, str(tmp_path))
    assert a.where("i = 0 and j = 0").first().value == 2.0
