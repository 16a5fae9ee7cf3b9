"""Readers, writers and the command line, each as a round trip in a fresh folder."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile

import numpy as np
import pytest

from civicreq.operators import matrix as mx
from civicreq.sources.matrices import read_matrix_text, write_matrix_text
from civicreq.sources.views import register


def test_matrix_text_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="matrix-text-")
    lines = ["A,0,0,1", " A , 0 , 1 , 2 ", "A,1,0,4", "A,1,1,5", "B,0,0,7", "b,0,1,8", "C,1,0,9", "B,1,1,10",
             "A,0,0,3"]  # the last line replaces A(0,0)
    with open(os.path.join(folder, "entries.txt"), "w") as f:
        f.write("\n".join(lines) + "\n")
    entries = read_matrix_text(spark, folder)
    product = mx.matmul(mx.matrix_cells(entries, "A"), mx.matrix_cells(entries, "B"))
    out = os.path.join(folder, "out")
    write_matrix_text(product, out)
    got = sorted(r.value for r in spark.read.text(out).collect())
    expected = np.array([[3, 2], [4, 5]]) @ np.array([[7, 8], [9, 10]])
    want = sorted(f"{i} {j} {expected[i, j]:.6f}" for i in range(2) for j in range(2))
    assert got == want


def test_malformed_matrix_line_fails(spark):
    folder = tempfile.mkdtemp(prefix="matrix-bad-")
    with open(os.path.join(folder, "entries.txt"), "w") as f:
        f.write("A,0,0,1\nA,zero,0,1\n")
    with pytest.raises(Exception):
        read_matrix_text(spark, folder).collect()


def test_registered_view_answers_sql(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.001", "agencies.parquet"))
    register(df, "agency_lookup")
    assert spark.sql("SELECT COUNT(*) AS n FROM agency_lookup").first().n == df.count()


def test_command_line_clean_job(data_root):
    out = tempfile.mkdtemp(prefix="cli-clean-")
    source = os.path.join(data_root, "sf0.001", "service_requests.parquet")
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    proc = subprocess.run(
        [sys.executable, "-m", "civicreq", "clean", "--input", source, "--output", out, "--by-year", "--rejects"],
        capture_output=True, text=True, env=env, timeout=600,
    )
    assert proc.returncode == 0, proc.stderr[-2000:]
    result = json.loads(proc.stdout.strip().splitlines()[-1])
    assert set(result["dropped"]) == {"landmark", "facility_type"}
    assert os.path.isdir(os.path.join(out, "requests"))
    assert any(name.startswith("created_year=") for name in os.listdir(os.path.join(out, "requests")))
