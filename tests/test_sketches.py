"""Sketches against exact brute-force answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from civicreq.operators.cleaning import clean_rows, read_null_tokens
from civicreq.operators.sketches import heavy_hitters
from civicreq.plans import request_reports as rr
from tests.conftest import table_folder


def test_distinct_addresses_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r.incident_zip: (r.n_rows, r.n_addresses) for r in rr.approx_distinct_addresses_per_zip(spark, data_dir).collect()}
    raw = read_null_tokens(spark.read.parquet(os.path.join(data_dir, "service_requests.parquet"))).where("incident_zip is not null")
    exact = raw.groupBy("incident_zip").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("incident_address").alias("d"))
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        n_rows, est = got[r.incident_zip]
        assert n_rows == r.n
        assert abs(est - r.d) <= 0.05 * r.d, (r.incident_zip, est, r.d)


def test_heavy_hitters_bounds(spark, data_root):
    data_dir = table_folder(data_root, "odd")
    cleaned = clean_rows(spark.read.parquet(os.path.join(data_dir, "service_requests.parquet")))
    got = {r.complaint_type: r.n_est for r in rr.approx_top_complaint_types(spark, data_dir).collect()}
    exact = {r.complaint_type: r.n for r in cleaned.where(F.col("complaint_type").isNotNull())
             .groupBy("complaint_type").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = cleaned.count()
    for t, n in exact.items():
        if n >= 0.01 * total:
            assert t in got, t
        if n < 0.005 * total:
            assert t not in got, t
    for t, est in got.items():
        assert abs(est - exact[t]) <= 0.005 * total


def test_heavy_hitters_skewed_small_counters(spark):
    # One value holds a third of the rows; a tiny counter budget still finds it within the error bound.
    values = [("hot",)] * 3000 + [(f"v{n % 400}",) for n in range(6000)]
    df = spark.createDataFrame(values, "t string").repartition(4)
    got = {r.t: r.n_est for r in heavy_hitters(df, "t", min_share=0.05, max_error_share=0.02).collect()}
    assert set(got) == {"hot"}
    assert 3000 - 0.02 * 9000 <= got["hot"] <= 3000


def test_sampled_profile_close_to_exact(spark, data_root):
    from civicreq.operators.profile import missing_value_profile

    data_dir = os.path.join(data_root, "sf0.1")
    raw = spark.read.parquet(os.path.join(data_dir, "service_requests.parquet"))
    exact = {r.column_name: r.missing_pct for r in missing_value_profile(raw).collect()}
    sampled = rr_sampled(spark, data_dir)
    assert set(sampled) == set(exact)
    for name, (n, pct) in sampled.items():
        assert n >= 20000
        assert abs(pct - exact[name]) <= 1.0, (name, pct, exact[name])


def rr_sampled(spark, data_dir):
    from civicreq.plans.cleaning_jobs import sampled_missing_profile_table

    return {r.column_name: (r.n_sampled, r.missing_pct) for r in sampled_missing_profile_table(spark, data_dir).collect()}


def test_small_tables_are_profiled_whole(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = spark.read.parquet(os.path.join(data_dir, "service_requests.parquet")).count()
    assert {n for n, _ in rr_sampled(spark, data_dir).values()} == {rows}


def test_approx_quantile_ranks(spark, data_root):
    from civicreq.operators.reports import five_boroughs

    data_dir = os.path.join(data_root, "sf0.01")
    cleaned = clean_rows(spark.read.parquet(os.path.join(data_dir, "service_requests.parquet")))
    got = {r.borough: r for r in rr.approx_resolution_days_quantiles(spark, data_dir).collect()}
    values = {}
    for r in five_boroughs(cleaned).where(F.col("time_to_resolve").isNotNull()).select("borough", "time_to_resolve").collect():
        values.setdefault(r.borough, []).append(r.time_to_resolve)
    assert set(got) == set(values)
    for borough, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[borough].n == n
        for q, est in ((0.5, got[borough].p50), (0.9, got[borough].p90)):
            lo = sum(1 for v in vals if v < est)
            hi = sum(1 for v in vals if v <= est)
            # some position holding the estimate lies within 1% of n of the exact rank
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (borough, q, est)
