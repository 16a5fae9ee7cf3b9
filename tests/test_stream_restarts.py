"""Streams, run with a restart in the middle, end where the batch jobs end."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from civicreq.functions.timestamps import hour_start
from civicreq.operators import changes as ch
from civicreq.operators import matrix as mx
from civicreq.operators.cleaning import clean_rows
from civicreq.operators.reports import five_boroughs
from civicreq.sources.tables import table_path
from civicreq.sources.workspace import new_work_dir
from civicreq.streaming import changes as stream_changes
from civicreq.streaming import matrix as stream_matrix
from civicreq.streaming import requests as stream_requests
from civicreq.streaming.sources import parquet_stream
from tests.conftest import table_folder

CHUNKS = 4


def _run_twice(spark, source, order_col, start) -> str:
    """Stage half the chunks, run ``start(stream, work)``, stage the rest, run again; returns the work folder."""
    work = new_work_dir(spark, "stream")
    schema = spark.read.parquet(source).schema
    df = spark.read.parquet(source)
    cuts = df.approxQuantile(order_col, [n / CHUNKS for n in range(1, CHUNKS)], 0.0)
    bounds = [None, *cuts, None]
    for part in (range(0, CHUNKS // 2), range(CHUNKS // 2, CHUNKS)):
        for n in part:
            lo, hi = bounds[n], bounds[n + 1]
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col(order_col) > F.lit(lo))
            if hi is not None:
                cond = cond & (F.col(order_col) <= F.lit(hi))
            df.where(cond).orderBy(order_col).coalesce(1).write.mode("overwrite").parquet(f"{work}/landing/chunk-{n:05d}")
        stream = parquet_stream(spark, f"{work}/landing/chunk-*", schema, files_per_batch=1)
        query = start(stream, work)
        query.awaitTermination()
    return work


def stream_clean_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    source = table_path(sf_dir, "service_requests")
    work = _run_twice(
        spark, source, "unique_key",
        lambda s, w: stream_requests.start_clean_stream(s, f"{w}/cleaned", f"{w}/checkpoint"),
    )
    out = spark.read.parquet(f"{work}/cleaned")
    extra = ["landmark", "facility_type"]
    return out.select(*[c for c in out.columns if c not in extra], *extra)


def stream_hourly_type_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    source = table_path(sf_dir, "service_requests")
    work = _run_twice(
        spark, source, "unique_key",
        lambda s, w: stream_requests.start_hourly_type_counts(s, f"{w}/hourly", f"{w}/checkpoint"),
    )
    return stream_requests.current_hourly_type_counts(spark, f"{work}/hourly")


def stream_borough_counts_watermark(spark: SparkSession, sf_dir: str) -> DataFrame:
    source = table_path(sf_dir, "service_requests")
    work = _run_twice(
        spark, source, "unique_key",
        lambda s, w: stream_requests.start_daily_borough_counts(s, f"{w}/daily", f"{w}/checkpoint", lateness="2 days"),
    )
    return spark.read.schema("borough string, day date, n bigint").parquet(f"{work}/daily")


def stream_request_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    source = table_path(sf_dir, "request_changes")
    work = _run_twice(
        spark, source, "change_id",
        lambda s, w: stream_changes.start_request_state(s, f"{w}/state", f"{w}/checkpoint"),
    )
    raw = spark.read.parquet(table_path(sf_dir, "service_requests"))
    return stream_changes.current_state_from_table(spark, raw, f"{work}/state")


def stream_matrix_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    source = table_path(sf_dir, "matrix_entries")
    work = _run_twice(
        spark, source, "entry_seq",
        lambda s, w: stream_matrix.start_matrix_product(s, f"{w}/product", f"{w}/checkpoint"),
    )
    return stream_matrix.current_product(spark, f"{work}/product")


def _same(a, b):
    def norm(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))

    assert a.columns == b.columns
    assert norm(a) == norm(b)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return request.param


def _dir(data_root, folder="sf0.001"):
    return table_folder(data_root, folder)


def test_stream_clean_requests(spark, data_root, folder):
    raw = spark.read.parquet(os.path.join(_dir(data_root, folder), "service_requests.parquet"))
    got = stream_clean_requests(spark, _dir(data_root, folder))
    expected = clean_rows(raw)
    _same(got, expected.select(*got.columns))


def test_stream_hourly_type_counts(spark, data_root, folder):
    raw = spark.read.parquet(os.path.join(_dir(data_root, folder), "service_requests.parquet"))
    expected = (
        clean_rows(raw).where(F.col("created_date").isNotNull())
        .groupBy(hour_start("created_date").alias("window_start"), "complaint_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    _same(stream_hourly_type_counts(spark, _dir(data_root, folder)), expected)


def test_stream_request_state(spark, data_root, folder):
    d = _dir(data_root, folder)
    raw = spark.read.parquet(os.path.join(d, "service_requests.parquet"))
    changes = spark.read.parquet(os.path.join(d, "request_changes.parquet"))
    _same(stream_request_state(spark, d), ch.current_state(raw, changes))


def test_stream_matrix_product(spark, data_root, folder):
    entries = spark.read.parquet(os.path.join(_dir(data_root, folder), "matrix_entries.parquet"))
    expected = mx.matmul(mx.matrix_cells(entries, "A"), mx.matrix_cells(entries, "B"))
    _same(stream_matrix_product(spark, _dir(data_root, folder)), expected)


def test_stream_borough_counts_never_exceed_batch_counts(spark, data_root):
    folder = "sf0.001"
    raw = spark.read.parquet(os.path.join(_dir(data_root, folder), "service_requests.parquet"))
    batch = {
        (r.borough, r.day): r.n
        for r in five_boroughs(clean_rows(raw)).where(F.col("created_date").isNotNull())
        .groupBy("borough", F.to_date("created_date").alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    got = stream_borough_counts_watermark(spark, _dir(data_root, folder)).collect()
    assert got
    keys = [(r.borough, r.day) for r in got]
    assert len(keys) == len(set(keys))
    for r in got:
        assert 0 < r.n <= batch[(r.borough, r.day)]
    assert sum(r.n for r in got) >= 0.5 * sum(batch.values())
