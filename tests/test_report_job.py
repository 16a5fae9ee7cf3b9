"""The whole report job reads one pre-aggregated cube; each report equals its row-level version."""

from __future__ import annotations

import os

from civicreq.operators.cleaning import clean_rows
from civicreq.functions.timestamps import parse_export_timestamp
from civicreq.operators.audits import unmatched_zip_codes
from civicreq.operators.sketches import approx_distinct_per_key
from civicreq.plans.cleaning_jobs import run_cleaning_job
from civicreq.plans.report_job import REPORTS, requests_of_year, run_report_job
from civicreq.sources.workspace import new_work_dir
from tests.oracle import normalise
from tests.conftest import table_folder


def test_cube_reports_equal_row_reports(spark, data_root):
    data_dir = table_folder(data_root, "odd")
    requests = os.path.join(data_dir, "service_requests.parquet")
    written = run_report_job(spark, requests, new_work_dir(spark, "report-test"))
    cleaned = clean_rows(spark.read.parquet(requests))
    assert set(written) == set(REPORTS)
    for name, build in REPORTS.items():
        from_cube = normalise(spark.read.parquet(written[name]).collect())
        from_rows = normalise(build(cleaned).collect())
        assert from_cube == from_rows, name


def test_reports_of_a_year_from_the_cleaned_table(spark, data_root):
    requests = os.path.join(table_folder(data_root, "odd"), "service_requests.parquet")
    out = new_work_dir(spark, "by-year-test")
    for _ in range(2):  # a second run replaces the first
        run = run_cleaning_job(spark, requests, out, partition_by_year=True)
    from_cleaned = run_report_job(spark, run.cleaned_path, new_work_dir(spark, "report-test"), cleaned_input=True, year=2016)
    from_raw = run_report_job(spark, requests, new_work_dir(spark, "report-test"), year=2016)
    for name in REPORTS:
        assert normalise(spark.read.parquet(from_cleaned[name]).collect()) == normalise(spark.read.parquet(from_raw[name]).collect())
    plan = requests_of_year(spark.read.parquet(run.cleaned_path), 2016)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(created_year" in plan


def test_text_that_only_looks_right(spark):
    # Made-up rows: a line break after a date, an empty address, a number too long for a ZIP code.
    rows = spark.createDataFrame([("03/13/2016 02:30:00 AM\n", "1", ""), ("03/13/2016 02:30:00 AM", "1", "x")], "t string, z string, a string")
    assert [r[0] is None for r in rows.select(parse_export_timestamp("t")).collect()] == [True, False]
    assert approx_distinct_per_key(rows, "z", "a").first().n_distinct == 2
    zips = [(None, "9" * 20), ("", "1a"), ("Unspecified", "Unspecified"), (None, ""), (None, None), ("N/A", "")]
    found = unmatched_zip_codes(spark.createDataFrame(zips, "borough string, incident_zip string")).collect()
    assert {r.incident_zip: (r.reason, r.n) for r in found} == {"9" * 20: ("out_of_range", 1), "1a": ("not_integer", 1), None: ("missing", 3)}
