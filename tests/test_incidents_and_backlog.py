"""Repeated incidents, alike postal codes, current requests and backlogs against reference SQL and hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from civicreq.operators.backlog import resolution_curve
from civicreq.operators.incidents import nearby_repeats
from civicreq.plans import  report_job
from civicreq.sources.tables import table_path
from civicreq.sources.workspace import new_work_dir
from tests.conftest import table_folder
from tests.oracle import normalise


def test_pairs_across_the_date_line_and_the_pole(spark):
    start = dt.datetime(2016, 1, 1)
    # Made-up positions: 1 and 2 lie on both sides of the date line, 3 and 4 of the pole; 5 is eight days late, 6 has no place.
    rows = [(1, start, "Noise", 0.0, 179.999), (2, start + dt.timedelta(days=7), "Noise", 0.0, -179.999),
            (3, start, "Noise", 89.999, 0.0), (4, start, "Noise", 89.999, 180.0),
            (5, start + dt.timedelta(days=8), "Noise", 0.0, 179.999), (6, start, "Noise", float("nan"), 0.0),
            (1, start, "Noise", 0.0, 179.999)]
    cleaned = spark.createDataFrame(rows, "unique_key bigint, created_date timestamp_ntz, complaint_type string, latitude double, longitude double")
    found = {(r.key_a, r.key_b): round(r.distance_m, 2) for r in nearby_repeats(cleaned).collect()}
    assert found == {(1, 2): 222.39, (2, 5): 222.39, (3, 4): 222.39}


def test_open_requests_slow_an_agency_down(spark):
    # Made-up requests: three closed on the day, four still open after a month, one without any date.
    day = "01/01/2017 10:00:00 AM"
    rows = [("FAST", "Closed", day, day)] * 3 + [("FAST", "Open", day, None)] * 4 + [("FAST", "Open", None, None)]
    current = spark.createDataFrame(rows, "agency string, status string, created_date string, closed_date string").withColumn(
        "resolution_action_updated_date", F.lit(None).cast("string"))
    found = [tuple(r) for r in resolution_curve(current).collect()]
    assert found == [("FAST", 0, 7, 3, pytest.approx(4 / 7), None)]  # the median of the closed ones would be 0 days


def test_annual_reports_equal_those_of_the_raw_route(spark, data_root):
    data_dir = table_folder(data_root, "odd")
    names = [name for name in report_job.COMBINED if name != "per_capita_all_years"]
    raw_route = report_job.run_report_job(
        spark, table_path(data_dir, "service_requests"), new_work_dir(spark, "report-test"), year=2015, names=names)
    expected = report_job.combined_reports(spark, raw_route)
    assert normalise(report_job.annual_reports(spark, data_dir, 2015).collect()) == normalise(expected.collect())
