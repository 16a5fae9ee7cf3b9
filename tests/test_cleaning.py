"""Cleaning rules on hand-sized inputs built by the tests, including odd rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from civicreq.functions.boroughs import borough_for_zip
from civicreq.functions.timestamps import parse_export_timestamp
from civicreq.operators import reports
from civicreq.operators.cleaning import clean_rows
from civicreq.operators.profile import missing_value_profile, sparse_column_decision
from tests.conftest import table_folder

# Made-up export rows covering the repair, imputation and normalisation rules.
EXPORT_CSV = """Id,Created Date,Closed Date,Resolution Action Updated Date,Status,Complaint Type,Borough,Incident Zip,Location,Park Borough
1,01/01/2016 11:59:00 PM,01/02/2016 12:01:00 AM,01/02/2016 12:01:00 AM,Closed,Noise - Street/Sidewalk,QUEENS,10451,"(40.7, -73.9)",QUEENS
2,03/10/2016 09:00:00 AM,03/08/2016 09:00:00 AM,03/12/2016 09:00:00 AM,Closed,Street Light Condition,Unspecified,10475,,
3,03/10/2016 09:00:00 AM,03/08/2016 09:00:00 AM,03/09/2016 09:00:00 AM,Closed,Highway Condition,Unspecified,11201,,
4,05/01/2016 09:00:00 AM,05/05/2016 09:00:00 AM,05/05/2016 09:00:00 AM,Pending,DEP Street Condition,Unspecified,10280,,
5,03/10/2016 09:00:00 AM,03/08/2016 09:00:00 AM,03/12/2016 09:00:00 AM,Open,STREET SIGN,Unspecified,10301,,
6,06/01/2016 09:00:00 AM,,06/04/2016 09:00:00 AM,Closed,HEATING,BRONX,10451,,
7,06/01/2016 09:00:00 AM,06/04/2016 09:00:00 AM,,Closed,HEATING,BRONX,10451,,
8,06/01/2016 09:00:00 AM,06/04/2016 09:00:00 AM,06/04/2016 09:00:00 AM,Unspecified,HEATING,BRONX,10451,,
9,06/01/2016 09:00:00 AM,06/04/2016 09:00:00 AM,06/04/2016 09:00:00 AM,Closed,HEATING,Unspecified,10281,,
10,06/01/2016 09:00:00 AM,06/04/2016 09:00:00 AM,06/04/2016 09:00:00 AM,Closed,HEATING,Unspecified,11201-1234,,
11,06/01/2016 09:00:00 AM,06/04/2016 09:00:00 AM,06/04/2016 09:00:00 AM,Closed,Taxi Report,N/A,11354,,
12,junk,06/04/2016 09:00:00 AM,06/04/2016 09:00:00 AM,Closed,Ferry Inquiry,Unspecified,11697,,
"""


def T(*args):
    return dt.datetime(*args)


def test_timestamp_parsing_is_strict_and_zone_free(spark):
    # The session zone is America/New_York, where 02:30 on 2016-03-13 does not exist; it must stay 02:30.
    cases = {
        "03/13/2016 02:30:00 AM": T(2016, 3, 13, 2, 30),
        "12/31/2016 12:00:00 AM": T(2016, 12, 31, 0, 0),
        "12/31/2016 12:00:00 PM": T(2016, 12, 31, 12, 0),
        "01/02/2016 03:04:05 PM": T(2016, 1, 2, 15, 4, 5),
        "1/2/2016 3:04:05 PM": None,
        "01/02/2016 03:04:05 pm": None,
        "12/31/2016 00:30:00 AM": None,
        "12/31/2016 13:30:00 PM": None,
        "02/30/2016 01:00:00 AM": None,
        "01/02/2016 03:04:05 PM ": None,
        "junk": None,
        "": None,
        "Unspecified": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.t for r in df.select("s", parse_export_timestamp("s").alias("t")).collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    assert got[None] is None


def test_zip_ranges(spark):
    cases = {
        "10451": "BRONX", " 10475 ": "BRONX", "11201": "BROOKLYN", "10001": "MANHATTAN", "10280": "MANHATTAN",
        "10301": "STATEN ISLAND", "11697": "QUEENS", "10451.0": None, "11201-1234": None, "00000": None,
        "10300": None, "abc": None, "99999999999999999999999": None, "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "z string")
    got = {r.z: r.b for r in df.select("z", borough_for_zip("z").alias("b")).collect()}
    assert got == cases


def test_sparse_threshold(spark):
    rows = [("NA", "", "na"), ("N/A", "Unspecified", "n/a"), (None, "0 Unspecified", " "), ("x", None, "unspecified"), ("y", "x", "0")]
    df = spark.createDataFrame(rows, "at_limit string, over_limit string, lookalikes string")
    decision = {r.column_name: (r.missing_pct, r.dropped) for r in sparse_column_decision(missing_value_profile(df)).collect()}
    assert decision == {"at_limit": (60.0, False), "over_limit": (80.0, True), "lookalikes": (0.0, False)}


def test_empty_input_drops_nothing(spark):
    df = spark.createDataFrame([], "a string, b string")
    decision = sparse_column_decision(missing_value_profile(df)).collect()
    assert {r.column_name: r.dropped for r in decision} == {"a": False, "b": False}


def _cleaned(spark, rows):
    return spark.createDataFrame(rows, "created_date timestamp_ntz, borough string, complaint_type string, status string")


def test_top_five_spills_into_earlier_year(spark):
    counts = {(2017, "a"): 2, (2017, "b"): 1, (2016, "a"): 9, (2016, "c"): 7, (2016, "d"): 5, (2016, "e"): 5}
    rows = [(T(y, 3, 1), "BRONX", t, "Closed") for (y, t), n in counts.items() for _ in range(n)]
    got = [(r.year, r.complaint_type) for r in reports.top_types_by_group(_cleaned(spark, rows)).orderBy("rank").collect()]
    assert got == [(2017, "a"), (2017, "b"), (2016, "a"), (2016, "c"), (2016, "d")]


def test_month_axis_fills_gaps(spark):
    rows = [(T(2016, 1, 5), "BRONX", "Noise Complaint", "Closed")] * 2 + [(T(2016, 3, 5), "QUEENS", "Noise Complaint", "Closed")]
    table = reports.monthly_series_table(_cleaned(spark, rows)).collect()
    assert [r.month for r in table] == list(range(1, 13))
    assert [r.noise for r in table] == [2, 0, 1] + [0] * 9
    assert table[1].label == "February"


def test_results_do_not_depend_on_partitioning(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "service_requests.parquet"))
    a = sorted(tuple(r) for r in reports.yearly_borough_counts(clean_rows(raw)).collect())
    b = sorted(tuple(r) for r in reports.yearly_borough_counts(clean_rows(raw.repartition(7))).collect())
    assert a == b


def test_plans_stay_inside_the_jvm_and_scan_once(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "service_requests.parquet"))
    profile_plan = missing_value_profile(raw)._jdf.queryExecution().executedPlan().toString()
    assert profile_plan.count("FileScan parquet") == 1
    for df in (reports.per_capita(clean_rows(raw)), reports.monthly_series_table(clean_rows(raw)),
               reports.rolling_7day_counts(clean_rows(raw))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_hour_buckets_and_event_time_ignore_the_session_zone(spark):
    # The session zone is America/New_York: 02:30 on 2016-03-13 does not exist there, 01:30 on 2016-11-06 twice.
    from civicreq.functions.timestamps import hour_start, wall_clock_micros

    rows = [(T(2016, 3, 13, 2, 30, 15),), (T(2016, 11, 6, 1, 30),), (T(1970, 1, 1, 0, 0, 1),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = df.select(hour_start("t").alias("h"), wall_clock_micros("t").alias("us")).collect()
    assert [r.h for r in got] == [T(2016, 3, 13, 2), T(2016, 11, 6, 1), T(1970, 1, 1, 0)]
    epoch = dt.datetime(1970, 1, 1)
    assert [r.us for r in got] == [int((r[0] - epoch).total_seconds()) * 1_000_000 for r in rows]
    cube = reports.request_cube(
        spark.createDataFrame([(T(2016, 3, 13, 2, 30), "BRONX", "Noise Complaint", "Closed")],
                              "created_date timestamp_ntz, borough string, complaint_type string, status string")
    )
    assert reports.cyclic_counts(cube, "hour", reports.noise_filter()).collect()[0]["hour"] == 2


def test_report_output_order(spark, data_root):
    raw = spark.read.parquet(os.path.join(table_folder(data_root, "odd"), "service_requests.parquet"))
    cleaned = clean_rows(raw)
    years = [r.year for r in reports.yearly_counts(cleaned).collect()]
    known = [y for y in years if y is not None]
    assert known == sorted(known, reverse=True) and (None not in years or years[-1] is None)
    months = [r.month for r in reports.cyclic_counts(cleaned, "month", reports.noise_filter()).collect()]
    assert [m for m in months if m is not None] == sorted(m for m in months if m is not None)
    by_borough = [(r.borough, r.year) for r in reports.yearly_borough_counts(cleaned).collect()]
    for b in {x for x, _ in by_borough}:
        ys = [y for x, y in by_borough if x == b and y is not None]
        assert ys == sorted(ys, reverse=True)
    dates = [r.date for r in reports.daily_type_counts(cleaned).collect() if r.date is not None]
    assert dates == sorted(dates, reverse=True)


def test_drop_sparse_columns_and_custom_rules(spark):
    from civicreq.operators.cleaning import impute_borough, normalize_categories
    from civicreq.operators.profile import drop_sparse_columns

    rows = [("NA", "a", "Street x", None, "10001"), (None, "b", "Noise y", "QUEENS", "99999"), ("", "c", None, None, "5")]
    df = spark.createDataFrame(rows, "sparse string, dense string, complaint_type string, borough string, incident_zip string")
    assert drop_sparse_columns(df).columns == ["dense", "complaint_type", "borough", "incident_zip"]
    out = normalize_categories(df, rules=(("Street.*", "Road"),))
    assert [r.complaint_type for r in out.collect()] == ["Road", "Noise y", None]
    imputed = impute_borough(df, ranges=(("LOW", 1, 9), ("MANHATTAN", 10001, 10282)))
    assert [r.borough for r in imputed.collect()] == ["MANHATTAN", "QUEENS", "LOW"]
