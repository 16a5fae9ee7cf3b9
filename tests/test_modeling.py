"""Model quality on held-out requests and the forecast rule against a brute-force computation."""

from __future__ import annotations

import datetime as dt
import os

from civicreq.operators import modeling
from civicreq.plans import analytics_jobs


def test_model_on_held_out_requests(spark, data_root):
    # Durations are mostly zero with a long tail, so the features explain little: the tuned model must beat
    # the mean baseline in absolute error and stay within 1% of it in squared error on held-out requests.
    metrics = {r.split: r for r in analytics_jobs.resolution_days_model(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert set(metrics) == {"train", "test"}
    test = metrics["test"]
    assert test.n > 0
    assert test.mae < test.baseline_mae
    assert test.rmse <= 1.01 * test.baseline_rmse


def _rows(spark, counts):
    # Made-up cleaned rows: one request per unit of count, created mid-month.
    rows, key = [], 0
    for (borough, ctype, year, month), n in counts.items():
        for _ in range(n):
            key += 1
            rows.append((key, dt.datetime(year, month, 15, 10), borough, ctype))
    return spark.createDataFrame(rows, "unique_key bigint, created_date timestamp_ntz, borough string, complaint_type string")


def test_forecast_rule_matches_hand_computation(spark):
    counts = {("BRONX", "Heat", 2015, m): m for m in range(1, 13)}
    counts.update({("BRONX", "Heat", 2016, 1): 4, ("BRONX", "Heat", 2016, 2): 5})
    counts.update({("QUEENS", "Noise", 2015, 6): 2})  # a short series; QUEENS has gap months filled with 0
    out = {(r.borough, r.complaint_type): r for r in modeling.complaint_volume_forecast(_rows(spark, counts)).collect()}
    heat = out[("BRONX", "Heat")]
    assert heat.month_start == dt.date(2016, 3, 1)
    # level = mean(12, 4, 5) = 7; the same month a year earlier (2015-03) had 3
    assert abs(heat.forecast_n - (0.5 * 7 + 0.5 * 3)) < 1e-9
    assert heat.last_n == 5
    noise = out[("QUEENS", "Noise")]
    assert noise.last_n == 0 and noise.month_start == dt.date(2016, 3, 1)


def test_model_finds_a_planted_signal(spark):
    # Made-up requests: noise takes 2 days, water 20, and every other one a day more.
    rows = [(key, dt.datetime(2016, 1 + key % 12, 1 + key % 28, key % 24), "BRONX", ("Noise", "Water")[key % 2], "A",
             (2, 20)[key % 2] + key // 2 % 2) for key in range(2000)]
    cleaned = spark.createDataFrame(rows, "unique_key bigint, created_date timestamp_ntz, borough string, complaint_type string, "
                                          "agency string, time_to_resolve int")
    features = modeling.resolution_features(cleaned).cache()
    metrics = {r.split: r for r in modeling.evaluate_resolution_model(modeling.fit_resolution_model(features), features).collect()}
    assert metrics["test"].r2 > 0.95


def test_forecast_beats_repeating_the_last_month(spark, data_root):
    rows = analytics_jobs.complaint_volume_forecast(spark, os.path.join(data_root, "sf0.01")).collect()
    assert sum(r.backtest_mae for r in rows) < sum(r.naive_mae for r in rows)
