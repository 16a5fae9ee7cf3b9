"""Every cleaning audit and report agrees with its reference SQL, on the standard and the odd tables."""

from __future__ import annotations


import pytest

from civicreq.plans import cleaning_jobs as cj
from civicreq.plans import request_reports as rr
from civicreq.plans import request_reports_sql as sql
from tests.conftest import table_folder
from tests.oracle import assert_same_rows

CASES = [
    (cj.parse_request_timestamps, sql.PARSED_TIMESTAMPS_SQL),
    (cj.resolution_days, sql.RESOLUTION_DAYS_SQL),
    (cj.repaired_close_dates, sql.REPAIRED_CLOSE_DATES_SQL),
    (cj.pending_close_counts, sql.PENDING_CLOSE_COUNTS_SQL),
    (cj.complaint_type_mapping, sql.COMPLAINT_TYPE_MAPPING_SQL),
    (cj.borough_imputation, sql.BOROUGH_IMPUTATION_SQL),
    (cj.unmatched_zip_codes, sql.UNMATCHED_ZIP_CODES_SQL),
    (cj.borough_zip_mismatch, sql.BOROUGH_ZIP_MISMATCH_SQL),
    (cj.cleaning_rejects_table, sql.CLEANING_REJECTS_SQL),
    (cj.missing_value_profile_table, sql.MISSING_VALUE_PROFILE_SQL),
    (cj.sparse_column_decision_table, sql.SPARSE_COLUMN_DECISION_SQL),
    (rr.per_capita_year, sql.PER_CAPITA_2016_SQL),
    (rr.per_capita_all_years, sql.PER_CAPITA_ALL_YEARS_SQL),
    (rr.yearly_borough_counts, sql.YEARLY_BOROUGH_COUNTS_SQL),
    (rr.status_counts, sql.STATUS_COUNTS_SQL),
    (rr.yearly_counts, sql.YEARLY_COUNTS_SQL),
    (rr.monthly_heat_counts, sql.MONTHLY_HEAT_COUNTS_SQL),
    (rr.monthly_noise_counts, sql.MONTHLY_NOISE_COUNTS_SQL),
    (rr.monthly_street_counts, sql.MONTHLY_STREET_COUNTS_SQL),
    (rr.hourly_noise_counts, sql.HOURLY_NOISE_COUNTS_SQL),
    (rr.hourly_street_counts, sql.HOURLY_STREET_COUNTS_SQL),
    (rr.daily_type_counts, sql.DAILY_TYPE_COUNTS_SQL),
    (rr.top_five_types_by_borough, sql.TOP_FIVE_TYPES_BY_BOROUGH_SQL),
    (rr.top_five_types_by_borough_year, sql.TOP_FIVE_TYPES_BY_BOROUGH_YEAR_SQL),
    (rr.top_ten_types, sql.TOP_TEN_TYPES_SQL),
    (rr.status_share, sql.STATUS_SHARE_SQL),
    (rr.monthly_series_table, sql.MONTHLY_SERIES_TABLE_SQL),
    (rr.hourly_series_table, sql.HOURLY_SERIES_TABLE_SQL),
    (rr.borough_year_per_capita, sql.BOROUGH_YEAR_PER_CAPITA_SQL),
    (rr.monthly_borough_series, sql.MONTHLY_BOROUGH_SERIES_SQL),
    (rr.year_over_year_change, sql.YEAR_OVER_YEAR_CHANGE_SQL),
    (rr.rolling_7day_counts, sql.ROLLING_7DAY_COUNTS_SQL),
    (rr.type_share_by_borough, sql.TYPE_SHARE_BY_BOROUGH_SQL),
    (rr.type_hour_counts, sql.TYPE_HOUR_COUNTS_SQL),
    (rr.seasonal_index_by_type, sql.SEASONAL_INDEX_BY_TYPE_SQL),
    (rr.yearly_trend_fit, sql.YEARLY_TREND_FIT_SQL),
    (rr.resolution_days_by_type, sql.RESOLUTION_DAYS_BY_TYPE_SQL),
    (rr.resolution_days_by_borough_year, sql.RESOLUTION_DAYS_BY_BOROUGH_YEAR_SQL),
    (rr.agency_status_summary, sql.AGENCY_STATUS_SUMMARY_SQL),
    (rr.due_date_breach_rate, sql.DUE_DATE_BREACH_RATE_SQL),
    (rr.repeat_filings_same_address, sql.REPEAT_FILINGS_SAME_ADDRESS_SQL),
    (rr.agency_resolution_days, sql.AGENCY_RESOLUTION_DAYS_SQL),
    (rr.channel_share_by_year, sql.CHANNEL_SHARE_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, folder, job, expected_sql):
    data_dir = table_folder(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, expected_sql)
