"""Report jobs over a data folder: each reads the raw export, cleans it lazily and aggregates.

The cleaning's column profile never changes which rows survive, so reports use the row rules alone
(``clean_rows``); Catalyst then prunes the scan to the handful of columns a report reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicreq.operators import reports, resolution
from civicreq.operators.cleaning import clean_rows, read_null_tokens
from civicreq.sources.tables import read_agencies, read_service_requests


def cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned request rows of a data folder (lazy; no table written)."""
    return clean_rows(read_service_requests(spark, data_dir))


def per_capita_year(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """Requests per resident in each borough for one creation year."""
    return reports.per_capita(cleaned_rows(spark, data_dir), year)


def per_capita_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per resident in each borough over all years."""
    return reports.per_capita(cleaned_rows(spark, data_dir), None)


def yearly_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per creation year in each borough, newest first."""
    return reports.yearly_borough_counts(cleaned_rows(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned requests per status."""
    return reports.status_counts(cleaned_rows(spark, data_dir))


def yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned requests per creation year, newest first."""
    return reports.yearly_counts(cleaned_rows(spark, data_dir))


def monthly_heat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heating requests per month of the year."""
    return reports.cyclic_counts(cleaned_rows(spark, data_dir), "month", reports.heat_filter())


def monthly_noise_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noise requests per month of the year."""
    return reports.cyclic_counts(cleaned_rows(spark, data_dir), "month", reports.noise_filter())


def monthly_street_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street requests (type starting with STREET) per month of the year."""
    return reports.cyclic_counts(cleaned_rows(spark, data_dir), "month", reports.street_prefix_filter())


def hourly_noise_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noise requests per hour of the day."""
    return reports.cyclic_counts(cleaned_rows(spark, data_dir), "hour", reports.noise_filter())


def hourly_street_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street requests (type exactly Street Complaint) per hour of the day."""
    return reports.cyclic_counts(cleaned_rows(spark, data_dir), "hour", reports.street_exact_filter())


def daily_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per creation day and complaint type, newest day first."""
    return reports.daily_type_counts(cleaned_rows(spark, data_dir))


def top_five_types_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough, the five leading (year, type) groups: latest year first, then most requests."""
    return reports.top_types_by_group(cleaned_rows(spark, data_dir), ("borough",), 5)


def top_five_types_by_borough_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough and creation year, the five most frequent types."""
    return reports.top_types_by_group(cleaned_rows(spark, data_dir), ("borough", "year"), 5)


def top_ten_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent complaint types."""
    return reports.top_types(cleaned_rows(spark, data_dir), 10)


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status's percentage of all cleaned requests."""
    return reports.status_share(cleaned_rows(spark, data_dir))


def monthly_series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noise, street and heat counts on a full twelve-month axis."""
    return reports.monthly_series_table(cleaned_rows(spark, data_dir))


def hourly_series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noise and street counts on a full 24-hour axis."""
    return reports.hourly_series_table(cleaned_rows(spark, data_dir))


def borough_year_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per resident for every borough and year 2010-2017."""
    return reports.borough_year_per_capita(cleaned_rows(spark, data_dir))


def monthly_borough_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free monthly counts per borough, 2010-01 to 2017-01."""
    return reports.monthly_borough_series(cleaned_rows(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough and year, the count, the previous year's count and the change in percent."""
    return reports.year_over_year_change(cleaned_rows(spark, data_dir))


def rolling_7day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts per borough with a trailing seven-day total."""
    return reports.rolling_7day_counts(cleaned_rows(spark, data_dir))


def type_share_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each type's share of its borough's requests."""
    return reports.type_share_by_borough(cleaned_rows(spark, data_dir))


def type_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per complaint type and hour of the day."""
    return reports.type_hour_counts(cleaned_rows(spark, data_dir))


def seasonal_index_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each type's month counts relative to its average month."""
    return reports.seasonal_index_by_type(cleaned_rows(spark, data_dir))


def yearly_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of yearly counts per borough over 2010-2016."""
    return reports.yearly_trend_fit(cleaned_rows(spark, data_dir))


def resolution_days_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days-to-resolve statistics per complaint type."""
    return resolution.resolution_days_by_type(cleaned_rows(spark, data_dir))


def resolution_days_by_borough_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and mean days to resolve per borough and year, for Closed requests."""
    return resolution.resolution_days_by_borough_year(cleaned_rows(spark, data_dir))


def approx_resolution_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days to resolve per borough."""
    return resolution.approx_resolution_days_quantiles(cleaned_rows(spark, data_dir))


def agency_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency: name and area from the lookup, request count and closed share."""
    return resolution.agency_status_summary(cleaned_rows(spark, data_dir), read_agencies(spark, data_dir))


def due_date_breach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency, the share of Closed requests closed after their due date."""
    return resolution.due_date_breach_rate(cleaned_rows(spark, data_dir))


def repeat_filings_same_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses filing one complaint type several times on one day."""
    return resolution.repeat_filings_same_address(cleaned_rows(spark, data_dir))


def approx_top_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint types with at least one percent of cleaned requests, found in one bounded-memory pass."""
    from civicreq.operators.sketches import heavy_hitters

    return heavy_hitters(cleaned_rows(spark, data_dir), "complaint_type", min_share=0.01, max_error_share=0.001)


def approx_distinct_addresses_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an estimate of distinct incident addresses per ZIP text."""
    from civicreq.operators.sketches import approx_distinct_per_key

    raw = read_service_requests(spark, data_dir).select("incident_zip", "incident_address")
    return approx_distinct_per_key(read_null_tokens(raw), "incident_zip", "incident_address").withColumnRenamed(
        "n_distinct", "n_addresses"
    )


def agency_resolution_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and mean days to resolve per agency and creation year, for Closed requests."""
    return resolution.agency_resolution_days(cleaned_rows(spark, data_dir))


def channel_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each intake channel among each creation year's cleaned requests."""
    return resolution.channel_share_by_year(cleaned_rows(spark, data_dir))
