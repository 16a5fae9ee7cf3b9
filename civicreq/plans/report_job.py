"""The whole report job: every count report of the request analysis in one run.

The cleaned rows are scanned once into the request cube (counts per borough, creation hour, type and
status), which is written to the output folder. Every report then reads the cube, not the requests, and is
written next to it. The count reports can be read back as one long table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicreq.operators import reports as rp
from civicreq.operators.cleaning import clean_rows
from civicreq.plans.cleaning_jobs import run_cleaning_job
from civicreq.sources.tables import table_path
from civicreq.sources.workspace import new_work_dir

# Report name -> function of the cube (or of cleaned rows) producing it.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "per_capita_year": lambda c: rp.per_capita(c, 2016),
    "per_capita_all_years": lambda c: rp.per_capita(c, None),
    "borough_year_per_capita": rp.borough_year_per_capita,
    "yearly_borough_counts": rp.yearly_borough_counts,
    "top_five_types_by_borough": lambda c: rp.top_types_by_group(c, ("borough",), 5),
    "top_five_types_by_borough_year": lambda c: rp.top_types_by_group(c, ("borough", "year"), 5),
    "status_counts": rp.status_counts,
    "status_share": rp.status_share,
    "yearly_counts": rp.yearly_counts,
    "top_ten_types": lambda c: rp.top_types(c, 10),
    "monthly_heat_counts": lambda c: rp.cyclic_counts(c, "month", rp.heat_filter()),
    "monthly_noise_counts": lambda c: rp.cyclic_counts(c, "month", rp.noise_filter()),
    "monthly_street_counts": lambda c: rp.cyclic_counts(c, "month", rp.street_prefix_filter()),
    "monthly_series_table": rp.monthly_series_table,
    "hourly_noise_counts": lambda c: rp.cyclic_counts(c, "hour", rp.noise_filter()),
    "hourly_street_counts": lambda c: rp.cyclic_counts(c, "hour", rp.street_exact_filter()),
    "hourly_series_table": rp.hourly_series_table,
    "daily_type_counts": rp.daily_type_counts,
    "monthly_borough_series": rp.monthly_borough_series,
    "year_over_year_change": rp.year_over_year_change,
    "yearly_trend_fit": rp.yearly_trend_fit,
    "rolling_7day_counts": rp.rolling_7day_counts,
    "type_share_by_borough": rp.type_share_by_borough,
    "type_hour_counts": rp.type_hour_counts,
    "seasonal_index_by_type": rp.seasonal_index_by_type,
}

# Reports that make up the long table, and its columns after the report's name.
COMBINED: tuple[str, ...] = (
    "per_capita_year", "per_capita_all_years", "yearly_borough_counts", "yearly_counts", "top_five_types_by_borough",
    "top_five_types_by_borough_year", "top_ten_types", "status_counts", "status_share", "monthly_heat_counts",
    "monthly_noise_counts", "monthly_street_counts", "hourly_noise_counts", "hourly_street_counts",
)
COMBINED_COLUMNS: dict[str, str] = {
    "borough": "string", "year": "int", "month": "int", "hour": "int", "status": "string", "complaint_type": "string",
    "rank": "int", "n": "bigint", "value": "double",
}


def requests_of_year(cleaned: DataFrame, year: int) -> DataFrame:
    """Cleaned rows created in ``year``; a table laid out by ``created_year`` is read in that year's folder only."""
    rows = cleaned.where(rp.year_range(year))
    return rows.where(F.col("created_year") == year) if "created_year" in cleaned.columns else rows


def run_report_job(
    spark: SparkSession,
    requests_path: str,
    output_path: str,
    parallel_jobs: int = 4,
    cleaned_input: bool = False,
    year: int | None = None,
    names: Iterable[str] = tuple(REPORTS),
) -> dict[str, str]:
    """Clean the export at ``requests_path``, build the request cube and write the reports.

    With ``cleaned_input`` the path holds a table that the cleaning job wrote, by year or not, and nothing is parsed or
    cleaned again. With ``year`` the reports cover the requests created in that year. ``names`` selects the reports.

    Returns report name -> written path. The cube is written once (``<output>/cube``) and read back, which
    also cuts the lineage of the cleaning so a lost executor recomputes only the cube's files. The reports are
    independent small jobs over the cube; up to ``parallel_jobs`` of them are submitted at once from driver
    threads so their tasks share the cluster instead of queueing one job at a time.
    """
    requests = spark.read.parquet(requests_path)
    cleaned = requests if cleaned_input else clean_rows(requests)
    if year is not None:
        cleaned = requests_of_year(cleaned, year)
    cube_path = f"{output_path}/cube"
    rp.request_cube(cleaned).write.mode("overwrite").parquet(cube_path)
    cube = spark.read.parquet(cube_path)
    reports = {name: REPORTS[name] for name in names}
    if year is not None and "per_capita_year" in reports:
        reports["per_capita_year"] = lambda c: rp.per_capita(c, year)

    def write(item: tuple[str, Callable[[DataFrame], DataFrame]]) -> tuple[str, str]:
        name, build = item
        path = f"{output_path}/{name}"
        build(cube).write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        return dict(pool.map(write, reports.items()))


def combined_reports(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """The written count reports as one long table: name, key columns, ``n`` and, for rates and shares, ``value``."""
    parts = []
    for name in [name for name in COMBINED if name in written]:
        rows = spark.read.parquet(written[name]).withColumnsRenamed({"per_citizen": "value", "pct": "value"})
        parts.append(rows.select(F.lit(name).alias("report"), *[
            (F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in COMBINED_COLUMNS.items()]))
    return reduce(DataFrame.unionByName, parts)


def complaint_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole report job on a data folder; returns its count reports as one long table."""
    written = run_report_job(spark, table_path(data_dir, "service_requests"), new_work_dir(spark, "reports"))
    return combined_reports(spark, written)


def annual_reports(spark: SparkSession, data_dir: str, year: int = 2016) -> DataFrame:
    """The count reports of one creation year, from the cleaned table laid out by year."""
    cleaned = run_cleaning_job(
        spark, table_path(data_dir, "service_requests"), new_work_dir(spark, "cleaned-by-year"), partition_by_year=True)
    names = [name for name in COMBINED if name != "per_capita_all_years"]
    written = run_report_job(
        spark, cleaned.cleaned_path, new_work_dir(spark, "annual-reports"), cleaned_input=True, year=year, names=names)
    return combined_reports(spark, written)
