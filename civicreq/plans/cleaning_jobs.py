"""The cleaning job and its side outputs, as runnable jobs over a data folder.

``run_cleaning_job`` is the entry point with explicit input and output locations. The ``*_table`` functions
run it into a fresh folder under the session's shared checkpoint folder and return what was written, read
back, so callers see exactly the persisted table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicreq.operators import addresses, audits
from civicreq.operators.cleaning import clean_requests, clean_rows, cleaning_rejects
from civicreq.operators.dependencies import column_dependencies
from civicreq.operators.profile import missing_value_profile, sampled_missing_profile, sparse_column_decision
from civicreq.sources.cleaned import CLEANED_COLUMNS, read_cleaned, write_cleaned
from civicreq.sources.places import requests_in_area, write_by_place
from civicreq.sources.tables import read_service_requests
from civicreq.sources.workspace import new_work_dir


@dataclass(frozen=True)
class CleaningRun:
    """Where a cleaning run wrote its outputs and which columns it kept."""

    cleaned_path: str
    profile_path: str
    rejects_path: str | None
    columns: tuple[str, ...]
    dropped: tuple[str, ...]


def run_cleaning_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    backfill: bool = False,
    input_format: str = "parquet",
    output_format: str = "parquet",
    partition_by_year: bool = False,
    write_rejects: bool = False,
    multiline: bool = False,
) -> CleaningRun:
    """Clean the raw export at ``input_path`` and write the cleaned table under ``output_path``.

    Writes ``<output>/requests`` (the cleaned rows), ``<output>/profile`` (missing shares and the drop
    decision) and, on request, ``<output>/rejects`` (removed rows with reasons). Two full passes over the
    input: the profile aggregate and the write. CSV input may have its columns in any order; ``multiline`` accepts line
    breaks inside its fields.
    """
    if input_format == "csv":
        from civicreq.sources.cleaned import read_raw_csv

        raw = read_raw_csv(spark, input_path, multiline=multiline)
    else:
        raw = spark.read.format(input_format).load(input_path)
    cleaned, decision = clean_requests(raw, backfill=backfill)
    profile_path = f"{output_path}/profile"
    decision.write.mode("overwrite").parquet(profile_path)
    dropped = tuple(r["column_name"] for r in decision.where("dropped").collect())
    partition_by: tuple[str, ...] = ()
    if partition_by_year:
        cleaned = cleaned.withColumn("created_year", F.year("created_date"))
        partition_by = ("created_year",)
    cleaned_path = f"{output_path}/requests"
    write_cleaned(cleaned, cleaned_path, fmt=output_format, partition_by=partition_by)
    rejects_path = None
    if write_rejects:
        rejects_path = f"{output_path}/rejects"
        cleaning_rejects(raw, backfill=backfill).write.mode("overwrite").parquet(rejects_path)
    decision.unpersist()
    return CleaningRun(cleaned_path, profile_path, rejects_path, tuple(cleaned.columns), dropped)


def _input(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/service_requests.parquet"


def cleaned_requests_table(spark: SparkSession, data_dir: str, backfill: bool = False) -> DataFrame:
    """Run the cleaning job on the data folder's request export and return the written cleaned table."""
    run = run_cleaning_job(spark, _input(data_dir), new_work_dir(spark, "cleaned"), backfill=backfill)
    return read_cleaned(spark, run.cleaned_path, run.columns)


def cleaned_requests_backfill_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job with the back-fill of missing close dates switched on."""
    return cleaned_requests_table(spark, data_dir, backfill=True)


def reloaded_cleaned_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table, then read it back with the declared schema (no inference)."""
    run = run_cleaning_job(spark, _input(data_dir), new_work_dir(spark, "cleaned"))
    return read_cleaned(spark, run.cleaned_path, run.columns)


def cleaned_by_year_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned rows partitioned by ``created_year``; rerunning into the same folder replaces it."""
    run = run_cleaning_job(spark, _input(data_dir), new_work_dir(spark, "cleaned-by-year"), partition_by_year=True)
    return read_cleaned(spark, run.cleaned_path, run.columns)


def cleaned_csv_export(spark: SparkSession, export_path: str) -> DataFrame:
    """Clean an export of CSV files with headers, line breaks inside fields allowed, and return the written table."""
    run = run_cleaning_job(spark, export_path, new_work_dir(spark, "cleaned-csv"), input_format="csv", multiline=True)
    usual = [c for c in CLEANED_COLUMNS if c in run.columns]
    return read_cleaned(spark, run.cleaned_path, [*usual, *sorted(set(run.columns) - set(usual))])


def run_place_layout(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Clean the export and write it as a table for searches by place and time (see ``sources.places``)."""
    run = run_cleaning_job(spark, input_path, f"{output_path}/cleaned")
    write_by_place(read_cleaned(spark, run.cleaned_path, run.columns), output_path)


def requests_in_area_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requests of 2015 in one part of the city, found in the table for searches by place and time."""
    out = new_work_dir(spark, "places")
    run_place_layout(spark, _input(data_dir), out)
    return requests_in_area(spark, out, (40.60, 40.75), (-74.00, -73.85), ("2015-01-01 00:00:00", "2016-01-01 00:00:00"))


def column_dependencies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw columns that determine others, with the number of exceptions."""
    return column_dependencies(read_service_requests(spark, data_dir))


def cleaning_rejects_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine side output: every removed raw row with its reason, as written."""
    out = new_work_dir(spark, "rejects")
    cleaning_rejects(read_service_requests(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.schema("unique_key bigint, reason string, raw_borough string, raw_zip string").parquet(out)


def missing_value_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing counts and percentages per raw column (one scan)."""
    return missing_value_profile(read_service_requests(spark, data_dir))


def sparse_column_decision_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which raw columns the cleaning drops as too sparse."""
    return sparse_column_decision(missing_value_profile(read_service_requests(spark, data_dir)))


def sampled_missing_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing percentages estimated from a uniform sample of raw rows."""
    return sampled_missing_profile(read_service_requests(spark, data_dir))


def parse_request_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three export dates of every raw row parsed into zone-less timestamps."""
    return audits.parsed_timestamps(read_service_requests(spark, data_dir))


def resolution_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days from creation to closing for every raw row."""
    return audits.resolution_days(read_service_requests(spark, data_dir))


def repaired_close_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose inverted close date the cleaning repairs, with old and new close dates."""
    return audits.inverted_close_repairs(read_service_requests(spark, data_dir))


def pending_close_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status, complete rows and how many close dates the Pending rule clears."""
    return audits.pending_close_clearing(read_service_requests(spark, data_dir))


def complaint_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw complaint type with its normalised name and row count."""
    return audits.complaint_type_mapping(read_service_requests(spark, data_dir))


def borough_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per resulting borough, split by whether the ZIP ranges supplied it."""
    return audits.borough_imputation_outcomes(read_service_requests(spark, data_dir))


def unmatched_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP texts that leave requests without any borough, with the reason."""
    return audits.unmatched_zip_codes(read_service_requests(spark, data_dir))


def run_borough_recovery(spark: SparkSession, requests_path: str, output_path: str) -> tuple[str, str]:
    """Clean the requests with boroughs found by address included; returns where the cleaned table and the outcomes are.

    ``<output>/requests`` is the cleaned table, with the requests that cleaning would lose for lack of a borough. ``<output>/outcomes``
    has a row for each of those, found or not.
    """
    raw = spark.read.parquet(requests_path)
    addresses.boroughs_of_addresses(raw).write.mode("overwrite").parquet(f"{output_path}/boroughs")
    lost, others = addresses.split_lost(raw)
    found = addresses.with_found_boroughs(lost, spark.read.parquet(f"{output_path}/boroughs"))
    found.select("unique_key", "incident_address", "borough", "edits", "outcome").write.mode("overwrite").parquet(f"{output_path}/outcomes")
    write_cleaned(clean_rows(others.unionByName(found.select(others.columns))), f"{output_path}/requests")
    return f"{output_path}/requests", f"{output_path}/outcomes"


def boroughs_from_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The borough that the address gives to each request that has none otherwise."""
    return spark.read.parquet(run_borough_recovery(spark, _input(data_dir), new_work_dir(spark, "recovered"))[1])


def borough_zip_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows whose stated borough disagrees with the ZIP's range, per pair."""
    return audits.borough_zip_mismatch(clean_rows(read_service_requests(spark, data_dir)))

