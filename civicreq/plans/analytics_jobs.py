"""Model and forecast jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicreq.operators import clusters, factors, incidents, modeling, series
from civicreq.plans.request_reports import cleaned_rows
from civicreq.sources.workspace import new_work_dir


def resolution_days_model(spark: SparkSession, data_dir: str, kind: str = "linear") -> DataFrame:
    """Train the days-to-resolve model, save it under the shared folder and return its held-out metrics."""
    features = modeling.resolution_features(cleaned_rows(spark, data_dir)).cache()
    model = modeling.fit_resolution_model(features, kind)
    model.write().overwrite().save(new_work_dir(spark, "resolution-model"))
    metrics = modeling.evaluate_resolution_model(model, features)
    return metrics


def complaint_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's request count per borough and complaint type, with backtest errors."""
    return modeling.complaint_volume_forecast(cleaned_rows(spark, data_dir))


def nearby_repeat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of requests of one type within 500 metres and seven days."""
    return incidents.nearby_repeats(cleaned_rows(spark, data_dir))


def written_zip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per postal code and complaint type, written once for jobs that read them several times."""
    counts = new_work_dir(spark, "zip-type-counts")
    incidents.zip_type_counts(cleaned_rows(spark, data_dir)).write.parquet(counts)
    return spark.read.parquet(counts)


def zip_complaint_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike the complaints of every two postal codes are."""
    return incidents.complaint_similarity(written_zip_counts(spark, data_dir))


def zip_complaint_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five complaint patterns that explain most of what postal codes report."""
    return factors.complaint_factors(written_zip_counts(spark, data_dir))


def demand_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs of days between which each complaint type changes its level."""
    return series.level_shifts(cleaned_rows(spark, data_dir))


def complaint_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each complaint type rises and falls."""
    return series.complaint_rhythms(cleaned_rows(spark, data_dir))


def complaint_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area and period with the most striking excess of each complaint type."""
    return clusters.complaint_clusters(cleaned_rows(spark, data_dir))
