"""Audits of the cleaning rules: what each rule changes, imputes or leaves unresolved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicreq.functions.boroughs import borough_for_zip, plain_zip_number
from civicreq.functions.categories import normalize_complaint_type
from civicreq.operators.cleaning import (
    CLOSED,
    CREATED,
    UPDATED,
    drop_incomplete,
    parse_timestamps,
    read_null_tokens,
    repair_condition,
)


def parsed_timestamps(raw: DataFrame) -> DataFrame:
    """``unique_key, created, closed, updated``: the three export dates parsed, one row per raw row."""
    df = parse_timestamps(raw.select("unique_key", CREATED, CLOSED, UPDATED))
    return df.select("unique_key", F.col(CREATED).alias("created"), F.col(CLOSED).alias("closed"), F.col(UPDATED).alias("updated"))


def resolution_days(raw: DataFrame) -> DataFrame:
    """``unique_key, created, closed, time_to_resolve``: calendar days from creation to closing."""
    p = parsed_timestamps(raw)
    return p.select(
        "unique_key", "created", "closed", F.datediff(F.to_date("closed"), F.to_date("created")).alias("time_to_resolve")
    )


def inverted_close_repairs(raw: DataFrame) -> DataFrame:
    """``unique_key, created, old_closed, new_closed`` for every row whose close date the cleaning repairs."""
    complete = drop_incomplete(read_null_tokens(parse_timestamps(raw.select("unique_key", "status", CREATED, CLOSED, UPDATED))))
    return complete.where(repair_condition()).select(
        "unique_key", F.col(CREATED).alias("created"), F.col(CLOSED).alias("old_closed"), F.col(UPDATED).alias("new_closed")
    )


def pending_close_clearing(raw: DataFrame) -> DataFrame:
    """``status, n, n_cleared`` over complete rows: how many close dates the Pending rule clears."""
    complete = drop_incomplete(read_null_tokens(parse_timestamps(raw.select("status", CREATED, CLOSED, UPDATED))))
    return complete.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "Pending").alias("n_cleared")
    )


def complaint_type_mapping(raw: DataFrame) -> DataFrame:
    """``complaint_type, normalized, n``: each distinct raw type, its normalised name and its row count.

    Types are counted first and the rules run once per distinct type, not once per row.
    """
    types = read_null_tokens(raw.select("complaint_type"))
    counts = types.groupBy("complaint_type").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("complaint_type", normalize_complaint_type("complaint_type").alias("normalized"), "n")


def borough_imputation_outcomes(raw: DataFrame) -> DataFrame:
    """``borough, imputed, n``: rows per resulting borough, split by whether the ZIP supplied it."""
    df = read_null_tokens(raw.select("borough", "incident_zip"))
    from_zip = borough_for_zip("incident_zip")
    imputed = F.col("borough").isNull() & from_zip.isNotNull()
    return df.groupBy(F.coalesce(F.col("borough"), from_zip).alias("borough"), imputed.alias("imputed")).agg(
        F.count(F.lit(1)).alias("n")
    )


def unmatched_zip_codes(raw: DataFrame) -> DataFrame:
    """``incident_zip, reason, n``: ZIP texts that leave a request with no borough at all.

    Both columns are read with the null tokens; otherwise the ZIP is kept as delivered.
    ``reason`` is ``missing`` (NULL), ``not_integer`` or ``out_of_range``.
    """
    rows = read_null_tokens(raw.select("borough", "incident_zip"))
    left = rows.where(F.col("borough").isNull() & borough_for_zip("incident_zip").isNull())
    reason = (
        F.when(F.col("incident_zip").isNull(), F.lit("missing"))
        .when(~F.trim("incident_zip").rlike(r"^[0-9]+\z"), F.lit("not_integer"))
        .otherwise(F.lit("out_of_range"))
    )
    return left.groupBy("incident_zip").agg(F.first(reason).alias("reason"), F.count(F.lit(1)).alias("n"))


def borough_zip_mismatch(cleaned: DataFrame) -> DataFrame:
    """``borough, zip_borough, n``: cleaned rows whose stated borough differs from the ZIP's range."""
    zb = borough_for_zip("incident_zip")
    rows = cleaned.select("borough", zb.alias("zip_borough")).where(
        F.col("borough").isNotNull() & F.col("zip_borough").isNotNull() & (F.col("borough") != F.col("zip_borough"))
    )
    return rows.groupBy("borough", "zip_borough").agg(F.count(F.lit(1)).alias("n"))
