"""Resolution-time, agency and repeat-filing reports over cleaned requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicreq.functions.timestamps import parse_export_timestamp
from civicreq.operators.reports import CREATED, TYPE, five_boroughs

DAYS = "time_to_resolve"


def resolution_days_by_type(cleaned: DataFrame) -> DataFrame:
    """``complaint_type, n, n_timed, avg_days, min_days, max_days, n_negative`` from recorded days."""
    d = F.col(DAYS)
    return cleaned.groupBy(TYPE).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(d).alias("n_timed"),
        F.avg(d).alias("avg_days"),
        F.min(d).alias("min_days"),
        F.max(d).alias("max_days"),
        F.count_if(d < 0).alias("n_negative"),
    )


def resolution_days_by(rows: DataFrame, keys: list) -> DataFrame:
    """``<keys>, n, avg_days, median_days`` of ``time_to_resolve`` over ``rows`` grouped by ``keys``.

    The median is exact: the lower median, i.e. the value at position ceil(n/2) in ascending order. It is
    found from counts per distinct duration (pre-aggregated map-side), never by gathering a group's rows, so a
    group holding most of the data costs no more than one with a few rows.
    """
    per_value = rows.groupBy(*keys, F.col(DAYS).alias("d")).agg(F.count(F.lit(1)).alias("c"))
    names = [c for c in per_value.columns if c not in ("d", "c")]
    group = Window.partitionBy(*names)
    running = group.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_value.select(
        *names, "d", "c", F.sum("c").over(running).alias("cum"), F.sum("c").over(group).alias("total")
    )
    half = F.ceil(F.col("total") / F.lit(2))
    return ranked.groupBy(*names).agg(
        F.sum("c").alias("n"),
        (F.sum(F.col("d") * F.col("c")) / F.sum("c")).alias("avg_days"),
        F.min(F.when(F.col("cum") >= half, F.col("d"))).cast("int").alias("median_days"),
    )


def resolution_days_by_borough_year(cleaned: DataFrame) -> DataFrame:
    """``borough, year, n, avg_days, median_days`` for Closed requests with a creation and a duration."""
    rows = five_boroughs(cleaned).where(
        (F.col("status") == "Closed") & F.col(CREATED).isNotNull() & F.col(DAYS).isNotNull()
    )
    return resolution_days_by(rows, ["borough", F.year(F.col(CREATED)).alias("year")])


def agency_resolution_days(cleaned: DataFrame) -> DataFrame:
    """``agency, year, n, avg_days, median_days`` for Closed requests, to compare agencies year by year."""
    rows = cleaned.where((F.col("status") == "Closed") & F.col(CREATED).isNotNull() & F.col(DAYS).isNotNull())
    return resolution_days_by(rows, ["agency", F.year(F.col(CREATED)).alias("year")])


def channel_share_by_year(cleaned: DataFrame) -> DataFrame:
    """``year, channel, n, share``: how requests arrived (phone, online, mobile, ...) per creation year."""
    counts = cleaned.where(F.col(CREATED).isNotNull()).groupBy(
        F.year(F.col(CREATED)).alias("year"), F.col("open_data_channel_type").alias("channel")
    ).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("year"))
    return counts.select("year", "channel", "n", (F.col("n") / total).alias("share"))


def approx_resolution_days_quantiles(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``borough, n, p50, p90``: approximate quantiles of days to resolve per borough.

    ``percentile_approx`` keeps a bounded summary per group (rank error at most ``n / accuracy``), merged
    map-side, so a borough holding most rows costs one fixed-size sketch.
    """
    rows = five_boroughs(cleaned).where(F.col(DAYS).isNotNull())
    q = F.percentile_approx(F.col(DAYS), [0.5, 0.9], accuracy)
    return (
        rows.groupBy("borough")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("borough", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def agency_status_summary(cleaned: DataFrame, agencies: DataFrame) -> DataFrame:
    """``agency, agency_name, category, n, n_closed, closed_share`` with names from the lookup.

    Requests are aggregated per agency first; the lookup then joins the few aggregated rows.
    """
    counts = cleaned.groupBy("agency").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "Closed").alias("n_closed")
    )
    lookup = agencies.select("agency", "agency_name", "category")
    return counts.join(lookup, "agency", "left").select(
        "agency", "agency_name", "category", "n", "n_closed", (F.col("n_closed") / F.col("n")).alias("closed_share")
    )


def due_date_breach_rate(cleaned: DataFrame) -> DataFrame:
    """``agency, n, n_late, late_share``: Closed requests closed strictly after their parsed due date."""
    due = parse_export_timestamp("due_date")
    rows = cleaned.where((F.col("status") == "Closed") & F.col("closed_date").isNotNull()).withColumn("due", due)
    rows = rows.where(F.col("due").isNotNull())
    return (
        rows.groupBy("agency")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("closed_date") > F.col("due")).alias("n_late"))
        .withColumn("late_share", F.col("n_late") / F.col("n"))
    )


def normalize_address(col: str = "incident_address"):
    """Address trimmed of blanks, runs of blanks collapsed to one, upper-cased."""
    trimmed = F.regexp_replace(F.col(col), r"^ +| +$", "")
    return F.upper(F.regexp_replace(trimmed, r" +", " "))


def repeat_filings_same_address(cleaned: DataFrame, min_requests: int = 2) -> DataFrame:
    """``address, complaint_type, day, n_requests, n_rows`` where one address filed one type several times.

    Groups are (normalised address, exact type, creation date) with at least ``min_requests`` distinct keys.
    """
    rows = cleaned.where(F.col(CREATED).isNotNull() & F.col("incident_address").isNotNull() & F.col(TYPE).isNotNull())
    return (
        rows.groupBy(normalize_address().alias("address"), TYPE, F.to_date(F.col(CREATED)).alias("day"))
        .agg(F.count_distinct("unique_key").alias("n_requests"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_requests") >= min_requests)
    )
