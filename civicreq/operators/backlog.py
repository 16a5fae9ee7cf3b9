"""Requests in their current state, and how many each agency has open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicreq.functions.timestamps import parse_export_timestamp
from civicreq.operators.changes import CHANGE_FIELDS, change_summary
from civicreq.operators.cleaning import CLOSED, CREATED, UPDATED, clear_pending_close, parse_timestamps, repair_inverted_close


def current_rows(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """One raw row per ``unique_key``: its newest version with all later changes applied; withdrawn requests are left out.

    The newest version has the latest parsed update; if rows tie, the greatest one counts, column by column. Changes apply
    once each in order of time. Columns are those of ``raw``, all still text.
    """
    version = F.struct(parse_export_timestamp(UPDATED).alias("parsed_update"), *raw.columns)
    newest = raw.groupBy("unique_key").agg(F.max(version).alias("v")).select("v.*").drop("parsed_update")
    joined = newest.join(change_summary(changes), "unique_key", "left").where(~F.coalesce("deleted", F.lit(False)))
    return joined.select(*[F.coalesce(f"new_{c}", c).alias(c) if c in CHANGE_FIELDS else F.col(c) for c in raw.columns])


def opened_and_closed(current: DataFrame) -> DataFrame:
    """``agency, opened_on, closed_on``: the dates of each request; ``closed_on`` is NULL while it is open.

    Close dates are repaired as the cleaning does, and a close that is still before the creation counts at the creation.
    Requests without a creation date are left out.
    """
    rows = parse_timestamps(current).where(F.col(CREATED).isNotNull())
    rows = clear_pending_close(repair_inverted_close(rows))
    closed_at = F.when(F.col(CLOSED).isNotNull(), F.greatest(CLOSED, CREATED))
    return rows.select("agency", F.to_date(CREATED).alias("opened_on"), F.to_date(closed_at).alias("closed_on"))


def open_by_month(current: DataFrame, first: str = "2010-01-01", last: str = "2017-01-01") -> DataFrame:
    """``agency, month_start, opened, closed, open_at_end`` for every agency and month of the span, zero-filled.

    ``current`` holds one raw row per request (see ``current_rows``); for its dates see ``opened_and_closed``.
    """
    events = opened_and_closed(current).select("agency", F.explode(F.array(
        F.struct(F.col("opened_on").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("closed_on").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )).alias("e")).select("agency", "e.*")
    # All that happened before the span counts in one earlier month, all that happened after it in a later one.
    start, end = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    before, after = F.add_months(start, -1), F.add_months(end, 1)
    month = F.least(F.greatest(F.trunc("day", "month"), before), after).alias("month_start")
    counts = events.where("day is not null").groupBy("agency", month).agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    by_month = F.map_from_entries(F.collect_list(F.struct("month_start", F.struct("opened", "closed"))))
    grid = counts.groupBy("agency").agg(by_month.alias("months")).select(
        "agency", "months", F.explode(F.sequence(before, end, F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    found = F.try_element_at("months", F.col("month_start"))
    filled = grid.select("agency", "month_start", *[F.coalesce(found[c], F.lit(0)).alias(c) for c in ("opened", "closed")])
    so_far = Window.partitionBy("agency").orderBy("month_start")
    return filled.withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(so_far)).where(F.col("month_start") >= start)


def resolution_curve(current: DataFrame, until: str = "2017-01-31") -> DataFrame:
    """``agency, days, at_risk, closed, share_open, median_days``: how many requests are still open after so many days.

    The Kaplan-Meier estimate: a request that is open at the end of ``until`` counts for as long as it was observed, instead of
    being left out, which would make slow agencies look fast. There is a row for 0 days and for each number of days after
    which requests closed. ``at_risk`` requests were observed for at least that long. ``median_days`` is the first number of days
    with at most half of the requests open, NULL if there is none. Requests are counted per agency and number of days first, so
    the running sums go over few rows.
    """
    end = F.to_date(F.lit(until))
    rows = opened_and_closed(current).where(F.col("opened_on") <= end)
    done = F.coalesce(F.col("closed_on") <= end, F.lit(False))
    observed = rows.select("agency", F.datediff(F.when(done, F.col("closed_on")).otherwise(end), "opened_on").alias("days"), done.alias("done"))
    counts = observed.groupBy("agency", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("done").alias("closed"))
    start = counts.select("agency", F.lit(0).alias("days"), F.lit(0).alias("n"), F.lit(0).alias("closed")).distinct()
    counts = counts.unionByName(start).groupBy("agency", "days").agg(F.sum("n").alias("n"), F.sum("closed").alias("closed"))
    longer = Window.partitionBy("agency").orderBy(F.desc("days"))
    steps = counts.withColumn("at_risk", F.sum("n").over(longer)).where("days = 0 or closed > 0")
    so_far = Window.partitionBy("agency").orderBy("days")
    share = F.product((F.col("at_risk") - F.col("closed")) / F.col("at_risk")).over(so_far)
    curve = steps.select("agency", "days", "at_risk", "closed", share.alias("share_open"))
    half = F.min(F.when(F.col("share_open") <= 0.5 + 1e-9, F.col("days"))).over(Window.partitionBy("agency"))
    return curve.withColumn("median_days", half)
