"""Duplicates, versions and the change feed of requests.

Every "pick one row per key" here is an aggregate (``max`` over a struct whose first fields are the ordering),
not a window over the key: the aggregate is combined map-side, so a key repeated millions of times is folded
inside each task before the shuffle, and no task ever holds a whole key group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicreq.functions.timestamps import parse_export_timestamp

CHANGE_FIELDS: tuple[str, ...] = ("status", "closed_date", "resolution_description")


def exact_duplicates(raw: DataFrame) -> DataFrame:
    """``unique_key, created_date, copies`` for each distinct raw row delivered at least twice.

    Rows are compared on every column, NULL equal to NULL (grouping semantics).
    """
    counted = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select("unique_key", "created_date", "copies")


def _version_order() -> list[Column]:
    ts = parse_export_timestamp("resolution_action_updated_date")
    return [ts.isNotNull().alias("has_update"), ts.alias("latest_update")]


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per ``unique_key``: the version with the newest parsed last update (NULL lowest).

    Differing versions with the same stamp are ordered by status, then close date (NULL lowest), then the
    remaining columns, so the choice is deterministic.

    Returns ``unique_key, n_rows, n_distinct, latest_update`` and every raw column of the chosen version
    (prefixed ``v_``). Exact copies are folded first, so ``n_distinct`` counts distinct rows exactly.
    """
    others = [c for c in raw.columns if c != "unique_key"]
    first = [c for c in ("status", "closed_date") if c in others]
    ordered = first + [c for c in others if c not in first]
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    version = F.struct(*_version_order(), *[F.col(c).alias(f"v_{c}") for c in ordered])
    per_key = distinct_rows.groupBy("unique_key").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max(version).alias("chosen"),
    )
    return per_key.select(
        "unique_key",
        "n_rows",
        "n_distinct",
        F.col("chosen.latest_update").alias("latest_update"),
        *[F.col(f"chosen.v_{c}").alias(f"v_{c}") for c in others],
    )


def base_state(raw: DataFrame) -> DataFrame:
    """``unique_key`` with the status, close date and resolution text of its newest version (raw text)."""
    version = F.struct(*_version_order(), *[F.col(c) for c in CHANGE_FIELDS])
    return raw.groupBy("unique_key").agg(F.max(version).alias("v")).select(
        "unique_key", *[F.col(f"v.{c}").alias(c) for c in CHANGE_FIELDS]
    )


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``; repeated deliveries are identical, so any copy is the change.

    Idempotent: replaying the same events (a union with itself) leaves the result unchanged.
    """
    return changes.dropDuplicates(["change_id"])


def _last_non_null(field: str) -> Column:
    """The value of ``field`` from the last change (by ``changed_at``, then ``change_id``) that sets it."""
    tagged = F.when(F.col(field).isNotNull(), F.struct("changed_at", "change_id", F.col(field).alias("v")))
    return F.max(tagged)["v"]


def change_summary(changes: DataFrame) -> DataFrame:
    """Per key over de-duplicated changes: ``n_changes``, first and last ``changed_at``, ``deleted`` and the
    last non-NULL value of each changed field (``new_<field>``)."""
    return dedupe_changes(changes).groupBy("unique_key").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.min("changed_at").alias("first_changed_at"),
        F.max("changed_at").alias("last_changed_at"),
        F.bool_or("is_deleted").alias("deleted"),
        *[_last_non_null(c).alias(f"new_{c}") for c in CHANGE_FIELDS],
    )


def apply_changes(base: DataFrame, summary: DataFrame) -> DataFrame:
    """Upsert a change summary into a keyed base state.

    ``unique_key, status, closed_date, resolution_description, n_changes, last_changed_at``: a change's non-NULL
    values replace the base's; deleted keys drop out; keys unknown to the base are not applied. Both inputs are
    keyed by ``unique_key``, so the join reuses their hash partitioning.
    """
    joined = base.join(summary, "unique_key", "left")
    return joined.where(~F.coalesce(F.col("deleted"), F.lit(False))).select(
        "unique_key",
        *[F.coalesce(F.col(f"new_{c}"), F.col(c)).alias(c) for c in CHANGE_FIELDS],
        F.coalesce(F.col("n_changes"), F.lit(0).cast("bigint")).alias("n_changes"),
        "last_changed_at",
    )


def unknown_key_changes(changes: DataFrame, base: DataFrame) -> DataFrame:
    """De-duplicated changes whose key is absent from the base state (kept aside, not applied)."""
    return dedupe_changes(changes).join(base.select("unique_key"), "unique_key", "left_anti")


def current_state(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """The current status, close date and resolution text of every request after the change feed."""
    return apply_changes(base_state(raw), change_summary(changes))


def status_history(changes: DataFrame, raw: DataFrame) -> DataFrame:
    """``unique_key, n_changes, first_changed_at, last_changed_at, final_status, deleted, known`` per changed key."""
    summary = change_summary(changes)
    keys = raw.select("unique_key").distinct().withColumn("known", F.lit(True))
    return summary.join(keys, "unique_key", "left").select(
        "unique_key",
        "n_changes",
        "first_changed_at",
        "last_changed_at",
        F.col("new_status").alias("final_status"),
        "deleted",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )


def status_intervals(changes: DataFrame) -> DataFrame:
    """``unique_key, valid_from, valid_to, status``: which status each request had from when to when.

    Changes without a status are passed over. Of changes at the same time the one with the highest ``change_id`` counts, and
    successive changes to the same status are one interval. The first deletion ends a request's history; without one
    the last interval is open (``valid_to`` NULL).
    """
    unique = dedupe_changes(changes)
    ends = unique.where("is_deleted").groupBy("unique_key").agg(F.min("changed_at").alias("deleted_at"))
    last = unique.where("status is not null").groupBy("unique_key", "changed_at").agg(
        F.max_by("status", "change_id").alias("status"))
    kept = last.join(ends, "unique_key", "left").where("deleted_at is null or changed_at < deleted_at")
    order = Window.partitionBy("unique_key").orderBy("changed_at")
    starts = kept.withColumn("before", F.lag("status").over(order)).where(~F.col("before").eqNullSafe(F.col("status")))
    return starts.select(
        "unique_key", F.col("changed_at").alias("valid_from"),
        F.coalesce(F.lead("changed_at").over(order), "deleted_at").alias("valid_to"), "status")
