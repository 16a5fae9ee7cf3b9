"""The change feed as a stream, merged into a keyed request-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicreq.operators.changes import CHANGE_FIELDS, apply_changes, base_state
from civicreq.streaming.batchlog import BatchLog

SUMMARY_SCHEMA = (
    "unique_key bigint, n_changes bigint, last_changed_at timestamp_ntz, deleted boolean, "
    "new_status string, new_closed_date string, new_resolution_description string"
)


def change_summary_stream(changes_stream: DataFrame) -> DataFrame:
    """Per key: applied changes, latest time, deletion and the last non-NULL value of each field.

    Repeated deliveries are dropped by ``change_id`` first, so a change counts once whichever batch its copies
    arrive in. The de-duplication keeps every id seen, which is exact for any delay; run it with the RocksDB state
    store, whose state may exceed memory. Field values are chosen by ``changed_at`` then ``change_id``, not by arrival, so
    late changes fall into place.
    """
    unique = changes_stream.dropDuplicates(["change_id"])
    picks = []
    for c in CHANGE_FIELDS:
        tagged = F.when(F.col(c).isNotNull(), F.struct("changed_at", "change_id", F.col(c).alias("v")))
        picks.append(F.max(tagged).alias(f"pick_{c}"))
    return unique.groupBy("unique_key").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.max("changed_at").alias("last_changed_at"),
        F.bool_or("is_deleted").alias("deleted"),
        *picks,
    )


def start_request_state(
    changes_stream: DataFrame,
    table_root: str,
    checkpoint_path: str,
    available_now: bool = True,
    compact_every: int = 50,
) -> StreamingQuery:
    """Log each batch's changed key summaries; the keyed table is the latest summary per key.

    Every ``compact_every`` batches the log is folded into a snapshot first.
    """
    log = BatchLog(changes_stream.sparkSession, table_root, SUMMARY_SCHEMA)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            log.compact_latest(["unique_key"], batch_id - 1)
        rows = batch.select(
            "unique_key", "n_changes", "last_changed_at", "deleted",
            *[F.col(f"pick_{c}.v").alias(f"new_{c}") for c in CHANGE_FIELDS],
        )
        log.write(rows, batch_id)

    writer = (
        change_summary_stream(changes_stream)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_state_from_table(spark: SparkSession, raw: DataFrame, table_root: str) -> DataFrame:
    """The request table with every applied change: the base state merged with the summary table."""
    summary = BatchLog(spark, table_root, SUMMARY_SCHEMA).latest(["unique_key"])
    return apply_changes(base_state(raw), summary)
