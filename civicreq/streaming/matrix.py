"""Maintaining ``C = A x B`` while coordinate entries stream in.

A stateful aggregation keeps the latest valid entry per cell; each micro-batch yields the cells it changed.
The product is then updated by its delta instead of being recomputed, and only the delta is stored:

    C_new - C_old = dA x B_new + A_old x dB

where ``dA`` and ``dB`` hold new-minus-old values of the changed cells. A replacement entry therefore removes
the old entry's contribution. Each output cell also keeps ``support``, the number of inner indices where both
factors exist, so cells appear as soon as one shared index exists and zero sums are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicreq.operators.matrix import balanced_join, classify_entries
from civicreq.streaming.batchlog import BatchLog

CELL_KEYS = ["matrix", "i", "j"]
CELL_SCHEMA = "matrix string, i bigint, j bigint, value double, entry_seq bigint"
DELTA_SCHEMA = "i bigint, j bigint, value double, support bigint"


def latest_cells_stream(entries_stream: DataFrame) -> DataFrame:
    """Latest valid entry per ``(matrix, i, j)`` as a running aggregate."""
    valid = classify_entries(entries_stream).where("valid")
    return valid.groupBy("matrix", "i", "j").agg(
        F.max_by("value", "entry_seq").alias("value"), F.max("entry_seq").alias("entry_seq")
    )


def cell_versions(changed: DataFrame, old_cells: DataFrame) -> DataFrame:
    """``matrix, i, j, old_value, new_value``: every cell before a batch and as the batch changes it; NULL where there is none."""
    old = old_cells.select(*CELL_KEYS, F.col("value").alias("old_value"))
    return changed.select(*CELL_KEYS, F.col("value").alias("new_value")).join(old, CELL_KEYS, "full")


def product_delta(versions: DataFrame) -> DataFrame:
    """``i, j, value, support`` increments of the product caused by the changed cells of ``versions``."""
    a = versions.where(F.col("matrix") == "A").withColumnRenamed("j", "k")
    b = versions.where(F.col("matrix") == "B").withColumnRenamed("i", "k")
    dv = (F.col("new_value") - F.coalesce("old_value", F.lit(0.0))).alias("dv")
    is_new = F.col("old_value").isNull().cast("bigint").alias("is_new")
    d_a = a.where("new_value is not null").select("i", "k", dv, is_new)
    d_b = b.where("new_value is not null").select("k", "j", dv, is_new)
    a_old = a.where("old_value is not null").select("i", "k", F.col("old_value").alias("a"))
    b_new = b.select("k", "j", F.coalesce("new_value", "old_value").alias("b"))
    part_a = balanced_join(d_a, b_new, "k", spread_by="i").select("i", "j", (F.col("dv") * F.col("b")).alias("dc"), F.col("is_new").alias("ds"))
    part_b = balanced_join(a_old, d_b, "k", spread_by="i").select("i", "j", (F.col("a") * F.col("dv")).alias("dc"), F.col("is_new").alias("ds"))
    return part_a.unionByName(part_b).groupBy("i", "j").agg(F.sum("dc").alias("value"), F.sum("ds").alias("support"))


def start_matrix_product(
    entries_stream: DataFrame,
    root: str,
    checkpoint_path: str,
    available_now: bool = True,
    compact_every: int = 50,
) -> StreamingQuery:
    """Log each batch's changed cells and the product delta they cause; both logs only grow by the batch.

    Every ``compact_every`` batches both logs are folded into snapshots first.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The stream's own session keeps the number of tasks; merging them by size would gather many products in one task.
        cells = BatchLog(batch.sparkSession, f"{root}/cells", CELL_SCHEMA)
        deltas = BatchLog(batch.sparkSession, f"{root}/product_deltas", DELTA_SCHEMA)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            cells.compact_latest(CELL_KEYS, batch_id - 1)
            deltas.compact_summed(["i", "j"], ["value", "support"], batch_id - 1)
        # Read back from the log, so that the stream's state is updated once and not for each use of the changed cells.
        cells.write(batch, batch_id)
        changed = cells.read(before=batch_id + 1).where(F.col("batch_id") == batch_id)
        versions = cell_versions(changed, cells.latest(CELL_KEYS, before=batch_id)).persist()
        versions.count()  # fills the cache; the stages that read it start together and would each compute its rows
        deltas.write(product_delta(versions), batch_id)
        versions.unpersist()

    writer = (
        latest_cells_stream(entries_stream)
        .writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_product(spark: SparkSession, root: str) -> DataFrame:
    """``i, j, value``: the product deltas summed per cell, cells with a shared inner index only."""
    summed = BatchLog(spark, f"{root}/product_deltas", DELTA_SCHEMA).summed(["i", "j"], ["value", "support"], keys_once=True)
    return summed.where(F.col("support") > 0).select("i", "j", "value")
