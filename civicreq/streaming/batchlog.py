"""An append-only table of micro-batch outputs, read as the latest row per key or as summed deltas.

Parquet has no MERGE, and rewriting a whole keyed table on every micro-batch would cost the table's size per
batch. Instead each batch writes only its own rows, into ``<root>/log/batch_id=<n>``; a batch that is replayed
after a failure overwrites the same folder, so it never counts twice. Readers fold the log:

* ``latest(keys)`` - the row from the highest batch per key (for running aggregates emitted in update mode);
* ``summed(keys, columns)`` - sums per key (for deltas).

``before=n`` reads the state as it was before batch ``n``, which is what a replayed batch must see.

``compact`` folds everything up to a batch into a snapshot (``<root>/snapshots/through=<n>``). Reads start from
the newest finished snapshot below their bound and add only later batches, so read cost stays bounded by the keys plus the
batches since the snapshot. Folders whose write was cut off are passed over; a snapshot never reads itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class BatchLog:
    """Per-batch outputs of a stream under ``root``, all with the columns of ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = spark.createDataFrame([], schema).schema

    def _with(self, column: str) -> StructType:
        return StructType([*self.schema.fields, StructField(column, LongType(), False)])

    def _finished(self, kind: str, column: str) -> list[int]:
        """Numbers of the folders below ``kind`` whose write has finished; none if nothing was written yet."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        folder = hadoop.Path(f"{self.root}/{kind}")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        paths = [entry.getPath() for entry in files.listStatus(folder) if entry.getPath().getName().startswith(f"{column}=")]
        return [int(p.getName().split("=")[1]) for p in paths if files.exists(hadoop.Path(p, "_SUCCESS"))]

    def _folders(self, kind: str, column: str, numbers: Sequence[int]) -> DataFrame:
        """Rows of these folders with their number as ``batch_id``."""
        if not numbers:
            return self.spark.createDataFrame([], self._with("batch_id"))
        reader = self.spark.read.schema(self._with(column)).option("basePath", f"{self.root}/{kind}")
        return reader.parquet(*[f"{self.root}/{kind}/{column}={n}" for n in numbers]).withColumnRenamed(column, "batch_id")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store one batch's rows, replacing an earlier attempt of the same batch."""
        rows.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.root}/log/batch_id={batch_id}"
        )

    def snapshot_through(self, before: int | None = None) -> int | None:
        """The newest finished snapshot's last folded batch, below ``before`` when given."""
        return max((n for n in self._finished("snapshots", "through") if before is None or n < before), default=None)

    def _to_read(self, before: int | None, snapshot_before: int | None) -> tuple[list[int], list[int]]:
        """The newest usable snapshot, if there is one, and the batches after it."""
        through = self.snapshot_through(before if snapshot_before is None else snapshot_before)
        batches = [n for n in self._finished("log", "batch_id")
                   if (before is None or n < before) and (through is None or n > through)]
        return [] if through is None else [through], batches

    def _rows(self, snapshots: list[int], batches: list[int]) -> DataFrame:
        log = self._folders("log", "batch_id", batches)
        return self._folders("snapshots", "through", snapshots).unionByName(log) if snapshots else log

    def read(self, before: int | None = None, snapshot_before: int | None = None) -> DataFrame:
        """Logged rows with their ``batch_id``: the newest usable snapshot (as one batch) plus later batches.

        ``snapshot_before`` leaves out newer snapshots, such as the one that is being written.
        """
        return self._rows(*self._to_read(before, snapshot_before))

    def latest(self, keys: Sequence[str], before: int | None = None, snapshot_before: int | None = None) -> DataFrame:
        """Per key, the row written by the highest batch."""
        values = [f.name for f in self.schema.fields if f.name not in keys]
        picked = F.max_by(F.struct(*values), "batch_id").alias("row")
        rows = self.read(before, snapshot_before)
        return rows.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"row.{v}").alias(v) for v in values])

    def summed(
        self, keys: Sequence[str], columns: Sequence[str], before: int | None = None, snapshot_before: int | None = None,
        keys_once: bool = False,
    ) -> DataFrame:
        """Per key, the sum of each of ``columns`` over all batches.

        ``keys_once`` says that no batch has a key twice. The rows of a single batch, such as an initial load, are the sums then and
        need no shuffle.
        """
        snapshots, batches = self._to_read(before, snapshot_before)
        rows = self._rows(snapshots, batches)
        if keys_once and len(snapshots) + len(batches) == 1:
            return rows.select(*keys, *columns)
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns])

    def compact(self, folded: DataFrame, through: int) -> None:
        """Store ``folded`` (the log read as ``latest`` or ``summed`` before ``through + 1``) as a snapshot.

        Rewriting the same snapshot on a replay gives the same rows, so compaction is idempotent too.
        """
        folded.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            f"{self.root}/snapshots/through={through}"
        )

    def compact_latest(self, keys: Sequence[str], through: int) -> None:
        """Snapshot of the latest row per key over batches up to ``through``."""
        self.compact(self.latest(keys, before=through + 1, snapshot_before=through), through)

    def compact_summed(self, keys: Sequence[str], columns: Sequence[str], through: int) -> None:
        """Snapshot of the per-key sums over batches up to ``through``."""
        self.compact(self.summed(keys, columns, before=through + 1, snapshot_before=through), through)
