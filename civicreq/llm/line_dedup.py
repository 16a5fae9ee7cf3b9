"""Removes lines that many documents share, such as licence headers, menus and boilerplate.

How many documents have each line is kept in levelled sorted runs: every batch of documents is merged with the runs so far,
leaves out the lines that they already know to be frequent, and adds its own counts as a new run. Runs of one level are
merged into one of the next, so that their number grows with the logarithm of the number of batches. Lines are known by
64-bit hashes; a rare line that has the hash of a frequent one would go with it.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicreq.sources.workspace import new_work_dir

#: ASCII white space, which does not count at either end of a line.
BLANKS = " \t\n\x0b\x0c\r"


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def hash_lines(text: Column) -> Column:
    """A hash of each line of a text without the white space around it and with A-Z in lower case; null if nothing is left."""
    lower = F.lower(text)
    other = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # On a text of ASCII characters alone, which is most common, the fast function does the same.
    folded = F.when(F.octet_length(text) == F.length(text), lower).otherwise(other)
    trimmed = F.transform(split_lines(folded), lambda line: F.btrim(line, F.lit(BLANKS)))
    return F.transform(trimmed, lambda line: F.when(line != "", F.xxhash64(line)))


class LineRuns:
    """Number of documents that have each line, in sorted runs below ``folder``.

    A run is a table of line hashes and counts in buckets of hashes, so merging runs moves no rows between tasks. When a level
    has ``fan_in`` runs, they are merged into one run of the next level. A line that a run knows to be in ``min_documents``
    documents is frequent, and later batches don't store it again.
    """

    def __init__(self, spark: SparkSession, folder: str, min_documents: int, fan_in: int = 2, buckets: int | None = None):
        self.spark, self.folder, self.min_documents, self.fan_in = spark, folder, min_documents, fan_in
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def runs(self) -> list[DataFrame]:
        """All runs, the largest first."""
        return [self.spark.table(name) for level in reversed(self.levels) for name in level]

    def write_run(self, counts: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        counts.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line").option(
            "path", f"{self.folder}/{name}").saveAsTable(name)
        return name

    def add(self, lines: DataFrame) -> None:
        """Adds a batch: one row in ``line`` for each document and distinct line of it."""
        counts = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"))
        for run in self.runs():
            counts = counts.join(run.where(F.col("n") >= self.min_documents), "line", "left_anti")
        run, level = self.write_run(counts), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fan_in:
                return
            run = self.write_run(self.total([self.spark.table(name) for name in self.levels[level]]))
            self.forget(self.levels[level])
            self.levels[level], level = [], level + 1

    def total(self, runs: list[DataFrame]) -> DataFrame:
        """Counts of all runs together, by merging them two at a time.

        (Sums over a union of bucketed tables come out wrong in Spark 4.1.2, which takes equal buckets for one partition.)
        """
        counts = runs[0]
        for run in runs[1:]:
            more = run.withColumnRenamed("n", "more")
            counts = counts.join(more, "line", "full").select("line", F.expr("coalesce(n, 0) + coalesce(more, 0)").alias("n"))
        return counts

    def frequent(self) -> DataFrame:
        """``line`` for every line in at least ``min_documents`` documents."""
        runs = self.runs()
        if not runs:
            return self.spark.createDataFrame([], "line long")
        return self.total(runs).where(F.col("n") >= self.min_documents).select("line")

    def forget(self, names: list[str]) -> None:
        """Takes runs out of the session's catalogue; their files stay."""
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        for level in self.levels:
            self.forget(level)
        self.levels = []


def drop_frequent_lines(
    df: DataFrame, text: str = "text", key: str = "doc_id", min_documents: int = 10, batches: int = 4
) -> DataFrame:
    """``key``, ``text`` without frequent lines, ``n_lines`` before dropping and ``n_dropped``, for every row of ``df``.

    A line is frequent if at least ``min_documents`` documents have it, whatever white space surrounds it and whether A-Z are
    capitals or not. It goes from every document; a line of white space alone never does. The other lines stay as they are,
    also if they repeat within a document. A null or empty text has one empty line. Documents are added to the runs in so
    many ``batches``. Keys are distinct whole numbers; other columns of ``df`` are ignored.
    """
    spark, folder = df.sparkSession, new_work_dir(df.sparkSession, "line-dedup")
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("content"))
    batch = F.pmod(F.xxhash64("id"), F.lit(batches)).alias("batch")
    rows.select("id", hash_lines(F.col("content")).alias("lines"), batch).write.partitionBy("batch").parquet(f"{folder}/lines")
    hashed = spark.read.schema("id long, lines array<long>, batch int").parquet(f"{folder}/lines")

    runs = LineRuns(spark, f"{folder}/runs", min_documents)
    for number in range(batches):
        own = hashed.where(F.col("batch") == number)
        runs.add(own.select(F.explode(F.array_compact(F.array_distinct("lines"))).alias("line")))
    runs.frequent().write.parquet(f"{folder}/frequent")
    runs.close()

    placed = hashed.select("id", F.posexplode("lines").alias("place", "line")).where("line is not null")
    gone = placed.join(spark.read.parquet(f"{folder}/frequent"), "line", "left_semi").groupBy("id").agg(
        F.collect_list("place").alias("gone"))
    lines = split_lines(F.col("content"))
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    kept = F.when(F.col("gone").isNull(), F.coalesce("content", F.lit(""))).otherwise(
        F.array_join(F.transform(stay, lambda place: F.get(lines, place)), "\n"))
    return rows.join(gone, "id", "left").select(
        F.col("id").alias(key), kept.alias(text), F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))
