"""Matrix entries as text: ``tag,i,j,value`` lines in, ``i j value`` lines out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicreq.operators.matrix import MATRIX_A, MATRIX_B, format_lines, matrix_cells

ENTRY_TEXT_SCHEMA = "tag string, i bigint, j bigint, value double"


def read_matrix_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``tag,i,j,value`` lines into ``entry_seq, tag, i, j, value``.

    Blanks around fields are ignored and a malformed line fails the read (``FAILFAST``) rather than being
    skipped. ``entry_seq`` orders lines by file name, then by their place in the file, so a later line for the
    same cell replaces an earlier one.
    """
    entries = (
        spark.read.schema(ENTRY_TEXT_SCHEMA)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .csv(path)
    )
    # Spark may read larger files first, so row ids alone do not follow the files.
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
    return entries.select(place.alias("entry_seq"), F.trim("tag").alias("tag"), "i", "j", "value")


def read_matrices(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read ``tag,i,j,value`` lines and return the counted cells ``(A, B)``, each as ``i, j, value``.

    A tag of exactly ``A`` is A and any other tag is B; invalid entries are left out and the last line for a
    cell wins.
    """
    entries = read_matrix_text(spark, path)
    return matrix_cells(entries, MATRIX_A), matrix_cells(entries, MATRIX_B)


def write_matrix_text(product: DataFrame, path: str) -> None:
    """Write ``i j value`` lines with six decimals, replacing ``path``."""
    format_lines(product).write.mode("overwrite").text(path)
