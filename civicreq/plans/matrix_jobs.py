"""Matrix jobs over a data folder's ``matrix_entries`` table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicreq.operators import matrix as mx
from civicreq.sources.matrices import read_matrix_text
from civicreq.sources.tables import read_matrix_entries
from civicreq.sources.workspace import new_work_dir


@dataclass(frozen=True)
class MatrixRun:
    """Outputs of one matrix product run."""

    product_path: str
    text_path: str
    quality_path: str
    invalid_path: str
    n_invalid: int


def run_matrix_job(
    spark: SparkSession, entries_path: str, output_path: str, write_text: bool = True, input_format: str = "parquet"
) -> MatrixRun:
    """Read coordinate entries (a Parquet table, or ``text`` lines ``tag,i,j,value``), validate them, multiply ``A x B`` and
    write the product.

    Writes ``<output>/invalid_entries`` (the quarantined entries), ``<output>/quality`` (entry counts by
    outcome), ``<output>/product`` (Parquet ``i, j, value``) and, unless ``write_text`` is off, ``<output>/text`` (lines
    ``i j value`` with six decimals). Returns the paths and the number of invalid entries, which are counted and left out.
    """
    entries = read_matrix_text(spark, entries_path) if input_format == "text" else spark.read.parquet(entries_path)
    invalid_path = f"{output_path}/invalid_entries"
    quality_path = f"{output_path}/quality"
    product_path = f"{output_path}/product"
    product = mx.matmul(mx.matrix_cells(entries, mx.MATRIX_A), mx.matrix_cells(entries, mx.MATRIX_B))
    writes = [
        (mx.classify_entries(entries).where(~F.col("valid")), invalid_path),
        (mx.entry_quality(entries), quality_path),
        (product, product_path),
    ]
    # The three outputs are independent jobs; submitting them together lets their tasks share the cluster.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        list(pool.map(lambda item: item[0].write.mode("overwrite").parquet(item[1]), writes))
    quality = spark.read.parquet(quality_path)
    n_invalid = quality.where(F.col("outcome") == "invalid").agg(F.sum("n")).first()[0] or 0
    text_path = f"{output_path}/text"
    if write_text:
        mx.format_lines(spark.read.parquet(product_path)).write.mode("overwrite").text(text_path)
    return MatrixRun(product_path, text_path, quality_path, invalid_path, int(n_invalid))


def _entries_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/matrix_entries.parquet"


def matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole matrix job; returns the written product ``i, j, value``."""
    run = run_matrix_job(spark, _entries_path(data_dir), new_work_dir(spark, "matrix"), write_text=False)
    return spark.read.schema("i bigint, j bigint, value double").parquet(run.product_path)


def multiplied_files(spark: SparkSession, entries_path: str) -> DataFrame:
    """The product of the matrices in text files of ``tag,i,j,value`` lines; it is also written as text."""
    run = run_matrix_job(spark, entries_path, new_work_dir(spark, "matrix-files"), input_format="text")
    return spark.read.schema("i bigint, j bigint, value double").parquet(run.product_path)


def matrix_product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product written as text lines ``i j value``; returns the lines read back."""
    run = run_matrix_job(spark, _entries_path(data_dir), new_work_dir(spark, "matrix"))
    return spark.read.text(run.text_path).withColumnRenamed("value", "line")


def matrix_entry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry with its matrix, validity and whether a later entry supersedes it.

    The invalid entries are also written to a quarantine table under the shared folder.
    """
    entries = read_matrix_entries(spark, data_dir)
    quarantine = new_work_dir(spark, "matrix-quarantine")
    mx.classify_entries(entries).where(~F.col("valid")).write.mode("overwrite").parquet(quarantine)
    return mx.entry_report(entries)


def matrix_entry_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry counts per matrix and outcome."""
    return mx.entry_quality(read_matrix_entries(spark, data_dir))


def deduplicated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matrix and cell, the last valid entry and how many valid entries the cell had."""
    return mx.latest_cells(read_matrix_entries(spark, data_dir)).select(
        "matrix", "i", "j", "value", "entry_seq", "n_entries"
    )


def partial_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product ``A[i,k] * B[k,j]`` of the matrix product."""
    entries = read_matrix_entries(spark, data_dir)
    return mx.partial_products(mx.matrix_cells(entries, mx.MATRIX_A), mx.matrix_cells(entries, mx.MATRIX_B))


def summed_partial_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial products summed per output cell (equals the matrix product)."""
    return mx.sum_cells(partial_products(spark, data_dir))


def matrix_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and stored cells of each matrix, inferred from its entries."""
    return mx.dimensions(read_matrix_entries(spark, data_dir))


def gram_matrix_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """``B^T B`` as coordinate entries ``j1, j2, value``."""
    return mx.gram(mx.matrix_cells(read_matrix_entries(spark, data_dir), mx.MATRIX_B))


def dominant_singular_value_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest singular value of B and the number of passes it took."""
    sigma, passes = mx.dominant_singular_value(mx.matrix_cells(read_matrix_entries(spark, data_dir), mx.MATRIX_B))
    return spark.createDataFrame([(float(sigma), int(passes))], "sigma double, iterations int")
