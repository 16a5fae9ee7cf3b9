"""Python work over DataFrame columns in bounded pieces.

Spark hands a task its rows as Arrow batches; the functions here cut those into pieces of a few megabytes of text,
so that a task's memory does not depend on how long the texts are (one text is the smallest piece).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

PIECE_BYTES = 4 << 20


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows whose ``column`` holds at most ``limit`` bytes together, or a single row."""
    values = batch.column(column)
    if pa.types.is_list(values.type):
        sizes = pc.multiply(pc.list_value_length(values), 4)
    else:
        sizes = pc.binary_length(values)
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def with_columns(
    df: DataFrame,
    column: str,
    fields: list[StructField],
    make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    limit: int = PIECE_BYTES,
) -> DataFrame:
    """``df`` with new columns computed from ``column``.

    ``make`` runs once in each task and returns the function that turns a piece of the column into one array for each
    of ``fields``. A column of ``df`` that has the name of a new one is replaced, as ``withColumn`` does.
    """
    new = [f.name for f in fields]
    kept = [c for c in df.columns if c not in new]
    schema = StructType([f for f in df.schema.fields if f.name in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for piece in pieces(batch, column, limit):
                arrays = [piece.column(c) for c in kept] + compute(piece.column(column))
                yield pa.RecordBatch.from_arrays(arrays, names=kept + new)

    return df.select(*{*kept, column}).mapInArrow(run, schema)
