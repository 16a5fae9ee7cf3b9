"""Missing-value tokens of the request export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Text the reader turns into NULL: the export's placeholder and the empty field.
NULL_TOKENS: tuple[str, ...] = ("Unspecified", "")

# Text the missing-value profile counts as missing (besides NULL). Matching is exact: case and blanks matter.
MISSING_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "Unspecified", "0 Unspecified")


def is_missing(c: Column, is_text: bool = True, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when a value is NULL or, for text, exactly one of ``tokens``."""
    if not is_text or not tokens:
        return c.isNull()
    return c.isNull() | c.isin(*tokens)


def null_tokens_to_null(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Read every text column's exact ``tokens`` as NULL, in one projection."""
    if not tokens:
        return df
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)
