"""Missing-value profiling and the sparse-column decision.

The profile is one aggregate over the table: a ``count_if`` per column shares a single scan, instead of one
job per column. Its result has one row per input column, so collecting the decision is bounded by the schema,
never by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from civicreq.functions.missing import MISSING_TOKENS, is_missing

# Columns the cleaning works on; they are never dropped as sparse.
PROTECTED_COLUMNS: tuple[str, ...] = (
    "created_date",
    "closed_date",
    "resolution_action_updated_date",
    "status",
    "complaint_type",
    "borough",
    "incident_zip",
)

SPARSE_THRESHOLD_PCT = 60.0


def missing_value_profile(df: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """One row per column: ``column_name, n_rows, n_missing, missing_pct``.

    Text columns count NULL and the exact ``tokens``; other columns count only NULL.
    ``missing_pct = 100 * n_missing / n_rows`` (NULL for an empty table).
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for idx, field in enumerate(fields):
        text = isinstance(field.dataType, StringType)
        aggs.append(F.count_if(is_missing(F.col(field.name), text, tokens)).alias(f"m{idx}"))
    totals = df.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(F.lit(field.name).alias("column_name"), F.col(f"m{idx}").alias("n_missing"))
            for idx, field in enumerate(fields)
        ]
    )
    return (
        totals.select("n_rows", F.inline(per_column))
        .select(
            "column_name",
            "n_rows",
            "n_missing",
            F.try_divide(F.lit(100.0) * F.col("n_missing"), F.col("n_rows")).alias("missing_pct"),
        )
    )


def sparse_column_decision(
    profile: DataFrame,
    threshold_pct: float = SPARSE_THRESHOLD_PCT,
    protected: tuple[str, ...] = PROTECTED_COLUMNS,
) -> DataFrame:
    """``column_name, missing_pct, dropped``: drop strictly above ``threshold_pct`` unless protected.

    A column exactly at the threshold is kept; an empty table (NULL percentages) drops nothing.
    """
    dropped = (F.col("missing_pct") > F.lit(float(threshold_pct))) & ~F.col("column_name").isin(*protected)
    return profile.select("column_name", "missing_pct", F.coalesce(dropped, F.lit(False)).alias("dropped"))


def columns_to_drop(decision: DataFrame) -> list[str]:
    """Run the decision (an action) and return the names to drop. One small row per column comes back."""
    return [r["column_name"] for r in decision.where("dropped").select("column_name").collect()]


def drop_sparse_columns(
    df: DataFrame,
    max_pct: float = SPARSE_THRESHOLD_PCT,
    keep: tuple[str, ...] = PROTECTED_COLUMNS,
    tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """``df`` without the columns whose missing share is strictly above ``max_pct`` (``keep`` never dropped).

    Runs one action: the single-scan profile that decides the columns.
    """
    decision = sparse_column_decision(missing_value_profile(df, tokens), max_pct, keep)
    return df.drop(*columns_to_drop(decision))


def sampled_missing_profile(
    df: DataFrame,
    fraction: float = 0.01,
    min_rows: int = 20000,
    seed: int = 17,
    tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Estimate each column's missing percentage from a uniform Bernoulli sample of rows.

    The sampling fraction is ``fraction`` but raised so that the sample holds at least ``min_rows`` rows (all
    rows when the table is smaller). The fraction carries a six-sigma margin over ``min_rows``; if a draw still
    falls short, it is redrawn with the next seed until it is large enough. Returns ``column_name, n_sampled, missing_pct``. Runs actions:
    the table count and the check of the sample size.
    """
    total = df.count()
    margin = 6.0 * (min_rows**0.5)
    share = min(1.0, max(fraction, (min_rows + margin) / max(total, 1)))
    while True:
        sample = df if total <= min_rows or share >= 1.0 else df.sample(withReplacement=False, fraction=share, seed=seed)
        profile = missing_value_profile(sample, tokens).cache()
        drawn = profile.select(F.max("n_rows")).first()[0] or 0
        if drawn >= min(min_rows, total):
            return profile.select("column_name", F.col("n_rows").alias("n_sampled"), "missing_pct")
        profile.unpersist()
        seed += 1
