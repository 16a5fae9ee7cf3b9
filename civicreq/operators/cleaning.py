"""Cleaning of the raw request export.

Each step is a plain ``DataFrame -> DataFrame`` function; ``clean_rows`` chains the row rules lazily and
``clean_requests`` adds the column profile that prunes sparse columns. Every rule is a projection or a filter
made of built-in expressions, so the whole chain runs shuffle-free inside whole-stage code generation.

The rules, in order:

1. read ``Unspecified`` and empty text as NULL;
2. parse the three export dates into zone-less timestamps (bad text becomes NULL);
3. optionally back-fill a Closed request's missing close date from its last update (off by default);
4. ``time_to_resolve`` = calendar days from creation to closing, computed now (later repairs leave it stale);
5. drop rows without a close date, a last-update date or a status (open requests without a close date go too);
6. a Closed request closed before its creation takes its last update as close date, when that is later
   than both;
7. a Pending request's close date becomes NULL;
8. complaint types are rewritten by the ordered category rules;
9. a missing borough is imputed from the ZIP ranges (a stated borough, even ``N/A``, is kept);
10. ``location`` and ``park_borough`` are dropped, then rows still without a borough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicreq.functions.boroughs import ZIP_RANGES, borough_for_zip
from civicreq.functions.categories import CATEGORY_RULES, normalize_complaint_type
from civicreq.functions.missing import NULL_TOKENS, null_tokens_to_null
from civicreq.functions.timestamps import parse_export_timestamp
from civicreq.operators.profile import (
    PROTECTED_COLUMNS,
    SPARSE_THRESHOLD_PCT,
    columns_to_drop,
    missing_value_profile,
    sparse_column_decision,
)

CREATED = "created_date"
CLOSED = "closed_date"
UPDATED = "resolution_action_updated_date"
DATE_COLUMNS: tuple[str, ...] = (CREATED, CLOSED, UPDATED)
REQUIRED_COLUMNS: tuple[str, ...] = (CLOSED, UPDATED, "status")
ALWAYS_DROPPED: tuple[str, ...] = ("location", "park_borough")
RESOLUTION_DAYS = "time_to_resolve"


def _c(name: str) -> Column:
    return F.col(name)


def read_null_tokens(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Turn the reader's null tokens into NULL in every text column."""
    return null_tokens_to_null(df, tokens)


def parse_timestamps(df: DataFrame, cols: tuple[str, ...] = DATE_COLUMNS) -> DataFrame:
    """Parse the export date texts in place into ``TIMESTAMP_NTZ``; unparseable text becomes NULL."""
    return df.withColumns({c: parse_export_timestamp(c) for c in cols})


def add_resolution_days(df: DataFrame, start: str = CREATED, end: str = CLOSED, out: str = RESOLUTION_DAYS) -> DataFrame:
    """Calendar days from the date of ``start`` to the date of ``end``; negative or NULL allowed."""
    return df.withColumn(out, F.datediff(F.to_date(_c(end)), F.to_date(_c(start))))


def drop_incomplete(df: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows whose ``required`` columns are all non-NULL."""
    return df.dropna(how="any", subset=list(required))


def backfill_closed(df: DataFrame) -> DataFrame:
    """A Closed request without a close date takes its last update, when that is later than its creation."""
    cond = _c(CLOSED).isNull() & (_c("status") == "Closed") & (_c(UPDATED) > _c(CREATED))
    return df.withColumn(CLOSED, F.when(cond, _c(UPDATED)).otherwise(_c(CLOSED)))


def repair_condition() -> Column:
    """Rows whose close date the cleaning repairs from the last update."""
    return (
        (_c("status") == "Closed")
        & (_c(CLOSED) < _c(CREATED))
        & (_c(UPDATED) > _c(CLOSED))
        & (_c(UPDATED) > _c(CREATED))
    )


def repair_inverted_close(df: DataFrame) -> DataFrame:
    """Closed requests closed before creation take the last update as close date (see ``repair_condition``)."""
    return df.withColumn(CLOSED, F.when(repair_condition(), _c(UPDATED)).otherwise(_c(CLOSED)))


def clear_pending_close(df: DataFrame) -> DataFrame:
    """A request with status exactly ``Pending`` has no close date yet."""
    return df.withColumn(CLOSED, F.when(_c("status") == "Pending", F.lit(None)).otherwise(_c(CLOSED)))


def normalize_categories(
    df: DataFrame, col: str = "complaint_type", rules: tuple[tuple[str, str], ...] = CATEGORY_RULES
) -> DataFrame:
    """Rewrite complaint types by the ordered category ``rules`` (pattern, replacement)."""
    return df.withColumn(col, normalize_complaint_type(col, rules))


def impute_borough(
    df: DataFrame,
    target: str = "borough",
    zip_col: str = "incident_zip",
    ranges: tuple[tuple[str, int, int], ...] = ZIP_RANGES,
) -> DataFrame:
    """Fill a NULL ``target`` from inclusive ZIP ``ranges`` (first match wins); a stated value is never changed."""
    return df.withColumn(target, F.coalesce(_c(target), borough_for_zip(zip_col, ranges)))


def drop_columns(df: DataFrame, cols: tuple[str, ...] = ALWAYS_DROPPED) -> DataFrame:
    """Drop columns by name; absent names are ignored."""
    return df.drop(*cols)


def require_borough(df: DataFrame, col: str = "borough") -> DataFrame:
    """Drop rows still without a borough."""
    return df.dropna(subset=[col])


def parsed_rows(raw: DataFrame, backfill: bool = False) -> DataFrame:
    """Rules 1-4: null tokens read, dates parsed, optional back-fill and ``time_to_resolve``. Keeps every row.

    Dates are parsed from the raw text first: a null token never parses, so the result is the same, and the
    parse does not carry the token check inside each of its substrings. The text columns that remain are
    then read with the null tokens.
    """
    df = read_null_tokens(parse_timestamps(raw))
    if backfill:
        df = backfill_closed(df)
    return add_resolution_days(df)


def repaired_rows(parsed: DataFrame) -> DataFrame:
    """Rules 5-9 on parsed rows: incomplete rows dropped, close dates repaired, types and boroughs fixed."""
    return (
        parsed.transform(drop_incomplete)
        .transform(repair_inverted_close)
        .transform(clear_pending_close)
        .transform(normalize_categories)
        .transform(impute_borough)
    )


def clean_rows(raw: DataFrame, backfill: bool = False, drop: tuple[str, ...] = ALWAYS_DROPPED) -> DataFrame:
    """All row rules of the cleaning, without the column profile. Lazy and shuffle-free.

    Reports use this directly: the profile only decides which columns exist, never which rows survive.
    """
    return require_borough(drop_columns(repaired_rows(parsed_rows(raw, backfill)), drop))


def clean_requests(
    raw: DataFrame,
    backfill: bool = False,
    threshold_pct: float = SPARSE_THRESHOLD_PCT,
    protected: tuple[str, ...] = PROTECTED_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """The whole cleaning: profile raw columns, drop the sparse ones, then apply every row rule.

    Returns ``(cleaned, decision)`` where ``decision`` is the per-column profile with its ``dropped`` flag.
    Runs one action: the profile aggregate (a single scan) that decides which columns to drop.
    """
    decision = sparse_column_decision(missing_value_profile(raw), threshold_pct, protected).cache()
    sparse = columns_to_drop(decision)
    cleaned = clean_rows(raw.drop(*sparse), backfill=backfill)
    return cleaned, decision


def cleaning_rejects(raw: DataFrame, backfill: bool = False) -> DataFrame:
    """Every raw row that cleaning removes, with the reason: ``incomplete`` or ``no_borough``.

    ``unique_key, reason, raw_borough, raw_zip``; raw values are as read (null tokens already NULL).
    Together with ``clean_rows`` this accounts for every raw row exactly once.
    """
    parsed = parsed_rows(raw, backfill)
    incomplete = F.lit(False)
    for c in REQUIRED_COLUMNS:
        incomplete = incomplete | _c(c).isNull()
    imputed = F.coalesce(_c("borough"), borough_for_zip("incident_zip"))
    reason = F.when(incomplete, F.lit("incomplete")).when(imputed.isNull(), F.lit("no_borough"))
    return parsed.select(
        "unique_key",
        reason.alias("reason"),
        _c("borough").alias("raw_borough"),
        _c("incident_zip").alias("raw_zip"),
    ).where(F.col("reason").isNotNull())
