"""Reference SQL (DuckDB dialect) for the whole cleaned table, every column, over ``service_requests``."""

from civicreq.plans.request_reports_sql import NORMALIZE_SQL, RAW_COLUMNS, ZIP_BOROUGH_SQL, null_tokens_sql, parsed_sql

_DATES = ("created_date", "closed_date", "resolution_action_updated_date")

# Output columns of the cleaned table for these tables: the raw columns without the two always-dropped ones and
# the two the profile finds more than 60% missing, plus the duration.
CLEANED_COLUMNS = tuple(
    c for c, _ in RAW_COLUMNS if c not in ("location", "park_borough", "landmark", "facility_type")
) + ("time_to_resolve",)


def cleaned_table_sql(
    backfill: bool = False,
    extra: tuple[str, ...] = (),
    columns: tuple[str, ...] = CLEANED_COLUMNS,
    source: str = "service_requests",
) -> str:
    """The cleaned rows of ``source`` with ``columns`` followed by ``extra`` raw columns (null tokens read)."""
    read = []
    for name, is_text in RAW_COLUMNS:
        if name in _DATES:
            read.append(f"{parsed_sql(null_tokens_sql(name))} AS {name}")
        elif is_text:
            read.append(f"{null_tokens_sql(name)} AS {name}")
        else:
            read.append(name)
    closed = "closed_date"
    if backfill:
        closed = (
            "CASE WHEN closed_date IS NULL AND status = 'Closed' AND resolution_action_updated_date > created_date "
            "THEN resolution_action_updated_date ELSE closed_date END"
        )
    final = {
        "closed_date": (
            "CASE WHEN status = 'Pending' THEN NULL WHEN status = 'Closed' AND closed_date < created_date "
            "AND resolution_action_updated_date > closed_date AND resolution_action_updated_date > created_date "
            "THEN resolution_action_updated_date ELSE closed_date END"
        ),
        "complaint_type": NORMALIZE_SQL,
        "borough": f"COALESCE(borough, {ZIP_BOROUGH_SQL})",
    }
    out = [f"{final.get(c, c)} AS {c}" for c in (*columns, *extra)]
    return f"""WITH nulled AS (SELECT {', '.join(read)} FROM {source}),
filled AS (SELECT * REPLACE ({closed} AS closed_date) FROM nulled),
timed AS (SELECT *, CAST(date_diff('day', CAST(created_date AS DATE), CAST(closed_date AS DATE)) AS INTEGER)
  AS time_to_resolve FROM filled),
complete AS (SELECT * FROM timed WHERE closed_date IS NOT NULL AND resolution_action_updated_date IS NOT NULL
  AND status IS NOT NULL)
SELECT {', '.join(out)} FROM complete WHERE COALESCE(borough, {ZIP_BOROUGH_SQL}) IS NOT NULL"""


CLEANED_REQUESTS_SQL = cleaned_table_sql()
CLEANED_REQUESTS_BACKFILL_SQL = cleaned_table_sql(backfill=True)
CLEANED_BY_YEAR_SQL = f"""SELECT *, CAST(year(created_date) AS INTEGER) AS created_year FROM ({CLEANED_REQUESTS_SQL})"""
STREAMED_CLEANED_REQUESTS_SQL = cleaned_table_sql(extra=("landmark", "facility_type"))

REQUESTS_IN_AREA_SQL = f"""SELECT * FROM ({CLEANED_REQUESTS_SQL}) WHERE latitude BETWEEN 40.60 AND 40.75 AND longitude BETWEEN -74.00 AND -73.85
  AND created_date >= TIMESTAMP '2015-01-01' AND created_date < TIMESTAMP '2016-01-01'"""
