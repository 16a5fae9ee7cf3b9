"""Reference SQL (DuckDB dialect) for the cleaning audits and the request reports.

Each constant states one query's result over the tables registered as views under their own names. Tests run
it in DuckDB and compare with the Spark job of the same name. ``CLEANED_REQUESTS_CTE`` restates the cleaning
rules once and every report builds on it.
"""

# The exact export timestamp form (RE2, matched in full).
_TS = "(0[1-9]|1[0-2])/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)"


def parsed_sql(col: str) -> str:
    """The export timestamp text ``col`` parsed, NULL unless it has the exact form."""
    return f"CASE WHEN regexp_full_match({col}, '{_TS}') THEN try_strptime({col}, '%m/%d/%Y %I:%M:%S %p') END"


def null_tokens_sql(col: str) -> str:
    """``col`` with the reader's null tokens as NULL."""
    return f"NULLIF(NULLIF({col}, 'Unspecified'), '')"


_ZIPN = "CASE WHEN regexp_full_match(trim(incident_zip), '[0-9]+') THEN TRY_CAST(trim(incident_zip) AS BIGINT) END"

ZIP_BOROUGH_SQL = (
    f"CASE WHEN ({_ZIPN}) BETWEEN 10451 AND 10475 THEN 'BRONX' "
    f"WHEN ({_ZIPN}) BETWEEN 11201 AND 11239 THEN 'BROOKLYN' "
    f"WHEN ({_ZIPN}) BETWEEN 10001 AND 10280 THEN 'MANHATTAN' "
    f"WHEN ({_ZIPN}) BETWEEN 10301 AND 10314 THEN 'STATEN ISLAND' "
    f"WHEN ({_ZIPN}) BETWEEN 11354 AND 11697 THEN 'QUEENS' END"
)

NORMALIZE_SQL = (
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(complaint_type, "
    "'Street.*', 'Street Complaint', 'g'), 'Highway.*', 'Highway Complaint', 'g'), "
    "'Noise.*', 'Noise Complaint', 'g'), 'Taxi.*', 'Taxi Complaint', 'g'), 'Ferry.*', 'Ferry Complaint', 'g')"
)

PARSED_REQUESTS_CTE = f"""
nulled AS (
  SELECT unique_key, {null_tokens_sql('agency')} AS agency, {null_tokens_sql('created_date')} AS created_txt,
    {null_tokens_sql('closed_date')} AS closed_txt, {null_tokens_sql('resolution_action_updated_date')} AS updated_txt,
    {null_tokens_sql('status')} AS status, {null_tokens_sql('complaint_type')} AS complaint_type, {null_tokens_sql('borough')} AS borough,
    {null_tokens_sql('incident_zip')} AS incident_zip, {null_tokens_sql('incident_address')} AS incident_address,
    {null_tokens_sql('due_date')} AS due_date, {null_tokens_sql('open_data_channel_type')} AS channel
  FROM service_requests),
parsed AS (
  SELECT *, {parsed_sql('created_txt')} AS created, {parsed_sql('closed_txt')} AS closed0,
    {parsed_sql('updated_txt')} AS updated
  FROM nulled),
timed AS (
  SELECT *, CAST(date_diff('day', CAST(created AS DATE), CAST(closed0 AS DATE)) AS INTEGER) AS time_to_resolve
  FROM parsed)"""

CLEANED_REQUESTS_CTE = f"""WITH {PARSED_REQUESTS_CTE},
complete AS (SELECT * FROM timed WHERE closed0 IS NOT NULL AND updated IS NOT NULL AND status IS NOT NULL),
cleaned AS (
  SELECT unique_key, agency, status, incident_zip, incident_address, due_date, created, updated, time_to_resolve,
    channel,
    CASE WHEN status = 'Pending' THEN NULL
         WHEN status = 'Closed' AND closed0 < created AND updated > closed0 AND updated > created THEN updated
         ELSE closed0 END AS closed,
    {NORMALIZE_SQL} AS complaint_type,
    COALESCE(borough, {ZIP_BOROUGH_SQL}) AS borough
  FROM complete
  WHERE COALESCE(borough, {ZIP_BOROUGH_SQL}) IS NOT NULL),
five AS (SELECT * FROM cleaned WHERE borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')),
pop(borough, population) AS (VALUES ('BRONX', 1455720), ('BROOKLYN', 2629150), ('MANHATTAN', 1643734),
  ('QUEENS', 2333054), ('STATEN ISLAND', 476015))
"""

_MISSING_TOKENS = "('', 'NA', 'N/A', 'Unspecified', '0 Unspecified')"

PARSED_TIMESTAMPS_SQL = f"""WITH {PARSED_REQUESTS_CTE}
SELECT unique_key, created, closed0 AS closed, updated FROM parsed"""

RESOLUTION_DAYS_SQL = f"""WITH {PARSED_REQUESTS_CTE}
SELECT unique_key, created, closed0 AS closed, time_to_resolve FROM timed"""

REPAIRED_CLOSE_DATES_SQL = f"""WITH {PARSED_REQUESTS_CTE}
SELECT unique_key, created, closed0 AS old_closed, updated AS new_closed FROM timed
WHERE closed0 IS NOT NULL AND updated IS NOT NULL AND status IS NOT NULL
  AND status = 'Closed' AND closed0 < created AND updated > closed0 AND updated > created"""

PENDING_CLOSE_COUNTS_SQL = f"""WITH {PARSED_REQUESTS_CTE}
SELECT status, COUNT(*) AS n, CAST(COUNT(*) FILTER (WHERE status = 'Pending') AS BIGINT) AS n_cleared FROM timed
WHERE closed0 IS NOT NULL AND updated IS NOT NULL AND status IS NOT NULL GROUP BY status"""

COMPLAINT_TYPE_MAPPING_SQL = f"""SELECT complaint_type, {NORMALIZE_SQL} AS normalized, n FROM (
  SELECT {null_tokens_sql('complaint_type')} AS complaint_type, COUNT(*) AS n FROM service_requests GROUP BY 1)"""

BOROUGH_IMPUTATION_SQL = f"""WITH z AS (SELECT {null_tokens_sql('borough')} AS borough, {null_tokens_sql('incident_zip')} AS incident_zip
  FROM service_requests)
SELECT COALESCE(borough, {ZIP_BOROUGH_SQL}) AS borough,
  (borough IS NULL AND ({ZIP_BOROUGH_SQL}) IS NOT NULL) AS imputed, COUNT(*) AS n
FROM z GROUP BY 1, 2"""

UNMATCHED_ZIP_CODES_SQL = f"""WITH z AS (SELECT {null_tokens_sql('borough')} AS borough, {null_tokens_sql('incident_zip')} AS incident_zip
  FROM service_requests)
SELECT incident_zip,
  CASE WHEN incident_zip IS NULL THEN 'missing' WHEN ({_ZIPN}) IS NULL THEN 'not_integer'
       ELSE 'out_of_range' END AS reason,
  COUNT(*) AS n
FROM z WHERE borough IS NULL AND ({ZIP_BOROUGH_SQL}) IS NULL GROUP BY 1, 2"""

BOROUGH_ZIP_MISMATCH_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT borough, zip_borough, COUNT(*) AS n FROM (SELECT borough, {ZIP_BOROUGH_SQL} AS zip_borough FROM cleaned)
WHERE zip_borough IS NOT NULL AND borough <> zip_borough GROUP BY 1, 2"""

CLEANING_REJECTS_SQL = f"""WITH {PARSED_REQUESTS_CTE}
SELECT unique_key,
  CASE WHEN closed0 IS NULL OR updated IS NULL OR status IS NULL THEN 'incomplete' ELSE 'no_borough' END AS reason,
  borough AS raw_borough, incident_zip AS raw_zip
FROM timed
WHERE closed0 IS NULL OR updated IS NULL OR status IS NULL OR COALESCE(borough, {ZIP_BOROUGH_SQL}) IS NULL"""

PER_CAPITA_2016_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT p.borough, CAST(COALESCE(c.n, 0) AS BIGINT) AS n, COALESCE(c.n, 0) / p.population AS per_citizen
FROM pop p LEFT JOIN (SELECT borough, COUNT(*) AS n FROM cleaned
  WHERE created >= TIMESTAMP '2016-01-01' AND created < TIMESTAMP '2017-01-01' GROUP BY borough) c USING (borough)"""

PER_CAPITA_ALL_YEARS_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT p.borough, CAST(COALESCE(c.n, 0) AS BIGINT) AS n, COALESCE(c.n, 0) / p.population AS per_citizen
FROM pop p LEFT JOIN (SELECT borough, COUNT(*) AS n FROM cleaned GROUP BY borough) c USING (borough)"""

YEARLY_BOROUGH_COUNTS_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT borough, CAST(year(created) AS INTEGER) AS year, COUNT(*) AS n FROM five GROUP BY 1, 2
ORDER BY borough, year DESC NULLS LAST"""

STATUS_COUNTS_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT status, COUNT(status) AS n FROM cleaned GROUP BY status"""

YEARLY_COUNTS_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT CAST(year(created) AS INTEGER) AS year, COUNT(*) AS n FROM cleaned GROUP BY 1 ORDER BY 1 DESC NULLS LAST"""


def _cyclic(unit: str, predicate: str) -> str:
    return f"""{CLEANED_REQUESTS_CTE}
SELECT CAST({unit}(created) AS INTEGER) AS {unit}, COUNT(*) AS n FROM cleaned WHERE {predicate}
GROUP BY 1 ORDER BY 1 NULLS LAST"""


MONTHLY_HEAT_COUNTS_SQL = _cyclic("month", "upper(complaint_type) IN ('HEATING', 'HEAT/WATER')")
MONTHLY_NOISE_COUNTS_SQL = _cyclic("month", "complaint_type = 'Noise Complaint'")
MONTHLY_STREET_COUNTS_SQL = _cyclic("month", "starts_with(upper(complaint_type), 'STREET')")
HOURLY_NOISE_COUNTS_SQL = _cyclic("hour", "complaint_type = 'Noise Complaint'")
HOURLY_STREET_COUNTS_SQL = _cyclic("hour", "complaint_type = 'Street Complaint'")

DAILY_TYPE_COUNTS_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT CAST(created AS DATE) AS date, complaint_type, COUNT(*) AS n FROM cleaned
WHERE complaint_type IS NOT NULL GROUP BY 1, 2 ORDER BY 1 DESC NULLS LAST"""

TOP_FIVE_TYPES_BY_BOROUGH_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT borough, CAST(rank AS INTEGER) AS rank, year, complaint_type, n FROM (
  SELECT *, row_number() OVER (PARTITION BY borough
    ORDER BY year DESC NULLS LAST, n DESC, complaint_type ASC NULLS LAST) AS rank
  FROM (SELECT borough, CAST(year(created) AS INTEGER) AS year, complaint_type, COUNT(*) AS n
        FROM five GROUP BY 1, 2, 3))
WHERE rank <= 5"""

TOP_FIVE_TYPES_BY_BOROUGH_YEAR_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT borough, year, CAST(rank AS INTEGER) AS rank, complaint_type, n FROM (
  SELECT *, row_number() OVER (PARTITION BY borough, year ORDER BY n DESC, complaint_type ASC NULLS LAST) AS rank
  FROM (SELECT borough, CAST(year(created) AS INTEGER) AS year, complaint_type, COUNT(*) AS n
        FROM five GROUP BY 1, 2, 3))
WHERE rank <= 5"""

TOP_TEN_TYPES_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY n DESC, complaint_type ASC NULLS LAST) AS INTEGER) AS rank, complaint_type, n
FROM (SELECT complaint_type, COUNT(*) AS n FROM cleaned GROUP BY 1)
ORDER BY n DESC, complaint_type ASC NULLS LAST LIMIT 10"""

STATUS_SHARE_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT status, n, CAST(100 AS DOUBLE) * n / SUM(n) OVER () AS pct
FROM (SELECT status, COUNT(*) AS n FROM cleaned WHERE status IS NOT NULL GROUP BY 1)"""

MONTHLY_SERIES_TABLE_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT m.month, strftime(make_date(2000, m.month, 1), '%B') AS label,
  CAST(COALESCE(c.noise, 0) AS BIGINT) AS noise, CAST(COALESCE(c.street, 0) AS BIGINT) AS street,
  CAST(COALESCE(c.heat, 0) AS BIGINT) AS heat
FROM (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m
LEFT JOIN (SELECT CAST(month(created) AS INTEGER) AS month,
    COUNT(*) FILTER (WHERE complaint_type = 'Noise Complaint') AS noise,
    COUNT(*) FILTER (WHERE starts_with(upper(complaint_type), 'STREET')) AS street,
    COUNT(*) FILTER (WHERE upper(complaint_type) IN ('HEATING', 'HEAT/WATER')) AS heat
  FROM cleaned WHERE created IS NOT NULL GROUP BY 1) c USING (month)
ORDER BY m.month"""

HOURLY_SERIES_TABLE_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT h.hour, lpad(CAST(h.hour AS VARCHAR), 2, '0') AS label,
  CAST(COALESCE(c.noise, 0) AS BIGINT) AS noise, CAST(COALESCE(c.street, 0) AS BIGINT) AS street
FROM (SELECT CAST(range AS INTEGER) AS hour FROM range(0, 24)) h
LEFT JOIN (SELECT CAST(hour(created) AS INTEGER) AS hour,
    COUNT(*) FILTER (WHERE complaint_type = 'Noise Complaint') AS noise,
    COUNT(*) FILTER (WHERE complaint_type = 'Street Complaint') AS street
  FROM cleaned WHERE created IS NOT NULL GROUP BY 1) c USING (hour)
ORDER BY h.hour"""

_BOROUGH_YEAR_GRID = """grid AS (
  SELECT p.borough, p.population, CAST(y.range AS INTEGER) AS year,
    CAST(COALESCE(c.n, 0) AS BIGINT) AS n
  FROM pop p CROSS JOIN range({lo}, {hi}) y
  LEFT JOIN (SELECT borough, CAST(year(created) AS INTEGER) AS year, COUNT(*) AS n FROM five
             WHERE created IS NOT NULL GROUP BY 1, 2) c
    ON c.borough = p.borough AND c.year = y.range)"""

BOROUGH_YEAR_PER_CAPITA_SQL = f"""{CLEANED_REQUESTS_CTE}, {_BOROUGH_YEAR_GRID.format(lo=2010, hi=2018)}
SELECT borough, year, n, n / population AS per_citizen FROM grid"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""{CLEANED_REQUESTS_CTE}, {_BOROUGH_YEAR_GRID.format(lo=2010, hi=2018)}
SELECT borough, year, n, prev_n,
  CASE WHEN prev_n <> 0 THEN CAST(100 AS DOUBLE) * (n - prev_n) / prev_n END AS change_pct
FROM (SELECT *, lag(n) OVER (PARTITION BY borough ORDER BY year) AS prev_n FROM grid)"""

YEARLY_TREND_FIT_SQL = f"""{CLEANED_REQUESTS_CTE}, {_BOROUGH_YEAR_GRID.format(lo=2010, hi=2017)},
s AS (SELECT borough, COUNT(*) AS k, SUM(year - 2010) AS sx, SUM(n) AS sy, SUM((year - 2010) * n) AS sxy,
  SUM((year - 2010) * (year - 2010)) AS sxx FROM grid GROUP BY borough)
SELECT borough, CAST(k * sxy - sx * sy AS DOUBLE) / CAST(k * sxx - sx * sx AS DOUBLE) AS slope,
  CAST(sy * sxx - sx * sxy AS DOUBLE) / CAST(k * sxx - sx * sx AS DOUBLE) AS intercept_2010
FROM s"""

MONTHLY_BOROUGH_SERIES_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT p.borough, CAST(m.range AS DATE) AS month_start, CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM pop p CROSS JOIN range(DATE '2010-01-01', DATE '2017-02-01', INTERVAL 1 MONTH) m
LEFT JOIN (SELECT borough, CAST(date_trunc('month', created) AS DATE) AS month_start, COUNT(*) AS n
           FROM five WHERE created IS NOT NULL GROUP BY 1, 2) c
  ON c.borough = p.borough AND c.month_start = CAST(m.range AS DATE)"""

ROLLING_7DAY_COUNTS_SQL = f"""{CLEANED_REQUESTS_CTE},
daily AS (SELECT borough, CAST(created AS DATE) AS day, COUNT(*) AS n FROM five WHERE created IS NOT NULL
          GROUP BY 1, 2),
bounds AS (SELECT borough, MIN(day) AS lo, MAX(day) AS hi FROM daily GROUP BY 1),
days AS (SELECT b.borough, CAST(d.range AS DATE) AS day FROM bounds b,
         range(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) d),
filled AS (SELECT days.borough, days.day, CAST(COALESCE(daily.n, 0) AS BIGINT) AS n
           FROM days LEFT JOIN daily USING (borough, day))
SELECT borough, day, n,
  CAST(SUM(n) OVER (PARTITION BY borough ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS n_7d
FROM filled"""

TYPE_SHARE_BY_BOROUGH_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT borough, complaint_type, n, n / SUM(n) OVER (PARTITION BY borough) AS share
FROM (SELECT borough, complaint_type, COUNT(*) AS n FROM five GROUP BY 1, 2)"""

TYPE_HOUR_COUNTS_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT complaint_type, CAST(hour(created) AS INTEGER) AS hour, COUNT(*) AS n FROM cleaned
WHERE created IS NOT NULL GROUP BY 1, 2"""

SEASONAL_INDEX_BY_TYPE_SQL = f"""{CLEANED_REQUESTS_CTE},
c AS (SELECT complaint_type, CAST(month(created) AS INTEGER) AS month, COUNT(*) AS n FROM cleaned
      WHERE created IS NOT NULL AND complaint_type IS NOT NULL GROUP BY 1, 2),
g AS (SELECT t.complaint_type, CAST(m.range AS INTEGER) AS month, CAST(COALESCE(c.n, 0) AS BIGINT) AS n
      FROM (SELECT DISTINCT complaint_type FROM c) t CROSS JOIN range(1, 13) m
      LEFT JOIN c ON c.complaint_type = t.complaint_type AND c.month = m.range)
SELECT complaint_type, month, n, n / (SUM(n) OVER (PARTITION BY complaint_type) / CAST(12 AS DOUBLE)) AS index FROM g"""

RESOLUTION_DAYS_BY_TYPE_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT complaint_type, COUNT(*) AS n, COUNT(time_to_resolve) AS n_timed, AVG(time_to_resolve) AS avg_days,
  MIN(time_to_resolve) AS min_days, MAX(time_to_resolve) AS max_days,
  CAST(COUNT(*) FILTER (WHERE time_to_resolve < 0) AS BIGINT) AS n_negative
FROM cleaned GROUP BY complaint_type"""

RESOLUTION_DAYS_BY_BOROUGH_YEAR_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT borough, CAST(year(created) AS INTEGER) AS year, COUNT(*) AS n, AVG(time_to_resolve) AS avg_days,
  CAST(quantile_disc(time_to_resolve, 0.5) AS INTEGER) AS median_days
FROM five WHERE status = 'Closed' AND created IS NOT NULL AND time_to_resolve IS NOT NULL GROUP BY 1, 2"""

AGENCY_STATUS_SUMMARY_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT c.agency, a.agency_name, a.category, c.n, c.n_closed, c.n_closed / c.n AS closed_share
FROM (SELECT agency, COUNT(*) AS n, CAST(COUNT(*) FILTER (WHERE status = 'Closed') AS BIGINT) AS n_closed
      FROM cleaned GROUP BY agency) c
LEFT JOIN agencies a ON a.agency = c.agency"""

DUE_DATE_BREACH_RATE_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT agency, COUNT(*) AS n, CAST(COUNT(*) FILTER (WHERE closed > due) AS BIGINT) AS n_late,
  COUNT(*) FILTER (WHERE closed > due) / COUNT(*) AS late_share
FROM (SELECT *, {parsed_sql('due_date')} AS due FROM cleaned WHERE status = 'Closed' AND closed IS NOT NULL)
WHERE due IS NOT NULL GROUP BY agency"""

REPEAT_FILINGS_SAME_ADDRESS_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT address, complaint_type, day, COUNT(DISTINCT unique_key) AS n_requests, COUNT(*) AS n_rows FROM (
  SELECT upper(regexp_replace(regexp_replace(incident_address, '^ +| +$', '', 'g'), ' +', ' ', 'g')) AS address,
    complaint_type, CAST(created AS DATE) AS day, unique_key
  FROM cleaned WHERE created IS NOT NULL AND incident_address IS NOT NULL AND complaint_type IS NOT NULL)
GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT unique_key) >= 2"""



def missing_value_profile_sql(columns: list[tuple[str, bool]]) -> str:
    """Profile SQL for ``columns`` given as ``(name, is_text)`` pairs."""
    parts = []
    for name, is_text in columns:
        pred = f"{name} IS NULL" + (f" OR {name} IN {_MISSING_TOKENS}" if is_text else "")
        parts.append(
            f"SELECT '{name}' AS column_name, COUNT(*) AS n_rows, CAST(COUNT(*) FILTER (WHERE {pred}) AS BIGINT) AS n_missing,"
            f" CAST(100 AS DOUBLE) * COUNT(*) FILTER (WHERE {pred}) / COUNT(*) AS missing_pct FROM service_requests"
        )
    return "\nUNION ALL\n".join(parts)


# Columns of the raw export with whether each is text; the profile SQL is stated over them.
RAW_COLUMNS: tuple[tuple[str, bool], ...] = (
    ("unique_key", False), ("created_date", True), ("closed_date", True), ("agency", True), ("agency_name", True),
    ("complaint_type", True), ("descriptor", True), ("location_type", True), ("incident_zip", True),
    ("incident_address", True), ("street_name", True), ("city", True), ("landmark", True), ("facility_type", True),
    ("status", True), ("due_date", True), ("resolution_description", True), ("resolution_action_updated_date", True),
    ("community_board", True), ("borough", True), ("latitude", False), ("longitude", False), ("location", True),
    ("park_borough", True), ("open_data_channel_type", True),
)

MISSING_VALUE_PROFILE_SQL = missing_value_profile_sql(list(RAW_COLUMNS))

SPARSE_COLUMN_DECISION_SQL = f"""SELECT column_name, missing_pct,
  COALESCE(missing_pct > 60 AND column_name NOT IN ('created_date', 'closed_date', 'resolution_action_updated_date',
    'status', 'complaint_type', 'borough', 'incident_zip'), FALSE) AS dropped
FROM ({MISSING_VALUE_PROFILE_SQL})"""

AGENCY_RESOLUTION_DAYS_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT agency, CAST(year(created) AS INTEGER) AS year, COUNT(*) AS n, AVG(time_to_resolve) AS avg_days,
  CAST(quantile_disc(time_to_resolve, 0.5) AS INTEGER) AS median_days
FROM cleaned WHERE status = 'Closed' AND created IS NOT NULL AND time_to_resolve IS NOT NULL GROUP BY 1, 2"""

CHANNEL_SHARE_BY_YEAR_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT year, channel, n, n / SUM(n) OVER (PARTITION BY year) AS share FROM (
  SELECT CAST(year(created) AS INTEGER) AS year, channel, COUNT(*) AS n FROM cleaned
  WHERE created IS NOT NULL GROUP BY 1, 2)"""

HOURLY_TYPE_COUNTS_SQL = f"""{CLEANED_REQUESTS_CTE}
SELECT date_trunc('hour', created) AS window_start, complaint_type, COUNT(*) AS n FROM cleaned
WHERE created IS NOT NULL GROUP BY 1, 2"""
