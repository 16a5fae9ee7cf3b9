"""Reference SQL (DuckDB dialect) for the duplicate, version and change-feed jobs."""

from civicreq.plans.cleaning_jobs_sql import cleaned_table_sql
from civicreq.plans.request_reports_sql import RAW_COLUMNS, parsed_sql

_TS = "(0[1-9]|1[0-2])/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)"
_UPDATE = (
    f"CASE WHEN regexp_full_match(resolution_action_updated_date, '{_TS}') "
    "THEN try_strptime(resolution_action_updated_date, '%m/%d/%Y %I:%M:%S %p') END"
)

EXACT_DUPLICATE_REQUESTS_SQL = """SELECT unique_key, created_date, copies
FROM (SELECT *, COUNT(*) AS copies FROM service_requests GROUP BY ALL) WHERE copies >= 2"""

DEDUPE_CHANGE_EVENTS_SQL = """SELECT DISTINCT change_id, unique_key, changed_at, status, closed_date,
  resolution_description, is_deleted FROM request_changes"""

# Ties between differing versions with the same stamp break by status, then close date, NULL lowest.
_NEWEST = ("(upd IS NOT NULL, COALESCE(upd, TIMESTAMP '0001-01-01'), status IS NOT NULL, COALESCE(status, ''), "
           "closed_date IS NOT NULL, COALESCE(closed_date, ''))")
_NEWEST_BASE = ("(u IS NOT NULL, COALESCE(u, TIMESTAMP '0001-01-01'), status IS NOT NULL, COALESCE(status, ''), "
                "closed_date IS NOT NULL, COALESCE(closed_date, ''), resolution_description IS NOT NULL, "
                "COALESCE(resolution_description, ''))")
LATEST_REQUEST_VERSIONS_SQL = f"""WITH d AS (SELECT *, COUNT(*) AS copies FROM service_requests GROUP BY ALL),
v AS (SELECT *, {_UPDATE} AS upd FROM d)
SELECT unique_key, CAST(SUM(copies) AS BIGINT) AS n_rows, COUNT(*) AS n_distinct, MAX(upd) AS latest_update,
  arg_max({{'s': status, 'c': closed_date}}, {_NEWEST}).s AS status,
  arg_max({{'s': status, 'c': closed_date}}, {_NEWEST}).c AS closed_date
FROM v GROUP BY unique_key"""

_CHANGES = """ch AS (SELECT DISTINCT change_id, unique_key, changed_at, status, closed_date, resolution_description,
  is_deleted FROM request_changes),
summary AS (SELECT unique_key, COUNT(*) AS n_changes, MIN(changed_at) AS first_changed_at,
  MAX(changed_at) AS last_changed_at, bool_or(is_deleted) AS deleted,
  arg_max(status, (changed_at, change_id)) FILTER (WHERE status IS NOT NULL) AS new_status,
  arg_max(closed_date, (changed_at, change_id)) FILTER (WHERE closed_date IS NOT NULL) AS new_closed_date,
  arg_max(resolution_description, (changed_at, change_id)) FILTER (WHERE resolution_description IS NOT NULL)
    AS new_resolution_description
  FROM ch GROUP BY unique_key)"""

REQUEST_STATUS_HISTORY_SQL = f"""WITH {_CHANGES}
SELECT s.unique_key, s.n_changes, s.first_changed_at, s.last_changed_at, s.new_status AS final_status, s.deleted,
  s.unique_key IN (SELECT unique_key FROM service_requests) AS known
FROM summary s"""

CURRENT_REQUEST_STATE_SQL = f"""WITH {_CHANGES},
base AS (SELECT unique_key,
  arg_max({{'s': status, 'c': closed_date, 'r': resolution_description}}, {_NEWEST_BASE}).s AS status,
  arg_max({{'s': status, 'c': closed_date, 'r': resolution_description}}, {_NEWEST_BASE}).c AS closed_date,
  arg_max({{'s': status, 'c': closed_date, 'r': resolution_description}}, {_NEWEST_BASE}).r
    AS resolution_description
  FROM (SELECT *, {_UPDATE} AS u FROM service_requests) GROUP BY unique_key)
SELECT b.unique_key, COALESCE(s.new_status, b.status) AS status,
  COALESCE(s.new_closed_date, b.closed_date) AS closed_date,
  COALESCE(s.new_resolution_description, b.resolution_description) AS resolution_description,
  CAST(COALESCE(s.n_changes, 0) AS BIGINT) AS n_changes, s.last_changed_at
FROM base b LEFT JOIN summary s USING (unique_key)
WHERE NOT COALESCE(s.deleted, FALSE)"""

REQUEST_STATUS_INTERVALS_SQL = """
WITH feed AS (SELECT DISTINCT change_id, unique_key, changed_at, status, is_deleted FROM request_changes),
ends AS (SELECT unique_key, min(changed_at) AS deleted_at FROM feed WHERE is_deleted GROUP BY unique_key),
last AS (
  SELECT unique_key, changed_at, arg_max(status, change_id) AS status
  FROM feed WHERE status IS NOT NULL GROUP BY unique_key, changed_at
),
kept AS (
  SELECT last.*, deleted_at, lag(last.status) OVER (PARTITION BY unique_key ORDER BY changed_at) AS before
  FROM last LEFT JOIN ends USING (unique_key) WHERE deleted_at IS NULL OR changed_at < deleted_at
)
SELECT unique_key, changed_at AS valid_from,
       coalesce(lead(changed_at) OVER (PARTITION BY unique_key ORDER BY changed_at), deleted_at) AS valid_to, status
FROM kept WHERE before IS DISTINCT FROM status
"""

# The newest version of each request with all changes applied; ties go to the greatest row, column by column.
_CURRENT = f"""newest AS (SELECT * FROM service_requests QUALIFY row_number() OVER (PARTITION BY unique_key
  ORDER BY {_UPDATE} DESC NULLS LAST, {', '.join(f'{c} DESC NULLS LAST' for c, _ in RAW_COLUMNS)}) = 1),
current_requests AS (SELECT n.* REPLACE (COALESCE(s.new_status, n.status) AS status,
    COALESCE(s.new_closed_date, n.closed_date) AS closed_date,
    COALESCE(s.new_resolution_description, n.resolution_description) AS resolution_description)
  FROM newest n LEFT JOIN summary s ON s.unique_key = n.unique_key WHERE NOT COALESCE(s.deleted, FALSE))"""

REFRESHED_REQUESTS_SQL = f"""WITH {_CHANGES}, {_CURRENT}
SELECT * FROM ({cleaned_table_sql(extra=("landmark", "facility_type"), source="current_requests")})"""

_REPAIRED = f"""dated AS (SELECT agency, status, {parsed_sql('created_date')} AS created, {parsed_sql('closed_date')} AS closed,
  {parsed_sql('resolution_action_updated_date')} AS updated FROM current_requests),
repaired AS (SELECT agency, created, CASE WHEN status = 'Pending' THEN NULL
    WHEN status = 'Closed' AND closed < created AND updated > closed AND updated > created THEN updated
    ELSE closed END AS closed FROM dated WHERE created IS NOT NULL)"""

# Every request is looked at for every month.
OPEN_REQUESTS_BY_MONTH_SQL = f"""WITH {_CHANGES}, {_CURRENT}, {_REPAIRED},
months AS (SELECT CAST(unnest(generate_series(DATE '2010-01-01', DATE '2017-01-01', INTERVAL 1 MONTH)) AS DATE) AS month_start),
seen AS (SELECT agency, month_start, created, CASE WHEN closed < created THEN created ELSE closed END AS closed,
  month_start + INTERVAL 1 MONTH AS next_month FROM repaired CROSS JOIN months)
SELECT agency, month_start, COUNT(*) FILTER (WHERE created >= month_start AND created < next_month) AS opened,
  COUNT(*) FILTER (WHERE closed >= month_start AND closed < next_month) AS closed,
  COUNT(*) FILTER (WHERE created < next_month AND (closed IS NULL OR closed >= next_month)) AS open_at_end
FROM seen GROUP BY agency, month_start"""

# Every request is looked at for every number of days on which one of its agency closed.
AGENCY_RESOLUTION_CURVE_SQL = f"""WITH {_CHANGES}, {_CURRENT}, {_REPAIRED},
observed AS (SELECT agency, closed IS NOT NULL AND CAST(closed AS DATE) <= DATE '2017-01-31' AS done,
    date_diff('day', CAST(created AS DATE), CASE WHEN CAST(closed AS DATE) <= DATE '2017-01-31'
      THEN CAST(greatest(closed, created) AS DATE) ELSE DATE '2017-01-31' END) AS days
  FROM repaired WHERE CAST(created AS DATE) <= DATE '2017-01-31'),
steps AS (SELECT DISTINCT agency, days FROM observed WHERE done UNION SELECT DISTINCT agency, 0 FROM observed),
counts AS (SELECT s.agency, s.days, COUNT(*) FILTER (WHERE o.days >= s.days) AS at_risk,
    COUNT(*) FILTER (WHERE o.days = s.days AND o.done) AS closed FROM steps s JOIN observed o USING (agency) GROUP BY ALL),
curve AS (SELECT a.agency, a.days, a.at_risk, a.closed, product(1 - b.closed / b.at_risk) AS share_open
  FROM counts a JOIN counts b ON a.agency = b.agency AND b.days <= a.days GROUP BY ALL)
SELECT agency, CAST(days AS INTEGER) AS days, at_risk, closed, share_open,
  CAST(MIN(days) FILTER (WHERE share_open <= 0.5 + 1e-9) OVER (PARTITION BY agency) AS INTEGER) AS median_days FROM curve"""

STALLED_REQUESTS_SQL = f"""SELECT unique_key, status, valid_from, valid_to, valid_from + INTERVAL 30 DAY AS stalled_at
FROM ({REQUEST_STATUS_INTERVALS_SQL})
WHERE status <> 'Closed' AND coalesce(valid_to, (SELECT max(changed_at) FROM request_changes)) > valid_from + INTERVAL 30 DAY"""
