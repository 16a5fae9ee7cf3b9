"""Reference SQL (DuckDB dialect) for repeated incidents and for postal codes that complain alike."""

from civicreq.plans.cleaning_jobs_sql import CLEANED_REQUESTS_SQL
from civicreq.plans.request_reports_sql import ZIP_BOROUGH_SQL

NEARBY_REPEAT_REQUESTS_SQL = f"""WITH placed AS (
  SELECT DISTINCT unique_key, complaint_type, created_date, latitude, longitude FROM ({CLEANED_REQUESTS_SQL})
  WHERE created_date IS NOT NULL AND complaint_type IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (
  SELECT a.unique_key AS key_a, b.unique_key AS key_b, a.complaint_type, 2 * 6371000 * asin(sqrt(least(1,
      pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude))
      * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance
  FROM placed a JOIN placed b ON a.complaint_type = b.complaint_type AND a.unique_key < b.unique_key
    AND abs(date_diff('second', a.created_date, b.created_date)) <= 7 * 86400)
SELECT key_a, key_b, complaint_type, min(distance) AS distance_m FROM pairs WHERE distance <= 500
GROUP BY key_a, key_b, complaint_type"""

ZIP_COMPLAINT_SIMILARITY_SQL = f"""WITH counts AS (
  SELECT CAST(trim(incident_zip) AS INTEGER) AS zip, complaint_type, COUNT(*) AS n FROM ({CLEANED_REQUESTS_SQL})
  WHERE complaint_type IS NOT NULL AND {ZIP_BOROUGH_SQL} IS NOT NULL GROUP BY ALL),
norms AS (SELECT zip, sqrt(SUM(n * n)) AS norm FROM counts GROUP BY zip),
dots AS (SELECT a.zip AS zip_a, b.zip AS zip_b, COUNT(*) AS shared_types, CAST(SUM(a.n * b.n) AS BIGINT) AS dot
  FROM counts a JOIN counts b USING (complaint_type) WHERE a.zip < b.zip GROUP BY ALL)
SELECT zip_a, zip_b, shared_types, dot, dot / (x.norm * y.norm) AS similarity
FROM dots JOIN norms x ON x.zip = zip_a JOIN norms y ON y.zip = zip_b"""
