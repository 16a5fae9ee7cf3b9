"""Column expressions shared by the operators. All are Spark built-ins (no Python UDFs)."""

from civicreq.functions.boroughs import BOROUGH_POPULATION, BOROUGHS, ZIP_RANGES, borough_for_zip, plain_zip_number
from civicreq.functions.categories import CATEGORY_RULES, normalize_complaint_type
from civicreq.functions.missing import MISSING_TOKENS, NULL_TOKENS, is_missing, null_tokens_to_null
from civicreq.functions.timestamps import EXPORT_TIMESTAMP_PATTERN, parse_export_timestamp

__all__ = [
    "BOROUGHS",
    "BOROUGH_POPULATION",
    "ZIP_RANGES",
    "borough_for_zip",
    "plain_zip_number",
    "CATEGORY_RULES",
    "normalize_complaint_type",
    "MISSING_TOKENS",
    "NULL_TOKENS",
    "is_missing",
    "null_tokens_to_null",
    "EXPORT_TIMESTAMP_PATTERN",
    "parse_export_timestamp",
]
