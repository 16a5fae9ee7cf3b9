"""Complaint-type normalisation rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered rewrite rules: every match of the pattern (case-sensitive, unanchored) becomes the replacement.
# A later rule may rewrite the result of an earlier one, so order matters.
CATEGORY_RULES: tuple[tuple[str, str], ...] = (
    ("Street.*", "Street Complaint"),
    ("Highway.*", "Highway Complaint"),
    ("Noise.*", "Noise Complaint"),
    ("Taxi.*", "Taxi Complaint"),
    ("Ferry.*", "Ferry Complaint"),
)


def normalize_complaint_type(c: Column | str, rules: tuple[tuple[str, str], ...] = CATEGORY_RULES) -> Column:
    """Apply ``rules`` in order as nested ``regexp_replace`` calls; NULL stays NULL."""
    out = F.col(c) if isinstance(c, str) else c
    for pattern, replacement in rules:
        out = F.regexp_replace(out, pattern, replacement)
    return out
