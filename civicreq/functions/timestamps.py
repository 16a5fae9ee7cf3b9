"""Parsing of the export's timestamp text.

The export writes times as ``MM/dd/yyyy hh:mm:ss AM`` on a 12-hour clock with no zone. We parse them into
``TIMESTAMP_NTZ`` (wall-clock time), so no session time zone or daylight-saving rule can shift a value.
Only the exact, zero-padded form parses; anything else becomes NULL and never raises, even with ANSI mode on.
The expression is built from ``rlike``, ``substring`` and ``try_make_timestamp_ntz`` so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact export form: two-digit month 01-12 and day, four-digit year, hour 01-12, minute and second 00-59,
# one blank, then AM or PM.
EXPORT_TIMESTAMP_PATTERN = r"^(0[1-9]|1[0-2])/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z"


def parse_export_timestamp(text: Column | str) -> Column:
    """Parse export text such as ``03/13/2016 02:30:00 AM`` into a zone-less timestamp.

    12 AM is hour 0 and 12 PM is hour 12. Impossible dates (``02/30/2016``) and any other text give NULL.
    """
    s = F.col(text) if isinstance(text, str) else text
    hour12 = F.substring(s, 12, 2).cast("int")
    hour24 = F.pmod(hour12, F.lit(12)) + F.when(F.substring(s, 21, 2) == "PM", 12).otherwise(0)
    parsed = F.try_make_timestamp_ntz(
        F.substring(s, 7, 4).cast("int"),
        F.substring(s, 1, 2).cast("int"),
        F.substring(s, 4, 2).cast("int"),
        hour24,
        F.substring(s, 15, 2).cast("int"),
        F.substring(s, 18, 2).cast("int"),
    )
    return F.when(s.rlike(EXPORT_TIMESTAMP_PATTERN), parsed)


def hour_start(ts: Column | str) -> Column:
    """A zone-less timestamp truncated to its hour, without passing through any time zone.

    (``date_trunc`` would convert a ``TIMESTAMP_NTZ`` to the session zone first, moving 02:30 on a
    spring-forward day into the 03:00 bucket.)
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("HOUR", F.hour(c), F.to_date(c).cast("timestamp_ntz"))


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, read as wall-clock time (whole seconds)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    seconds = (
        F.unix_date(F.to_date(c)).cast("bigint") * F.lit(86400)
        + F.hour(c) * F.lit(3600)
        + F.minute(c) * F.lit(60)
        + F.second(c)
    )
    return seconds * F.lit(1_000_000)
