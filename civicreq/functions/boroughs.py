"""Boroughs: names, populations and the ZIP ranges used to impute a missing borough."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five boroughs, as the export spells them.
BOROUGHS: tuple[str, ...] = ("BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND")

# Resident population per borough (2016 estimates), used for per-capita rates.
BOROUGH_POPULATION: dict[str, int] = {
    "BRONX": 1455720,
    "BROOKLYN": 2629150,
    "MANHATTAN": 1643734,
    "QUEENS": 2333054,
    "STATEN ISLAND": 476015,
}

# Inclusive ZIP ranges per borough, tried in this order; the first match wins.
ZIP_RANGES: tuple[tuple[str, int, int], ...] = (
    ("BRONX", 10451, 10475),
    ("BROOKLYN", 11201, 11239),
    ("MANHATTAN", 10001, 10280),
    ("STATEN ISLAND", 10301, 10314),
    ("QUEENS", 11354, 11697),
)


def plain_zip_number(zip_text: Column | str) -> Column:
    """The ZIP as a number when, without surrounding blanks, it is a plain integer; else NULL.

    ZIP+4 (``11201-1234``), decimals (``10451.0``) and words give NULL.
    """
    z = F.trim(F.col(zip_text) if isinstance(zip_text, str) else zip_text)
    return F.when(z.rlike(r"^[0-9]+\z"), z.try_cast("bigint"))


def borough_for_zip(zip_text: Column | str, ranges: tuple[tuple[str, int, int], ...] = ZIP_RANGES) -> Column:
    """The borough whose range holds the ZIP (first match in ``ranges`` order), or NULL.

    A single CASE expression: a range lookup written as a join would plan as a nested loop.
    """
    t = F.trim(F.col(zip_text) if isinstance(zip_text, str) else zip_text)
    n = t.try_cast("bigint")
    out = None
    for name, lo, hi in ranges:
        cond = n.between(lo, hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    if out is None:
        return F.lit(None).cast("string")
    # The plain-integer check runs once, before any range is tried.
    return F.when(t.rlike(r"^[0-9]+\z"), out)
