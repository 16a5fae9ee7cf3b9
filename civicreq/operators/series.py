"""Levels and rhythms in how often each complaint type is reported.

Requests are counted per type and day or hour first. A type's series has a fixed length, whatever the number of requests, so
each series fits in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicreq.operators.reports import CREATED, TYPE

FIRST_DAY, LAST_DAY = "2010-01-01", "2017-01-31"


def count_by(cleaned: DataFrame, hourly: bool, first_day: str, last_day: str) -> DataFrame:
    """``complaint_type, at, n``: requests per type and day, or hour, counted from the start of the span."""
    day = F.datediff(F.to_date(CREATED), F.to_date(F.lit(first_day)))
    rows = cleaned.where(F.col(TYPE).isNotNull() & F.to_date(CREATED).between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return rows.groupBy(TYPE, (day * 24 + F.hour(CREATED) if hourly else day).alias("at")).agg(F.count(F.lit(1)).alias("n"))


def filled(counts: pd.DataFrame, length: int) -> np.ndarray:
    series = np.zeros(length)
    series[counts["at"]] = counts["n"]
    return series


def type_column(counts: pd.DataFrame, rows: int) -> pd.Series:
    """The type of the counts for each row of a result, as plain objects, which Spark can always take back."""
    return pd.Series([counts[TYPE].iat[0]] * rows, dtype=object)


def level_cost(n: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How badly one constant rate fits a run of days with ``n`` requests: its negative log likelihood, up to a constant."""
    return -n * np.log(np.where(n > 0, n, 1) / length)


def find_levels(series: np.ndarray, penalty: float, prune: bool = True) -> list[int]:
    """First days of the levels that fit a series of daily counts at least cost, where every new level costs ``penalty``.

    The best cutting of the days up to each one extends a best cutting that ends earlier. A last cut that is already worse than
    a cut today can be forgotten, since a further cut never makes the fit worse.
    """
    total = np.concatenate([[0.0], np.cumsum(series)])
    best, last = np.zeros(len(series) + 1), np.zeros(len(series) + 1, int)
    best[0] = -penalty
    starts = np.array([0])
    for end in range(1, len(series) + 1):
        costs = best[starts] + level_cost(total[end] - total[starts], end - starts)
        i = costs.argmin()
        best[end], last[end] = costs[i] + penalty, starts[i]
        if prune:
            starts = starts[costs <= best[end] + 1e-9]
        starts = np.append(starts, end)
    levels, end = [], len(series)
    while end:
        end = int(last[end])
        levels.append(end)
    return levels[::-1]


def level_shifts(cleaned: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY, weight: float = 3.0) -> DataFrame:
    """``complaint_type, first_day, last_day, n, mean_per_day``: runs of days in which each type keeps its level.

    The runs cover the whole span. They fit best under a Poisson rate for each run, where each cut has to improve the log
    likelihood by ``weight`` times the logarithm of the number of days. A type that never shifts has one run.
    """
    start = np.datetime64(first_day)
    days = int((np.datetime64(last_day) - start).astype(int)) + 1

    def levels_of_type(counts: pd.DataFrame) -> pd.DataFrame:
        series = filled(counts, days)
        firsts = np.array(find_levels(series, weight * math.log(days)))
        lengths = np.diff(firsts, append=days)
        n = np.add.reduceat(series, firsts)
        return pd.DataFrame({
            TYPE: type_column(counts, len(n)), "first_day": (start + firsts).tolist(), "last_day": (start + firsts + lengths - 1).tolist(),
            "n": n.astype(np.int64), "mean_per_day": n / lengths})

    counts = count_by(cleaned, False, first_day, last_day)
    return counts.groupBy(TYPE).applyInPandas(
        levels_of_type, f"{TYPE} string, first_day date, last_day date, n long, mean_per_day double")


def find_rhythms(series: np.ndarray, chance: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of cycles in the series whose share of its variation is too large for chance, and those shares.

    In noise, a share of at least g appears anywhere among m frequencies with a probability of at most m (1 - g)^(m - 1).
    """
    power = np.abs(np.fft.rfft(series - series.mean())[1:]) ** 2
    if not series.any() or (series == series[0]).all():
        return np.zeros(0, int), np.zeros(0)
    share = power / power.sum()
    with np.errstate(divide="ignore"):
        found = np.flatnonzero(math.log(len(power)) + (len(power) - 1) * np.log1p(-share) < math.log(chance))
    return found + 1, share[found]


def complaint_rhythms(cleaned: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """``complaint_type, cycles, period_hours, power_share``: the periods in which each type rises and falls.

    ``cycles`` is how often the period fits into the span and ``power_share`` its part in the variation of the hourly counts. Only
    periods that chance alone rarely reaches are listed, so a type may have none.
    """
    hours = 24 * (int((np.datetime64(last_day) - np.datetime64(first_day)).astype(int)) + 1)

    def rhythms_of_type(counts: pd.DataFrame) -> pd.DataFrame:
        cycles, share = find_rhythms(filled(counts, hours))
        return pd.DataFrame({TYPE: type_column(counts, len(cycles)), "cycles": cycles, "period_hours": hours / cycles, "power_share": share})

    counts = count_by(cleaned, True, first_day, last_day)
    return counts.groupBy(TYPE).applyInPandas(rhythms_of_type, f"{TYPE} string, cycles int, period_hours double, power_share double")
