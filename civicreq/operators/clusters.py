"""Local outbreaks: the area and period in which a complaint type is most in excess of all requests there.

Requests are counted per type, cell of a grid and month first. The grid is fixed, so a type's counts fit in one task, where sums
over any box of cells and months come from running sums.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicreq.operators.reports import CREATED, TYPE

#: The city's bounds in degrees and cells per degree.
LATITUDES, LONGITUDES, CELLS = (40.45, 40.95), (-74.30, -73.65), 20
FIRST_YEAR, MONTHS = 2010, 85
CLUSTER_SCHEMA = (f"{TYPE} string, first_month date, last_month date, y_min int, y_max int, x_min int, x_max int, "
                  "n long, expected double, score double")


def excess(n: np.ndarray, expected: np.ndarray, total: float) -> np.ndarray:
    """Log likelihood ratio of a higher rate inside a box than outside; 0 if there is no excess."""
    outside = total - n
    with np.errstate(divide="ignore", invalid="ignore"):
        score = n * np.log(n / expected) + np.where(outside > 0, outside * np.log(outside / (total - expected)), 0.0)
    return np.where(n > expected, score, 0.0)


def best_box(counts: np.ndarray, everything: np.ndarray) -> tuple[float, tuple[int, ...], int, float] | None:
    """Score, box, requests and expected requests of the best box, from counts by month, y and x of one type and of all types.

    A box is first and last month, y and x. A tie goes to the smallest box, then to the earliest in that order. The best box has
    requests of the type along each side, or a smaller one would do better, so other sides are passed over.
    """
    total = float(counts.sum())
    share = total / everything.sum()
    found = None
    rows, columns = np.flatnonzero(counts.any(axis=(0, 2))), np.flatnonzero(counts.any(axis=(0, 1)))
    running = [np.pad(a.cumsum(1).cumsum(2), ((0, 0), (1, 0), (1, 0))) for a in (counts, everything)]
    for y1, y2 in combinations_with_replacement(rows, 2):
        for x1, x2 in combinations_with_replacement(columns, 2):
            own, other = (a[:, y2 + 1, x2 + 1] - a[:, y1, x2 + 1] - a[:, y2 + 1, x1] + a[:, y1, x1] for a in running)
            months = np.flatnonzero(own)
            if not len(months):
                continue
            own, other = (np.concatenate([[0], a.cumsum()]) for a in (own, other))
            first, last = months[:, None], months[None, :]
            n = own[last + 1] - own[first]
            expected = share * (other[last + 1] - other[first])
            score = np.where(last >= first, excess(n, np.where(last >= first, expected, 1.0), total), 0.0)
            top = score.max()
            if top <= 0 or found is not None and top < found[0]:
                continue
            for i, j in np.argwhere(score == top):
                box = (int(months[i]), int(months[j]), int(y1), int(y2), int(x1), int(x2))
                size = (box[1] - box[0] + 1) * (y2 - y1 + 1) * (x2 - x1 + 1)
                if found is None or (-top, size, box) < (-found[0], found[4], found[1]):
                    found = (float(top), box, int(n[i, j]), float(expected[i, j]), size)
    return found and found[:4]


def complaint_clusters(cleaned: DataFrame) -> DataFrame:
    """``complaint_type, first_month, last_month, y_min, y_max, x_min, x_max, n, expected, score``: each type's best box.

    ``y`` and ``x`` are twentieths of a degree. ``expected`` is what the type would have in the box if it had the same share of all
    requests everywhere. Types that nowhere exceed it are left out, and so are requests outside the city or the months from
    January 2010 to January 2017.
    """
    month = (F.year(CREATED) - FIRST_YEAR) * 12 + F.month(CREATED) - 1
    inside = [(F.col(c) >= low) & (F.col(c) < high) for c, (low, high) in {"latitude": LATITUDES, "longitude": LONGITUDES}.items()]
    placed = cleaned.where(F.col(TYPE).isNotNull() & inside[0] & inside[1] & month.between(0, MONTHS - 1))
    cells = placed.groupBy(TYPE, month.alias("month"), *[
        F.floor(F.col(c) * CELLS).cast("int").alias(a) for c, a in (("latitude", "y"), ("longitude", "x"))]).agg(F.count(F.lit(1)).alias("n"))
    low = [int(np.floor(bounds[0] * CELLS)) for bounds in (LATITUDES, LONGITUDES)]
    shape = (MONTHS, *[int(np.floor(bounds[1] * CELLS)) - a + 1 for bounds, a in zip((LATITUDES, LONGITUDES), low, strict=True)])

    def grid(counts: pd.DataFrame) -> np.ndarray:
        found = np.zeros(shape, np.int64)
        found[counts["month"], counts["y"] - low[0], counts["x"] - low[1]] = counts["n"]
        return found

    everything = grid(cells.groupBy("month", "y", "x").agg(F.sum("n").alias("n")).toPandas())  # a fixed number of cells

    def first_day(month: int) -> dt.date:
        return dt.date(FIRST_YEAR + month // 12, month % 12 + 1, 1)

    def cluster_of_type(counts: pd.DataFrame) -> pd.DataFrame:
        best = best_box(grid(counts), everything)
        rows = []
        if best:
            score, (m1, m2, y1, y2, x1, x2), n, expected = best
            rows = [(counts[TYPE].iat[0], first_day(m1), first_day(m2), y1 + low[0], y2 + low[0], x1 + low[1], x2 + low[1], n, expected, score)]
        return pd.DataFrame(rows, columns=[part.split()[0] for part in CLUSTER_SCHEMA.split(", ")]).astype({TYPE: object})

    return cells.groupBy(TYPE).applyInPandas(cluster_of_type, CLUSTER_SCHEMA)
