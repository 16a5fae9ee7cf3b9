"""Levels, rhythms, factors and clusters of complaint types against plain searches, on made-up counts with planted cases."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from civicreq.operators import clusters, factors
from civicreq.operators.series import complaint_rhythms, find_levels, find_rhythms, level_shifts

SCHEMA = "complaint_type string, created_date timestamp_ntz"


def cost_of(series: np.ndarray, firsts: list[int], penalty: float) -> float:
    ends = [*firsts[1:], len(series)]
    total = penalty * (len(firsts) - 1)
    for a, b in zip(firsts, ends, strict=True):
        n = series[a:b].sum()
        total -= n * math.log(n / (b - a)) if n else 0
    return total


def plain_least_cost(series: np.ndarray, penalty: float) -> float:
    best = [-penalty]
    for end in range(1, len(series) + 1):
        best.append(min(best[a] + penalty + cost_of(series[a:end], [0], penalty) for a in range(end)))
    return best[-1]


@pytest.mark.parametrize("seed", range(5))
def test_levels_cost_no_more_than_any_others(seed):
    draw = np.random.default_rng(seed)
    series = draw.poisson(np.repeat(draw.choice([0, 0.2, 1, 5, 30], 6), 25)).astype(float)
    for penalty in (1.0, 15.0):
        found = find_levels(series, penalty)
        assert cost_of(series, found, penalty) == pytest.approx(plain_least_cost(series, penalty), abs=1e-9)
        assert found == find_levels(series, penalty, prune=False)


def test_planted_jump_and_steady_type(spark):
    days = [dt.datetime(2016, 1, 1, 8) + dt.timedelta(days=i) for i in range(100)]
    rows = [("Jump", day) for i, day in enumerate(days) for _ in range(1 if i < 60 else 9)] + [("Steady", day) for day in days]
    rows += [(None, days[0]), ("Steady", None), ("Steady", dt.datetime(2020, 1, 1))]
    found = level_shifts(spark.createDataFrame(rows, SCHEMA), "2016-01-01", "2016-04-09").orderBy("complaint_type", "first_day").collect()
    assert [tuple(r) for r in found] == [
        ("Jump", dt.date(2016, 1, 1), dt.date(2016, 2, 29), 60, 1.0), ("Jump", dt.date(2016, 3, 1), dt.date(2016, 4, 9), 360, 9.0),
        ("Steady", dt.date(2016, 1, 1), dt.date(2016, 4, 9), 100, 1.0)]


def test_rhythms_are_those_of_a_plain_transform():
    draw = np.random.default_rng(1)
    hours = np.arange(24 * 70)
    series = draw.poisson(2 + np.cos(2 * np.pi * hours / 24) + 0.8 * np.cos(2 * np.pi * hours / 168)).astype(float)
    power = np.array([abs(np.sum(series * np.exp(-2j * np.pi * k * hours / len(hours)))) ** 2 for k in range(1, len(hours) // 2 + 1)])
    share = power / power.sum()
    expected = np.flatnonzero(len(share) * (1 - share) ** (len(share) - 1) < 0.01) + 1
    cycles, found = find_rhythms(series)
    assert list(cycles) == list(expected) and {10, 70} <= set(cycles)
    assert found == pytest.approx(share[expected - 1])
    assert len(find_rhythms(draw.poisson(3, 2400).astype(float))[0]) == 0
    assert len(find_rhythms(np.full(48, 2.0))[0]) == len(find_rhythms(np.zeros(48))[0]) == 0


def test_daily_rhythm_of_a_type(spark):
    rows = [("Noise", dt.datetime(2016, 1, 1, 23) + dt.timedelta(days=i)) for i in range(50)]
    found = complaint_rhythms(spark.createDataFrame(rows, SCHEMA), "2016-01-01", "2016-02-19").where("cycles = 50").first()
    assert found.period_hours == 24


def test_factors_of_a_table_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(factors, "BLOCK_ROWS", 3)
    draw = np.random.default_rng(4)
    table = draw.poisson(3, (60, 4)) @ draw.integers(0, 3, (4, 9))  # rank 4: 60 types, 9 postal codes
    rows = [(10001 + j, f"type {i}", int(table[i, j])) for i in range(60) for j in range(9) if table[i, j]]
    found = factors.complaint_factors(spark.createDataFrame(rows, "zip int, complaint_type string, n long").repartition(7)).collect()
    values = np.linalg.svd(table.astype(float), compute_uv=False)
    assert sorted({r.factor for r in found}) == [1, 2, 3, 4]
    types, zips = np.zeros((4, 60)), np.zeros((4, 9))
    for r in found:
        assert r.singular_value == pytest.approx(values[r.factor - 1])
        if r.side == "type":
            types[r.factor - 1, int(r.item.split()[1])] = r.loading
        else:
            zips[r.factor - 1, int(r.item) - 10001] = r.loading
    assert types @ types.T == pytest.approx(np.eye(4), abs=1e-9) and zips @ zips.T == pytest.approx(np.eye(4), abs=1e-9)
    assert types @ table == pytest.approx(values[:4, None] * zips, abs=1e-7 * values[0])
    assert all(row[np.abs(row).argmax()] > 0 for row in types)
    assert factors.complaint_factors(spark.createDataFrame([], "zip int, complaint_type string, n long")).collect() == []


def plain_best_box(counts: np.ndarray, everything: np.ndarray):
    total, found = counts.sum(), []
    months, rows, columns = counts.shape
    for m1 in range(months):
        for m2 in range(m1, months):
            for y1 in range(rows):
                for y2 in range(y1, rows):
                    for x1 in range(columns):
                        for x2 in range(x1, columns):
                            part = np.s_[m1 : m2 + 1, y1 : y2 + 1, x1 : x2 + 1]
                            n, expected = counts[part].sum(), total / everything.sum() * everything[part].sum()
                            if n > expected:
                                out = total - n
                                score = n * math.log(n / expected) + (out * math.log(out / (total - expected)) if out else 0)
                                found.append((-round(score, 9), counts[part].size, (m1, m2, y1, y2, x1, x2), n))
    return min(found) if found else None


@pytest.mark.parametrize("seed", range(6))
def test_best_box_equals_a_search_over_all_boxes(seed):
    draw = np.random.default_rng(seed)
    counts = draw.poisson([0.1, 0.5, 2][seed % 3], (5, 3, 4))
    everything = counts + draw.poisson(1.5, counts.shape)
    counts[1:3, 1, 2] += 6
    everything[1:3, 1, 2] += 6
    score, box, n, _ = clusters.best_box(counts, everything)
    assert (-round(score, 9), box, n) == tuple(np.array(plain_best_box(counts, everything), dtype=object)[[0, 2, 3]])


def test_planted_cluster(spark):
    day = dt.datetime(2016, 5, 1)
    rows = [("Rats", day + dt.timedelta(days=i), 40.71, -73.99) for i in range(30)]
    rows += [(kind, dt.datetime(2010 + i % 7, 3, 1), 40.5 + i % 9 / 20, -74.2 + i % 8 / 20) for i in range(200) for kind in ("Rats", "Noise")]
    rows += [("Rats", day, float("nan"), -74.0), ("Rats", None, 40.7, -74.0), (None, day, 40.7, -74.0), ("Rats", day, 10.0, -74.0)]
    found = clusters.complaint_clusters(spark.createDataFrame(rows, f"{SCHEMA}, latitude double, longitude double"))
    rats = found.where("complaint_type = 'Rats'").first()
    assert (rats.first_month, rats.last_month, rats.y_min, rats.y_max, rats.x_min, rats.x_max, rats.n) == (
        dt.date(2016, 5, 1), dt.date(2016, 5, 1), 814, 814, -1480, -1480, 30)
