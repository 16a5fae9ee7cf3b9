"""Column dependencies against a search over all sets of columns, and searches by place and time against the whole table."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from civicreq.plans.cleaning_jobs import requests_in_area_and_year, run_place_layout
from civicreq.plans.cleaning_jobs_sql import REQUESTS_IN_AREA_SQL
from civicreq.sources.places import files_in_area, hilbert_index
from civicreq.sources.tables import table_path
from civicreq.sources.workspace import new_work_dir
from tests.conftest import table_folder
from tests.oracle import assert_same_rows


def plain_dependencies(names: list[str], rows: list[tuple]) -> set[tuple]:
    """Every set of one or two columns with every other column, by the rules as they are stated."""
    rows = [tuple(None if v in ("", "Unspecified") else v for v in row) for row in rows]
    found, single = set(), set()
    for size in (1, 2):
        for columns in combinations(range(len(names)), size):
            values = [tuple(row[i] for i in columns) for row in rows]
            counts = Counter(values)
            if 2 * sum(counts[v] > 1 for v in values) < len(rows):
                continue
            for y in set(range(len(names))) - set(columns):
                groups = defaultdict(Counter)
                for value, row in zip(values, rows, strict=True):
                    if row[y] is not None:
                        groups[value][row[y]] += 1
                overall = sum(groups.values(), Counter())
                n = overall.total()
                exceptions = n - sum(max(group.values()) for group in groups.values())
                if not n or max(overall.values()) >= 0.95 * n or exceptions > 0.05 * n or any((x, y) in single for x in columns):
                    continue
                if size == 1:
                    single.add((columns[0], y))
                found.add((names[columns[0]], names[columns[1]] if size == 2 else None, names[y], n, exceptions))
    return found


def test_the_curve_visits_every_cell_by_single_steps():
    cells = np.array(list(product(range(8), repeat=3))).T
    place = hilbert_index(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[:, np.argsort(place)], axis=1)).sum(axis=0) == 1).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_equals_the_whole_table(spark, data_root, folder):
    data_dir = table_folder(data_root, folder)
    assert_same_rows(requests_in_area_and_year(spark, data_dir), data_dir, REQUESTS_IN_AREA_SQL)


def test_search_reads_few_files_and_a_rerun_replaces_the_table(spark, data_root):
    source = table_path(table_folder(data_root, "sf0.01"), "service_requests")
    out = new_work_dir(spark, "places-test")
    for _ in range(2):
        run_place_layout(spark, source, out)
    table = spark.read.parquet(f"{out}/requests")
    assert table.count() == spark.read.parquet(f"{out}/cleaned/requests").count()
    times = tuple(np.array(["2015-01-01", "2016-01-01"], "datetime64[us]").tolist())
    found = files_in_area(spark, out, {"latitude": (40.60, 40.75), "longitude": (-74.00, -73.85), "created_date": times})
    assert 0 < len(found) < len(table.inputFiles()) / 5
