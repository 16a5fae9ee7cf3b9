"""The cleaning job's written tables equal the reference SQL, every column and row."""

from __future__ import annotations


import pytest

from civicreq.plans import cleaning_jobs as cj
from civicreq.plans import cleaning_jobs_sql as sql
from tests.oracle import assert_same_rows
from tests.conftest import table_folder

CASES = [
    (cj.cleaned_requests_table, sql.CLEANED_REQUESTS_SQL),
    (cj.cleaned_requests_backfill_table, sql.CLEANED_REQUESTS_BACKFILL_SQL),
    (cj.reloaded_cleaned_requests, sql.CLEANED_REQUESTS_SQL),
    (cj.cleaned_by_year_table, sql.CLEANED_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, folder, job, expected_sql):
    data_dir = table_folder(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, expected_sql)
