"""Duplicates, versions and the change feed against reference SQL and hand-built cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from civicreq.operators import changes as ch
from civicreq.plans import change_jobs_sql as sql
from tests.conftest import table_folder


CHANGE_SCHEMA = (
    "change_id bigint, unique_key bigint, changed_at timestamp_ntz, status string, closed_date string, "
    "resolution_description string, is_deleted boolean"
)


def test_changes_apply_in_time_order_not_arrival_order(spark):
    t = dt.datetime(2016, 1, 1)
    base = spark.createDataFrame([(1, "Open", None, "a"), (2, "Open", None, "b")],
                                 "unique_key bigint, status string, closed_date string, resolution_description string")
    changes = spark.createDataFrame(
        [
            (10, 1, t + dt.timedelta(days=2), "Closed", "01/03/2016 10:00:00 AM", None, False),
            (11, 1, t + dt.timedelta(days=1), "Assigned", None, "late arrival", False),  # older, arrives later
            (11, 1, t + dt.timedelta(days=1), "Assigned", None, "late arrival", False),  # delivered twice
            (12, 2, t, None, None, None, True),
            (13, 9, t, "Closed", None, None, False),  # unknown key
        ],
        CHANGE_SCHEMA,
    )
    state = {r.unique_key: r for r in ch.apply_changes(base, ch.change_summary(changes)).collect()}
    assert set(state) == {1}
    assert state[1].status == "Closed" and state[1].resolution_description == "late arrival"
    assert state[1].n_changes == 2
    replay = changes.unionByName(changes)
    again = {r.unique_key: tuple(r) for r in ch.apply_changes(base, ch.change_summary(replay)).collect()}
    assert again == {k: tuple(v) for k, v in state.items()}
    assert [r.change_id for r in ch.unknown_key_changes(changes, base).collect()] == [13]


def test_change_dedupe_is_replay_safe(spark, data_root):
    changes = spark.read.parquet(os.path.join(table_folder(data_root, "odd"), "request_changes.parquet"))
    once = sorted(tuple(r) for r in ch.dedupe_changes(changes).collect())
    twice = sorted(tuple(r) for r in ch.dedupe_changes(changes.unionByName(changes)).collect())
    assert once == twice
    assert len(once) == changes.select("change_id").distinct().count()
