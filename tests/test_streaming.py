"""Library streams on small hand-built inputs: late and repeated events, replaced cells and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from civicreq.operators import changes as ch
from civicreq.operators import matrix as mx
from civicreq.streaming import changes as stream_changes
from civicreq.streaming import matrix as stream_matrix
from civicreq.streaming.sources import parquet_stream
from civicreq.streaming.batchlog import BatchLog

ENTRY_SCHEMA = "entry_seq bigint, tag string, i bigint, j bigint, value double"
CHANGE_SCHEMA = (
    "change_id bigint, unique_key bigint, changed_at timestamp_ntz, status string, closed_date string, "
    "resolution_description string, is_deleted boolean"
)


def _land(spark, folder, n, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/landing/chunk-{n:05d}")


def _run(query):
    query.awaitTermination()


def test_matrix_stream_replacements_across_batches(spark):
    work = tempfile.mkdtemp(prefix="matrix-stream-")
    batches = [
        [(1, "A", 0, 0, 1.0), (2, "A", 0, 1, 2.0), (3, "B", 0, 0, 3.0)],
        [(4, "B", 1, 0, 4.0), (5, "A", 0, 0, 10.0), (6, "b", 0, 1, -1.0)],  # A(0,0) replaced
        [(7, "B", 0, 0, 0.0), (8, "A", 1, 1, 5.0), (9, "A", 2, 2, None)],  # B(0,0) replaced by zero
    ]
    everything = []
    for n, rows in enumerate(batches):
        _land(spark, work, n, rows, ENTRY_SCHEMA)
        everything += rows
        stream = parquet_stream(spark, f"{work}/landing/chunk-*", ENTRY_SCHEMA, files_per_batch=1)
        _run(stream_matrix.start_matrix_product(stream, f"{work}/state", f"{work}/checkpoint", compact_every=2))
        got = sorted(tuple(r) for r in stream_matrix.current_product(spark, f"{work}/state").collect())
        entries = spark.createDataFrame(everything, ENTRY_SCHEMA)
        want = sorted(tuple(r) for r in mx.matmul(mx.matrix_cells(entries, "A"), mx.matrix_cells(entries, "B")).collect())
        assert got == want, n
    assert (0, 0, 8.0) in got  # 10 * 0 + 2 * 4 after both replacements


def test_change_stream_out_of_order_and_repeated(spark):
    work = tempfile.mkdtemp(prefix="change-stream-")
    t = dt.datetime(2016, 5, 1, 12)
    raw = spark.createDataFrame(
        [(1, "Open", None, "x", "05/01/2016 10:00:00 AM"), (2, "Open", None, "y", "05/01/2016 10:00:00 AM")],
        "unique_key bigint, status string, closed_date string, resolution_description string, "
        "resolution_action_updated_date string",
    )
    batches = [
        [(100, 1, t + dt.timedelta(days=3), "Closed", "05/04/2016 09:00:00 AM", None, False)],
        [(101, 1, t + dt.timedelta(days=1), "Assigned", None, "first look", False),  # arrives late
         (100, 1, t + dt.timedelta(days=3), "Closed", "05/04/2016 09:00:00 AM", None, False)],  # repeated
        [(102, 2, t, None, None, None, True), (103, 7, t, "Closed", None, None, False)],
    ]
    everything = []
    for n, rows in enumerate(batches):
        _land(spark, work, n, rows, CHANGE_SCHEMA)
        everything += rows
    stream = parquet_stream(spark, f"{work}/landing/chunk-*", CHANGE_SCHEMA, files_per_batch=1)
    _run(stream_changes.start_request_state(stream, f"{work}/state", f"{work}/checkpoint", compact_every=2))
    got = sorted(tuple(r) for r in stream_changes.current_state_from_table(spark, raw, f"{work}/state").collect())
    want = sorted(tuple(r) for r in ch.current_state(raw, spark.createDataFrame(everything, CHANGE_SCHEMA)).collect())
    assert got == want
    assert got == [(1, "Closed", "05/04/2016 09:00:00 AM", "first look", 2, t + dt.timedelta(days=3))]


def test_batch_log_replay_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="batchlog-")
    log = BatchLog(spark, root, "k bigint, v string, d double")
    assert log.latest(["k"]).count() == 0
    log.write(spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], "k bigint, v string, d double"), 0)
    update = spark.createDataFrame([(2, "c", 0.5), (3, "d", 4.0)], "k bigint, v string, d double")
    log.write(update, 1)
    log.write(update, 1)  # the same batch replayed after a failure
    assert sorted(tuple(r) for r in log.latest(["k"]).collect()) == [(1, "a", 1.0), (2, "c", 0.5), (3, "d", 4.0)]
    assert sorted(tuple(r) for r in log.latest(["k"], before=1).collect()) == [(1, "a", 1.0), (2, "b", 2.0)]
    assert sorted(tuple(r) for r in log.summed(["k"], ["d"]).collect()) == [(1, 1.0), (2, 2.5), (3, 4.0)]
    assert os.path.isdir(os.path.join(root, "log", "batch_id=1"))
    log.compact_latest(["k"], 1)
    log.write(spark.createDataFrame([(1, "e", 3.0)], "k bigint, v string, d double"), 2)
    assert sorted(tuple(r) for r in log.latest(["k"]).collect()) == [(1, "e", 3.0), (2, "c", 0.5), (3, "d", 4.0)]
    assert sorted(tuple(r) for r in log.latest(["k"], before=2).collect()) == [(1, "a", 1.0), (2, "c", 0.5), (3, "d", 4.0)]
    assert sorted(tuple(r) for r in log.latest(["k"], before=1).collect()) == [(1, "a", 1.0), (2, "b", 2.0)]
    sums = BatchLog(spark, tempfile.mkdtemp(prefix="batchlog-sum-"), "k bigint, d double")
    for batch in range(4):
        sums.write(spark.createDataFrame([(1, 1.0), (batch, 0.5)], "k bigint, d double"), batch)
        if batch == 1:
            sums.compact_summed(["k"], ["d"], 1)
    assert sorted(tuple(r) for r in sums.summed(["k"], ["d"]).collect()) == [(0, 0.5), (1, 4.5), (2, 0.5), (3, 0.5)]


def test_sums_of_a_single_batch_need_no_shuffle(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "k bigint, d double")
    assert log.summed(["k"], ["d"], keys_once=True).isEmpty()
    log.write(spark.createDataFrame([(1, 1.0), (2, 0.5), (None, 2.0)], "k bigint, d double"), 0)
    one = log.summed(["k"], ["d"], keys_once=True)
    assert "Exchange" not in one._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in one.collect()} == {(1, 1.0), (2, 0.5), (None, 2.0)}
    log.write(spark.createDataFrame([(1, 1.0), (None, 1.0)], "k bigint, d double"), 1)
    assert {tuple(r) for r in log.summed(["k"], ["d"], keys_once=True).collect()} == {(1, 2.0), (2, 0.5), (None, 3.0)}
    log.compact_summed(["k"], ["d"], 1)
    assert {tuple(r) for r in log.summed(["k"], ["d"], keys_once=True).collect()} == {(1, 2.0), (2, 0.5), (None, 3.0)}


REQUEST_SCHEMA = (
    "unique_key bigint, created_date string, closed_date string, resolution_action_updated_date string, "
    "status string, complaint_type string, borough string, incident_zip string"
)


def _request(key, created):
    # Made-up request rows: closed and updated one hour after creation, borough given.
    return (key, created, created, created, "Closed", "Noise - Park", "BRONX", "10451")


def test_watermark_drops_rows_later_than_the_allowance(spark):
    # Spark closes a day once the watermark (newest creation seen minus the allowance) passes its end, emits
    # it once, and from then on drops rows for it. A late row that arrives before its day was closed may still
    # be counted; Spark guarantees only the rows within the allowance.
    from civicreq.streaming import requests as stream_requests

    work = tempfile.mkdtemp(prefix="watermark-stream-")
    batches = [
        [_request(1, "03/01/2016 10:00:00 AM"), _request(2, "03/01/2016 11:00:00 PM")],
        [_request(3, "03/06/2016 09:00:00 AM")],  # the watermark moves to 03/04 09:00
        [_request(4, "03/05/2016 08:00:00 AM")],  # within the allowance; 03/01 is closed and emitted
        [_request(5, "03/01/2016 12:00:00 PM")],  # its day is closed: dropped
        [_request(6, "03/12/2016 09:00:00 AM")],  # closes 03/05 and 03/06
        [_request(7, "03/20/2016 09:00:00 AM")],
    ]
    for n, rows in enumerate(batches):
        _land(spark, work, n, rows, REQUEST_SCHEMA)
    stream = parquet_stream(spark, f"{work}/landing/chunk-*", REQUEST_SCHEMA, files_per_batch=1)
    query = stream_requests.start_daily_borough_counts(stream, f"{work}/daily", f"{work}/checkpoint", lateness="2 days")
    _run(query)
    rows = spark.read.parquet(f"{work}/daily").collect()
    got = {(r.borough, r.day): r.n for r in rows}
    assert len(got) == len(rows)  # every day is emitted once
    assert got[("BRONX", dt.date(2016, 3, 1))] == 2
    assert got[("BRONX", dt.date(2016, 3, 5))] == 1
    assert got[("BRONX", dt.date(2016, 3, 6))] == 1
    assert ("BRONX", dt.date(2016, 3, 20)) not in got  # still open when the stream ends
    dropped = sum(p["stateOperators"][0].get("numRowsDroppedByWatermark", 0) for p in query.recentProgress)
    assert dropped == 1


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_replayed_compaction_passes_over_a_broken_snapshot(spark, tmp_path, adaptive):
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        log = BatchLog(spark, str(tmp_path), "k bigint, v bigint")
        for batch in range(3):
            log.write(spark.range(50).selectExpr("id AS k", f"id + {batch} AS v"), batch)
        log.compact_latest(["k"], 2)
        snapshot = tmp_path / "snapshots" / "through=2"
        for part in [*snapshot.glob("part-*")][1:] + [snapshot / "_SUCCESS"]:
            part.unlink()  # as a crash in the middle of the write leaves it
        assert log.latest(["k"]).count() == 50
        log.compact_latest(["k"], 2)
        assert sorted(tuple(r) for r in log.latest(["k"]).collect()) == [(k, k + 2) for k in range(50)]
        assert log.snapshot_through() == 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
