"""Compared tables, and boroughs found by address against a plain search over all addresses."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from civicreq.functions.boroughs import BOROUGHS
from civicreq.operators.addresses import boroughs_of_addresses, comparable_address, similar_addresses, split_lost
from civicreq.plans.cleaning_jobs import run_borough_recovery
from civicreq.sources.tables import table_path
from civicreq.sources.workspace import new_work_dir
from tests.conftest import table_folder


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def numbers(address: str) -> list[str]:
    return [word for word in address.split(" ") if any(c in "0123456789" for c in word)]


def test_similar_addresses_equal_a_search_over_all_pairs(spark):
    draw = random.Random(2)
    texts = sorted({"".join(draw.choices("AB É1", k=draw.randint(1, 7))).strip() or "A" for _ in range(400)})
    texts = [t for t in texts if "  " not in t]
    searched, known = texts[::2], texts[1::2]
    expected = {(a, b, n) for a in searched for b in known if numbers(a) == numbers(b) and (n := edit_distance(a, b)) <= 2}
    frames = [spark.createDataFrame([(t,) for t in side], "address string") for side in (searched, known)]
    assert {tuple(r) for r in similar_addresses(*frames).collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_boroughs_equal_a_plain_vote(spark, data_root, folder):
    data_dir = table_folder(data_root, folder)
    raw = spark.read.parquet(table_path(data_dir, "service_requests"))
    # Half of the requests lose what tells their borough, so that most addresses can be found.
    hide = F.col("unique_key") % 2 == 0
    raw = raw.withColumns({c: F.when(~hide, F.col(c)) for c in ("borough", "incident_zip")})
    found = {r.address: (r.borough, r.edits, r.outcome) for r in boroughs_of_addresses(raw).collect()}
    lost, others = (df.select(comparable_address(F.col("incident_address")).alias("address"), "borough").collect() for df in split_lost(raw))
    votes = defaultdict(Counter)
    for r in others:
        if r.address is not None and r.borough in BOROUGHS:
            votes[r.address][r.borough] += 1
    alike = defaultdict(list)
    for address in votes:
        alike[tuple(numbers(address))].append(address)
    searched = sorted({r.address for r in lost if r.address is not None})
    assert set(found) == set(searched)
    for address in searched:
        near = defaultdict(Counter)
        for other in alike[tuple(numbers(address))]:
            near[edit_distance(address, other)] += votes[other]
        edits = min((n for n in near if n <= 2), default=None)
        if edits is None:
            assert found[address] == (None, None, "no_match")
            continue
        (best, most), *rest = near[edits].most_common()
        tied = bool(rest) and rest[0][1] == most
        assert found[address] == (None if tied else best, edits, "tie" if tied else "found")


def test_recovered_requests_are_in_the_cleaned_table(spark, tmp_path):
    # Made-up requests: 1 and 2 state a borough, 3 is misspelt, 4 has no address and 5 no match.
    day = "01/01/2016 10:00:00 AM"
    rows = [(1, "12 MAIN STREET", "QUEENS"), (2, "12 MAIN STREET", "Unspecified"), (3, " 12  mian street", None), (4, "N/A", None), (5, "13 MAIN STREET", "")]
    raw = spark.createDataFrame(rows, "unique_key long, incident_address string, borough string").withColumns(
        {c: F.lit(day) for c in ("created_date", "closed_date", "resolution_action_updated_date")} | {"status": F.lit("Closed")}
        | {c: F.lit(None).cast("string") for c in ("incident_zip", "complaint_type", "location", "park_borough")})
    raw.write.parquet(str(tmp_path / "raw"))
    cleaned, outcomes = run_borough_recovery(spark, str(tmp_path / "raw"), new_work_dir(spark, "recovery-test"))
    assert {(r.unique_key, r.borough) for r in spark.read.parquet(cleaned).collect()} == {(1, "QUEENS"), (2, "QUEENS"), (3, "QUEENS")}
    assert {(r.unique_key, r.edits, r.outcome) for r in spark.read.parquet(outcomes).collect()} == {
        (2, 0, "found"), (3, 2, "found"), (4, None, "no_address"), (5, None, "no_match")}
