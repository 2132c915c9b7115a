"""Contract and run lookups, signal groups and drift between snapshots, worked out by hand on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from conftest import rows_of

from vigil.functions.contract import with_contract
from vigil.operators import incidents as G
from vigil.operators import routing as R


def _at(day, hour=0):
    return dt.datetime(2026, 9, day, hour)


def test_a_pin_beats_the_highest_version(spark):
    versions = [(1, 5, 1, '{"columns":[]}'), (2, 5, 3, '{"columns":[]}'), (3, 5, 2, '{"columns":[]}'), (4, 6, 1, '{"columns":[')]
    contracts = with_contract(spark.createDataFrame(versions, "contract_version_id long, contract_id long, version int, definition string"))
    files = [(1, 5, None), (2, 5, 1), (3, 5, 4), (4, 6, None), (5, None, None)]
    found = R.resolve_contracts(spark.createDataFrame(files, "file_id long, contract_id long, pinned_version_id long"), contracts)
    got = [(r["contract_version_id"], r["version"], r["has_contract"], r["parse_error"]) for r in rows_of(found, "file_id")]
    # file 3 is pinned to a version of another contract; the only version of contract 6 is cut off
    assert got == [(2, 3, True, False), (1, 1, True, False), (None, None, False, False), (4, 1, False, True), (None, None, False, False)]


def test_runs_are_exact_then_newest_then_new(spark):
    day = dt.date(2026, 9, 1)
    runs = spark.createDataFrame([(7, 1, day, 5, _at(1)), (8, 1, day, 6, _at(3)), (9, 1, day, 7, _at(3))], "run_id long, file_id long, run_date date, run_hour int, created_at timestamp")
    arrivals = spark.createDataFrame([("a", 1, day, 5), ("b", 1, day, 9), ("c", 2, day, 5), ("d", 2, day, 5)], "key string, file_id long, run_date date, run_hour int")
    found = {r["key"]: r["run_id"] for r in rows_of(R.resolve_runs(arrivals, runs))}
    assert (found["a"], found["b"]) == (7, 9) and found["c"] == found["d"] not in (7, 8, 9, None)


def test_signals_group_by_tenant_and_fingerprint(spark):
    rows = [(1, 1, "f", _at(2), 3), (2, 1, "f", _at(1), 1), (3, 1, "f", _at(4), 2), (4, 2, "f", _at(1), 4)]
    found = rows_of(G.group_signals(spark.createDataFrame(rows, "seq long, tenant_id long, fingerprint string, occurred_at timestamp, severity int")), "tenant_id")
    assert [(r["first_seen_at"], r["last_seen_at"], r["total"], r["severity"], r["last_seq"]) for r in found] == [(_at(2), _at(4), 3, 1, 3), (_at(1), _at(1), 1, 4, 4)]


def test_incidents_are_found_by_every_filter(spark):
    rows = [("g1", "open", "u", 1, "Nightly Sync", 1, "a", "failed", _at(1)), ("g2", "open", None, 1, "daily", 3, "b", "SYNC lost", _at(2)), ("g3", "closed", "u", 2, "daily", 2, "sync", "late", _at(2))]
    groups = spark.createDataFrame(rows, "group_id string, status string, assigned_user_id string, tenant_id long, job_name string, severity int, tenant_slug string, signal_type string, last_seen_at timestamp")
    ids = lambda **by: [r["group_id"] for r in G.search_incidents(groups, **by).collect()]
    assert ids() == ["g2", "g3", "g1"] and ids(text="Sync") == ["g2", "g3", "g1"]
    assert ids(status="open") == ["g2", "g1"] and ids(assigned_to="u", tenant_id=2) == ["g3"]
    assert ids(severity=2) == ["g3", "g1"] and ids(since=_at(2), job_name="daily", text="late") == ["g3"]
