"""Outages across tenants against a plain loop, and objects without their counterpart."""

from __future__ import annotations

import datetime as dt
import json
from random import Random

from conftest import rows_of

from vigil.operators import incidents as G
from vigil.plans import quality
from vigil.session import read_table


def test_outages_equal_a_plain_loop(spark):
    random, start = Random(9), dt.datetime(2026, 9, 1)
    jobs = [("sync", None, "x 1"), ("sync", "", "x 2"), ("load", "s", "y")]
    rows = []
    for seq in range(600):
        job, stage, text = random.choice(jobs)
        at = start + dt.timedelta(minutes=random.choice([5, 10, 11]) * random.randrange(900), microseconds=random.choice([0, 0, 1]))
        rows.append((seq, random.choice([None, 1, 1, 2, 3]), "batch", job, stage, None, text, None, at, random.choice([1, 2, 3])))
    schema = "seq long, tenant_id long, signal_type string, job_name string, stage string, error_class string, error_message string, summary string, occurred_at timestamp, severity int"
    expected = []
    for job in ("sync", "load"):
        chain: list = []
        for r in [*sorted((r for r in rows if r[3] == job), key=lambda r: (r[8], r[0])), None]:
            if chain and (r is None or r[8] - chain[-1][8] > dt.timedelta(minutes=10)):
                tenants = sorted({c[1] for c in chain} - {None})
                if len(tenants) >= 2:
                    expected.append((chain[0][0], job, chain[0][8], chain[-1][8], len(chain), tenants, min(c[9] for c in chain)))
                chain = []
            chain.append(r)
    found = rows_of(G.find_outages(G.fingerprint_signals(spark.createDataFrame(rows, schema))))
    got = [tuple(r[c] for c in ("first_seq", "job_name", "started_at", "ended_at", "signal_count", "tenant_ids", "severity")) for r in found]
    assert len(expected) > 10 and sorted(got) == sorted(expected)


def test_objects_without_their_counterpart(spark, small, scratch):
    for name in ("monitored_files", "tenants"):
        read_table(spark, small, name).write.parquet(f"{scratch}/in/{name}.parquet")
    at, known = dt.datetime(2026, 9, 5), read_table(spark, small, "monitored_files").where("file_name like '%.csv'").first()
    keys = ["uploads/x/both.csv", "uploads/x/gone.csv", "uploads/x/gone.csv", " bad layout/a/b "]
    notices = [(i, at + dt.timedelta(hours=i), json.dumps({"bucket": "b", "key": k})) for i, k in enumerate(keys)]
    spark.createDataFrame(notices, "seq long, received_at timestamp, payload string").write.parquet(f"{scratch}/in/notifications.parquet")
    own = f"uploads/nobody/{known['file_name']}"
    spark.createDataFrame([(k, 1, "a") for k in (keys[0], own, own)], "object_key string, line_no long, line string").write.parquet(f"{scratch}/in/landed_lines.parquet")
    spark.createDataFrame([("quoted \"é\".csv",)], "object_key string").write.parquet(f"{scratch}/in/landed_files.parquet")
    found = {r["object_key"]: r for r in quality.reconcile_arrivals(spark, f"{scratch}/in", f"{scratch}/new").collect()}
    assert {k: (r["status"], r["notifications"], r["last_received_at"]) for k, r in found.items()} == {
        keys[1]: ("not_landed", 2, at + dt.timedelta(hours=2)),
        keys[3]: ("not_landed", 1, at + dt.timedelta(hours=3)),
        own: ("not_announced", 0, None),
        "quoted \"é\".csv": ("not_announced", 0, None),
    }
    assert found[own]["file_id"] is not None and found[keys[3]]["file_id"] is None
    spark.read.parquet(f"{scratch}/new").write.mode("append").parquet(f"{scratch}/in/notifications.parquet")
    again = quality.reconcile_arrivals(spark, f"{scratch}/in", f"{scratch}/more").collect()
    assert {r["object_key"] for r in again} == {keys[1], keys[3]} and spark.read.parquet(f"{scratch}/more").count() == 0
