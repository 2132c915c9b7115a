"""Object keys to tenant, file, run date and hour."""

from __future__ import annotations

import datetime as dt
from random import Random

from conftest import rows_of
from pyspark.sql import functions as F

from vigil.functions.rows import global_row_number
from vigil.operators.routing import map_tenants, resolve_files, route_keys
from vigil.plans.quality import register_files
from vigil.session import read_table

RECEIVED = dt.datetime(2026, 9, 3, 7, 30)


def test_keys_of_every_length(spark):
    keys = ["a.csv", "uploads/oak", "uploads//x.csv", "agency/oak/files/staff/2026-09-02/5/part-0.csv", "agency/oak", "agency/oak/files/staff/2026-13-02/5/p", "agency/oak/files/staff/2026-09-02/24/p"]
    arrivals = spark.createDataFrame([(k, None, RECEIVED) for k in keys], "key string, last_modified timestamp, received_at timestamp")
    got = {r["key"]: (r["tenant_slug"], r["file_name"], str(r["run_date"]), r["run_hour"], r["error"]) for r in rows_of(route_keys(arrivals))}
    assert got == {
        "a.csv": ("", "a.csv", "2026-09-03", 7, None),
        "uploads/oak": ("oak", "oak", "2026-09-03", 7, None),
        "uploads//x.csv": ("", "x.csv", "2026-09-03", 7, None),
        "agency/oak/files/staff/2026-09-02/5/part-0.csv": ("oak", "staff", "2026-09-02", 5, None),
        "agency/oak": (None, None, "None", None, "layout"),
        "agency/oak/files/staff/2026-13-02/5/p": (None, None, "None", None, "date"),
        "agency/oak/files/staff/2026-09-02/24/p": (None, None, "None", None, "hour"),
    }


def test_every_row_gets_its_number_once(spark):
    rows = 1_200_000
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        numbered = global_row_number(spark.range(rows).select((F.lit(rows) - F.col("id")).alias("v")), [F.col("v")], "n")
        assert numbered.agg(F.count("*"), F.countDistinct("n"), F.min("n"), F.max("n"), F.count_if(F.col("n") != F.col("v"))).first() == (rows, rows, 1, rows, 0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_new_files_are_added_to_the_registry(spark, small, scratch):
    known = read_table(spark, small, "monitored_files")
    found = rows_of(register_files(spark, small, f"{scratch}/registry"), "file_id")
    added = spark.read.parquet(f"{scratch}/registry")
    assert added.schema == known.schema
    assert [(r["file_id"], r["file_name"]) for r in rows_of(added, "file_id")] == [(r["file_id"], r["file_name"]) for r in found]
    assert found and known.unionByName(added).groupBy("file_id").count().where("count > 1").isEmpty()


def _plain_choice(key, slug, name, files, mapped):
    """The registry entry for one arrival, by looking at every entry."""
    tenant, mapped_slug = mapped.get(slug, (None, slug))
    best = None
    for file_id, f_tenant, f_slug, f_name, url, suppressed in files:
        if f_name != name:
            continue
        first = f_tenant == tenant if tenant is not None else f_slug is not None and f_slug.lower() == mapped_slug.lower()
        tier = 1 if first else 2 if f_slug is not None and f_slug.lower() == slug.lower() else 3
        by_url = tier < 3 and url is not None and (url == key or url.endswith("/" + key))
        rank = (tier, not by_url, bool(suppressed), -file_id)
        if best is None or rank < best[0]:
            best = (rank, file_id, tier, suppressed)
    return best[1:] if best else (None, None, None)


def test_files_resolve_as_by_looking_at_every_entry(spark):
    random = Random(8)
    slugs, names = ["Oak", "oak", "elm", "ash_files", "", "fir"], ["a.csv", "b.csv", "staff"]
    tenants = [(1, "Oak", "oak"), (2, "elm", "elm"), (3, "ash", "ash_files"), (4, None, None)]
    mapped = {prod: (i, slug or prod) for i, slug, prod in tenants if prod is not None}
    keys = {f"{random.choice(['uploads', 'x/y'])}/{i}/{n}": (random.choice(slugs), n) for i in range(60) for n in names}
    keys |= {"bare.csv": ("", "a.csv"), "uploads/none": ("oak", "unknown")}
    urls = [*(f"s3://bucket/{k}" for k in keys), *keys, None, "", "a.csv"]
    files = [(i, random.choice([None, 1, 2, 3]), random.choice([None, *slugs]), random.choice(names), random.choice(urls), random.choice([None, True, False])) for i in range(250)]
    routed = spark.createDataFrame([(k, s, n) for k, (s, n) in keys.items()] * 2, "key string, tenant_slug string, file_name string")
    registry = spark.createDataFrame(files, "file_id long, tenant_id long, tenant_slug string, file_name string, s3_url string, is_suppressed boolean")
    dim = spark.createDataFrame(tenants, "tenant_id long, tenant_slug string, prod_storage_slug string")
    found = resolve_files(routed, registry, map_tenants(routed.select(F.col("tenant_slug").alias("storage_slug")), dim))
    assert {r["key"]: tuple(r)[1:] for r in found.collect()} == {k: _plain_choice(k, s, n, files, mapped) for k, (s, n) in keys.items()}
    assert found.count() == len(keys)
