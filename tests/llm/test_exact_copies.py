"""Exact copies against plain grouping, and the filters that screen for them."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import numpy as np
from helpers import docs, odd, prose
from pyspark.sql import functions as F

from vigil.llm import binary_fuse, exact_copies, frequency_join


def test_filters_hold_their_keys_and_few_others():
    random = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 10, 1000, 30_000):
        keys = np.unique(random.integers(-(2**63), 2**63 - 1, n))
        data = binary_fuse.build(keys)
        assert binary_fuse.contains(data, keys).all()
        assert binary_fuse.contains(data, random.integers(-(2**63), 2**63 - 1, 50_000)).mean() < 0.006
        assert len(data) < 1.45 * n + 100


def expected(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    """(doc_id, keep_id, group_size, kept, digest) of each row by a dictionary of texts."""
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    out = []
    for text, ids in groups.items():
        last = max(ids, key=lambda i: (i is not None, i or 0))
        for at, i in enumerate(sorted(ids, key=lambda i: (i is not None, i or 0))):
            out.append((i, last, len(ids), at == len(ids) - 1, sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


def found(batch, snapshot) -> list[tuple]:
    copies = exact_copies.find_copies(batch, snapshot)
    return sorted((tuple(r) for r in copies.withColumn("sha256", F.lower(F.hex("sha256"))).collect()), key=str)


def test_copies_in_and_between_batch_and_snapshot(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "FILTER_KEYS", 20)  # several shards
    random = Random(2)
    texts = [prose(12, random.choice([i, i % 9, 0])) for i in range(300)] + ["a", "a ", "A", "", None]
    table = docs(spark, texts)
    for earlier in ("doc_id % 3 = 0", "true", "false"):
        snapshot = exact_copies.take_snapshot(table.where(earlier))
        assert found(table.where(f"not ({earlier})"), snapshot) == expected(list(enumerate(texts)))


def test_texts_with_one_key_are_told_apart(spark, monkeypatch):
    """Keys of 64 bits collide in very large tables. Here all texts share one."""
    monkeypatch.setattr(exact_copies.F, "xxhash64", lambda text: F.length(text).cast("long") * 0)
    table = docs(spark, ["a", "b", "a", "c", "b", "a"])
    assert found(table.where("doc_id > 2"), exact_copies.take_snapshot(table.where("doc_id <= 2"))) == expected(list(enumerate("abacba")))


def test_odd_and_empty_tables(spark):
    table = odd(spark)
    rows = [(r["doc_id"], r["text"]) for r in table.collect()]
    assert found(table, exact_copies.take_snapshot(table.limit(0))) == expected(rows)
    assert found(table.limit(0), exact_copies.take_snapshot(table.limit(0))) == []


def test_common_and_rare_keys_join_alike(spark, monkeypatch):
    monkeypatch.setattr(frequency_join, "COMMON_SHARE", 0.3)
    rows = spark.createDataFrame([(k, i) for i, k in enumerate("aaaaabbcd")], "k string, i int")
    table = spark.createDataFrame([("a", 5, 1), ("b", 2, 2), ("c", 1, 3)], "k string, times int, v int")
    joined = frequency_join.join_by_frequency(rows, table, ["k"], "times")
    assert sorted((r["i"], r["v"]) for r in joined.collect()) == [*((i, 1) for i in range(5)), (5, 2), (6, 2), (7, 3), (8, None)]
    assert frequency_join.join_by_frequency(rows, table, ["k"], "times", "inner").count() == 8
