"""Steps that several results need are computed once and read back, so that the results' own plans stay small."""

from __future__ import annotations
from conftest import rows_of
from pyspark.sql import functions as F

from vigil.functions import cells as C
from vigil.session import configure, store


def sources(df) -> int:
    """How many tables the plan of ``df`` reads."""
    return df._jdf.queryExecution().optimizedPlan().collectLeaves().size()


def test_stored_table_is_read_by_column(spark):
    stored = store(spark.range(5).withColumn("text", F.lit("word")))
    assert rows_of(stored, "id") == [{"id": i, "text": "word"} for i in range(5)]
    assert "ReadSchema: struct<id:bigint>" in stored.select("id")._jdf.queryExecution().toString()


def test_smaller_partitions_of_a_session_stay(spark):
    keys = ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    session = spark.newSession()
    for given, kept in (("8m", "8m"), ("4096", "4096"), ("1gb", "33554432b"), (None, "33554432b")):
        for key in keys:
            session.conf.set(key, given) if given else session.conf.unset(key)
        configure(session)
        assert [session.conf.get(key) for key in keys] == [kept, kept]


def store_parts(landed):
    landed.cells, landed.datasets = store(landed.cells), store(landed.datasets)
    return landed


def test_white_space_is_stripped_at_both_ends(spark):
    spaces = [chr(c) for c in (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
    df = spark.createDataFrame([(f"{s}{s}a{s}b{s}\n",) for s in spaces], "text string")
    assert {r[0] for r in df.select(C.strip(F.col("text"))).collect()} == {f"a{s}b" for s in spaces}
