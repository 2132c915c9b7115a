"""Cells of landed CSV lines against Python's reader, and one rule for bad JSON lines in every place that meets them."""

from __future__ import annotations

import csv
from random import Random

from builders import landed_lines, read_objects
from conftest import rows_of
from pyspark.sql import functions as F

from vigil.functions.rows import number_rows
from vigil.plans.quality import ArrivalBatch
from vigil.sources.landed import malformed_json_lines, read_landed, split_csv_line


def test_random_lines_are_split_as_python_splits_them(spark):
    random = Random(7)
    lines = ["".join(random.choice('",ab \\é') for _ in range(random.randrange(1, 14))) for _ in range(4000)]
    for delimiter in (",", ";", "|"):
        own = [line.replace(",", delimiter) for line in lines]
        table = spark.createDataFrame([(line,) for line in own], "line string")
        found = {r["line"]: r["cells"] for r in table.select("line", split_csv_line(F.col("line"), delimiter).alias("cells")).collect()}
        assert found == {line: next(csv.reader([line], delimiter=delimiter)) for line in own}


def test_a_line_of_very_many_quoted_cells(spark):
    header, cells = ",".join(f"c{i}" for i in range(100_000)), [f'a "{i}", b' for i in range(100_000)]
    line = ",".join('"' + c.replace('"', '""') + '"' for c in cells)
    landed = read_objects(spark, {"wide": [header, line], "open": ["a,b", '"' + "x," * 200_000]})
    got = landed.cells.where("object_key = 'wide'").agg(F.count("value"), F.max(F.when(F.col("col_no") == 99_999, F.col("value")))).first()
    assert tuple(got) == (100_000, cells[99_998])
    assert landed.cells.where("object_key = 'open'").select(F.max(F.length("value"))).first()[0] == 400_000


def test_bad_json_lines_are_bad_everywhere(spark):
    # Made-up lines: the first three are objects, the others are not exactly one.
    good = ['{"a":1}', ' {"a":NaN,"b":-Infinity} ', '{"b":"x, NaN ]"}']
    bad = ['{"a":2} {"b":3}', '{"a":1}}', "[1]", "3", "{"]
    lines = {"o": [*good, "", *bad[:3]], "worse": bad}
    landed = read_objects(spark, lines, "jsonl")
    report = {r["object_key"]: (r["rows"], r["bad_lines"], r["columns"]) for r in landed.datasets.collect()}
    assert report == {"o": (3, 3, ["a", "b"]), "worse": (0, 5, [])}
    listed = {(r["object_key"], r["line_no"]) for r in malformed_json_lines(landed_lines(spark, lines)).collect()}
    assert {(r["object_key"], r["line_no"]) for r in landed.warnings.collect()} == listed == {*(("o", i) for i in (5, 6, 7)), *(("worse", i) for i in range(1, 6))}
    texts = {r["line_no"]: r["warning"] for r in landed.warnings.where("object_key = 'worse'").collect()}
    assert texts == {1: "Line 1: JSON parse error", 2: "Line 2: JSON parse error", 3: "Line 3: Expected JSON object, got list", 4: "Line 4: Expected JSON object, got int", 5: "Line 5: JSON parse error"}
    cells = [(r["row_no"], r["column_name"], r["value"], r["kind"]) for r in rows_of(landed.cells.where("kind != 'absent'"), "row_no", "column_name")]
    assert cells == [(1, "a", "1", "number"), (2, "a", "NaN", "number"), (2, "b", "-Infinity", "number"), (3, "b", "x, NaN ]", "string")]


def test_payloads_of_a_table_in_one_piece_are_parsed_by_several_tasks(spark):
    # Made-up notifications.
    payloads = [(i, f'{{"bucket":"b","key":"uploads/shed/{i}/loans.csv"}}') for i in range(200)]
    notices = spark.createDataFrame(payloads, "seq bigint, payload string").withColumn("received_at", F.current_timestamp()).coalesce(1)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = ArrivalBatch(spark, "", notifications=notices).extracted.where("status = 'ok'")
        rows, tasks = found.select("key", F.spark_partition_id().alias("task")).agg(F.count("key"), F.count_distinct("task")).first()
    finally:
        spark.conf.set(setting, before)
    assert rows == 200 and tasks > 1


def test_numbered_rows_carry_their_first_value_and_facts(spark):
    rows = [("a", i, i != 1, f"a{i}") for i in range(7)] + [("b", 5, True, "b5")]
    table = spark.createDataFrame(rows, "k string, i bigint, kept boolean, v string")
    facts = spark.createDataFrame([("a", 10)], "k string, fact int")
    numbered, totals = number_rows(table, "k", "i", "kept", first_of="v", block=2, read_first=F.upper, facts=facts)
    got = {(r["k"], r["i"]): (r["row_no"], r["first_v"], r["fact"]) for r in numbered.collect()}
    assert got == {("a", i): (n, "A0", 10) for n, i in enumerate((0, 2, 3, 4, 5, 6), 1)} | {("b", 5): (1, "B5", None)}
    assert {(r["k"], r["kept_rows"], r["first_v"]) for r in totals.collect()} == {("a", 6, "A0"), ("b", 1, "B5")}


def test_copies_of_lines_are_read_once(spark):
    lines = landed_lines(spark, {"long": ["n", *map(str, range(9000))], "short": ["n", "1", "1"]})
    listing = spark.createDataFrame([("long", "csv"), ("short", "csv")], "object_key string, format string")
    cells = read_landed(lines.union(lines).union(lines), listing).cells
    got = {r["object_key"]: (r["n"], r["last"]) for r in cells.groupBy("object_key").agg(F.count("value").alias("n"), F.max("row_no").alias("last")).collect()}
    assert got == {"long": (9000, 9000), "short": (2, 2)}


def test_blocks_of_lines_are_found_once(spark):
    lines = landed_lines(spark, {"a": ["x", "1", "2"], "b": ["y"]}).withColumn("keep", F.lit(True))
    numbered, totals = number_rows(lines, "object_key", "line_no", "keep", first_of="line", block=2)
    assert "Aggregate" not in "".join(df._jdf.queryExecution().optimizedPlan().toString() for df in (numbered, totals))
    assert rows_of(totals, "object_key") == [{"object_key": k, "kept_rows": n, "first_line": first} for k, n, first in (("a", 3, "x"), ("b", 1, "y"))]
    assert [r["row_no"] for r in rows_of(numbered, "object_key", "line_no")] == [1, 2, 3, 1]
