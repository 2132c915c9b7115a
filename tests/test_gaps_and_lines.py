"""Missing days of a file, and lines that are not one JSON object."""

from __future__ import annotations

import datetime as dt

from conftest import rows_of
from pyspark.sql import functions as F

from vigil.operators.gaps import find_gaps
from vigil.sources.landed import malformed_json_lines


def test_gaps_between_arrivals_and_at_both_ends(spark):
    day = lambda n: dt.date(2026, 9, n)
    files = spark.createDataFrame([(1, dt.datetime(2026, 9, 2, 5)), (2, dt.datetime(2026, 9, 4)), (3, dt.datetime(2026, 9, 8))], "file_id long, created_at timestamp")
    arrived = spark.createDataFrame([(1, day(1)), (1, day(3)), (1, day(3)), (1, day(6)), (3, day(8)), (None, day(5))], "file_id long, run_date date")
    got = [tuple(r.values()) for r in rows_of(find_gaps(files, arrived, F.lit(day(8))), "file_id", "missing_from")]
    assert got == [
        (1, day(2), day(2), 1, False),
        (1, day(4), day(5), 2, False),
        (1, day(7), day(8), 2, True),
        (2, day(4), day(8), 5, True),
    ]


def test_reasons_of_malformed_lines(spark):
    # Made-up lines: the first five are fine or blank, the others are not one object.
    lines = ['{"a": 1}', ' {"a": NaN, "a": -Infinity} ', '{"t": "x, NaN ]"}', "", " \t "]
    bad = {'[1, 2]': "not_object", '"x"': "not_object", "NaN": "not_object", "null": "not_object", '{"a": 1} {"b": 2}': "invalid_json", '{"a": 1},{"b": 2}': "invalid_json", '{"a": 1}]': "invalid_json", '{"a": ': "invalid_json", "{'a': 1}": "invalid_json", "1 2": "invalid_json"}
    table = spark.createDataFrame([("k", i, t) for i, t in enumerate([*lines, *bad])], "object_key string, line_no long, line string")
    assert {r["line"]: r["reason"] for r in rows_of(malformed_json_lines(table))} == bad
