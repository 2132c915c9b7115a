"""Cells are joined to the columns of contracts without moving cells that no contract column is about."""

from __future__ import annotations

import pytest
from builders import LOAN_CONTRACT, LOAN_LINES, read_objects, with_contracts
from conftest import rows_of
from pyspark.sql import functions as F

from vigil.functions import cells as C
from vigil.operators import checks as K
from vigil.session import store


@pytest.fixture(scope="module")
def loans(spark):
    landed = read_objects(spark, {"loans.csv": LOAN_LINES})
    keys = {**LOAN_CONTRACT, "unique_keys": ["ticket", ["tool", "returned"]]}
    return store(with_contracts(spark, landed, {"loans.csv": keys})), store(landed.cells)


def _operators(df, name: str) -> int:
    return df._jdf.queryExecution().sparkPlan().toString().count(name)


def test_keys_of_one_column_are_not_gathered(loans):
    """Only the key of two columns needs the cells of a row brought together."""
    datasets, cells = loans
    _, rows = K.key_rows(datasets, cells)
    got = {(r["key_no"], r["row_no"]): (r["complete"], r["key_value"]) for r in rows_of(rows)}
    assert got[0, 3] == got[0, 4] == (True, ["503"]) and got[1, 4] == (False, ["rake", None]) and len(got) == 12
    single = rows.where("key_no = 0")
    assert _operators(K.cells_of(datasets.select("object_key", F.lit("ticket").alias("column_name")), cells), "LeftSemi") == 1
    assert single.count() == 6


def test_key_column_that_a_header_names_twice_is_never_complete(spark):
    landed = read_objects(spark, {"a.csv": ["id,id", "1,2"]})
    datasets = with_contracts(spark, landed, {"a.csv": {"columns": [{"name": "id", "unique": True}]}})
    assert [r["complete"] for r in rows_of(K.key_rows(datasets, landed.cells)[1])] == [False]


def test_first_characters_never_change_what_a_text_is(spark):
    texts = ["", " ", "null", " NULL ", "Nu", "n", "note", "7", "+7", "-7.5", ".5", "1e3", "٧", " 8 ", "inf", "x1", " ", "-", "~", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    t = F.col("t")
    got = df.select("t", C.is_blank(t).alias("blank"), C.is_nullish(t).alias("nullish"), C.parse_finite(t).alias("x"), C.parse_integer(t).cast("int").alias("i")).collect()
    assert [r["t"] for r in got if r["blank"]] == ["", " ", " ", None]
    assert [r["t"] for r in got if r["nullish"]] == ["", " ", "null", " NULL ", " ", None]
    assert {r["t"] for r in got if r["x"] is not None} >= {"7", "+7", "-7.5", ".5", "1e3", " 8 "}
    assert [r["t"] for r in got if r["i"] is not None and r["t"].isascii()] == ["7", "+7", " 8 "]
