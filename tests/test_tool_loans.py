"""One small file of tool loans: contract checks, score and profile sections, worked out by hand."""

from __future__ import annotations

import json

import pytest
from builders import LOAN_CONTRACT, LOAN_LINES, read_objects, with_contracts
from conftest import rows_of

from vigil.operators import checks as K

KEY = "loans.csv"


@pytest.fixture(scope="module")
def loans(spark):
    landed = read_objects(spark, {KEY: LOAN_LINES})
    return with_contracts(spark, landed, {KEY: LOAN_CONTRACT}), landed.cells


def test_failed_and_total_checks(loans):
    got = {r["dimension"]: (r["failed_checks"], r["total_checks"]) for r in rows_of(K.run_checks(*loans))}
    # 4 required columns and 6 x 5 cells; 6 x 4 required cells; 6 hours; 6 tickets
    assert got == {"schema": (1, 34), "completeness": (1, 24), "bounds": (1, 6), "uniqueness": (1, 6)}


def test_failed_rules_count_every_mismatch(spark):
    lines = ["ticket,tool,hours,returned,note", *(f"{i},saw,many,2024-03-01,ok" for i in range(7))]
    landed = read_objects(spark, {KEY: lines})
    [rule] = rows_of(K.failed_rules(with_contracts(spark, landed, {KEY: LOAN_CONTRACT}), landed.cells))
    assert (rule["rule"], rule["failed_count"], rule["evidence"]) == ("type_mismatch", 7, ["many"] * 7)


def test_large_integers_are_compared_exactly(spark):
    contract = {"columns": [{"name": "n", "type": "integer", "max": "9007199254740992"}]}
    landed = read_objects(spark, {KEY: ["n", "9007199254740992", "9007199254740993"]})
    datasets = with_contracts(spark, landed, {KEY: contract})
    assert [r["above"] for r in rows_of(K.bounded_values(datasets, landed.cells), "value")] == [False, True]


def test_a_pattern_only_one_engine_knows_harms_no_other_file(spark):
    columns = [{"name": "ref", "pattern": "(?P<x>id)_no"}, {"name": "bad", "pattern": "("}]
    landed = read_objects(spark, {KEY: ["ID_no,q", "1,2"]})
    got = rows_of(K.match_columns(with_contracts(spark, landed, {KEY: {"columns": columns}})), "contract_column")
    assert [(r["contract_column"], r["header"]) for r in got] == [("bad", None), ("ref", "ID_no")]
