"""Small inputs built inside tests: landed lines and contracts.

Every row here is made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.contract import with_contract
from vigil.sources.landed import Landed, read_landed


def landed_lines(spark: SparkSession, objects: dict[str, list[str]]) -> DataFrame:
    """``object_key, line_no, line`` rows from a dict of object key to its lines."""
    rows = [(key, i + 1, line) for key, lines in objects.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "object_key string, line_no bigint, line string")


def read_objects(spark: SparkSession, objects: dict[str, list[str]], fmt: str = "csv") -> Landed:
    lines = landed_lines(spark, objects)
    listing = spark.createDataFrame([(k, fmt) for k in objects], "object_key string, format string")
    return read_landed(lines, listing)


def with_contracts(spark: SparkSession, landed: Landed, contracts: dict[str, dict | None]) -> DataFrame:
    """Datasets of ``landed`` joined to a contract per object (None: no contract)."""
    defs = spark.createDataFrame(
        [(k, json.dumps(v) if v is not None else None) for k, v in contracts.items()],
        "object_key string, definition string",
    )
    parsed = with_contract(defs).withColumn("has_contract", F.col("definition").isNotNull() & ~F.col("parse_error"))
    return landed.datasets.join(parsed, "object_key", "left").withColumn("is_suppressed", F.lit(False))


LOAN_CONTRACT = {
    "columns": [
        {"name": "ticket", "type": "integer", "required": True, "unique": True},
        {"name": "tool", "type": "string", "required": True},
        {"name": "hours", "type": "integer", "required": True, "min": 1, "max": 72},
        {"name": "returned", "type": "date", "required": True},
        {"name": "note", "type": "string", "required": False},
    ]
}

# Tool loans, made up for the test: 80 hours are too many, x is no number, one
# ticket number is used twice, one loan has no return date.
LOAN_LINES = [
    "ticket,tool,hours,returned,note",
    "501,saw,4,2024-03-01,",
    "502,drill,80,2024-03-02,late",
    "503,saw,x,2024-03-02,",
    "503,rake,6,,ok",
    "505,hose,2,2024-03-05,ok",
    "506,hose,2,2024-03-31,ok",
]
