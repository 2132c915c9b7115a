"""Parse versioned JSON contracts into typed Spark columns.

A contract is JSON text ``{"columns": [{name, type, required, unique, min,
max, pattern}], "unique_keys": [...]}``.  Real definitions are dirty: type
aliases, bounds given as numbers or date strings, keys given as bare names or
lists, pretty-printed or compact text, empty or truncated documents.  Parsing
goes through ``try_parse_json`` so a broken definition becomes a flag, never an
error, and every field is read with ``try_variant_get``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark type of a parsed contract column.
CONTRACT_COLUMN = (
    "struct<pos:int,name:string,type:string,required:boolean,unique:boolean,"
    "min:string,max:string,min_num:double,max_num:double,pattern:string>"
)

_COLUMNS_EXPR = """
transform(
  coalesce(try_variant_get({v}, '$.columns', 'array<variant>'), array()),
  (c, i) -> named_struct(
    'pos', i + 1,
    'name', try_variant_get(c, '$.name', 'string'),
    'type', lower(coalesce(try_variant_get(c, '$.type', 'string'), '')),
    'required', coalesce(try_variant_get(c, '$.required', 'boolean'), false),
    'unique', coalesce(try_variant_get(c, '$.unique', 'boolean'), false),
    'min', try_variant_get(c, '$.min', 'string'),
    'max', try_variant_get(c, '$.max', 'string'),
    'min_num', {num_min},
    'max_num', {num_max},
    'pattern', try_variant_get(c, '$.pattern', 'string')))
"""

_KEYS_EXPR = """
transform(
  coalesce(try_variant_get({v}, '$.unique_keys', 'array<variant>'), array()),
  k -> CASE WHEN startswith(schema_of_variant(k), 'ARRAY')
            THEN coalesce(try_variant_get(k, '$', 'array<string>'), array())
            ELSE array(try_variant_get(k, '$', 'string')) END)
"""


def _number(var: str, path: str) -> str:
    """Double value of a member only when it is a JSON number (bounds given as numbers)."""
    kind = f"schema_of_variant(try_variant_get({var}, '{path}', 'variant'))"
    return (
        f"CASE WHEN {kind} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') "
        f"OR startswith({kind}, 'DECIMAL') THEN try_variant_get({var}, '{path}', 'double') END"
    )


def with_contract(df: DataFrame, definition_col: str = "definition") -> DataFrame:
    """Add ``parse_error``, ``is_empty``, ``contract_columns`` and ``unique_keys``.

    A null or unparsable definition yields no columns and no keys.
    """
    parsed = df.withColumn("__v", F.try_parse_json(F.col(definition_col)))
    return (
        parsed.withColumn("parse_error", F.col(definition_col).isNotNull() & F.col("__v").isNull())
        .withColumn(
            "is_empty",
            F.col("__v").isNull()
            | F.coalesce(F.expr("size(try_variant_get(__v, '$', 'map<string,variant>'))") == 0, F.lit(False)),
        )
        .withColumn(
            "contract_columns",
            F.expr(
                _COLUMNS_EXPR.format(v="__v", num_min=_number("c", "$.min"), num_max=_number("c", "$.max"))
            ).cast(f"array<{CONTRACT_COLUMN}>"),
        )
        .withColumn("unique_keys", F.expr(_KEYS_EXPR.format(v="__v")))
        .drop("__v")
    )
