"""Contract checks over long-format cells: schema, completeness, uniqueness, bounds.

Inputs are the two tables produced by :mod:`vigil.sources.landed` joined to
each object's resolved contract:

* ``datasets``: ``object_key, rows, columns`` (header names in order),
  ``has_contract``, ``contract_columns`` (see
  :data:`vigil.functions.contract.CONTRACT_COLUMN`), ``unique_keys``;
* ``cells``: ``object_key, row_no, column_name, value, kind`` (dense: one row
  per data row and header column).

Every check is a join of cells against the (small) table of contract columns
followed by conditional aggregates keyed by ``(object_key, column)``, which
Spark combines map-side.  Each returns one row per object and dimension:
``object_key, dimension, passed, total_checks, failed_checks``.  A dimension
passes when nothing failed; an object without a contract passes with zero
checks.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions import cells as C
from vigil.session import store

SCHEMA_SAMPLE_ROWS = 100
MISMATCHES_PER_COLUMN = 3
SCHEMA_RULE_LIMIT = 25
EVIDENCE_LIMIT = 10
FIRST_BLANK_ROWS = 5


@F.pandas_udf(T.StringType())
def _first_match(headers: pd.Series, patterns: pd.Series) -> pd.Series:
    """The first header that a pattern matches from its start, in any case; null if the pattern is missing or invalid."""

    def first(columns, pattern):
        if not pattern or columns is None:
            return None
        try:
            matches = re.compile(pattern, re.IGNORECASE).match
        except re.error:
            return None
        return next((c for c in columns if c is not None and matches(c)), None)

    return pd.Series([first(c, p) for c, p in zip(headers, patterns, strict=True)], dtype=object)


def effective(datasets: DataFrame) -> DataFrame:
    """Datasets whose contract is usable: present, parsed and not empty; others get no columns."""
    usable = F.coalesce(F.col("has_contract"), F.lit(False)) & ~F.coalesce(F.col("is_empty"), F.lit(False))
    return datasets.withColumn(
        "contract_columns", F.when(usable, F.col("contract_columns")).otherwise(F.array())
    ).withColumn("unique_keys", F.when(usable, F.col("unique_keys")).otherwise(F.array()))


def contract_columns(datasets: DataFrame) -> DataFrame:
    """One row per (object_key, named contract column) with the object's rows and header."""
    return (
        effective(datasets)
        .select("object_key", "rows", "columns", F.explode("contract_columns").alias("c"))
        .select("object_key", "rows", "columns", "c.*")
        .filter(F.col("name").isNotNull() & (F.col("name") != ""))
    )


def match_columns(datasets: DataFrame) -> DataFrame:
    """Map each contract column to a header: exact, case-insensitive (last wins), pattern (first wins)."""
    cc = contract_columns(datasets)
    ci = F.try_element_at(F.filter("columns", lambda h: F.lower(h) == F.lower(F.col("name"))), F.lit(-1))
    staged = cc.withColumn("__exact", F.array_contains("columns", F.col("name"))).withColumn("__ci", ci)
    # Patterns are tried on all rows, whatever a condition around them says, so only rows that need one get a header.
    unmatched = F.when(~F.col("__exact") & F.col("__ci").isNull(), F.col("columns"))
    staged = staged.withColumn("__pat", _first_match(unmatched, "pattern"))
    header = F.when(F.col("__exact"), F.col("name")).otherwise(F.coalesce("__ci", "__pat"))
    how = (
        F.when(F.col("__exact"), "exact")
        .when(F.col("__ci").isNotNull(), "case_insensitive")
        .when(F.col("__pat").isNotNull(), "pattern")
    )
    return staged.select(
        "object_key",
        F.col("name").alias("contract_column"),
        header.alias("header"),
        how.alias("how"),
        (F.col("required") & header.isNull()).alias("missing_required"),
        "pos",
        "type",
        "required",
        "rows",
    )


def cells_of(columns: DataFrame, cells: DataFrame) -> DataFrame:
    """Cells joined to ``columns``, rows about an ``object_key`` and ``column_name``.

    Objects share the few column names of their contracts, so cells under other names are left out before the join
    moves the rest.
    """
    names = F.broadcast(columns.select("column_name").distinct())
    return cells.join(names, "column_name", "left_semi").join(columns, ["object_key", "column_name"])


def type_mismatch(value: Column, kind: Column, declared: Column) -> Column:
    """True when a non-null cell does not fit the declared contract type."""
    return (
        F.when(value.isNull(), F.lit(False))
        .when(declared.isin(*C.INTEGER_TYPES), ~value.rlike(C.INTEGER_TEXT) | kind.isin("boolean"))
        .when(declared.isin(*C.FLOAT_TYPES), ~value.rlike(C.FLOAT_TEXT) | kind.isin("boolean"))
        .when(declared.isin(*C.BOOLEAN_TYPES), ~F.lower(value).isin(*C.BOOLEAN_WORDS) | kind.isin("number"))
        .when(
            declared.isin(*C.TEMPORAL_TYPES),
            ~value.rlike(C.ISO_TEXT) | value.try_cast("timestamp").isNull() | ~kind.isin("string", "temporal"),
        )
        .when(declared.isin(*C.TEXT_TYPES), ~kind.isin("string"))
        .otherwise(F.lit(False))
    )


def _with_dims(datasets: DataFrame, parts: DataFrame, dimension: str) -> DataFrame:
    """Attach per-object counts to every dataset; datasets without any get zeros."""
    out = datasets.select("object_key").join(parts, "object_key", "left")
    total = F.coalesce(F.col("total_checks"), F.lit(0)).cast("bigint")
    failed = F.coalesce(F.col("failed_checks"), F.lit(0)).cast("bigint")
    extra = [c for c in parts.columns if c not in ("object_key", "total_checks", "failed_checks")]
    return out.select(
        "object_key",
        F.lit(dimension).alias("dimension"),
        (failed == 0).alias("passed"),
        total.alias("total_checks"),
        failed.alias("failed_checks"),
        *extra,
    )


def schema_mismatches(datasets: DataFrame, cells: DataFrame, sample_rows: int | None = SCHEMA_SAMPLE_ROWS) -> DataFrame:
    """Mismatching cells per mapped contract column among the first ``sample_rows`` rows."""
    return _mismatches(match_columns(datasets), cells, sample_rows)


def _mismatches(matched: DataFrame, cells: DataFrame, sample_rows: int | None) -> DataFrame:
    checked = matched.filter(F.col("header").isNotNull() & F.col("type").isin(*C.CHECKED_TYPES))
    head = cells if sample_rows is None else cells.filter(F.col("row_no") <= sample_rows)
    joined = cells_of(checked.select("object_key", F.col("header").alias("column_name"), "contract_column", "type", "pos"), head)
    return joined.filter(type_mismatch(F.col("value"), F.col("kind"), F.col("type")))


def check_schema(datasets: DataFrame, cells: DataFrame, sample_rows: int | None = SCHEMA_SAMPLE_ROWS) -> DataFrame:
    """Missing required columns plus type mismatches (at most three counted per column)."""
    m = store(match_columns(datasets))
    per_object = m.groupBy("object_key").agg(
        F.count_if("required").alias("__req"),
        F.count_if("missing_required").alias("__missing"),
        F.count(F.lit(1)).alias("__ncols"),
        F.first("rows").alias("__rows"),
    )
    bad = _mismatches(m, cells, sample_rows).groupBy("object_key", "contract_column").agg(
        F.least(F.count(F.lit(1)), F.lit(MISMATCHES_PER_COLUMN)).alias("__n")
    )
    bad = bad.groupBy("object_key").agg(F.sum("__n").alias("__types"))
    cap = F.col("__rows") if sample_rows is None else F.least(F.col("__rows"), F.lit(sample_rows))
    parts = per_object.join(bad, "object_key", "left").select(
        "object_key",
        (F.col("__req") + F.col("__ncols") * cap).alias("total_checks"),
        (F.col("__missing") + F.coalesce("__types", F.lit(0))).alias("failed_checks"),
    )
    return _with_dims(datasets, parts, "schema")


def _exact_columns(datasets: DataFrame) -> DataFrame:
    return contract_columns(datasets).filter(F.array_contains("columns", F.col("name")))


def blank_cells(datasets: DataFrame, cells: DataFrame) -> DataFrame:
    """Blank cells of required contract columns present by exact header."""
    req = _exact_columns(datasets).filter("required").select("object_key", F.col("name").alias("column_name"), "pos")
    return cells_of(req, cells.filter(C.is_blank(F.col("value"))))


def check_completeness(datasets: DataFrame, cells: DataFrame) -> DataFrame:
    """BLANK cells in required columns: count, percent and the first five failing rows."""
    req = _exact_columns(datasets).filter("required")
    per_object = req.groupBy("object_key").agg(
        (F.first("rows") * F.count(F.lit(1))).alias("total_checks")
    )
    blanks = blank_cells(datasets, cells)
    failed = blanks.groupBy("object_key").agg(F.count(F.lit(1)).alias("failed_checks"))
    rows = blanks.select("object_key", "row_no").distinct()
    first = (
        rows.withColumn("__r", F.row_number().over(Window.partitionBy("object_key").orderBy("row_no")))
        .filter(F.col("__r") <= FIRST_BLANK_ROWS)
        .groupBy("object_key")
        .agg(F.array_sort(F.collect_list("row_no")).alias("first_rows"))
    )
    parts = per_object.join(failed, "object_key", "left").join(first, "object_key", "left")
    out = _with_dims(datasets, parts, "completeness")
    pct = F.when(
        F.col("total_checks") > 0, F.round(F.lit(100.0) * F.col("failed_checks") / F.col("total_checks"), 2)
    ).otherwise(F.lit(0.0))
    return out.select(
        "object_key",
        "dimension",
        "passed",
        "total_checks",
        "failed_checks",
        pct.alias("blank_pct"),
        F.coalesce("first_rows", F.array().cast("array<bigint>")).alias("first_rows"),
    )


def unique_key_sets(datasets: DataFrame) -> DataFrame:
    """Unique keys per object: declared keys, then single columns marked unique.

    Keys naming a column the header lacks are skipped.  ``key_required`` is
    true when any part of the key is a required contract column, ``one_cell`` when each row has exactly one cell for
    the key.
    """
    e = effective(datasets)
    declared = F.filter("unique_keys", lambda k: (F.size(k) > 0) & F.forall(k, lambda c: F.array_contains("columns", c)))
    flagged = F.transform(
        F.filter("contract_columns", lambda c: c["unique"] & F.array_contains("columns", c["name"])),
        lambda c: F.array(c["name"]),
    )
    keys = e.select("object_key", "rows", "columns", "contract_columns", F.array_distinct(F.concat(declared, flagged)).alias("__k"))
    return keys.select(
        "object_key", "rows", "columns", "contract_columns", F.posexplode("__k").alias("key_no", "key_columns")
    ).select(
        "object_key",
        "rows",
        "key_no",
        "key_columns",
        ((F.size("key_columns") == 1) & (F.size(F.filter("columns", lambda c: c == F.get("key_columns", F.lit(0)))) == 1)).alias("one_cell"),
        F.exists(
            "contract_columns", lambda c: c["required"] & F.array_contains(F.col("key_columns"), c["name"])
        ).alias("key_required"),
    )


def key_rows(datasets: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (object, key, row): whether every part is present and the key's text value.

    Returns ``(keys, rows)``.  ``rows`` has ``object_key, key_no, row_no,
    complete, key_value`` (array of part texts in key order).
    """
    keys = store(unique_key_sets(datasets))
    parts = keys.select(
        "object_key", "key_no", "one_cell", F.size("key_columns").alias("__len"), F.posexplode("key_columns").alias("part_no", "column_name")
    )
    texts = cells.select("object_key", "row_no", "column_name", "value")
    row = ["object_key", "key_no", "row_no"]
    # A key of one column is there already; the parts of others are gathered from the cells of their row.
    single = cells_of(parts.where("one_cell"), texts).select(
        *row, (~C.is_nullish(F.col("value"))).alias("complete"), F.array("value").alias("key_value")
    )
    gathered = cells_of(parts.where("not one_cell"), texts).groupBy(*row, "__len").agg(
        F.count_if(~C.is_nullish(F.col("value"))).alias("__good"),
        F.sort_array(F.collect_list(F.struct("part_no", "value"))).alias("__kv"),
    )
    gathered = gathered.select(
        *row, (F.col("__good") == F.col("__len")).alias("complete"), F.transform("__kv", lambda x: x["value"]).alias("key_value")
    )
    return keys, single.unionByName(gathered)


def key_counts(datasets: DataFrame, cells: DataFrame) -> DataFrame:
    """Per (object, key): complete rows, distinct values, surplus duplicates and missing rows."""
    return count_keys(*key_rows(datasets, cells))


def count_keys(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """The counts of :func:`key_counts` from the keys and rows that :func:`key_rows` returns."""
    complete = rows.filter("complete")
    groups = complete.groupBy("object_key", "key_no", "key_value").agg(F.count(F.lit(1)).alias("__c"))
    dup = groups.groupBy("object_key", "key_no").agg(
        F.sum(F.col("__c") - 1).alias("duplicates"), F.sum("__c").alias("complete_rows")
    )
    return keys.join(dup, ["object_key", "key_no"], "left").select(
        "object_key",
        "key_no",
        "key_columns",
        "key_required",
        "rows",
        F.coalesce("duplicates", F.lit(0)).cast("bigint").alias("duplicates"),
        (F.col("rows") - F.coalesce("complete_rows", F.lit(0))).cast("bigint").alias("missing"),
    )


def check_uniqueness(datasets: DataFrame, cells: DataFrame) -> DataFrame:
    """Surplus duplicates of each unique key, plus incomplete rows when a key part is required."""
    k = key_counts(datasets, cells)
    parts = k.groupBy("object_key").agg(
        F.sum("rows").alias("total_checks"),
        F.sum(F.col("duplicates") + F.when(F.col("key_required"), F.col("missing")).otherwise(0)).alias(
            "failed_checks"
        ),
    )
    return _with_dims(datasets, parts, "uniqueness")


def bounded_values(datasets: DataFrame, cells: DataFrame) -> DataFrame:
    """Non-NULL cells of bounded columns (present by exact header) with below/above flags."""
    bc = _exact_columns(datasets).filter(
        F.col("min").isNotNull() | F.col("max").isNotNull() | F.col("min_num").isNotNull() | F.col("max_num").isNotNull()
    )
    t = F.col("type")
    v = F.col("value")
    is_num_kind = F.col("kind") == "number"
    # Truncation toward zero for native floats in integer columns.
    integer_value = F.when(
        is_num_kind & ~v.rlike(C.INTEGER_TEXT),
        F.when(C.parse_double(v) < 0, F.ceil(C.parse_double(v))).otherwise(F.floor(C.parse_double(v))).cast("double"),
    ).otherwise(C.parse_integer(v).cast("double"))

    def num_bound(text: str, number: str) -> Column:
        tb, nb = F.col(text), F.col(number)
        trunc = F.when(nb < 0, F.ceil(nb)).otherwise(F.floor(nb)).cast("double")
        return (
            F.when(t.isin(*C.INTEGER_TYPES), F.when(nb.isNotNull(), trunc).otherwise(C.parse_integer(tb).cast("double")))
            .when(t.isin("date", "datetime"), F.lit(None).cast("double"))
            .otherwise(F.coalesce(nb, C.parse_double(tb)))
        )

    num_value = (
        F.when(t.isin(*C.INTEGER_TYPES), integer_value)
        .when(t.isin("date", "datetime"), F.lit(None).cast("double"))
        .otherwise(C.parse_double(v))
    )
    date_value = F.when((t == "date") & F.col("kind").isin("string", "temporal"), C.parse_date_prefix(v))
    ts_value = F.when((t == "datetime") & F.col("kind").isin("string", "temporal") & v.rlike(C.ISO_TEXT), v.try_cast("timestamp"))
    # Bounds are parsed once for each column, and a value once for both of its bounds.
    date_min = F.when(F.col("min_num").isNull(), C.parse_date_prefix(F.col("min")))
    date_max = F.when(F.col("max_num").isNull(), C.parse_date_prefix(F.col("max")))
    ts_min = F.when(F.col("min_num").isNull(), C.parse_iso_timestamp(F.col("min")))
    ts_max = F.when(F.col("max_num").isNull(), C.parse_iso_timestamp(F.col("max")))
    nmin, nmax = num_bound("min", "min_num"), num_bound("max", "max_num")
    whole = t.isin(*C.INTEGER_TYPES) & v.rlike(C.INTEGER_TEXT)  # compared exactly, however large
    whole_value = C.parse_integer(v)

    def whole_bound(text: str, number: str) -> Column:
        exact = C.parse_integer(F.col(text))
        return F.coalesce(exact, F.when(F.col(number) < 0, F.ceil(number)).otherwise(F.floor(number)).cast("decimal(38,0)"))

    limits = {
        "min": F.struct(date_min.alias("date"), ts_min.alias("ts"), whole_bound("min", "min_num").alias("whole"), nmin.alias("num")),
        "max": F.struct(date_max.alias("date"), ts_max.alias("ts"), whole_bound("max", "max_num").alias("whole"), nmax.alias("num")),
    }
    declared = ["pos", "type", "min", "max", "min_num", "max_num"]
    bounds = bc.select("object_key", F.col("name").alias("column_name"), *declared, limits["min"].alias("__min"), limits["max"].alias("__max"))
    parsed = F.struct(
        date_value.alias("date"),
        ts_value.alias("ts"),
        F.when(whole, whole_value).alias("whole"),
        F.when(~whole, num_value).alias("num"),
    )
    j = cells_of(bounds, cells.filter(F.col("value").isNotNull())).withColumn("__v", parsed)

    def breaks(limit: str, outside) -> Column:
        part = lambda name: outside(F.col(f"__v.{name}"), F.col(f"{limit}.{name}"))
        return (
            F.when(t == "date", part("date"))
            .when(t == "datetime", part("ts"))
            .when(F.col("__v.whole").isNotNull(), part("whole"))
            .otherwise(~F.isnan("__v.num") & part("num"))
        )

    below, above = breaks("__min", lambda x, bound: x < bound), breaks("__max", lambda x, bound: x > bound)
    flagged = j.withColumns({"below": F.coalesce(below, F.lit(False)), "above": F.coalesce(above, F.lit(False))})
    return flagged.drop("__v", "__min", "__max")


def check_bounds(datasets: DataFrame, cells: DataFrame) -> DataFrame:
    """Values below min or above max (inclusive bounds); total counts every non-NULL cell."""
    b = bounded_values(datasets, cells)
    parts = b.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("total_checks"),
        (F.count_if("below") + F.count_if("above")).alias("failed_checks"),
    )
    return _with_dims(datasets, parts, "bounds")


def _first_values(df: DataFrame, by: list[str], order: str, value: Column, limit: int = EVIDENCE_LIMIT) -> DataFrame:
    """Up to ``limit`` values per group in ``order`` (top-k window, then a bounded collect)."""
    w = Window.partitionBy(*by).orderBy(order)
    return (
        df.withColumn("__ev", value)
        .withColumn("__rk", F.row_number().over(w))
        .filter(F.col("__rk") <= limit)
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list(F.struct(F.col(order), F.col("__ev")))).alias("__e"))
        .withColumn("evidence", F.transform("__e", lambda x: x["__ev"]))
        .drop("__e")
    )


def failed_rules(datasets: DataFrame, cells: DataFrame, sample_rows: int | None = SCHEMA_SAMPLE_ROWS) -> DataFrame:
    """Long table of failed rules with evidence, numbered per object.

    Order: schema (first 25 by column order: missing required column, then
    type mismatch), completeness, uniqueness, bounds; then column order.
    Evidence holds up to ten offending values or row numbers in row order.
    """
    m = match_columns(datasets)
    missing = m.filter("missing_required").select(
        "object_key",
        F.lit(1).alias("__dim"),
        F.col("pos").alias("__pos"),
        F.lit(0).alias("__sub"),
        F.lit("schema").alias("dimension"),
        F.col("contract_column").alias("column_name"),
        F.lit("missing_required_column").alias("rule"),
        F.lit(1).cast("bigint").alias("failed_count"),
        F.array().cast("array<string>").alias("evidence"),
    )
    # Counts and evidence both come from these rows, so each kind is found once among the cells.
    mism = store(schema_mismatches(datasets, cells, sample_rows).select("object_key", "contract_column", "pos", "row_no", "value"))
    mism_counts = mism.groupBy("object_key", "contract_column", "pos").agg(
        F.count(F.lit(1)).alias("failed_count")
    )
    mism_ev = _first_values(mism, ["object_key", "contract_column"], "row_no", F.col("value"))
    types = mism_counts.join(mism_ev, ["object_key", "contract_column"]).select(
        "object_key",
        F.lit(1).alias("__dim"),
        F.col("pos").alias("__pos"),
        F.lit(1).alias("__sub"),
        F.lit("schema").alias("dimension"),
        F.col("contract_column").alias("column_name"),
        F.lit("type_mismatch").alias("rule"),
        "failed_count",
        "evidence",
    )
    schema = missing.unionByName(types)
    schema = schema.withColumn(
        "__sr", F.row_number().over(Window.partitionBy("object_key").orderBy("__pos", "__sub"))
    ).filter(F.col("__sr") <= SCHEMA_RULE_LIMIT).drop("__sr")

    blanks = store(blank_cells(datasets, cells).select("object_key", "column_name", "pos", "row_no"))
    blank_counts = blanks.groupBy("object_key", "column_name", "pos").agg(
        F.count(F.lit(1)).cast("bigint").alias("failed_count")
    )
    blank_ev = _first_values(blanks, ["object_key", "column_name"], "row_no", F.col("row_no").cast("string"))
    completeness = blank_counts.join(blank_ev, ["object_key", "column_name"]).select(
        "object_key",
        F.lit(2).alias("__dim"),
        F.col("pos").alias("__pos"),
        F.lit(0).alias("__sub"),
        F.lit("completeness").alias("dimension"),
        "column_name",
        F.lit("blank_required").alias("rule"),
        "failed_count",
        "evidence",
    )

    keys, rows = key_rows(datasets, cells)
    rows = store(rows)
    kc = count_keys(keys, rows)
    dup_groups = (
        rows.filter("complete")
        .groupBy("object_key", "key_no", "key_value")
        .agg(F.count(F.lit(1)).alias("__c"), F.min("row_no").alias("__first"))
        .filter(F.col("__c") > 1)
    )
    dup_ev = _first_values(dup_groups, ["object_key", "key_no"], "__first", F.array_join("key_value", "|"))
    inc_ev = _first_values(rows.filter(~F.col("complete")), ["object_key", "key_no"], "row_no", F.col("row_no").cast("string"))
    kc2 = kc.join(dup_ev, ["object_key", "key_no"], "left").withColumnRenamed("evidence", "__dup_ev")
    kc2 = kc2.join(inc_ev, ["object_key", "key_no"], "left").withColumnRenamed("evidence", "__inc_ev")
    key_name = F.array_join("key_columns", ",")
    dups = kc2.filter(F.col("duplicates") > 0).select(
        "object_key",
        F.lit(3).alias("__dim"),
        F.col("key_no").alias("__pos"),
        F.lit(0).alias("__sub"),
        F.lit("uniqueness").alias("dimension"),
        key_name.alias("column_name"),
        F.lit("duplicate_key").alias("rule"),
        F.col("duplicates").alias("failed_count"),
        F.coalesce("__dup_ev", F.array().cast("array<string>")).alias("evidence"),
    )
    incomplete = kc2.filter(F.col("key_required") & (F.col("missing") > 0)).select(
        "object_key",
        F.lit(3).alias("__dim"),
        F.col("key_no").alias("__pos"),
        F.lit(1).alias("__sub"),
        F.lit("uniqueness").alias("dimension"),
        key_name.alias("column_name"),
        F.lit("incomplete_key").alias("rule"),
        F.col("missing").alias("failed_count"),
        F.coalesce("__inc_ev", F.array().cast("array<string>")).alias("evidence"),
    )

    b = bounded_values(datasets, cells).filter("below or above")
    b = store(b.select("object_key", "column_name", "pos", "row_no", "value", "below", "above"))
    bound_rules = []
    for sub, flag, rule in ((0, "below", "below_min"), (1, "above", "above_max")):
        hits = b.filter(F.col(flag))
        cnt = hits.groupBy("object_key", "column_name", "pos").agg(F.count(F.lit(1)).cast("bigint").alias("failed_count"))
        ev = _first_values(hits, ["object_key", "column_name"], "row_no", F.col("value"))
        bound_rules.append(
            cnt.join(ev, ["object_key", "column_name"]).select(
                "object_key",
                F.lit(4).alias("__dim"),
                F.col("pos").alias("__pos"),
                F.lit(sub).alias("__sub"),
                F.lit("bounds").alias("dimension"),
                "column_name",
                F.lit(rule).alias("rule"),
                "failed_count",
                "evidence",
            )
        )
    allr = schema.unionByName(completeness).unionByName(dups).unionByName(incomplete)
    for br in bound_rules:
        allr = allr.unionByName(br)
    w = Window.partitionBy("object_key").orderBy("__dim", "__pos", "__sub", "column_name")
    return allr.withColumn("rule_no", F.row_number().over(w)).select(
        "object_key", "rule_no", "dimension", "column_name", "rule", "failed_count", "evidence"
    )


def run_checks(datasets: DataFrame, cells: DataFrame) -> DataFrame:
    """All four check dimensions, one row per (object_key, dimension)."""
    cols = ["object_key", "dimension", "passed", "total_checks", "failed_checks"]
    return (
        check_schema(datasets, cells)
        .select(*cols)
        .unionByName(check_completeness(datasets, cells).select(*cols))
        .unionByName(check_uniqueness(datasets, cells).select(*cols))
        .unionByName(check_bounds(datasets, cells).select(*cols))
    )
