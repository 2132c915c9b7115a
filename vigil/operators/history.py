"""Versions of the records that a file's successive deliveries bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions import cells as C
from vigil.operators.checks import effective


def _record_key() -> Column:
    """The unique key with most columns of a contract, the first of several: declared keys come before unique columns."""
    single = F.transform(F.filter("contract_columns", lambda c: c["unique"] & (F.length(c["name"]) > 0)), lambda c: F.array(c["name"]))
    keys = F.concat(F.coalesce("unique_keys", F.array().cast("array<array<string>>")), single)
    most = F.array_max(F.transform(keys, lambda k: F.size(k)))
    return F.when(most > 0, F.get(F.filter(keys, lambda k: F.size(k) == most), F.lit(0)))


def record_versions(rows: DataFrame, datasets: DataFrame, hours: DataFrame) -> DataFrame:
    """``object_key, row_no, file_id, record_key, version_no, valid_from, valid_to``: one row per version of each record.

    ``rows`` are loaded rows as :func:`vigil.operators.contract_rows.judge_rows` returns them, ``datasets`` name each
    object's file and contract, and ``hours`` its ``run_hour_at``, the start of its run hour if known.  Objects apply in
    that order, unknown hours first, then by key.  A row whose contract columns all hold the text of the record's
    version before it adds nothing; blank cells and absent columns equal null.  Records never end: a delivery without
    one leaves its current version, whose ``valid_to`` is null.  Files whose contract has no unique key and rows with an
    incomplete one play no part.
    """
    names = F.filter(F.transform("contract_columns", lambda c: c["name"]), lambda n: F.length(n) > 0)
    keyed = effective(datasets.where("file_id is not null")).select("object_key", "file_id", _record_key().alias("key_columns"), names.alias("names"))
    texts = F.map_from_entries(F.transform("cells", lambda c: F.struct(c["column_name"], c["value"])))
    staged = (
        rows.join(keyed.where("key_columns is not null"), "object_key")
        .join(hours, "object_key", "left")
        .select("object_key", "row_no", "file_id", "run_hour_at", "key_columns", "names", "headers", texts.alias("texts"))
    )
    text = lambda name: F.element_at("texts", F.element_at("headers", name))
    filled = lambda name: F.when(~C.is_blank(text(name)), text(name))
    records = staged.select(
        "object_key", "row_no", "file_id", "run_hour_at", F.transform("key_columns", text).alias("record_key"), F.transform("names", filled).alias("state")
    ).where(F.forall("record_key", lambda part: ~C.is_nullish(part)))

    order = Window.partitionBy("file_id", "record_key").orderBy(F.asc_nulls_first("run_hour_at"), "object_key", "row_no")
    changed = records.withColumn("before", F.lag("state").over(order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select(
        "object_key",
        "row_no",
        "file_id",
        "record_key",
        F.row_number().over(order).alias("version_no"),
        F.col("run_hour_at").alias("valid_from"),
        F.lead("run_hour_at").over(order).alias("valid_to"),
        F.lead("row_no").over(order).isNull().alias("is_current"),
    )
