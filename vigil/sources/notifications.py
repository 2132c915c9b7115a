"""Storage notifications to object arrivals.

A notification payload is JSON text in one of four shapes:

* a direct object ``{bucket, key, last_modified, size}``;
* storage records ``{"Records": [{"s3": {bucket: {name}, object: {key, size}}, eventTime}]}``;
* a ``Type = "Notification"`` envelope whose ``Message`` is JSON text of either;
* ``{"Records": [{"Sns": {"Message": ...}}]}`` whose messages are JSON text of either.

The first record decides between storage and wrapped records.  Record keys are
URL-decoded (``+`` is a space; an undecodable key is kept raw), direct keys
are not.  Everything is done with variant functions inside one projection, so
extraction is a narrow, fully distributed map over the notification table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL = "struct<bucket:string,key:string,last_modified:timestamp,size:bigint>"

# Direct shape: bucket and key present (values are taken as they are).
_DIRECT = """
CASE WHEN try_variant_get({b}, '$.bucket', 'variant') IS NOT NULL
       AND try_variant_get({b}, '$.key', 'variant') IS NOT NULL
     THEN array(named_struct(
       'bucket', try_variant_get({b}, '$.bucket', 'string'),
       'key', try_variant_get({b}, '$.key', 'string'),
       'last_modified', try_cast(try_variant_get({b}, '$.last_modified', 'string') AS TIMESTAMP),
       'size', try_variant_get({b}, '$.size', 'bigint')))
END
"""

# Storage records: every record with an s3 member and a non-empty bucket and key.
_STORAGE = """
filter(
  transform(
    filter(coalesce(try_variant_get({b}, '$.Records', 'array<variant>'), array()),
           r -> try_variant_get(r, '$.s3', 'variant') IS NOT NULL),
    r -> named_struct(
      'bucket', try_variant_get(r, '$.s3.bucket.name', 'string'),
      'key', coalesce(try_url_decode(try_variant_get(r, '$.s3.object.key', 'string')),
                      try_variant_get(r, '$.s3.object.key', 'string')),
      'last_modified', try_cast(try_variant_get(r, '$.eventTime', 'string') AS TIMESTAMP),
      'size', try_variant_get(r, '$.s3.object.size', 'bigint'))),
  x -> coalesce(x.bucket, '') != '' AND coalesce(x.key, '') != '')
"""


def _direct(body: str) -> str:
    return _DIRECT.format(b=body)


def _storage(body: str) -> str:
    return _STORAGE.format(b=body)


def _either(body: str) -> str:
    """Records of a message body that is direct or storage-shaped."""
    return f"coalesce({_direct(body)}, {_storage(body)})"


def extract_arrivals(notifications: DataFrame) -> DataFrame:
    """One row per extracted record per notification, plus one row per rejected payload.

    Input columns: ``seq``, ``received_at``, ``payload``.  Output: ``seq``,
    ``received_at``, ``record_no`` (0-based), ``status`` (``ok`` or
    ``rejected``), ``reason``, ``bucket``, ``key``, ``last_modified``,
    ``size``.  Redeliveries are not merged here.
    """
    sns_records = (
        "flatten(transform(coalesce(try_variant_get(__body, '$.Records', 'array<variant>'), array()), "
        "r -> coalesce(" + _either("try_parse_json(try_variant_get(r, '$.Sns.Message', 'string'))")
        + f", cast(array() AS array<{ARRIVAL}>))))"
    )
    parsed = notifications.select(
        "seq",
        "received_at",
        "payload",
        F.try_parse_json("payload").alias("__v"),
    ).withColumn(
        "__body",
        F.expr(
            "CASE WHEN try_variant_get(__v, '$.Type', 'string') = 'Notification' "
            "THEN try_parse_json(try_variant_get(__v, '$.Message', 'string')) ELSE __v END"
        ),
    )
    first = "try_variant_get(__body, '$.Records[0]', 'variant')"
    records = F.expr(
        f"""
        coalesce({_direct('__body')}, CASE
          WHEN try_variant_get({first}, '$.Sns.Message', 'variant') IS NOT NULL THEN {sns_records}
          WHEN try_variant_get({first}, '$.s3', 'variant') IS NOT NULL THEN {_storage('__body')}
        END)
        """
    ).cast(f"array<{ARRIVAL}>")
    reason = (
        F.when(F.col("payload").isNull() | (F.trim("payload") == ""), F.lit("empty"))
        .when(F.col("__v").isNull(), F.lit("not_json"))
        .when(F.col("__body").isNull(), F.lit("bad_message"))
        .when(F.col("__records").isNull(), F.lit("unknown_shape"))
        .when(F.size("__records") == 0, F.lit("no_records"))
    )
    out = (
        "CASE WHEN reason IS NULL THEN transform(__records, (x, i) -> named_struct("
        "'record_no', i, 'status', 'ok', 'reason', CAST(NULL AS STRING), 'bucket', x.bucket, 'key', x.key, "
        "'last_modified', x.last_modified, 'size', x.size)) "
        "ELSE array(named_struct('record_no', 0, 'status', 'rejected', 'reason', reason, "
        "'bucket', CAST(NULL AS STRING), 'key', CAST(NULL AS STRING), "
        "'last_modified', CAST(NULL AS TIMESTAMP), 'size', CAST(NULL AS BIGINT))) END"
    )
    return (
        parsed.withColumn("__records", records)
        .withColumn("reason", reason)
        .select("seq", "received_at", F.explode(F.expr(out)).alias("__o"))
        .select("seq", "received_at", "__o.*")
        .withColumn("record_no", F.col("record_no").cast("int"))
    )
