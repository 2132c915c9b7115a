"""File-quality jobs: from storage notifications to scored, checked objects.

The whole batch is one Spark plan: notifications are extracted and routed,
joined to tenants, the file registry and contract versions, the landed lines
of every object are read into long-format cells, and the checks run as
aggregations keyed by object.  Only small dimension tables are broadcast (by
adaptive execution, after their real size is known); nothing is collected to
the driver.

Each public function takes ``(spark, folder)`` where ``folder`` holds the
input tables as ``<name>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.contract import with_contract
from vigil.functions.rows import global_row_number
from vigil.operators import checks as K
from vigil.operators import routing as R
from vigil.operators import scoring as S
from vigil.operators.gaps import find_gaps
from vigil.session import configure, materialize, read_table, store, work_dir
from vigil.sources.landed import Landed, malformed_json_lines, read_landed
from vigil.sources.notifications import extract_arrivals

READABLE_FORMATS = ["csv", "jsonl"]
# Bucket named in the notifications that are written for objects that landed without one.
RECONCILED_BUCKET = "landed"


@dataclass
class ArrivalBatch:
    """Lazily built stages of one batch of arrivals read from ``folder``."""

    spark: SparkSession
    folder: str
    env: str = "prod"
    notifications: DataFrame | None = None
    arrivals: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def extracted(self) -> DataFrame:
        """Every record of every notification, rejects kept with a reason."""
        if self.arrivals is not None:
            return self.arrivals
        source = self.notifications if self.notifications is not None else self.table("notifications")
        # A stored table may be a single piece, and parsing payloads takes long, so they are spread over all tasks first.
        return extract_arrivals(source.repartition("seq"))

    @cached_property
    def routed(self) -> DataFrame:
        """One row per distinct key with the latest-received mtime and size, routed."""
        return materialize(R.route_keys(R.latest_arrivals(self.extracted)))

    @cached_property
    def tenant_map(self) -> DataFrame:
        slugs = self.routed.filter(F.col("error").isNull()).select(F.col("tenant_slug").alias("storage_slug"))
        return R.map_tenants(slugs, self.table("tenants"), self.env)

    @cached_property
    def resolved_files(self) -> DataFrame:
        ok = self.routed.filter(F.col("error").isNull())
        return materialize(R.resolve_files(ok, self.table("monitored_files"), self.tenant_map))

    @cached_property
    def contracts(self) -> DataFrame:
        return R.resolve_contracts(self.table("monitored_files"), with_contract(self.table("contract_versions")))

    @cached_property
    def objects(self) -> DataFrame:
        """Routed keys of a readable format, as ``object_key, format``."""
        return self.routed.filter(F.col("error").isNull() & F.col("format").isin(*READABLE_FORMATS)).select(
            F.col("key").alias("object_key"), "format"
        ).distinct()  # one key may have arrived from several buckets

    @cached_property
    def landed(self) -> Landed:
        """Parsed cells and per-object summaries, each computed once for all checks."""
        read = read_landed(self.table("landed_lines"), self.objects)
        return Landed(cells=store(read.cells), datasets=store(read.datasets), warnings=read.warnings)

    @cached_property
    def object_contracts(self) -> DataFrame:
        """Contract fields for each routed key (none when the file or contract is unknown)."""
        return (
            self.resolved_files.select(F.col("key").alias("object_key"), "file_id", "is_suppressed")
            .join(self.contracts, "file_id", "left")
            .select(
                "object_key",
                "file_id",
                "is_suppressed",
                F.when(F.col("has_contract"), F.col("contract_version_id")).alias("contract_version_id"),
                F.coalesce("has_contract", F.lit(False)).alias("has_contract"),
                F.coalesce("is_empty", F.lit(True)).alias("is_empty"),
                "contract_columns",
                "unique_keys",
            )
        )

    @cached_property
    def datasets(self) -> DataFrame:
        """Readable objects that parsed, with their resolved contract."""
        parsed = self.landed.datasets.filter(F.col("bad_lines") <= F.col("rows"))
        return store(parsed.join(self.object_contracts, "object_key", "left"))

    @cached_property
    def parse_failures(self) -> DataFrame:
        """Readable objects with lines that still failed to parse (JSONL with more bad lines than good)."""
        return self.landed.datasets.filter(F.col("bad_lines") > F.col("rows")).select(
            "object_key", F.lit("invalid_jsonl").alias("reason")
        )


def _batch(spark: SparkSession, folder: str) -> ArrivalBatch:
    configure(spark)
    return ArrivalBatch(spark, folder)


def extract_arrivals_table(spark: SparkSession, folder: str) -> DataFrame:
    """Notification payloads to (bucket, key) arrivals; rejects kept with a reason."""
    return _batch(spark, folder).extracted.select(
        "seq", "record_no", "status", "reason", "bucket", "key", "last_modified", "size"
    )


def route_arrivals_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every arrival key routed to tenant slug, file name, run date and hour, and format, or an error."""
    return _batch(spark, folder).routed.select(
        "key", "tenant_slug", "file_name", "run_date", "run_hour", "format", "error"
    )


def map_tenants_table(spark: SparkSession, folder: str, env: str = "prod") -> DataFrame:
    """Routed storage slugs mapped to tenant id and slug for one environment."""
    b = ArrivalBatch(configure(spark), folder, env)
    return b.tenant_map


def resolve_files_table(spark: SparkSession, folder: str) -> DataFrame:
    """Best registry entry for each routed arrival, with its tier and suppression flag."""
    return _batch(spark, folder).resolved_files


def resolve_contracts_table(spark: SparkSession, folder: str) -> DataFrame:
    """Contract version chosen for every registered file."""
    return _batch(spark, folder).contracts.select("file_id", "contract_version_id", "version", "has_contract", "parse_error")


def register_files(spark: SparkSession, folder: str, registry_dir: str, create_missing: bool = True) -> DataFrame:
    """Unseen (tenant, file name) pairs from arrivals: registered and appended to ``registry_dir``, or only reported."""
    b = _batch(spark, folder)
    ok = b.routed.filter(F.col("error").isNull())
    matched = b.resolved_files.filter(F.col("match_tier") <= 2).select("key")
    unmatched = (
        ok.join(matched, "key", "left_anti")
        .select("key", F.col("tenant_slug").alias("storage_slug"), "file_name")
        .join(b.tenant_map, "storage_slug", "left")
    )
    files = b.table("monitored_files")
    found = materialize(R.register_files(unmatched, files, create_missing))
    if create_missing:
        R.registry_rows(found, files).write.mode("append").parquet(registry_dir)
    return found.select("tenant_slug", "file_name", "status", "file_id")


def register_files_table(spark: SparkSession, folder: str) -> DataFrame:
    """Newly registered files; their registry rows go to a new folder."""
    return register_files(spark, folder, f"{work_dir(configure(spark))}/registry-{uuid4().hex}")


def reconcile_arrivals(spark: SparkSession, folder: str, notices_dir: str) -> DataFrame:
    """Objects that were announced but never landed, or landed but never announced.

    For each of the latter, a notification that lets it be processed is written to ``notices_dir``.
    """
    b = _batch(spark, folder)
    named = b.extracted.where("status = 'ok'").groupBy(F.col("key").alias("object_key"))
    announced = named.agg(F.count("*").alias("notifications"), F.max("received_at").alias("last_received_at"))
    landed = b.table("landed_lines").select("object_key").union(b.table("landed_files").select("object_key")).where("object_key is not null").distinct()
    both = announced.join(landed.withColumn("landed", F.lit(True)), "object_key", "full_outer")
    alone = materialize(both.where("landed is null or notifications is null").drop("landed"))

    never = F.lit(None).cast("timestamp")
    routed = R.route_keys(alone.select(F.col("object_key").alias("key"), never.alias("last_modified"), never.alias("received_at"))).where("error is null")
    tenants = R.map_tenants(routed.select(F.col("tenant_slug").alias("storage_slug")), b.table("tenants"), b.env)
    files = R.resolve_files(routed, b.table("monitored_files"), tenants).select(F.col("key").alias("object_key"), "file_id")
    status = F.when(F.col("notifications").isNull(), "not_announced").otherwise("not_landed")
    found = materialize(alone.join(files, "object_key", "left").select("object_key", status.alias("status"), F.coalesce("notifications", F.lit(0)).cast("long").alias("notifications"), "last_received_at", "file_id"))

    last = b.table("notifications").agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    new = global_row_number(found.where("status = 'not_announced'").select("object_key"), ["object_key"], "place")
    payload = F.to_json(F.struct(F.lit(RECONCILED_BUCKET).alias("bucket"), F.col("object_key").alias("key")))
    new.select((F.col("place") + F.lit(last)).cast("long").alias("seq"), F.current_timestamp().alias("received_at"), payload.alias("payload")).write.mode("append").parquet(notices_dir)
    return found


def reconcile_arrivals_table(spark: SparkSession, folder: str) -> DataFrame:
    """Announced and landed objects that lack their counterpart; new notifications go to a new folder."""
    return reconcile_arrivals(spark, folder, f"{work_dir(configure(spark))}/notices-{uuid4().hex}")


def ingest_csv_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed CSV object as raw text cells, one row per (object, data row, column)."""
    b = _batch(spark, folder)
    landed = read_landed(b.table("landed_lines"), b.objects.filter(F.col("format") == "csv"))
    return landed.cells.select("object_key", "row_no", "col_no", "column_name", "value")


def ingest_jsonl(spark: SparkSession, folder: str, warnings_dir: str) -> DataFrame:
    """Every landed JSONL object as (object, row, key) cells with the value's JSON text and kind.

    Each line that is not one JSON object is appended to ``warnings_dir`` with its number and what is wrong.
    """
    b = _batch(spark, folder)
    landed = read_landed(b.table("landed_lines"), b.objects.filter(F.col("format") == "jsonl"))
    landed.warnings.write.mode("append").parquet(warnings_dir)
    quoted = F.to_json(F.array("value"))
    return landed.cells.filter(F.col("kind") != "absent").select(
        "object_key",
        "row_no",
        "column_name",
        F.when(F.col("kind") == "string", quoted.substr(F.lit(2), F.length(quoted) - 2))
        .when(F.col("value").isNull(), F.lit("null"))
        .otherwise(F.col("value"))
        .alias("value_json"),
        "kind",
    )


def ingest_jsonl_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of every landed JSONL object; warnings go to a new folder."""
    return ingest_jsonl(spark, folder, f"{work_dir(configure(spark))}/warnings-{uuid4().hex}")


def jsonl_warnings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every malformed line of the landed JSON Lines objects, with the reason."""
    lines = read_table(configure(spark), folder, "landed_lines").select("object_key", "line_no", "line")
    never = F.lit(None).cast("timestamp")
    keys = lines.select(F.col("object_key").alias("key"), never.alias("last_modified"), never.alias("received_at"))
    routed = R.route_keys(keys.distinct()).where("format = 'jsonl'").select(F.col("key").alias("object_key"))
    return malformed_json_lines(lines.join(routed, "object_key", "left_semi"))


def missing_files_table(spark: SparkSession, folder: str, last_day: dt.date | None = None) -> DataFrame:
    """Days on which a monitored file did not arrive, one row for each unbroken gap.

    A file is due every day from its registration to last_day, by default the latest run date of any arrival.
    """
    b = _batch(spark, folder)
    routed = R.route_keys(b.extracted.where("status = 'ok'")).where("error is null")
    arrived = materialize(routed.join(b.resolved_files.select("key", "file_id"), "key", "left").select("file_id", "run_date").distinct())
    last = F.lit(last_day or arrived.agg(F.max("run_date")).first()[0]).cast("date")
    return find_gaps(b.table("monitored_files").where("not coalesce(is_suppressed, false)"), arrived, last)


def parse_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per routed object: read success, rows, columns and warnings, or the failure reason."""
    b = _batch(spark, folder)
    keys = b.routed.filter(F.col("error").isNull()).select(F.col("key").alias("object_key"), "format").distinct()
    lines = b.table("landed_lines").select("object_key").distinct()
    has_lines = keys.join(lines.withColumn("__has", F.lit(True)), "object_key", "left")
    report = has_lines.join(b.landed.datasets.drop("format"), "object_key", "left")
    reason = (
        F.when(~F.coalesce("__has", F.lit(False)), F.lit("missing"))
        .when(F.col("format") == "parquet", F.lit("unreadable_parquet"))
        .when(F.col("bad_lines") > F.col("rows"), F.lit("invalid_jsonl"))
    )
    ok = reason.isNull()
    return report.select(
        "object_key",
        "format",
        ok.alias("success"),
        reason.alias("reason"),
        F.when(ok, F.coalesce("rows", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        F.when(ok, F.size(F.coalesce("columns", F.array()))).otherwise(F.lit(0)).cast("int").alias("columns"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("warning_count"),
    )


def match_columns_table(spark: SparkSession, folder: str) -> DataFrame:
    """Contract columns mapped to headers for every landed object."""
    b = _batch(spark, folder)
    return K.match_columns(b.datasets).select("object_key", "contract_column", "header", "how", "missing_required")


def _check(fn):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        b = _batch(spark, folder)
        return fn(b.datasets, b.landed.cells)

    run.__doc__ = fn.__doc__
    return run


check_schema_table = _check(
    lambda d, c: K.check_schema(d, c).select("object_key", "dimension", "passed", "total_checks", "failed_checks")
)
check_completeness_table = _check(K.check_completeness)
check_uniqueness_table = _check(K.check_uniqueness)
check_bounds_table = _check(K.check_bounds)
failed_rules_table = _check(K.failed_rules)


def score_quality_table(spark: SparkSession, folder: str) -> DataFrame:
    """Score every landed CSV/JSONL object: checked ones by their deductions, parse failures 65, suppressed 100."""
    b = _batch(spark, folder)
    datasets = b.datasets
    suppressed = F.coalesce(F.col("is_suppressed"), F.lit(False))
    checked = datasets.filter(~suppressed)
    scored = S.score_checks(K.run_checks(checked, b.landed.cells))
    supp = S.suppressed_scores(datasets.filter(suppressed).select("object_key"))
    failed = b.parse_failures.join(b.object_contracts.select("object_key", "is_suppressed"), "object_key", "left")
    fails = S.parse_failure_scores(failed.filter(~suppressed))
    supp_failed = S.suppressed_scores(failed.filter(suppressed).select("object_key"))
    return scored.unionByName(supp).unionByName(fails).unionByName(supp_failed)
