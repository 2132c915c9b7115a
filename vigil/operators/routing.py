"""Arrival routing: object keys to tenants, registry files, contracts and runs.

Every lookup is an equi-join against a small dimension (tenants, the file
registry, contract versions, runs) followed by a ranked pick, so a batch of
millions of arrivals resolves in a handful of shuffles.  Adaptive execution
turns the joins into broadcasts at run time when the dimension is small,
without a size guess baked into the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.cells import INTEGER_TEXT
from vigil.functions.rows import global_row_number

# Legacy key prefixes whose second segment is the storage slug.
LEGACY_PREFIXES = ["from_client", "from-client", "uploads"]

# Storage-slug column of the tenants table for each environment.
ENV_SLUG_COLUMNS = {
    "prod": "prod_storage_slug",
    "qa": "qa_storage_slug",
    "sandbox": "sandbox_storage_slug",
}


def format_of(name: Column) -> Column:
    """File format from a name's suffix (case-sensitive): jsonl, parquet or csv."""
    return (
        F.when(name.endswith(".json") | name.endswith(".jsonl"), F.lit("jsonl"))
        .when(name.endswith(".parquet"), F.lit("parquet"))
        .otherwise(F.lit("csv"))
    )


def latest_arrivals(arrivals: DataFrame) -> DataFrame:
    """One row per (bucket, key): the latest-received record supplies mtime and size.

    Ties on ``received_at`` go to the higher ``seq``, then the higher record number.
    """
    ok = arrivals.filter(F.col("status") == "ok")
    order = F.struct("received_at", "seq", "record_no")
    return ok.groupBy("bucket", "key").agg(
        F.max_by(F.struct("last_modified", "size", "received_at", "seq"), order).alias("__l"),
        F.min("received_at").alias("first_received_at"),
    ).select("bucket", "key", "__l.last_modified", "__l.size", "__l.received_at", "__l.seq", "first_received_at")


def route_keys(arrivals: DataFrame) -> DataFrame:
    """Map each arrival's key to tenant slug, file name, run date, run hour and format.

    Input needs ``key``, ``last_modified`` and ``received_at``.  The canonical
    layout is ``agency/<slug>/files/<name>/<YYYY-MM-DD>/<HH>[/...]``; an invalid
    date or an hour outside 0-23 there is an error.  Keys under
    ``from_client/``, ``from-client/`` or ``uploads/`` take segment 2 as slug
    and the last segment as name; a single segment is a bare name with slug
    ``""``; any other layout is an error.  Non-canonical date and hour come
    from ``last_modified`` (UTC), else ``received_at``.  On error the routed
    fields are null and ``error`` is ``layout``, ``date`` or ``hour``.
    """
    parts = F.split(F.regexp_replace(F.col("key"), "^/+|/+$", ""), "/", -1)
    staged = arrivals.withColumn("__p", parts).withColumn("__n", F.size("__p"))
    part = lambda i: F.get("__p", F.lit(i))
    n = F.col("__n")
    canonical = (n >= 6) & (part(0) == "agency") & (part(2) == "files")
    legacy = (n >= 2) & part(0).isin(*LEGACY_PREFIXES)
    single = n == 1
    date_text = part(4)
    canon_date = F.when(
        date_text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_timestamp(date_text, F.lit("yyyy-M-d")).cast("date")
    )
    hour_text = part(5)
    canon_hour = F.when(hour_text.rlike(INTEGER_TEXT), F.trim(hour_text).try_cast("int"))
    clock = F.coalesce(F.col("last_modified"), F.col("received_at"))
    last = F.element_at("__p", -1)
    error = (
        F.when(canonical & canon_date.isNull(), F.lit("date"))
        .when(canonical & (canon_hour.isNull() | (canon_hour < 0) | (canon_hour > 23)), F.lit("hour"))
        .when(~canonical & ~legacy & ~single, F.lit("layout"))
    )
    ok = error.isNull()
    return staged.select(
        *[c for c in arrivals.columns],
        F.when(ok, F.when(canonical | legacy, part(1)).otherwise(F.lit(""))).alias("tenant_slug"),
        F.when(ok, F.when(canonical, part(3)).otherwise(last)).alias("file_name"),
        F.when(ok, F.when(canonical, canon_date).otherwise(F.to_date(clock))).alias("run_date"),
        F.when(ok, F.when(canonical, canon_hour).otherwise(F.hour(clock))).cast("int").alias("run_hour"),
        F.when(
            ok,
            F.when(canonical & (n <= 6), F.lit("csv")).otherwise(format_of(last)),
        ).alias("format"),
        error.alias("error"),
    )


def map_tenants(routed_slugs: DataFrame, tenants: DataFrame, env: str = "prod") -> DataFrame:
    """Storage slug to (tenant_id, tenant_slug) for one environment.

    ``routed_slugs`` has a ``storage_slug`` column.  The tenant whose storage
    slug for ``env`` equals it exactly wins (lowest tenant id if several);
    unmapped slugs pass through with a null id and their own text as slug.
    """
    slug_col = ENV_SLUG_COLUMNS[env]
    dim = (
        tenants.filter(F.col(slug_col).isNotNull())
        .groupBy(F.col(slug_col).alias("storage_slug"))
        .agg(F.min_by(F.struct("tenant_id", "tenant_slug"), "tenant_id").alias("__t"))
    )
    return (
        routed_slugs.select("storage_slug")
        .distinct()
        .join(dim, "storage_slug", "left")
        .select(
            "storage_slug",
            F.col("__t.tenant_id").alias("tenant_id"),
            F.coalesce(F.col("__t.tenant_slug"), F.col("storage_slug")).alias("tenant_slug"),
        )
    )


def storage_slugs(tenant_ids: DataFrame, tenants: DataFrame, env: str = "prod") -> DataFrame:
    """Reverse lookup: tenant id to its storage slug for ``env``; ``""`` when unmapped."""
    slug_col = ENV_SLUG_COLUMNS[env]
    dim = tenants.select("tenant_id", F.col(slug_col).alias("__s"))
    return (
        tenant_ids.select("tenant_id")
        .distinct()
        .join(dim, "tenant_id", "left")
        .select("tenant_id", F.coalesce("__s", F.lit("")).alias("storage_slug"))
    )


def _best_entries(entries: DataFrame, by: list[str]) -> DataFrame:
    """The best registry entry for each value of ``by``: an unsuppressed one, then the highest ``file_id``."""
    order = F.struct(~F.coalesce(F.col("is_suppressed"), F.lit(False)), "file_id")
    known = entries.where(" and ".join(f"{c} is not null" for c in by))
    return known.groupBy(*by).agg(F.max_by(F.struct("file_id", "is_suppressed"), order).alias("entry"))


def resolve_files(routed: DataFrame, files: DataFrame, tenant_map: DataFrame) -> DataFrame:
    """Best registry entry per routed key through three tiers.

    ``routed``: ``key``, ``tenant_slug`` (the raw storage slug), ``file_name``.
    ``tenant_map``: output of :func:`map_tenants`.  Tier 1 matches the mapped
    tenant id when there is one, else the mapped (or raw) slug case-insensitively;
    tier 2 the raw slug case-insensitively; tier 3 the file name alone across
    tenants.  Within a tier: ``s3_url`` equal to the key or ending in
    ``/key`` (tiers 1-2), then unsuppressed, then the highest ``file_id``.

    The registry is first reduced to one entry for each thing that an arrival can match: owner and name, owner, name and
    end of the URL, and name alone.  So every join gives an arrival at most one row, however many tenants share a name.
    """
    arrivals = (
        routed.select("key", F.col("tenant_slug").alias("raw_slug"), "file_name")
        .distinct()
        .join(tenant_map.withColumnRenamed("storage_slug", "raw_slug"), "raw_slug", "left")
    )
    by_slug = lambda slug: F.concat(F.lit("slug "), F.lower(slug))
    by_id = F.concat(F.lit("id "), F.col("tenant_id").cast("string"))
    entries = files.select("file_name", "file_id", "is_suppressed", "s3_url", F.explode(F.array(by_id, by_slug(F.col("tenant_slug")))).alias("owner"))
    # Every end of a URL that begins after a slash, and the whole of it.
    parts = F.split("s3_url", "/")
    ends = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "/"))
    with_url = entries.where(F.col("s3_url").isNotNull()).withColumn("key", F.explode(ends))

    found = arrivals.withColumns({"owner_1": F.coalesce(by_id, by_slug(F.coalesce("tenant_slug", "raw_slug"))), "owner_2": by_slug(F.col("raw_slug"))})
    indexes = {"url": _best_entries(with_url, ["owner", "file_name", "key"]), "name": _best_entries(entries, ["owner", "file_name"])}
    choices = []
    for tier in (1, 2):
        for kind, index in indexes.items():
            on = [f"owner_{tier}", "file_name", *(["key"] if kind == "url" else [])]
            found = found.join(index.withColumnsRenamed({"owner": f"owner_{tier}", "entry": f"{kind}_{tier}"}), on, "left")
            choices.append((tier, F.col(f"{kind}_{tier}")))
    found = found.join(_best_entries(files, ["file_name"]).withColumnRenamed("entry", "name_3"), "file_name", "left")
    choices.append((3, F.col("name_3")))
    best = F.coalesce(*(F.when(entry.isNotNull(), F.struct(entry["file_id"].alias("file_id"), F.lit(tier).alias("match_tier"), entry["is_suppressed"].alias("is_suppressed"))) for tier, entry in choices))
    return found.select("key", best.alias("b")).select("key", "b.file_id", "b.match_tier", "b.is_suppressed")


def resolve_contracts(files: DataFrame, versions: DataFrame) -> DataFrame:
    """Contract version per file: the pinned one, else the highest version, else none.

    A pin to a version that does not belong to the file's contract gives no
    contract.  ``versions`` must already carry ``parse_error`` (see
    :func:`vigil.functions.contract.with_contract`); an unparsable
    definition counts as no contract.
    """
    v = versions.select(
        "contract_version_id", "contract_id", "version", "parse_error", "is_empty", "contract_columns", "unique_keys"
    )
    latest = v.groupBy("contract_id").agg(F.max_by(F.struct(*v.columns), F.struct("version", "contract_version_id")).alias("__l"))
    latest = latest.select("__l.*")
    f = files.select("file_id", "contract_id", "pinned_version_id")
    pinned = f.filter(F.col("pinned_version_id").isNotNull()).join(
        v.withColumnRenamed("contract_version_id", "pinned_version_id"), ["pinned_version_id", "contract_id"], "left"
    ).withColumnRenamed("pinned_version_id", "contract_version_id").withColumn(
        "contract_version_id", F.when(F.col("version").isNotNull(), F.col("contract_version_id"))
    )
    unpinned = f.filter(F.col("pinned_version_id").isNull()).drop("pinned_version_id").join(latest, "contract_id", "left")
    cols = ["file_id", "contract_version_id", "version", "parse_error", "is_empty", "contract_columns", "unique_keys"]
    both = pinned.select(*cols).unionByName(unpinned.select(*cols))
    parse_error = F.coalesce(F.col("parse_error"), F.lit(False))
    return both.select(
        "file_id",
        "contract_version_id",
        F.col("version").cast("int").alias("version"),
        (F.col("version").isNotNull() & ~parse_error).alias("has_contract"),
        parse_error.alias("parse_error"),
        F.when(~parse_error, F.col("contract_columns")).alias("contract_columns"),
        F.when(~parse_error, F.col("unique_keys")).alias("unique_keys"),
        F.coalesce(F.col("is_empty"), F.lit(True)).alias("is_empty"),
    )


def stable_id(*cols: Column) -> Column:
    """Deterministic positive 62-bit id from the given values."""
    return F.abs(F.xxhash64(*cols)) % F.lit(1 << 62)


def register_files(unmatched: DataFrame, files: DataFrame, create_missing: bool) -> DataFrame:
    """New registry rows (or ``unregistered`` errors) for unseen (tenant, file) pairs.

    ``unmatched``: arrivals with no tier-1 or tier-2 registry match, with
    ``tenant_id`` (mapped, may be null), ``tenant_slug`` (mapped or raw) and
    ``file_name``.  Pairs dedupe on (tenant id, else lower-case slug; file
    name).  New ids follow the highest id in use, in the order of the pairs.
    """
    pair_key = F.coalesce(F.col("tenant_id").cast("string"), F.lower("tenant_slug"))
    pairs = unmatched.withColumn("__pk", pair_key).groupBy("__pk", "file_name").agg(
        F.min_by(F.struct("tenant_id", "tenant_slug"), F.col("tenant_slug")).alias("__t")
    )
    pairs = pairs.select("__t.tenant_id", "__t.tenant_slug", "file_name", "__pk")
    if not create_missing:
        return pairs.select(
            "tenant_slug", "file_name", F.lit("unregistered").alias("status"), F.lit(None).cast("bigint").alias("file_id"),
            "tenant_id",
        )
    # One scalar: new ids start above every id already in use.
    max_id = files.agg(F.coalesce(F.max("file_id"), F.lit(0))).first()[0]
    return global_row_number(pairs, ["__pk", "file_name"], "place").select(
        "tenant_slug",
        "file_name",
        F.lit("registered").alias("status"),
        (F.lit(max_id) + F.col("place")).cast("bigint").alias("file_id"),
        "tenant_id",
    )


def registry_rows(registered: DataFrame, files: DataFrame) -> DataFrame:
    """Newly registered pairs as rows of the registry: no contract, not suppressed, created now."""
    known = {
        "file_id": F.col("file_id"),
        "tenant_id": F.col("tenant_id"),
        "tenant_slug": F.col("tenant_slug"),
        "file_name": F.col("file_name"),
        "is_suppressed": F.lit(False),
        "created_at": F.current_timestamp(),
    }
    row = [known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in files.schema]
    return registered.where("status = 'registered'").select(*row)


def resolve_runs(arrivals: DataFrame, runs: DataFrame) -> DataFrame:
    """Run for each resolved arrival: exact (file, date, hour), else the file's newest, else new.

    ``arrivals``: ``key``, ``file_id``, ``run_date``, ``run_hour``.  ``runs``:
    ``run_id``, ``file_id``, ``run_date``, ``run_hour``, ``created_at``.  The
    newest run is by ``created_at``, ties by the higher ``run_id``.  New runs get
    a hash id of (file, date, hour).  This is *latest*, not as-of.
    """
    exact = runs.groupBy("file_id", "run_date", "run_hour").agg(F.max("run_id").alias("__exact"))
    newest = runs.groupBy("file_id").agg(F.max_by("run_id", F.struct("created_at", "run_id")).alias("__latest"))
    a = arrivals.join(exact, ["file_id", "run_date", "run_hour"], "left").join(newest, "file_id", "left")
    return a.select(
        "*",
        F.coalesce("__exact", "__latest", new_run_id()).alias("run_id"),
        F.when(F.col("__exact").isNotNull(), "exact").when(F.col("__latest").isNotNull(), "latest").otherwise("new").alias("match"),
    ).drop("__exact", "__latest")


def new_run_id() -> Column:
    """Deterministic id of a run keyed by (file_id, run_date, run_hour)."""
    return stable_id(F.col("file_id"), F.col("run_date"), F.col("run_hour"))


def upsert_runs(runs: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Merge arrivals into the runs table keyed by (file_id, run_date, run_hour).

    New keys get a deterministic run id, the arrival's mtime and size (0 when
    null) and ``created_at`` of the first arrival.  Existing keys keep
    ``run_id`` and ``created_at``; mtime and size take the last non-null arrival
    value in receipt order, else keep the old one.
    """
    key = ["file_id", "run_date", "run_hour"]
    order = F.struct("received_at", "seq")
    upd = arrivals.groupBy(*key).agg(
        F.max_by("last_modified", F.when(F.col("last_modified").isNotNull(), order)).alias("__mtime"),
        F.max_by("size", F.when(F.col("size").isNotNull(), order)).alias("__size"),
        F.min("received_at").alias("__first"),
    )
    old = runs.select(*key, "run_id", "file_last_modified", "file_size", "created_at")
    merged = old.join(upd, key, "full_outer")
    return merged.select(
        *key,
        F.coalesce(F.col("run_id"), new_run_id()).alias("run_id"),
        F.coalesce("__mtime", "file_last_modified").alias("file_last_modified"),
        F.coalesce("__size", "file_size", F.when(F.col("run_id").isNull(), F.lit(0).cast("bigint"))).alias("file_size"),
        F.coalesce("created_at", "__first").alias("created_at"),
    )


def first_per(df: DataFrame, by: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each ``by`` group under ``order`` (a top-1 window)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")
