"""Failure signals to fingerprinted, owned incident groups.

Signals are append-only failure events; incident actions (acknowledge,
assign, snooze, close) target an earlier signal.  Both logs share one
ingestion sequence ``seq``.  Everything keys on ``(tenant_id, fingerprint)``:

* the fingerprint is a SHA-256 of the tenant, signal type, job, stage, error
  class and a normalized message, so case, spacing, run ids, UUIDs, times
  and counts never split a group;
* the lifecycle is replayed with window functions instead of a loop.  A
  signal opens a new group when it is the key's first, or when the key's
  latest state-setting event (close, snooze or signal) is a close more than
  24 hours before it; within 24 hours it reopens the closed group.  A
  running sum of "new group" flags numbers the groups, and every other
  property (status, owner, severity, snooze) is a "last event of its kind"
  or a running minimum inside the group.

Only actions, the first signal after one and the first signal of a worse
severity change a group.  So the signals between two actions of a key are first
aggregated to one row per severity, and the windows run over those few rows.
Owners, chat ids and tenants are small dimensions joined by adaptive broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.ranks import rank_ranges
from vigil.functions.rows import global_row_number

REOPEN_WINDOW_SECONDS = 24 * 3600
MICROS = 1_000_000
LEAF_SIGNALS = 128
ACK_EDIT_THROTTLE_SECONDS = 300
ACTIVE_STATUSES = ["open", "acknowledged", "snoozed"]
KNOWN_ACTIONS = ["acknowledge", "assign", "snooze", "close"]

# Message normalization, applied in this order after lowercasing and
# stripping: run ids, UUIDs (versions 1-5), ISO timestamps, whole-word digit
# runs, white-space runs.
RUN_ID_PATTERN = r"(?iU)\brun[ _-]id\s*[=:]\s*[\w.-]*\w"
UUID_PATTERN = r"(?i)\b[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\b"
TIMESTAMP_PATTERN = r"(?iU)\b\d{4}-\d{2}-\d{2}[t ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:z|[+-]\d{2}:?\d{2})?\b"
NUMBER_PATTERN = r"(?U)\b\d+\b"
SPACE_PATTERN = r"(?U)\s+"

KEY = ["tenant_id", "fingerprint"]


def normalize_message(message: Column) -> Column:
    """Lowercase, strip and mask run ids, UUIDs, timestamps and numbers; collapse spaces."""
    text = F.regexp_replace(F.lower(message), r"(?U)^\s+|\s+$", "")
    text = F.regexp_replace(text, RUN_ID_PATTERN, "run_id <n>")
    text = F.regexp_replace(text, UUID_PATTERN, "<uuid>")
    text = F.regexp_replace(text, TIMESTAMP_PATTERN, "<ts>")
    text = F.regexp_replace(text, NUMBER_PATTERN, "<n>")
    return F.regexp_replace(text, SPACE_PATTERN, " ")


def fingerprint_signals(signals: DataFrame) -> DataFrame:
    """Add ``normalized_message`` and ``fingerprint`` to every signal (a narrow map)."""
    message = F.when(
        F.col("error_message").isNull() | (F.col("error_message") == ""), F.col("summary")
    ).otherwise(F.col("error_message"))
    parts = [
        F.col("tenant_id").cast("string"),
        F.col("signal_type"),
        F.col("job_name"),
        F.col("stage"),
        F.col("error_class"),
        F.col("normalized_message"),
    ]
    return signals.withColumn("normalized_message", normalize_message(F.coalesce(message, F.lit("")))).withColumn(
        "fingerprint", F.sha2(F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts]), 256)
    )


def group_signals(fingerprinted: DataFrame) -> DataFrame:
    """Per (tenant, fingerprint): first seen (of the lowest seq), last seen, total, worst severity, last seq."""
    return fingerprinted.groupBy(*KEY).agg(
        F.min_by("occurred_at", "seq").alias("first_seen_at"),
        F.max("occurred_at").alias("last_seen_at"),
        F.count(F.lit(1)).alias("total"),
        F.min("severity").alias("severity"),
        F.max("seq").alias("last_seq"),
    )


def signal_count_24h(fingerprinted: DataFrame) -> DataFrame:
    """At each signal, same-key signals with ``seq <= s.seq`` and ``occurred_at >= s.occurred_at - 24h``.

    There is no upper time bound, so late signals ingested earlier count.

    A key's signals are numbered by ``seq`` and cut into leaves of 128.  Within its leaf a signal is compared with the
    others one by one.  The leaves before it form at most one block of each power of two, and in such a block
    the signals that are recent enough are those that sort before it by time.  So every signal takes part in a few
    sorts, which are range-partitioned, and no task holds a whole key.  A fingerprint includes its tenant.
    """
    time = F.unix_micros(F.col("occurred_at").cast("timestamp"))
    signals = fingerprinted.select("fingerprint", "seq", time.alias("time"), F.lit(1).alias("n"))
    leaves = rank_ranges(signals, ["fingerprint"], "seq").select(
        "fingerprint", "seq", "time", F.floor(F.col("lo") / LEAF_SIGNALS).alias("leaf")
    )
    least = F.col("s.time") - REOPEN_WINDOW_SECONDS * MICROS
    recent = F.filter("leaf_signals", lambda other: (other["seq"] <= F.col("s.seq")) & (other["time"] >= least))
    within = (
        leaves.groupBy("fingerprint", "leaf")
        .agg(F.collect_list(F.struct("seq", "time")).alias("leaf_signals"))
        .select("leaf_signals", F.explode("leaf_signals").alias("s"))
        .select("s.seq", F.size(recent).cast("bigint").alias("found"))
    )

    last = leaves.groupBy("fingerprint").agg(F.max("leaf").alias("last_leaf")).where("last_leaf > 0")
    levels = F.sequence(F.lit(0), F.length(F.bin("last_leaf")) - 1)
    sided = (
        leaves.join(last, "fingerprint")
        .withColumn("level", F.explode(levels))
        .withColumn("block", F.expr("shiftright(leaf, level + 1)"))
        .withColumn("later", F.expr("shiftright(leaf, level) & 1"))
    )
    # Newest first; a signal of the later half sorts behind all of the earlier half that are recent enough for it.
    newest = -F.col("time") + F.col("later") * REOPEN_WINDOW_SECONDS * MICROS
    sided = sided.select(
        "fingerprint", "level", "block", "later", F.struct(newest.alias("t"), "later", "seq").alias("place"), (1 - F.col("later")).alias("n")
    )
    across = rank_ranges(sided, ["fingerprint", "level", "block"], "place").where("later = 1")
    return (
        within.unionByName(across.select("place.seq", F.col("lo").alias("found")))
        .groupBy("seq")
        .agg(F.sum("found").alias("count_24h"))
    )


def route_owners(pairs: DataFrame, overrides: DataFrame, tenants: DataFrame) -> DataFrame:
    """Owner and team per (tenant_id, job_name).

    Tenant override (lowest override id), else global override, else the
    tenant's primary owner (team left empty), else the tenant's team.  The
    first matching row wins even when its fields are null.
    """
    ov = overrides.select("override_id", "tenant_id", "job_name", "owner_user_id", "team_id")
    tenant_ov = (
        ov.filter(F.col("tenant_id").isNotNull())
        .groupBy("tenant_id", "job_name")
        .agg(F.min_by(F.struct("owner_user_id", "team_id"), "override_id").alias("__t"))
    )
    global_ov = (
        ov.filter(F.col("tenant_id").isNull())
        .groupBy("job_name")
        .agg(F.min_by(F.struct("owner_user_id", "team_id"), "override_id").alias("__g"))
    )
    owners = tenants.select("tenant_id", "primary_owner_user_id", "owning_team_id")
    p = pairs.select("tenant_id", "job_name").distinct()
    j = (
        p.join(tenant_ov, ["tenant_id", "job_name"], "left")
        .join(global_ov, "job_name", "left")
        .join(owners, "tenant_id", "left")
    )
    source = (
        F.when(F.col("__t").isNotNull(), "tenant_override")
        .when(F.col("__g").isNotNull(), "global_override")
        .when(F.col("primary_owner_user_id").isNotNull(), "tenant_owner")
        .when(F.col("owning_team_id").isNotNull(), "tenant_team")
        .otherwise("none")
    )
    user = (
        F.when(F.col("__t").isNotNull(), F.col("__t.owner_user_id"))
        .when(F.col("__g").isNotNull(), F.col("__g.owner_user_id"))
        .otherwise(F.col("primary_owner_user_id"))
    )
    team = (
        F.when(F.col("__t").isNotNull(), F.col("__t.team_id"))
        .when(F.col("__g").isNotNull(), F.col("__g.team_id"))
        .when(F.col("primary_owner_user_id").isNull(), F.col("owning_team_id"))
    )
    return j.select("tenant_id", "job_name", user.alias("owner_user_id"), team.alias("team_id"), source.alias("source"))


@dataclass
class Lifecycle:
    """Replayed incident state.

    * ``events``: every run of signals and every applicable action with its
      ``group_id`` and transition flags;
    * ``groups``: one row per group with its state after all events;
    * ``activity``: ``group_id, seq, action, at`` audit rows;
    * ``outbox``: ``group_id, seq, kind, at`` chat messages due.
    """

    events: DataFrame
    groups: DataFrame
    activity: DataFrame
    outbox: DataFrame


def _last(col: Column, w) -> Column:
    return F.last(col, ignorenulls=True).over(w)


def replay(fingerprinted: DataFrame, actions: DataFrame, owners: DataFrame) -> Lifecycle:
    """Replay signals and actions into incident groups (see the module notes).

    ``fingerprinted``: signals with ``fingerprint``.  ``actions``: ``seq,
    ingested_at, target_seq, action, actor_user_id, user_id, team_id,
    snoozed_until``.  ``owners``: output of :func:`route_owners`.
    """
    ev = replay_events(fingerprinted, actions)
    return Lifecycle(events=ev, groups=replay_groups(ev, owners), activity=replay_activity(ev), outbox=replay_outbox(ev))


def signal_runs(fingerprinted: DataFrame, actions: DataFrame) -> DataFrame:
    """Signals between two actions of their key, one row per severity under the ``seq`` of the first.

    ``actions`` holds ``fingerprint, seq``.  Other columns are the first signal's, but for ``signal_count``,
    ``last_seq`` and ``last_occurred_at``.
    """
    first = {
        "at": F.col("ingested_at").cast("timestamp"),
        "occurred_at": F.col("occurred_at").cast("timestamp"),
        "job_name": F.col("job_name"),
        "tenant_slug": F.col("tenant_slug"),
        "signal_type": F.col("signal_type"),
    }
    signals = fingerprinted.select(*KEY, "seq", "severity", *(c.alias(n) for n, c in first.items()), F.lit(0).alias("is_action"))
    marks = actions.select("fingerprint", "seq", F.lit(1).alias("is_action"))
    numbered = rank_ranges(signals.unionByName(marks, allowMissingColumns=True), ["fingerprint"], "seq", "is_action")
    return (
        numbered.where("is_action = 0")
        .groupBy(*KEY, F.col("lo").alias("actions_before"), "severity")
        .agg(
            F.min_by(F.struct("seq", *first), "seq").alias("first"),
            F.count(F.lit(1)).alias("signal_count"),
            F.max("seq").alias("last_seq"),
            F.max("occurred_at").alias("last_occurred_at"),
        )
        .select(*KEY, "severity", "first.*", "signal_count", "last_seq", "last_occurred_at", F.lit("signal").alias("kind"))
    )


def replay_events(fingerprinted: DataFrame, actions: DataFrame) -> DataFrame:
    """Signal runs and applicable actions of every key with group ids and transition flags."""
    targets = fingerprinted.select(F.col("seq").alias("target_seq"), *KEY)
    act = (
        actions.withColumn("kind", F.lower("action"))
        .filter(F.col("kind").isin(*KNOWN_ACTIONS))
        .join(targets, "target_seq", "inner")
        .select(
            *KEY,
            "seq",
            F.col("ingested_at").cast("timestamp").alias("at"),
            "kind",
            "actor_user_id",
            "user_id",
            "team_id",
            F.col("snoozed_until").cast("timestamp").alias("snoozed_until"),
        )
    )
    ev = signal_runs(fingerprinted, act).unionByName(act, allowMissingColumns=True)
    by_key = Window.partitionBy(*KEY).orderBy("seq")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    is_signal = F.col("kind") == "signal"
    # Latest close/snooze/signal before each event decides whether the key is closed.
    marker = F.when(F.col("kind").isin("close", "snooze", "signal"), F.struct(F.col("kind").alias("k"), F.col("at").alias("t")))
    ev = ev.withColumn("__prev", _last(marker, before))
    closed_before = F.coalesce(F.col("__prev.k") == "close", F.lit(False))
    gap = F.unix_micros(F.col("at")) - F.unix_micros(F.col("__prev.t"))
    first = F.col("__prev").isNull() & is_signal
    new_group = is_signal & (first | (closed_before & (gap > REOPEN_WINDOW_SECONDS * MICROS)))
    reopen = is_signal & closed_before & (gap <= REOPEN_WINDOW_SECONDS * MICROS)
    ev = ev.withColumn("new_group", F.coalesce(new_group, F.lit(False))).withColumn(
        "reopen", F.coalesce(reopen, F.lit(False))
    )
    ev = ev.withColumn("group_no", F.sum(F.col("new_group").cast("int")).over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    ev = ev.filter(F.col("group_no") > 0)
    by_group = Window.partitionBy(*KEY, "group_no").orderBy("seq")
    g_before = by_group.rowsBetween(Window.unboundedPreceding, -1)
    g_upto = by_group.rowsBetween(Window.unboundedPreceding, 0)
    # Status just before an acknowledgement: last of close/snooze/open/reopen/acknowledge.
    status_marker = (
        F.when(F.col("kind") == "close", F.lit("closed"))
        .when(F.col("kind") == "snooze", F.lit("snoozed"))
        .when(F.col("new_group") | F.col("reopen"), F.lit("open"))
        .when(F.col("kind") == "acknowledge", F.lit("ack"))
    )
    ev = ev.withColumn("__status_before", _last(status_marker, g_before))
    effective_ack = (F.col("kind") == "acknowledge") & (F.col("__status_before") == "open")
    ev = ev.withColumn("effective_ack", F.coalesce(effective_ack, F.lit(False)))
    ev = ev.withColumn("__prev_min", F.min(F.when(is_signal, F.col("severity"))).over(g_before))
    escalate = is_signal & ~F.col("new_group") & ~F.col("reopen") & (F.col("severity") < F.col("__prev_min"))
    ev = ev.withColumn("escalate", F.coalesce(escalate, F.lit(False)))
    ev = ev.withColumn("__status_after", _last(
        F.when(F.col("kind") == "close", F.lit("closed"))
        .when(F.col("kind") == "snooze", F.lit("snoozed"))
        .when(F.col("new_group") | F.col("reopen"), F.lit("open"))
        .when(F.col("effective_ack"), F.lit("acknowledged")),
        g_upto,
    ))
    ev = ev.withColumn(
        "group_id",
        F.substring(
            F.sha2(
                F.concat_ws(
                    "|",
                    F.coalesce(F.col("tenant_id").cast("string"), F.lit("")),
                    F.col("fingerprint"),
                    F.first(F.col("seq")).over(by_group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).cast("string"),
                ),
                256,
            ),
            1,
            32,
        ),
    )
    return ev.drop("__prev", "__prev_min")


def replay_groups(ev: DataFrame, owners: DataFrame) -> DataFrame:
    """One row per group with its state after all of its events."""
    is_signal = F.col("kind") == "signal"
    own = owners.select(
        "tenant_id", "job_name", F.col("owner_user_id").alias("__owner"), F.col("team_id").alias("__team")
    ).alias("o")
    opened = ev.filter("new_group").alias("e")
    same_job = F.col("e.tenant_id").eqNullSafe(F.col("o.tenant_id")) & F.col("e.job_name").eqNullSafe(F.col("o.job_name"))
    opener = opened.join(own, same_job, "left").select(
        "group_id",
        "__owner",
        "__team",
        F.col("seq").alias("__open_seq"),
        F.col("at").alias("__open_at"),
    )
    setters = ev.filter(F.col("kind").isin("assign")).select(
        "group_id", "seq", F.col("user_id").alias("__u"), F.col("team_id").alias("__tm")
    )
    last_setter = setters.groupBy("group_id").agg(F.max_by(F.struct("seq", "__u", "__tm"), "seq").alias("__ls"))
    acks = ev.filter("effective_ack").select("group_id", "seq", "actor_user_id", "at")
    sig_agg = ev.filter(is_signal).groupBy(*KEY, "group_id").agg(
        F.sum("signal_count").alias("signal_count"),
        F.min("severity").alias("severity"),
        F.min_by("occurred_at", "seq").alias("first_seen_at"),
        F.max("last_occurred_at").alias("last_seen_at"),
        F.max("last_seq").alias("last_signal_seq"),
        F.max_by("job_name", "seq").alias("job_name"),
        F.min_by("tenant_slug", "seq").alias("tenant_slug"),
        F.max_by("signal_type", "seq").alias("signal_type"),
    )
    state = ev.groupBy("group_id").agg(
        F.max_by("__status_after", "seq").alias("status"),
        F.max_by("snoozed_until", F.when(F.col("kind") == "snooze", F.col("seq"))).alias("snoozed_until"),
        F.max(F.when(F.col("kind") == "close", F.col("at"))).alias("closed_at"),
        F.max(F.when(F.col("effective_ack"), F.col("at"))).alias("acknowledged_at"),
    )
    g = sig_agg.join(state, "group_id").join(opener, "group_id").join(last_setter, "group_id", "left")
    setter_seq = F.coalesce(F.col("__ls.seq"), F.col("__open_seq"))
    setter_user = F.when(F.col("__ls").isNotNull(), F.col("__ls.__u")).otherwise(F.col("__owner"))
    setter_team = F.when(F.col("__ls").isNotNull(), F.col("__ls.__tm")).otherwise(F.col("__team"))
    g = g.withColumn("__setter_seq", setter_seq).withColumn("__setter_user", setter_user).withColumn(
        "__setter_team", setter_team
    )
    first_ack = (
        g.select("group_id", "__setter_seq")
        .join(acks, "group_id")
        .filter(F.col("seq") > F.col("__setter_seq"))
        .groupBy("group_id")
        .agg(F.min_by("actor_user_id", "seq").alias("__ack_actor"))
    )
    groups = g.join(first_ack, "group_id", "left").select(
        *KEY,
        "group_id",
        "status",
        "signal_count",
        "severity",
        "first_seen_at",
        "last_seen_at",
        F.coalesce("__setter_user", "__ack_actor").alias("assigned_user_id"),
        F.col("__setter_team").alias("assigned_team_id"),
        "snoozed_until",
        "last_signal_seq",
        "job_name",
        "tenant_slug",
        "signal_type",
        "closed_at",
        "acknowledged_at",
        F.col("__open_at").alias("opened_at"),
    )
    return groups


def replay_activity(ev: DataFrame) -> DataFrame:
    """Audit rows: opened, reopened, acknowledged, assigned, snoozed, closed."""
    action_name = (
        F.when(F.col("new_group"), "opened")
        .when(F.col("reopen"), "reopened")
        .when(F.col("effective_ack"), "acknowledged")
        .when(F.col("kind") == "assign", "assigned")
        .when(F.col("kind") == "snooze", "snoozed")
        .when(F.col("kind") == "close", "closed")
    )
    return ev.select("group_id", "seq", action_name.alias("action"), "at").filter(F.col("action").isNotNull())


def replay_outbox(ev: DataFrame) -> DataFrame:
    """Messages due: a post per new group, escalation edits, throttled acknowledgement edits."""
    posts = ev.filter("new_group").select("group_id", "seq", F.lit("post").alias("kind"), "at")
    escalations = ev.filter("escalate").select("group_id", "seq", F.lit("escalate").alias("kind"), "at")
    ack_edits = _throttled_ack_edits(ev)
    return posts.unionByName(escalations).unionByName(ack_edits)


def _throttled_ack_edits(ev: DataFrame) -> DataFrame:
    """Acknowledgement edits that are sent: at least 300 s after the post or the last sent edit.

    Per group, the sorted acknowledgement times are folded with ``aggregate``;
    a group has at most one effective acknowledgement per open period, so the
    arrays stay small.
    """
    clock = ev.filter("new_group").select("group_id", F.unix_micros("at").alias("__post"))
    acks = ev.filter("effective_ack").groupBy("group_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", F.unix_micros("at").alias("t"), "at"))).alias("__acks")
    )
    folded = acks.join(clock, "group_id").select(
        "group_id",
        F.aggregate(
            "__acks",
            F.struct(F.col("__post").alias("clock"), F.array().cast("array<struct<seq:bigint,at:timestamp>>").alias("sent")),
            lambda acc, a: F.when(
                a["t"] - acc["clock"] >= F.lit(ACK_EDIT_THROTTLE_SECONDS * 1_000_000),
                F.struct(a["t"].alias("clock"), F.array_append(acc["sent"], F.struct(a["seq"], a["at"])).alias("sent")),
            ).otherwise(acc),
        ).alias("__f"),
    )
    return folded.select("group_id", F.explode("__f.sent").alias("__s")).select(
        "group_id", F.col("__s.seq").alias("seq"), F.lit("acknowledge").alias("kind"), F.col("__s.at").alias("at")
    )


def find_outages(fingerprinted: DataFrame, gap_seconds: int = 600, min_tenants: int = 2) -> DataFrame:
    """The same failure at several tenants, in a chain of signals of which each comes at most ``gap_seconds`` after the last.

    Signals are alike if they agree in all that a fingerprint covers but the tenant.  A null tenant is no tenant, but its
    signals count and link others; signals without a time take no part.  Alike signals are first added up for each stretch
    of ``gap_seconds``, inside of which they always form one chain.  So the window over a failure's stretches has as many
    rows as time has, however many signals there are.
    """
    alike = ["signal_type", "job_name", "stage", "error_class", "normalized_message"]
    at = F.unix_micros(F.col("occurred_at").cast("timestamp"))
    signals = fingerprinted.where("occurred_at is not null").withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in alike})
    first = lambda seq, t: F.min_by(seq, F.struct(t, seq)).alias("first_seq")
    stretches = signals.withColumn("t", at).groupBy(*alike, F.floor(F.col("t") / F.lit(gap_seconds * MICROS)).alias("stretch")).agg(
        first("seq", "t"),
        F.min("t").alias("start"),
        F.max("t").alias("end"),
        F.count("*").alias("signals"),
        F.collect_set("tenant_id").alias("tenants"),
        F.min("severity").alias("severity"),
    )
    in_time = Window.partitionBy(*alike).orderBy("stretch")
    apart = F.coalesce(F.col("start") - F.lag("end").over(in_time) > gap_seconds * MICROS, F.lit(True))
    chained = stretches.withColumn("apart", apart.cast("int")).withColumn("chain", F.sum("apart").over(in_time))
    chains = chained.groupBy(*alike, "chain").agg(
        first("first_seq", "start"),
        F.timestamp_micros(F.min("start")).alias("started_at"),
        F.timestamp_micros(F.max("end")).alias("ended_at"),
        F.sum("signals").alias("signal_count"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("tenants")))).alias("tenant_ids"),
        F.min("severity").alias("severity"),
    )
    columns = ("first_seq", "job_name", "signal_type", "normalized_message", "started_at", "ended_at", "signal_count", "tenant_ids", "severity")
    return chains.where(F.size("tenant_ids") >= min_tenants).select(*columns)


def response_times(groups: DataFrame, activity: DataFrame) -> DataFrame:
    """Per tenant and job: groups, how many were reopened, acknowledged and closed, and median seconds to the last two.

    Times run from a group's opening to its first change of that kind; groups without one don't count in a median.
    """
    first = lambda action: F.min(F.when(F.col("action") == action, F.unix_micros("at")))
    changes = activity.groupBy("group_id").agg(*(first(a).alias(a) for a in ("opened", "reopened", "acknowledged", "closed")))
    seconds = lambda action: F.median((F.col(action) - F.col("opened")) / MICROS)
    return (
        groups.select("group_id", "tenant_id", "job_name")
        .join(changes, "group_id", "left")
        .groupBy("tenant_id", "job_name")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            *(F.count(a).alias(a) for a in ("reopened", "acknowledged", "closed")),
            seconds("acknowledged").alias("median_ack_seconds"),
            seconds("closed").alias("median_close_seconds"),
        )
    )


def search_incidents(
    groups: DataFrame,
    status: str | None = None,
    assigned_to: str | None = None,
    tenant_id: int | None = None,
    job_name: str | None = None,
    severity: int | None = None,
    since=None,
    text: str | None = None,
) -> DataFrame:
    """Filter groups (every filter optional), newest ``last_seen_at`` first, ties by group id."""
    g = groups
    if status:
        g = g.filter(F.col("status") == status)
    if assigned_to:
        g = g.filter(F.col("assigned_user_id") == assigned_to)
    if tenant_id is not None:
        g = g.filter(F.col("tenant_id") == tenant_id)
    if job_name:
        g = g.filter(F.col("job_name") == job_name)
    if severity is not None:
        g = g.filter(F.col("severity") <= severity)
    if since is not None:
        g = g.filter(F.col("last_seen_at") >= F.lit(since).cast("timestamp"))
    if text:
        needle = text.lower()
        g = g.filter(
            F.lower("job_name").contains(needle)
            | F.lower("tenant_slug").contains(needle)
            | F.lower("signal_type").contains(needle)
        )
    return g.orderBy(F.col("last_seen_at").desc(), F.col("group_id"))


def incident_detail(groups: DataFrame, fingerprinted: DataFrame, activity: DataFrame) -> DataFrame:
    """Each group with its key's five newest signal seqs and its own twenty newest activity seqs."""
    w_sig = Window.partitionBy(*KEY).orderBy(F.col("seq").desc())
    recent = (
        fingerprinted.select(*KEY, "seq")
        .withColumn("__r", F.row_number().over(w_sig))
        .filter(F.col("__r") <= 5)
        .groupBy(*KEY)
        .agg(F.reverse(F.array_sort(F.collect_list("seq"))).alias("recent_seqs"))
    )
    w_act = Window.partitionBy("group_id").orderBy(F.col("seq").desc(), F.col("action"))
    acts = (
        activity.withColumn("__r", F.row_number().over(w_act))
        .filter(F.col("__r") <= 20)
        .groupBy("group_id")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("seq"), F.col("__r"))), asc=False).alias("__a"))
        .select("group_id", F.transform("__a", lambda x: x["seq"]).alias("activity_seqs"))
    )
    keyed = groups.select(*KEY, "group_id").alias("g")
    same_key = F.col("g.tenant_id").eqNullSafe(recent["tenant_id"]) & (F.col("g.fingerprint") == recent["fingerprint"])
    return (
        keyed.join(recent, same_key, "left")
        .join(acts, "group_id", "left")
        .select(
            "group_id",
            F.coalesce("recent_seqs", F.array().cast("array<bigint>")).alias("recent_seqs"),
            F.coalesce("activity_seqs", F.array().cast("array<bigint>")).alias("activity_seqs"),
        )
    )


def due_reminders(groups: DataFrame, chat_ids: DataFrame, as_of, reminders: DataFrame | None = None) -> DataFrame:
    """Groups owed a reminder at ``as_of`` whose assignee has a chat id, with the lowest rule that holds.

    ``reminders`` (optional): earlier stamps ``group_id, reminded_at``.
    Rule 1: severity <= 1, never reminded, age >= 2 h.  Rule 2: severity <= 2,
    age >= 8 h, no reminder in the last 8 h.  Rule 3: age >= 24 h and not
    reminded on ``as_of``'s date.  Age counts from ``first_seen_at``.
    """
    now = F.lit(as_of).cast("timestamp")
    g = groups
    if reminders is not None:
        last = reminders.groupBy("group_id").agg(F.max("reminded_at").alias("last_reminded_at"))
        g = g.join(last, "group_id", "left")
    else:
        g = g.withColumn("last_reminded_at", F.lit(None).cast("timestamp"))
    age = (F.unix_micros(now) - F.unix_micros(F.col("first_seen_at"))) / MICROS
    since_last = (F.unix_micros(now) - F.unix_micros(F.col("last_reminded_at"))) / MICROS
    never = F.col("last_reminded_at").isNull()
    rule1 = (F.col("severity") <= 1) & never & (age >= 2 * 3600)
    rule2 = (F.col("severity") <= 2) & (age >= 8 * 3600) & (never | (since_last >= 8 * 3600))
    daily_done = F.coalesce(F.to_date("last_reminded_at") == F.to_date(now), F.lit(False))
    rule3 = ~daily_done & (age >= 24 * 3600)
    rule = F.when(rule1, 1).when(rule2, 2).when(rule3, 3)
    eligible = (
        g.filter(F.col("status").isin("open", "acknowledged"))
        .filter(F.col("assigned_user_id").isNotNull())
        .filter(F.col("snoozed_until").isNull() | (F.col("snoozed_until") <= now))
        .withColumn("rule", rule)
        .filter(F.col("rule").isNotNull())
    )
    chats = chat_ids.filter(F.col("chat_id").isNotNull()).groupBy("user_id").agg(F.first("chat_id").alias("chat_id"))
    return eligible.join(chats, eligible["assigned_user_id"] == chats["user_id"], "inner").select(
        "group_id", "assigned_user_id", "chat_id", F.col("rule").cast("int").alias("rule")
    )


def daily_digest(groups: DataFrame, date, sent_dates: DataFrame | None = None) -> DataFrame:
    """Open, acknowledged and snoozed groups by severity then newest, numbered; empty if already sent.

    ``sent_dates`` (optional): ``digest_date`` rows already recorded.
    """
    day = F.lit(date).cast("date")
    g = groups.filter(F.col("status").isin(*ACTIVE_STATUSES)).withColumn("__d", day)
    if sent_dates is not None:
        sent = sent_dates.select(F.col("digest_date").cast("date").alias("__d")).distinct()
        g = g.join(sent, "__d", "left_anti")
    numbered = global_row_number(
        g.select("group_id", "status", "severity", "last_seen_at"),
        [F.col("severity").asc(), F.col("last_seen_at").desc(), F.col("group_id").asc()],
    )
    return numbered.select("line_no", "group_id", "status", "severity", "last_seen_at")
