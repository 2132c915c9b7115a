"""Incident jobs over the signal and action logs.

Each public function takes ``(spark, folder)`` (tables as
``<name>.parquet``) and returns a DataFrame.  Jobs that keep state (reminder
stamps, sent digests) take a ``state_dir`` and append Parquet there, so a
second run sees what the first one wrote.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import incidents as G
from vigil.session import configure, materialize, read_table, read_written, work_dir


@dataclass
class IncidentBatch:
    """Lazily built incident state from the tables in ``folder``.

    ``until`` (optional) keeps only events ingested before that instant, to
    rebuild the state as of a past moment.
    """

    spark: SparkSession
    folder: str
    until: object | None = None
    frames: dict | None = None

    def table(self, name: str) -> DataFrame:
        if self.frames and name in self.frames:
            df = self.frames[name]
        else:
            df = read_table(self.spark, self.folder, name)
        if self.until is not None and name in ("signals", "incident_actions"):
            df = df.filter(F.col("ingested_at") < F.lit(self.until).cast("timestamp"))
        return df

    @cached_property
    def fingerprinted(self) -> DataFrame:
        return G.fingerprint_signals(self.table("signals"))

    @cached_property
    def owners(self) -> DataFrame:
        return G.route_owners(
            self.fingerprinted.select("tenant_id", "job_name"), self.table("job_overrides"), self.table("tenants")
        )

    @cached_property
    def lifecycle(self) -> G.Lifecycle:
        life = G.replay(self.fingerprinted, self.table("incident_actions"), self.owners)
        events = materialize(life.events)
        groups = materialize(G.replay_groups(events, self.owners))
        return G.Lifecycle(events=events, groups=groups, activity=G.replay_activity(events), outbox=G.replay_outbox(events))


def _batch(spark: SparkSession, folder: str, until=None) -> IncidentBatch:
    configure(spark)
    return IncidentBatch(spark, folder, until)


def latest_ingest(spark: SparkSession, folder: str):
    """The latest ingestion time in the signal log (the natural "now" of a replay)."""
    return read_table(spark, folder, "signals").agg(F.max("ingested_at")).first()[0]


GROUP_COLUMNS = [
    "tenant_id",
    "fingerprint",
    "group_id",
    "status",
    "signal_count",
    "severity",
    "first_seen_at",
    "last_seen_at",
    "assigned_user_id",
    "assigned_team_id",
    "snoozed_until",
    "last_signal_seq",
]


def fingerprint_signals_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every signal with its normalized message and fingerprint."""
    return _batch(spark, folder).fingerprinted.select("seq", "normalized_message", "fingerprint")


def group_signals_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per (tenant, fingerprint) rollup of all signals."""
    return G.group_signals(_batch(spark, folder).fingerprinted)


def signal_count_24h_table(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 24-hour same-key signal count at every signal."""
    return G.signal_count_24h(_batch(spark, folder).fingerprinted)


def find_outages_table(spark: SparkSession, folder: str) -> DataFrame:
    """Failures that hit several tenants at about the same time."""
    return G.find_outages(_batch(spark, folder).fingerprinted)


def route_owners_table(spark: SparkSession, folder: str) -> DataFrame:
    """Owner and team for every (tenant, job) that has signals."""
    return _batch(spark, folder).owners


def group_incidents_table(spark: SparkSession, folder: str) -> DataFrame:
    """Current incident groups after replaying every signal and action; all logs go to a new folder."""
    return write_incident_job(spark, folder, f"{work_dir(spark)}/incidents-{uuid4().hex}")


def incident_lifecycle_table(spark: SparkSession, folder: str) -> DataFrame:
    """Group state after the replay (the lifecycle view of the groups)."""
    return _batch(spark, folder).lifecycle.groups.select(
        "group_id", "tenant_id", "fingerprint", "status", "signal_count", "severity", "assigned_user_id"
    )


def incident_activity_table(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows of every group transition."""
    return _batch(spark, folder).lifecycle.activity


def notification_outbox_table(spark: SparkSession, folder: str) -> DataFrame:
    """Chat messages due: posts, escalation edits and throttled acknowledgement edits."""
    return _batch(spark, folder).lifecycle.outbox


def response_times_table(spark: SparkSession, folder: str) -> DataFrame:
    """How long people took to acknowledge and close the incidents of each tenant and job."""
    life = _batch(spark, folder).lifecycle
    return G.response_times(life.groups, life.activity)


def search_incidents_table(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """Groups matching the given filters, newest first (all groups without filters)."""
    groups = _batch(spark, folder).lifecycle.groups
    return G.search_incidents(groups, **filters).select(
        "group_id", "tenant_id", "fingerprint", "status", "job_name", "last_seen_at"
    )


def incident_detail_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each group with its key's newest signals and its newest activities."""
    b = _batch(spark, folder)
    return G.incident_detail(b.lifecycle.groups, b.fingerprinted, b.lifecycle.activity)


def due_reminders_table(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Groups owed a reminder at ``as_of`` (default: the latest ingestion time)."""
    as_of = as_of or latest_ingest(spark, folder)
    b = _batch(spark, folder)
    return G.due_reminders(b.lifecycle.groups, b.table("chat_ids"), as_of)


def daily_digest_table(spark: SparkSession, folder: str, date=None) -> DataFrame:
    """The digest lines for ``date`` (default: the date of the latest ingestion)."""
    date = date or latest_ingest(spark, folder).date()
    b = _batch(spark, folder)
    return G.daily_digest(b.lifecycle.groups, date).select("line_no", "group_id", "status", "severity")


def send_reminders(spark: SparkSession, folder: str, as_of, state_dir: str) -> DataFrame:
    """Find groups owed a reminder at ``as_of``, stamp them and log ``dm_reminded`` activity.

    Stamps are appended to ``<state_dir>/reminders`` and activity rows to
    ``<state_dir>/activity``; a second run at the same ``as_of`` finds the
    stamps and returns no rows.
    """
    b = _batch(spark, folder)
    stamps = read_written(spark, f"{state_dir}/reminders", "group_id string, reminded_at timestamp")
    due = G.due_reminders(b.lifecycle.groups, b.table("chat_ids"), as_of, stamps)
    due = materialize(due.withColumn("reminded_at", F.lit(as_of).cast("timestamp")))
    due.select("group_id", "reminded_at").write.mode("append").parquet(f"{state_dir}/reminders")
    due.select(
        "group_id", F.lit(None).cast("bigint").alias("seq"), F.lit("dm_reminded").alias("action"), F.col("reminded_at").alias("at")
    ).write.mode("append").parquet(f"{state_dir}/activity")
    return due


def send_daily_digest(spark: SparkSession, folder: str, date, state_dir: str) -> DataFrame:
    """Digest of the groups active at the end of ``date``; recorded so a second run is empty.

    Sent dates go to ``<state_dir>/digests`` and one ``digest_sent`` activity
    row per listed group to ``<state_dir>/activity``.
    """
    day = _dt.date.fromisoformat(str(date))
    end = _dt.datetime.combine(day + _dt.timedelta(days=1), _dt.time())
    b = _batch(spark, folder, until=end)
    sent = read_written(spark, f"{state_dir}/digests", "digest_date date")
    lines = materialize(G.daily_digest(b.lifecycle.groups, day, sent))
    lines.select(F.lit(day).cast("date").alias("digest_date")).limit(1).write.mode("append").parquet(f"{state_dir}/digests")
    lines.select(
        "group_id", F.lit(None).cast("bigint").alias("seq"), F.lit("digest_sent").alias("action"), F.lit(end).cast("timestamp").alias("at")
    ).write.mode("append").parquet(f"{state_dir}/activity")
    return lines


def send_reminders_table(spark: SparkSession, folder: str) -> DataFrame:
    """Reminders sent at the latest ingestion time, into a fresh state folder."""
    state = f"{work_dir(spark)}/reminders-{_dt.datetime.now().strftime('%Y%m%d%H%M%S%f')}"
    return send_reminders(spark, folder, latest_ingest(spark, folder), state)


def send_daily_digest_table(spark: SparkSession, folder: str) -> DataFrame:
    """Digest for the date of the latest ingestion, into a fresh state folder."""
    state = f"{work_dir(spark)}/digest-{_dt.datetime.now().strftime('%Y%m%d%H%M%S%f')}"
    return send_daily_digest(spark, folder, latest_ingest(spark, folder).date(), state)


def write_incident_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write fingerprinted signals, groups, the activity log and the outbox into the new folder ``out_dir``."""
    b = _batch(spark, folder)
    b.fingerprinted.write.parquet(f"{out_dir}/signals")
    life = b.lifecycle
    life.groups.write.parquet(f"{out_dir}/groups")
    life.activity.write.parquet(f"{out_dir}/activity")
    life.outbox.write.parquet(f"{out_dir}/outbox")
    return life.groups.select(*GROUP_COLUMNS)
