"""Incident groups of a few made-up signals and actions."""

from __future__ import annotations

import datetime as dt

from conftest import rows_of

from vigil.operators import incidents as G

START = dt.datetime(2026, 9, 1)
SIGNALS = (
    "seq bigint, ingested_at timestamp, occurred_at timestamp, severity int, tenant_id bigint, tenant_slug string, "
    "job_name string, signal_type string, summary string, stage string, error_class string, error_message string"
)
ACTIONS = (
    "seq bigint, ingested_at timestamp, target_seq bigint, action string, actor_user_id string, user_id string, "
    "team_id string, snoozed_until timestamp"
)


def _signal(seq, hours, tenant=None, message="disk full"):
    at = START + dt.timedelta(hours=hours)
    return (seq, at, at, 2, tenant, None, "load", "failure", "s", "read", "IOError", message)


def _replay(spark, signals, actions=()):
    marked = G.fingerprint_signals(spark.createDataFrame(signals, SIGNALS))
    overrides = spark.createDataFrame([(1, None, "load", "u1", "t1")], "override_id bigint, tenant_id bigint, job_name string, owner_user_id string, team_id string")
    tenants = spark.createDataFrame([], "tenant_id bigint, primary_owner_user_id string, owning_team_id string")
    owners = G.route_owners(marked.select("tenant_id", "job_name"), overrides, tenants)
    return marked, G.replay(marked, spark.createDataFrame(list(actions), ACTIONS), owners)


def test_a_group_without_tenant_has_the_global_owner_and_its_signals(spark):
    marked, life = _replay(spark, [_signal(1, 0), _signal(2, 1)])
    [group] = rows_of(life.groups)
    assert (group["signal_count"], group["assigned_user_id"], group["assigned_team_id"]) == (2, "u1", "t1")
    [detail] = rows_of(G.incident_detail(life.groups, marked, life.activity))
    assert detail["recent_seqs"] == [2, 1]


def test_a_closed_group_reopens_within_a_day_to_the_microsecond(spark):
    close = (2, START, 1, "close", "u1", None, None, None)
    for extra, groups in ((0, 1), (0.5, 2)):
        _, life = _replay(spark, [_signal(1, 0, 7), _signal(3, 24 + extra / 3600, 7)], [close])
        assert life.groups.count() == groups


def test_only_run_ids_with_a_sign_are_masked(spark):
    messages = ["Run ID: ab-12 failed", "run_id=77 failed", "run id missing"]
    got = G.fingerprint_signals(spark.createDataFrame([_signal(i, 0, 1, m) for i, m in enumerate(messages)], SIGNALS))
    assert [r["normalized_message"] for r in rows_of(got, "seq")] == ["run_id <n> failed", "run_id <n> failed", "run id missing"]


def test_response_times_count_groups_and_take_medians(spark):
    later = lambda minutes: START + dt.timedelta(minutes=minutes)
    actions = [
        (10, later(30), 1, "acknowledge", "u1", None, None, None),
        (11, later(90), 2, "acknowledge", "u1", None, None, None),
        (12, later(100), 2, "close", "u1", None, None, None),
    ]
    _, life = _replay(spark, [_signal(1, 0, None, "disk full"), _signal(2, 0, None, "no route"), _signal(3, 0, 7)], actions)
    got = {r["tenant_id"]: r for r in rows_of(G.response_times(life.groups, life.activity))}
    assert (got[None]["incidents"], got[None]["acknowledged"], got[None]["closed"], got[None]["reopened"]) == (2, 2, 1, 0)
    assert (got[None]["median_ack_seconds"], got[None]["median_close_seconds"]) == (3600, 6000)
    assert got[7]["incidents"] == 1 and got[7]["median_ack_seconds"] is None


def test_recent_signals_of_a_busy_key_are_counted_exactly(spark):
    # 700 signals of one key over six days, many late, repeated or exactly a day apart; and one of another key
    hours = [(i * 37) % 144 if i % 3 else i // 5 for i in range(700)]
    marked = G.fingerprint_signals(spark.createDataFrame([*(_signal(i, h) for i, h in enumerate(hours)), _signal(700, 0, 7)], SIGNALS))
    got = {r["seq"]: r["count_24h"] for r in rows_of(G.signal_count_24h(marked))}
    assert got == {**{i: sum(e >= h - 24 for e in hours[: i + 1]) for i, h in enumerate(hours)}, 700: 1}


def test_groups_agree_with_a_replay_one_event_after_another(spark):
    # made-up severities; every 40th event is an action on the first signal
    signals, actions, groups = [], [], []
    kinds = ["acknowledge", "close", "close", "snooze", "close"]
    closed = None
    for seq in range(1, 600):
        at = START + dt.timedelta(hours=seq + 48 * ((seq - 1) // 80))  # two quiet days after every 80th event
        if seq % 40 == 0:
            kind = kinds[seq // 40 % 5]
            actions.append((seq, at, 1, kind, "u2", None, None, None))
            closed = at if kind == "close" else None if kind == "snooze" else closed
            continue
        severity = 1 + (seq * 7) % 5
        signals.append((seq, at, at, severity, *_signal(seq, 0)[4:]))
        if not groups or (closed and at - closed > dt.timedelta(hours=24)):
            groups.append({"signal_count": 0, "severity": severity, "reopened": 0, "escalated": 0})
        elif closed:
            groups[-1]["reopened"] += 1
        elif severity < groups[-1]["severity"]:
            groups[-1]["escalated"] += 1
        groups[-1]["signal_count"] += 1
        groups[-1]["severity"] = min(severity, groups[-1]["severity"])
        groups[-1]["last_signal_seq"], closed = seq, None
    _, life = _replay(spark, signals, actions)
    got = rows_of(life.groups, "last_signal_seq")
    assert [(g["signal_count"], g["severity"], g["last_signal_seq"]) for g in got] == [
        (g["signal_count"], g["severity"], g["last_signal_seq"]) for g in groups
    ]
    assert len(groups) > 3
    assert life.activity.where("action = 'reopened'").count() == sum(g["reopened"] for g in groups)
    assert life.outbox.where("kind = 'escalate'").count() == sum(g["escalated"] for g in groups)
