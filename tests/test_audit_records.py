"""Login sessions and the audit trail's completeness against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest

from fleetlens import schemas
from fleetlens.operators import audit

NOON = dt.datetime(2026, 3, 2, 12)
FIELDS = schemas.TELEMETRY_TABLES["audit_events"].fieldNames()


def events_frame(spark, rows):
    filled = {"server_id": 1, "action_id": "", "succeeded": True, "database_name": "", "statement": "", "application_name": "", "file_name": "f"}
    return spark.createDataFrame([tuple({**filled, **row}.get(f) for f in FIELDS) for row in rows], schemas.TELEMETRY_TABLES["audit_events"])


def test_sessions_equal_a_reading_in_time_order(spark):
    rng, rows = random.Random(3), []
    kinds = ["SUCCESSFUL_LOGIN_GROUP", " logout_group ", "DBCC_GROUP", "BATCH_COMPLETED_GROUP"]
    for i in range(600):
        rows.append({
            "event_time": NOON + dt.timedelta(seconds=rng.randrange(150)), "sequence_number": i, "action_group": rng.choices(kinds, [1, 1, 2, 4])[0],
            "session_id": rng.randrange(4), "server_principal_name": rng.choice("aB"), "client_ip": rng.choice("12"),
            "database_name": rng.choice(["", "x", "Y", "y"]), "succeeded": rng.random() < 0.8, "statement": rng.choice(["", "s"]),
        })
    expected = set()
    for session in range(4):
        mine = sorted((r for r in rows if r["session_id"] == session), key=lambda r: r["event_time"])
        sessions, ended = [], True
        for _, now in groupby(mine, key=lambda r: r["event_time"]):
            now = list(now)
            if ended or any(r["action_group"] == kinds[0] for r in now):
                sessions.append([])
            sessions[-1] += now
            ended = any(r["action_group"] == kinds[1] for r in now)
        for s in sessions:
            who = min([(r["server_principal_name"], r["client_ip"]) for r in s if r["action_group"] == kinds[0]], default=(None, None))
            expected.add((
                1, session, s[0]["event_time"], s[-1]["event_time"], *who, any(r["action_group"] == kinds[1] for r in s), len(s),
                tuple(sorted({r["database_name"] for r in s} - {""})), sum(r["statement"] != "" for r in s),
                sum(r["action_group"] == kinds[2] for r in s), sum(not r["succeeded"] for r in s),
            ))
    found = audit.audit_sessions(events_frame(spark, rows + rows[:50])).collect()
    assert {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("block", [1, 7, 1_000_000])
def test_trail_faults_are_found_across_blocks(spark, block):
    rng = random.Random(block)
    numbers = sorted(rng.choices([n for n in range(-20, 300) if n // 20 % 3], k=250))
    rows = [
        {"event_time": NOON + dt.timedelta(seconds=n + rng.choice([0, 0, 0, -5, 30])), "sequence_number": n, "action_group": "x", "session_id": i,
         "server_principal_name": "a", "client_ip": "1"}
        for i, n in enumerate(numbers)
    ]
    whole = [{**rows[0], "file_name": "whole", "sequence_number": 5 + i, "event_time": NOON + dt.timedelta(seconds=i // 2)} for i in range(40)]
    present = sorted(set(numbers))
    gaps = [b - a - 1 for a, b in zip(present, present[1:]) if b - a > 1]
    backwards = sum(any(q["sequence_number"] < r["sequence_number"] and q["event_time"] > r["event_time"] for q in rows) for r in rows)
    mixed = rows + whole + rows[:30]
    rng.shuffle(mixed)
    found = {r.file_name: tuple(r)[2:] for r in audit.audit_trail_check(events_frame(spark, mixed), block).collect()}
    times = [r["event_time"] for r in rows]
    reused = sum(numbers.count(n) > 1 for n in present)
    assert found == {
        "f": (present[0], present[-1], min(times), max(times), len(rows), sum(gaps), len(gaps), max(gaps), reused, backwards),
        "whole": (5, 44, NOON, NOON + dt.timedelta(seconds=19), 40, 0, 0, 0, 0, 0),
    }
