"""Incidents, exact percentiles and long blocking chains against plain computations."""

from __future__ import annotations

import datetime as dt
import random
import time

import pytest

from fleetlens import schemas
from fleetlens.operators import activity, trends
from fleetlens.plans.counter_log import run_counter_csv_load
from fleetlens.session import scratch_path

NOON = dt.datetime(2026, 3, 2, 12)


def merged(signals, gap):
    """One pass over each server's signals in order of their starts."""
    incidents = []
    for server, kind, start, end in sorted(signals, key=lambda s: (s[0], s[2], s[1])):
        if incidents and incidents[-1][0] == server and start <= incidents[-1][2] + gap:
            incidents[-1][2] = max(incidents[-1][2], end)
            incidents[-1][3].append(kind)
        else:
            incidents.append([server, start, end, [kind]])
    return {(server, start, end, len(kinds), tuple(sorted(set(kinds))), kinds[0]) for server, start, end, kinds in incidents}


@pytest.mark.parametrize("minutes", [0, 15])
def test_signals_merge_like_in_a_plain_loop(spark, minutes):
    rng, signals = random.Random(9), []
    for _ in range(400):
        start = NOON + dt.timedelta(minutes=5 * rng.randrange(1500))
        signals.append((rng.randrange(3), rng.choice("abc"), start, start + dt.timedelta(minutes=5 * rng.choice([0, 0, 1, 2, 60]))))
    frame = spark.createDataFrame(signals, "server_id long, kind string, start_time timestamp, end_time timestamp").repartition(4)
    found = trends.merge_signals(frame, f"{minutes} minutes").collect()
    assert {(r.server_id, r.incident_start, r.incident_end, r.signals, tuple(r.kinds), r.first_kind) for r in found} == merged(signals, dt.timedelta(minutes=minutes))
    assert sum(r.signals for r in found) == len(signals)


def test_percentile_is_the_least_value_that_enough_do_not_exceed(spark):
    rng = random.Random(4)
    groups = {g: [rng.randrange(6) if g % 2 else rng.randrange(10**9) for _ in range(n)] for g, n in enumerate([1, 2, 19, 20, 21, 100, 101])}
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]] + [(99, None)]
    found = trends.discrete_percentile(spark.createDataFrame(rows, "g int, v long"), ["g"], "v", 95).collect()
    expected = {g: min(v for v in values if 100 * sum(x <= v for x in values) >= 95 * len(values)) for g, values in groups.items()}
    assert {r.g: r.v for r in found} == expected


def requests_frame(spark, blockers):
    schema = schemas.TELEMETRY_TABLES["requests"]
    known = {"server_id": 1, "collection_time": NOON, "request_id": 0}
    rows = [tuple({**known, "session_id": s, "blocking_session_id": b}.get(f) for f in schema.fieldNames()) for s, b in blockers.items()]
    return spark.createDataFrame(rows, schema)


def test_a_long_blocking_chain_in_a_large_snapshot_takes_seconds(spark):
    blockers = {s: 0 for s in range(1, 20_001)} | {s: s - 1 for s in range(1002, 2002)}
    frame = requests_frame(spark, blockers).cache()
    frame.count()
    begun = time.monotonic()
    chains = {row.session_id: row for row in activity.blocking_chains(frame).filter("depth > 0").collect()}
    assert time.monotonic() - begun < 20
    assert {s: (c.depth, c.head_blocker) for s, c in chains.items()} == {s: (s - 1001, 1001) for s in range(1002, 2002)}
    assert chains[2001].block_chain == "==>".join(map(str, range(2001, 1000, -1)))


def test_blocking_chains_of_random_graphs(spark):
    rng = random.Random(2)
    blockers = {s: rng.choice([0, s, *range(60, 140)]) for s in range(60, 130)}
    for row in activity.blocking_chains(requests_frame(spark, blockers)).collect():
        chain, cycle = [row.session_id, blockers[row.session_id]], False
        while chain[1] and not cycle and blockers.get(chain[-1], 0) not in (0, chain[-1]):
            if chain[0] == chain[1]:
                break
            cycle = blockers[chain[-1]] in chain
            chain.append(blockers[chain[-1]])
        head = None if cycle or not chain[1] else chain[-1]
        assert (row.block_chain, row.is_cycle, row.head_blocker) == ("==>".join(map(str, chain)), cycle, head)
        assert row.depth == (len(chain) - 1 if chain[1] else 0)


def test_wide_exports_with_differing_columns(spark, tmp_path):
    """The exports are made up for the test."""
    (tmp_path / "a.csv").write_text('"(PDH-CSV 4.0) (UTC)(0)","\\\\h\\Memory\\Free","\\\\h\\Disk(0 ""C:"", x)\\Reads"\n"03/02/2026 12:00:00.123","1.5"," "\n"03/02/2026 12:00:00.123","2","7"\n')
    (tmp_path / "b.csv").write_text('"(PDH-CSV 4.0) (UTC)(0)","\\\\H\\Disk(0 ""C:"", x)\\Reads","broken","\\\\h\\Memory\\Free"\n"03/02/2026 12:00:00.123456","NaN","4","1e1"\n"03/02/2026 12:00:00.123","7","5"\n')
    store = scratch_path(spark, "test_exports")
    for _ in range(2):
        rows = run_counter_csv_load(spark, str(tmp_path), store).collect()
    first, second = NOON.replace(microsecond=123000), NOON.replace(microsecond=123456)
    found = sorted((r.sample_time, r.machine_name, r.object_name, r.instance_name, r.counter_name, r.value) for r in rows)
    disk = ("H", "Disk", '0 "C:", x', "Reads")
    assert found == [(first, *disk, 7.0), (first, "H", "Memory", None, "Free", 1.5), (first, "H", "Memory", None, "Free", 2.0), (second, "H", "Memory", None, "Free", 10.0)]
    assert spark.read.parquet(f"{store}/quarantine").count() == 2
