"""Reports without an exact statement, checked against brute force, exact
values within their allowed error, a round trip or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import fnmatch
import math
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import counter_log as L
from fleetlens.operators import governance as G
from fleetlens.operators import maintenance as M
from fleetlens.operators import storage as Z
from fleetlens.operators import trends, workload
from fleetlens.operators.activity import cursor_statements
from fleetlens.plans import reports
from fleetlens.sources.tables import table
from tests.conftest import data_dir


def test_distinct_clients_within_five_percent(spark):
    d = data_dir("sf0.01")
    conn, sess = table(spark, d, "connections"), table(spark, d, "sessions")
    approx = {(r.server_id, r.day): r for r in workload.distinct_clients_approx(conn, sess).collect()}
    exact = (
        conn.join(sess.select("server_id", "collection_time", "session_id", "login_name", "program_name"),
                  ["server_id", "collection_time", "session_id"])
        .groupBy("server_id", F.to_date("collection_time").alias("day"))
        .agg(F.count_distinct("client_net_address").alias("c"), F.count_distinct("login_name").alias("l"),
             F.count_distinct("program_name").alias("p"))
        .collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[(r.server_id, r.day)]
        for got, want in ((a.clients, r.c), (a.logins, r.l), (a.programs, r.p)):
            assert abs(got - want) <= round(0.05 * want)


def test_latency_percentiles_within_one_percent_of_rank(spark):
    d = data_dir("sf0.01")
    fs = table(spark, d, "file_stats")
    got = {(r.drive, r.day): r for r in trends.io_latency_percentiles(fs).collect()}
    lat = trends.read_latency_intervals(fs).filter(F.col("physical_name").isNotNull())
    groups = (
        lat.groupBy(F.substring("physical_name", 1, 2).alias("drive"), F.to_date("collection_time").alias("day"))
        .agg(F.sort_array(F.collect_list("latency")).alias("v"))
        .collect()
    )
    assert len(groups) == len(got)
    for g in groups:
        r, n = got[(g.drive, g.day)], len(g.v)
        assert r.intervals == n
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = max(0, math.ceil(q * n) - 1)
            ranks = [i for i, x in enumerate(g.v) if x == value]
            assert ranks and min(abs(i - target) for i in ranks) <= max(1, 0.01 * n)


def test_forecast_beats_weekly_mean_on_held_out_day(spark):
    d = data_dir("sf0.1")
    history = reports._history(spark, d).cache()
    batch = F.lower("counter_name") == "batch requests/sec"
    train = history.filter(F.col("collection_time") < "2026-03-08")
    held = history.filter((F.col("collection_time") >= "2026-03-08") & (F.col("collection_time") < "2026-03-09") & batch)
    forecast = trends.counter_forecast(train).withColumn("h", trends.hour_of_day("forecast_hour"))
    actual = held.groupBy("server_id", trends.hour_of_day("collection_time").alias("h")).agg(F.avg("cntr_value").alias("a"))
    level = train.filter(batch).groupBy("server_id").agg(F.avg("cntr_value").alias("m"))
    j = forecast.join(actual, ["server_id", "h"]).join(level, "server_id")
    r = j.agg(F.avg(F.abs(F.col("predicted_rate") - F.col("a"))).alias("model"), F.avg(F.abs(F.col("m") - F.col("a"))).alias("mean")).first()
    history.unpersist()
    assert r.model < r.mean


def test_compression_estimate_close_to_full_write(spark):
    d = data_dir("sf0.01")
    df = table(spark, d, "counter_snapshots")
    scratch = tempfile.mkdtemp(prefix="fleetlens-est-")
    est = Z.estimate_compression(df, scratch, fraction=0.25).first()
    df.coalesce(1).write.option("compression", "zstd").parquet(f"{scratch}/full")
    full = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(f"{scratch}/full").agg(F.sum("length")).first()[0]
    assert est.sample_rows > 0 and est.current_kb > 0
    assert 0.3 < est.requested_kb * 1024 / full < 3.0


def _match_path(pattern_parts, sample) -> bool:
    obj, inst, ctr = pattern_parts
    if obj.lower() != sample["object_name"].lower():
        return False
    if inst is None:
        if sample["instance_name"] is not None:
            return False
    elif inst != "*" and inst != sample["instance_name"]:
        return False
    return ctr == "*" or ctr.lower() == sample["counter_name"].lower()


def test_profile_match_brute_force(spark):
    d = data_dir("sf0.001")
    samples = L.parse_counter_log(table(spark, d, "counter_log"))[0]
    servers = table(spark, d, "servers")
    got = {tuple(r) for r in L.match_counter_profile(samples, servers, L.profiles_frame(spark)).collect()}
    srv = servers.collect()
    patterns = []
    for s in srv:
        sql = "SQLServer" if s.instance_name is None else "MSSQL$" + s.instance_name.rstrip()
        for profile, pat in L.DEFAULT_PROFILES:
            if profile != s.profile:
                continue
            parts = pat.replace("|host|", s.server_name).replace("|sql|", sql).split("\\")
            seg = parts[3]
            if "(" in seg and seg.endswith(")"):
                obj, inst = seg[: seg.index("(")], seg[seg.index("(") + 1: -1]
            else:
                obj, inst = seg, None
            patterns.append((s.server_name.upper(), s.server_id, s.profile, (obj, inst, parts[4])))
    expected = set()
    for r in samples.dropDuplicates().collect():
        for machine, sid, profile, parts in patterns:
            if r.machine_name.upper() == machine and _match_path(parts, r.asDict()):
                expected.add((r.machine_name, r.sample_time, r.object_name, r.counter_name, r.instance_name, r.value, sid, profile))
    assert got == expected


SEGMENTS = st.sampled_from(["x", "y", "read", "write", "a_b", "c%d"])


@settings(max_examples=15, deadline=None)
@given(
    ops=st.lists(st.tuples(SEGMENTS, SEGMENTS), min_size=1, max_size=6, unique=True),
    allow=st.lists(st.tuples(SEGMENTS, st.sampled_from(["*", "read", "write", "a_b"])), min_size=1, max_size=3),
    deny=st.lists(st.tuples(SEGMENTS, st.sampled_from(["*", "write", "c%d"])), max_size=2),
)
def test_permissions_brute_force(spark, ops, allow, deny):
    operations = ["/".join(o) for o in ops]
    actions = ["/".join(a) for a in allow]
    not_actions = ["/".join(a) for a in deny]
    roles = spark.createDataFrame([("r", actions, not_actions)], "name string, actions array<string>, not_actions array<string>")
    assign = spark.createDataFrame([("p", "r", "s")], "principal string, role string, scope string")
    opdf = spark.createDataFrame([(o,) for o in operations], "operation string")
    got = {r.operation for r in G.effective_permissions(assign, roles, opdf).collect()}

    def matches(op, pats):
        return any(fnmatch.fnmatchcase(op.lower(), p.lower().replace("[", "[[]")) for p in pats)

    assert got == {o for o in operations if matches(o, actions) and not matches(o, not_actions)}


def test_cursor_statement_highest_cursor_wins(spark):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    req = spark.createDataFrame([(1, t0, 60, 0, "running", "FETCH", 0, "h1", None, 0, -1, 1, 1, 1, 1, 1, 1)], schemas.REQUESTS)
    texts = spark.createDataFrame([("h1", "SELECT a FROM t;SELECT b FROM u"), ("h2", "x")], schemas.SQL_TEXTS)
    cursors = spark.createDataFrame(
        [(1, t0, 60, 1, "h2", 0, -1, "p1", 10), (1, t0, 60, 2, "h1", 32, -1, "API | Dynamic", 20), (1, t0, 61, 1, "h1", 0, -1, "p", 1)],
        "server_id long, collection_time timestamp, session_id int, cursor_id int, sql_handle string, "
        "statement_start_offset int, statement_end_offset int, properties string, dormant_duration long",
    )
    out = cursor_statements(req, cursors, texts).collect()
    assert [(r.session_id, r.cursor_id, r.statement_text) for r in out] == [(60, 2, "SELECT b FROM u")]
    assert out[0].cursor_query.startswith("<CursorQuery>SELECT b FROM u</CursorQuery>")


def test_maintenance_log_lines(spark):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame(
        [(1, 10, "sales", t0, t0 + dt.timedelta(seconds=90), None), (1, 11, "ro", t0, t0, "read_only")],
        "server_id long, run_id long, database_name string, start_date timestamp, end_date timestamp, skip_reason string",
    )
    outcomes = spark.createDataFrame(
        [(1, 10, 2, "S2", t0, t0 + dt.timedelta(seconds=5), 1205, "deadlock"), (1, 10, 1, "S1", t0, t0 + dt.timedelta(seconds=3), None, None)],
        "server_id long, run_id long, seq int, statement string, started timestamp, ended timestamp, error_number int, error_message string",
    )
    out = {r.run_id: r for r in M.maintenance_log(runs, outcomes).collect()}
    assert out[10].duration_s == 90 and out[10].operation == "Index Rebuilding"
    assert out[10].log_info.split("\r\n")[1:] == ["S1 -- 3 s", "S2 -- error 1205: deadlock"]
    assert out[11].log_info.split("\r\n")[1:] == ["Skipped: read_only"]


def _brute_rates(rows):
    """Per-second rates by the rule, directly: previous = the series' value at
    the server's immediately preceding collection time."""
    def trunc_div(a, b):
        q = abs(a) // abs(b)
        return q if (a >= 0) == (b > 0) else -q

    rows = set(rows)
    times = {}
    for s, t, c, v, ty in rows:
        times.setdefault(s, set()).add(t)
    out = set()
    for s, t, c, v, ty in rows:
        if ty != 272696576:
            continue
        earlier = sorted(x for x in times[s] if x < t)
        if not earlier:
            continue
        p = earlier[-1]
        prev = [pv for s2, t2, c2, pv, ty2 in rows if (s2, t2, c2, ty2) == (s, p, c, 272696576)]
        for pv in prev:
            el = int(t.timestamp() // 1) - int(p.timestamp() // 1)
            rate = None if el == 0 else trunc_div(v - pv, el)
            out.add((s, t, c, rate, None if rate is None else rate < 0))
    return out


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 2), st.integers(0, 40), st.sampled_from(["a", "b"]), st.integers(0, 2000),
                  st.sampled_from([272696576, 65792])),
        min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1], r[2]),
    )
)
def test_rates_match_the_rule(spark, rows):
    from fleetlens.operators import counters as C

    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # made-up readings; times are quarter seconds apart so same-second pairs occur
    data = [(s, t0 + dt.timedelta(milliseconds=250 * k), "o", c, None, v, ty) for s, k, c, v, ty in rows]
    df = spark.createDataFrame(data, schemas.COUNTER_SNAPSHOTS)
    got = {(r.server_id, r.collection_time.replace(tzinfo=dt.timezone.utc) if r.collection_time.tzinfo is None else r.collection_time,
            r.counter_name, r.cntr_value, r.is_reset) for r in C.counter_rates(df).collect()}
    expected = _brute_rates({(s, t, c, v, ty) for s, t, _, c, _, v, ty in data})
    got = {(s, t.astimezone(dt.timezone.utc), c, v, r) for s, t, c, v, r in got}
    assert got == expected
