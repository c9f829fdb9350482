"""Hand-worked cases: small inputs built here, with the expected results
worked out by reading what each report must compute."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import activity as A
from fleetlens.operators import counter_log as L
from fleetlens.operators import counters as C
from fleetlens.operators import governance as G
from fleetlens.operators import maintenance as M
from fleetlens.operators import storage as Z

T0 = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def snaps(spark, rows):
    """Counter rows: (server, seconds, object, counter, instance, value, type)."""
    data = [(s, at(t), o, c, i, v, ty) for s, t, o, c, i, v, ty in rows]
    return spark.createDataFrame(data, schemas.COUNTER_SNAPSHOTS)


def servers(spark, rows=((1, "h1", None, "15.0.1", "Enterprise Edition", "proactive"),)):
    return spark.createDataFrame([(*r, T0) for r in rows], schemas.SERVERS)


PR = "SQLServer:Buffer Manager"


def rates(spark, rows):
    out = C.counter_rates(snaps(spark, rows)).orderBy("collection_time").collect()
    return [(r.cntr_value, r.is_reset) for r in out]


def test_rate_simple(spark):
    assert rates(spark, [(1, 0, PR, "Page reads/sec", "", 1000, C.PER_SECOND), (1, 10, PR, "Page reads/sec", "", 1605, C.PER_SECOND)]) == [(60, False)]


def test_rate_reset_goes_negative(spark):
    assert rates(spark, [(1, 0, PR, "Page reads/sec", "", 1605, C.PER_SECOND), (1, 10, PR, "Page reads/sec", "", 100, C.PER_SECOND)]) == [(-150, True)]


def test_rate_counts_second_boundaries(spark):
    assert rates(spark, [(1, 0.9, PR, "Page reads/sec", "", 0, C.PER_SECOND), (1, 1.1, PR, "Page reads/sec", "", 7, C.PER_SECOND)]) == [(7, False)]


def test_rate_same_second_is_null(spark):
    assert rates(spark, [(1, 0.1, PR, "Page reads/sec", "", 0, C.PER_SECOND), (1, 0.6, PR, "Page reads/sec", "", 7, C.PER_SECOND)]) == [(None, None)]


def test_rate_needs_previous_collection(spark):
    rows = [
        (1, 0, PR, "Page reads/sec", "", 10, C.PER_SECOND),
        (1, 10, PR, "Total pages", "", 5, C.GAUGE),
        (1, 20, PR, "Page reads/sec", "", 30, C.PER_SECOND),
    ]
    assert rates(spark, rows) == []


def test_rate_null_instance_matches_only_null(spark):
    rows = [
        (1, 0, PR, "Page reads/sec", None, 10, C.PER_SECOND),
        (1, 0, PR, "Page reads/sec", "x", 1000, C.PER_SECOND),
        (1, 10, PR, "Page reads/sec", None, 110, C.PER_SECOND),
    ]
    assert rates(spark, rows) == [(10, False)]


def test_rate_names_trailing_blanks(spark):
    rows = [(1, 0, PR + "   ", "Page reads/sec  ", "", 10, C.PER_SECOND), (1, 10, PR, "Page reads/sec", "", 110, C.PER_SECOND)]
    out = C.counter_rates(snaps(spark, rows)).collect()
    assert [(r.object_name, r.counter_name, r.cntr_value) for r in out] == [(PR, "Page reads/sec", 10)]


def test_first_collection_emits_nothing(spark):
    rows = [(1, 0, PR, "Page life expectancy", "", 300, C.GAUGE), (1, 0, PR, "Page reads/sec", "", 1, C.PER_SECOND)]
    assert C.collect_counters(snaps(spark, rows), servers(spark)).count() == 0


def test_named_instance_prefix_and_case(spark):
    srv = servers(spark, ((1, "h1", None, "15.0", "Enterprise", "p"), (2, "h2", "HR01", "15.0", "Enterprise", "p")))
    rows = [
        (1, 0, "SQLSERVER:Buffer Manager   ", "page life expectancy", "", 1, C.GAUGE),
        (1, 0, "MSSQL$HR01:Buffer Manager", "Page life expectancy", "", 2, C.GAUGE),
        (2, 0, "MSSQL$hr01:Buffer Manager", "Page life expectancy", "", 3, C.GAUGE),
        (2, 0, "SQLServer:Buffer Manager", "Page life expectancy", "", 4, C.GAUGE),
        (3, 0, "SQLServer:Buffer Manager", "Page life expectancy", "", 5, C.GAUGE),
        (1, 0, "SQLServer:Buffer Manager", "Free pages", "", 6, C.GAUGE),
    ]
    out = sorted(r.cntr_value for r in C.select_counters(snaps(spark, rows), srv).collect())
    assert out == [1, 3]


def test_suspect_bounds(spark):
    rows = [
        (1, 10, PR, "Page life expectancy", "", 499, C.GAUGE),
        (1, 10, PR, "Page life expectancy", "b", 500, C.GAUGE),
        (1, 10, PR, "Page reads/sec", "", 150, C.GAUGE),
        (1, 10, PR, "Page reads/sec", "b", 151, C.GAUGE),
        (1, 10, "SQLServer:Memory Manager", "Memory Grants Pending", "", 0, C.GAUGE),
        (1, 10, "SQLServer:Memory Manager", "Memory Grants Pending", "b", 1, C.GAUGE),
    ]
    history = snaps(spark, rows).withColumn("is_reset", F.lit(None).cast("boolean"))
    assert sorted(r.cntr_value for r in C.counter_suspects(history).collect()) == [1, 151, 499]


def test_suspect_context_fan_out(spark):
    rows = [(1, 10, PR, "Page life expectancy", "", 100, C.GAUGE), (1, 10, PR, "Page reads/sec", "", 200, C.GAUGE)]
    rows += [(1, 10, PR, f"Other {i}", "", i, C.GAUGE) for i in range(3)]
    rows += [(1, 20, PR, "Page life expectancy", "", 100, C.GAUGE)]
    history = snaps(spark, rows).withColumn("is_reset", F.lit(None).cast("boolean"))
    ctx = C.suspect_context(history)
    assert ctx.filter(F.col("collection_time") == at(10)).count() == 10
    assert ctx.filter(F.col("collection_time") == at(20)).count() == 1


@pytest.mark.parametrize(
    "path,parts",
    [
        (r"\\h\Waits(Average (ms))\Lock waits", ("h", "Waits", "Average (ms)", "Lock waits", False)),
        (r"\\h\Memory\Total (KB)", ("h", "Memory", None, "Total (KB)", False)),
        (r"\\h\Memory", (None, None, None, None, True)),
        ("", (None, None, None, None, True)),
        (r"Memory\Available MBytes", (None, None, None, None, True)),
        (r"\\h\LogicalDisk(C:\Free Megabytes", ("h", "LogicalDisk(C:", None, "Free Megabytes", False)),
    ],
)
def test_path_split(spark, path, parts):
    df = spark.createDataFrame([(T0, path, "1")], schemas.COUNTER_LOG)
    r = L.split_counter_paths(df).first()
    assert (r.machine_name, r.object_name, r.instance_name, r.counter_name, r.is_malformed) == parts


def test_log_values_and_quarantine(spark):
    # made-up collector rows: a blank reading, a header line and a repeated row
    rows = [(T0, r"\\h\Memory\Pages/sec", " 12.5 "), (T0, r"\\h\Memory\Pages/sec", " 12.5 "),
            (T0, r"\\h\Memory\Free", " "), (T0, "(PDH-CSV 4.0)", "x")]
    good, bad = L.parse_counter_log(spark.createDataFrame(rows, schemas.COUNTER_LOG))
    assert sorted((r.counter_name, r.value) for r in good.collect()) == [("Free", None), ("Pages/sec", 12.5)]
    assert {r.machine_name for r in good.collect()} == {"H"}
    assert [r.path for r in bad.collect()] == ["(PDH-CSV 4.0)"]


def rollup_rows(spark, rows):
    cols = "machine_name string, aggregation_time timestamp, object_name string, counter_name string, " \
           "instance_name string, minimum_value double, maximum_value double, average_value double, sample_count long"
    return spark.createDataFrame(rows, cols)


def test_ratio_pairs_machines_only_with_themselves(spark):
    rows = []
    for m in ("A", "B"):
        rows.append((m, T0, "SQLServer:Access Methods", "Forwarded Records/sec", None, 1.0, 1.0, 10.0, 1))
        rows.append((m, T0, "SQLServer:SQL Statistics", "Batch Requests/sec", None, 1.0, 1.0, 5.0, 1))
    rows.append(("C", T0, "SQLServer:Access Methods", "Forwarded Records/sec", None, 1.0, 1.0, 1.0, 1))
    rows.append(("C", T0, "SQLServer:SQL Statistics", "Batch Requests/sec", None, 0.0, 0.0, 0.0, 1))
    out = L.counter_ratio(rollup_rows(spark, rows)).collect()
    assert [(r.machine_name, r.ratio) for r in out] == [("A", 2.0), ("B", 2.0), ("C", None)]


def test_summary_average_is_unweighted(spark):
    rows = [("A", T0, "o", "c", None, 10.0, 10.0, 10.0, 1), ("A", at(3600), "o", "c", None, 20.0, 20.0, 20.0, 9)]
    r = L.overall_summary(rollup_rows(spark, rows)).first()
    assert str(r.average_value) == "15.00"


def test_rollup_buckets_and_null_values(spark):
    samples = spark.createDataFrame(
        [("h", at(10), "o", "c", None, 1.0), ("H", at(20), "o", "c", None, 3.0), ("h", at(30), "o", "c", None, None),
         ("h", at(3600), "o", "c", None, None)],
        "machine_name string, sample_time timestamp, object_name string, counter_name string, instance_name string, value double",
    )
    out = L.rollup_counters(samples).collect()
    assert [(r.machine_name, r.minimum_value, r.maximum_value, r.average_value, r.sample_count) for r in out] == [("H", 1.0, 3.0, 2.0, 2)]


def file_rows(spark, rows):
    """(seconds, reads, writes, bytes_read, bytes_written, stall_read, stall_write)."""
    data = [(1, at(t), 5, 1, r, w, br, bw, sr, sw, 1048576 * 3, 1000, "D:\\data.mdf") for t, r, w, br, bw, sr, sw in rows]
    return spark.createDataFrame(data, schemas.FILE_STATS)


def empty_inventory(spark):
    return spark.createDataFrame([], schemas.SERVER_DATABASES)


def requests(spark, pairs, text_handle=None):
    data = [
        (1, T0, s, 0, "running", "SELECT", b, text_handle, None, 0, -1, 1000, 3, 1, 5, 2, 7)
        for s, b in pairs
    ]
    return spark.createDataFrame(data, schemas.REQUESTS)


def chains(spark, pairs):
    out = A.blocking_chains(requests(spark, pairs)).orderBy("session_id").collect()
    return [(r.block_chain, r.head_blocker, r.depth, r.is_cycle) for r in out]


def test_chain_simple(spark):
    assert chains(spark, [(51, 0), (52, 51), (53, 52)]) == [
        ("51==>0", None, 0, False), ("52==>51", 51, 1, False), ("53==>52==>51", 51, 2, False)]


def test_chain_self_and_missing_blocker(spark):
    assert chains(spark, [(54, 54), (55, 54), (56, 99)]) == [
        ("54==>54", 54, 1, False), ("55==>54", 54, 1, False), ("56==>99", 99, 1, False)]


def test_chain_cycle(spark):
    assert chains(spark, [(60, 61), (61, 60)]) == [("60==>61==>60", None, 2, True), ("61==>60==>61", None, 2, True)]


def test_chain_takes_largest_blocker_and_long_cycle(spark):
    out = chains(spark, [(70, 71), (70, 72), (72, 73), (73, 74), (74, 72)])
    assert out[0] == ("70==>72==>73==>74==>72", None, 4, True)


def statements(spark, text, start, end):
    texts = spark.createDataFrame([("0x1", text)], schemas.SQL_TEXTS)
    data = [(1, T0, 51, 0, "running", "SELECT", 0, "0x1", None, start, end, 1, 1, 1, 1, 1, 1)]
    req = spark.createDataFrame(data, schemas.REQUESTS)
    r = A.running_statements(req, texts).first()
    return r.statement_text, r.sql_query


def test_statement_cut(spark):
    assert statements(spark, "SELECT 1", 0, -1) == ("SELECT 1", "<sqlQuery>SELECT 1</sqlQuery>")
    assert statements(spark, "SELECT 1;SELECT 2", 18, -1)[0] == "SELECT 2"
    assert statements(spark, "SELECT 1;SELECT 2", None, None)[0] == "SELECT 1;SELECT 2"
    assert statements(spark, "SELECT a<b & c>d  ", 0, 0)[1] == "<sqlQuery>SELECT a&lt;b &amp; c&gt;d</sqlQuery>"
    assert statements(spark, "SELECT 1", 10, 4)[0] == ""


def test_statement_without_text(spark):
    req = requests(spark, [(51, 0)], text_handle="0xmissing")
    r = A.running_statements(req, spark.createDataFrame([], schemas.SQL_TEXTS)).first()
    assert (r.statement_text, r.sql_query) == (None, "<sqlQuery/>")


def test_wait_summary(spark):
    rows = [(1, T0, 51, 0, "LCK_M_S", 40, "page", None), (1, T0, 51, 1, "LCK_M_S", 40, None, None)]
    out = A.session_waits(spark.createDataFrame(rows, schemas.WAITING_TASKS)).orderBy("exec_context_id").collect()
    assert [r.waiting_summary for r in out] == ["LCK_M_S [ 40 ms ] page", None]


def test_activity_rows_multiply_by_waits(spark):
    sessions = spark.createDataFrame([(1, T0, 51, "host", "app", "login", True)], schemas.SESSIONS)
    conns = spark.createDataFrame([(1, T0, 51, T0, "TCP", "TSQL", "FALSE", "NTLM", "10.0.0.1", None)], schemas.CONNECTIONS)
    waits = spark.createDataFrame(
        [(1, T0, 51, 0, "LCK_M_S", 40, "page", None), (1, T0, 51, 1, "CXPACKET", 5, "x", None)], schemas.WAITING_TASKS
    )
    texts = spark.createDataFrame([], schemas.SQL_TEXTS)
    out = A.current_activity(sessions, requests(spark, [(51, 0)]), conns, waits, texts).collect()
    assert len(out) == 2 and {r.physical_reads_kb for r in out} == {24}
    assert {r.database_name for r in out} == {"--Skipped--"} and {r.fn_version for r in out} == {"2.2"}


def test_full_mode_drops_plans_without_dbid(spark):
    sessions = spark.createDataFrame([(1, T0, s, "h", "a", "l", True) for s in (51, 52, 53)], schemas.SESSIONS)
    conns = spark.createDataFrame([(1, T0, s, T0, "TCP", "TSQL", "FALSE", "NTLM", "x", None) for s in (51, 52, 53)], schemas.CONNECTIONS)
    data = [(1, T0, s, 0, "running", "SELECT", 0, None, p, 0, -1, 1, 1, 1, 1, 1, 1) for s, p in ((51, "p1"), (52, "p2"), (53, "p3"))]
    req = spark.createDataFrame(data, schemas.REQUESTS)
    plans = spark.createDataFrame([("p1", "<a/>"), ("p2", "<b/>"), ("p3", "<c/>")], "plan_handle string, query_plan string")
    attrs = spark.createDataFrame([("p2", "set_options", "1"), ("p3", "dbid", "5")], "plan_handle string, attribute string, value string")
    inv = spark.createDataFrame([(1, T0, 5, "sales", "ONLINE", False, None, None, None, False, "FULL", T0)], schemas.SERVER_DATABASES)
    waits = spark.createDataFrame([], schemas.WAITING_TASKS)
    out = A.current_activity(sessions, req, conns, waits, spark.createDataFrame([], schemas.SQL_TEXTS), full=True,
                             query_plans=plans, plan_attributes=attrs, server_databases=inv).collect()
    assert sorted((r.session_id, r.database_name) for r in out) == [(51, None), (53, "sales")]


def index_rows(spark, rows):
    """(object, index, partition, used, reserved, frag, pages, scans, seeks, scans_u, lookups, updates, estimate)."""
    data = [
        (1, T0, 5, "db", "dbo", o, f"t{o}", i, f"ix{i}", "NONCLUSTERED", p, 0, "IN_ROW_DATA", fr, pg, u, rv, sc,
         s1, s2, s3, s4, True, "NONE", est, [])
        for o, i, p, u, rv, fr, pg, sc, s1, s2, s3, s4, est in rows
    ]
    return spark.createDataFrame(data, schemas.INDEX_STATS)


def test_largest_sums_before_dividing(spark):
    rows = [(1, 1, 1, 100, 100, 1.0, 1, 1, 1, 1, 1, 1, None), (1, 1, 2, 100, 100, 1.0, 1, 1, 1, 1, 1, 1, None)]
    r = Z.largest_indexes(index_rows(spark, rows)).first()
    assert (r.used_mb, r.reserved_mb, r.rank) == (1, 1, 1)


def test_compression_ratio_and_usage(spark):
    def est(c, r):
        return ("PAGE", c, r, c, r)

    rows = [
        (1, 1, 1, 10, 10, 1.0, 1, 1, 10, 5, 9, 4, est(200, 50)),
        (2, 1, 1, 10, 10, 1.0, 1, 1, 10, 5, 9, 0, est(0, 0)),
        (3, 1, 1, 10, 10, 1.0, 1, 1, None, None, None, None, est(-1, -1)),
    ]
    out = Z.compression_report(index_rows(spark, rows)).orderBy("object_id").collect()
    assert [str(r.compression_ratio) if r.compression_ratio is not None else None for r in out] == ["25.0000", None, None]
    assert [r.read_to_write_percentage for r in out] == [600, 100, None]
    assert [r.estimate_failed for r in out] == [False, False, True]


def test_candidate_floors_and_actions(spark):
    rows = [
        (1, 1, 1, 1, 1, 50.0, 999, 1000, 0, 0, 0, 0, None),
        (2, 1, 1, 1, 1, 50.0, 1000, 999, 0, 0, 0, 0, None),
        (3, 1, 1, 1, 1, 5.0, 1000, 1000, 0, 0, 0, 0, None),
        (4, 1, 1, 1, 1, 5.1, 1000, 1000, 0, 0, 0, 0, None),
        (5, 1, 1, 1, 1, 30.0, 1000, 1000, 0, 0, 0, 0, None),
        (6, 1, 1, 1, 1, 30.1, 1000, 1000, 0, 0, 0, 0, None),
        (6, 1, 2, 1, 1, None, 1000, 1000, 0, 0, 0, 0, None),
    ]
    stats = index_rows(spark, rows)
    cands = M.index_candidates(stats)
    assert sorted(r.object_id for r in cands.collect()) == [3, 4, 5, 6]
    inv = spark.createDataFrame([(1, T0, 5, "db", "ONLINE", False, None, None, None, False, "FULL", T0)], schemas.SERVER_DATABASES)
    acts = M.index_actions(cands, inv, servers(spark), M.large_object_tables(stats)).orderBy("object_id").collect()
    assert [(r.object_id, r.action, r.partition_number) for r in acts] == [(3, "none", 1), (4, "reorganize", 1), (5, "reorganize", 1), (6, "rebuild", 1)]
    assert (acts[3].online, acts[3].maxdop, acts[3].toggle_page_locks) == (True, 8, False)


def test_statement_text_escapes_brackets(spark):
    acts = spark.createDataFrame(
        [(1, T0, 5, 1, 1, "dbo", "t]x", "ix", 1, 50.0, None, "rebuild", True, 8, True),
         (1, T0, 5, 2, 1, "dbo", "t", "ix", 1, 10.0, None, "reorganize", None, None, True)],
        "server_id long, collection_time timestamp, database_id int, object_id int, index_id int, schema_name string, "
        "table_name string, index_name string, partition_number int, avg_fragmentation_in_percent double, "
        "skip_reason string, action string, online boolean, maxdop int, toggle_page_locks boolean",
    )
    out = M.maintenance_statements(acts).orderBy("seq").collect()
    x = "ALTER INDEX [ix] ON [dbo].[t]]x]"
    assert out[0].statement == f"{x} set (ALLOW_PAGE_LOCKS=ON);{x} REBUILD WITH (ONLINE = ON,MAXDOP=8,SORT_IN_TEMPDB=OFF);{x} set (ALLOW_PAGE_LOCKS=OFF);"
    y = "ALTER INDEX [ix] ON [dbo].[t]"
    assert out[1].statement == f"{y} set (ALLOW_PAGE_LOCKS=ON); {y} REORGANIZE; {y} set (ALLOW_PAGE_LOCKS=OFF);"


def test_permissions_union_over_roles(spark):
    roles = spark.createDataFrame(
        [("A", ["x/*"], ["x/write"]), ("B", ["x/write"], [])],
        "name string, actions array<string>, not_actions array<string>",
    )
    ops = spark.createDataFrame([("x/read",), ("x/write",), ("y/read",)], "operation string")
    assign = spark.createDataFrame([("p1", "A", "s"), ("p2", "A", "s"), ("p2", "B", "s")], "principal string, role string, scope string")
    out = {(r.principal, r.operation) for r in G.effective_permissions(assign, roles, ops).collect()}
    assert out == {("p1", "x/read"), ("p2", "x/read"), ("p2", "x/write")}


def test_notebook_scrub_keeps_unknown_fields(spark):
    # made-up notebook document for the test
    doc = {"id": "n", "type": "t", "etag": "e", "custom": {"keep": True},
           "properties": {"metadata": {"saveOutput": True, "synapse_widget": {"state": {"a": 1}, "version": "1"}},
                          "cells": [{"id": "c1", "outputs": [1], "source": ["x"]}]}}
    df = spark.createDataFrame([("n", json.dumps(doc))], "name string, document string")
    once = G.scrub_notebooks(df)
    got = json.loads(once.first().document)
    assert "id" not in got and got["custom"] == {"keep": True}
    assert got["properties"]["metadata"]["saveOutput"] is False
    assert got["properties"]["metadata"]["synapse_widget"] == {"state": {}, "version": "1"}
    assert got["properties"]["cells"] == [{"id": "c1", "outputs": [], "source": ["x"]}]
    assert G.scrub_notebooks(once).first().document == once.first().document


def test_wide_csv_counter_log(spark, tmp_path):
    from fleetlens.sources.counter_log import read_counter_log

    # made-up collector export: a time column, two counter paths, one blank reading
    header = '"(PDH-CSV 4.0) (Coordinated Universal Time)(0)",' + r'"\\H1\Memory\Available MBytes","\\H1\PhysicalDisk(0 C:)\Avg. Disk sec/Read"'
    (tmp_path / "log.csv").write_text(header + "\n" + '"03/02/2026 00:00:10.123","2048"," "' + "\n")
    rows = read_counter_log(spark, str(tmp_path / "log.csv")).collect()
    assert sorted((r.path, r.value) for r in rows) == [
        (r"\\H1\Memory\Available MBytes", "2048"), (r"\\H1\PhysicalDisk(0 C:)\Avg. Disk sec/Read", " ")]
    good, _ = L.parse_counter_log(spark.createDataFrame(rows))
    assert sorted(r.value for r in good.collect() if r.value is not None) == [2048.0]
