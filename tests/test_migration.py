"""Statement shapes, used objects and server groups against plain computations."""

from __future__ import annotations

import datetime as dt
import random
import re

from fleetlens.operators import migration, workload
from fleetlens.operators.graph import smallest_linked

NOON = dt.datetime(2026, 3, 2, 12)


def shape(text):
    """Read the text once, character by character."""
    def is_word(c):
        return c.isascii() and c.isalnum() or c in "_@#$" or ord(c) > 127

    out, i = [], 0
    while i < len(text):
        start = i
        if text.startswith("--", i):
            while i < len(text) and text[i] not in "\r\n":
                i += 1
            out.append(" ")
        elif text.startswith("/*", i):
            end = text.find("*/", i + 2)
            i = len(text) if end < 0 else end + 2
            out.append(" ")
        elif text[i] == "'" or text[i] in "Nn" and text[i + 1 : i + 2] == "'":
            i = text.index("'", i) + 1
            while i < len(text):
                if text.startswith("''", i):
                    i += 2
                elif text[i] == "'":
                    break
                else:
                    i += 1
            i += 1
            out.append("?")
        elif is_word(text[i]):
            while i < len(text) and is_word(text[i]):
                i += 1
            word = text[start:i]
            out.append("?" if word[0] in "0123456789" else "".join(c.lower() if c.isascii() else c for c in word))
        else:
            out.append(text[i])
            i += 1
    return re.sub("[ \t\r\n]+", " ", "".join(out)).strip(" ;")


def test_shape_equals_a_reading_by_character(spark):
    rng = random.Random(5)
    pieces = ["'", "''", "N'", "n", "N", "--", "-", "/*", "*/", "/", "*", "\n", "\r\n", "\t", " ", ";", "12", "a1", "1a", "Ab", "É", "𝔘", "@p", "#t", "$", "(", ".", "="]
    texts = ["", ";", "'" + "''" * 50_000, "-- only"] + ["".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(3000)]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r.i: r.shape for r in frame.select("i", migration.statement_shape(frame.text).alias("shape")).collect()}
    assert [(t, found[i]) for i, t in enumerate(texts) if found[i] != shape(t)] == []


def test_objects_that_statements_name(spark):
    cases = {
        "SELECT count(*) FROM dbo.Orders o JOIN [Sales].[Order Lines] AS l ON o.id = l.id": {("dbo.orders", "read"), ("sales.order lines", "read")},
        "select * from (select count(*) from a) x": {("a", "read")},
        "DELETE TOP (50) FROM dbo.old WHERE x IN (SELECT x FROM b)": {("dbo.old", "write"), ("b", "read")},
        "delete from dbo.old": {("dbo.old", "write")},
        "UPDATE o SET x = 1 FROM dbo.orders AS o": {("dbo.orders", "write"), ("dbo.orders", "read")},
        "INSERT INTO t (a) SELECT a FROM s": {("t", "write"), ("s", "read")},
        "SELECT a INTO backup_t FROM s -- from nowhere": {("backup_t", "write"), ("s", "read")},
        "MERGE ops.c AS t USING #stage AS s ON t.id = s.id WHEN MATCHED THEN UPDATE SET t.q = s.q WHEN NOT MATCHED THEN INSERT VALUES (1)": {("ops.c", "write")},
        "WITH recent AS (SELECT * FROM dbo.log) SELECT * FROM recent": {("dbo.log", "read")},
        "EXEC @r = dbo.usp_load @batch = 1; EXECUTE usp_b": {("dbo.usp_load", "execute"), ("usp_b", "execute")},
        "SELECT * FROM sys.dm_exec_sql_text(@h) WHERE note = 'from secret'": set(),
        "TRUNCATE TABLE db..t": {("db..t", "write")},
        "": set(),
    }
    frame = spark.createDataFrame([(text,) for text in cases], "statement string")
    found = {text: set() for text in cases}
    for row in migration.used_objects(frame).collect():
        assert row.kind == ("procedure" if row.access == "execute" else "table")
        found[row.statement].add((row.object_name, row.access))
    assert found == cases


def groups(servers, logins, databases, min_logins):
    users = {s: {n for t, n in logins if t == s} for s in servers}
    names = set().union(*users.values())
    few = {n for n in names if 2 * sum(n in u for u in users.values()) <= len(servers)}
    copies = {s: {g for t, g in databases if t == s and g is not None} for s in servers}
    links = {s: {t for t in servers if t != s and (len(users[s] & users[t] & few) >= min_logins or copies[s] & copies[t])} for s in servers}
    result = {}
    for server in servers:
        reached, todo = {server}, [server]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo.extend(new)
        result[server] = (min(reached), len(reached), len(links[server]))
    return result


def test_groups_equal_a_search_from_every_server(spark):
    rng = random.Random(8)
    for min_logins in (1, 3):
        servers = rng.sample(range(1000), 60)
        common = [f"app{i}" for i in range(5)]
        logins = [(s, f"l{rng.randrange(70)}") for s in servers for _ in range(rng.randrange(9))]
        logins += [(s, name) for s in servers[:6] + [5000] for name in common] + [(s, "admin") for s in servers]
        databases = [(s, rng.choice([None, f"g{rng.randrange(60)}"])) for s in servers[20:40]] + [(5000, "g1")]
        found = migration.migration_groups(
            spark.createDataFrame([(s,) for s in servers], "server_id long"),
            spark.createDataFrame([(s, n, True) for s, n in logins * 2] + [(s, "x", False) for s in servers[:20]], "server_id long, login_name string, is_user_process boolean"),
            spark.createDataFrame(databases, "server_id long, group_database_id string"), min_logins,
        ).collect()
        assert {r.server_id: (r.group_id, r.group_servers, r.direct_links) for r in found} == groups(servers, logins, databases, min_logins)


def test_a_long_chain_is_one_group(spark):
    order = random.Random(1).sample(range(3000), 3000)
    links = [(a, b) for a, b in zip(order, order[1:])]
    frame = spark.createDataFrame(links + [(b, a) for a, b in links], "node long, other long")
    found = smallest_linked(frame).collect()
    assert len(found) == 3000 and {r.label for r in found} == {0}


def test_requests_count_once_in_episodes_of_several_days(spark):
    day = dt.timedelta(days=1)
    episodes = spark.createDataFrame([(1, None, NOON, NOON + 3 * day), (1, None, NOON + 5 * day, NOON + 5 * day)], "server_id long, instance_name string, start_time timestamp, end_time timestamp")
    rows = [(1, NOON + i * day, 60, 0, i * 86_400_000 + 86_400_000, 10 * i, i, i) for i in range(6)]
    rows += [(1, NOON + day, 61, 0, 1000, 0, 0, 0), (1, NOON + day, 99, 0, 1000, 7, 7, 7), (2, NOON + day, 60, 0, 1000, 7, 7, 7)]
    requests = spark.createDataFrame(rows, "server_id long, collection_time timestamp, session_id int, request_id int, total_elapsed_time long, reads long, logical_reads long, granted_query_memory long")
    sessions = spark.createDataFrame([(r[0], r[1], r[2], r[2] != 99, "p", None) for r in rows], "server_id long, collection_time timestamp, session_id int, is_user_process boolean, program_name string, login_name string")
    found = sorted(tuple(r)[2:] for r in workload.memory_pressure_causes(episodes, requests, sessions).collect())
    assert found == [
        (NOON, NOON + 3 * day, "p", None, 2, 400, 40, 40, 1.0),
        (NOON + 5 * day, NOON + 5 * day, "p", None, 1, 400, 40, 40, 1.0),
    ]
