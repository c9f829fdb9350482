"""Sessions, running statements, waits and blocking chains.

All inputs are activity snapshots carrying (server_id, collection_time); every
join, group and chain below stays inside one snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import xml_escape

SNAP = ["server_id", "collection_time"]
SNAP_SESSION = ["server_id", "collection_time", "session_id"]

CHAIN_COLUMNS = [
    "server_id", "collection_time", "session_id", "blocking_session_id", "block_chain",
    "head_blocker", "depth", "is_cycle",
]

ACTIVITY_COLUMNS = [
    "server_id", "collection_time", "session_id", "status", "command", "waiting_summary", "database_name",
    "sql_query", "cursor_query", "wait_duration_ms", "blocking_session_id", "block_chain", "elapsed_time_ms",
    "physical_reads_kb", "logical_writes_kb", "logical_reads_kb", "granted_query_memory_kb", "cpu_time_ms",
    "host_name", "program_name", "query_plan", "fn_version",
]

REPORT_VERSION = "2.2"


def distinct_texts(sql_texts: DataFrame) -> DataFrame:
    """One row per handle (a handle repeated in the export always has one text)."""
    return sql_texts.select("sql_handle", "text").dropDuplicates(["sql_handle"])


def who_is_connected(connections: DataFrame, sessions: DataFrame, sql_texts: DataFrame) -> DataFrame:
    """User connections with transport, encryption, authentication, address,
    program, login and the last SQL text sent. A connection whose last handle
    has no text drops out (inner join), as does one of a system session."""
    users = sessions.dropDuplicates().filter(F.col("is_user_process")).select(*SNAP_SESSION, "program_name", "login_name")
    texts = distinct_texts(sql_texts).withColumnRenamed("sql_handle", "most_recent_sql_handle")
    return (
        connections.dropDuplicates()
        .join(users, SNAP_SESSION)
        .join(texts, "most_recent_sql_handle")
        .select(
            "server_id", "collection_time", "session_id", "connect_time", "net_transport", "protocol_type",
            "encrypt_option", "auth_scheme", "client_net_address", "program_name", "login_name", "text",
        )
    )


def wait_summary(wait_type: Column, duration: Column, resource: Column) -> Column:
    """``<type> [ <n> ms ] <resource>``; NULL when any part is NULL."""
    return F.concat(wait_type, F.lit(" [ "), duration.cast("string"), F.lit(" ms ] "), resource)


def session_waits(waiting_tasks: DataFrame) -> DataFrame:
    return waiting_tasks.dropDuplicates().select(
        "server_id", "collection_time", "session_id", "exec_context_id", "wait_type",
        wait_summary(F.col("wait_type"), F.col("wait_duration_ms"), F.col("resource_description")).alias(
            "waiting_summary"
        ),
    )


def _statement_sql(text: str, start: str, end: str, as_written: bool = False) -> str:
    s = f"(coalesce({start}, 0) div 2)"
    e = (
        f"(CASE WHEN {end} IS NULL OR {end} IN (0, -1) THEN length(rtrim({text})) ELSE {end} div 2 END)"
    )
    if as_written:
        # the legacy cut subtracts 1, not 0, for a statement at offset 0
        length = f"({e} - (CASE WHEN {start} IS NULL OR {start} = 0 THEN 1 ELSE {start} div 2 END))"
        return f"(CASE WHEN {length} <= 0 THEN '' ELSE substring({text}, {s} + 1, {length}) END)"
    return f"(CASE WHEN {e} - {s} <= 0 THEN '' ELSE substring({text}, {s} + 1, {e} - {s}) END)"


def cut_statement(text: str, start: str, end: str, as_written: bool = False) -> Column:
    """Column form of the statement cut (see ``running_statements``)."""
    return F.expr(_statement_sql(text, start, end, as_written))


def xml_element(tag: str, body: Column) -> Column:
    """``<tag>escaped body</tag>``, or ``<tag/>`` when the body is NULL."""
    return F.when(body.isNull(), F.lit(f"<{tag}/>")).otherwise(
        F.concat(F.lit(f"<{tag}>"), xml_escape(body), F.lit(f"</{tag}>"))
    )


def running_statements(requests: DataFrame, sql_texts: DataFrame, tag: str = "sqlQuery", as_written: bool = False) -> DataFrame:
    """Each request's current statement and its XML element.

    Offsets count two bytes per character: S = start div 2 (NULL as 0); E is
    the text length without trailing blanks when the end offset is 0, -1 or
    NULL, else end div 2; the statement is the E - S characters from S + 1,
    or '' when that is not positive. Characters are code points, so offsets
    drift after characters beyond the Basic Multilingual Plane. A request
    without text gets a NULL statement and an empty element.
    ``as_written=True`` loses one more character for a statement at offset
    0, matching legacy reports.
    """
    texts = distinct_texts(sql_texts)
    stmt = F.when(F.col("text").isNull(), F.lit(None).cast("string")).otherwise(
        cut_statement("text", "statement_start_offset", "statement_end_offset", as_written)
    )
    return (
        requests.dropDuplicates()
        .join(texts, "sql_handle", "left")
        .select("server_id", "collection_time", "session_id", "request_id", stmt.alias("statement_text"))
        .withColumn("sql_query", xml_element(tag, F.col("statement_text")))
    )


def session_blockers(requests: DataFrame) -> DataFrame:
    """(snapshot, session_id, blocker): with several requests, the largest blocker."""
    return (
        requests.select(*SNAP_SESSION, "blocking_session_id")
        .groupBy(*SNAP_SESSION)
        .agg(F.max("blocking_session_id").alias("blocker"))
    )


# Doubles the paths in map ``m`` from session to the ids that follow it: each one goes on with the path of its last id.
_DOUBLE = """aggregate(sequence(1, cast(ceil(log2(size(m) + 1)) AS int)), m, (paths, i) ->
    transform_values(paths, (session, ids) ->
      concat(ids, coalesce(try_element_at(paths, element_at(ids, -1)), cast(array() AS array<int>)))))"""


def blocking_chains(requests: DataFrame) -> DataFrame:
    """Follow each blocked session to its head blocker, per snapshot.

    The chain lists the session, then its blocker unconditionally, then keeps
    following blockers of sessions that have a request and are blocked by
    neither 0 nor themselves, stopping after the first repeated id
    (``is_cycle``). ``head_blocker`` is the last id (NULL when unblocked or
    in a cycle) and ``depth`` the number of hops (0 when unblocked).

    Plan: sessions that nobody or only they themselves block pass straight
    through. The others of a snapshot are gathered in a map from session to
    blocker; session ids are 16-bit on the server, so it holds at most 32,767.
    Its paths double with every round, so even the longest chain takes 15. A
    path that runs into a cycle goes round until the last round, and is
    then cut after the first id that repeats.
    """
    edges = session_blockers(requests.dropDuplicates())
    blocked = (F.col("blocker") != 0) & (F.col("blocker") != F.col("session_id"))
    direct = edges.filter(~blocked).select(*SNAP, "session_id", F.array("session_id", "blocker").alias("chain"), F.lit(False).alias("is_cycle"))
    entries = F.collect_list(F.struct("session_id", F.array("blocker")))
    paths = edges.filter(blocked).groupBy(*SNAP).agg(F.map_from_entries(entries).alias("m")).select(*SNAP, F.explode(F.expr(_DOUBLE)).alias("session_id", "ids"))
    whole = paths.select(*SNAP, "session_id", F.concat(F.array("session_id"), "ids").alias("whole")).withColumn("once", F.array_distinct("whole"))
    followed = whole.select(*SNAP, "session_id", F.expr("slice(whole, 1, size(once) + 1)").alias("chain"), (F.size("once") < F.size("whole")).alias("is_cycle"))
    blocker, last = F.element_at("chain", 2), F.element_at("chain", -1)
    return direct.unionByName(followed).select(
        "server_id", "collection_time", "session_id",
        blocker.alias("blocking_session_id"),
        F.array_join(F.transform("chain", lambda x: x.cast("string")), "==>").alias("block_chain"),
        F.when((blocker != 0) & ~F.col("is_cycle"), last).alias("head_blocker"),
        F.when(blocker == 0, 0).otherwise(F.size("chain") - 1).alias("depth"),
        "is_cycle",
    )


def cursor_statements(requests: DataFrame, cursors: DataFrame, sql_texts: DataFrame) -> DataFrame:
    """One open cursor statement per session that has a request.

    With several cursors the highest ``cursor_id`` wins. The statement is
    cut from the cursor's batch like a request's and wrapped as a
    ``CursorQuery`` element followed by the cursor's properties and dormant
    time; a missing text gives an empty element.
    """
    active = requests.select(*SNAP_SESSION).distinct()
    newest = cursors.dropDuplicates().groupBy(*SNAP_SESSION).agg(
        F.max_by(F.struct("*"), "cursor_id").alias("c")
    ).select(*SNAP_SESSION, "c.cursor_id", "c.sql_handle", "c.statement_start_offset", "c.statement_end_offset", "c.properties", "c.dormant_duration")
    texts = distinct_texts(sql_texts)
    stmt = F.when(F.col("text").isNull(), F.lit(None).cast("string")).otherwise(
        cut_statement("text", "statement_start_offset", "statement_end_offset")
    )
    return (
        newest.join(active, SNAP_SESSION)
        .join(texts, "sql_handle", "left")
        .select(
            *SNAP_SESSION, "cursor_id", stmt.alias("statement_text"), "properties", "dormant_duration",
        )
        .withColumn(
            "cursor_query",
            F.concat(
                xml_element("CursorQuery", F.col("statement_text")),
                F.lit(" "), F.coalesce(F.col("properties"), F.lit("")),
                F.lit(" dormant "), F.coalesce(F.col("dormant_duration").cast("string"), F.lit("")), F.lit(" ms"),
            ),
        )
    )


def current_activity(
    sessions: DataFrame,
    requests: DataFrame,
    connections: DataFrame,
    waiting_tasks: DataFrame,
    sql_texts: DataFrame,
    exclude_session: int | None = None,
    full: bool = False,
    query_plans: DataFrame | None = None,
    plan_attributes: DataFrame | None = None,
    server_databases: DataFrame | None = None,
    cursors: DataFrame | None = None,
) -> DataFrame:
    """The activity report: one row per session x request x connection x wait.

    Sessions, requests and connections are inner-joined on the snapshot and
    session; waiting tasks, statements, chains and cursors are left-joined,
    so rows multiply by requests, connections and waiting tasks of a session
    exactly as the live report does. Reads, writes, logical reads and
    granted memory are 8 KB pages, reported in KB.

    Light mode reports ``--Skipped--`` for the database and a skipped plan.
    Full mode adds each request's plan and the database its ``dbid`` plan
    attribute names; a plan that has attributes but no ``dbid`` drops its
    row, since the attribute test is applied after the join.
    """
    req = requests.dropDuplicates()
    if exclude_session is not None:
        req = req.filter(F.col("session_id") != exclude_session)
    texts = distinct_texts(sql_texts)
    stmt = F.when(F.col("text").isNull(), F.lit(None).cast("string")).otherwise(
        cut_statement("text", "statement_start_offset", "statement_end_offset")
    )
    tag = "SQLQuery" if full else "sqlQuery"
    req = req.join(texts, "sql_handle", "left").withColumn("sql_query", xml_element(tag, stmt))
    chains = blocking_chains(requests).select(*SNAP_SESSION, "block_chain")
    waits = waiting_tasks.dropDuplicates().select(*SNAP_SESSION, "wait_type", "wait_duration_ms", "resource_description")
    base = (
        sessions.dropDuplicates()
        .join(req, SNAP_SESSION)
        .join(connections.dropDuplicates().select(*SNAP_SESSION), SNAP_SESSION)
        .join(waits, SNAP_SESSION, "left")
        .join(chains, SNAP_SESSION, "left")
    )
    if cursors is not None:
        cq = cursor_statements(requests, cursors, sql_texts).select(*SNAP_SESSION, "cursor_query")
        base = base.join(cq, SNAP_SESSION, "left")
    else:
        base = base.withColumn("cursor_query", F.lit(None).cast("string"))
    if full:
        plans = query_plans.select("plan_handle", "query_plan").dropDuplicates(["plan_handle"])
        attrs = plan_attributes.select("plan_handle", "attribute", "value").dropDuplicates()
        names = server_databases.select(
            "server_id", F.col("database_id").alias("_dbid"), F.col("name").alias("database_name")
        ).dropDuplicates(["server_id", "_dbid"])
        base = (
            base.join(plans, "plan_handle", "left")
            .join(attrs, "plan_handle", "left")
            .filter((F.col("attribute") == "dbid") | F.col("attribute").isNull())
            .withColumn("_dbid", F.when(F.col("attribute") == "dbid", F.col("value").try_cast("int")))
            .join(names, ["server_id", "_dbid"], "left")
        )
    else:
        base = base.withColumn("database_name", F.lit("--Skipped--")).withColumn(
            "query_plan", F.lit("<Queryplan>skipped</Queryplan>")
        )
    return base.select(
        "server_id", "collection_time", "session_id", "status", "command",
        wait_summary(F.col("wait_type"), F.col("wait_duration_ms"), F.col("resource_description")).alias(
            "waiting_summary"
        ),
        "database_name", "sql_query", "cursor_query", "wait_duration_ms", "blocking_session_id", "block_chain",
        F.col("total_elapsed_time").alias("elapsed_time_ms"),
        (F.col("reads") * 8).alias("physical_reads_kb"),
        (F.col("writes") * 8).alias("logical_writes_kb"),
        (F.col("logical_reads") * 8).alias("logical_reads_kb"),
        (F.col("granted_query_memory") * 8).alias("granted_query_memory_kb"),
        F.col("cpu_time").alias("cpu_time_ms"),
        "host_name", "program_name", "query_plan",
        F.lit(REPORT_VERSION).alias("fn_version"),
    )
