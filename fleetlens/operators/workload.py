"""Summaries of session activity: costly statements, waits, blocking
incidents and impact, long requests, logins and client connections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import day_of, hour_start
from fleetlens.operators.activity import SNAP, SNAP_SESSION, blocking_chains, cut_statement, distinct_texts


def request_statements(requests: DataFrame, sql_texts: DataFrame) -> DataFrame:
    """Request rows (exact repeats once) with their current statement text."""
    stmt = F.when(F.col("text").isNull(), F.lit(None).cast("string")).otherwise(
        cut_statement("text", "statement_start_offset", "statement_end_offset")
    )
    return requests.dropDuplicates().join(distinct_texts(sql_texts), "sql_handle", "left").withColumn("statement_text", stmt).drop("text")


def top_statements_by_cpu(requests: DataFrame, sql_texts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` statements with the most CPU over all snapshots.

    Requests are first aggregated per (server, handle, offsets), a small key,
    so the batch texts (up to tens of kilobytes each) are joined and cut
    once per distinct statement position rather than per request row; only
    then are positions grouped by the statement exactly as cut. The top
    ``k`` is a ``TakeOrderedAndProject`` (per-partition top-k, then a final
    merge), and the rank is numbered over those ``k`` rows only.
    """
    position = ["server_id", "sql_handle", "statement_start_offset", "statement_end_offset"]
    per_position = (
        requests.dropDuplicates()
        .groupBy(*position)
        .agg(
            F.sum("cpu_time").alias("_cpu"),
            F.count(F.lit(1)).alias("_n"),
            F.max("total_elapsed_time").alias("_elapsed"),
        )
    )
    stmt = cut_statement("text", "statement_start_offset", "statement_end_offset")
    grouped = (
        per_position.join(distinct_texts(sql_texts), "sql_handle")
        .withColumn("statement_text", stmt)
        .groupBy("statement_text")
        .agg(
            F.sum("_cpu").alias("total_cpu_ms"),
            F.sum("_n").alias("observations"),
            F.count_distinct("server_id").alias("servers"),
            F.max("_elapsed").alias("max_elapsed_ms"),
        )
    )
    order = [F.desc("total_cpu_ms"), F.asc("statement_text")]
    top = grouped.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def wait_type_summary(waiting_tasks: DataFrame) -> DataFrame:
    """Hourly tasks, sessions and wait time per server and wait type."""
    return (
        waiting_tasks.dropDuplicates()
        .groupBy("server_id", hour_start("collection_time").alias("hour"), "wait_type")
        .agg(
            F.count(F.lit(1)).alias("tasks"),
            F.count_distinct("collection_time", "session_id").alias("sessions"),
            F.sum("wait_duration_ms").alias("total_wait_ms"),
            F.max("wait_duration_ms").alias("max_wait_ms"),
        )
    )


def wait_type_trend(waiting_tasks: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` longest wait types of each server and week against the week before.

    Weeks start on Monday (UTC). A type that the server did not wait on in the
    week before counts as 0 there, and as NULL if it recorded no waits at all.
    The windows run over one row per server, week and wait type.
    """
    totals = (
        waiting_tasks.dropDuplicates()
        .groupBy("server_id", F.trunc(day_of("collection_time"), "week").alias("week_start"), "wait_type")
        .agg(F.sum("wait_duration_ms").alias("total_wait_ms"))
    )
    order = F.unix_date("week_start")
    week_before = Window.partitionBy("server_id").orderBy(order).rangeBetween(-7, -7)
    type_before = Window.partitionBy("server_id", "wait_type").orderBy(order).rangeBetween(-7, -7)
    longest = Window.partitionBy("server_id", "week_start").orderBy(F.desc("total_wait_ms"), F.asc("wait_type"))
    previous = F.when(F.count(F.lit(1)).over(week_before) > 0, F.coalesce(F.sum("total_wait_ms").over(type_before), F.lit(0)))
    change = F.col("total_wait_ms") - F.col("previous_wait_ms")
    return (
        totals.withColumns({"previous_wait_ms": previous, "rank": F.row_number().over(longest)})
        .filter(F.col("rank") <= k)
        .select(
            "server_id", "week_start", "wait_type", "rank", "total_wait_ms", "previous_wait_ms", change.alias("change_ms"),
            F.try_divide((100 * change).cast("double"), F.col("previous_wait_ms").cast("double")).alias("change_pct"),
        )
    )


def _blocked_members(chains: DataFrame) -> DataFrame:
    return chains.filter(F.col("head_blocker").isNotNull() & (F.col("head_blocker") != F.col("session_id")))


def blocking_incidents(requests: DataFrame) -> DataFrame:
    """Blocking by one head seen in consecutive snapshots, merged into incidents.

    A server's snapshots are numbered in time order; a head's snapshots form
    an incident while their numbers are consecutive (gaps and islands).
    """
    chains = blocking_chains(requests)
    per_snap = _blocked_members(chains).groupBy("server_id", "collection_time", "head_blocker").agg(
        F.count(F.lit(1)).alias("_blocked")
    )
    snaps = requests.select(*SNAP).distinct().withColumn(
        "_i", F.row_number().over(Window.partitionBy("server_id").orderBy("collection_time"))
    )
    w = Window.partitionBy("server_id", "head_blocker").orderBy("collection_time")
    marked = per_snap.join(snaps, SNAP).withColumn("_island", F.col("_i") - F.row_number().over(w))
    return marked.groupBy("server_id", "head_blocker", "_island").agg(
        F.min("collection_time").alias("start_time"),
        F.max("collection_time").alias("end_time"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max("_blocked").alias("max_blocked"),
    ).drop("_island")


def head_blocker_impact(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per head blocker and snapshot: sessions blocked directly and in all,
    deepest chain, their elapsed time, the head's login and whether it runs
    a request."""
    req = requests.dropDuplicates()
    chains = blocking_chains(req)
    elapsed = req.groupBy(*SNAP_SESSION).agg(F.max("total_elapsed_time").alias("_elapsed"))
    members = _blocked_members(chains).join(elapsed, SNAP_SESSION, "left")
    impact = members.groupBy("server_id", "collection_time", "head_blocker").agg(
        F.count_if(F.col("blocking_session_id") == F.col("head_blocker")).alias("direct_blocked"),
        F.count(F.lit(1)).alias("total_blocked"),
        F.max("depth").alias("max_depth"),
        F.sum("_elapsed").alias("blocked_elapsed_ms"),
    )
    logins = sessions.dropDuplicates(SNAP_SESSION).select(
        *SNAP, F.col("session_id").alias("head_blocker"), F.col("login_name").alias("head_login")
    )
    running = req.select(*SNAP, F.col("session_id").alias("head_blocker")).distinct().withColumn("_has", F.lit(True))
    return (
        impact.join(logins, ["server_id", "collection_time", "head_blocker"], "left")
        .join(running, ["server_id", "collection_time", "head_blocker"], "left")
        .select(
            "server_id", "collection_time", "head_blocker", "direct_blocked", "total_blocked", "max_depth",
            "blocked_elapsed_ms", "head_login", F.coalesce("_has", F.lit(False)).alias("head_has_request"),
        )
    )


def blocking_by_program(requests: DataFrame, sessions: DataFrame, waiting_tasks: DataFrame) -> DataFrame:
    """Daily blocked sessions and their wait time by the program and login of the head blocker.

    A blocked session's wait is its longest blocked task in the snapshot, 0 if
    none was recorded. Heads without a session row count under NULL names.
    Sessions are first added up per head and snapshot, so each head meets its
    session row once.
    """
    blocked_task = F.coalesce(F.col("blocking_session_id") != 0, F.lit(False))
    waits = waiting_tasks.filter(blocked_task).groupBy(*SNAP_SESSION).agg(F.max("wait_duration_ms").alias("_wait"))
    heads = (
        _blocked_members(blocking_chains(requests))
        .join(waits, SNAP_SESSION, "left")
        .groupBy(*SNAP, "head_blocker")
        .agg(F.count(F.lit(1)).alias("_blocked"), F.sum(F.coalesce("_wait", F.lit(0))).alias("_wait"))
    )
    who = sessions.dropDuplicates(SNAP_SESSION).select(*SNAP, F.col("session_id").alias("head_blocker"), "program_name", "login_name")
    return (
        heads.join(who, [*SNAP, "head_blocker"], "left")
        .groupBy("server_id", day_of("collection_time").alias("day"), "program_name", "login_name")
        .agg(F.count(F.lit(1)).alias("head_blockers"), F.sum("_blocked").alias("blocked_sessions"), F.sum("_wait").alias("wait_ms"))
    )


def long_running_requests(requests: DataFrame, sessions: DataFrame, sql_texts: DataFrame, threshold_ms: int = 300000) -> DataFrame:
    """User requests running longer than ``threshold_ms``, with login, host and statement."""
    long = requests.filter((F.col("total_elapsed_time") > threshold_ms) & (F.col("session_id") > 50))
    who = sessions.dropDuplicates(SNAP_SESSION).select(*SNAP_SESSION, "login_name", "host_name")
    return (
        request_statements(long, sql_texts)
        .join(who, SNAP_SESSION, "left")
        .select(
            "server_id", "collection_time", "session_id", "request_id", "status", "command", "total_elapsed_time",
            "cpu_time", "login_name", "host_name", "statement_text",
        )
    )


def login_activity_daily(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Daily user sessions, hosts, programs, requests and CPU per login.

    Requests are counted per session snapshot before the join, so the join
    adds one row per session row rather than multiplying them.
    """
    users = sessions.dropDuplicates().filter(F.col("is_user_process"))
    per_session = requests.dropDuplicates().groupBy(*SNAP_SESSION).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("cpu_time").alias("_cpu")
    )
    return (
        users.join(per_session, SNAP_SESSION, "left")
        .groupBy("server_id", "login_name", day_of("collection_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("host_name").alias("hosts"),
            F.count_distinct("program_name").alias("programs"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("requests"),
            F.coalesce(F.sum("_cpu"), F.lit(0)).cast("long").alias("cpu_ms"),
        )
    )


def unencrypted_connections(connections: DataFrame, sessions: DataFrame) -> DataFrame:
    """Daily unencrypted connections per server, transport, scheme and login."""
    plain = connections.dropDuplicates().filter(F.upper(F.trim("encrypt_option")) == "FALSE")
    who = sessions.dropDuplicates(SNAP_SESSION).select(*SNAP_SESSION, "login_name")
    return (
        plain.join(who, SNAP_SESSION, "left")
        .groupBy("server_id", day_of("collection_time").alias("day"), "net_transport", "auth_scheme", "login_name")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("session_id", "connect_time").alias("distinct_connections"),
            F.count_distinct("client_net_address").alias("clients"),
        )
    )


def distinct_clients_approx(connections: DataFrame, sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate daily distinct client addresses, logins and programs per
    server (HyperLogLog++ sketches, merged across partitions)."""
    who = sessions.select(*SNAP_SESSION, "login_name", "program_name")
    return (
        connections.join(who, SNAP_SESSION)
        .groupBy("server_id", day_of("collection_time").alias("day"))
        .agg(
            F.approx_count_distinct("client_net_address", rsd).alias("clients"),
            F.approx_count_distinct("login_name", rsd).alias("logins"),
            F.approx_count_distinct("program_name", rsd).alias("programs"),
        )
    )


def memory_pressure_causes(episodes: DataFrame, requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Programs and logins whose requests ran during each memory-pressure episode, with their reads and memory.

    A request seen in several snapshots has one start; its latest row counts.
    Requests and episodes meet on the day their overlap begins, so a busy
    server is spread over as many groups as there are days.
    """
    users = sessions.filter("is_user_process").dropDuplicates(SNAP_SESSION).select(*SNAP_SESSION, "program_name", "login_name")
    started = F.date_trunc("second", F.timestamp_micros(F.unix_micros("collection_time") - 1000 * F.col("total_elapsed_time")))
    latest = F.struct("collection_time", "program_name", "login_name", "reads", "logical_reads", "granted_query_memory")
    ran = (
        requests.join(users, SNAP_SESSION)
        .groupBy("server_id", "session_id", "request_id", started.alias("_started"))
        .agg(F.max_by(latest, "collection_time").alias("_row"))
        .select("server_id", "_started", "_row.*")
    )

    def days(start: str, end: str) -> Column:
        return F.explode(F.sequence(day_of(start), day_of(end))).alias("_day")

    episode = ["server_id", "instance_name", "start_time", "end_time"]
    kb = F.sum("reads") * 8
    return (
        episodes.select(*episode, days("start_time", "end_time"))
        .join(ran.select("*", days("_started", "collection_time")), ["server_id", "_day"])
        .filter("_started <= end_time AND collection_time >= start_time")
        .filter(F.col("_day") == day_of(F.greatest("_started", "start_time")))
        .groupBy(*episode, "program_name", "login_name")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            kb.alias("reads_kb"),
            (F.sum("logical_reads") * 8).alias("logical_reads_kb"),
            (F.max("granted_query_memory") * 8).alias("max_granted_kb"),
        )
        .withColumn("reads_share", F.try_divide(
            F.col("reads_kb").cast("double"), F.sum("reads_kb").over(Window.partitionBy(*episode)).cast("double")
        ))
    )
