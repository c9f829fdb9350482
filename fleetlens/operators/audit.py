"""Server audit records: audited-group selection, failed logins, daily summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlens.functions import day_of

# The server audit specification's action groups.
AUDITED_GROUPS = [
    "DATABASE_CHANGE_GROUP",
    "DATABASE_OPERATION_GROUP",
    "DATABASE_OWNERSHIP_CHANGE_GROUP",
    "DATABASE_PRINCIPAL_CHANGE_GROUP",
    "DBCC_GROUP",
    "FAILED_DATABASE_AUTHENTICATION_GROUP",
    "FAILED_LOGIN_GROUP",
    "LOGIN_CHANGE_PASSWORD_GROUP",
    "SERVER_OPERATION_GROUP",
    "SERVER_PERMISSION_CHANGE_GROUP",
    "SERVER_PRINCIPAL_CHANGE_GROUP",
    "SERVER_PRINCIPAL_IMPERSONATION_GROUP",
    "SERVER_ROLE_MEMBER_CHANGE_GROUP",
    "TRACE_CHANGE_GROUP",
]

FAILED_LOGIN = "FAILED_LOGIN_GROUP"
SUCCESSFUL_LOGIN = "SUCCESSFUL_LOGIN_GROUP"
LOGOUT = "LOGOUT_GROUP"


def group_key(col: str = "action_group") -> Column:
    """Action group compared with surrounding blanks removed and case ignored."""
    return F.upper(F.trim(F.col(col)))


def filter_audit_events(events: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Records of the audited action groups, ``action_group`` in upper case.

    A plain filter and projection, so it works unchanged on a batch or a
    streaming DataFrame.
    """
    wanted = [g.upper() for g in (groups or AUDITED_GROUPS)]
    return events.filter(group_key().isin(wanted)).withColumn("action_group", F.upper(F.col("action_group")))


def failed_logins(events: DataFrame) -> DataFrame:
    return events.filter(group_key() == FAILED_LOGIN)


def failed_login_report(events: DataFrame) -> DataFrame:
    """Daily failed logins per server and principal with distinct clients and
    the first and last attempt."""
    return (
        failed_logins(events.dropDuplicates())
        .groupBy("server_id", "server_principal_name", day_of("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.count_distinct("client_ip").alias("distinct_clients"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def audit_summary_daily(events: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Daily records per server and action group, split into failed, with
    distinct principals and whether the group is audited."""
    wanted = [g.upper() for g in (groups or AUDITED_GROUPS)]
    return (
        events.dropDuplicates()
        .groupBy("server_id", day_of("event_time").alias("day"), group_key().alias("action_group"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(~F.col("succeeded")).alias("failed"),
            F.count_distinct("server_principal_name").alias("principals"),
        )
        .withColumn("audited", F.col("action_group").isin(wanted))
    )


def logins_after_failures(events: DataFrame, lookback_hours: int = 24, threshold: int = 10) -> DataFrame:
    """Successful logins with many failed ones of the same principal shortly before.

    Failures count for ``lookback_hours`` before the login, strictly earlier ones
    only. Records are grouped by principal and period of that length, and each
    failure also stands in the next period, so a principal under constant attack
    is spread over as many groups as there are periods.
    """
    seconds = lookback_hours * 3600
    period = F.floor(F.unix_seconds("event_time") / seconds)
    records = (
        events.filter(group_key().isin(SUCCESSFUL_LOGIN, FAILED_LOGIN))
        .dropDuplicates()
        .withColumn("_failed", group_key() == FAILED_LOGIN)
        .withColumn("_period", F.explode(F.when(F.col("_failed"), F.array(period, period + 1)).otherwise(F.array(period))))
    )

    def before(*key: str) -> WindowSpec:
        group = Window.partitionBy("server_id", "server_principal_name", "_period", *key)
        return group.orderBy(F.unix_micros("event_time")).rangeBetween(-seconds * 1_000_000, -1)

    return (
        records.withColumns({
            "failures": F.count_if("_failed").over(before()),
            "last_failure": F.max(F.when(F.col("_failed"), F.col("event_time"))).over(before()),
            "same_client": F.count_if("_failed").over(before("client_ip")) > 0,
        })
        .filter(~F.col("_failed") & (F.col("failures") >= threshold))
        .select(
            "server_id", "server_principal_name", "event_time", "sequence_number", "session_id", "client_ip", "failures",
            "last_failure", "same_client",
        )
    )


def audit_sessions(events: DataFrame) -> DataFrame:
    """What happened in each login session: who, from where, how long, which databases, which audited actions.

    Servers reuse session ids. A session begins with a login, or with the first
    record after a logout; records of one time belong together. So the latest login
    up to a record and the latest logout before it name the record's session.
    """
    records = events.dropDuplicates().withColumn("_group", group_key())
    time = F.unix_micros("event_time")
    order = Window.partitionBy("server_id", "session_id").orderBy(time)
    login, logout = F.col("_group") == SUCCESSFUL_LOGIN, F.col("_group") == LOGOUT
    who = F.min(F.when(login, F.struct("server_principal_name", "client_ip")))
    return (
        records.withColumns({
            "_login": F.max(F.when(login, time)).over(order.rangeBetween(Window.unboundedPreceding, 0)),
            "_logout": F.max(F.when(logout, time)).over(order.rangeBetween(Window.unboundedPreceding, -1)),
        })
        .groupBy("server_id", "session_id", "_login", "_logout")
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            who["server_principal_name"].alias("server_principal_name"),
            who["client_ip"].alias("client_ip"),
            (F.count_if(logout) > 0).alias("logged_out"),
            F.count(F.lit(1)).alias("records"),
            F.array_sort(F.collect_set(F.when(F.col("database_name") != "", F.col("database_name")))).alias("databases"),
            F.count_if(F.col("statement") != "").alias("statements"),
            F.count_if(F.col("_group").isin(AUDITED_GROUPS)).alias("audited_actions"),
            F.count_if(~F.col("succeeded")).alias("failed_actions"),
        )
        .drop("_login", "_logout")
    )


def audit_trail_check(events: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Signs of lost or altered records in each audit file: missing and reused numbers, times running backwards.

    Files are checked in blocks of ``block`` numbers, so a file of any size is
    spread over many tasks. What a block must know of the earlier ones, their last
    number and latest time, comes from one row per block.
    """
    file, part = ["server_id", "file_name"], F.floor(F.col("sequence_number") / block).alias("_block")
    earlier = Window.partitionBy(*file).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.groupBy(*file, part).agg(F.max("sequence_number").alias("_last"), F.max("event_time").alias("_latest"))
    blocks = blocks.select(*file, "_block", F.max("_last").over(earlier).alias("_last"), F.max("_latest").over(earlier).alias("_latest"))
    records = events.dropDuplicates().select("*", part).join(blocks, [*file, "_block"])

    number = F.col("sequence_number")
    order = Window.partitionBy(*file, "_block").orderBy("sequence_number")
    latest = F.greatest("_latest", F.max("event_time").over(order.rangeBetween(Window.unboundedPreceding, -1)))
    return (
        records.withColumns({
            "_missing": F.greatest(number - F.coalesce(F.lag(number).over(order), "_last") - 1, F.lit(0)),
            "_again": (F.lag(number).over(order) == number) & ~F.coalesce(F.lag(number, 2).over(order) == number, F.lit(False)),
            "_backwards": F.col("event_time") < latest,
        })
        .groupBy(*file)
        .agg(
            F.min(number).alias("first_sequence"),
            F.max(number).alias("last_sequence"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count(F.lit(1)).alias("records"),
            F.sum("_missing").alias("missing"),
            F.count_if(F.col("_missing") > 0).alias("gaps"),
            F.max("_missing").alias("longest_gap"),
            F.count_if("_again").alias("reused"),
            F.count_if("_backwards").alias("backwards"),
        )
    )
