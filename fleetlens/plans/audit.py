"""Audit reports over ``audit_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import audit as G
from fleetlens.sources.tables import table


def failed_login_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.failed_login_report(table(spark, tables_dir, "audit_events"))


def audit_summary_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.audit_summary_daily(table(spark, tables_dir, "audit_events"))


def logins_after_failures(spark: SparkSession, tables_dir: str, lookback_hours: int = 24, threshold: int = 10) -> DataFrame:
    return G.logins_after_failures(table(spark, tables_dir, "audit_events"), lookback_hours, threshold)


def audit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.audit_sessions(table(spark, tables_dir, "audit_events"))


def audit_trail_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.audit_trail_check(table(spark, tables_dir, "audit_events"))


# Reference SQL (DuckDB dialect).

LOGINS_AFTER_FAILURES_SQL = """
WITH a AS (SELECT DISTINCT * FROM audit_events),
l AS (SELECT *, row_number() OVER () AS login FROM a WHERE upper(trim(action_group)) = 'SUCCESSFUL_LOGIN_GROUP'),
f AS (SELECT * FROM a WHERE upper(trim(action_group)) = 'FAILED_LOGIN_GROUP')
SELECT any_value(l.server_id) AS server_id, any_value(l.server_principal_name) AS server_principal_name,
       any_value(l.event_time) AS event_time, any_value(l.sequence_number) AS sequence_number,
       any_value(l.session_id) AS session_id, any_value(l.client_ip) AS client_ip,
       count(*) AS failures, max(f.event_time) AS last_failure, bool_or(f.client_ip = l.client_ip) AS same_client
FROM l JOIN f ON f.server_id = l.server_id AND f.server_principal_name = l.server_principal_name
     AND f.event_time < l.event_time AND f.event_time >= l.event_time - INTERVAL 24 HOUR
GROUP BY l.login HAVING count(*) >= 10
"""

AUDITED_GROUPS_SQL = ", ".join(f"'{g}'" for g in G.AUDITED_GROUPS)

FAILED_LOGIN_REPORT_SQL = """
SELECT server_id, server_principal_name, CAST(event_time AS DATE) AS day, count(*) AS failures,
       count(DISTINCT client_ip) AS distinct_clients, min(event_time) AS first_time, max(event_time) AS last_time
FROM (SELECT DISTINCT * FROM audit_events) a
WHERE upper(trim(action_group)) = 'FAILED_LOGIN_GROUP'
GROUP BY ALL
"""

AUDIT_SUMMARY_DAILY_SQL = f"""
SELECT server_id, CAST(event_time AS DATE) AS day, upper(trim(action_group)) AS action_group, count(*) AS records,
       count(*) FILTER (WHERE NOT succeeded) AS failed, count(DISTINCT server_principal_name) AS principals,
       upper(trim(action_group)) IN ({AUDITED_GROUPS_SQL}) AS audited
FROM (SELECT DISTINCT * FROM audit_events) a
GROUP BY ALL
"""

AUDIT_SESSIONS_SQL = f"""
WITH a AS (SELECT DISTINCT * REPLACE (upper(trim(action_group)) AS action_group), action_group AS written FROM audit_events),
times AS (SELECT server_id, session_id, event_time, bool_or(action_group = 'SUCCESSFUL_LOGIN_GROUP') AS login,
                 bool_or(action_group = 'LOGOUT_GROUP') AS logout FROM a GROUP BY ALL),
begins AS (SELECT *, login OR coalesce(lag(logout) OVER (PARTITION BY server_id, session_id ORDER BY event_time), true) AS new FROM times),
numbered AS (SELECT *, sum(new::INT) OVER (PARTITION BY server_id, session_id ORDER BY event_time) AS number FROM begins)
SELECT server_id, session_id, min(event_time) AS start_time, max(event_time) AS end_time,
       min(struct_pack(p := server_principal_name, c := client_ip)) FILTER (WHERE action_group = 'SUCCESSFUL_LOGIN_GROUP').p AS server_principal_name,
       min(struct_pack(p := server_principal_name, c := client_ip)) FILTER (WHERE action_group = 'SUCCESSFUL_LOGIN_GROUP').c AS client_ip,
       bool_or(action_group = 'LOGOUT_GROUP') AS logged_out, count(*) AS records,
       coalesce(list_sort(list(DISTINCT database_name) FILTER (WHERE database_name <> '')), []) AS databases,
       count(*) FILTER (WHERE statement <> '') AS statements,
       count(*) FILTER (WHERE action_group IN ({AUDITED_GROUPS_SQL})) AS audited_actions,
       count(*) FILTER (WHERE NOT succeeded) AS failed_actions
FROM a JOIN numbered USING (server_id, session_id, event_time)
GROUP BY server_id, session_id, number
"""

AUDIT_TRAIL_CHECK_SQL = """
WITH a AS (SELECT DISTINCT * FROM audit_events),
numbers AS (SELECT server_id, file_name, sequence_number AS s, count(*) AS n, max(event_time) AS t FROM a GROUP BY ALL),
steps AS (SELECT *, coalesce(s - lag(s) OVER w - 1, 0) AS missing,
                 max(t) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
          FROM numbers WINDOW w AS (PARTITION BY server_id, file_name ORDER BY s)),
late AS (SELECT a.server_id, a.file_name, count(*) AS backwards FROM a
         JOIN steps p ON p.server_id = a.server_id AND p.file_name = a.file_name AND p.s = a.sequence_number
         WHERE a.event_time < p.latest GROUP BY ALL),
times AS (SELECT server_id, file_name, min(event_time) AS first_time, max(event_time) AS last_time FROM a GROUP BY ALL)
SELECT server_id, file_name, min(s) AS first_sequence, max(s) AS last_sequence, any_value(first_time) AS first_time,
       any_value(last_time) AS last_time, CAST(sum(n) AS BIGINT) AS records, CAST(sum(missing) AS BIGINT) AS missing,
       count(*) FILTER (WHERE missing > 0) AS gaps, max(missing) AS longest_gap, count(*) FILTER (WHERE n > 1) AS reused,
       coalesce(any_value(backwards), 0) AS backwards
FROM steps JOIN times USING (server_id, file_name) LEFT JOIN late USING (server_id, file_name)
GROUP BY server_id, file_name
"""
