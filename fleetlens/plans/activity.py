"""Session and request reports over the activity snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import activity as A
from fleetlens.sources.tables import table


def who_is_connected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.who_is_connected(
        table(spark, tables_dir, "connections"), table(spark, tables_dir, "sessions"), table(spark, tables_dir, "sql_texts")
    )


def blocking_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.blocking_chains(table(spark, tables_dir, "requests"))


def running_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.running_statements(table(spark, tables_dir, "requests"), table(spark, tables_dir, "sql_texts"))


def session_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.session_waits(table(spark, tables_dir, "waiting_tasks"))


def activity_report_light(spark: SparkSession, tables_dir: str, exclude_session: int | None = None) -> DataFrame:
    names = ["sessions", "requests", "connections", "waiting_tasks", "sql_texts"]
    return A.current_activity(*[table(spark, tables_dir, n) for n in names], exclude_session=exclude_session)


# Reference SQL (DuckDB dialect).

WHO_IS_CONNECTED_SQL = """
WITH t AS (SELECT sql_handle, min(text) AS text FROM sql_texts GROUP BY sql_handle)
SELECT c.server_id, c.collection_time, c.session_id, c.connect_time, c.net_transport, c.protocol_type,
       c.encrypt_option, c.auth_scheme, c.client_net_address, s.program_name, s.login_name, t.text
FROM (SELECT DISTINCT * FROM connections) c
JOIN (SELECT DISTINCT * FROM sessions) s
  ON c.server_id = s.server_id AND c.collection_time = s.collection_time AND c.session_id = s.session_id
JOIN t ON c.most_recent_sql_handle = t.sql_handle
WHERE s.is_user_process
"""

BLOCKING_CHAINS_CTE = """edges AS (
  SELECT server_id, collection_time, session_id, max(blocking_session_id) AS blocker
  FROM (SELECT DISTINCT * FROM requests) r GROUP BY ALL),
walk AS (
  SELECT server_id, collection_time, session_id, blocker, [session_id, blocker] AS chain, blocker AS last,
         false AS done, false AS cyc
  FROM edges
  UNION ALL
  SELECT w.server_id, w.collection_time, w.session_id, w.blocker, list_append(w.chain, e.blocker), e.blocker,
         list_contains(w.chain, e.blocker), list_contains(w.chain, e.blocker)
  FROM walk w JOIN edges e
    ON e.server_id = w.server_id AND e.collection_time = w.collection_time AND e.session_id = w.last
  WHERE NOT w.done AND e.blocker <> 0 AND e.blocker <> w.last),
chains AS (
  SELECT server_id, collection_time, session_id, blocker AS blocking_session_id,
         array_to_string(chain, '==>') AS block_chain,
         CAST(CASE WHEN blocker = 0 OR cyc THEN NULL ELSE last END AS INTEGER) AS head_blocker,
         CAST(CASE WHEN blocker = 0 THEN 0 ELSE len(chain) - 1 END AS INTEGER) AS depth,
         cyc AS is_cycle
  FROM (SELECT *, row_number() OVER (PARTITION BY server_id, collection_time, session_id
                                     ORDER BY len(chain) DESC) AS rn FROM walk) f
  WHERE rn = 1)"""

BLOCKING_CHAINS_SQL = f"WITH RECURSIVE {BLOCKING_CHAINS_CTE} SELECT * FROM chains"


def _statement_cte(tag: str) -> str:
    return f"""texts AS (SELECT sql_handle, min(text) AS text FROM sql_texts GROUP BY sql_handle),
cut AS (
  SELECT r.*, t.text,
         coalesce(r.statement_start_offset, 0) // 2 AS s_,
         CASE WHEN r.statement_end_offset IS NULL OR r.statement_end_offset IN (0, -1)
              THEN length(rtrim(t.text)) ELSE r.statement_end_offset // 2 END AS e_
  FROM (SELECT DISTINCT * FROM requests) r LEFT JOIN texts t ON r.sql_handle = t.sql_handle),
stmts AS (
  SELECT *, CASE WHEN text IS NULL THEN NULL WHEN e_ - s_ <= 0 THEN ''
                 ELSE substring(text, s_ + 1, e_ - s_) END AS statement_text
  FROM cut),
stmts_x AS (
  SELECT *, CASE WHEN statement_text IS NULL THEN '<{tag}/>'
                 ELSE '<{tag}>' || replace(replace(replace(statement_text, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
                      || '</{tag}>' END AS sql_query
  FROM stmts)"""


RUNNING_STATEMENTS_SQL = f"""
WITH {_statement_cte('sqlQuery')}
SELECT server_id, collection_time, session_id, request_id, statement_text, sql_query FROM stmts_x
"""

SESSION_WAITS_SQL = """
SELECT server_id, collection_time, session_id, exec_context_id, wait_type,
       wait_type || ' [ ' || CAST(wait_duration_ms AS VARCHAR) || ' ms ] ' || resource_description AS waiting_summary
FROM (SELECT DISTINCT * FROM waiting_tasks) w
"""

ACTIVITY_REPORT_LIGHT_SQL = f"""
WITH RECURSIVE {BLOCKING_CHAINS_CTE}, {_statement_cte('sqlQuery')}
SELECT s.server_id, s.collection_time, s.session_id, r.status, r.command,
       w.wait_type || ' [ ' || CAST(w.wait_duration_ms AS VARCHAR) || ' ms ] ' || w.resource_description AS waiting_summary,
       '--Skipped--' AS database_name, r.sql_query, CAST(NULL AS VARCHAR) AS cursor_query,
       w.wait_duration_ms, r.blocking_session_id, ch.block_chain,
       r.total_elapsed_time AS elapsed_time_ms, r.reads * 8 AS physical_reads_kb, r.writes * 8 AS logical_writes_kb,
       r.logical_reads * 8 AS logical_reads_kb, r.granted_query_memory * 8 AS granted_query_memory_kb,
       r.cpu_time AS cpu_time_ms, s.host_name, s.program_name, '<Queryplan>skipped</Queryplan>' AS query_plan,
       '2.2' AS fn_version
FROM (SELECT DISTINCT * FROM sessions) s
JOIN stmts_x r ON s.server_id = r.server_id AND s.collection_time = r.collection_time AND s.session_id = r.session_id
JOIN (SELECT DISTINCT * FROM connections) c
  ON s.server_id = c.server_id AND s.collection_time = c.collection_time AND s.session_id = c.session_id
LEFT JOIN (SELECT DISTINCT * FROM waiting_tasks) w
  ON s.server_id = w.server_id AND s.collection_time = w.collection_time AND s.session_id = w.session_id
LEFT JOIN chains ch
  ON s.server_id = ch.server_id AND s.collection_time = ch.collection_time AND s.session_id = ch.session_id
"""
