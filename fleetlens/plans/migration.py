"""Reports for planning a migration and checking its effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import migration as M
from fleetlens.plans.activity import RUNNING_STATEMENTS_SQL
from fleetlens.sources.tables import table

# The change in the exported week that costs are compared around by default.
CHANGE_TIME = "2026-03-05T12:00:00Z"


def migration_groups(spark: SparkSession, tables_dir: str, min_logins: int = 3) -> DataFrame:
    return M.migration_groups(
        table(spark, tables_dir, "servers"), table(spark, tables_dir, "sessions"), table(spark, tables_dir, "server_databases"), min_logins
    )


def program_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.program_dependencies(table(spark, tables_dir, "requests"), table(spark, tables_dir, "sessions"), table(spark, tables_dir, "sql_texts"))


def statement_cost_change(spark: SparkSession, tables_dir: str, change_time: str = CHANGE_TIME) -> DataFrame:
    return M.statement_cost_change(table(spark, tables_dir, "requests"), table(spark, tables_dir, "sql_texts"), change_time)


# Reference SQL (DuckDB dialect).

MIGRATION_GROUPS_SQL = """
WITH RECURSIVE
logins AS (SELECT DISTINCT server_id, login_name FROM sessions SEMI JOIN servers USING (server_id) WHERE is_user_process),
few AS (SELECT login_name FROM logins GROUP BY ALL HAVING 2 * count(*) <= (SELECT count(*) FROM servers)),
links AS (
  SELECT a.server_id AS a, b.server_id AS b FROM logins a JOIN logins b ON a.login_name = b.login_name AND a.server_id <> b.server_id
  WHERE a.login_name IN (FROM few) GROUP BY ALL HAVING count(*) >= 3
  UNION
  SELECT a.server_id, b.server_id FROM server_databases a JOIN server_databases b
  ON a.group_database_id = b.group_database_id AND a.server_id <> b.server_id
  WHERE a.server_id IN (SELECT server_id FROM servers) AND b.server_id IN (SELECT server_id FROM servers)),
reached(a, b) AS (SELECT server_id, server_id FROM servers UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
groups AS (SELECT a AS server_id, min(b) AS group_id, count(*) AS group_servers FROM reached GROUP BY ALL)
SELECT server_id, group_id, group_servers, (SELECT count(*) FROM links WHERE a = server_id) AS direct_links FROM groups
"""

_PARTS_SQL = r"""(--[^\r\n]*|/\*(?s:.*?)(?:\*/|\z)|[Nn]?'(?:[^']|'')*(?:'|\z)|[A-Za-z0-9_@#$\x{80}-\x{10FFFF}]+|(?s:.))""".replace("'", "''")

STATEMENT_COST_CHANGE_SQL = f"""
WITH running AS ({RUNNING_STATEMENTS_SQL}),
texts AS (SELECT DISTINCT statement_text FROM running WHERE statement_text IS NOT NULL),
shapes AS (SELECT statement_text, trim(regexp_replace(array_to_string(list_transform(
    regexp_extract_all(statement_text, '{_PARTS_SQL}'),
    lambda p: CASE WHEN p[1:2] IN ('--', '/*') THEN ' ' WHEN regexp_matches(p, '^[Nn]?''') OR regexp_matches(p, '^[0-9]') THEN '?'
                   ELSE translate(p, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END), ''),
    '[ \\t\\r\\n]+', ' ', 'g'), ' ;') AS shape FROM texts),
r AS (SELECT q.*, shape, q.collection_time < TIMESTAMPTZ '2026-03-05 12:00:00+00' AS early
      FROM (SELECT DISTINCT * FROM requests) q JOIN running USING (server_id, collection_time, session_id, request_id)
      JOIN shapes USING (statement_text)),
m AS (SELECT server_id, shape, count(*) FILTER (WHERE early) AS before_requests, count(*) FILTER (WHERE NOT early) AS after_requests,
             quantile_disc(total_elapsed_time, 0.5) FILTER (WHERE early) AS before_elapsed_ms,
             quantile_disc(total_elapsed_time, 0.5) FILTER (WHERE NOT early) AS after_elapsed_ms,
             quantile_disc(cpu_time, 0.5) FILTER (WHERE early) AS before_cpu_ms,
             quantile_disc(cpu_time, 0.5) FILTER (WHERE NOT early) AS after_cpu_ms,
             quantile_disc(logical_reads, 0.5) FILTER (WHERE early) AS before_logical_reads,
             quantile_disc(logical_reads, 0.5) FILTER (WHERE NOT early) AS after_logical_reads
      FROM r GROUP BY ALL)
SELECT *, after_elapsed_ms / nullif(before_elapsed_ms, 0) AS elapsed_ratio FROM m WHERE before_requests > 0 AND after_requests > 0
"""
