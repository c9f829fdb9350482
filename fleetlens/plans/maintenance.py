"""Index-maintenance advice over ``index_stats``, ``server_databases`` and ``servers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions import day_of
from fleetlens.operators import maintenance as M
from fleetlens.session import scratch_path
from fleetlens.sources.tables import table


def database_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.database_eligibility(table(spark, tables_dir, "server_databases"), table(spark, tables_dir, "servers"))


def lob_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.large_object_tables(table(spark, tables_dir, "index_stats"))


def plan_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = table(spark, tables_dir, "index_stats")
    return M.index_actions(
        M.index_candidates(stats),
        table(spark, tables_dir, "server_databases"),
        table(spark, tables_dir, "servers"),
        M.large_object_tables(stats),
    )


def maintenance_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.maintenance_statements(plan_actions(spark, tables_dir))


def index_maintenance_by_settings(spark: SparkSession, tables_dir: str, settings: dict[str, M.Settings] | None = None) -> DataFrame:
    return M.maintenance_by_settings(
        table(spark, tables_dir, "index_stats"), table(spark, tables_dir, "server_databases"), table(spark, tables_dir, "servers"), settings
    )


def index_maintenance_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the plan and its statement texts, then return the stored plan.

    The statements are advice only: they are rendered into
    ``<store>/statements`` and never executed.
    """
    store = scratch_path(spark, "index_maintenance_plan")
    actions = plan_actions(spark, tables_dir).cache()
    try:
        actions.withColumn("snapshot_date", day_of("collection_time")).write.partitionBy("snapshot_date").parquet(
            f"{store}/plan"
        )
        M.maintenance_statements(actions).write.parquet(f"{store}/statements")
    finally:
        actions.unpersist()
    return spark.read.parquet(f"{store}/plan").select(*M.PLAN_COLUMNS)


# Reference SQL (DuckDB dialect).

DATABASE_ELIGIBILITY_SQL = """
WITH inv AS (SELECT DISTINCT * FROM server_databases),
v AS (SELECT server_id, TRY_CAST(split_part(product_version, '.', 1) AS INTEGER) AS major FROM servers)
SELECT i.server_id, i.database_id, i.name,
       CASE WHEN i.is_read_only THEN 'read_only' WHEN i.source_database_id IS NOT NULL THEN 'snapshot'
            WHEN v.major >= 11 AND i.replica_role = 2 THEN 'secondary' END AS skip_reason
FROM inv i LEFT JOIN v ON i.server_id = v.server_id
"""

LOB_TABLES_SQL = """
SELECT server_id, collection_time, database_id, object_id, min(schema_name) AS schema_name, min(table_name) AS table_name
FROM index_stats
WHERE len(list_filter(wide_columns, lambda c: c.max_length = -1 AND lower(trim(c.type_name)) IN
      ('image', 'text', 'ntext', 'varchar', 'nvarchar', 'varbinary', 'xml'))) > 0
GROUP BY server_id, collection_time, database_id, object_id
"""

_PLAN_SQL = f"""lob AS ({LOB_TABLES_SQL}),
cand AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY server_id, collection_time, database_id, object_id, index_id
                                 ORDER BY avg_fragmentation_in_percent DESC NULLS LAST, partition_number) AS rn
    FROM (SELECT DISTINCT * FROM index_stats) d
    WHERE index_level = 0 AND index_id > 0 AND alloc_unit_type_desc = 'IN_ROW_DATA'
      AND page_count >= 1000 AND range_scan_count >= 1000) x
  WHERE rn = 1),
inv AS (SELECT DISTINCT server_id, database_id, is_read_only, source_database_id, replica_role FROM server_databases),
v AS (SELECT server_id, edition, TRY_CAST(split_part(product_version, '.', 1) AS INTEGER) AS major FROM servers),
j AS (
  SELECT c.*, v.major, v.edition, l.object_id IS NOT NULL AS has_lob,
         CASE WHEN i.is_read_only THEN 'read_only' WHEN i.source_database_id IS NOT NULL THEN 'snapshot'
              WHEN v.major >= 11 AND i.replica_role = 2 THEN 'secondary' END AS skip_reason
  FROM cand c
  LEFT JOIN inv i ON c.server_id = i.server_id AND c.database_id = i.database_id
  LEFT JOIN v ON c.server_id = v.server_id
  LEFT JOIN lob l ON c.server_id = l.server_id AND c.collection_time = l.collection_time
       AND c.database_id = l.database_id AND c.object_id = l.object_id),
a AS (
  SELECT *,
         CASE WHEN skip_reason IS NOT NULL THEN NULL
              WHEN avg_fragmentation_in_percent IS NULL OR avg_fragmentation_in_percent <= 5 THEN 'none'
              WHEN avg_fragmentation_in_percent <= 30 THEN 'reorganize' ELSE 'rebuild' END AS action,
         NOT coalesce(contains(edition, 'Enterprise') OR contains(edition, 'Developer'), false)
           OR (coalesce(major < 11, false) AND has_lob) AS offline
  FROM j),
plan AS (
  SELECT server_id, collection_time, database_id, object_id, index_id, schema_name, table_name, index_name,
         partition_number, avg_fragmentation_in_percent, skip_reason, action,
         CASE WHEN action = 'rebuild' THEN NOT offline END AS online,
         CASE WHEN action = 'rebuild' THEN 8 END AS maxdop,
         CASE WHEN action = 'reorganize' OR (action = 'rebuild' AND NOT offline) THEN NOT allow_page_locks END
           AS toggle_page_locks
  FROM a)"""

INDEX_MAINTENANCE_PLAN_SQL = f"WITH {_PLAN_SQL} SELECT * FROM plan"

MAINTENANCE_STATEMENTS_SQL = f"""WITH {_PLAN_SQL},
n AS (
  SELECT *, 'ALTER INDEX [' || replace(index_name, ']', ']]') || '] ON [' || replace(schema_name, ']', ']]')
            || '].[' || replace(table_name, ']', ']]') || ']' AS x
  FROM plan WHERE action IN ('reorganize', 'rebuild'))
SELECT server_id, collection_time, database_id, object_id, index_id,
       CAST(row_number() OVER (PARTITION BY server_id, collection_time, database_id ORDER BY object_id, index_id) AS INTEGER) AS seq,
       CASE WHEN action = 'reorganize' AND coalesce(toggle_page_locks, false)
              THEN x || ' set (ALLOW_PAGE_LOCKS=ON);' || ' ' || x || ' REORGANIZE; ' || x || ' set (ALLOW_PAGE_LOCKS=OFF);'
            WHEN action = 'reorganize' THEN x || ' REORGANIZE;'
            WHEN NOT online THEN x || ' REBUILD WITH(MAXDOP=8,SORT_IN_TEMPDB=OFF);'
            WHEN coalesce(toggle_page_locks, false)
              THEN x || ' set (ALLOW_PAGE_LOCKS=ON);' || x || ' REBUILD WITH (ONLINE = ON,MAXDOP=8,SORT_IN_TEMPDB=OFF);'
                   || x || ' set (ALLOW_PAGE_LOCKS=OFF);'
            ELSE x || ' REBUILD WITH (ONLINE = ON,MAXDOP=8,SORT_IN_TEMPDB=OFF);' END AS statement
FROM n"""
