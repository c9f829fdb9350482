"""Index size, compression and usage reports over ``index_stats``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions import day_of
from fleetlens.operators import storage as Z
from fleetlens.session import scratch_path
from fleetlens.sources.tables import table


def largest_indexes(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return Z.largest_indexes(table(spark, tables_dir, "index_stats"), k)


def compression_advice(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Write the report table (partitioned by snapshot date) and return it."""
    report = Z.compression_report(table(spark, tables_dir, "index_stats"), k)
    store = scratch_path(spark, "compression_advice")
    report.withColumn("snapshot_date", day_of("collection_time")).write.partitionBy("snapshot_date").parquet(store)
    return spark.read.parquet(store).select(*report.columns)


def compression_estimate(spark: SparkSession, tables_dir: str, fraction: float = 0.1) -> DataFrame:
    """Size of the counter snapshot table under snappy and zstd, from a sample."""
    return Z.estimate_compression(
        table(spark, tables_dir, "counter_snapshots"), scratch_path(spark, "compression_estimate"), fraction=fraction
    )


def unused_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Z.unused_indexes(table(spark, tables_dir, "index_stats"))


def fragmentation_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Z.fragmentation_trend(table(spark, tables_dir, "index_stats"))


# Reference SQL (DuckDB dialect).

_LEAF_SQL = """leaf AS (SELECT DISTINCT * FROM index_stats WHERE index_level = 0 AND alloc_unit_type_desc = 'IN_ROW_DATA')"""

_LARGEST_SQL = f"""{_LEAF_SQL},
sizes AS (
  SELECT server_id, collection_time, database_id, object_id, index_id, min(schema_name) AS schema_name,
         min(table_name) AS table_name, sum(used_page_count) // 128 AS used_mb,
         sum(reserved_page_count) // 128 AS reserved_mb
  FROM leaf GROUP BY server_id, collection_time, database_id, object_id, index_id),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY server_id, collection_time, database_id
                                    ORDER BY used_mb DESC, reserved_mb DESC, object_id, index_id) AS INTEGER) AS rank
  FROM sizes)"""

LARGEST_INDEXES_SQL = f"""WITH {_LARGEST_SQL}
SELECT server_id, collection_time, database_id, object_id, index_id, schema_name, table_name,
       CAST(used_mb AS BIGINT) AS used_mb, CAST(reserved_mb AS BIGINT) AS reserved_mb, rank
FROM ranked WHERE rank <= 50"""

COMPRESSION_ADVICE_SQL = f"""WITH {_LARGEST_SQL},
p AS (
  SELECT l.*, l.compression_estimate.current_kb AS cur, l.compression_estimate.requested_kb AS req
  FROM leaf l JOIN ranked r
    ON l.server_id = r.server_id AND l.collection_time = r.collection_time AND l.database_id = r.database_id
   AND l.object_id = r.object_id AND l.index_id = r.index_id
  WHERE r.rank <= 50),
q AS (SELECT *, CASE WHEN cur IS NULL OR cur IN (0, -1) THEN NULL
                     ELSE (CAST(req AS HUGEINT) * 2000000 + cur) // (2 * cur) END AS q4 FROM p)
SELECT server_id, collection_time, database_id, object_id, index_id, partition_number,
       table_name AS object_name, schema_name, compression_estimate.requested_type AS compression_type,
       cur AS current_kb, req AS requested_kb,
       compression_estimate.sample_current_kb AS sample_current_kb,
       compression_estimate.sample_requested_kb AS sample_requested_kb,
       cur = -1 AS estimate_failed,
       CAST(CAST(q4 // 10000 AS VARCHAR) || '.' || lpad(CAST(q4 % 10000 AS VARCHAR), 4, '0') AS DECIMAL(20,4)) AS compression_ratio,
       user_seeks, user_scans, user_lookups, user_updates,
       CASE WHEN user_updates IS NULL THEN NULL WHEN user_updates = 0 THEN 100
            ELSE 100 * (user_seeks + user_scans + user_lookups) // user_updates END AS read_to_write_percentage
FROM q"""

UNUSED_INDEXES_SQL = f"""WITH {_LEAF_SQL}
SELECT server_id, collection_time, database_id, object_id, index_id, min(schema_name) AS schema_name,
       min(table_name) AS table_name, min(index_name) AS index_name, max(user_updates) AS user_updates,
       CAST(sum(used_page_count) // 128 AS BIGINT) AS used_mb
FROM leaf WHERE index_id > 1
GROUP BY server_id, collection_time, database_id, object_id, index_id
HAVING max(user_updates) IS NOT NULL AND max(user_seeks) + max(user_scans) + max(user_lookups) = 0
   AND max(user_updates) > 0"""

FRAGMENTATION_TREND_SQL = f"""WITH {_LEAF_SQL},
s AS (SELECT server_id, database_id, object_id, index_id, collection_time,
             max(avg_fragmentation_in_percent) AS frag, sum(page_count) AS pages
      FROM leaf GROUP BY ALL)
SELECT server_id, database_id, object_id, index_id, count(*) AS snapshots,
       min(collection_time) AS first_time, max(collection_time) AS last_time,
       arg_min_null(frag, collection_time) AS first_fragmentation, arg_max_null(frag, collection_time) AS last_fragmentation,
       arg_max_null(frag, collection_time) - arg_min_null(frag, collection_time) AS change,
       CAST(arg_max_null(pages, collection_time) AS BIGINT) AS pages_last
FROM s GROUP BY server_id, database_id, object_id, index_id"""
