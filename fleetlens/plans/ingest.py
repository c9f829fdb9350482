"""Loading exported snapshots into clean tables, and table copies."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetlens.session import scratch_path
from fleetlens.sources import sinks
from fleetlens.sources.tables import read_snapshot, require_declared_schema, table, table_path

INGEST_TABLES = ["counter_snapshots", "file_stats", "sessions", "connections", "requests", "waiting_tasks", "index_stats"]

STATS_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("rows_read", LongType()),
    StructField("rows_rejected", LongType()), StructField("rows_repeated", LongType()),
    StructField("rows_written", LongType()),
])


def classify_rows(rows: DataFrame, servers: DataFrame) -> DataFrame:
    """Adds ``reject_reason``: NULL for an accepted row, else why it is rejected.

    Known servers are found with a left join on the inventory (one row per
    server), so each row keeps exactly one verdict.
    """
    known = servers.select("server_id").distinct().withColumn("_known", F.lit(True))
    return rows.join(known, "server_id", "left").withColumn(
        "reject_reason",
        F.when(F.col("server_id").isNull(), F.lit("missing server_id"))
        .when(F.col("collection_time").isNull(), F.lit("missing collection_time"))
        .when(F.col("_known").isNull(), F.lit("unknown server")),
    ).drop("_known")


def ingest_snapshot(spark: SparkSession, view: str, path: str, servers: DataFrame, target_root: str) -> tuple:
    """Load one exported view into ``<target_root>/<view>`` (partitioned by
    collection date, exact repeats once) and its rejects into
    ``<target_root>/quarantine/<view>``. Exports add to what earlier ones
    stored, and a rerun adds nothing; the counts are those of this export, its
    distinct accepted rows being the written ones. A file that lacks a declared
    column or stores another type is refused instead of being cast."""
    require_declared_schema(spark, view, path)
    checked = classify_rows(read_snapshot(spark, view, path), servers)
    read, rejected = checked.agg(F.count(F.lit(1)), F.count_if(F.col("reject_reason").isNotNull())).first()
    accepted, target = checked.filter(F.col("reject_reason").isNull()).drop("reject_reason"), f"{target_root}/{view}"
    if sinks.table_exists(spark, target):
        accepted = accepted.dropDuplicates()
        written = accepted.count()
        sinks.append_history(accepted, target, accepted.columns, "collection_time")
    else:
        written = sinks.create_history(accepted, target, ["collection_time", "server_id"], read)
    if rejected:
        rejected_rows = checked.filter(F.col("reject_reason").isNotNull())
        sinks.append_history(rejected_rows, f"{target_root}/quarantine/{view}", checked.columns, "collection_time")
    return (view, read, rejected, read - rejected - written, written)


def run_snapshot_ingest(
    spark: SparkSession, tables_dir: str, target_root: str, views: list[str] | None = None, parallel: int = 4
) -> DataFrame:
    """Ingest every snapshot view of an export folder; one statistics row per view.

    The views are independent, so their jobs are submitted from a few
    threads at once and share the cluster instead of running one after
    another.
    """
    servers = table(spark, tables_dir, "servers")
    views = views or INGEST_TABLES
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(views)))) as pool:
        stats = list(pool.map(lambda v: ingest_snapshot(spark, v, table_path(tables_dir, v), servers, target_root), views))
    return spark.createDataFrame(stats, STATS_SCHEMA)


def snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_snapshot_ingest(spark, tables_dir, scratch_path(spark, "snapshot_ingest"))


def table_copy(spark: SparkSession, tables_dir: str, source: str = "server_databases", target: str | None = None) -> DataFrame:
    """Copy a table to a new target (failing if it exists) and return the copy."""
    target = target or scratch_path(spark, f"table_copy/{source}")
    sinks.copy_table(table(spark, tables_dir, source), target)
    return spark.read.parquet(target)


TABLE_COPY_SQL = "SELECT * FROM server_databases"

SNAPSHOT_INGEST_SQL = " UNION ALL ".join(
    f"""SELECT '{v}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT ok) AS rows_rejected,
       count(*) FILTER (WHERE ok) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {v} t
           WHERE server_id IS NOT NULL AND collection_time IS NOT NULL
             AND server_id IN (SELECT server_id FROM servers)) d) AS rows_repeated,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {v} t
           WHERE server_id IS NOT NULL AND collection_time IS NOT NULL
             AND server_id IN (SELECT server_id FROM servers)) d) AS rows_written
FROM (SELECT coalesce(server_id IS NOT NULL AND collection_time IS NOT NULL
                      AND server_id IN (SELECT server_id FROM servers), false) AS ok FROM {v}) x"""
    for v in INGEST_TABLES
)
