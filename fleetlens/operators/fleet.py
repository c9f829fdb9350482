"""Fleet-level summaries: inventory by version and edition, daily server health, sizes for a migration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import day_of, major_version, name_key
from fleetlens.operators import audit, counters
from fleetlens.operators.trends import discrete_percentile


def fleet_inventory_summary(servers: DataFrame, server_databases: DataFrame) -> DataFrame:
    """Servers and their databases (encrypted, read-only, secondary) by major
    version and edition. Databases are summed per server before joining the
    inventory, so each server contributes one row."""
    per_server = (
        server_databases.dropDuplicates(["server_id", "database_id"])
        .groupBy("server_id")
        .agg(
            F.count(F.lit(1)).alias("_db"),
            F.count_if("is_encrypted").alias("_enc"),
            F.count_if("is_read_only").alias("_ro"),
            F.count_if(F.col("replica_role") == 2).alias("_sec"),
        )
    )
    return (
        servers.select("server_id", major_version("product_version").alias("major_version"), "edition")
        .join(per_server, "server_id", "left")
        .groupBy("major_version", "edition")
        .agg(
            F.count(F.lit(1)).alias("servers"),
            F.coalesce(F.sum("_db"), F.lit(0)).cast("long").alias("databases"),
            F.coalesce(F.sum("_enc"), F.lit(0)).cast("long").alias("encrypted"),
            F.coalesce(F.sum("_ro"), F.lit(0)).cast("long").alias("read_only"),
            F.coalesce(F.sum("_sec"), F.lit(0)).cast("long").alias("secondaries"),
        )
    )


def server_health_daily(
    servers: DataFrame,
    history: DataFrame,
    file_intervals: DataFrame,
    chains: DataFrame,
    audit_events: DataFrame,
    first_day: str,
    last_day: str,
) -> DataFrame:
    """One row per server and day combining memory pressure, page reads,
    suspect readings, file read latency, blocking and failed logins.

    Each source is aggregated to (server_id, day) on its own (the counter
    history once, suspects counted as distinct readings in the same
    aggregation) and left-joined to the server-day grid, which is generated
    per server row with ``sequence`` (no join is needed to build it).
    """
    grid = servers.select(
        "server_id",
        F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias("day"),
    )
    key = name_key("counter_name")
    reading = F.struct("collection_time", "object_name", "counter_name", "instance_name", "cntr_value", "cntr_type")
    counter_day = history.groupBy("server_id", day_of("collection_time").alias("day")).agg(
        F.min(F.when(key == "page life expectancy", F.col("cntr_value"))).alias("min_page_life"),
        F.max(F.when(key == "page reads/sec", F.col("cntr_value"))).alias("max_page_reads_per_sec"),
        F.count_distinct(F.when(counters.suspect_condition(), reading)).alias("suspect_readings"),
    )
    io = file_intervals.groupBy("server_id", day_of("collection_time").alias("day")).agg(
        F.max("read_latency_ms").alias("max_read_latency_ms")
    )
    blocked = (
        chains.filter(F.col("depth") >= 1)
        .groupBy("server_id", day_of("collection_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("blocked_observations"))
    )
    failed = (
        audit.failed_logins(audit_events.dropDuplicates())
        .groupBy("server_id", day_of("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("failed_logins"))
    )
    out = grid
    for part in (counter_day, io, blocked, failed):
        out = out.join(part, ["server_id", "day"], "left")
    return out.select(
        "server_id", "day", "min_page_life", "max_page_reads_per_sec",
        F.coalesce("suspect_readings", F.lit(0)).cast("long").alias("suspect_readings"),
        "max_read_latency_ms",
        F.coalesce("blocked_observations", F.lit(0)).cast("long").alias("blocked_observations"),
        F.coalesce("failed_logins", F.lit(0)).cast("long").alias("failed_logins"),
    )


def migration_sizing(servers: DataFrame, samples: DataFrame, history: DataFrame, file_intervals: DataFrame, file_stats: DataFrame) -> DataFrame:
    """What each server needs on another machine: 95th percentiles of its load, memory and data.

    Percentiles are exact: the least recorded value that 95 % of them don't exceed.
    I/O rates are added up over a server's files first; times at which a
    file's rate is unknown or negative (after a restart) are left out. Measures
    without data are NULL. ``samples`` are parsed collector-log rows.
    """
    def named(column: str, name: str) -> Column:
        return F.lower(column) == name.lower()

    cpu = samples.filter(named("object_name", "Processor") & named("instance_name", "_Total") & named("counter_name", "% Processor Time"))
    cpu = discrete_percentile(cpu.select(F.lower("machine_name").alias("_machine"), F.col("value").alias("cpu_p95")), ["_machine"], "cpu_p95", 95)
    batches = history.filter(named("counter_name", "Batch Requests/sec") & (F.col("cntr_value") >= 0))
    batches = discrete_percentile(batches.withColumnRenamed("cntr_value", "batch_requests_p95"), ["server_id"], "batch_requests_p95", 95)
    memory = history.filter(named("counter_name", "Total Server Memory (KB)")).groupBy("server_id").agg(F.expr("max(cntr_value) div 1024").alias("memory_mb"))
    known = F.min(F.coalesce("ios_per_sec", F.lit(-1)))
    ios = file_intervals.groupBy("server_id", "collection_time").agg(F.sum("ios_per_sec").alias("ios_p95"), known.alias("_least")).filter("_least >= 0")
    ios = discrete_percentile(ios, ["server_id"], "ios_p95", 95)
    newest = file_stats.groupBy("server_id", "database_id", "file_id").agg(F.max_by("size_on_disk_bytes", "collection_time").alias("_bytes"))
    data = newest.groupBy("server_id").agg(F.expr("sum(_bytes) div 1048576").alias("data_mb"))
    sized = servers.select("server_id", "server_name", F.lower("server_name").alias("_machine")).join(cpu, "_machine", "left")
    for measure in (batches, memory, ios, data):
        sized = sized.join(measure, "server_id", "left")
    return sized.select("server_id", "server_name", "cpu_p95", "batch_requests_p95", "memory_mb", "ios_p95", "data_mb")
