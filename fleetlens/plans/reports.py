"""Fleet reports built on the collectors: trends, workload summaries, health."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import activity as A
from fleetlens.operators import counters as C
from fleetlens.operators import fileio as FIO
from fleetlens.operators import fleet, trends, workload
from fleetlens.plans import activity as activity_plans
from fleetlens.plans import counter_log as counter_log_plans
from fleetlens.plans import counters as counter_plans
from fleetlens.plans import fileio as fileio_plans
from fleetlens.session import scratch_path
from fleetlens.sources.sinks import TASK_ROWS
from fleetlens.sources.tables import table
from fleetlens.streaming import windows

# The export week the daily health grid covers by default.
HEALTH_FIRST_DAY = "2026-03-02"
HEALTH_LAST_DAY = "2026-03-08"


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.collect_counters(table(spark, tables_dir, "counter_snapshots"), table(spark, tables_dir, "servers"))


def snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.snapshot_gaps(table(spark, tables_dir, "counter_snapshots"))


def memory_pressure_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.memory_pressure_episodes(_history(spark, tables_dir))


def memory_pressure_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.memory_pressure_causes(
        memory_pressure_episodes(spark, tables_dir), table(spark, tables_dir, "requests"), table(spark, tables_dir, "sessions")
    )


def counter_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.counter_anomaly_flags(_history(spark, tables_dir))


def counter_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.counter_forecast(_history(spark, tables_dir))


def server_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.server_restarts(table(spark, tables_dir, "file_stats"))


def file_growth_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.file_growth_trend(table(spark, tables_dir, "file_stats"), table(spark, tables_dir, "server_databases"))


def database_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps = table(spark, tables_dir, "counter_snapshots")
    return trends.database_activity_daily(C.counter_rates(snaps), C.counter_gauges(snaps))


def database_size_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.database_size_daily(table(spark, tables_dir, "file_stats"), table(spark, tables_dir, "server_databases"))


def io_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.io_latency_percentiles(table(spark, tables_dir, "file_stats"))


def top_statements_by_cpu(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return workload.top_statements_by_cpu(table(spark, tables_dir, "requests"), table(spark, tables_dir, "sql_texts"), k)


def wait_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.wait_type_summary(table(spark, tables_dir, "waiting_tasks"))


def wait_type_trend(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    tasks = table(spark, tables_dir, "waiting_tasks")
    return workload.wait_type_trend(tasks.unionByName(table(spark, tables_dir, "waiting_tasks_history")), k)


def blocking_by_program(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.blocking_by_program(
        table(spark, tables_dir, "requests"), table(spark, tables_dir, "sessions"), table(spark, tables_dir, "waiting_tasks")
    )


def blocking_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.blocking_incidents(table(spark, tables_dir, "requests"))


def head_blocker_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.head_blocker_impact(table(spark, tables_dir, "requests"), table(spark, tables_dir, "sessions"))


def long_running_requests(spark: SparkSession, tables_dir: str, threshold_ms: int = 300000) -> DataFrame:
    return workload.long_running_requests(
        table(spark, tables_dir, "requests"), table(spark, tables_dir, "sessions"),
        table(spark, tables_dir, "sql_texts"), threshold_ms,
    )


def login_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.login_activity_daily(table(spark, tables_dir, "sessions"), table(spark, tables_dir, "requests"))


def unencrypted_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily unencrypted connections; both tables are spread by session snapshot over tasks whose number follows their rows."""
    connections, sessions = table(spark, tables_dir, "connections"), table(spark, tables_dir, "sessions")
    tasks = max(connections.count(), sessions.count()) // TASK_ROWS + 1
    return workload.unencrypted_connections(connections.repartition(tasks, *A.SNAP_SESSION), sessions.repartition(tasks, *A.SNAP_SESSION))


def distinct_clients_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.distinct_clients_approx(table(spark, tables_dir, "connections"), table(spark, tables_dir, "sessions"))


def fleet_inventory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.fleet_inventory_summary(table(spark, tables_dir, "servers"), table(spark, tables_dir, "server_databases"))


def server_health(spark: SparkSession, tables_dir: str, first_day: str = HEALTH_FIRST_DAY, last_day: str = HEALTH_LAST_DAY) -> DataFrame:
    """The daily health rows as a lazy DataFrame."""
    intervals = FIO.file_io_intervals(
        FIO.file_io_metrics(table(spark, tables_dir, "file_stats"), table(spark, tables_dir, "server_databases"))
    )
    return fleet.server_health_daily(
        table(spark, tables_dir, "servers"),
        _history(spark, tables_dir),
        intervals,
        A.blocking_chains(table(spark, tables_dir, "requests")),
        table(spark, tables_dir, "audit_events"),
        first_day,
        last_day,
    )


def write_server_health(health: DataFrame, target: str) -> None:
    """Store the daily health table partitioned by day; recomputed days
    replace their partition (dynamic partition overwrite), others stay."""
    (
        health.withColumn("health_day", F.col("day"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("health_day")
        .parquet(target)
    )


def server_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    health = server_health(spark, tables_dir)
    target = scratch_path(spark, "server_health_daily")
    write_server_health(health, target)
    return spark.read.parquet(target).select(*health.columns)


def incident_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything that can mark an incident: server_id, kind, start_time and end_time."""
    bursts = windows.stream_failed_login_bursts(table(spark, tables_dir, "audit_events"))
    signals = [
        ("memory_pressure", memory_pressure_episodes(spark, tables_dir), "start_time", "end_time"),
        ("blocking", blocking_incidents(spark, tables_dir), "start_time", "end_time"),
        ("restart", server_restarts(spark, tables_dir), "estimated_start", "estimated_start"),
        ("missed_collection", snapshot_gaps(spark, tables_dir), "gap_start", "gap_end"),
        ("failed_logins", bursts, "first_time", "last_time"),
    ]
    rows = [df.select("server_id", F.lit(kind).alias("kind"), F.col(start).alias("start_time"), F.col(end).alias("end_time")) for kind, df, start, end in signals]
    return reduce(DataFrame.union, rows)


def incident_timeline(spark: SparkSession, tables_dir: str, gap: str = "15 minutes") -> DataFrame:
    """Each server's incidents, from signals of five kinds that lie close together in time."""
    return trends.merge_signals(incident_signals(spark, tables_dir), gap)


def migration_sizing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.migration_sizing(
        table(spark, tables_dir, "servers"), counter_log_plans.samples(spark, tables_dir), _history(spark, tables_dir),
        fileio_plans.file_io_intervals(spark, tables_dir), table(spark, tables_dir, "file_stats"),
    )


# Reference SQL (DuckDB dialect).

_SEC = "epoch_us({}) // 1000000"

SNAPSHOT_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT server_id, collection_time FROM counter_snapshots),
g AS (SELECT server_id, lag(collection_time) OVER (PARTITION BY server_id ORDER BY collection_time) AS gap_start,
             collection_time AS gap_end FROM t),
g2 AS (SELECT server_id, gap_start, gap_end, {_SEC.format('gap_end')} - {_SEC.format('gap_start')} AS gap_seconds
       FROM g WHERE gap_start IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY gap_seconds) AS rn,
             count(*) OVER (PARTITION BY server_id) AS n FROM g2),
u AS (SELECT server_id, gap_seconds AS usual_seconds, n FROM r WHERE rn = (n + 1) // 2)
SELECT g2.server_id, gap_start, gap_end, gap_seconds, usual_seconds,
       CASE WHEN usual_seconds = 0 THEN NULL ELSE gap_seconds // usual_seconds - 1 END AS missed
FROM g2 JOIN u ON g2.server_id = u.server_id
WHERE n >= 2 AND gap_seconds > usual_seconds * 1.5
"""

MEMORY_PRESSURE_EPISODES_SQL = f"""
WITH history AS ({counter_plans.COUNTER_HISTORY_SQL}),
p AS (SELECT * FROM history WHERE lower(rtrim(counter_name)) = 'page life expectancy'),
m AS (SELECT *, coalesce(cntr_value < 500, false) AS low,
             row_number() OVER (PARTITION BY server_id, instance_name ORDER BY collection_time) AS i FROM p),
m2 AS (SELECT *, i - row_number() OVER (PARTITION BY server_id, instance_name, low ORDER BY collection_time) AS isl FROM m)
SELECT server_id, instance_name, min(collection_time) AS start_time, max(collection_time) AS end_time,
       count(*) AS readings, min(cntr_value) AS min_value
FROM m2 WHERE low GROUP BY server_id, instance_name, isl
"""

COUNTER_ANOMALY_FLAGS_SQL = f"""
WITH history AS ({counter_plans.COUNTER_HISTORY_SQL}),
r AS (SELECT *, (epoch_us(collection_time) // 3600000000) % 24 AS hr FROM history WHERE cntr_value IS NOT NULL),
s AS (SELECT *, avg(cntr_value) OVER w AS mean, stddev_pop(cntr_value) OVER w AS sd, count(*) OVER w AS n
      FROM r WINDOW w AS (PARTITION BY server_id, object_name, counter_name, instance_name, hr))
SELECT server_id, object_name, counter_name, instance_name, collection_time, cntr_value, mean,
       (cntr_value - mean) / sd AS z
FROM s WHERE n >= 5 AND sd > 0 AND abs((cntr_value - mean) / sd) > 3
"""

SERVER_RESTARTS_SQL = """
WITH s AS (SELECT server_id, collection_time, max(sample_ms) AS sample_ms
           FROM (SELECT DISTINCT * FROM file_stats) f GROUP BY ALL),
l AS (SELECT *, lag(collection_time) OVER w AS previous_time, lag(sample_ms) OVER w AS prev_ms
      FROM s WINDOW w AS (PARTITION BY server_id ORDER BY collection_time))
SELECT server_id, collection_time AS restart_before, previous_time,
       make_timestamp(epoch_us(collection_time) - sample_ms * 1000) AS estimated_start
FROM l WHERE sample_ms < prev_ms
"""

FILE_GROWTH_TREND_SQL = """
WITH f AS (SELECT DISTINCT * FROM file_stats),
x AS (SELECT *, (epoch_us(collection_time) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 86400000000 AS x,
             size_on_disk_bytes / 1048576 AS y FROM f),
g AS (SELECT server_id, database_id, file_id, count(DISTINCT collection_time) AS points,
             arg_min(y, collection_time) AS first_mb, arg_max(y, collection_time) AS last_mb,
             arg_max(physical_name, collection_time) AS physical_name, regr_slope(y, x) AS slope
      FROM x GROUP BY server_id, database_id, file_id),
names AS (SELECT server_id, database_id, min(name) AS db FROM server_databases GROUP BY ALL)
SELECT g.server_id, g.database_id, g.file_id, n.db, g.physical_name, g.points, g.first_mb, g.last_mb,
       CASE WHEN g.points >= 2 THEN g.slope END AS mb_per_day
FROM g LEFT JOIN names n ON g.server_id = n.server_id AND g.database_id = n.database_id
"""

TOP_STATEMENTS_BY_CPU_SQL = f"""
WITH {activity_plans._statement_cte('sqlQuery')},
g AS (SELECT statement_text, sum(cpu_time) AS total_cpu_ms, count(*) AS observations,
             count(DISTINCT server_id) AS servers, max(total_elapsed_time) AS max_elapsed_ms
      FROM stmts WHERE statement_text IS NOT NULL GROUP BY statement_text),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY total_cpu_ms DESC, statement_text) AS INTEGER) AS rank FROM g)
SELECT statement_text, CAST(total_cpu_ms AS BIGINT) AS total_cpu_ms, observations, servers, max_elapsed_ms, rank
FROM r WHERE rank <= 20
"""

WAIT_TYPE_SUMMARY_SQL = """
SELECT server_id, make_timestamp((epoch_us(collection_time) // 3600000000) * 3600000000) AS hour, wait_type,
       count(*) AS tasks, count(DISTINCT (collection_time, session_id)) AS sessions,
       CAST(sum(wait_duration_ms) AS BIGINT) AS total_wait_ms, max(wait_duration_ms) AS max_wait_ms
FROM (SELECT DISTINCT * FROM waiting_tasks) w GROUP BY ALL
"""

BLOCKING_INCIDENTS_SQL = f"""
WITH RECURSIVE {activity_plans.BLOCKING_CHAINS_CTE},
per_snap AS (SELECT server_id, collection_time, head_blocker, count(*) AS blocked FROM chains
             WHERE head_blocker IS NOT NULL AND head_blocker <> session_id GROUP BY ALL),
snaps AS (SELECT server_id, collection_time, row_number() OVER (PARTITION BY server_id ORDER BY collection_time) AS i
          FROM (SELECT DISTINCT server_id, collection_time FROM requests) d),
m AS (SELECT p.*, s.i - row_number() OVER (PARTITION BY p.server_id, p.head_blocker ORDER BY p.collection_time) AS isl
      FROM per_snap p JOIN snaps s ON p.server_id = s.server_id AND p.collection_time = s.collection_time)
SELECT server_id, head_blocker, min(collection_time) AS start_time, max(collection_time) AS end_time,
       count(*) AS snapshots, max(blocked) AS max_blocked
FROM m GROUP BY server_id, head_blocker, isl
"""

HEAD_BLOCKER_IMPACT_SQL = f"""
WITH RECURSIVE {activity_plans.BLOCKING_CHAINS_CTE},
el AS (SELECT server_id, collection_time, session_id, max(total_elapsed_time) AS elapsed
       FROM (SELECT DISTINCT * FROM requests) r GROUP BY ALL),
mem AS (SELECT c.*, e.elapsed FROM chains c
        LEFT JOIN el e ON c.server_id = e.server_id AND c.collection_time = e.collection_time AND c.session_id = e.session_id
        WHERE c.head_blocker IS NOT NULL AND c.head_blocker <> c.session_id),
imp AS (SELECT server_id, collection_time, head_blocker,
               count(*) FILTER (WHERE blocking_session_id = head_blocker) AS direct_blocked, count(*) AS total_blocked,
               max(depth) AS max_depth, CAST(sum(elapsed) AS BIGINT) AS blocked_elapsed_ms
        FROM mem GROUP BY ALL),
lg AS (SELECT server_id, collection_time, session_id, min(login_name) AS login_name FROM sessions GROUP BY ALL)
SELECT i.*, lg.login_name AS head_login, el.session_id IS NOT NULL AS head_has_request
FROM imp i
LEFT JOIN lg ON i.server_id = lg.server_id AND i.collection_time = lg.collection_time AND i.head_blocker = lg.session_id
LEFT JOIN el ON i.server_id = el.server_id AND i.collection_time = el.collection_time AND i.head_blocker = el.session_id
"""

BLOCKING_BY_PROGRAM_SQL = f"""
WITH RECURSIVE {activity_plans.BLOCKING_CHAINS_CTE},
w AS (SELECT server_id, collection_time, session_id, max(wait_duration_ms) AS wait FROM waiting_tasks
      WHERE blocking_session_id IS NOT NULL AND blocking_session_id <> 0 GROUP BY ALL),
s AS (SELECT DISTINCT server_id, collection_time, session_id, program_name, login_name FROM sessions)
SELECT c.server_id, CAST(c.collection_time AS DATE) AS day, s.program_name, s.login_name,
       count(DISTINCT (c.collection_time, c.head_blocker)) AS head_blockers,
       count(DISTINCT (c.collection_time, c.session_id)) AS blocked_sessions,
       CAST(sum(coalesce(w.wait, 0)) AS BIGINT) AS wait_ms
FROM chains c
LEFT JOIN s ON s.server_id = c.server_id AND s.collection_time = c.collection_time AND s.session_id = c.head_blocker
LEFT JOIN w ON w.server_id = c.server_id AND w.collection_time = c.collection_time AND w.session_id = c.session_id
WHERE c.head_blocker IS NOT NULL AND c.head_blocker <> c.session_id
GROUP BY ALL
"""

WAIT_TYPE_TREND_SQL = """
WITH t AS (SELECT server_id, CAST(date_trunc('week', collection_time) AS DATE) AS week_start, wait_type,
                  CAST(sum(wait_duration_ms) AS BIGINT) AS total_wait_ms
           FROM (SELECT * FROM waiting_tasks UNION SELECT * FROM waiting_tasks_history) u GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY server_id, week_start ORDER BY total_wait_ms DESC, wait_type) AS INTEGER) AS rank
      FROM t),
p AS (SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM t WHERE t.server_id = r.server_id AND t.week_start = r.week_start - 7)
                       THEN coalesce(b.total_wait_ms, 0) END AS previous_wait_ms
      FROM r LEFT JOIN t b ON b.server_id = r.server_id AND b.week_start = r.week_start - 7 AND b.wait_type = r.wait_type
      WHERE r.rank <= 5)
SELECT server_id, week_start, wait_type, rank, total_wait_ms, previous_wait_ms, total_wait_ms - previous_wait_ms AS change_ms,
       100 * (total_wait_ms - previous_wait_ms) / nullif(previous_wait_ms, 0) AS change_pct
FROM p
"""

LONG_RUNNING_REQUESTS_SQL = f"""
WITH {activity_plans._statement_cte('sqlQuery')},
who AS (SELECT DISTINCT server_id, collection_time, session_id, login_name, host_name FROM sessions)
SELECT s.server_id, s.collection_time, s.session_id, s.request_id, s.status, s.command, s.total_elapsed_time,
       s.cpu_time, w.login_name, w.host_name, s.statement_text
FROM stmts s LEFT JOIN who w
  ON s.server_id = w.server_id AND s.collection_time = w.collection_time AND s.session_id = w.session_id
WHERE s.total_elapsed_time > 300000 AND s.session_id > 50
"""

LOGIN_ACTIVITY_DAILY_SQL = """
WITH u AS (SELECT DISTINCT * FROM sessions WHERE is_user_process),
r AS (SELECT server_id, collection_time, session_id, count(*) AS n, sum(cpu_time) AS cpu
      FROM (SELECT DISTINCT * FROM requests) q GROUP BY ALL)
SELECT u.server_id, u.login_name, CAST(u.collection_time AS DATE) AS day, count(*) AS observations,
       count(DISTINCT u.host_name) AS hosts, count(DISTINCT u.program_name) AS programs,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS requests, CAST(coalesce(sum(r.cpu), 0) AS BIGINT) AS cpu_ms
FROM u LEFT JOIN r ON u.server_id = r.server_id AND u.collection_time = r.collection_time AND u.session_id = r.session_id
GROUP BY ALL
"""

UNENCRYPTED_CONNECTIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM connections WHERE upper(trim(encrypt_option)) = 'FALSE'),
who AS (SELECT DISTINCT server_id, collection_time, session_id, login_name FROM sessions)
SELECT c.server_id, CAST(c.collection_time AS DATE) AS day, c.net_transport, c.auth_scheme, w.login_name,
       count(*) AS observations, count(DISTINCT (c.session_id, c.connect_time)) AS distinct_connections,
       count(DISTINCT c.client_net_address) AS clients
FROM c LEFT JOIN who w ON c.server_id = w.server_id AND c.collection_time = w.collection_time AND c.session_id = w.session_id
GROUP BY ALL
"""

FLEET_INVENTORY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM server_databases),
p AS (SELECT server_id, count(*) AS n, count(*) FILTER (WHERE is_encrypted) AS enc,
             count(*) FILTER (WHERE is_read_only) AS ro, count(*) FILTER (WHERE replica_role = 2) AS sec
      FROM d GROUP BY server_id)
SELECT TRY_CAST(split_part(s.product_version, '.', 1) AS INTEGER) AS major_version, s.edition,
       count(*) AS servers, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS databases,
       CAST(coalesce(sum(p.enc), 0) AS BIGINT) AS encrypted, CAST(coalesce(sum(p.ro), 0) AS BIGINT) AS read_only,
       CAST(coalesce(sum(p.sec), 0) AS BIGINT) AS secondaries
FROM servers s LEFT JOIN p ON s.server_id = p.server_id
GROUP BY ALL
"""

SERVER_HEALTH_DAILY_SQL = f"""
WITH RECURSIVE {activity_plans.BLOCKING_CHAINS_CTE},
history AS ({counter_plans.COUNTER_HISTORY_SQL}),
io AS ({fileio_plans.FILE_IO_INTERVAL_COLLECTION_SQL}),
grid AS (SELECT server_id, CAST(d AS DATE) AS day FROM servers,
         generate_series(DATE '{HEALTH_FIRST_DAY}', DATE '{HEALTH_LAST_DAY}', INTERVAL 1 DAY) g(d)),
cd AS (SELECT server_id, CAST(collection_time AS DATE) AS day,
              min(cntr_value) FILTER (WHERE lower(rtrim(counter_name)) = 'page life expectancy') AS min_page_life,
              max(cntr_value) FILTER (WHERE lower(rtrim(counter_name)) = 'page reads/sec') AS max_page_reads_per_sec
       FROM history GROUP BY ALL),
sus AS (SELECT server_id, CAST(collection_time AS DATE) AS day, count(*) AS n FROM (
          SELECT DISTINCT server_id, collection_time, object_name, counter_name, instance_name, cntr_value, cntr_type
          FROM history WHERE
          (lower(rtrim(counter_name)) = 'page life expectancy' AND cntr_value < 500)
          OR (lower(rtrim(counter_name)) IN ('page reads/sec', 'page writes/sec') AND cntr_value > 150)
          OR (lower(rtrim(counter_name)) IN ('lazy writes/sec', 'memory grants outstanding', 'memory grants pending')
              AND cntr_value > 0)) x GROUP BY ALL),
iod AS (SELECT server_id, CAST(collection_time AS DATE) AS day, max(read_latency_ms) AS m FROM io GROUP BY ALL),
bl AS (SELECT server_id, CAST(collection_time AS DATE) AS day, count(*) AS n FROM chains WHERE depth >= 1 GROUP BY ALL),
fl AS (SELECT server_id, CAST(event_time AS DATE) AS day, count(*) AS n FROM (SELECT DISTINCT * FROM audit_events) a
       WHERE upper(trim(action_group)) = 'FAILED_LOGIN_GROUP' GROUP BY ALL)
SELECT g.server_id, g.day, cd.min_page_life, cd.max_page_reads_per_sec, coalesce(sus.n, 0) AS suspect_readings,
       iod.m AS max_read_latency_ms, coalesce(bl.n, 0) AS blocked_observations, coalesce(fl.n, 0) AS failed_logins
FROM grid g
LEFT JOIN cd ON g.server_id = cd.server_id AND g.day = cd.day
LEFT JOIN sus ON g.server_id = sus.server_id AND g.day = sus.day
LEFT JOIN iod ON g.server_id = iod.server_id AND g.day = iod.day
LEFT JOIN bl ON g.server_id = bl.server_id AND g.day = bl.day
LEFT JOIN fl ON g.server_id = fl.server_id AND g.day = fl.day
"""

DATABASE_SIZE_DAILY_SQL = """
WITH s AS (SELECT server_id, database_id, collection_time,
                  sum(size_on_disk_bytes) FILTER (WHERE file_id <> 2) / 1048576 AS data_mb,
                  sum(size_on_disk_bytes) FILTER (WHERE file_id = 2) / 1048576 AS log_mb, count(*) AS files
           FROM (SELECT DISTINCT * FROM file_stats) f GROUP BY ALL),
d AS (SELECT server_id, database_id, CAST(collection_time AS DATE) AS day, max(collection_time) AS snapshot_time
      FROM s GROUP BY ALL),
l AS (SELECT d.server_id, d.database_id, d.day, d.snapshot_time, s.data_mb, s.log_mb, s.files,
             coalesce(s.data_mb, 0) + coalesce(s.log_mb, 0) AS total_mb
      FROM d JOIN s ON d.server_id = s.server_id AND d.database_id = s.database_id AND d.snapshot_time = s.collection_time),
names AS (SELECT server_id, database_id, min(name) AS db FROM server_databases GROUP BY ALL)
SELECT l.server_id, l.database_id, n.db, l.day, l.snapshot_time, l.data_mb, l.log_mb, l.files, l.total_mb,
       l.total_mb - lag(l.total_mb) OVER (PARTITION BY l.server_id, l.database_id ORDER BY l.day) AS growth_mb
FROM l LEFT JOIN names n ON l.server_id = n.server_id AND l.database_id = n.database_id
"""

DATABASE_ACTIVITY_DAILY_SQL = f"""
WITH rates AS ({counter_plans.COUNTER_RATES_SQL}),
gauges AS ({counter_plans.COUNTER_GAUGES_SQL}),
r AS (SELECT server_id, instance_name AS database_name, collection_time, lower(rtrim(counter_name)) AS c,
             cntr_value AS v FROM rates WHERE ends_with(lower(object_name), ':databases')
      UNION ALL
      SELECT server_id, instance_name, collection_time, lower(rtrim(counter_name)), cntr_value FROM gauges
      WHERE ends_with(lower(object_name), ':databases'))
SELECT server_id, database_name, CAST(collection_time AS DATE) AS day,
       avg(v) FILTER (WHERE c = 'transactions/sec') AS avg_transactions_per_sec,
       max(v) FILTER (WHERE c = 'transactions/sec') AS max_transactions_per_sec,
       max(v) FILTER (WHERE c = 'log flushes/sec') AS max_log_flushes_per_sec,
       max(v) FILTER (WHERE c = 'percent log used') AS max_percent_log_used,
       count(v) FILTER (WHERE c = 'transactions/sec') AS transaction_readings
FROM r GROUP BY ALL
"""

INCIDENT_TIMELINE_SQL = f"""
WITH s AS (
  SELECT server_id, 'memory_pressure' AS kind, start_time AS s, end_time AS e FROM ({MEMORY_PRESSURE_EPISODES_SQL}) a
  UNION ALL SELECT server_id, 'blocking', start_time, end_time FROM ({BLOCKING_INCIDENTS_SQL}) b
  UNION ALL SELECT server_id, 'restart', estimated_start, estimated_start FROM ({SERVER_RESTARTS_SQL}) c
  UNION ALL SELECT server_id, 'missed_collection', gap_start, gap_end FROM ({SNAPSHOT_GAPS_SQL}) d
  UNION ALL
  SELECT server_id, 'failed_logins', min(event_time), max(event_time) FROM (SELECT DISTINCT * FROM audit_events) f
  WHERE upper(trim(action_group)) = 'FAILED_LOGIN_GROUP'
  GROUP BY server_id, server_principal_name, epoch_us(event_time) // 300000000 HAVING count(*) >= 10),
-- An incident starts where no earlier signal reaches to within the gap.
b AS (SELECT *, NOT EXISTS (SELECT 1 FROM s p WHERE p.server_id = s.server_id AND p.s < s.s AND p.e + INTERVAL 15 MINUTE >= s.s) AS begins FROM s),
i AS (SELECT s.*, (SELECT max(b.s) FROM b WHERE b.begins AND b.server_id = s.server_id AND b.s <= s.s) AS incident_start FROM s)
SELECT server_id, incident_start, max(e) AS incident_end, count(*) AS signals,
       list_sort(list(DISTINCT kind)) AS kinds, (list(kind ORDER BY s, kind))[1] AS first_kind
FROM i GROUP BY server_id, incident_start
"""

MIGRATION_SIZING_SQL = f"""
WITH history AS ({counter_plans.COUNTER_HISTORY_SQL}),
io AS ({fileio_plans.FILE_IO_INTERVAL_COLLECTION_SQL}),
cpu AS (SELECT lower(machine_name) AS m, quantile_disc(value, 0.95) AS v FROM ({counter_log_plans.COUNTER_LOG_INGEST_SQL}) l
        WHERE object_name = 'Processor' AND instance_name = '_Total' AND counter_name = '% Processor Time' GROUP BY ALL),
ios AS (SELECT server_id, sum(ios_per_sec) AS n FROM io GROUP BY server_id, collection_time
        HAVING bool_and(coalesce(ios_per_sec >= 0, false))),
f AS (SELECT server_id, arg_max(size_on_disk_bytes, collection_time) AS b FROM file_stats GROUP BY server_id, database_id, file_id)
SELECT v.server_id, v.server_name, cpu.v AS cpu_p95,
       (SELECT quantile_disc(cntr_value, 0.95) FROM history h
        WHERE h.server_id = v.server_id AND lower(counter_name) = 'batch requests/sec' AND cntr_value >= 0) AS batch_requests_p95,
       (SELECT max(cntr_value) // 1024 FROM history h
        WHERE h.server_id = v.server_id AND lower(counter_name) = 'total server memory (kb)') AS memory_mb,
       (SELECT CAST(quantile_disc(n, 0.95) AS BIGINT) FROM ios WHERE ios.server_id = v.server_id) AS ios_p95,
       (SELECT CAST(sum(b) // 1048576 AS BIGINT) FROM f WHERE f.server_id = v.server_id) AS data_mb
FROM servers v LEFT JOIN cpu ON cpu.m = lower(v.server_name)
"""

MEMORY_PRESSURE_CAUSES_SQL = f"""
WITH episodes AS ({MEMORY_PRESSURE_EPISODES_SQL}),
r AS (SELECT DISTINCT r.*, s.program_name, s.login_name,
             date_trunc('second', r.collection_time - to_milliseconds(r.total_elapsed_time)) AS started
      FROM requests r JOIN sessions s USING (server_id, collection_time, session_id) WHERE s.is_user_process),
latest AS (SELECT * FROM r QUALIFY row_number() OVER (
           PARTITION BY server_id, session_id, request_id, started ORDER BY collection_time DESC) = 1),
c AS (SELECT e.server_id, e.instance_name, e.start_time, e.end_time, program_name, login_name, count(*) AS requests,
             CAST(8 * sum(reads) AS BIGINT) AS reads_kb, CAST(8 * sum(logical_reads) AS BIGINT) AS logical_reads_kb,
             8 * max(granted_query_memory) AS max_granted_kb
      FROM episodes e JOIN latest l ON l.server_id = e.server_id AND l.started <= e.end_time AND l.collection_time >= e.start_time
      GROUP BY ALL)
SELECT *, reads_kb / nullif(sum(reads_kb) OVER (PARTITION BY server_id, instance_name, start_time), 0) AS reads_share FROM c
"""
