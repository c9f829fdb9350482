"""Reports over OS collector counter logs (``counter_log``, ``servers``)."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import counter_log as L
from fleetlens.session import scratch_path
from fleetlens.sources import sinks
from fleetlens.sources.counter_log import read_counter_log
from fleetlens.sources.runs import RunStore
from fleetlens.sources.tables import table

DEFAULT_COUNTERS = ["Batch Requests/sec", "Forwarded Records/sec"]
DEFAULT_DISK = "0 C:"


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.parse_counter_log(table(spark, tables_dir, "counter_log"))[0]


def rollups(spark: SparkSession, tables_dir: str, interval_seconds: int = 3600) -> DataFrame:
    return L.rollup_counters(samples(spark, tables_dir), interval_seconds)


def first_machine(spark: SparkSession, tables_dir: str) -> str:
    """Default machine for the per-machine reports: the first name in order, empty without any.

    Only paths and values are read, so that the report itself rolls up one machine."""
    return L.readings(table(spark, tables_dir, "counter_log")).agg(F.min("machine_name")).first()[0] or ""


def first_day(spark: SparkSession, tables_dir: str, machine: str) -> int:
    """Default day of month for the day report: that of the machine's earliest reading (UTC)."""
    own = L.readings(table(spark, tables_dir, "counter_log")).filter(F.lower("machine_name") == machine.lower())
    first = own.agg(F.min(F.unix_seconds("sample_time"))).first()[0] or 0
    return (datetime.date(1970, 1, 1) + datetime.timedelta(days=first // 86400)).day


def counter_path_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.split_counter_paths(table(spark, tables_dir, "counter_log"))


def run_counter_log_ingest(spark: SparkSession, log: DataFrame, store: str) -> dict:
    """Add a log's samples to ``store/samples`` and its malformed rows to
    ``store/quarantine``, both partitioned by sample date.

    Loading the same log again adds nothing, and earlier logs stay. Returns this
    log's rows read, and its distinct rows kept and quarantined."""
    parsed = L.parse_paths(log).cache()
    try:
        good, bad = L.split_parsed(parsed, log.columns)
        sinks.append_history(good, f"{store}/samples", good.columns, "sample_time", "sample_date")
        sinks.append_history(bad, f"{store}/quarantine", bad.columns, "sample_time", "sample_date")
        counts = parsed.agg(F.count_if("_ok"), F.count_if(~F.col("_ok"))).first()
        return {"rows_read": log.count(), "rows_kept": counts[0], "rows_quarantined": counts[1]}
    finally:
        parsed.unpersist()


def run_counter_csv_load(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Add the readings of a folder of wide CSV exports to ``store/samples``; return all stored samples.

    Every value goes to the counter that heads its column in its own file. Cells
    without a number are not readings. Equal readings are stored once, however they
    are spread over files, columns and loads. Columns whose header is no
    counter path go to ``store/quarantine``.
    """
    log = read_counter_log(spark, folder)
    good, bad = L.parse_counter_log(log.filter(L.decimal_value("value").isNotNull()))
    sinks.append_history(good.distinct(), f"{store}/samples", good.columns, "sample_time", "sample_date")
    sinks.append_history(bad, f"{store}/quarantine", bad.columns, "sample_time", "sample_date")
    return sinks.read_history(spark, f"{store}/samples", L.SAMPLE_COLUMNS, good.schema)


def counter_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the collector log into a fresh store and return the stored samples."""
    store, log = scratch_path(spark, "counter_log_ingest"), table(spark, tables_dir, "counter_log")
    run_counter_log_ingest(spark, log, store)
    return sinks.read_history(spark, f"{store}/samples", L.SAMPLE_COLUMNS, L.parse_counter_log(log)[0].schema)


def run_counter_log_rollup(spark: SparkSession, log: DataFrame, store: str, interval_seconds: int = 3600) -> DataFrame:
    """Add a log to the rollups of a store, and return all of them.

    A run rolls up only rows that the store has not seen and keeps the result in
    a form that merges with those of other runs, partitioned by bucket date. Late,
    split and repeated logs therefore give the rollups of a single run, and reports
    read the small stored table instead of the logs.
    """
    runs = RunStore(spark, f"{store}/every_{interval_seconds}_seconds")
    run = runs.begin()
    runs.append(runs.not_stored(log, "log", "sample_time"), "log", run, "sample_time")
    if sinks.table_exists(spark, f"{runs.path}/log"):  # an empty first log leaves no file
        new, _ = L.split_parsed(L.with_path_parts(runs.of_run("log", run, log.schema)), log.columns)
        runs.append(L.partial_rollups(new, interval_seconds), "rollups", run, "aggregation_time")
    runs.finish(run)
    return stored_rollups(spark, store, interval_seconds)


def stored_rollups(spark: SparkSession, store: str, interval_seconds: int = 3600) -> DataFrame:
    """The rollups of all logs added to a store, as input for the reports in ``operators.counter_log``."""
    stored = RunStore(spark, f"{store}/every_{interval_seconds}_seconds").finished("rollups")
    return L.merge_rollups(spark.createDataFrame([], L.PARTIAL_SCHEMA) if stored is None else stored)


def counter_log_rollup(spark: SparkSession, tables_dir: str, interval_seconds: int = 3600) -> DataFrame:
    """Roll the log up into a fresh store and return the stored rollups."""
    return run_counter_log_rollup(spark, table(spark, tables_dir, "counter_log"), scratch_path(spark, "counter_log_rollup"), interval_seconds)


def counter_profile_match(spark: SparkSession, tables_dir: str, profiles=None) -> DataFrame:
    return L.match_counter_profile(
        samples(spark, tables_dir), table(spark, tables_dir, "servers"), L.profiles_frame(spark, profiles)
    )


def machine_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.list_machines(rollups(spark, tables_dir))


def machine_report(spark: SparkSession, tables_dir: str, machine: str | None = None) -> DataFrame:
    return L.machine_report(rollups(spark, tables_dir), machine or first_machine(spark, tables_dir))


def machine_day_report(spark: SparkSession, tables_dir: str, machine: str | None = None, day: int | None = None) -> DataFrame:
    machine = machine or first_machine(spark, tables_dir)
    return L.machine_day_report(rollups(spark, tables_dir), machine, day or first_day(spark, tables_dir, machine))


def counter_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.counter_ratio(rollups(spark, tables_dir))


def counter_series(spark: SparkSession, tables_dir: str, machine: str | None = None, counters: list[str] | None = None) -> DataFrame:
    return L.counter_series(rollups(spark, tables_dir), machine or first_machine(spark, tables_dir), counters or DEFAULT_COUNTERS)


def disk_read_throughput(spark: SparkSession, tables_dir: str, machine: str | None = None, instance: str = DEFAULT_DISK) -> DataFrame:
    return L.disk_throughput(rollups(spark, tables_dir), machine or first_machine(spark, tables_dir), instance)


def disk_read_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.disk_latency(rollups(spark, tables_dir))


def latest_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the newest reading first, so that only the samples of its hour are rolled up."""
    log = table(spark, tables_dir, "counter_log")
    newest = L.readings(log).agg(F.max(F.unix_seconds("sample_time"))).first()[0] or 0
    hour = datetime.datetime.fromtimestamp(newest // 3600 * 3600, datetime.UTC)
    return L.latest_rollup(L.rollup_counters(L.parse_counter_log(log.filter(F.col("sample_time") >= F.lit(hour)))[0]))


def rollup_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.overall_summary(rollups(spark, tables_dir))


# Reference SQL (DuckDB dialect) for the reports above, with their default
# parameters (first machine in order, first day present, disk '0 C:').

_SPLIT_SQL = """split AS (
  SELECT *, string_split(path, '\\') AS parts FROM (SELECT DISTINCT * FROM counter_log) l),
parsed AS (
  SELECT *, parts[4] AS seg,
         coalesce(len(parts) = 5 AND parts[1] = '' AND parts[2] = '' AND parts[3] <> ''
                  AND parts[4] <> '' AND parts[5] <> '', false) AS ok
  FROM split),
samples AS (
  SELECT upper(parts[3]) AS machine_name, sample_time,
         CASE WHEN contains(seg, '(') AND ends_with(seg, ')') THEN split_part(seg, '(', 1) ELSE seg END AS object_name,
         parts[5] AS counter_name,
         CASE WHEN contains(seg, '(') AND ends_with(seg, ')')
              THEN substring(seg, instr(seg, '(') + 1, length(seg) - instr(seg, '(') - 1) END AS instance_name,
         TRY_CAST(trim(value) AS DOUBLE) AS value
  FROM parsed WHERE ok)"""

COUNTER_LOG_INGEST_SQL = f"WITH {_SPLIT_SQL} SELECT * FROM samples"

COUNTER_PATH_SPLIT_SQL = """
WITH p AS (SELECT path, string_split(path, '\\') AS parts FROM (SELECT DISTINCT path FROM counter_log) d),
q AS (SELECT *, parts[4] AS seg,
             coalesce(len(parts) = 5 AND parts[1] = '' AND parts[2] = '' AND parts[3] <> ''
                      AND parts[4] <> '' AND parts[5] <> '', false) AS ok FROM p)
SELECT path,
       CASE WHEN ok THEN parts[3] END AS machine_name,
       CASE WHEN ok THEN (CASE WHEN contains(seg, '(') AND ends_with(seg, ')') THEN split_part(seg, '(', 1) ELSE seg END) END AS object_name,
       CASE WHEN ok AND contains(seg, '(') AND ends_with(seg, ')')
            THEN substring(seg, instr(seg, '(') + 1, length(seg) - instr(seg, '(') - 1) END AS instance_name,
       CASE WHEN ok THEN parts[5] END AS counter_name,
       NOT ok AS is_malformed
FROM q
"""

_ROLLUP_SQL = f"""{_SPLIT_SQL},
rollups AS (
  SELECT machine_name, make_timestamp((epoch_us(sample_time) // 3600000000) * 3600000000) AS aggregation_time,
         object_name, counter_name, instance_name,
         min(value) AS minimum_value, max(value) AS maximum_value, avg(value) AS average_value,
         count(value) AS sample_count
  FROM samples WHERE value IS NOT NULL
  GROUP BY ALL),
pick AS (SELECT m.machine, (SELECT min(aggregation_time) FROM rollups r WHERE lower(r.machine_name) = lower(m.machine)) AS t0
         FROM (SELECT min(machine_name) AS machine FROM rollups) m)"""

COUNTER_LOG_ROLLUP_SQL = f"WITH {_ROLLUP_SQL} SELECT * FROM rollups"

MACHINE_LIST_SQL = f"WITH {_ROLLUP_SQL} SELECT DISTINCT machine_name FROM rollups"

_REPORT_COLS = "machine_name, object_name, counter_name, instance_name, minimum_value, maximum_value, average_value"

MACHINE_REPORT_SQL = f"""WITH {_ROLLUP_SQL}
SELECT {_REPORT_COLS} FROM rollups WHERE lower(machine_name) = lower((SELECT machine FROM pick))"""

MACHINE_DAY_REPORT_SQL = f"""WITH {_ROLLUP_SQL}
SELECT {_REPORT_COLS} FROM rollups
WHERE lower(machine_name) = lower((SELECT machine FROM pick))
  AND day(aggregation_time) = (SELECT day(t0) FROM pick)"""

COUNTER_RATIO_SQL = f"""WITH {_ROLLUP_SQL}
SELECT n.machine_name, n.aggregation_time,
       CASE WHEN d.average_value = 0 THEN NULL ELSE n.average_value / d.average_value END AS ratio
FROM rollups n JOIN rollups d ON n.machine_name = d.machine_name AND n.aggregation_time = d.aggregation_time
WHERE lower(n.object_name) = 'sqlserver:access methods' AND lower(n.counter_name) = 'forwarded records/sec'
  AND n.instance_name IS NULL
  AND lower(d.object_name) = 'sqlserver:sql statistics' AND lower(d.counter_name) = 'batch requests/sec'
  AND d.instance_name IS NULL"""

COUNTER_SERIES_SQL = f"""WITH {_ROLLUP_SQL}
SELECT aggregation_time, object_name, counter_name, instance_name, average_value FROM rollups
WHERE lower(machine_name) = lower((SELECT machine FROM pick))
  AND lower(counter_name) IN ('batch requests/sec', 'forwarded records/sec')"""

DISK_READ_THROUGHPUT_SQL = f"""WITH {_ROLLUP_SQL}
SELECT aggregation_time, instance_name, average_value, average_value / 1024 AS kb_per_sec FROM rollups
WHERE lower(machine_name) = lower((SELECT machine FROM pick)) AND lower(object_name) = 'physicaldisk'
  AND lower(counter_name) = 'disk read bytes/sec' AND instance_name = '0 C:'"""

DISK_READ_LATENCY_SQL = f"""WITH {_ROLLUP_SQL}
SELECT machine_name, aggregation_time, instance_name, average_value, average_value * 1000 AS latency_ms
FROM rollups WHERE lower(object_name) = 'physicaldisk' AND lower(counter_name) = 'avg. disk sec/read'"""

LATEST_ROLLUP_SQL = f"""WITH {_ROLLUP_SQL}
SELECT machine_name, object_name, counter_name, instance_name,
       TRY_CAST(round(maximum_value::DECIMAL(38,10), 2) AS DECIMAL(12,2)) AS maximum_value,
       TRY_CAST(round(minimum_value::DECIMAL(38,10), 2) AS DECIMAL(12,2)) AS minimum_value,
       TRY_CAST(round(average_value::DECIMAL(38,10), 2) AS DECIMAL(12,2)) AS average_value
FROM rollups WHERE aggregation_time = (SELECT max(aggregation_time) FROM rollups)"""

ROLLUP_SUMMARY_SQL = f"""WITH {_ROLLUP_SQL}
SELECT object_name, counter_name, instance_name,
       TRY_CAST(round(min(minimum_value)::DECIMAL(38,10), 2) AS DECIMAL(20,2)) AS minimum_value,
       TRY_CAST(round(max(maximum_value)::DECIMAL(38,10), 2) AS DECIMAL(20,2)) AS maximum_value,
       TRY_CAST(round(avg(average_value)::DECIMAL(38,10), 2) AS DECIMAL(20,2)) AS average_value
FROM rollups GROUP BY object_name, counter_name, instance_name"""


_PROFILE_VALUES_SQL = ",\n  ".join(f"('{profile}', '{pattern}')" for profile, pattern in L.DEFAULT_PROFILES)

COUNTER_PROFILE_MATCH_SQL = f"""WITH {_SPLIT_SQL},
prof(profile, path_pattern) AS (VALUES
  {_PROFILE_VALUES_SQL}),
srv AS (SELECT server_id, profile, upper(server_name) AS machine, server_name AS host,
               CASE WHEN instance_name IS NULL THEN 'SQLServer' ELSE 'MSSQL$' || rtrim(instance_name) END AS sqlp
        FROM servers),
pp AS (SELECT s.server_id, s.profile, s.machine,
              string_split(replace(replace(p.path_pattern, '|host|', s.host), '|sql|', s.sqlp), '\\') AS parts
       FROM srv s JOIN prof p ON s.profile = p.profile),
pat AS (SELECT server_id, profile, machine,
               lower(CASE WHEN contains(parts[4], '(') AND ends_with(parts[4], ')') THEN split_part(parts[4], '(', 1)
                          ELSE parts[4] END) AS p_object,
               CASE WHEN contains(parts[4], '(') AND ends_with(parts[4], ')')
                    THEN substring(parts[4], instr(parts[4], '(') + 1, length(parts[4]) - instr(parts[4], '(') - 1) END AS p_instance,
               lower(parts[5]) AS p_counter
        FROM pp)
SELECT DISTINCT s.machine_name, s.sample_time, s.object_name, s.counter_name, s.instance_name, s.value, p.server_id, p.profile
FROM samples s JOIN pat p
  ON upper(s.machine_name) = p.machine AND lower(s.object_name) = p.p_object
 AND (p.p_instance = '*' OR (p.p_instance IS NULL AND s.instance_name IS NULL) OR p.p_instance = s.instance_name)
 AND (p.p_counter = '*' OR p.p_counter = lower(s.counter_name))"""
