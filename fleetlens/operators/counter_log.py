"""OS collector counter logs: path splitting, parsing, rollups and profiles.

A collector log holds one row per sample and counter path
``\\\\HOST\\Object(instance)\\Counter``; the instance is optional and may
itself hold parentheses, and the counter name may too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SAMPLE_COLUMNS = ["machine_name", "sample_time", "object_name", "counter_name", "instance_name", "value"]
ROLLUP_COLUMNS = [
    "machine_name", "aggregation_time", "object_name", "counter_name", "instance_name",
    "minimum_value", "maximum_value", "average_value", "sample_count",
]

# Counter profiles: which paths a server of each profile collects. ``|host|``
# is filled with the server's host name and ``|sql|`` with its counter prefix
# (SQLServer, or MSSQL$<instance> for a named instance); ``*`` as a whole
# instance or whole counter matches anything.
DEFAULT_PROFILES = [
    ("migration", r"\\|host|\Processor(_Total)\% Processor Time"),
    ("migration", r"\\|host|\Memory\Available MBytes"),
    ("migration", r"\\|host|\PhysicalDisk(*)\Avg. Disk sec/Read"),
    ("migration", r"\\|host|\PhysicalDisk(*)\Avg. Disk sec/Write"),
    ("migration", r"\\|host|\PhysicalDisk(*)\Disk Reads/sec"),
    ("migration", r"\\|host|\PhysicalDisk(*)\Disk Writes/sec"),
    ("migration", r"\\|host|\|sql|:Buffer Manager\Page life expectancy"),
    ("migration", r"\\|host|\|sql|:SQL Statistics\Batch Requests/sec"),
    ("proactive", r"\\|host|\Processor(_Total)\% Processor Time"),
    ("proactive", r"\\|host|\Process(sqlservr)\% Processor Time"),
    ("proactive", r"\\|host|\Memory\Available MBytes"),
    ("proactive", r"\\|host|\Memory\Pages/sec"),
    ("proactive", r"\\|host|\PhysicalDisk(*)\*"),
    ("proactive", r"\\|host|\Network Interface(*)\Bytes Total/sec"),
    ("proactive", r"\\|host|\|sql|:Access Methods\Forwarded Records/sec"),
    ("proactive", r"\\|host|\|sql|:Buffer Manager\Page life expectancy"),
    ("proactive", r"\\|host|\|sql|:Memory Manager\Total Server Memory (KB)"),
    ("proactive", r"\\|host|\|sql|:SQL Statistics\Batch Requests/sec"),
    ("proactive", r"\\|host|\|sql|:Wait Statistics(*)\*"),
    ("cluster", r"\\|host|\Processor(*)\*"),
    ("cluster", r"\\|host|\Memory\*"),
    ("cluster", r"\\|host|\PhysicalDisk(*)\*"),
    ("cluster", r"\\|host|\Network Interface(*)\*"),
    ("cluster", r"\\|host|\|sql|:Buffer Manager\*"),
    ("cluster", r"\\|host|\|sql|:SQL Statistics\*"),
]


def split_path(path: Column) -> dict[str, Column]:
    """Parts of a counter path as columns: machine, object, instance, counter, ok.

    A path is well formed when splitting on backslashes gives exactly five
    parts, the first two empty and machine, object segment and counter
    non-empty. The instance runs from the object segment's first ``(`` to
    its last ``)`` when the segment ends with ``)``.
    """
    parts = F.split(path, r"\\", -1)
    seg = parts.getItem(3)
    ok = (
        (F.size(parts) == 5)
        & (parts.getItem(0) == "")
        & (parts.getItem(1) == "")
        & (parts.getItem(2) != "")
        & (seg != "")
        & (parts.getItem(4) != "")
    )
    has_instance = F.contains(seg, F.lit("(")) & F.endswith(seg, F.lit(")"))
    open_at = F.instr(seg, "(")
    obj = F.when(has_instance, F.substring_index(seg, "(", 1)).otherwise(seg)
    inst = F.when(has_instance, F.substring(seg, open_at + 1, F.length(seg) - open_at - 1))
    none = F.lit(None).cast(StringType())
    return {
        "machine_name": F.when(ok, parts.getItem(2)).otherwise(none),
        "object_name": F.when(ok, obj).otherwise(none),
        "instance_name": F.when(ok, inst).otherwise(none),
        "counter_name": F.when(ok, parts.getItem(4)).otherwise(none),
        "ok": F.coalesce(ok, F.lit(False)),
    }


def split_counter_paths(log: DataFrame) -> DataFrame:
    """One row per distinct path with its parts; malformed paths flagged."""
    parts = split_path(F.col("path"))
    return log.select("path").distinct().select(
        "path",
        parts["machine_name"].alias("machine_name"),
        parts["object_name"].alias("object_name"),
        parts["instance_name"].alias("instance_name"),
        parts["counter_name"].alias("counter_name"),
        (~parts["ok"]).alias("is_malformed"),
    )


def parse_paths(log: DataFrame) -> DataFrame:
    """Distinct log rows with their path parts."""
    return with_path_parts(log.dropDuplicates())


def with_path_parts(log: DataFrame) -> DataFrame:
    """Log rows with the parts of their path (``_machine`` in upper case,
    ``_object``, ``_counter``, ``_instance``) and the ``_ok`` flag."""
    parts = split_path(F.col("path"))
    return log.select(
        "*",
        F.upper(parts["machine_name"]).alias("_machine"),
        parts["object_name"].alias("_object"),
        parts["counter_name"].alias("_counter"),
        parts["instance_name"].alias("_instance"),
        parts["ok"].alias("_ok"),
    )


def parse_counter_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a raw log into (samples, quarantine).

    Samples: one row per distinct well-formed row with the machine in upper
    case and the value text trimmed and read as a number (NULL when blank or
    not a number; the row is kept). Quarantine: malformed rows with their raw
    columns and a reason. Both come from one de-duplicated, parsed scan.
    """
    return split_parsed(parse_paths(log), log.columns)


def decimal_value(col: str) -> Column:
    """A plain decimal text as double; NULL for blanks and anything else, such as ``NaN`` or ``1d``."""
    text = F.trim(col)
    return F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def split_parsed(parsed: DataFrame, raw_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(samples, quarantine) from ``parse_paths`` output."""
    samples = parsed.filter("_ok").select(
        F.col("_machine").alias("machine_name"),
        "sample_time",
        F.col("_object").alias("object_name"),
        F.col("_counter").alias("counter_name"),
        F.col("_instance").alias("instance_name"),
        decimal_value("value").alias("value"),
    )
    quarantine = parsed.filter(~F.col("_ok")).select(
        *raw_columns, F.lit("malformed counter path").alias("reason")
    )
    return samples, quarantine


def readings(log: DataFrame) -> DataFrame:
    """Machine (upper case) and time of every row that counts in rollups, repeated rows included.

    Without the de-duplication of ``parse_counter_log`` it needs no shuffle, which
    is enough to find the first machine or the newest time.
    """
    parts = split_path(F.col("path"))
    return log.filter(parts["ok"] & decimal_value("value").isNotNull()).select(
        F.upper(parts["machine_name"]).alias("machine_name"), "sample_time"
    )


ROLLUP_KEY = ["machine_name", "aggregation_time", "object_name", "counter_name", "instance_name"]
PARTIAL_SCHEMA = (
    "machine_name string, aggregation_time timestamp, object_name string, counter_name string, instance_name string, "
    "minimum_value double, maximum_value double, total_value double, sample_count long"
)


def partial_rollups(samples: DataFrame, interval_seconds: int = 3600) -> DataFrame:
    """Minimum, maximum, sum and count per machine, series and time bucket: results that can be merged.

    Buckets are ``[k*interval, (k+1)*interval)`` from 1970-01-01 UTC; only
    non-NULL values count and a bucket without any is not emitted. Machine
    names are grouped in upper case. The aggregate is partial map-side, so
    the shuffle carries one row per group and input partition.
    """
    step = interval_seconds * 1_000_000
    bucket = F.timestamp_micros(F.floor(F.unix_micros("sample_time") / step).cast("long") * step)
    return (
        samples.filter(F.col("value").isNotNull())
        .groupBy(
            F.upper("machine_name").alias("machine_name"),
            bucket.alias("aggregation_time"),
            "object_name",
            "counter_name",
            "instance_name",
        )
        .agg(
            F.min("value").alias("minimum_value"),
            F.max("value").alias("maximum_value"),
            F.sum("value").alias("total_value"),
            F.count("value").alias("sample_count"),
        )
    )


def _with_average(partials: DataFrame) -> DataFrame:
    average = (F.col("total_value") / F.col("sample_count")).alias("average_value")
    return partials.select(*[average if c == "average_value" else F.col(c) for c in ROLLUP_COLUMNS])


def merge_rollups(partials: DataFrame) -> DataFrame:
    """Rollups from partial ones of the same interval, whatever samples each part was made of."""
    return _with_average(
        partials.groupBy(*ROLLUP_KEY).agg(
            F.min("minimum_value").alias("minimum_value"),
            F.max("maximum_value").alias("maximum_value"),
            F.sum("total_value").alias("total_value"),
            F.sum("sample_count").alias("sample_count"),
        )
    )


def rollup_counters(samples: DataFrame, interval_seconds: int = 3600) -> DataFrame:
    """Minimum, maximum, average and count per machine, series and time bucket, as in ``partial_rollups``."""
    return _with_average(partial_rollups(samples, interval_seconds))


def profiles_frame(spark: SparkSession, profiles: list[tuple[str, str]] | None = None) -> DataFrame:
    schema = StructType([StructField("profile", StringType()), StructField("path_pattern", StringType())])
    return spark.createDataFrame(profiles or DEFAULT_PROFILES, schema)


def match_counter_profile(samples: DataFrame, servers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Samples that belong to their server's counter profile.

    Each server's patterns are filled in (host, SQL prefix) and split like
    paths; a sample matches a pattern with the same machine and object (case
    ignored), the same or ``*`` instance (no instance needs a NULL one) and
    the same or ``*`` counter. Profiles hold a few dozen patterns per server,
    so the join is an equi-join on (machine, object) and the wildcards are a
    residual; samples matching several patterns appear once.
    """
    srv = servers.select(
        "server_id",
        "profile",
        F.upper("server_name").alias("_machine"),
        F.when(F.col("instance_name").isNull(), F.lit("SQLServer"))
        .otherwise(F.concat(F.lit("MSSQL$"), F.rtrim("instance_name")))
        .alias("_sql"),
        F.col("server_name").alias("_host"),
    )
    filled = srv.join(profiles, "profile").withColumn(
        "_path", F.replace(F.replace("path_pattern", F.lit("|host|"), "_host"), F.lit("|sql|"), "_sql")
    )
    parts = split_path(F.col("_path"))
    patterns = filled.select(
        "server_id",
        "profile",
        "_machine",
        F.lower(parts["object_name"]).alias("_p_object"),
        parts["instance_name"].alias("_p_instance"),
        F.lower(parts["counter_name"]).alias("_p_counter"),
    ).filter(F.col("_p_object").isNotNull())
    s = samples.withColumn("_s_machine", F.upper("machine_name")).withColumn("_s_object", F.lower("object_name"))
    cond = (
        (s["_s_machine"] == patterns["_machine"])
        & (s["_s_object"] == patterns["_p_object"])
        & (
            (patterns["_p_instance"] == "*")
            | (patterns["_p_instance"].isNull() & s["instance_name"].isNull())
            | (patterns["_p_instance"] == s["instance_name"])
        )
        & ((patterns["_p_counter"] == "*") | (patterns["_p_counter"] == F.lower(s["counter_name"])))
    )
    matched = s.join(patterns, cond).select(*SAMPLE_COLUMNS, "server_id", "profile")
    return matched.dropDuplicates()


def _machine_is(machine: str) -> Column:
    return F.lower("machine_name") == machine.lower()


def list_machines(rollups: DataFrame) -> DataFrame:
    return rollups.select("machine_name").distinct()


REPORT_COLUMNS = ["machine_name", "object_name", "counter_name", "instance_name", "minimum_value", "maximum_value", "average_value"]


def machine_report(rollups: DataFrame, machine: str) -> DataFrame:
    """One machine's statistics ordered by time, object, counter; time not projected."""
    return (
        rollups.filter(_machine_is(machine))
        .orderBy("aggregation_time", "object_name", "counter_name")
        .select(*REPORT_COLUMNS)
    )


def machine_day_report(rollups: DataFrame, machine: str, day: int) -> DataFrame:
    """As ``machine_report``, for buckets on one day of the month (UTC), any month."""
    day_of_month = F.dayofmonth(F.date_from_unix_date(F.floor(F.unix_seconds("aggregation_time") / 86400).cast("int")))
    return (
        rollups.filter(_machine_is(machine) & (day_of_month == day))
        .orderBy("aggregation_time", "object_name", "counter_name")
        .select(*REPORT_COLUMNS)
    )


def counter_ratio(
    rollups: DataFrame,
    numerator: tuple[str, str] = ("SQLServer:Access Methods", "Forwarded Records/sec"),
    denominator: tuple[str, str] = ("SQLServer:SQL Statistics", "Batch Requests/sec"),
    as_written: bool = False,
) -> DataFrame:
    """Ratio of two counters' bucket averages on the same machine and time.

    Both sides are the instance-less rows of one counter. They meet in one
    grouping by machine and time, so the rollups are read once and machines
    never pair with each other. A zero denominator gives NULL.
    ``as_written=True`` groups by time alone, like the legacy report, so every
    machine pairs with every other.
    """

    def values(obj: str, ctr: str) -> Column:
        named = (F.lower("object_name") == obj.lower()) & (F.lower("counter_name") == ctr.lower())
        return F.collect_list(F.when(named, F.struct("machine_name", "average_value")))

    counters = [c.lower() for _, c in (numerator, denominator)]
    sides = (
        rollups.filter(F.col("instance_name").isNull() & F.lower("counter_name").isin(counters))
        .groupBy("aggregation_time", *([] if as_written else [F.col("machine_name").alias("_machine")]))
        .agg(values(*numerator).alias("_num"), values(*denominator).alias("_den"))
    )
    return (
        sides.select("aggregation_time", F.explode("_num").alias("_num"), "_den")
        .select("aggregation_time", "_num", F.explode("_den").alias("_den"))
        .select(
            "_num.machine_name",
            "aggregation_time",
            F.when(F.col("_den.average_value") != 0, F.col("_num.average_value") / F.col("_den.average_value")).alias("ratio"),
        )
        .orderBy("aggregation_time", "machine_name")
    )


def counter_series(rollups: DataFrame, machine: str, counters: list[str]) -> DataFrame:
    """Time-ordered bucket averages of the listed counters on one machine."""
    wanted = [c.lower() for c in counters]
    return (
        rollups.filter(_machine_is(machine) & F.lower("counter_name").isin(wanted))
        .select("aggregation_time", "object_name", "counter_name", "instance_name", "average_value")
        .orderBy("aggregation_time", "counter_name")
    )


def disk_throughput(rollups: DataFrame, machine: str, instance: str) -> DataFrame:
    """One disk's read bytes/sec, also as KB/sec, over time."""
    return (
        rollups.filter(
            _machine_is(machine)
            & (F.lower("object_name") == "physicaldisk")
            & (F.lower("counter_name") == "disk read bytes/sec")
            & (F.col("instance_name") == instance)
        )
        .select("aggregation_time", "instance_name", "average_value", (F.col("average_value") / 1024).alias("kb_per_sec"))
        .orderBy("aggregation_time")
    )


def disk_latency(rollups: DataFrame) -> DataFrame:
    """Seconds per read, also in milliseconds, for every machine and disk."""
    return rollups.filter(
        (F.lower("object_name") == "physicaldisk") & (F.lower("counter_name") == "avg. disk sec/read")
    ).select(
        "machine_name", "aggregation_time", "instance_name", "average_value",
        (F.col("average_value") * 1000).alias("latency_ms"),
    )


def _two_decimals(col: str, precision: int) -> Column:
    """Half-up rounding to two places as decimal(precision, 2); NULL when it does not fit."""
    return F.round(F.col(col).try_cast("decimal(38,10)"), 2).try_cast(f"decimal({precision},2)")


def latest_rollup(rollups: DataFrame) -> DataFrame:
    """Rows of the newest bucket over all machines, values as decimal(12,2).

    The newest time is a global aggregate joined back; it is a single row,
    so the join is broadcast.
    """
    newest = rollups.agg(F.max("aggregation_time").alias("aggregation_time"))
    return rollups.join(F.broadcast(newest), "aggregation_time").select(
        "machine_name", "object_name", "counter_name", "instance_name",
        _two_decimals("maximum_value", 12).alias("maximum_value"),
        _two_decimals("minimum_value", 12).alias("minimum_value"),
        _two_decimals("average_value", 12).alias("average_value"),
    )


def overall_summary(rollups: DataFrame) -> DataFrame:
    """Per series pooled over machines and buckets: least minimum, greatest
    maximum and the plain (unweighted) average of bucket averages."""
    return (
        rollups.groupBy("object_name", "counter_name", "instance_name")
        .agg(
            F.min("minimum_value").alias("minimum_value"),
            F.max("maximum_value").alias("maximum_value"),
            F.avg("average_value").alias("average_value"),
        )
        .select(
            "object_name", "counter_name", "instance_name",
            _two_decimals("minimum_value", 20).alias("minimum_value"),
            _two_decimals("maximum_value", 20).alias("maximum_value"),
            _two_decimals("average_value", 20).alias("average_value"),
        )
        .orderBy("object_name", "counter_name", "instance_name")
    )

