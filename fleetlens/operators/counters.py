"""Performance-counter collection: watched counters, gauges, per-second rates,
threshold suspects and the readings around them.

Input is the raw counter view exported per snapshot, one row per
(server_id, collection_time, object_name, counter_name, instance_name).
A counter *series* is (server_id, object_name, counter_name, instance_name)
with names compared after removing trailing blanks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetlens.functions import name_key, rtrim_name, whole_seconds_between

# Counter types as the server reports them.
GAUGE = 65792  # point-in-time value
PER_SECOND = 272696576  # cumulative count; the rate is its change per second

# The eleven counters the collector keeps: (object without its instance
# prefix, counter name).
WATCHED_COUNTERS = [
    ("Buffer Manager", "Total pages"),
    ("Buffer Manager", "Database pages"),
    ("Buffer Manager", "Page lookups/sec"),
    ("Buffer Manager", "Page life expectancy"),
    ("Buffer Manager", "Page reads/sec"),
    ("Buffer Manager", "Page writes/sec"),
    ("Buffer Manager", "Lazy writes/sec"),
    ("Memory Manager", "Total Server Memory (KB)"),
    ("Memory Manager", "Memory Grants Outstanding"),
    ("Memory Manager", "Memory Grants Pending"),
    ("SQL Statistics", "Batch Requests/sec"),
]

# Memory and I/O pressure thresholds: (counter name, comparison, bound). A
# reading is suspect when ``value <comparison> bound`` holds.
SUSPECT_RULES = [
    ("Page life expectancy", "<", 500),
    ("Page reads/sec", ">", 150),
    ("Page writes/sec", ">", 150),
    ("Lazy writes/sec", ">", 0),
    ("Memory Grants Outstanding", ">", 0),
    ("Memory Grants Pending", ">", 0),
]

SERIES = ["server_id", "object_name", "counter_name", "instance_name"]
SNAP = ["server_id", "collection_time"]
HISTORY_COLUMNS = [
    "server_id", "collection_time", "object_name", "counter_name", "instance_name",
    "cntr_value", "cntr_type", "is_reset",
]


def watchlist_frame(spark: SparkSession, watched: list[tuple[str, str]] | None = None) -> DataFrame:
    """The watch list as a small DataFrame of comparison keys."""
    rows = [(o.lower(), c.lower()) for o, c in (watched or WATCHED_COUNTERS)]
    schema = StructType([StructField("watch_object", StringType()), StructField("watch_counter", StringType())])
    return spark.createDataFrame(rows, schema)


def _trimmed(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("object_name", rtrim_name("object_name"))
        .withColumn("counter_name", rtrim_name("counter_name"))
        .withColumn("instance_name", rtrim_name("instance_name"))
    )


def select_counters(snapshots: DataFrame, servers: DataFrame, watched: list[tuple[str, str]] | None = None) -> DataFrame:
    """Keep the watched counters of each server, honouring its instance prefix.

    A row is kept when ``object_name`` equals the server's prefix
    (``SQLServer:`` for a default instance, ``MSSQL$<instance>:`` for a named
    one) followed by a watched object, and ``counter_name`` is that object's
    watched counter; comparisons ignore case and trailing blanks. Rows of
    servers missing from ``servers`` are dropped and exact repeats kept once.
    Names come out without trailing blanks.

    The counter-name test runs first, in the scan's stage, so only watched
    rows reach the joins and the de-duplication shuffle. The watch list is a
    fixed 11-row table and is broadcast; ``servers`` is the fleet inventory
    and is left to the planner's size-checked broadcast.
    """
    watched = watched or WATCHED_COUNTERS
    spark = snapshots.sparkSession
    counter_keys = sorted({c.lower() for _, c in watched})
    candidates = snapshots.filter(name_key("counter_name").isin(counter_keys)).dropDuplicates()
    prefixes = servers.select(
        "server_id",
        F.lower(
            F.when(F.col("instance_name").isNull(), F.lit("SQLServer:"))
            .otherwise(F.concat(F.lit("MSSQL$"), F.rtrim("instance_name"), F.lit(":")))
        ).alias("_prefix"),
    )
    keyed = (
        candidates.join(prefixes, "server_id")
        .withColumn("_object_key", name_key("object_name"))
        .filter(F.startswith(F.col("_object_key"), F.col("_prefix")))
        .withColumn("_watch_object", F.expr("substring(_object_key, length(_prefix) + 1)"))
        .withColumn("_watch_counter", name_key("counter_name"))
    )
    wl = F.broadcast(watchlist_frame(spark, watched))
    kept = keyed.join(
        wl,
        (keyed["_watch_object"] == wl["watch_object"]) & (keyed["_watch_counter"] == wl["watch_counter"]),
        "left_semi",
    )
    return _trimmed(kept.select(*snapshots.columns))


def collection_times(snapshots: DataFrame) -> DataFrame:
    """Each server's distinct collection times with the one before.

    Returns (server_id, collection_time, previous_time); ``previous_time`` is
    NULL at the server's first collection. Only two columns are scanned and
    the distinct is pre-aggregated map-side, so this table is roughly one row
    per snapshot; the window is per server over that small table.
    """
    times = snapshots.select(*SNAP).distinct()
    w = Window.partitionBy("server_id").orderBy("collection_time")
    return times.withColumn("previous_time", F.lag("collection_time").over(w))


def _rates(rows: DataFrame, times: DataFrame) -> DataFrame:
    """Per-second rates between the server's consecutive collections.

    ``lag`` over the series finds the series' previous reading; it only
    counts when it was taken at the server's immediately preceding
    collection, so a series missing from that snapshot gets no rate.
    """
    w = Window.partitionBy(*SERIES).orderBy("collection_time")
    elapsed = whole_seconds_between("previous_time", "collection_time")
    return (
        rows.filter(F.col("cntr_type") == PER_SECOND)
        .join(times, SNAP)
        .withColumn("_prev_value", F.lag("cntr_value").over(w))
        .withColumn("_prev_seen", F.lag("collection_time").over(w))
        .filter(F.col("previous_time").isNotNull() & (F.col("_prev_seen") == F.col("previous_time")))
        .withColumn("elapsed_seconds", elapsed.cast(LongType()))
        .withColumn(
            "cntr_value",
            F.when(F.col("elapsed_seconds") == 0, F.lit(None).cast(LongType())).otherwise(
                F.expr("(cntr_value - _prev_value) div elapsed_seconds")
            ),
        )
        .withColumn("is_reset", F.col("cntr_value") < 0)
        .drop("_prev_value", "_prev_seen", "previous_time")
    )


def counter_gauges(snapshots: DataFrame) -> DataFrame:
    """Gauge readings (type 65792) after each server's first collection.

    All counters count, not only the watch list; exact repeats once, names
    without trailing blanks.
    """
    first = snapshots.groupBy("server_id").agg(F.min("collection_time").alias("_first"))
    rows = _trimmed(snapshots.filter(F.col("cntr_type") == GAUGE).dropDuplicates())
    return (
        rows.join(first, "server_id")
        .filter(F.col("collection_time") > F.col("_first"))
        .select(*[c for c in snapshots.columns])
    )


def counter_rates(snapshots: DataFrame) -> DataFrame:
    """Per-second rates of cumulative counters (type 272696576).

    ``cntr_value`` becomes ``(value - previous) div elapsed_seconds``,
    truncating toward zero; NULL when both collections fall in the same
    second. ``is_reset`` marks a negative rate (a counter restart).
    """
    times = collection_times(snapshots)
    rows = _trimmed(snapshots.filter(F.col("cntr_type") == PER_SECOND).dropDuplicates())
    return _rates(rows, times).select(
        "server_id", "collection_time", "object_name", "counter_name", "instance_name",
        "cntr_value", "elapsed_seconds", "is_reset",
    )


def collect_counters(snapshots: DataFrame, servers: DataFrame, watched: list[tuple[str, str]] | None = None) -> DataFrame:
    """The whole collector: watched gauges and per-second rates as one history.

    A server's first collection only seeds state and emits nothing. Other
    counter types are dropped. Output columns are ``HISTORY_COLUMNS``;
    ``is_reset`` is NULL for gauges.

    One pass: the watched rows (one scan, one de-duplication) meet the
    server's collection times, one window per series carries the previous
    reading, and a single projection yields the gauge value or the rate.
    """
    return _history(select_counters(snapshots, servers, watched).filter(F.col("cntr_type").isin(GAUGE, PER_SECOND)), collection_times(snapshots))


def history_of_readings(readings: DataFrame) -> DataFrame:
    """The collector's output for stored readings: watched ones, and one without a counter for each collection."""
    return _history(readings.filter(F.col("counter_name").isNotNull()), collection_times(readings))


def _history(rows: DataFrame, times: DataFrame) -> DataFrame:
    """Gauge values and rates of watched readings at their servers' collection times."""
    w = Window.partitionBy(*SERIES).orderBy("collection_time")
    elapsed = whole_seconds_between("previous_time", "collection_time")
    is_rate = F.col("cntr_type") == PER_SECOND
    rate = F.when(elapsed == 0, F.lit(None).cast(LongType())).otherwise(
        F.expr("(cntr_value - _prev_value) div (unix_seconds(collection_time) - unix_seconds(previous_time))")
    )
    joined = (
        rows.join(times, SNAP)
        .withColumn("_prev_value", F.lag("cntr_value").over(w))
        .withColumn("_prev_seen", F.lag("collection_time").over(w))
        .filter(F.col("previous_time").isNotNull() & (~is_rate | (F.col("_prev_seen") == F.col("previous_time"))))
    )
    value = F.when(is_rate, rate).otherwise(F.col("cntr_value"))
    return joined.select(
        "server_id", "collection_time", "object_name", "counter_name", "instance_name",
        value.alias("cntr_value"), "cntr_type",
        F.when(is_rate, value < 0).alias("is_reset"),
    )


def suspect_condition(rules: list[tuple[str, str, int]] | None = None):
    """Boolean column: the reading breaks one of the threshold rules."""
    cond = F.lit(False)
    key = name_key("counter_name")
    for counter, op, bound in rules or SUSPECT_RULES:
        value = F.col("cntr_value")
        test = value < bound if op == "<" else value > bound
        cond = cond | ((key == counter.lower()) & test)
    return F.coalesce(cond, F.lit(False))


def counter_suspects(history: DataFrame, rules: list[tuple[str, str, int]] | None = None) -> DataFrame:
    """Distinct history rows that cross a memory or I/O pressure threshold.

    The rules are a handful of literal comparisons, so they are applied as
    one filter expression in a single scan; the object is not checked and a
    NULL value is never suspect.
    """
    cols = ["server_id", "collection_time", "object_name", "counter_name", "instance_name", "cntr_value", "cntr_type"]
    return history.filter(suspect_condition(rules)).select(*cols).distinct()


def suspect_context(history: DataFrame, rules: list[tuple[str, str, int]] | None = None) -> DataFrame:
    """Every history reading of the collection in which a suspect was seen.

    One row per (suspect, reading of the same server and collection time),
    the suspect paired with itself included; the suspect's fields carry a
    ``suspect_`` prefix.

    Plan: one window partitioned by the snapshot (server_id,
    collection_time) gathers the snapshot's distinct suspects next to each
    of its readings, and ``inline`` pairs them. The history is computed
    once and shuffled once; a partition is one snapshot's readings, and the
    fan-out is that snapshot's readings times its suspects.
    """
    suspect = F.when(
        suspect_condition(rules),
        F.struct(
            F.col("object_name").alias("suspect_object_name"),
            F.col("counter_name").alias("suspect_counter_name"),
            F.col("instance_name").alias("suspect_instance_name"),
            F.col("cntr_value").alias("suspect_cntr_value"),
        ),
    )
    readings = ["server_id", "collection_time", "object_name", "counter_name", "instance_name", "cntr_value", "cntr_type"]
    return history.select(*readings, F.collect_set(suspect).over(Window.partitionBy(*SNAP)).alias("_suspects")).select(
        *readings, F.inline("_suspects")
    )
