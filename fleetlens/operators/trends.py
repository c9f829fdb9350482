"""Time-series reports over counter history and file statistics: missed
collections, pressure episodes, anomalies, forecasts, restarts, growth and
latency percentiles.

Every window here is partitioned by a server-level or series-level key over
a table that is already one row per snapshot or per reading of one series,
so no partition holds more than one series' week.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import day_of, name_key
from fleetlens.operators.fileio import FILE, database_names

EXPORT_WEEK_START = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)


def snapshot_gaps(snapshots: DataFrame, factor: float = 1.5) -> DataFrame:
    """Gaps between consecutive snapshots much longer than the server's usual one.

    ``usual`` is the lower median of the server's gaps in whole seconds; a
    gap longer than ``factor`` times it is reported with the number of
    collections missed. Servers with fewer than three snapshots give no rows.
    """
    times = snapshots.select("server_id", "collection_time").distinct()
    w = Window.partitionBy("server_id").orderBy("collection_time")
    gaps = (
        times.withColumn("gap_start", F.lag("collection_time").over(w))
        .filter(F.col("gap_start").isNotNull())
        .select(
            "server_id", "gap_start", F.col("collection_time").alias("gap_end"),
            (F.unix_seconds("collection_time") - F.unix_seconds("gap_start")).alias("gap_seconds"),
        )
    )
    by_size = Window.partitionBy("server_id").orderBy("gap_seconds")
    whole = Window.partitionBy("server_id")
    ranked = gaps.withColumn("_rn", F.row_number().over(by_size)).withColumn("_n", F.count(F.lit(1)).over(whole))
    usual = ranked.filter(F.col("_rn") == F.expr("(_n + 1) div 2")).select(
        "server_id", F.col("gap_seconds").alias("usual_seconds"), "_n"
    )
    return (
        gaps.join(usual, "server_id")
        .filter((F.col("_n") >= 2) & (F.col("gap_seconds") > F.col("usual_seconds") * factor))
        .select(
            "server_id", "gap_start", "gap_end", "gap_seconds", "usual_seconds",
            F.when(F.col("usual_seconds") == 0, F.lit(None).cast("long"))
            .otherwise(F.expr("gap_seconds div usual_seconds - 1"))
            .alias("missed"),
        )
    )


def memory_pressure_episodes(history: DataFrame, bound: int = 500) -> DataFrame:
    """Runs of consecutive page-life readings all below ``bound``.

    Gaps and islands: the difference between a reading's position in its
    series and its position among the low readings is constant along a run.
    """
    ple = history.filter(name_key("counter_name") == "page life expectancy")
    series = ["server_id", "instance_name"]
    w_all = Window.partitionBy(*series).orderBy("collection_time")
    low = F.coalesce(F.col("cntr_value") < bound, F.lit(False))
    w_low = Window.partitionBy(*series, "_low").orderBy("collection_time")
    marked = ple.withColumn("_low", low).withColumn("_i", F.row_number().over(w_all)).withColumn(
        "_j", F.row_number().over(w_low)
    )
    return (
        marked.filter("_low")
        .groupBy(*series, (F.col("_i") - F.col("_j")).alias("_island"))
        .agg(
            F.min("collection_time").alias("start_time"),
            F.max("collection_time").alias("end_time"),
            F.count(F.lit(1)).alias("readings"),
            F.min("cntr_value").alias("min_value"),
        )
        .select("server_id", "instance_name", "start_time", "end_time", "readings", "min_value")
    )


def hour_of_day(col: str) -> F.Column:
    return (F.floor(F.unix_seconds(col) / 3600) % 24).cast("int")


def counter_anomaly_flags(history: DataFrame, min_readings: int = 5, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from
    their series' mean for that UTC hour of day over the week."""
    series = ["server_id", "object_name", "counter_name", "instance_name"]
    rows = history.filter(F.col("cntr_value").isNotNull()).withColumn("_hour", hour_of_day("collection_time"))
    w = Window.partitionBy(*series, "_hour")
    stats = (
        rows.withColumn("mean", F.avg("cntr_value").over(w))
        .withColumn("_sd", F.stddev_pop("cntr_value").over(w))
        .withColumn("_n", F.count(F.lit(1)).over(w))
    )
    return (
        stats.filter((F.col("_n") >= min_readings) & (F.col("_sd") > 0))
        .withColumn("z", (F.col("cntr_value") - F.col("mean")) / F.col("_sd"))
        .filter(F.abs("z") > threshold)
        .select(*series, "collection_time", "cntr_value", "mean", "z")
    )


def counter_forecast(history: DataFrame, counter: str = "Batch Requests/sec") -> DataFrame:
    """Next-day hourly forecast of one counter per server.

    Hourly means per server are split into a daily level with a
    least-squares trend over days and an hour-of-day profile (the mean
    deviation of each hour from its day's level). The forecast for hour h of
    the day after the server's last day is the trend at that day plus the
    profile at h. All steps are grouped aggregates keyed by server.
    """
    rows = history.filter(name_key("counter_name") == counter.lower()).filter(F.col("cntr_value").isNotNull())
    hourly = rows.groupBy(
        "server_id",
        F.floor(F.unix_seconds("collection_time") / 86400).cast("long").alias("_day"),
        hour_of_day("collection_time").alias("_hour"),
    ).agg(F.avg("cntr_value").alias("_v"))
    daily = hourly.groupBy("server_id", "_day").agg(F.avg("_v").alias("_level"))
    trend = daily.groupBy("server_id").agg(
        F.regr_slope("_level", "_day").alias("_slope"),
        F.regr_intercept("_level", "_day").alias("_intercept"),
        F.avg("_level").alias("_mean_level"),
        F.max("_day").alias("_last_day"),
        F.count(F.lit(1)).alias("days"),
    )
    profile = (
        hourly.join(daily, ["server_id", "_day"])
        .groupBy("server_id", "_hour")
        .agg(F.avg(F.col("_v") - F.col("_level")).alias("_offset"), F.count(F.lit(1)).alias("history_points"))
    )
    next_day = F.col("_last_day") + 1
    level = F.coalesce(F.col("_intercept") + F.col("_slope") * next_day, F.col("_mean_level"))
    return profile.join(trend, "server_id").select(
        "server_id",
        F.timestamp_seconds(next_day * 86400 + F.col("_hour") * 3600).alias("forecast_hour"),
        F.greatest(level + F.col("_offset"), F.lit(0.0)).alias("predicted_rate"),
        "history_points", "days",
        F.lit(counter).alias("counter_name"),
    )


def server_restarts(file_stats: DataFrame) -> DataFrame:
    """Restarts seen as the time-since-start dropping between snapshots."""
    snaps = file_stats.dropDuplicates().groupBy("server_id", "collection_time").agg(F.max("sample_ms").alias("sample_ms"))
    w = Window.partitionBy("server_id").orderBy("collection_time")
    return (
        snaps.withColumn("previous_time", F.lag("collection_time").over(w))
        .withColumn("_prev_ms", F.lag("sample_ms").over(w))
        .filter(F.col("sample_ms") < F.col("_prev_ms"))
        .select(
            "server_id", F.col("collection_time").alias("restart_before"), "previous_time",
            F.timestamp_micros(F.unix_micros("collection_time") - F.col("sample_ms") * 1000).alias("estimated_start"),
        )
    )


def file_growth_trend(file_stats: DataFrame, server_databases: DataFrame, origin: datetime.datetime = EXPORT_WEEK_START) -> DataFrame:
    """Least-squares growth in MB per day of every database file."""
    origin_us = int(origin.timestamp() * 1_000_000)
    rows = file_stats.dropDuplicates().select(
        *FILE, "collection_time", "physical_name",
        ((F.unix_micros("collection_time") - F.lit(origin_us)) / 86_400_000_000).alias("_x"),
        (F.col("size_on_disk_bytes") / 1048576).alias("_y"),
    )
    per_file = rows.groupBy(*FILE).agg(
        F.count_distinct("collection_time").alias("points"),
        F.min_by("_y", "collection_time").alias("first_mb"),
        F.max_by("_y", "collection_time").alias("last_mb"),
        F.max_by("physical_name", "collection_time").alias("physical_name"),
        F.regr_slope("_y", "_x").alias("mb_per_day"),
    )
    return per_file.join(database_names(server_databases), ["server_id", "database_id"], "left").select(
        *FILE, "db", "physical_name", "points", "first_mb", "last_mb",
        F.when(F.col("points") >= 2, F.col("mb_per_day")).alias("mb_per_day"),
    )


def read_latency_intervals(file_stats: DataFrame) -> DataFrame:
    """Per-interval read latency of each file: stall rise over read rise,
    for intervals in which the read count rises."""
    w = Window.partitionBy(*FILE).orderBy("collection_time")
    rows = file_stats.dropDuplicates().select(*FILE, "collection_time", "physical_name", "num_of_reads", "io_stall_read_ms")
    return (
        rows.withColumn("_r0", F.lag("num_of_reads").over(w))
        .withColumn("_s0", F.lag("io_stall_read_ms").over(w))
        .filter(F.col("_r0").isNotNull() & (F.col("num_of_reads") > F.col("_r0")))
        .select(
            *FILE, "collection_time", "physical_name",
            ((F.col("io_stall_read_ms") - F.col("_s0")) / (F.col("num_of_reads") - F.col("_r0"))).alias("latency"),
        )
    )


def io_latency_percentiles(file_stats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of per-interval read
    latency per drive and UTC day (``percentile_approx``: a mergeable sketch
    per partition, so no group is ever gathered whole)."""
    return (
        read_latency_intervals(file_stats)
        .filter(F.col("physical_name").isNotNull())
        .groupBy(F.substring("physical_name", 1, 2).alias("drive"), day_of("collection_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("intervals"),
            F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy).alias("_p"),
        )
        .select("drive", "day", "intervals", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99"))
    )


def database_size_daily(file_stats: DataFrame, server_databases: DataFrame) -> DataFrame:
    """Daily data and log size of every database, with growth over the day before.

    A day's figures come from the database's last file snapshot of that UTC
    day: data files (every file but the log, file_id 2) and the log, in MB,
    and the number of files. ``growth_mb`` is the change of the total since
    the database's previous day with a snapshot (NULL on its first day).
    Sizes are summed per snapshot first, so the per-day pick and the window
    run over one row per database snapshot.
    """
    per_snap = file_stats.dropDuplicates().groupBy("server_id", "database_id", "collection_time").agg(
        (F.sum(F.when(F.col("file_id") != 2, F.col("size_on_disk_bytes"))) / 1048576).alias("data_mb"),
        (F.sum(F.when(F.col("file_id") == 2, F.col("size_on_disk_bytes"))) / 1048576).alias("log_mb"),
        F.count(F.lit(1)).alias("files"),
    )
    per_day = per_snap.groupBy("server_id", "database_id", day_of("collection_time").alias("day")).agg(
        F.max_by(F.struct("collection_time", "data_mb", "log_mb", "files"), "collection_time").alias("_last")
    )
    total = F.coalesce(F.col("_last.data_mb"), F.lit(0.0)) + F.coalesce(F.col("_last.log_mb"), F.lit(0.0))
    w = Window.partitionBy("server_id", "database_id").orderBy("day")
    return (
        per_day.withColumn("total_mb", total)
        .withColumn("growth_mb", F.col("total_mb") - F.lag("total_mb").over(w))
        .join(database_names(server_databases), ["server_id", "database_id"], "left")
        .select(
            "server_id", "database_id", "db", "day",
            F.col("_last.collection_time").alias("snapshot_time"),
            F.col("_last.data_mb").alias("data_mb"), F.col("_last.log_mb").alias("log_mb"),
            F.col("_last.files").alias("files"), "total_mb", "growth_mb",
        )
    )


def database_activity_daily(rates: DataFrame, gauges: DataFrame) -> DataFrame:
    """Daily workload of each database from the per-database counters.

    Per server, database (the instance of a ``...:Databases`` counter) and
    UTC day: average and peak transactions per second, peak log flushes per
    second (from the per-second rates; same-second collections, whose rate is
    NULL, are ignored), peak percent of log used (a gauge) and the number of
    transaction-rate readings. Rates and gauges are unioned and aggregated
    in one grouped pass.
    """
    def databases(df: DataFrame, value: str) -> DataFrame:
        return df.filter(F.endswith(F.lower("object_name"), F.lit(":databases"))).select(
            "server_id", F.col("instance_name").alias("database_name"), "collection_time",
            name_key("counter_name").alias("_counter"), F.col(value).alias("_v"),
        )

    rows = databases(rates, "cntr_value").unionByName(databases(gauges, "cntr_value"))
    tx = F.col("_counter") == "transactions/sec"
    return rows.groupBy("server_id", "database_name", day_of("collection_time").alias("day")).agg(
        F.avg(F.when(tx, F.col("_v"))).alias("avg_transactions_per_sec"),
        F.max(F.when(tx, F.col("_v"))).alias("max_transactions_per_sec"),
        F.max(F.when(F.col("_counter") == "log flushes/sec", F.col("_v"))).alias("max_log_flushes_per_sec"),
        F.max(F.when(F.col("_counter") == "percent log used", F.col("_v"))).alias("max_percent_log_used"),
        F.count(F.when(tx, F.col("_v"))).alias("transaction_readings"),
    )


def discrete_percentile(values: DataFrame, group: list[str], value: str, percent: int) -> DataFrame:
    """The least value of each group that at least ``percent`` percent of its values don't exceed; NULLs don't count.

    Equal values are counted before the shuffle, and the running count needs no
    more memory than a sorted partition.
    """
    counts = values.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group)
    reached = F.sum("_n").over(w.orderBy(value)) * 100 >= F.sum("_n").over(w) * percent
    return counts.withColumn("_reached", reached).filter("_reached").groupBy(*group).agg(F.min(value).alias(value))


def merge_signals(signals: DataFrame, gap: str = "15 minutes") -> DataFrame:
    """Merge each server's signals that lie close together in time into incidents.

    ``signals`` has server_id, kind, start_time and end_time. By start, a signal
    joins the incident before it if it starts at most ``gap`` after the
    latest end seen so far, which a running maximum carries along.
    """
    order = Window.partitionBy("server_id").orderBy("start_time", "end_time", "kind")
    latest_end = F.max("end_time").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start_time") > latest_end + F.expr(f"INTERVAL {gap}"), F.lit(True))
    numbered = signals.withColumn("_begins", begins.cast("int")).withColumn("_incident", F.sum("_begins").over(order))
    return numbered.groupBy("server_id", "_incident").agg(
        F.min("start_time").alias("incident_start"),
        F.max("end_time").alias("incident_end"),
        F.count(F.lit(1)).alias("signals"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
        F.min(F.struct("start_time", "kind"))["kind"].alias("first_kind"),
    ).drop("_incident")
