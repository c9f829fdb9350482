"""Batch statement of failed-login bursts, for comparing the stream with."""

from pyspark.sql import functions as F

from fleetlens.operators import audit
from fleetlens.sources.tables import table


def bursts(spark, tables_dir, threshold=10):
    ev = audit.failed_logins(table(spark, tables_dir, "audit_events").dropDuplicates())
    start = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 300) * 300)
    return (
        ev.groupBy("server_id", "server_principal_name", start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.count_distinct("client_ip").alias("distinct_clients"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .filter(F.col("failures") >= threshold)
    )
