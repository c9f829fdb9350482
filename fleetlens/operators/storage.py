"""Index size, compression and usage reports over daily ``index_stats``.

``index_stats`` has one row per index partition, level and allocation unit;
the reports below use the leaf level of in-row data. An *index* is
(server_id, collection_time, database_id, object_id, index_id) and a
*database snapshot* is (server_id, collection_time, database_id).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DB_SNAP = ["server_id", "collection_time", "database_id"]
INDEX = DB_SNAP + ["object_id", "index_id"]


def leaf_rows(index_stats: DataFrame) -> DataFrame:
    """Leaf-level in-row rows, exact repeats once."""
    return index_stats.filter((F.col("index_level") == 0) & (F.col("alloc_unit_type_desc") == "IN_ROW_DATA")).dropDuplicates()


def largest_indexes(index_stats: DataFrame, k: int = 50) -> DataFrame:
    """Top ``k`` indexes of each database snapshot by used, then reserved MB.

    MB is the page sum over partitions ``div 128`` (sum first, then divide).
    Ties break on object and index id. The rank is a ``row_number`` per
    database snapshot with a ``<= k`` filter, which Spark plans as a
    per-partition group limit before the window's shuffle output is sorted.
    """
    sizes = (
        leaf_rows(index_stats)
        .groupBy(*INDEX)
        .agg(
            F.min("schema_name").alias("schema_name"),
            F.min("table_name").alias("table_name"),
            F.expr("sum(used_page_count) div 128").alias("used_mb"),
            F.expr("sum(reserved_page_count) div 128").alias("reserved_mb"),
        )
    )
    w = Window.partitionBy(*DB_SNAP).orderBy(
        F.desc("used_mb"), F.desc("reserved_mb"), F.asc("object_id"), F.asc("index_id")
    )
    return (
        sizes.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(*INDEX, "schema_name", "table_name", "used_mb", "reserved_mb", "rank")
    )


def compression_ratio(current: str, requested: str, as_written: bool = False):
    """``100 * requested / current`` rounded half up to 4 places, as decimal(20,4).

    Computed in exact integer arithmetic on the KB counts; NULL when the
    current size is 0, -1 (a failed estimate) or absent. ``as_written=True``
    keeps the failed estimate's -1 / -1, which reads 100.
    """
    num, den = (f"abs({requested})", f"abs({current})") if as_written else (requested, current)
    scaled = F.expr(f"(CAST({num} AS DECIMAL(38,0)) * 2000000 + {den}) div (2 * {den})")
    value = (scaled.cast("decimal(24,0)") / F.lit(10000)).cast("decimal(20,4)")
    excluded = F.col(current).isin(0) if as_written else F.col(current).isin(0, -1)
    return F.when(F.col(current).isNull() | excluded, F.lit(None).cast("decimal(20,4)")).otherwise(value)


def read_write_percentage(as_written: bool = False):
    """``100 * (seeks + scans + lookups) div updates``; 100 without updates; NULL without usage.

    ``as_written=True`` gives the legacy report's unparenthesized
    ``seeks + scans + lookups div updates``.
    """
    reads = "(user_seeks + user_scans + user_lookups)"
    formula = "user_seeks + user_scans + (user_lookups div user_updates)" if as_written else f"100 * {reads} div user_updates"
    return (
        F.when(F.col("user_updates").isNull(), F.lit(None).cast("long"))
        .when(F.col("user_updates") == 0, F.lit(100).cast("long"))
        .otherwise(F.expr(formula))
    )


def compression_ratios(estimates: DataFrame, as_written: bool = False) -> DataFrame:
    """Add ``estimate_failed`` and ``compression_ratio`` to rows carrying
    ``current_kb`` and ``requested_kb`` (NULL sizes: no estimate)."""
    return estimates.withColumn("estimate_failed", F.col("current_kb") == -1).withColumn(
        "compression_ratio", compression_ratio("current_kb", "requested_kb", as_written)
    )


def index_read_write(usage: DataFrame, as_written: bool = False) -> DataFrame:
    """Add ``read_to_write_percentage`` to rows carrying the usage counts."""
    return usage.withColumn("read_to_write_percentage", read_write_percentage(as_written))


def compression_report(index_stats: DataFrame, k: int = 50, as_written: bool = False) -> DataFrame:
    """Each partition of the ``k`` largest indexes per database snapshot with
    its compression estimate and read-to-write usage.

    The estimate comes with each partition row; a failed estimate (all -1)
    keeps its -1 sizes with ``estimate_failed`` set and a NULL ratio. Usage
    is the index's own usage counts (NULL without a usage row).
    ``as_written=True`` applies the legacy report's ratio and usage formulas,
    for comparing with reports produced before.
    """
    top = largest_indexes(index_stats, k).select(*INDEX)
    parts = leaf_rows(index_stats).join(top, INDEX, "left_semi")
    est = "compression_estimate"
    parts_out = parts.select(
        *INDEX, "partition_number",
        F.col("table_name").alias("object_name"), "schema_name",
        F.col(f"{est}.requested_type").alias("compression_type"),
        F.col(f"{est}.current_kb").alias("current_kb"),
        F.col(f"{est}.requested_kb").alias("requested_kb"),
        F.col(f"{est}.sample_current_kb").alias("sample_current_kb"),
        F.col(f"{est}.sample_requested_kb").alias("sample_requested_kb"),
        "user_seeks", "user_scans", "user_lookups", "user_updates",
    )
    with_ratios = compression_ratios(parts_out, as_written)
    return index_read_write(with_ratios, as_written).select(
        *INDEX, "partition_number", "object_name", "schema_name", "compression_type", "current_kb",
        "requested_kb", "sample_current_kb", "sample_requested_kb", "estimate_failed", "compression_ratio",
        "user_seeks", "user_scans", "user_lookups", "user_updates", "read_to_write_percentage",
    )


def unused_indexes(index_stats: DataFrame) -> DataFrame:
    """Nonclustered indexes written to but never read, with their size."""
    leaf = leaf_rows(index_stats).filter(F.col("index_id") > 1)
    return (
        leaf.groupBy(*INDEX)
        .agg(
            F.min("schema_name").alias("schema_name"),
            F.min("table_name").alias("table_name"),
            F.min("index_name").alias("index_name"),
            F.max("user_seeks").alias("user_seeks"),
            F.max("user_scans").alias("user_scans"),
            F.max("user_lookups").alias("user_lookups"),
            F.max("user_updates").alias("user_updates"),
            F.expr("sum(used_page_count) div 128").alias("used_mb"),
        )
        .filter(
            F.col("user_updates").isNotNull()
            & ((F.col("user_seeks") + F.col("user_scans") + F.col("user_lookups")) == 0)
            & (F.col("user_updates") > 0)
        )
        .select(*INDEX, "schema_name", "table_name", "index_name", "user_updates", "used_mb")
    )


def fragmentation_trend(index_stats: DataFrame) -> DataFrame:
    """Change of each index's fragmentation between its first and last snapshot.

    Per snapshot the fragmentation is the greatest over the partitions; per
    index, ``min_by``/``max_by`` on time pick the first and last snapshot in
    one aggregation, keyed by index over the week.
    """
    key = ["server_id", "database_id", "object_id", "index_id"]
    per_snap = leaf_rows(index_stats).groupBy(*key, "collection_time").agg(
        F.max("avg_fragmentation_in_percent").alias("frag"), F.sum("page_count").alias("pages")
    )
    return (
        per_snap.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.min("collection_time").alias("first_time"),
            F.max("collection_time").alias("last_time"),
            F.min_by(F.struct("frag"), "collection_time").alias("_first"),
            F.max_by(F.struct("frag", "pages"), "collection_time").alias("_last"),
        )
        .select(
            *key, "snapshots", "first_time", "last_time",
            F.col("_first.frag").alias("first_fragmentation"),
            F.col("_last.frag").alias("last_fragmentation"),
            (F.col("_last.frag") - F.col("_first.frag")).alias("change"),
            F.col("_last.pages").alias("pages_last"),
        )
    )


def estimate_compression(
    df: DataFrame,
    scratch: str,
    current: str = "snappy",
    requested: str = "zstd",
    fraction: float = 0.1,
    seed: int = 17,
) -> DataFrame:
    """Estimate a table's Parquet size under two codecs from a sample.

    A ``fraction`` sample is written once per codec under ``scratch`` (a
    distributed write; nothing passes through the driver), the written
    files' sizes are summed from a ``binaryFile`` listing, and the sample
    sizes are scaled by ``1 / fraction``. Returns one row with the sample and
    scaled sizes in KB and the requested-to-current percentage.
    """
    spark: SparkSession = df.sparkSession
    sample = df.sample(fraction=fraction, seed=seed)
    sizes = {}
    for codec in (current, requested):
        path = f"{scratch}/{codec}-{uuid.uuid4().hex}"
        sample.write.option("compression", codec).parquet(path)
        sizes[codec] = (
            spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
            .agg(F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))
        )
    counted = (
        sample.agg(F.count(F.lit(1)).alias("v")).withColumn("kind", F.lit("rows"))
        .unionByName(sizes[current].select(F.col("bytes").alias("v"), F.lit("current").alias("kind")))
        .unionByName(sizes[requested].select(F.col("bytes").alias("v"), F.lit("requested").alias("kind")))
    )
    totals = counted.agg(
        F.sum(F.when(F.col("kind") == "rows", F.col("v"))).alias("sample_rows"),
        F.sum(F.when(F.col("kind") == "current", F.col("v"))).alias("_cur"),
        F.sum(F.when(F.col("kind") == "requested", F.col("v"))).alias("_req"),
    )
    return totals.select(
        F.lit(current).alias("current_type"),
        F.lit(requested).alias("requested_type"),
        F.lit(fraction).alias("fraction"),
        "sample_rows",
        F.ceil(F.col("_cur") / 1024).alias("sample_current_kb"),
        F.ceil(F.col("_req") / 1024).alias("sample_requested_kb"),
        F.ceil(F.col("_cur") / 1024 / fraction).cast("long").alias("current_kb"),
        F.ceil(F.col("_req") / 1024 / fraction).cast("long").alias("requested_kb"),
        F.round(F.col("_req") * 100.0 / F.nullif(F.col("_cur"), F.lit(0)), 2).alias("ratio_percent"),
    )
