"""Sinks: table copies, idempotent history appends and versioned state.

Every write goes to a path the caller names (on a cluster, a folder under the
shared checkpoint root); nothing here deletes data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.functions import day_of


def copy_table(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Create ``target`` with ``df``'s schema and rows; fail if it already exists.

    ``errorifexists`` makes the second copy to the same target raise and
    leaves the first copy untouched.
    """
    df.write.mode("errorifexists").format(fmt).save(target)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if none has been written.

    Only a missing or empty folder counts as no table; any other read error
    (permissions, storage) is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    return read_table(spark, path) is not None


def append_history(
    df: DataFrame,
    target: str,
    key: list[str],
    time_col: str,
    date_col: str = "collection_date",
) -> int:
    """Append rows to a history table partitioned by date, skipping stored keys.

    A retried or repeated run adds no row whose ``key`` is already stored;
    NULL key values equal each other. The input is evaluated once, and only
    the stored partitions of its own dates are read for the check. Rows are range-partitioned
    on (date, time) before the write, so a busy day spreads over many tasks
    and every file holds one contiguous stretch of time. Returns the number
    of rows appended.
    """
    spark = df.sparkSession
    staged = df.withColumn(date_col, day_of(time_col)).cache()
    try:
        new = staged
        if table_exists(spark, target):
            dates = [row[0] for row in staged.select(date_col).distinct().collect()]
            known = F.col(date_col).isin([d for d in dates if d is not None])
            stored = spark.read.parquet(target).filter(known | F.col(date_col).isNull() if None in dates else known)
            stored = stored.select(*[F.col(k).alias(f"_stored_{k}") for k in key])
            same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in key])
            new = staged.join(stored, same, "left_anti")
        n = new.count()
        if n:
            (
                new.repartitionByRange(date_col, time_col)
                .sortWithinPartitions(date_col, time_col)
                .write.mode("append")
                .partitionBy(date_col)
                .parquet(target)
            )
        return n
    finally:
        staged.unpersist()


TASK_ROWS = 500_000


def distinct_in_time(df: DataFrame, order: list[str], rows: int, date_col: str = "collection_date") -> DataFrame:
    """Distinct rows with their date, sorted by ``order``, whose first column is the time.

    The one shuffle that brings each stretch of time together for its file also brings
    repeats together. One sort, by ``order`` and then all other columns, puts them side by
    side, so a task holds its rows once. ``rows``, the table's row count, sets the number
    of tasks, so that none grows with the table.
    """
    dated = df.withColumn(date_col, day_of(order[0])).repartitionByRange(rows // TASK_ROWS + 1, date_col, *order)
    others = [c for c in df.columns if c not in order]
    equal_rows = Window.partitionBy(date_col, *order, *others).orderBy(date_col)
    distinct = dated.withColumn("_copy", F.row_number().over(equal_rows)).filter("_copy = 1").drop("_copy")
    return distinct.sortWithinPartitions(date_col, *order)


def create_history(df: DataFrame, target: str, order: list[str], rows: int, date_col: str = "collection_date") -> int:
    """Write the distinct rows of a table as a new history, partitioned by date; returns their number."""
    distinct_in_time(df, order, rows, date_col).write.mode("append").partitionBy(date_col).parquet(target)
    stored = read_table(df.sparkSession, target)
    return 0 if stored is None else stored.count()


def read_history(spark: SparkSession, target: str, columns: list[str], schema: StructType) -> DataFrame:
    """Read a history table back with its declared columns (partition column dropped).

    Before anything was appended, the result is empty, with the columns of ``schema``.
    """
    stored = read_table(spark, target)
    return (spark.createDataFrame([], schema) if stored is None else stored).select(*columns)


def newest_snapshot(df: DataFrame, group: list[str], time_col: str = "collection_time") -> DataFrame:
    """Rows at each group's newest time (the state the next run starts from)."""
    newest = df.groupBy(*group).agg(F.max(time_col).alias("_newest"))
    return df.join(newest, group).filter(F.col(time_col) == F.col("_newest")).drop("_newest")
