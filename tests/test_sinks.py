"""Stored jobs: idempotent appends, incremental runs with restarts, copies, ingest."""

from __future__ import annotations

import datetime
import tempfile

import pytest
from pyspark.sql import functions as F
from fleetlens.plans import ingest
from fleetlens.sources import sinks
from fleetlens.sources.tables import table
from tests.conftest import data_dir
from tests.oracle import rows_match, spark_rows


def test_append_history_skips_stored_keys(spark):
    target = tempfile.mkdtemp(prefix="fleetlens-hist-") + "/h"
    df = spark.createDataFrame([(1, "2026-03-02 01:00:00"), (2, "2026-03-03 01:00:00")], "k int, t string").withColumn("t", F.to_timestamp("t"))
    assert sinks.append_history(df, target, ["k", "t"], "t") == 2
    assert sinks.append_history(df, target, ["k", "t"], "t") == 0
    assert spark.read.parquet(target).count() == 2


def test_new_history_shuffles_its_rows_once(spark):
    df = spark.createDataFrame([(1, "2026-03-02 01:00:00"), (1, "2026-03-02 01:00:00"), (None, "2026-03-03 01:00:00")], "k int, t string")
    df = df.withColumn("t", F.to_timestamp("t"))
    plan = sinks.distinct_in_time(df, ["t", "k"], 2_000_000)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    target = tempfile.mkdtemp(prefix="fleetlens-new-") + "/h"
    assert sinks.create_history(df, target, ["t", "k"], 2_000_000) == 2
    assert sinks.create_history(df.limit(0), f"{target}-empty", ["t", "k"], 0) == 0
    assert rows_match(spark_rows(spark.read.parquet(target).select("k", "t")), spark_rows(df.distinct()))


def test_new_history_holds_rows_in_one_sort(spark):
    schema = "k int, t timestamp, name string, share double, parts array<struct<a int, b string>>"
    time = datetime.datetime(2026, 3, 2, 1)
    rows = [(1, time, "a", 0.5, [(1, "x")]), (1, time, "A", 0.5, [(1, "x")]), (1, time, "a", float("nan"), [(1, None)]),
            (1, time, None, None, None), (1, None, "a", None, []), (None, None, None, None, None)]
    df = spark.createDataFrame([*rows, *rows, rows[0]], schema)
    history = sinks.distinct_in_time(df, ["t", "k"], 2_000_000)
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Sort ["), plan.count("Aggregate")) == (1, 0)
    assert rows_match(spark_rows(history.select(df.columns)), spark_rows(df.distinct()))
    assert history.count() == len(rows)


def test_table_copy_refuses_existing_target(spark):
    target = tempfile.mkdtemp(prefix="fleetlens-copy-") + "/copy"
    d = data_dir("sf0.01")
    copied = ingest.table_copy(spark, d, target=target)
    src = table(spark, d, "server_databases")
    assert copied.schema == src.schema
    assert rows_match(spark_rows(copied), spark_rows(src))
    with pytest.raises(Exception):
        ingest.table_copy(spark, d, target=target)
    assert spark.read.parquet(target).count() == src.count()


def test_ingest_rerun_replaces(spark):
    root = tempfile.mkdtemp(prefix="fleetlens-ingest-")
    d = data_dir("odd")
    first = {r.table_name: r for r in ingest.run_snapshot_ingest(spark, d, root, ["requests"]).collect()}
    second = {r.table_name: r for r in ingest.run_snapshot_ingest(spark, d, root, ["requests"]).collect()}
    assert first == second
    assert spark.read.parquet(f"{root}/requests").count() == first["requests"].rows_written


def test_ingest_fails_on_schema_mismatch(spark, tmp_path):
    from fleetlens.plans.ingest import ingest_snapshot

    # made-up export whose session_id was written as text
    bad = str(tmp_path / "sessions.parquet")
    spark.createDataFrame([(1, "2026-03-02 00:00:00", "51", "h", "p", "l", True)],
                          "server_id long, collection_time string, session_id string, host_name string, "
                          "program_name string, login_name string, is_user_process boolean").withColumn(
        "collection_time", F.to_timestamp("collection_time")).write.parquet(bad)
    servers = table(spark, data_dir("sf0.01"), "servers")
    with pytest.raises(Exception):
        ingest_snapshot(spark, "sessions", bad, servers, str(tmp_path / "out"))
