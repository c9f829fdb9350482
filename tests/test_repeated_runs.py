"""Stored jobs run again and again: first runs, restarts and several exports of one day."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlens import schemas
from fleetlens.operators import governance
from fleetlens.operators.counter_log import decimal_value, latest_rollup
from fleetlens.plans.counter_log import run_counter_log_ingest
from fleetlens.plans.ingest import ingest_snapshot
from fleetlens.session import scratch_path
from fleetlens.sources import sinks
from fleetlens.sources.counter_log import read_counter_log

NOON = dt.datetime(2026, 3, 2, 12)


def test_restart_after_append_adds_no_rows_with_null_keys(spark):
    target = scratch_path(spark, "test_null_keys")
    rows = spark.createDataFrame([(1, NOON, None, 5), (1, NOON, "a", 6)], "server_id long, collection_time timestamp, instance_name string, v int")
    key = ["server_id", "collection_time", "instance_name"]
    assert [sinks.append_history(rows, target, key, "collection_time") for _ in range(2)] == [2, 0]
    assert spark.read.parquet(target).count() == 2


def test_read_errors_are_not_taken_for_a_missing_table(spark, tmp_path):
    assert not sinks.table_exists(spark, f"{tmp_path}/none")
    (tmp_path / "part.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet|footer|read"):
        sinks.table_exists(spark, str(tmp_path))


def test_second_export_of_a_day_adds_to_the_first(spark, tmp_path):
    schema, target = schemas.TELEMETRY_TABLES["sessions"], scratch_path(spark, "test_exports")
    servers = spark.createDataFrame([(1,)], "server_id long")

    def export(name, rows):
        frame = spark.createDataFrame([{"server_id": s, "collection_time": t, "session_id": i} for s, t, i in rows], schema)
        frame.write.parquet(f"{tmp_path}/{name}")
        return ingest_snapshot(spark, "sessions", f"{tmp_path}/{name}", servers, target)

    midnight = NOON.replace(hour=0)
    assert export("first", [(1, midnight, 51), (1, midnight, 52), (9, midnight, 53)]) == ("sessions", 3, 1, 0, 2)
    assert export("second", [(1, NOON, 51), (1, NOON, 51), (8, NOON, 1)]) == ("sessions", 3, 1, 1, 1)
    assert export("again", [(1, NOON, 51), (8, NOON, 1)]) == ("sessions", 2, 1, 0, 1)
    assert spark.read.parquet(f"{target}/sessions").count() == 3
    assert spark.read.parquet(f"{target}/quarantine/sessions").count() == 2


def test_only_plain_decimals_are_numbers(spark):
    texts = [" 1.5 ", "-3", ".5", "2e3", "NaN", "Infinity", "1d", "2f", " ", None]
    rows = spark.createDataFrame([(t,) for t in texts], "value string").select(decimal_value("value")).collect()
    assert [r[0] for r in rows] == [1.5, -3.0, 0.5, 2000.0, None, None, None, None, None, None]


def test_values_too_large_for_the_report_are_null(spark):
    columns = "machine_name string, aggregation_time timestamp, object_name string, counter_name string, instance_name string, maximum_value double, minimum_value double, average_value double"
    row = latest_rollup(spark.createDataFrame([("m", NOON, "o", "c", None, 1e30, 1.005, 2.0)], columns)).first()
    assert row.maximum_value is None and float(row.average_value) == 2.0


def test_wildcards_before_the_slash_allow_and_exclude(spark):
    roles = [("most", ["*"], ["Microsoft.S*/write"]), ("reader", ["Microsoft.*/read"], [])]
    found = governance.effective_permissions(
        spark.createDataFrame([("ann", "most", "/"), ("bob", "reader", "/")], "principal string, role string, scope string"),
        spark.createDataFrame(roles, "name string, actions array<string>, not_actions array<string>"),
        spark.createDataFrame([("Microsoft.Sql/write",), ("Microsoft.Sql/read",)], "operation string"),
    )
    assert {(r.principal, r.operation) for r in found.collect()} == {("ann", "Microsoft.Sql/read"), ("bob", "Microsoft.Sql/read")}


def test_malformed_notebooks_are_passed_on(spark):
    rows = spark.createDataFrame([("{broken",), ('{"id": 1, "name": "n"}',)], "document string")
    assert {r.document for r in governance.scrub_notebooks(rows).collect()} == {"{broken", '{"name":"n"}'}


@pytest.mark.parametrize("columns", ["cast(session_id as bigint) session_id", ""])
def test_exports_with_another_type_or_without_a_column_are_refused(spark, tmp_path, columns):
    servers = spark.createDataFrame([(1,)], "server_id long")
    frame = spark.createDataFrame([], schemas.TELEMETRY_TABLES["sessions"])
    others = [c for c in frame.columns if c != "session_id"]
    frame.selectExpr(*others, *filter(None, [columns])).write.parquet(f"{tmp_path}/export")
    with pytest.raises(ValueError, match="session_id"):
        ingest_snapshot(spark, "sessions", f"{tmp_path}/export", servers, scratch_path(spark, "test_refused"))


def test_counter_exports_with_different_headers_load_once(spark, tmp_path):
    # Made-up exports: the second file holds its counters in another order, and one more.
    first = '"(PDH-CSV 4.0) (UTC)(0)","\\\\h\\Memory\\Free","\\\\h\\Disk(0 C:)\\Avg. Reads"\n"03/02/2026 00:00:10.123","1"," "\n'
    second = '"(PDH-CSV 4.0) (UTC)(0)","\\\\h\\Disk(0 C:)\\Avg. Reads","\\\\h\\Memory\\Free","\\\\h\\Disk(a,b)\\x"\n"03/02/2026 00:00:20.000","2","3","4"\n'
    (tmp_path / "a.csv").write_text(first)
    (tmp_path / "b.csv").write_text(second)
    log, store = read_counter_log(spark, str(tmp_path)), scratch_path(spark, "test_mixed_headers")
    for _ in range(2):
        assert run_counter_log_ingest(spark, log, store) == {"rows_read": 5, "rows_kept": 5, "rows_quarantined": 0}
    found = [(r.counter_name, r.instance_name, r.value) for r in spark.read.parquet(f"{store}/samples").collect()]
    assert sorted(found, key=str) == sorted([("Free", None, 1.0), ("Avg. Reads", "0 C:", None), ("Avg. Reads", "0 C:", 2.0), ("Free", None, 3.0), ("x", "a,b", 4.0)], key=str)
