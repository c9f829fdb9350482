"""Stored rollups: any split, order and repetition of logs gives the rollups of one run."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

import pytest

from fleetlens import schemas
from fleetlens.operators import counter_log as L
from fleetlens.plans import counter_log
from fleetlens.session import scratch_path
from tests.conftest import data_dir

START = datetime(2024, 5, 1, 22, 0, tzinfo=UTC)


def made_up_log() -> list[tuple]:
    """Readings of two machines over two days, with repeated, malformed and blank ones."""
    pick = random.Random(3)
    paths = [r"\\h1\Memory\Pages/sec", r"\\H1\Memory\Pages/sec", r"\\h2\PhysicalDisk(0 C:)\Disk Reads/sec", "no path"]
    rows = [(pick.choice(paths), START + timedelta(minutes=pick.randrange(0, 1800, 20)), pick.choice(["1", "2.5", "40", "", "x"])) for _ in range(400)]
    return [tuple({"path": p, "sample_time": t, "value": v}[c] for c in schemas.COUNTER_LOG.names) for p, t, v in rows]


def rows_of(df) -> list[tuple]:
    return sorted(((*r[:8], r[8]) for r in df.select(*L.ROLLUP_COLUMNS).collect()), key=repr)


def test_any_split_gives_the_rollups_of_one_run(spark):
    rows = made_up_log()
    expected = rows_of(L.rollup_counters(L.parse_counter_log(spark.createDataFrame(rows, schemas.COUNTER_LOG))[0]))
    store = scratch_path(spark, "rollup_parts")
    for part in (rows[250:], rows[:300], rows[100:120]):
        stored = counter_log.run_counter_log_rollup(spark, spark.createDataFrame(part, schemas.COUNTER_LOG), store)
    assert expected and rows_of(stored) == expected
    assert L.list_machines(counter_log.stored_rollups(spark, store)).count() == 2


def test_a_broken_run_leaves_nothing_behind(spark):
    rows, store = made_up_log(), scratch_path(spark, "rollup_broken")
    log = spark.createDataFrame(rows, schemas.COUNTER_LOG)
    once = rows_of(counter_log.run_counter_log_rollup(spark, log.limit(100), store))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(counter_log.RunStore, "finish", lambda *_: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            counter_log.run_counter_log_rollup(spark, log, store)
    assert rows_of(counter_log.stored_rollups(spark, store)) == once
    assert rows_of(counter_log.run_counter_log_rollup(spark, log, store)) == rows_of(L.rollup_counters(L.parse_counter_log(log)[0]))


def test_empty_and_malformed_logs_have_no_rollups(spark):
    store = scratch_path(spark, "rollup_empty")
    assert counter_log.run_counter_log_rollup(spark, spark.createDataFrame([], schemas.COUNTER_LOG), store).count() == 0
    bad = [r for r in made_up_log() if "no path" in r]
    assert counter_log.run_counter_log_rollup(spark, spark.createDataFrame(bad, schemas.COUNTER_LOG), store).count() == 0


@pytest.mark.parametrize("report", ["machine_report", "counter_series", "disk_read_throughput", "counter_ratio", "latest_rollup"])
def test_reports_read_the_log_once(spark, capsys, report):
    getattr(counter_log, report)(spark, data_dir("sf0.001")).explain(mode="formatted")
    scans = capsys.readouterr().out.count("ReadSchema")
    assert scans <= (2 if report == "latest_rollup" else 1)


def test_sorted_reports_keep_their_order(spark):
    store = scratch_path(spark, "rollup_order")
    rolled = counter_log.run_counter_log_rollup(spark, spark.createDataFrame(made_up_log(), schemas.COUNTER_LOG), store)
    h1 = [r for r in sorted(rolled.collect(), key=lambda r: (r.aggregation_time, r.object_name, r.counter_name)) if r.machine_name == "H1"]
    assert [tuple(r) for r in L.machine_report(rolled, "h1").collect()] == [tuple(r[c] for c in L.REPORT_COLUMNS) for r in h1]
    second = [r for r in h1 if r.aggregation_time.astimezone(UTC).day == 2]
    assert [tuple(r) for r in L.machine_day_report(rolled, "h1", 2).collect()] == [tuple(r[c] for c in L.REPORT_COLUMNS) for r in second]
    assert [r.aggregation_time for r in L.counter_series(rolled, "h1", ["pages/SEC"]).collect()] == [r.aggregation_time for r in h1]
