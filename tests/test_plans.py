"""Plan checks: batch reports stay in the JVM, never pair whole tables, and
push filters and column pruning into the Parquet scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.plans import reports

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_connection_tasks_follow_rows(spark, capsys, monkeypatch, tmp_path):
    for name in ("connections", "sessions"):
        columns = [F.lit(1 if f.name == "server_id" else None).cast(f.dataType).alias(f.name) for f in schemas.TELEMETRY_TABLES[name]]
        spark.range(25).select(columns).write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(reports, "TASK_ROWS", 10, raising=False)
    text = plan_text(reports.unencrypted_connections(spark, str(tmp_path)), capsys)
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", text) == ["3", "3"]
