"""Index maintenance under the settings of each server's profile."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.maintenance import Settings
from fleetlens.plans import maintenance
from tests.conftest import data_dir

KEY = ["server_id", "collection_time", "database_id", "object_id", "index_id"]


def test_default_settings_give_the_plain_statements(spark):
    plain = maintenance.maintenance_statements(spark, data_dir("sf0.01")).select(*KEY, "statement")
    found = maintenance.index_maintenance_by_settings(spark, data_dir("sf0.01"), {}).select(*KEY, "statement")
    assert plain.count() == found.count() > 0
    assert plain.exceptAll(found).isEmpty()


@pytest.mark.parametrize(
    "settings,text",
    [
        (Settings(online=False, maxdop=4, sort_in_tempdb="ON"), "REBUILD WITH(MAXDOP=4,SORT_IN_TEMPDB=ON);"),
        (Settings(page_lock_policy="SetMDOP1"), "REBUILD WITH(MAXDOP=1,SORT_IN_TEMPDB=OFF);"),
        (Settings(maxdop=1), "REBUILD WITH (ONLINE = ON,MAXDOP=1,SORT_IN_TEMPDB=OFF);"),
    ],
)
def test_settings_change_rebuilds_of_indexes_without_page_locks(spark, settings, text):
    profiles = [row.profile for row in spark.read.parquet(f"{data_dir('sf0.01')}/servers.parquet").select("profile").distinct().collect()]
    plan = maintenance.plan_actions(spark, data_dir("sf0.01")).filter((F.col("action") == "rebuild") & F.col("online") & F.col("toggle_page_locks"))
    found = maintenance.index_maintenance_by_settings(spark, data_dir("sf0.01"), dict.fromkeys(profiles, settings))
    texts = [row.statement for row in found.join(plan.select(*KEY), KEY, "left_semi").collect()]
    assert len(texts) == plan.count() > 0
    assert all(t.endswith(text) and "PAGE_LOCKS" not in t for t in texts)
