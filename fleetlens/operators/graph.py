"""Groups of directly or indirectly linked servers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetlens.session import scratch_path


def smallest_linked(links: DataFrame) -> DataFrame:
    """Every linked ``node`` with the smallest node that it is linked to, directly or through others, as ``label``.

    ``links`` has ``node`` and ``other`` and holds each link in both directions.
    In every round a node and the node it points to take over the smallest label
    known two steps away, so the number of rounds grows with the logarithm of
    the longest chain. Rounds are stored: lost executors cost one round at most.
    """
    spark, path = links.sparkSession, scratch_path(links.sparkSession, "linked")
    links.distinct().write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    labels, number = links.select("node", F.col("node").alias("label")).distinct(), 0
    while True:
        far = labels.join(labels.select(F.col("node").alias("label"), F.col("label").alias("far")), "label")
        near = links.join(far.select(F.col("node").alias("other"), "far"), "other").groupBy("node").agg(F.min("far").alias("near"))
        offers = far.join(near, "node").select(F.explode(F.array(
            F.struct("node", F.least("far", "near").alias("offer"), F.col("label").alias("before")),
            F.struct(F.col("label").alias("node"), F.col("near").alias("offer"), F.lit(None).cast("long").alias("before")),
        )).alias("o")).select("o.*")
        better = offers.groupBy("node").agg(F.min("offer").alias("offer"), F.max("before").alias("before"))
        seen = Observation()
        better.select("node", F.least("offer", "before").alias("label"), "before").observe(
            seen, F.count_if(F.col("label") < F.col("before")).alias("changed")
        ).select("node", "label").write.parquet(f"{path}/{number}")
        labels, number = spark.read.parquet(f"{path}/{number}"), number + 1
        if not seen.get["changed"]:
            return labels
