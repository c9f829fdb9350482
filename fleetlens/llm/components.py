"""Connected components of a graph of any size, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetlens.session import scratch_path


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one (or itself)."""
    both = edges.union(edges.select("low", "node"))
    least = both.groupBy("node").agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    moved = edges.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.union(least)


def connected_components(edges: DataFrame) -> DataFrame:
    """Every linked ``node`` but the smallest of its component, with that smallest one as ``low``.

    ``edges`` has two columns of node numbers in any order; loops are ignored.
    Each round is stored under the checkpoint folder, so lost executors cost one
    round at most. Rounds grow with the logarithm of a component's width.
    """
    spark, path = edges.sparkSession, scratch_path(edges.sparkSession, "components")
    one, other = edges.columns
    current = edges.where(F.col(one) != F.col(other)).select(F.greatest(one, other).alias("node"), F.least(one, other).alias("low"))
    before, number = None, 0
    while True:
        seen = Observation()
        state = (F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node", "low")).alias("digest"))
        current.distinct().observe(seen, *state).write.parquet(f"{path}/{number}")
        current = spark.read.parquet(f"{path}/{number}")
        if seen.get == before:
            return current
        before, number = seen.get, number + 1
        current = _small_star(_large_star(current))
