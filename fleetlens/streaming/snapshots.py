"""Snapshot-complete streams: blocking alerts and audit capture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators import activity, audit
from fleetlens.sources import sinks


def stream_request_snapshots(stream: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Whole request snapshots, each emitted once when the watermark passes it.

    A watermarked aggregation on (server_id, collection_time) gathers the
    snapshot's distinct wait-for edges (session ids are 16-bit, so a
    snapshot holds at most 32,767 sessions); exact repeats collapse in the
    set.
    """
    return (
        stream.withWatermark("collection_time", delay)
        .groupBy("server_id", "collection_time")
        .agg(F.collect_set(F.struct("session_id", "blocking_session_id")).alias("edges"))
    )


def blocking_alerts(snapshot_batch: DataFrame) -> DataFrame:
    """Alert rows of one released batch of snapshots: the chains with depth
    of at least 1, including self-blocking and cycles (batch operator)."""
    requests = snapshot_batch.filter(F.col("server_id").isNotNull()).select(
        "server_id", "collection_time", F.inline("edges")
    ).filter(F.col("session_id").isNotNull())
    return activity.blocking_chains(requests).filter(F.col("depth") >= 1)


RECORD_KEY = "record_key"


def capture_audit_batch(target: str):
    """A ``foreachBatch`` function storing each audited record exactly once.

    A record's key is a SHA-256 of all its columns; a batch is de-duplicated
    and anti-joined with the stored keys of the dates it touches (partition
    pruning on ``event_date``), so repeats, replays after a failure and late
    records are handled without streaming state.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = audit.filter_audit_events(batch)
        cols = [F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c in batch.columns]
        keyed = kept.withColumn(RECORD_KEY, F.sha2(F.concat_ws("\x1f", *cols), 256)).dropDuplicates([RECORD_KEY])
        sinks.append_history(keyed, target, ["event_date", RECORD_KEY], "event_time", "event_date")

    return write
