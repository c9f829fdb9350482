"""Jaccard similarity of stored sets.

Candidates come from an exact join: with all members ordered from rare to frequent,
two sets of similarity t share one among the first n - ceil(t * n) + 1 of each. Pairs
are confirmed on all their members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import shared

# Counters of how often members occur; members that share one are equally rare for the order, which stays exact.
COUNTERS = 1 << 20


def _confirm(similarity: float):
    """The pairs whose whole sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for row in batch.to_pylist():
                one, other = (shared.read_numbers(p["file"], p["start"], p["size"]) for p in (row["a"], row["b"]))
                both = np.concatenate([one, other])
                both.sort()
                union = 1 + np.count_nonzero(both[1:] != both[:-1])
                similar.append(100 * (len(both) - union) >= round(100 * similarity) * union)
            yield batch.select(["one", "other"]).filter(pa.array(similar, pa.bool_()))

    return confirm


def similar_pairs(pairs: DataFrame, places: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``one``, ``other``) whose sets are at least so similar.

    ``places`` tells for each id (its first column) in which stored file the
    sorted members lie: ``file``, ``start`` and ``size``.
    """
    found = places.select(F.col(places.columns[0]).alias("id"), F.struct("file", "start", "size").alias("place"))
    placed = pairs.join(found.select(F.col("id").alias("one"), F.col("place").alias("a")), "one")
    placed = placed.join(found.select(F.col("id").alias("other"), F.col("place").alias("b")), "other")
    return placed.select("one", "other", "a", "b").mapInArrow(_confirm(similarity), "one long, other long")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many sets hold the members of each counter."""
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for file, start, size in zip(*(batch[c].to_pylist() for c in ("file", "start", "size")), strict=True):
            np.add.at(total, (shared.read_numbers(file, start, size) % np.uint64(COUNTERS)).astype(np.int64), 1)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])


def _prefixes(counts: np.ndarray, similarity: float):
    """The rarest members of each set, one of which every similar set shares."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for file, start, size in zip(*(batch[c].to_pylist() for c in ("file", "start", "size")), strict=True):
                members = shared.read_numbers(file, start, size)
                order = np.lexsort((members, counts[(members % np.uint64(COUNTERS)).astype(np.int64)]))
                found.append(members[order[: size - int(np.ceil(size * similarity - 1e-9)) + 1]].view(np.int64))
            edges = np.cumsum([0, *map(len, found)]).astype(np.int32)
            prefix = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(found) if found else np.empty(0, np.int64)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["root"], batch["size"], prefix], ["doc_id", "root", "size", "prefix"])

    return prefixes


def stored(frame: DataFrame, path: str) -> DataFrame:
    """The frame, written and read again, so that joins deal it anew and can split frequent keys."""
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def pairs_across(sets: DataFrame, similarity: float, path: str) -> DataFrame:
    """All pairs (``one``, ``other``) with different ``root`` that may be so similar, and some that are not.

    ``sets`` has ``doc_id``, ``root`` and the place of the stored members: ``file``,
    ``start`` and ``size``. Of each member's sets, those of its most frequent root
    meet only the others, so one large group costs no more than its size. Steps are
    stored under ``path``, a new folder.
    """
    counts, counted = np.zeros(COUNTERS, np.int64), sets.select("file", "start", "size").mapInArrow(_count, "counter long, n long")
    table = counted.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts[table["counter"].to_numpy()] = table["n"].to_numpy()
    prefixes = stored(sets.mapInArrow(_prefixes(counts, similarity), "doc_id long, root long, size long, prefix array<long>"), f"{path}/prefixes")
    members = prefixes.select("doc_id", "root", "size", F.posexplode("prefix").alias("at", "member"))

    # Similar sets share at least this part of their summed sizes, all of it from the first shared member on.
    part = similarity / (1 + similarity)
    early = F.max(F.expr("size - at") >= 2 * part * F.col("size") - 1e-9).alias("early")
    roots = members.groupBy("member", "root").agg(F.count(F.lit(1)).alias("n"), early)
    most = roots.groupBy("member").agg(F.max(F.struct("n", "root"))["root"].alias("most"), F.count(F.lit(1)).alias("roots"), F.max("early").alias("early"))
    most = stored(most.where("roots > 1 and early").select("member", "most"), f"{path}/most")
    members = stored(members.join(most, "member"), f"{path}/members")
    a, b = members.where("root != most").alias("a"), members.alias("b")
    shared_part = F.least(F.expr("a.size - a.at"), F.expr("b.size - b.at")) >= part * F.expr("a.size + b.size") - 1e-9
    alike = F.expr("least(a.size, b.size)") >= similarity * F.expr("greatest(a.size, b.size)") - 1e-9
    pairs = a.join(b, F.expr("a.member = b.member and a.root != b.root") & alike & shared_part)
    return pairs.select(F.expr("least(a.doc_id, b.doc_id)").alias("one"), F.expr("greatest(a.doc_id, b.doc_id)").alias("other")).distinct()
