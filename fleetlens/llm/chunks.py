"""Documents in numbered chunks, and questions to all chunks about hashes.

Finding what repeats anywhere in a corpus needs every document to learn something
about its hashes from all others. Sending texts around for that, or one row for
each hash, is far more than the question needs. So documents are copied once to
shared storage in numbered chunks. Each chunk sends its distinct hashes, packed
into one array for each bucket of hashes; a bucket answers each chunk with those
that count; and the answers lie beside the chunks, one file each. Rows and memory
are bounded by the size of chunks and buckets, however often a hash occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fleetlens.llm import shared
from fleetlens.session import scratch_path

# A chunk ends with the document that fills it, so its memory follows its text.
TEXT_PER_CHUNK = 4 << 20
ROWS_PER_CHUNK = 1 << 16
# Bytes of text whose hashes one bucket gets, about 2 million words.
TEXT_PER_BUCKET = 12 << 20


@dataclass
class Chunks:
    """A copy of documents with the number of their chunk."""

    rows: DataFrame
    path: str
    buckets: int


def _row_numbers(text_per_chunk: int) -> Callable[[Column], Column]:
    """Numbers for rows by the sizes of their texts: chunk times ``ROWS_PER_CHUNK``, plus the place in the chunk."""

    @F.pandas_udf("long")
    def number(sizes: Iterator[pd.Series]) -> Iterator[pd.Series]:
        chunk, rows, filled = TaskContext.get().partitionId() << 24, 0, 0
        for batch in sizes:
            numbers = []
            for size in batch.tolist():
                if filled >= text_per_chunk or rows == ROWS_PER_CHUNK:
                    chunk, rows, filled = chunk + 1, 0, 0
                numbers.append(chunk * ROWS_PER_CHUNK + rows)
                rows, filled = rows + 1, filled + size
            yield pd.Series(numbers, dtype="int64")

    return number


def in_chunks(documents: DataFrame, name: str, text_per_chunk: int = TEXT_PER_CHUNK) -> Chunks:
    """Copy the documents' columns to shared storage, with new columns ``row`` and ``chunk``."""
    spark = documents.sparkSession
    path, size = scratch_path(spark, name), Observation()
    text_size = F.coalesce(F.octet_length("text"), F.lit(0))
    numbered = documents.withColumn("row", _row_numbers(text_per_chunk)(text_size)).withColumn("chunk", F.floor(F.col("row") / ROWS_PER_CHUNK))
    numbered.observe(size, F.sum(F.octet_length("text")).alias("bytes")).write.parquet(f"{path}/rows")
    return Chunks(spark.read.parquet(f"{path}/rows"), path, (size.get["bytes"] or 0) // TEXT_PER_BUCKET + 1)


def by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Put the rows of each chunk back together; rows of a chunk follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        numbers = batch["chunk"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
        for start, end in zip(edges, edges[1:], strict=False):
            if held and held[0]["chunk"][0].as_py() != numbers[start : start + 1].sum():
                yield held[0]["chunk"][0].as_py(), pa.Table.from_batches(held).combine_chunks()
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield held[0]["chunk"][0].as_py(), pa.Table.from_batches(held).combine_chunks()


_FLAGS = np.uint64(3)  # bits of an entry: its hash occurs again in the same chunk; it is marked


def _keys(hashes: np.ndarray, buckets: int, packed: type) -> np.ndarray:
    """What hashes are compared by: bucket and packed value, without the flags."""
    low = hashes & ~_FLAGS
    if packed is np.uint64:
        return low
    return (hashes >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | low & np.uint64(0xFFFFFFFF)


def _entries(hashes: np.ndarray, marked: np.ndarray | None) -> np.ndarray:
    """Distinct hashes with their flags."""
    entries = hashes & ~_FLAGS
    if marked is not None:
        entries |= marked.astype(np.uint64) << np.uint64(1)
    entries.sort()
    first = np.flatnonzero(np.append(True, entries[1:] >> np.uint64(2) != entries[:-1] >> np.uint64(2))[: len(entries)])
    again = np.diff(np.append(first, len(entries))) > 1
    return np.bitwise_or.reduceat(entries, first) | again if len(first) else entries


def find_repeated(
    chunks: Chunks,
    question: str,
    hashes_of: Callable[[pa.Table, int], tuple[np.ndarray, np.ndarray | None]],
    packed: type = np.uint64,
    marks: bool = False,
) -> None:
    """Find the hashes that occur twice or more in the corpus, and store for each chunk which of its own do.

    ``hashes_of`` gives the hashes of a chunk's rows. With ``marks``, it also marks
    some, and a hash counts only if it is marked somewhere. Packed as ``uint32``, half
    as much is sent, and a few hashes may be taken for repeated that are not.
    """
    path, buckets = chunks.path, chunks.buckets

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, rows in by_chunk(batches):
            entries = _entries(*hashes_of(rows, chunk))
            bucket = (entries >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            present, first = np.unique(bucket[order], return_index=True)
            parts = np.split(entries[order].astype(packed), first[1:])
            columns = [pa.array(present.astype(np.int64)), pa.array([chunk] * len(present), pa.int64()), pa.array([p.tobytes() for p in parts[: len(present)]], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "chunk", "packed"])

    def reply(key: tuple, rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, packed) for x in rows["packed"].to_pylist()]
        entries, lengths = np.concatenate(parts), [len(p) for p in parts]
        order = np.argsort(entries, kind="stable")
        ordered = entries[order]
        first = np.flatnonzero(np.append(True, ordered[1:] >> packed(2) != ordered[:-1] >> packed(2)))
        flags = np.bitwise_or.reduceat(ordered, first)
        runs = np.diff(np.append(first, len(ordered)))
        counts = (runs > 1) | (flags & packed(1) > 0)
        if marks:
            counts &= flags & packed(2) > 0
        chosen = np.empty(len(entries), bool)
        chosen[order] = np.repeat(counts, runs)
        answers = [p[c] & ~packed(3) for p, c in zip(parts, np.split(chosen, np.cumsum(lengths)[:-1]), strict=True)]
        if packed is np.uint32:
            answers = [a | np.uint64(key[0].as_py() << 32) for a in answers]
        return pa.table({"chunk": rows["chunk"], "packed": pa.array([a.tobytes() for a in answers], pa.binary())}).filter(pa.array([len(a) > 0 for a in answers]))

    def store(key: tuple, rows: pa.Table) -> pa.Table:
        found = np.sort(np.concatenate([np.frombuffer(x, np.uint64) for x in rows["packed"].to_pylist()]))
        shared.write_array(f"{path}/{question}/{key[0].as_py()}.npy", found)
        return pa.table({"chunk": [key[0].as_py()]})

    sent = chunks.rows.mapInArrow(send, "bucket long, chunk long, packed binary")
    replies = sent.groupBy("bucket").applyInArrow(reply, "chunk long, packed binary")
    replies.groupBy("chunk").applyInArrow(store, "chunk long").write.format("noop").mode("overwrite").save()


def is_repeated(chunks_path: str, question: str, chunk: int, hashes: np.ndarray, buckets: int = 1, packed: type = np.uint64) -> np.ndarray:
    """Mask of a chunk's hashes that were found to count."""
    uri = f"{chunks_path}/{question}/{chunk}.npy"
    if not len(hashes) or not shared.exists(uri):
        return np.zeros(len(hashes), bool)
    return among(_keys(hashes, buckets, packed), shared.read_array(uri))


def among(values: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Mask of the values that are in the sorted array ``found``."""
    if not len(found):
        return np.zeros(len(values), bool)
    return found[np.minimum(np.searchsorted(found, values), len(found) - 1)] == values
