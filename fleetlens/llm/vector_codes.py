"""Vectors compressed to a few bits: product quantisation with codebooks learned by Lloyd's rounds.

Every vector is cut into parts, and each part is coded as the nearest of a few
entries. While the entries are learned, a part lives with the owner of its entry: one
of several, by salt, so that no owner grows with the corpus. A round sends only those
parts to a new owner whose nearest entry has changed. Owners store what arrives and
never change it: whether a member has left since follows from the entries of the
rounds since then. So a lost executor costs one task, and each stored table is final.

Components are whole numbers, and all arithmetic on them is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import shared
from fleetlens.session import scratch_path

PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Steps between 0 and 1.
RESOLUTION = 4096
# Vectors whose parts share a salt: an owner holds at most one part of each.
VECTORS_PER_SALT = 1 << 18
_MEMBERS = "position int, entry int, salt int, members binary, total array<long>, size long"


@dataclass
class Codebooks:
    """Entries by part of the vector: an array of parts x entries x components, and its exact kind of number."""

    entries: np.ndarray
    exact: type

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _whole(vectors: np.ndarray) -> np.ndarray:
    """Components as whole numbers, rounded down."""
    return np.floor(vectors.astype(np.float64) * RESOLUTION).astype(np.int64)


def _nearest(members: np.ndarray, entries: np.ndarray, exact: type) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry, the first of equally near ones, and the squared distance to it."""
    members, entries = members.astype(exact), entries.astype(exact)
    beyond = (entries * entries).sum(axis=1) - 2 * (members @ entries.T)
    index = beyond.argmin(axis=1)
    return index, (beyond[np.arange(len(members)), index] + (members * members).sum(axis=1)).astype(np.int64)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not null and has only finite components."""
    return vectors.where(F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))


def _by_entry(position: int, salt: int, entries: np.ndarray, members: np.ndarray) -> Iterator[tuple]:
    """One row for each entry, with its members as bytes."""
    order = np.argsort(entries, kind="stable")
    present, first = np.unique(entries[order], return_index=True)
    for entry, moved in zip(present.tolist(), np.split(members[order], first[1:]), strict=False):
        yield position, entry, salt, moved.tobytes(), None, 0


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.int64()]
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [x.split()[0] for x in _MEMBERS.split(", ")])


def learn_codebooks(vectors: DataFrame, key: str, column: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for the usable vectors, starting from those with the smallest keys.

    Each round assigns every part to its nearest entry, then moves the entry to the
    mean of its parts, rounded down; entries without parts stay. Fewer vectors
    than ``entries`` give as many entries, and none give none. Repeated rows count
    each time. All vectors must have one length, a multiple of ``parts``; other
    lengths and components too large for exact 64-bit distances raise ValueError.
    """
    spark, rows = vectors.sparkSession, usable(vectors, column).select(F.col(key).alias("key"), F.col(column).alias("vector"))
    length, largest = F.size("vector"), F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double"))))
    n, shortest, longest, peak = rows.agg(F.count("key"), F.min(length), F.max(length), F.max(largest)).first()
    if not n:
        return Codebooks(np.empty((parts, 0, 0), np.int64), np.int64)
    width, peak = shortest // parts, int((peak or 0) * RESOLUTION) + 1
    if shortest != longest or shortest % parts or 4 * width * peak**2 >= 1 << 63:
        raise ValueError(f"vectors of {shortest} to {longest} components up to {peak / RESOLUTION} can't be cut into {parts} parts and compared exactly")
    exact = np.float64 if 4 * width * peak**2 < 1 << 53 else np.int64
    packed, salts = np.min_scalar_type(-peak), n // VECTORS_PER_SALT + 1
    first = rows.orderBy("key", "vector").limit(entries).collect()
    books = [_whole(np.array([row.vector for row in first])).reshape(len(first), parts, width).transpose(1, 0, 2)]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            cut = _whole(batch["vector"].flatten().to_numpy(zero_copy_only=False)).reshape(-1, parts, width)
            yield _rows([row for p in range(parts) for row in _by_entry(p, (task + number) % salts, _nearest(cut[:, p], books[0][p], exact)[0], cut[:, p].astype(packed))])

    def leave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                position, entry, members = row["position"], row["entry"], np.frombuffer(row["members"], packed).reshape(-1, width)
                for book in books[row["arrived"] + 1 : -1]:
                    members = members[_nearest(members, book[position], exact)[0] == entry]
                nearest, _ = _nearest(members, books[-1][position], exact)
                stay = nearest == entry
                stayed = (position, entry, row["salt"], b"", members[stay].sum(axis=0, dtype=np.int64).tolist(), int(stay.sum()))
                yield _rows([stayed, *_by_entry(position, row["salt"], nearest[~stay], members[~stay])])

    def arrive(owner: tuple, rows: pa.Table) -> pa.Table:
        members = np.frombuffer(b"".join(rows["members"].to_pylist()), packed).reshape(-1, width)
        stayed = [total for total in rows["total"].to_pylist() if total]
        total = np.sum([members.sum(axis=0, dtype=np.int64), *stayed], axis=0, dtype=np.int64)
        row = (*(key.as_py() for key in owner), members.tobytes(), total.tolist(), len(members) + sum(rows["size"].to_pylist()))
        return pa.Table.from_batches([_rows([row])])

    path = scratch_path(spark, "vector_codes")
    for number in range(rounds):
        if number:
            resident = [spark.read.parquet(f"{path}/{k}").where(F.octet_length("members") > 0).withColumn("arrived", F.lit(k)) for k in range(number)]
            moved = resident[0]
            for more in resident[1:]:
                moved = moved.union(more)
            moved = moved.mapInArrow(leave, _MEMBERS)
        else:
            moved = rows.select("vector").mapInArrow(settle, _MEMBERS)
        moved.groupBy("position", "entry", "salt").applyInArrow(arrive, _MEMBERS).write.parquet(f"{path}/{number}")
        sums = spark.read.parquet(f"{path}/{number}").select("position", "entry", "size", F.posexplode("total").alias("component", "total"))
        book = books[-1].copy()
        for p, e, c, total, size in sums.groupBy("position", "entry", "component").agg(F.sum("total"), F.sum("size")).collect():
            book[p, e, c] = total // size if size else book[p, e, c]
        if np.array_equal(book, books[-1]):
            break  # nothing moves any more
        books.append(book)
    shared.remove_folder(path)
    return Codebooks(books[-1], exact)


def encode_vectors(vectors: DataFrame, column: str, books: Codebooks) -> DataFrame:
    """Add ``code`` (the entry of each part, two hex digits) and ``error``, the squared distance to the coded vector.

    Rows without a usable vector go; columns named ``code`` and ``error`` are replaced.
    """

    @F.pandas_udf("struct<code:string,error:long>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes, errors = np.empty((len(batch), len(books.entries)), np.uint8), np.zeros(len(batch), np.int64)
            if len(batch):
                cut = _whole(np.stack(batch)).reshape(len(batch), len(books.entries), -1)
                for p, entries in enumerate(books.entries):
                    codes[:, p], error = _nearest(cut[:, p], entries, books.exact)
                    errors += error
            yield pd.DataFrame({"code": [code.tobytes().hex() for code in codes], "error": errors})

    coded = F.col(column)
    return usable(vectors, column).withColumns({"code": encode(coded)["code"], "error": encode(coded)["error"]})


def vector_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of all vectors of its label and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    books = learn_codebooks(vectors, "vec_id", "embedding")
    path = scratch_path(spark, "vector_codes")
    encode_vectors(vectors, "embedding", books).select("vec_id", "label", "code", "error").write.parquet(path)
    coded = spark.read.parquet(path)
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
