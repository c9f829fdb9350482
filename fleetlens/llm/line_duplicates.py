"""Near-repeated lines, found by an exact set-similarity join.

A line is the set of its runs of five words. All runs are ordered from rare to
frequent. Two sets of similarity t must then share a run among the first
n - ceil(t * n) + 1 of each, so only these prefixes are joined. The sizes of both
sets, the places of the shared run and a few parity bits of each set rule out most
pairs that cannot be similar; the rest are compared in full. Equal lines are one set, so a line repeated in every
document is joined once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.llm import shared
from fleetlens.llm.chunks import ROWS_PER_CHUNK, Chunks, by_chunk, find_repeated, in_chunks, is_repeated
from fleetlens.llm.sets import similar_pairs
from fleetlens.llm.words import hashed_words, mix, texts, windows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Counters of how often runs occur; runs that share one are equally rare for the order, which stays exact.
COUNTERS = 1 << 20
_COUNTER_PARTS = 16
SETS_PER_CHUNK = 1 << 16
_PLACE = np.dtype([("row", np.int64), ("line", np.int64)])


def _lines(rows: pa.Table) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All lines of the chunk as one text, and row and number of each."""
    own = texts(rows["text"].combine_chunks())
    n = np.array([text.count(b"\n") + 1 for text in own], np.int64)
    return b"\n".join(own), np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def _shingles(lines: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Line and hash of every run of five words; a shorter line is one run, an empty one has none."""
    places, values = hashed_words(lines)
    breaks = np.flatnonzero(np.frombuffer(lines, np.uint8) == ord("\n"))
    ends = np.append(np.searchsorted(places, breaks), len(places))
    counts = np.diff(ends, prepend=0)
    starts, hashes = windows(values, counts, SHINGLE_WORDS)
    line = np.repeat(np.arange(len(counts)), counts)[starts]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        n = counts[short]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        words = values[np.repeat(ends[short] - n, n) + place]
        whole = np.add.reduceat(mix(words + mix((place + 1).astype(np.uint64))), np.cumsum(n) - n)
        line, hashes = np.append(line, short), np.append(hashes, mix(whole))
    return line, hashes


def _sets(line: np.ndarray, hashes: np.ndarray, rare: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of each line, ordered by ``rare`` (below 1,024) and then by hash."""
    if not len(line):
        return line, hashes
    # One number sorts much faster than three. It has only the first bits of the hash; should these tie, all count.
    bits = int(line.max() + 1).bit_length()
    rare = np.asarray(rare, np.uint64)
    keys = line.astype(np.uint64) << np.uint64(64 - bits) | rare << np.uint64(54 - bits) | hashes >> np.uint64(10 + bits)
    order = np.argsort(keys)
    first, whole = keys[order], hashes[order]
    if np.any((first[1:] == first[:-1]) & (whole[1:] < whole[:-1])):
        order = np.lexsort((hashes, keys))
    line, hashes = line[order], hashes[order]
    new = np.append(True, (line[1:] != line[:-1]) | (hashes[1:] != hashes[:-1]))
    return line[new], hashes[new]


def _count_shingles(chunks: Chunks) -> str:
    """Count the runs of the whole corpus in a table of fixed size, stored in parts."""
    path = f"{chunks.path}/counts"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for _, rows in by_chunk(batches):
            total += np.bincount((_shingles(_lines(rows)[0])[1] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_pydict({"part": list(range(_COUNTER_PARTS)), "counts": [x.tobytes() for x in np.split(total, _COUNTER_PARTS)]})

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(x, np.int64) for batch in batches for x in batch["counts"].to_pylist())
        shared.write_array(f"{path}/{key[0].as_py()}.npy", total)
        yield pa.RecordBatch.from_pydict({"part": [key[0].as_py()]})

    counted = chunks.rows.select("text", "chunk").mapInArrow(count, "part long, counts binary").groupBy("part").applyInArrow(add, "part long")
    counted.write.format("noop").mode("overwrite").save()
    return path


def _signatures(counts_path: str, similarity: float):
    """Key, size and prefix of the set of every line that has words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.concatenate([shared.read_array(f"{counts_path}/{part}.npy") for part in range(_COUNTER_PARTS)])
        rare = np.minimum(np.ceil(16 * np.log2(counts + 1)), 1023).astype(np.uint64)
        for _, rows in by_chunk(batches):
            lines, document, number = _lines(rows)
            line, hashes = _shingles(lines)
            line, hashes = _sets(line, hashes, rare[(hashes % np.uint64(COUNTERS)).astype(np.int64)])
            if not len(line):
                continue
            own, first, sizes = np.unique(line, return_index=True, return_counts=True)
            keys = np.add.reduceat(mix(hashes), first)
            bit = np.uint64(1) << (hashes >> np.uint64(58))
            half = hashes >> np.uint64(57) & np.uint64(1)
            bits = [np.bitwise_xor.reduceat(np.where(half == side, bit, np.uint64(0)), first).view(np.int64) for side in (0, 1)]
            lengths = sizes - np.ceil(sizes * similarity - 1e-9).astype(np.int64) + 1
            prefix = hashes[np.arange(len(line)) - np.repeat(first, sizes) < np.repeat(lengths, sizes)]
            edges = np.append(0, np.cumsum(lengths)).astype(np.int32)
            columns = [
                rows["doc_id"].combine_chunks().take(pa.array(document[own])),
                rows["row"].combine_chunks().take(pa.array(document[own])),
                pa.array(number[own]),
                pa.array(keys.view(np.int64)),
                pa.array(sizes),
                *map(pa.array, bits),
                pa.ListArray.from_arrays(pa.array(edges), pa.array(prefix.view(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "line", "set_key", "size", "bits0", "bits1", "prefix"])

    return sign


def _repeated_runs(sets: Chunks) -> DataFrame:
    """One row for each run in a set's prefix that another set's prefix may have too; most have no such run."""
    path, buckets = sets.path, sets.buckets

    def hashes_of(rows: pa.Table) -> np.ndarray:
        return rows["prefix"].combine_chunks().flatten().to_numpy().view(np.uint64)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, rows in by_chunk(batches):
            hashes, lengths = hashes_of(rows), pc.list_value_length(rows["prefix"].combine_chunks()).to_numpy()
            chosen = np.flatnonzero(is_repeated(path, "repeated", chunk, hashes, buckets, np.uint32))
            own = np.repeat(np.arange(len(lengths)), lengths)[chosen]
            at = chosen - (np.cumsum(lengths, dtype=np.int64) - lengths)[own]
            table = rows.select(["set_key", "size", "bits0", "bits1", "place"]).take(pa.array(own))
            yield from table.append_column("at", pa.array(at)).append_column("run", pa.array(hashes[chosen].view(np.int64))).to_batches()

    find_repeated(sets, "repeated", lambda rows, _: (hashes_of(rows), None), np.uint32)
    return sets.rows.mapInArrow(repeated, "set_key long, size long, bits0 long, bits1 long, place struct<doc_id:long,row:long,line:long>, at long, run long")


def _similar_sizes(one: str, other: str, similarity: float) -> Column:
    """Whether two sets that share a run at given places in their orders may be similar enough."""
    a, b = F.col(f"{one}.size"), F.col(f"{other}.size")
    # Both sets share at most what lies before the run in both, and what follows from it on.
    possible = F.least(f"{one}.at", f"{other}.at") + F.least(a - F.col(f"{one}.at"), b - F.col(f"{other}.at"))
    # Every bit that differs between the sets' parities stands for at least one run that only one of them has.
    differ = sum(F.bit_count(F.col(f"{one}.{bits}").bitwiseXOR(F.col(f"{other}.{bits}"))) for bits in ("bits0", "bits1"))
    possible = F.least(possible, (a + b - differ) / 2)
    return (F.least(a, b) >= similarity * F.greatest(a, b) - 1e-9) & (possible >= similarity / (1 + similarity) * (a + b) - 1e-9)


def _with_earlier(later: DataFrame, earlier: DataFrame, similarity: float) -> DataFrame:
    """Pairs of a set and an earlier one that share a run in their prefixes and may be similar enough."""
    joined = later.alias("later").join(
        earlier.alias("earlier"),
        (F.col("later.run") == F.col("earlier.run")) & (F.col("earlier.place") < F.col("later.place")) & _similar_sizes("later", "earlier", similarity),
    )
    return joined.select(F.col("later.set_key").alias("one"), F.col("earlier.set_key").alias("other")).distinct()


def _store_places(places: DataFrame, path: str) -> None:
    """Store row and line of each ``place`` beside its chunk."""

    def store(key: tuple, rows: pa.Table) -> pa.Table:
        found = np.empty(rows.num_rows, _PLACE)
        found["row"], found["line"] = rows["row"].to_numpy(), rows["line"].to_numpy()
        shared.write_array(f"{path}/{key[0].as_py()}.npy", np.sort(found))
        return pa.table({"chunk": [key[0].as_py()]})

    chunked = places.select(F.floor(F.col("place.row") / ROWS_PER_CHUNK).alias("chunk"), "place.row", "place.line")
    chunked.groupBy("chunk").applyInArrow(store, "chunk long").write.format("noop").mode("overwrite").save()


def _places(path: str, chunk: int, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Index of the document and number of each line stored for the rows of a chunk."""
    uri = f"{path}/{chunk}.npy"
    found = shared.read_array(uri) if shared.exists(uri) else np.empty(0, _PLACE)
    own = rows["row"].to_numpy()
    at = np.minimum(np.searchsorted(own, found["row"]), len(own) - 1)
    mine = own[at] == found["row"]
    return at[mine], found["line"][mine]


def _store_sets(path: str):
    """Write the whole sets of the wanted lines, and tell where each one lies."""

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, rows in by_chunk(batches):
            document, number = _places(f"{path}/wanted", chunk, rows)
            if not len(document):
                continue
            distinct, back = np.unique(document, return_inverse=True)
            split = [text.split(b"\n") for text in texts(rows["text"].combine_chunks().take(pa.array(distinct)))]
            line, hashes = _sets(*_shingles(b"\n".join(split[d][n] for d, n in zip(back.tolist(), number.tolist(), strict=True))))
            _, first, sizes = np.unique(line, return_index=True, return_counts=True)
            name = f"{path}/sets/{uuid.uuid4().hex}"
            with shared.new_file(name) as out:
                out.write(hashes.tobytes())
            keys = np.add.reduceat(mix(hashes), first).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array([name] * len(keys)), pa.array(first), pa.array(sizes)], ["set_key", "file", "start", "size"])

    return store


def remove_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without lines that are similar to an earlier one; all columns stay.

    Earlier is by ``doc_id``, then by place. Lines are compared as sets of runs of
    five words; a shorter line only equals lines of the same words. The first of
    equal or similar lines stays, unless a line before it is similar to it. Lines
    without words stay. Null texts stay null; documents are never dropped, but a
    text may end up empty. Columns named ``row`` and ``chunk`` are used inside and
    are therefore not returned.
    """
    spark, chunks = documents.sparkSession, in_chunks(documents, "lines")
    path, rows = chunks.path, chunks.rows.select(F.col("doc_id").cast("long"), "text", "row", "chunk")
    schema = "doc_id long, row long, line long, set_key long, size long, bits0 long, bits1 long, prefix array<long>"
    lines = rows.mapInArrow(_signatures(_count_shingles(chunks), similarity), schema)
    first = F.min(F.struct(F.struct("doc_id", "row", "line").alias("place"), "size", "bits0", "bits1", "prefix")).alias("first")
    numbered = F.floor(F.monotonically_increasing_id() / SETS_PER_CHUNK).alias("chunk")
    lines.groupBy("set_key").agg(first).select("set_key", "first.*", numbered).write.parquet(f"{path}/first")
    sets = spark.read.parquet(f"{path}/first")

    _repeated_runs(Chunks(sets, path, chunks.buckets)).write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs")
    first = F.min(F.struct("place", "set_key", "size", "bits0", "bits1", "at")).alias("first")
    runs.groupBy("run").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1").select("run", "first.*").write.parquet(f"{path}/shared_runs")
    earliest = spark.read.parquet(f"{path}/shared_runs")
    _store_places(runs.select("place").distinct(), f"{path}/wanted")
    rows.mapInArrow(_store_sets(path), "set_key long, file string, start long, size long").write.parquet(f"{path}/places")
    stored = spark.read.parquet(f"{path}/places")

    # Most repeats resemble the earliest line with one of their runs. Only the others meet all lines before them.
    similar_pairs(_with_earlier(runs, earliest, similarity), stored, similarity).select(F.col("one").alias("set_key")).distinct().write.parquet(f"{path}/later/0")
    open_ = runs.join(spark.read.parquet(f"{path}/later/0"), "set_key", "left_anti")
    similar_pairs(_with_earlier(open_, runs, similarity), stored, similarity).select(F.col("one").alias("set_key")).distinct().write.parquet(f"{path}/later/1")
    later = spark.read.parquet(f"{path}/later/0", f"{path}/later/1")
    _store_places(sets.select("set_key", "place").join(later, "set_key", "left_anti"), f"{path}/kept")

    returned = [f for f in documents.schema.fields if f.name not in ("row", "chunk")]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, table in by_chunk(batches):
            kept: list[set[int]] = [set() for _ in range(table.num_rows)]
            for d, n in zip(*(x.tolist() for x in _places(f"{path}/kept", chunk, table)), strict=True):
                kept[d].add(n)
            left = [
                None if text is None else b"\n".join(line for n, line in enumerate(text.split(b"\n")) if n in stay or not line.strip())
                for text, stay in zip(table["text"].cast(pa.binary()).to_pylist(), kept, strict=True)
            ]
            at = table.schema.get_field_index("text")
            table = table.set_column(at, table.schema.field(at), pa.array(left, pa.binary()).cast(table.schema.field(at).type))
            yield from table.select([f.name for f in returned]).to_batches()

    return chunks.rows.mapInArrow(keep, StructType(returned))


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its near-repeated lines, with the number of lines before and after."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    n_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long")
    return remove_repeated_lines(documents.withColumn("n_lines", n_lines)).withColumn("n_kept", n_lines)
