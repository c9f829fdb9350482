"""Benchmark passages inside training documents, found by winnowing.

Every run of ten words of a benchmark item is a window. A window is represented
by the smallest hash among its six runs of five words, and neighbouring windows
mostly share it, so few fingerprints stand for a text. Two equal windows always
have equal fingerprints: no shared span of ten words is missed. Fingerprints of
documents and benchmark meet in a join, which extends each hit by comparing the
whole windows around it.

Few fingerprints of a corpus occur in a benchmark. Tasks know most others from a
bitmap of bounded size and don't send them to the join. A benchmark too large for
the bitmap makes the join larger, and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.words import slices, texts, windows, word_hashes
from fleetlens.session import scratch_path

WINDOW_WORDS = 10
GRAM_WORDS = 5
# Largest bitmap of benchmark fingerprints that tasks get: 8 MB.
MOST_BITS = 1 << 26

# Lower-cases A-Z and turns every other ASCII byte that is no letter or digit into a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def _words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def _fingerprints(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and fingerprint of every window of ten words."""
    starts, hashes = windows(values, counts, WINDOW_WORDS)
    places, grams = windows(values, counts, GRAM_WORDS)
    at = np.zeros(len(values), np.uint64)
    at[places] = grams
    least = at[starts]
    for shift in range(1, WINDOW_WORDS - GRAM_WORDS + 1):
        least = np.minimum(least, at[starts + shift])
    return starts, hashes, least


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint, hash and size of every window of benchmark items; an item of fewer than ten words is one window."""
    for batch in slices(batches):
        values, counts = word_hashes(map(_words, texts(batch["text"])))
        owner = np.repeat(batch["item_id"].to_numpy(), counts)
        starts, hashes, least = _fingerprints(values, counts)
        found = [(least, hashes, np.full(len(starts), WINDOW_WORDS), owner[starts])]
        for size in np.unique(counts[(counts > 0) & (counts < WINDOW_WORDS)]).tolist():
            starts, hashes = windows(values, counts, size)
            whole = np.repeat(counts == size, counts)[starts]
            found.append((hashes[whole], hashes[whole], np.full(whole.sum(), size), owner[starts[whole]]))
        columns = [pa.array(np.concatenate(part).astype(np.int64)) for part in zip(*found, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["print", "window", "size", "item_id"])


def _bitmap(index: DataFrame) -> np.ndarray:
    """Bits of all fingerprints of the benchmark, at most ``MOST_BITS``, by their lowest digits."""
    bits = min(MOST_BITS, 1 << max(15, (16 * index.count()).bit_length()))
    at = F.col("print").bitwiseAND(F.lit(bits - 1)) + 1
    parts = index.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    bitmap = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for row in parts.collect():
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def _in_bitmap(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    at = prints & np.uint64(8 * len(bitmap) - 1)
    return bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0


def _document_windows(batch: pa.RecordBatch, sizes: list[int], bitmap: np.ndarray) -> pa.RecordBatch:
    """Word count of each document, and its windows that may be the benchmark's."""
    values, counts = word_hashes(map(_words, texts(batch["text"])))
    starts, hashes, least = _fingerprints(values, counts)
    new = np.flatnonzero(np.append(True, least[1:] != least[:-1])[: len(least)])
    near = np.repeat(_in_bitmap(bitmap, least[new]), np.diff(np.append(new, len(least))))
    found = [(least[near], hashes[near], np.full(near.sum(), WINDOW_WORDS), starts[near])]
    for size in sizes:
        starts, hashes = windows(values, counts, size)
        near = _in_bitmap(bitmap, hashes)
        found.append((hashes[near], hashes[near], np.full(near.sum(), size), starts[near]))
    parts = [np.concatenate(part).astype(np.int64) for part in zip(*found, strict=True)]
    order = np.argsort(parts[3], kind="stable")
    ends = np.cumsum(counts)
    edges = np.searchsorted(parts[3][order], np.append(0, ends)).astype(np.int32)
    rows = pa.StructArray.from_arrays([pa.array(part[order]) for part in parts], ["print", "window", "size", "start"])
    columns = [batch["doc_id"], batch["text_key"], pa.array(counts), pa.ListArray.from_arrays(pa.array(edges), rows)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_words", "windows"])


def _covered_words(spans: str) -> Column:
    """Number of words in the union of spans, sorted structs of start and end."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))

    def add(total: Column, span: Column) -> Column:
        end = F.greatest(total["end"], span["end"])
        return F.struct(end.alias("end"), (total["words"] + end - F.greatest(total["end"], span["start"])).alias("words"))

    return F.aggregate(F.array_sort(spans), start, add, lambda total: total["words"])


def _find(documents: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored rows of all documents with their candidate windows, and those windows that are the benchmark's."""
    spark, path = documents.sparkSession, scratch_path(documents.sparkSession, "benchmark")
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    items.mapInArrow(_item_windows, "print long, window long, size long, item_id long").distinct().write.parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    sizes = [row["size"] for row in index.where(F.col("size") < WINDOW_WORDS).select("size").distinct().collect()]
    bitmap = spark.sparkContext.broadcast(_bitmap(index))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_document_windows(batch, sizes, bitmap.value) for batch in slices(batches))

    found = documents.select(F.col("doc_id").cast("long"), "text", F.md5(F.col("text").cast("binary")).alias("text_key")).mapInArrow(
        search, "doc_id long, text_key string, n_words long, windows array<struct<print: long, window: long, size: long, start: long>>"
    )
    found.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/documents")
    rows = spark.read.parquet(f"{path}/documents")
    return rows, rows.select("row", "text_key", F.inline("windows")).join(index, ["print", "window", "size"])


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words inside a benchmark window, and the items whose windows occur.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in
    lower case. Items of fewer than ten words are one window. Null texts have no
    words; items without text or id are left out; repeated rows give repeated
    rows; an empty benchmark hits nothing. Other columns are ignored.
    """
    rows, found = _find(documents, benchmark)
    span = F.struct("start", (F.col("start") + F.col("size")).alias("end"))
    hits = found.groupBy("row").agg(F.collect_set(span).alias("spans"), F.collect_set("item_id").alias("items"))
    return rows.join(hits.select("row", _covered_words("spans").alias("hit"), "items"), "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<long>")).alias("item_ids"),
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with a benchmark item, all columns kept."""
    _, found = _find(documents, benchmark)
    hit = found.select(F.col("text_key").alias("hit_key")).distinct()
    return documents.join(hit, F.md5(F.col("text").cast("binary")) == F.col("hit_key"), "left_anti")


def decontamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark overlap of every document, its items as count and digest."""
    hits = benchmark_hits(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
