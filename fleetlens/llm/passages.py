"""Long passages that occur word for word more than once, removed from all their places.

Anchors are non-overlapping blocks of each text, so that every passage of the
given length holds a whole one. All anchors are indexed, and every run of words
as long as an anchor is looked up, at any offset. Around each hit, the passages
that contain it are compared over the whole corpus: those found elsewhere too make
up the maximal exact repeats. Groups of copies cost no more than other texts, as
places are never paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.chunks import Chunks, by_chunk, find_repeated, in_chunks, is_repeated
from fleetlens.llm.words import covered, per_document, texts, windows, word_hashes

PASSAGE_WORDS = 35


def _words(rows: pa.Table) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    words = [text.split() for text in texts(rows["text"].combine_chunks())]
    return words, *word_hashes(words)


def _find(chunks: Chunks, length: int) -> None:
    path, buckets, block = chunks.path, chunks.buckets, (length + 1) // 2

    def anchors(rows: pa.Table, _: int) -> tuple[np.ndarray, np.ndarray]:
        _, values, counts = _words(rows)
        starts, hashes = windows(values, counts, block)
        offset = starts - np.repeat(np.cumsum(counts) - counts, counts)[starts]
        return hashes, offset % block == 0

    def passages(rows: pa.Table, chunk: int) -> tuple[np.ndarray, None]:
        _, values, counts = _words(rows)
        starts, hashes = windows(values, counts, block)
        hit = np.zeros(len(values) + 1, np.int64)
        hit[starts[is_repeated(path, "anchors", chunk, hashes, buckets, np.uint32)] + 1] = 1
        before = np.cumsum(hit)
        starts, hashes = windows(values, counts, length)
        return hashes[before[starts + length - block + 1] > before[starts]], None

    find_repeated(chunks, "anchors", anchors, np.uint32, marks=True)
    find_repeated(chunks, "passages", passages)


def remove_repeated_passages(documents: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``doc_id``, words, removed words and the remaining text, its words joined by one space.

    Every word inside a run of ``passage_words`` words that starts at another
    place too, in any document, is removed. All places are judged on the input,
    so no first copy stays. Null texts have no words; repeated rows repeat each
    other. Other columns are ignored.
    """
    chunks = in_chunks(documents.select(F.col("doc_id").cast("long"), "text"), "passages")
    _find(chunks, passage_words)
    path = chunks.path

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, rows in by_chunk(batches):
            words, values, counts = _words(rows)
            starts, hashes = windows(values, counts, passage_words)
            gone = covered(starts[is_repeated(path, "passages", chunk, hashes)], passage_words, len(values))
            removed = per_document(gone, counts)
            kept = np.split(~gone, np.cumsum(counts)[:-1])
            left = [b" ".join(compress(w, k.tolist()) if n else w) for w, k, n in zip(words, kept, removed.tolist(), strict=True)]
            columns = [rows["doc_id"].combine_chunks(), pa.array(counts), pa.array(removed), pa.array(left, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    return chunks.rows.mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document, and a digest of what is left."""
    left = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
