"""Near-duplicate documents: MinHash, banding, verified links and connected components.

Texts with equal sets of word shingles are one node. The least values of 128
universal hash functions make a signature; texts that agree in a whole band of
four values meet. Within a band, texts are sorted by the next band, and each is
compared with the few before it, which covers small groups. In larger ones each text
is also compared with the one that meets most others, as an original does among its
edited copies. Where a group still falls into several components, an exact join of
the shingle sets finds every link between them. Pairs are confirmed on their whole
shingle sets.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import shared
from fleetlens.llm.components import connected_components
from fleetlens.llm.sets import pairs_across, similar_pairs, stored
from fleetlens.llm.words import mix, slices, texts, windows, word_hashes
from fleetlens.session import scratch_path

HASHES = 128
BAND_ROWS = 4  # two texts of similarity 0.8 share none of the 32 bands once in 20 million times
NEIGHBOURS = 4
# Standard errors below the expected agreement at which a signature still passes; one pair of similarity 0.8 in 40 million does not.
SLACK = 6.3


def shingle_sets(column: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    values, counts = word_hashes(text.lower().split() for text in texts(column))
    ends = np.cumsum(counts)
    starts, hashes = windows(values, counts, shingle_words)
    cuts = np.searchsorted(starts, ends - counts)
    sets = [np.unique(part) for part in np.split(hashes, cuts[1:])] if len(counts) else []
    for i in np.flatnonzero((counts > 0) & (counts < shingle_words)).tolist():
        sets[i] = windows(values[ends[i] - counts[i] : ends[i]], counts[i : i + 1], int(counts[i]))[1]
    return sets


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and offsets of the universal hash functions."""
    numbers = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
    return numbers[:HASHES, None] | np.uint64(1), numbers[HASHES:, None]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    factors, offsets = _functions()
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        least = np.minimum(least, (factors * shingles[start : start + 4096] + offsets).min(axis=1))
    return least


def _sketch(batch: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
    """Number of shingles, a key of the set, one key for each band, and one bit of each least value."""
    least = mix(np.array([signature(s) for s in sets]))
    bands = least.reshape(len(sets), -1, BAND_ROWS)
    keys = np.arange(bands.shape[1], dtype=np.uint64)[None, :]
    for row in range(BAND_ROWS):
        keys = mix(keys * np.uint64(31) + bands[:, :, row])
    bits = np.packbits((least & np.uint64(1)).astype(bool), axis=1).view(np.int64)
    own = mix(batch["doc_id"].to_numpy().view(np.uint64))  # an empty set equals no other
    key = np.array([mix(s).sum(dtype=np.uint64) if len(s) else o for s, o in zip(sets, own, strict=True)], np.uint64)
    edges = pa.array(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32))
    columns = [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(key.view(np.int64))]
    columns += [pa.ListArray.from_arrays(edges, pa.array(keys.reshape(-1).view(np.int64))), pa.array(bits[:, 0]), pa.array(bits[:, 1])]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands", "bits0", "bits1"])


def _sketches(path: str, shingle_words: int):
    """Sketch every text, write its shingle set to shared storage, and tell where it lies."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, start = f"{path}/{uuid.uuid4().hex}", 0
        with shared.new_file(name) as out:
            for batch in slices(batches):
                sets = shingle_sets(batch["text"], shingle_words)
                out.write(np.concatenate(sets).tobytes())
                sizes = np.array([len(s) for s in sets], np.int64)
                rows = _sketch(batch, sets).append_column("file", pa.array([name] * len(sets)))
                yield rows.append_column("start", pa.array(start + np.cumsum(sizes) - sizes))
                start += int(sizes.sum())

    return sketch


def _met(one: np.ndarray, other: np.ndarray | None = None, band: np.ndarray | None = None) -> pa.RecordBatch:
    columns = [pa.nulls(len(one), pa.int64()) if c is None else pa.array(c) for c in (one, other, band)]
    return pa.RecordBatch.from_arrays(columns, ["one", "other", "band"])


def _least_agreement(similarity: float) -> float:
    """Share of equal signature bits that similar texts reach but for rare chance."""
    agreement = (1 + similarity) / 2
    return agreement - SLACK * (agreement * (1 - agreement) / HASHES) ** 0.5


def _meet(least_agreement: float):
    """Pairs of neighbours in one band whose signature bits agree well enough; rows come sorted.

    Texts of a band that has more pairs than these, or that may go on in another
    partition, follow with their ``band`` and without ``other``.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, reach = np.empty((4, 0), np.int64), NEIGHBOURS + 1
        first = None
        for batch in batches:
            rows = np.concatenate([last, np.array([batch[c].to_numpy() for c in ("band", "doc_id", "bits0", "bits1")])], axis=1)
            if not rows.shape[1]:
                continue
            found = []
            for back in range(1, NEIGHBOURS + 1):
                at = np.arange(max(back, last.shape[1]), rows.shape[1])
                at = at[rows[0, at] == rows[0, at - back]]
                differ = np.bitwise_count((rows[2:, at] ^ rows[2:, at - back]).view(np.uint64)).sum(axis=0)
                found.append(np.sort(rows[1][np.stack([at, at - back])[:, differ <= HASHES * (1 - least_agreement)]], axis=0))
            pairs = np.unique(np.concatenate(found, axis=1), axis=1)
            yield _met(pairs[0], pairs[1])
            first = rows[0, 0] if first is None else first
            more = rows[0] == first
            far = np.flatnonzero(rows[0, reach:] == rows[0, :-reach])
            for step in range(reach + 1):
                more[far + step] = True
            yield _met(rows[1, more], band=rows[0, more])
            last = rows[:, -reach:]
        more = last[0] == last[0, -1:]
        yield _met(last[1, more], band=last[0, more])

    return meet


def _with_centre(large: DataFrame, path: str) -> DataFrame:
    """Pairs of each text and the one in its band that meets most texts over all bands."""
    sizes = stored(large.groupBy("band").agg(F.count(F.lit(1)).alias("n")), f"{path}/sizes")
    met = large.join(sizes, "band").groupBy("doc_id").agg(F.sum("n").alias("n"))
    centres = large.join(met, "doc_id").groupBy("band").agg(F.max(F.struct("n", "doc_id"))["doc_id"].alias("centre"))
    pairs = large.join(stored(centres, f"{path}/centres"), "band").where("doc_id != centre")
    return pairs.select(F.least("doc_id", "centre").alias("one"), F.greatest("doc_id", "centre").alias("other"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that similar texts lead to.

    Words are lower-cased (A-Z). Texts are linked when the Jaccard similarity of
    their shingle sets reaches ``similarity``. Null and empty texts are linked with
    nothing; repeated rows stay and share their component. Rows without a
    ``doc_id`` are left out. Other columns are ignored.
    """
    spark, path = documents.sparkSession, scratch_path(documents.sparkSession, "near_duplicates")
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    schema = "doc_id long, n_shingles long, set_key long, bands array<long>, bits0 long, bits1 long, file string, start long"
    documents.mapInArrow(_sketches(f"{path}/sets", shingle_words), schema).write.parquet(f"{path}/sketches")
    sketches = spark.read.parquet(f"{path}/sketches")

    sets = sketches.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    nodes = sketches.where("n_shingles > 0").join(sets.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    following = F.expr("bands[(i + 1) % size(bands)]").alias("following")
    bands = nodes.select("doc_id", "bits0", "bits1", "bands", F.posexplode("bands").alias("i", "band")).select("band", following, "doc_id", "bits0", "bits1")
    ordered = bands.repartitionByRange("band", "following").sortWithinPartitions("band", "following", "doc_id")
    ordered.mapInArrow(_meet(_least_agreement(similarity)), "one long, other long, band long").distinct().write.parquet(f"{path}/met")
    met = spark.read.parquet(f"{path}/met")
    large = met.where("band is not null").select(F.col("one").alias("doc_id"), "band")
    met.where("band is null").select("one", "other").union(_with_centre(large, path)).distinct().write.parquet(f"{path}/pairs")

    places = nodes.select("doc_id", "file", "start", F.col("n_shingles").alias("size"))
    roots = connected_components(similar_pairs(spark.read.parquet(f"{path}/pairs"), places, similarity))
    grouped = large.join(roots, large["doc_id"] == roots["node"], "left").select("doc_id", "band", F.coalesce("low", "doc_id").alias("root"))
    split = grouped.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    grouped.join(stored(split, f"{path}/split_bands"), "band", "left_semi").select("doc_id", "root").distinct().join(places, "doc_id").write.parquet(f"{path}/split")
    split = spark.read.parquet(f"{path}/split")
    if not split.isEmpty():
        across = stored(pairs_across(split, similarity, f"{path}/exact"), f"{path}/across")
        roots = connected_components(roots.union(similar_pairs(across, places, similarity)))
    classes = sets.join(roots, sets["doc_id"] == roots["node"], "left").select("set_key", "n_shingles", F.coalesce("low", "doc_id").alias("component_id"))
    return sketches.select("doc_id", "n_shingles", "set_key").join(classes, ["set_key", "n_shingles"]).select("doc_id", "n_shingles", "component_id")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs; the first of each group is kept."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=2, similarity=0.8)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
