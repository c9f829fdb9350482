"""Collocations: phrases whose words occur together more often than apart.

Each chunk of a corpus gets an index of its word numbers, ordered like a
Burrows-Wheeler transform: places sorted by the words that follow. A phrase is one
interval of that order. The words before the places of an interval extend it to the
left, and the intervals inside it extend it to the right, so a few sorts list all
phrases of a length with their counts. Chunks first send hashes and small counts
only, to learn which phrases are frequent in the whole corpus; those they then send
as text, and the sums are exact.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm import shared
from fleetlens.llm.chunks import TEXT_PER_BUCKET, Chunks, among, by_chunk, in_chunks
from fleetlens.llm.words import mix, texts

LONGEST = 3
LEAST = 10
# Percentage of a phrase's occurrences in which a longer one may contain it.
CONTAINED = 50
FIRST = 2000
TEXT_PER_INDEX = 8 << 20
TEXT_PER_TASK = 64 << 20
# Phrases that make up at least one in so many words are looked up by broadcast: at most this many of each length.
_COMMON = 1000
_END = b"."
_PREPARED = bytes.maketrans(string.ascii_uppercase.encode() + b".,;:!?\n\x0b\x0c\r", string.ascii_lowercase.encode() + _END * 10)


class _Numbers(dict):
    """Numbers words in the order of their first occurrence."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _by_language(rows: pa.Table) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Language, its distinct words and the numbers of all words in a row; 0 ends each piece of text."""
    languages = rows["lang"].combine_chunks()
    for language in languages.unique().to_pylist():
        numbers = _Numbers({_END: 0})
        own = texts(rows["text"].combine_chunks().filter(pc.equal(languages, language)))
        split = (text.translate(_PREPARED).replace(_END, b" . ").split() + [_END] for text in own)
        yield language, numbers, np.concatenate([np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)) for words in split])


def _stable_order(values: np.ndarray) -> np.ndarray:
    """Order of non-negative numbers below 2**32, by their low and then their high half."""
    order = np.argsort(values.astype(np.uint16), kind="stable")
    high = (values >> 16).astype(np.uint16)
    return order[np.argsort(high[order], kind="stable")] if high.any() else order


def phrases(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, one place of every distinct phrase and its number of occurrences.

    Each step extends all intervals to the left by the words before their places. A
    place whose word before ends a piece is left out from there on.
    """
    places, interval = np.arange(len(words), dtype=np.int32), np.zeros(len(words), np.int32)
    for length in range(1, longest + 1):
        before = words[places - 1]
        step = _stable_order(before)[np.count_nonzero(before == 0) :]
        places, interval, before = places[step] - 1, interval[step], before[step]
        new = np.append(True, (before[1:] != before[:-1]) | (interval[1:] != interval[:-1]))[: len(places)]
        first = np.flatnonzero(new)
        yield length, places[first], np.diff(np.append(first, len(places)))
        interval = np.cumsum(new, dtype=np.int32)


def _hashes(language: str, distinct: np.ndarray, words: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    value = np.full(len(places), xxhash.xxh3_64_intdigest(language.encode()), np.uint64)
    for k in range(length):
        value = mix(value + distinct[words[places + k]])
    return value


def _listed(rows: pa.Table, longest: int) -> Iterator[tuple]:
    """Language, words, and length, places, counts and hashes of all phrases of a chunk."""
    for language, numbers, words in _by_language(rows):
        distinct = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
        for length, places, counts in phrases(words, longest):
            yield language, numbers, words, length, places, counts, _hashes(language, distinct, words, places, length)


def _find_frequent(chunks: Chunks, longest: int, least: int) -> None:
    """Store for each chunk the hashes of its phrases that may occur ``least`` times in the corpus.

    An entry is 32 bits of a hash, the lowest of which hold the count, up to
    ``least``. Different phrases may share an entry; that only lets a few more pass.
    """
    path, buckets, mask = chunks.path, np.uint64(chunks.buckets), np.uint32((1 << least.bit_length()) - 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, rows in by_chunk(batches):
            found = [(hashes, counts) for *_, counts, hashes in _listed(rows, longest)]
            hashes = np.concatenate([h for h, _ in found])
            entries = hashes.astype(np.uint32) & ~mask | np.minimum(np.concatenate([c for _, c in found]), least).astype(np.uint32)
            bucket = (hashes >> np.uint64(32)) % buckets
            order = _stable_order(bucket)
            present, first = np.unique(bucket[order], return_index=True)
            parts = [part.tobytes() for part in np.split(entries[order], first[1:])][: len(present)]
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(present.astype(np.int64)), "chunk": pa.array([chunk] * len(present), pa.int64()), "packed": pa.array(parts, pa.binary())})

    def reply(key: tuple, rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(part, np.uint32) for part in rows["packed"].to_pylist()]
        entries = np.sort(np.concatenate(parts))
        first = np.flatnonzero(np.append(True, entries[1:] & ~mask != entries[:-1] & ~mask))
        frequent = entries[first[np.add.reduceat((entries & mask).astype(np.int64), first) >= least]] & ~mask
        answers = [own[among(own, frequent)] for own in (part & ~mask for part in parts)]
        return pa.table({"chunk": rows["chunk"], "packed": pa.array([answer.tobytes() for answer in answers], pa.binary())})

    def store(key: tuple, rows: pa.Table) -> pa.Table:
        found = np.unique(np.frombuffer(b"".join(rows["packed"].to_pylist()), np.uint32))
        shared.write_array(f"{path}/frequent/{key[0].as_py()}.npy", found)
        return pa.table({"chunk": [key[0].as_py()]})

    sent = chunks.rows.mapInArrow(send, "bucket long, chunk long, packed binary")
    replies = sent.groupBy("bucket").applyInArrow(reply, "chunk long, packed binary").where(F.octet_length("packed") > 0)
    replies.groupBy("chunk").applyInArrow(store, "chunk long").write.format("noop").mode("overwrite").save()


def count_phrases(documents: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``n`` of every phrase of up to ``longest`` words that occurs ``least`` times.

    The empty phrase, of size 0, stands for all words of a language. A phrase lies
    between two marks of punctuation or ends of lines; occurrences may overlap. Only
    A-Z are lower-cased. A null language is ``und``, a null text has no words, and
    repeated rows count each time. Other columns are ignored.
    """
    chunks = in_chunks(documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"), "phrases", TEXT_PER_INDEX)
    _find_frequent(chunks, longest, least)
    path, mask = chunks.path, np.uint32((1 << least.bit_length()) - 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, rows in by_chunk(batches):
            uri = f"{path}/frequent/{chunk}.npy"
            frequent = shared.read_array(uri) if shared.exists(uri) else np.empty(0, np.uint32)
            for language, numbers, words, length, places, counts, hashes in _listed(rows, longest):
                chosen = among(hashes.astype(np.uint32) & ~mask, frequent)
                places, counted = places[chosen], counts[chosen]
                known = pa.array(list(numbers), pa.binary())
                text = pc.binary_join_element_wise(*(known.take(pa.array(words[places + k])) for k in range(length)), b" ")
                sizes = np.full(len(places), length)
                if length == 1:
                    text, sizes, counted = pa.concat_arrays([text, pa.array([b""])]), np.append(sizes, 0), np.append(counted, counts.sum())
                columns = [pa.array([language] * len(sizes), pa.string()), text.cast(pa.string()), pa.array(sizes, pa.int32()), pa.array(counted, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])

    # A task takes several chunks, so that it sends the sums of many equal phrases.
    tasks = chunks.rows.coalesce(chunks.buckets * TEXT_PER_BUCKET // TEXT_PER_TASK + 1)
    sent = tasks.mapInArrow(send, "lang string, phrase string, size int, n long")
    sums = sent.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(f"n >= {least} or size = 0")
    sums.write.parquet(f"{path}/counts")
    return documents.sparkSession.read.parquet(f"{path}/counts")


def _look_up(rows: DataFrame, counts: DataFrame, common: DataFrame, part: str, name: str) -> DataFrame:
    """Add the count of the phrase in column ``part``. Common ones are broadcast, so no task gets all their rows."""
    known = F.broadcast(common.select("lang", F.col("phrase").alias(part), F.col("n").alias("known")))
    rest = counts.select("lang", F.col("phrase").alias("key"), F.col("n").alias("found"))
    # Rows that are answered get a key of their own, which is no phrase.
    key = F.when(F.col("known").isNull(), F.col(part)).otherwise(F.concat(F.lit("\n"), "phrase"))
    joined = rows.join(known, ["lang", part], "left").withColumn("key", key).join(rest, ["lang", "key"], "left")
    return joined.withColumn(name, F.coalesce("known", "found")).drop("key", "known", "found", part)


def score_phrases(counts: DataFrame, contained: int = CONTAINED) -> DataFrame:
    """Score phrases of two and more words by how often their parts occur together.

    With a occurrences, and l and r of the two parts, the score is a * a / (l * r) in
    millionths, rounded down, at the cut where it is lowest. Phrases go that lie in a
    longer one for ``contained`` percent of their occurrences.
    """
    total = counts.where("size = 0").agg(F.sum("n")).first()[0] or 0
    common = counts.where((F.col("size") > 0) & (F.col("n") * _COMMON >= total))
    whole = counts.where("size > 1").withColumnRenamed("n", "a")
    ends = {"right": F.expr("substring_index(phrase, ' ', size - 1)"), "left": F.expr("substring_index(phrase, ' ', 1 - size)")}
    longer = [whole.where("size > 2").select("lang", inner.alias("phrase"), F.col("a").alias("longer")) for inner in ends.values()]
    longer = reduce(DataFrame.union, longer).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = whole.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {contained} * a")
    cuts = kept.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.withColumns({"one": F.expr("substring_index(phrase, ' ', cut)"), "other": F.expr("substring_index(phrase, ' ', cut - size)")})
    cuts = _look_up(_look_up(cuts, counts, common, "one", "l"), counts, common, "other", "r")
    wide = {name: F.col(name).cast("decimal(15,0)") for name in "alr"}
    cuts = cuts.withColumns({f"wide_{name}": value for name, value in wide.items()})
    score = F.expr("(wide_a * wide_a * 1000000BD) div (wide_l * wide_r)")
    least = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least")
    return cuts.groupBy("lang", "phrase", "a").agg(least).select("lang", "phrase", "a", "least.l", "least.r", "least.score")


def top_phrases(scored: DataFrame, first: int = FIRST) -> DataFrame:
    """The ``first`` phrases of each language by score, then occurrences, then text, with their ``rank``."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= first)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= first)


def phrase_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    counts = count_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    words = counts.where("size = 0").select("lang", "n")
    return top_phrases(score_phrases(counts)).join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
