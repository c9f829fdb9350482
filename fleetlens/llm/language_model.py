"""Log probabilities of texts under an interpolated modified Kneser-Ney model of word pairs.

Spark counts words, then pairs of neighbouring words, in buckets of hashes; each
bucket stores its counts as arrays sorted by hash. Scoring tasks map these files
into memory and search them, so no worker loads the model and no counts pass
through the driver. A pair goes to the bucket of its first word, but pairs that
start with a frequent word are spread over all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import shared
from fleetlens.llm.chunks import TEXT_PER_BUCKET
from fleetlens.llm.words import mix, slices, texts, word_hashes
from fleetlens.session import scratch_path

# A first word this frequent has its pairs spread over all buckets.
FREQUENT = 20_000
IDS_PER_BLOCK = 1 << 20
_END = b""  # no word is empty
_BATCH_BYTES = 8 << 20
_PACKED = "bucket long, keys binary, counts binary"
#: How often a word starts a pair, by how many distinct pairs seen once, twice and more, and how many distinct words precede it.
_CONTEXT = np.dtype([("total", np.int64), ("once", np.int64), ("twice", np.int64), ("more", np.int64), ("before", np.int64)])


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket by the upper half of a hash, in ascending order of hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words (A-Z in lower case) and its end, and how many there are."""
    return word_hashes([*text.lower().split(), _END] for text in texts(column))


def _distinct(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their counts."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _packed(buckets: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket, with its keys and counts as arrays."""
    order = np.argsort(buckets, kind="stable")
    present, first = np.unique(buckets[order], return_index=True)
    columns = [pa.array(present)]
    for array in (keys, counts):
        columns.append(pa.array([part.tobytes() for part in np.split(array[order], first[1:])][: len(present)], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, ["bucket", "keys", "counts"])


def _unpacked(rows: pa.Table, key: type, count: type) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.concatenate([np.frombuffer(x, kind) for x in rows[name].to_pylist()]) for name, kind in (("keys", key), ("counts", count)))


@dataclass(frozen=True)
class PairModel:
    """Where the counts lie, and what all tasks need to know of them."""

    path: str
    buckets: int
    first_ids: tuple[int, ...]  # of each bucket's words, and their number
    tokens: int
    pair_discounts: tuple[float, ...] = ()
    word_discounts: tuple[float, ...] = ()
    word_rest: float = 0.0  # probability that single words leave to all words alike

    def _find(self, kind: str, buckets: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each key within its bucket's array (-1: not there), and its count."""
        places, counts = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        order = np.lexsort((keys, buckets))
        present, first = np.unique(buckets[order], return_index=True)
        for bucket, own in zip(present.tolist(), np.split(order, first[1:]), strict=False):
            if not shared.exists(f"{self.path}/{kind}/{bucket}.keys.npy"):
                continue
            known, count = (_mapped(f"{self.path}/{kind}/{bucket}.{part}.npy") for part in ("keys", "counts"))
            at = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
            found = known[at] == keys[own]
            places[own[found]], counts[own[found]] = at[found], count[at[found]]
        return places, counts

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1: unknown) and training count of each word."""
        distinct, back = np.unique(hashes, return_inverse=True)
        buckets = _bucket(distinct, self.buckets)
        places, counts = self._find("words", buckets, distinct)
        ids = np.where(places < 0, -1, places + np.array(self.first_ids)[buckets])
        return ids[back], counts[back]

    def pair_buckets(self, pairs: np.ndarray, first_counts: np.ndarray) -> np.ndarray:
        return _bucket(mix(np.where(first_counts > FREQUENT, pairs, pairs >> np.uint64(32))), self.buckets)

    def contexts(self, ids: np.ndarray) -> np.ndarray:
        """What is known of each word as part of pairs; nothing for unknown ones."""
        found = np.zeros(len(ids), _CONTEXT)
        for block in np.unique(ids[ids >= 0] // IDS_PER_BLOCK).tolist():
            own = np.flatnonzero((ids >= 0) & (ids // IDS_PER_BLOCK == block))
            found[own] = _mapped(f"{self.path}/contexts/{block}.npy")[ids[own] % IDS_PER_BLOCK]
        return found

    def log_probabilities(self, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each token after the one before it, and its training count."""
        ids, known = self.words(hashes)
        starts = np.cumsum(counts) - counts
        before, before_known = np.roll(ids, 1), np.roll(known, 1)
        before[starts], before_known[starts] = self.words(np.repeat(hashes[-1:], len(starts)))  # a text follows an end
        distinct, back = np.unique(np.concatenate([ids, before]), return_inverse=True)
        context = self.contexts(distinct)
        # Worked out once for each distinct word; tokens then take single numbers, not whole records.
        seen = context["before"] - _discount(context["before"], self.word_discounts)
        alone = seen / max(1, self._pairs()) + self.word_rest / (self.first_ids[-1] + 1)
        one, two, three = self.pair_discounts
        rest = one * context["once"] + two * context["twice"] + three * context["more"]
        alone, first = alone[back[: len(ids)]], back[len(ids) :]
        pairs = _pair(before, ids)
        both = (ids >= 0) & (before >= 0)
        times = np.zeros(len(ids), np.int64)
        times[both] = self._find("pairs", self.pair_buckets(pairs[both], before_known[both]), pairs[both])[1]
        total = context["total"][first]
        together = (times - _discount(times, self.pair_discounts) + rest[first] * alone) / np.maximum(total, 1)
        return np.log10(np.where(total > 0, together, alone)), known

    def _pairs(self) -> int:
        return int(_mapped(f"{self.path}/distinct_pairs.npy")[0])


@lru_cache(maxsize=20_000)
def _mapped(uri: str) -> np.ndarray:
    return shared.read_array(uri)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64) & np.uint64(0xFFFFFFFF)


def _discount(counts: np.ndarray, discounts: tuple[float, ...]) -> np.ndarray:
    return np.array([0.0, *discounts])[np.minimum(counts, 3)]


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many n-grams occur once to four times."""
    share = n[0] / max(1, n[0] + 2 * n[1])
    return tuple(float(np.clip(k - (k + 1) * share * n[k] / n[k - 1], 0.1, k - 0.1)) if n[k - 1] else k / 2 for k in (1, 2, 3))


def _count_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _count_words(documents: DataFrame, path: str, buckets: int) -> PairModel:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _BATCH_BYTES):
            keys, counts = _distinct(_tokens(batch["text"])[0])
            yield _packed(_bucket(keys, buckets), keys, counts)

    def store(key: tuple, rows: pa.Table) -> pa.Table:
        keys, counts = _distinct(*_unpacked(rows, np.uint64, np.int64))
        shared.write_array(f"{path}/words/{key[0].as_py()}.keys.npy", keys)
        shared.write_array(f"{path}/words/{key[0].as_py()}.counts.npy", counts)
        return pa.table({"bucket": [key[0].as_py()], "words": [len(keys)], "tokens": [int(counts.sum())]})

    sizes, tokens = [0] * buckets, 0
    for row in documents.mapInArrow(send, _PACKED).groupBy("bucket").applyInArrow(store, "bucket long, words long, tokens long").collect():
        sizes[row["bucket"]], tokens = row["words"], tokens + row["tokens"]
    return PairModel(path, buckets, tuple(np.append(0, np.cumsum(sizes)).tolist()), tokens)


def _count_pairs(documents: DataFrame, model: PairModel) -> list[int]:
    """Store the counts of pairs and of their words' parts in them; counts of pair counts and of preceding words."""
    path = model.path

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _BATCH_BYTES):
            hashes, counts = _tokens(batch["text"])
            ids, known = model.words(hashes)
            starts = np.cumsum(counts) - counts
            before = np.roll(ids, 1)
            before[starts] = ids[-1]  # every text ends with the same token, which also stands before a text
            frequent = np.unique(ids[known > FREQUENT])
            keys, times = _distinct(_pair(before, ids))
            spread = np.where(np.isin((keys >> np.uint64(32)).astype(np.int64), frequent), FREQUENT + 1, 0)
            yield _packed(model.pair_buckets(keys, spread), keys, times.astype(np.int32))

    def store(key: tuple, rows: pa.Table) -> pa.Table:
        keys, counts = _distinct(*_unpacked(rows, np.uint64, np.int32))
        shared.write_array(f"{path}/pairs/{key[0].as_py()}.keys.npy", keys)
        shared.write_array(f"{path}/pairs/{key[0].as_py()}.counts.npy", counts.astype(np.int32))
        first, start = np.unique(keys >> np.uint64(32), return_index=True)
        second, before = np.unique(keys & np.uint64(0xFFFFFFFF), return_counts=True)
        found = np.zeros(len(first) + len(second), _CONTEXT)
        for name, values in (("total", counts), ("once", counts == 1), ("twice", counts == 2), ("more", counts > 2)):
            found[name][: len(first)] = np.add.reduceat(values.astype(np.int64), start)
        found["before"][len(first) :] = before
        ids = np.concatenate([first, second]).astype(np.int64)
        packed = _packed(ids // IDS_PER_BLOCK, ids.astype(np.uint32), found)
        seen = pa.array([_count_of_counts(counts)] + [[0] * 4] * (packed.num_rows - 1), pa.list_(pa.int64()))
        return pa.Table.from_batches([packed]).append_column("seen", seen)

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(IDS_PER_BLOCK, _CONTEXT), np.zeros(4, np.int64)
        for rows in batches:
            for ids, found, pairs in zip(rows["keys"].to_pylist(), rows["counts"].to_pylist(), rows["seen"].to_pylist(), strict=True):
                at, found = np.frombuffer(ids, np.uint32) % IDS_PER_BLOCK, np.frombuffer(found, _CONTEXT)
                for name in _CONTEXT.names:
                    np.add.at(total[name], at, found[name])
                seen += pairs
        shared.write_array(f"{path}/contexts/{key[0].as_py()}.npy", total)
        yield pa.RecordBatch.from_pydict({"seen": [[*seen.tolist(), *_count_of_counts(total["before"]), int(total["before"].sum()), int((total["before"] > 2).sum())]]})

    stored = documents.mapInArrow(send, _PACKED).groupBy("bucket").applyInArrow(store, _PACKED + ", seen array<long>")
    rows = stored.groupBy("bucket").applyInArrow(add, "seen array<long>").collect()
    return np.sum([row["seen"] for row in rows], axis=0, dtype=np.int64).tolist() if rows else [0] * 10


def learn_pairs(documents: DataFrame) -> PairModel:
    """Count all texts of the training documents; null texts count as empty."""
    path = scratch_path(documents.sparkSession, "language_model")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts_only = documents.select("text")
    model = _count_words(texts_only, path, size // TEXT_PER_BUCKET + 1)
    seen = _count_pairs(texts_only, model)
    shared.write_array(f"{path}/distinct_pairs.npy", np.array([seen[8]]))
    discounts = _discounts(seen[4:8])
    rest = (discounts[0] * seen[4] + discounts[1] * seen[5] + discounts[2] * seen[9]) / max(1, seen[8])
    return PairModel(path, model.buckets, model.first_ids, model.tokens, _discounts(seen[:4]), discounts, rest if seen[8] else 1.0)


def score_texts(documents: DataFrame, model: PairModel) -> DataFrame:
    """Tokens, known tokens, and log10 probabilities of each whole text.

    ``base_score`` takes words alone with one added to each count, ``score`` is the
    model's. Null and empty texts consist of their end alone. Words unknown in
    training share a small probability. Without any training text all words are
    equally likely. Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, counts = _tokens(batch["text"])
            logs, known = model.log_probabilities(hashes, counts)
            base = np.log10((known + 1) / (model.tokens + model.first_ids[-1] + 1))
            starts = np.cumsum(counts) - counts
            sums = [np.add.reduceat(x, starts) for x in ((known > 0).astype(np.int64), base, logs)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts), *map(pa.array, sums)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def language_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of the six sevenths that are not held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = learn_pairs(documents.where(~held_out))
    tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(documents, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", tokens, "base_score", "score")
