"""Token ids in binary shard files with constant-time access by document key.

Documents are encoded in ascending key order. Each task writes one shard: the
raw ids of its documents one after the other, and an index from key to place. The
index is a minimal perfect hash: keys that fall alone into a bit array own that
bit, the others go on to the next, smaller array, and a key's slot is the number
of bits set before its own. Slots keep a fingerprint of their key, so a key that
was never stored is found out. Shard names are new for every attempt of a task,
and the manifest lists only finished ones.
"""

from __future__ import annotations

import os
import re
import sys
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import shared
from fleetlens.llm.words import mix, slices, texts
from fleetlens.session import scratch_path

MANIFEST_SCHEMA = "name string, first_id long, last_id long, n_docs long, n_tokens long, id_bytes int"
# Encoded words one Python worker remembers, and their bytes; a cache only.
REMEMBERED_WORDS = 400_000
REMEMBERED_BYTES = 32 << 20
# Lower-case letters of ASCII and Latin-1 (\xdf to \xff without \xf7), then ASCII characters up to the end of the word, of which the first is no letter.
_PLAIN_WORD = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+)([^A-Za-z\x80-\xff][\x00-\x7f]*)?")

_SLOT = np.dtype([("fingerprint", np.uint32), ("n_tokens", np.uint32), ("start", np.uint64)])
_BITS = np.dtype([("word", np.uint64), ("before", np.uint64)])


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) % np.uint64(size)


def build_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the bit arrays and their words, for distinct 64-bit keys."""
    sizes, parts = [], []
    while len(keys):
        size = -(-2 * len(keys) // 64) * 64
        at = _place(keys, len(sizes), size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        parts.append(np.packbits(alone, bitorder="little").view(np.uint64))
        sizes.append(size)
        keys = keys[~alone[at]]
    bits = np.zeros(sum(sizes) // 64, _BITS)
    if parts:
        bits["word"] = np.concatenate(parts)
        bits["before"][1:] = np.cumsum(np.bitwise_count(bits["word"]), dtype=np.uint64)[:-1]
    return np.array(sizes, np.int64), bits


def hash_slots(sizes: np.ndarray, bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Slot of each key; keys that were not built in get any slot, or -1."""
    slots, first = np.full(len(keys), -1, np.int64), 0
    for level, size in enumerate(sizes.tolist()):
        open_ = np.flatnonzero(slots < 0)
        at = _place(keys[open_], level, size)
        found = bits[first + (at >> np.uint64(6)).astype(np.int64)]
        bit = np.uint64(1) << (at & np.uint64(63))
        mine = (found["word"] & bit) > 0
        slots[open_[mine]] = (found["before"] + np.bitwise_count(found["word"] & (bit - np.uint64(1))))[mine]
        first += size // 64
    return slots


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xA0761D6478BD642F)) >> np.uint64(32)).astype(np.uint32)


class _Encoder:
    """Ids of texts as little-endian integers of ``id_bytes`` each."""

    def __init__(self, path: str, word_by_word: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.word_by_word = Tokenizer.from_file(path), word_by_word
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.model, by_bytes = self.tokenizer.model, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {code: by_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(0xDF, 0x100)}
        self.words: dict[bytes, bytes] = {}
        self.held = 0  # bytes of the words remembered

    def pack(self, ids: list[int]) -> bytes:
        packed = array("H" if self.id_bytes == 2 else "I", ids)
        if sys.byteorder == "big":
            packed.byteswap()
        return packed.tobytes()

    def _encode(self, values: list[bytes]) -> list[bytes]:
        return [self.pack(x.ids) for x in self.tokenizer.encode_batch_fast([v.decode() for v in values], add_special_tokens=False)]

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of new words.

        Letters at the start of a plain word need no normalising and are never
        split, so they go straight to the tokenizer's byte-level model, which is faster.
        """
        known, others, tokenize = self.words, [], self.model.tokenize
        for word in words:
            match = _PLAIN_WORD.fullmatch(word)
            if match is None:
                others.append(word)
                continue
            start, rest = match.groups()
            letters = start.decode()
            ids = self.pack([token.id for token in tokenize(letters if letters.isascii() else letters.translate(self.letters))])
            if rest is not None:
                if rest not in known:
                    known[rest] = self._encode([rest])[0]
                ids += known[rest]
            known[word] = ids
        known.update(zip(others, self._encode(others), strict=True))

    def encode(self, values: list[bytes]) -> list[bytes]:
        if not self.word_by_word:
            return self._encode(values)
        # Special tokens are found before letters are lower-cased, so texts that may hold one stay as they are.
        words = [(value if b"<|" in value else value.lower()).split() for value in values]
        if len(self.words) > REMEMBERED_WORDS or self.held > REMEMBERED_BYTES:
            self.words.clear()
            self.held = 0
        new = set().union(*words).difference(self.words)
        self.held += sum(map(len, new))
        self._learn(new)
        return [b"".join(map(self.words.__getitem__, w)) for w in words]


@lru_cache(maxsize=2)
def _encoder(path: str, word_by_word: bool) -> _Encoder:
    return _Encoder(path, word_by_word)


def _write_shard(path: str, tokenizer: str, end_id: int, word_by_word: bool):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name = _encoder(tokenizer, word_by_word), f"{path}/{uuid.uuid4().hex}"
        end, keys, lengths = encoder.pack([end_id]), [], []
        with shared.new_file(f"{name}.ids") as out:
            for batch in slices(batches):
                keys.append(batch["doc_id"].to_numpy())
                for ids in encoder.encode(texts(batch["text"])):
                    out.write(ids + end)
                    lengths.append(len(ids) // encoder.id_bytes + 1)
        if not keys:
            return
        ids, n = np.concatenate(keys), np.array(lengths, np.uint64)
        distinct, first = np.unique(ids, return_index=True)
        distinct = distinct.view(np.uint64)
        sizes, bits = build_hash(distinct)
        slots = np.empty(len(distinct), _SLOT)
        at = hash_slots(sizes, bits, distinct)
        slots["fingerprint"][at], slots["n_tokens"][at], slots["start"][at] = _fingerprints(distinct), n[first], (np.cumsum(n) - n)[first]
        for part, array in (("sizes", sizes), ("bits", bits), ("slots", slots)):
            shared.write_array(f"{name}.{part}.npy", array)
        row = [name, ids[0], ids[-1], len(ids), int(n.sum()), encoder.id_bytes]
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row[:5]] + [pa.array(row[5:], pa.int32())], ["name", "first_id", "last_id", "n_docs", "n_tokens", "id_bytes"])

    return write


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int, word_by_word: bool = False) -> None:
    """Encode every text, append ``end_id`` and store the ids by ascending ``doc_id`` in a new folder.

    ``tokenizer`` is a file of the tokenizers library. ``word_by_word`` encodes
    each distinct word once; it is right only for tokenizers that drop white
    space and case and keep runs of letters apart from other characters, on byte-level models. Null texts count as empty. Rows without a ``doc_id`` have no key and
    are left out. Of repeated keys all rows are stored, ordered by text, and the
    key leads to the first. Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(_write_shard(path, tokenizer, end_id, word_by_word), MANIFEST_SCHEMA).write.parquet(f"{path}/manifest")


def _look_up(shards: list[tuple], with_ids: bool):
    """shards: name, first key, bytes of an id and tokens before, by ascending first key."""
    firsts = np.array([s[1] for s in shards], np.int64)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["doc_id"].to_numpy()
            owner = np.searchsorted(firsts, keys, "right") - 1
            for shard in np.unique(owner[owner >= 0]).tolist():
                name, _, id_bytes, before = shards[shard]
                own = keys[owner == shard]
                sizes, bits, slots = (shared.cached_array(f"{name}.{part}.npy") for part in ("sizes", "bits", "slots"))
                found = slots[hash_slots(sizes, bits, own.view(np.uint64))]
                known = found["fingerprint"] == _fingerprints(own.view(np.uint64))
                own, found = own[known], found[known]
                with shared.open_file(f"{name}.ids") as source:
                    ids = [
                        np.frombuffer(source.read_at(n * id_bytes, start * id_bytes), f"<u{id_bytes}").astype("<u4")
                        for _, n, start in found.tolist()
                    ]
                columns = [own, found["start"].astype(np.int64) + before, found["n_tokens"].astype(np.int64), np.array([zlib.crc32(x) for x in ids], np.int64)]
                out = [pa.array(c) for c in columns]
                if with_ids:
                    out.append(pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(out, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(out)])

    return look_up


def read_token_files(keys: DataFrame, path: str, with_ids: bool = True) -> DataFrame:
    """Look up documents by ``doc_id``: place of the first id in the whole corpus, number of ids, checksum and ids.

    Keys that are not stored, and nulls, give no row; repeated keys give repeated
    rows. The driver holds one line per shard.
    """
    manifest = keys.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest").orderBy("first_id", "last_id").collect()
    shards, before = [], 0
    for row in manifest:
        shards.append((row["name"], row["first_id"], row["id_bytes"], before))
        before += row["n_tokens"]
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    ordered = keys.select(F.col("doc_id").cast("long")).where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(_look_up(shards, with_ids), schema)


def token_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into shards, then read every document back through the index."""
    documents, path = spark.read.parquet(f"{tables_dir}/documents.parquet"), scratch_path(spark, "token_files")
    write_token_files(documents, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, word_by_word=True)
    return read_token_files(documents, path, with_ids=False)
