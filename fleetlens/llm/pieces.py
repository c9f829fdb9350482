"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The sentencepiece library normalises the text by the rules in the model file. The
pieces are compiled into a lexicon whose arcs read the characters of a piece and
write its id; characters outside the vocabulary have an arc that writes their UTF-8
bytes. Composing this with a normalised text gives a lattice, and the encoding is
its path of least total weight (tropical semiring).

For unigram models an arc weighs the negative score of its piece. For byte-pair
models, what counts is the order of merges, which scores along a path cannot say.
But an encoding is right exactly if each two neighbouring pieces would also stay
apart on their own. So there a piece weighs nothing after a piece that it stays
apart from, and infinitely much after others: one path has a finite weight.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.words import LONGEST_REMEMBERED, slices

SPACE = "▁"
# Encoded words, and pairs of pieces, that one Python worker remembers; caches only.
REMEMBERED_WORDS = 600_000
REMEMBERED_PAIRS = 1_000_000


class PieceTransducer:
    """Encoder and decoder for one SentencePiece model file."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        with open(model_file, "rb") as source:
            model = sentencepiece_model_pb2.ModelProto.FromString(source.read())
        kinds = model.SentencePiece.Type
        self.normalizer = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.merges = model.trainer_spec.model_type == model.trainer_spec.BPE
        self.prefixed = model.normalizer_spec.add_dummy_prefix
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.names = [p.piece for p in model.pieces]
        self.scores = [p.score for p in model.pieces]
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.unknown = self.normalizer.unk_id()
        # Lengths of the pieces that may start where these two or three characters stand, the longest first.
        sizes = defaultdict(set)
        for piece in self.ids:
            sizes[piece[:3]].add(len(piece))
        self.sizes = {start: tuple(sorted(found | ({2} if start[:2] in self.ids else set()) | {1}, reverse=True)) for start, found in sizes.items()}
        # Where no piece has a space after another character, no path crosses the start of a word.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self.parts = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else r"(?s:.+)")
        self.output = [p.piece.replace(SPACE, " ").encode() if p.type in (kinds.NORMAL, kinds.USER_DEFINED) else b"" for p in model.pieces]
        for byte, i in self.byte_ids.items():
            self.output[i] = bytes([byte])
        self.output[self.unknown] = " ⁇ ".encode()
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def _merged(self, text: str) -> list[str]:
        """Merge neighbours into the best-scored piece, leftmost first, until none is left."""
        parts = list(text)
        while True:
            found = [(-self.scores[i], at) for at in range(len(parts) - 1) if (i := self.ids.get(parts[at] + parts[at + 1])) is not None]
            if not found:
                return parts
            at = min(found)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _stay_apart(self, one: int, other: int) -> bool:
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        left, right = self.names[one] if one >= 0 else "", self.names[other]
        known = self.pairs[one, other] = self._merged(left + right) == [p for p in (left, right) if p]
        return known

    def _arcs(self, text: str, start: int) -> Iterator[tuple[int, int]]:
        """End and id of each piece that starts here, the longest first; -1 stands for the bytes of one character."""
        for size in self.sizes.get(text[start : start + 3]) or self.sizes.get(text[start : start + 2], (1,)):
            i = self.ids.get(text[start : start + size], -1)
            if i >= 0 or size == 1:
                yield start + size, i

    def _only_path(self, text: str) -> list[tuple[int, int]]:
        """The path of finite weight in a byte-pair model: depth first, each state left without a way on at most once."""
        path, dead, open_ = [(0, -1)], set(), [self._arcs(text, 0)]
        apart, n = self.pairs.get, len(text)
        while path[-1][0] < n:
            last = path[-1][1]
            for arc in open_[-1]:
                i = arc[1]
                if i < 0 or (known := apart((last, i))) or known is None and self._stay_apart(last, i):
                    if arc not in dead:
                        path.append(arc)
                        open_.append(self._arcs(text, arc[0]))
                        break
            else:
                dead.add(path.pop())
                open_.pop()
        return path[1:]

    def _best_path(self, text: str) -> list[tuple[int, int]]:
        """The path of least weight in a unigram model; unknown characters cost more than any piece."""
        cost, back = [0.0] + [float("inf")] * len(text), [(0, -1)] * (len(text) + 1)
        unknown = 10 - min(self.scores)
        for start in range(len(text)):
            for end, i in self._arcs(text, start):
                total = cost[start] + (unknown if i < 0 else -self.scores[i])
                if total < cost[end]:
                    cost[end], back[end] = total, (start, i)
        path, at = [], len(text)
        while at:
            path.append((at, back[at][1]))
            at = back[at][0]
        return path[::-1]

    def _encode_part(self, text: str) -> bytes:
        ids, at = array("i"), 0
        for end, i in (self._only_path if self.merges else self._best_path)(text):
            if i >= 0:
                ids.append(i)
            else:
                ids.extend([self.byte_ids[b] for b in text[at:end].encode()] if self.byte_ids else [self.unknown])
            at = end
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text."""
        out = []
        for part in self.parts.findall(self.normalizer.Normalize(text)):
            if (ids := self.words.get(part)) is None:
                ids = self._encode_part(part)
                if len(part) <= LONGEST_REMEMBERED:
                    if len(self.words) >= REMEMBERED_WORDS:
                        self.words.clear()
                    self.words[part] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids; bytes that form no character become replacement characters."""
        text = b"".join(map(self.output.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.prefixed and text[:1] == " " else text


@lru_cache(maxsize=2)
def transducer(model_file: str) -> PieceTransducer:
    return PieceTransducer(model_file)


def encode_and_decode(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, number of pieces, their ids, and the text decoded from the ids.

    Null and empty texts have no pieces and decode to an empty text. The decoded
    text equals the normalised one. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = transducer(model_file)
        for batch in slices(batches):
            ids = [codec.encode(text or "") for text in batch["text"].to_pylist()]
            edges = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(ids)))
            columns = [batch["doc_id"], pa.array(np.diff(edges).astype(np.int64)), lists, pa.array(map(codec.decode, ids), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_pieces", "piece_ids", "text"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_pieces long, piece_ids array<int>, text string")


def piece_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return encode_and_decode(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
