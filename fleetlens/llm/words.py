"""Words of a text as 64-bit hashes, and hashes of every run of k words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Distinct words one Python worker remembers; a cache only, so any value is right.
REMEMBERED_WORDS = 400_000
# Longer words, such as whole texts in alphabets without spaces, are rarely met again.
LONGEST_REMEMBERED = 64
_BASE = 0x5851F42D4C957F2D  # odd, so powers have inverses modulo 2**64
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class _WordHashes(dict):
    """64-bit hash of each word seen so far."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = value
        return value


_hashes = _WordHashes()


def slices(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into row ranges of about ``size`` bytes of text, so memory follows text and not rows."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)


def texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column, null as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def word_hashes(documents: Iterable[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the documents in a row, and each document's word count."""
    parts, counts = [], []
    for words in documents:
        parts.append(np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words)))
        counts.append(len(words))
    return np.concatenate(parts) if parts else np.empty(0, np.uint64), np.array(counts, np.int64)


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of a text, where white space is ASCII.

    All words at once, eight bytes at a time, so no word becomes a Python object
    unless it is long. The hashes are not those of ``word_hashes``.
    """
    space = _IS_SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    hashes = mix(lengths.astype(np.uint64))
    eight = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))
    for done in range(0, LONGEST_REMEMBERED, 8):
        left = np.flatnonzero((lengths > done) & (lengths <= LONGEST_REMEMBERED))
        part = eight[starts[left] + done] & _FIRST_BYTES[np.minimum(lengths[left] - done, 8)]
        hashes[left] = mix(hashes[left] + part)
    for word in np.flatnonzero(lengths > LONGEST_REMEMBERED).tolist():
        hashes[word] = xxhash.xxh3_64_intdigest(text[starts[word] : starts[word] + lengths[word]])
    return starts, hashes


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def windows(values: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of all runs of ``k`` values within one document.

    A polynomial modulo 2**64 from running sums: one pass, whatever ``k`` is.
    """
    n = len(values) - k + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    ends = np.repeat(np.cumsum(counts), counts)[:n]
    starts = np.flatnonzero(np.arange(k, n + k) <= ends)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 1 << 64), n)
    return starts, mix((sums[starts + k] - sums[starts]) * inverse[starts])


def covered(starts: np.ndarray, k: int, n: int) -> np.ndarray:
    """Mask of the ``n`` positions that lie in a run of ``k`` from one of the starts."""
    begun = np.concatenate([np.zeros(k, np.int64), np.cumsum(np.bincount(starts, minlength=n)[:n])])
    return begun[k:] > begun[:n]


def per_document(mask: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many positions of each document the mask marks."""
    sums = np.concatenate([[0], np.cumsum(mask)])
    ends = np.cumsum(counts)
    return (sums[ends] - sums[ends - counts]).astype(np.int64)
