"""Words and runs of words are hashed for a whole text at once, and differ exactly where the words do."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa

from fleetlens.llm import line_duplicates, words


def python_calls(text: bytes) -> int:
    rows, calls = pa.table({"text": [text.decode()]}), 0

    def count(frame, event, argument):
        nonlocal calls
        calls += event in ("call", "c_call")

    sys.setprofile(count)
    try:
        line_duplicates._shingles(line_duplicates._lines(rows)[0])
    finally:
        sys.setprofile(None)
    return calls


def test_work_in_python_does_not_grow_with_the_words_of_lines():
    few, many = (b"\n".join(b" ".join(b"%dw%d" % (line, i) for i in range(9)) for line in range(n)) for n in (10, 1000))
    python_calls(few)  # whatever is loaded on first use
    assert python_calls(many) < python_calls(few) + 100


def test_words_have_one_hash_each():
    # Made-up words of all lengths around eight bytes and around the longest that is hashed with the others.
    distinct = [b"a" * n + end for n in (*range(20), *range(60, 70), 500) for end in (b"b", b"c", b"\0", b"\x1c", " ".encode())]
    for text in (b"", b" \n", b"x", b" \t\v\f\r\n".join(distinct), b"\n" + b" ".join(distinct * 2) + b" "):
        starts, hashes = words.hashed_words(text)
        found = text.split()
        assert [text[start : start + len(word)] for start, word in zip(starts.tolist(), found, strict=True)] == found
        assert len(set(hashes.tolist())) == len(set(found)) == len(set(zip(found, hashes.tolist(), strict=True)))


def test_runs_of_a_line_are_ordered_by_their_whole_hash():
    line = np.array([1, 0, 1, 1, 0, 1])
    hashes = np.array([7, 5, 3, 7, 1 << 63, 4], np.uint64)  # most differ only in their last bits
    for rare in (0, np.array([2, 1, 2, 2, 0, 1])):
        found = line_duplicates._sets(line, hashes, rare)
        order = sorted({(a, r, b) for a, r, b in zip(line.tolist(), np.broadcast_to(rare, 6).tolist(), hashes.tolist(), strict=True)})
        assert list(zip(*(x.tolist() for x in found), strict=True)) == [(a, b) for a, _, b in order]
