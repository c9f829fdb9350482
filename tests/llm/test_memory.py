"""What workers remember is bounded, also for texts without spaces; a full bitmap loses no benchmark passage."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pytest

from fleetlens.llm import decontamination, language_model, pieces, token_files, words

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def unspaced(n: int, length: int) -> list[str]:
    """Made-up texts of one long word each."""
    return ["".join(chr(0x4E00 + (i * 7919 + j * 31) % 20000) for j in range(length)) for i in range(n)]


def test_long_words_are_hashed_but_not_remembered():
    long = [text.encode() for text in unspaced(50, 2000)]
    hashes, counts = words.word_hashes([[b"short", *long], long])
    assert counts.tolist() == [51, 50] and (hashes[1:51] == hashes[51:]).all()
    assert b"short" in words._hashes and max(map(len, words._hashes)) <= words.LONGEST_REMEMBERED


@needs_tokenizers
def test_encoders_forget_long_words(monkeypatch):
    texts = unspaced(20, 500)
    transducer = pieces.transducer(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    assert all(transducer.decode(transducer.encode(text)) == text for text in texts[:3])
    assert max(map(len, transducer.words), default=0) <= words.LONGEST_REMEMBERED
    monkeypatch.setattr(token_files, "REMEMBERED_BYTES", 5000)
    encoder = token_files._Encoder(os.path.join(TOKENIZERS, "word_bpe_49k.json"), True)
    for text in texts:
        assert encoder.encode([text.encode()]) == encoder._encode([text.encode()])
        assert sum(map(len, encoder.words)) <= 5000 + len(text.encode())


def test_a_full_bitmap_loses_and_adds_nothing(spark, monkeypatch):
    prose = [" ".join(f"w{(i * 37 + j * j) % 9001}" for j in range(120)) for i in range(40)]
    documents = spark.createDataFrame(list(enumerate([*prose, None, ""])), "doc_id long, text string")
    items = [(1, " ".join(prose[3].split()[20:45])), (2, prose[7]), (3, "w1 w2"), (4, " ".join(f"x{j}" for j in range(90_000)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(map(str, decontamination.benchmark_hits(documents, benchmark).collect()))
    monkeypatch.setattr(decontamination, "MOST_BITS", 1 << 15)
    assert sorted(map(str, decontamination.benchmark_hits(documents, benchmark).collect())) == expected
    assert sum("n_hit=0" not in row for row in expected) >= 2


def test_scoring_memory_per_token(spark):
    made_up = " ".join(f"w{i * i % 997}" for i in range(3000))
    model = language_model.learn_pairs(spark.createDataFrame([(1, made_up)], "doc_id long, text string"))
    hashes = np.tile(words.word_hashes([made_up.encode().split()])[0], 100)
    tracemalloc.start()
    try:
        model.log_probabilities(hashes, np.full(100, 3000))
        assert tracemalloc.get_traced_memory()[1] < 180 * len(hashes)
    finally:
        tracemalloc.stop()
