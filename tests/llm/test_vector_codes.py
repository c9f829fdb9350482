"""Vector codes against Lloyd's rounds over one array."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from fleetlens.llm import vector_codes
from fleetlens.llm.vector_codes import encode_vectors, learn_codebooks

SCHEMA = "id long, v array<float>, code int, kept string"


def direct(vectors, parts, entries, rounds):
    cut = np.floor(np.array(vectors, np.float32).astype(float) * 4096).astype(np.int64).reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for _ in range(rounds):
        nearest = ((cut[:, :, None] - books[None]) ** 2).sum(3).argmin(2)
        for p in range(parts):
            for e in range(books.shape[1]):
                own = cut[nearest[:, p] == e, p]
                books[p, e] = own.sum(0) // len(own) if len(own) else books[p, e]
    distances = ((cut[:, :, None] - books[None]) ** 2).sum(3)
    return books, distances.argmin(2), distances.min(2).sum(1)


@pytest.mark.parametrize(("scale", "salted"), [(1.0, False), (1.0, True), (3e4, False)])
def test_codes_match_a_direct_computation(spark, monkeypatch, scale, salted):
    """With ties and repeated vectors; large components need whole-number arithmetic."""
    if salted:
        monkeypatch.setattr(vector_codes, "VECTORS_PER_SALT", 50)
    rng = np.random.default_rng(7)
    vectors = np.round(rng.normal(size=(400, 16)), 1) * scale
    vectors[100:220] = vectors[3]
    rows = [(10 * i, x.tolist(), 1, "kept") for i, x in enumerate(vectors.astype(np.float32).astype(float))]
    odd = [None, [None] * 16, [0.0] * 15 + [None], [float("nan")] * 16, [float("-inf")] + [0.0] * 15]
    frame = spark.createDataFrame([*rows, *((5 + i, v, 1, "odd") for i, v in enumerate(odd))], SCHEMA).repartition(4)
    books = learn_codebooks(frame, "id", "v", parts=4, entries=8, rounds=5)
    entries, codes, errors = direct(vectors, 4, 8, 5)
    assert np.array_equal(books.entries, entries)
    assert books.sha256() == hashlib.sha256(",".join(map(str, entries.ravel())).encode()).hexdigest()
    coded = {row.id: row for row in encode_vectors(frame, "v", books).collect()}
    assert len(coded) == len(vectors)
    for i, (code, error) in enumerate(zip(codes, errors, strict=True)):
        row = coded[10 * i]
        assert (row.code, row.error, row.kept) == ("".join(f"{c:02x}" for c in code), error, "kept")


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(2, [1.0] * 8, 0, None), (1, [0.5] * 8, 0, None), (3, None, 0, None)], SCHEMA)
    books = learn_codebooks(frame, "id", "v")
    assert books.entries.tolist() == [[[2048], [4096]]] * 8
    assert {(row.id, row.code, row.error) for row in encode_vectors(frame, "v", books).collect()} == {(1, "00" * 8, 0), (2, "01" * 8, 0)}
    none = frame.where("v is null")
    assert encode_vectors(none, "v", learn_codebooks(none, "id", "v")).collect() == []


@pytest.mark.parametrize("other", [[1.0] * 16, [1e30] * 8])
def test_vectors_that_cannot_be_compared_are_refused(spark, other):
    frame = spark.createDataFrame([(1, [1.0] * 8, 0, None), (2, other, 0, None)], SCHEMA)
    with pytest.raises(ValueError, match="compared exactly"):
        learn_codebooks(frame, "id", "v")
