"""The corpus pipeline on documents with copies, odd texts and benchmark passages."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from fleetlens.session import scratch_path

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


def test_one_of_each_group_stays_and_none_is_emptied(spark, tmp_path):
    rng = random.Random(8)
    texts = ["\n".join(prose(rng, 30) for _ in range(4)) for _ in range(12)]
    leaked = prose(rng, 12)
    near = " ".join("changed" if i == 70 else w for i, w in enumerate(texts[1].replace("\n", " ").split()))
    rows = [*texts, texts[0], texts[0], near, f"before {leaked} after", "", None]
    tables = scratch_path(spark, "test_tables")
    documents = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(rows)]
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    labels = [(i, 1, int(i == 11)) for i in range(12)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    left = {row.doc_id: row for row in corpus_pipeline.run(spark, tables).collect()}
    assert set(range(11)) <= set(left)
    assert not {12, 13, 15} & set(left)  # copies and the benchmark passage
    assert {16, 17} <= set(left)
