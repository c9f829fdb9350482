"""Clean a document corpus and encode it for training, stage by stage.

Each stage takes the documents its predecessor kept and is stored before the next
one starts, so a lost executor or a failed stage never repeats the earlier ones. A
stage first deletes the intermediate files of the one before, which nothing reads
any more once its documents are stored.

Null and empty texts pass every stage but the last, which gives them no ids. Equal
documents repeat each other: the later ones go, by their lines or as near duplicates.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import decontamination, line_duplicates, near_duplicates, pieces, toxicity
from fleetlens.llm.shared import remove_folder
from fleetlens.session import note_scratch_paths, scratch_path


_left_over: list[str] = []


def _stage(apply: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage that deletes what its predecessor left over. Store its result before the next one is called."""

    @wraps(apply)
    def stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        while _left_over:
            remove_folder(_left_over.pop())
        with note_scratch_paths() as made:
            kept = apply(spark, docs, sf_dir)
        _left_over.extend(made)
        return kept

    return stage


@_stage
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned lexicon calls toxic."""
    return toxicity.remove_toxic(docs, toxicity.learn_lexicon(docs, toxicity.training_labels(spark, sf_dir)))


@_stage
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line or nearly do, and drop documents that nothing is left of.

    ``n_chars`` becomes the new length. Documents that had no words before stay.
    """
    words = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    left = line_duplicates.remove_repeated_lines(docs.withColumn("had_words", words)).where(words | ~F.col("had_words"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@_stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its runs of five words."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


@_stage
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@_stage
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids, and decode them again."""
    return pieces.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, path = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
