"""Toxicity scores from a weighted lexicon learned from labelled documents.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits or symbols standing for letters become plain letters. Terms are whole
words and word beginnings that are much more frequent in toxic documents;
phrases of two words around a term that are usual in clean documents are
exceptions. An Aho-Corasick automaton finds all terms in one pass over a text.
The weights found, in total and by length of the text, give a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.words import slices

# Labelled documents of each class that the lexicon is learned from, at most.
SAMPLE_PER_CLASS = 10_000
LEXICON_TERMS = 2_000
# Standard errors by which a term's log odds must exceed 0, and exceptions fall below it.
CONFIDENCE = 2.9
# Least log odds of a term: 33 times as frequent in one class as in the other.
LEAST_ODDS = 3.5
PREFIX_LENGTHS = range(4, 7)

# Letters of other alphabets that look like Latin ones, and digits and symbols written for letters.
_LOOKALIKES = dict(zip("аеорсухіјѕԁһԛԝвкмнтαεικνορτυχ", "aeopcyxijsdhqwbkmhtaeiknoptux", strict=True))
_SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}
_FOLDED = str.maketrans(_LOOKALIKES | {"​": "", "‌": "", "‍": "", "­": ""})
_TO_FOLD = re.compile("[Ͱ-ԯ​-‍­！-～]")
_STANDS_FOR_LETTER = re.compile(r"[0134578@$!]+(?=[^\W\d_])|(?<=[^\W\d_])[0134578]+")
_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str) -> str:
    """Lower case with look-alikes, full-width forms and letter substitutes as plain letters."""
    text = text.lower()
    if not text.isascii() and _TO_FOLD.search(text):
        wide = {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
        text = text.translate(_FOLDED | wide)
    return _STANDS_FOR_LETTER.sub(lambda found: "".join(_SUBSTITUTES[c] for c in found[0]), text)


@dataclass
class Lexicon:
    """Weights of whole words and word beginnings, exception phrases, and the fitted curve."""

    words: dict[str, float]
    beginnings: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    curve: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term in self.words.keys() | self.beginnings.keys():
            found.add_word(term, (len(term), self.words.get(term, 0.0), self.beginnings.get(term, 0.0)))
        if len(found):
            found.make_automaton()
        return found

    def features(self, text: str, automaton: ahocorasick.Automaton) -> tuple[float, float]:
        """Logarithms of the weight found, in all and for each thousand characters."""
        text, best = fold(text), {}
        for end, (length, whole, beginning) in automaton.iter(text) if len(automaton) else ():
            start = end - length + 1
            if start and text[start - 1].isalpha():
                continue
            ends = end + 1 == len(text) or not text[end + 1].isalpha()
            weight = max(beginning, whole if ends else 0.0)
            if weight > best.get(start, 0.0) and not (self.exceptions and self._excepted(text, start)):
                best[start] = weight
        total = sum(best.values())
        return math.log1p(total), math.log1p(1000 * total / (len(text) + 100))

    def _excepted(self, text: str, start: int) -> bool:
        word = _WORD.match(text, start)[0]
        after = _WORD.search(text, start + len(word), start + len(word) + 40)
        before = _WORD.findall(text, max(0, start - 40), start)
        return bool(after and f"{word} {after[0]}" in self.exceptions or before and f"{before[-1]} {word}" in self.exceptions)

    def scores(self, texts: list[str]) -> np.ndarray:
        automaton = self.automaton()
        found = np.array([self.features(text, automaton) for text in texts]).reshape(-1, 2)
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + found @ np.array(self.curve[1:]), -30, 30)))


def _count(terms_of):
    """Count in how many toxic and clean documents each term occurs, summed up within a task's batch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                (toxic if label else clean).update(terms_of(_WORD.findall(fold(text or ""))))
            terms = list(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_pydict({"term": terms, "toxic": [toxic[t] for t in terms], "clean": [clean[t] for t in terms]})

    return count


def _terms(words: list[str]) -> set[str]:
    """Whole words, and word beginnings marked by a star."""
    distinct = set(words)
    return distinct | {f"{word[:n]}*" for word in distinct for n in PREFIX_LENGTHS if len(word) > n}


def _phrases(lexicon: Lexicon):
    listed = lexicon.words.keys() | lexicon.beginnings.keys()

    def phrases(words: list[str]) -> set[str]:
        known = [w in listed or any(w[:n] in lexicon.beginnings for n in PREFIX_LENGTHS) for w in words]
        return {f"{words[i]} {words[i + 1]}" for i in range(len(words) - 1) if known[i] or known[i + 1]}

    return phrases


def _weighted(sample: DataFrame, terms_of, sizes: dict[bool, int], sign: int) -> dict[str, float]:
    """Terms whose smoothed log odds are surely above 0 (sign 1) or below it (sign -1), the surest first."""
    counts = sample.mapInArrow(_count(terms_of), "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (sizes[True] + 1)) - F.log((F.col("clean") + 0.5) / (sizes[False] + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    ranked = counts.select("term", odds.alias("odds"), (sign * odds / error).alias("sure")).where((F.col("sure") >= CONFIDENCE) & (F.abs("odds") >= LEAST_ODDS))
    return {row["term"]: row["odds"] for row in ranked.orderBy(F.desc("sure"), "term").limit(LEXICON_TERMS).collect()}


def _fit(features: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, with a small ridge so separable classes stay finite."""
    x = np.column_stack([np.ones(len(features)), features])
    beta, ridge = np.zeros(3), np.diag([1e-3, 1e-2, 1e-2])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta = beta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ beta)
    return tuple(beta.tolist())


def learn_lexicon(documents: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn terms, exceptions and the curve from at most ``SAMPLE_PER_CLASS`` labelled documents a class.

    The sample is the rows with the smallest hashed ids, so it is the same at
    every run. Labels of null and labels without a document are ignored. With no
    labelled document of one class, the lexicon is empty and every score is low.
    """
    known = labels.select(F.col("doc_id").cast("long"), (F.col("toxic") > 0).alias("toxic")).dropna().distinct()
    chosen = known.where("toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
    chosen = chosen.union(known.where("not toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS))
    sample = documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").dropDuplicates().persist()
    sizes = {True: 0, False: 0} | {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    lexicon = Lexicon({}, {})
    if all(sizes.values()):
        terms = _weighted(sample, _terms, sizes, 1)
        lexicon = Lexicon({t: w for t, w in terms.items() if t[-1] != "*"}, {t[:-1]: w for t, w in terms.items() if t[-1] == "*"})
        lexicon.exceptions = frozenset(_weighted(sample, _phrases(lexicon), sizes, -1))

        def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = lexicon.automaton()
            for batch in batches:
                found = np.array([lexicon.features(text or "", automaton) for text in batch["text"].to_pylist()]).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), batch["toxic"]], ["total", "density", "toxic"])

        rows = np.array(sample.mapInArrow(features, "total double, density double, toxic boolean").collect(), float)
        lexicon.curve = _fit(rows[:, :2], rows[:, 2])
    sample.unpersist()
    return lexicon


def toxicity_scores(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and the probability that the whole text is toxic; null texts count as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = lexicon.scores([text or "" for text in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def remove_toxic(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The documents scored below one half, all columns kept."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pc.less(pa.array(lexicon.scores([text or "" for text in batch["text"].to_pylist()])), 0.5))

    return documents.mapInArrow(keep, documents.schema)


def is_held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the fold kept out of training, by checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the four fifths of documents that may be learned from."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet").where(~is_held_out(5, 0))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and prediction of every document, and whether its label was kept out of training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scores = toxicity_scores(documents, learn_lexicon(documents, training_labels(spark, tables_dir)))
    return scores.select("doc_id", is_held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
