"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

Every measure is a column expression over the text, and every rule bounds one
measure. The compiled projection runs inside Spark's engine without Python.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 8
# ASCII white space, which separates words.
_SPACE = " \t\n\x0b\x0c\r"
_POSITION_BITS = 24

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on was be with as this by are an at or from "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als "
    "le la les de des et en un une du que est pour dans par sur au plus pas qui "
    "el los las y del se por con para su al lo como más"
).split()


@dataclass(frozen=True)
class Rule:
    """The measure must lie between ``least`` and ``most``; a null bound is open."""

    measure: str
    least: float | None = None
    most: float | None = None

    def holds(self) -> Column:
        value = F.col(self.measure)
        bounds = [value >= self.least] if self.least is not None else []
        bounds += [value <= self.most] if self.most is not None else []
        return F.coalesce(bounds[0] if len(bounds) == 1 else bounds[0] & bounds[1], F.lit(True))


RULES = (
    Rule("mean_word_chars", 2, 14),
    Rule("symbol_ratio", most=0.05),
    Rule("stop_word_ratio", least=0.04),
    Rule("repeated_line_ratio", most=0.4),
    Rule("words_per_line", least=2),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Name a value, so that the body can use it many times and it is computed once."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    text = F.coalesce(text, F.lit(""))
    for space in _SPACE[1:]:  # splitting at one plain character is much faster than at a pattern
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def repeated_window_words(words: Column) -> Column:
    """Words inside runs of eight words that occur twice or more in the text.

    Hashes of runs of 1, 2, 4 and 8 words are built from each other. Each run of
    eight becomes one number of hash and position. In sorted order, equal runs are
    neighbours; their words are compared too, so hash collisions do not count.
    """
    mask = (1 << _POSITION_BITS) - 1

    def doubled(hashes: Column, size: int) -> Column:
        return _let(hashes, lambda known: F.transform(known, lambda x, i: F.xxhash64(x, F.get(known, i + size))))

    def same(one: Column, other: Column) -> Column:
        start, begin = (x.bitwiseAND(F.lit(mask)).cast("int") + 1 for x in (one, other))
        return one.bitwiseXOR(other).between(0, mask) & (F.slice(words, start, WINDOW) == F.slice(words, begin, WINDOW))

    def total(starts: Column) -> Column:
        first = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

        def add(seen: Column, at: Column) -> Column:
            return F.struct((seen["n"] + at + WINDOW - F.greatest(at, seen["end"])).alias("n"), (at + WINDOW).alias("end"))

        return F.aggregate(F.sort_array(starts), first, add, lambda seen: seen["n"])

    def in_order(runs: Column) -> Column:
        def both(earlier: Column) -> Column:
            later = F.filter(runs, lambda x, i: same(x, F.get(runs, i - 1)))
            starts = F.transform(F.array_union(earlier, later), lambda x: x.bitwiseAND(F.lit(mask)).cast("int"))
            return F.when(F.size(earlier) > 0, total(starts)).otherwise(0)

        return _let(F.filter(runs, lambda x, i: same(x, F.get(runs, i + 1))), both)

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for size in (1, 2, 4):
        hashes = doubled(hashes, size)
    whole = F.slice(hashes, 1, F.size(words) - WINDOW + 1)
    runs = F.sort_array(F.transform(whole, lambda x, i: F.shiftleft(x, _POSITION_BITS).bitwiseOR(i.cast("long"))))
    return F.when(F.size(words) > WINDOW, _let(runs, in_order)).otherwise(0).cast("long")


def measures(text: Column, words: Column) -> dict[str, Column]:
    """Everything that rules may bound; ``words`` are those of ``text``."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.btrim(line, F.lit(_SPACE))) > 0)
    distinct_lines = F.size(F.array_distinct(lines))
    n_words = F.size(words).cast("long")
    stop_words = F.size(F.filter(words, lambda word: F.lower(word).isin(STOP_WORDS)))
    symbols = F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long")
    chars = F.length(F.array_join(words, "")).cast("long")
    return {
        "n_words": n_words,
        "word_chars": chars,
        "n_symbols": symbols,
        "n_dup_lines": (F.size(lines) - distinct_lines).cast("long"),
        "n_repeat_words": repeated_window_words(words),
        "mean_word_chars": F.try_divide(chars, n_words),
        "symbol_ratio": F.try_divide(symbols, chars),
        "stop_word_ratio": F.try_divide(stop_words, n_words),
        "repeated_line_ratio": 1 - F.try_divide(distinct_lines, F.size(lines)),
        "words_per_line": F.try_divide(n_words, F.size(lines)),
    }


def measured(documents: DataFrame) -> DataFrame:
    """The documents with every measure as a further column (an existing one of the same name is replaced)."""
    split = documents.withColumn("_words", split_words(F.col("text")))
    return split.withColumns(measures(F.col("text"), F.col("_words"))).drop("_words")


def passes(rules: Sequence[Rule] = RULES) -> Column:
    """True where every rule holds; a measure without a value (no words, no lines) breaks no rule."""
    verdict = F.lit(True)
    for rule in rules:
        verdict = verdict & rule.holds()
    return verdict


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic counts of every document, whether they rule it out, and the verdict of all rules.

    A document of fewer than 20 words, or with over 30 % of its words in repeated
    runs, is ruled out at once; null and empty texts are therefore never kept.
    """
    counts = measured(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    basic = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return counts.select(*basic, failed.alias("base_failed"), (~failed & passes()).alias("kept"))
