"""Allow and block lists for URLs.

The entries form a trie: host labels from the right, then path segments. One walk
along a URL's own host and path finds every entry that fits it, however many
entries there are.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import scratch_path

# Entries in one trie, some 300 MB in a worker; longer lists are matched part by part.
ENTRIES_AT_ONCE = 500_000


class Rule(NamedTuple):
    """Judges a host with its subdomains, where the URL's path starts with ``path``."""

    host: str
    path: str
    allow: bool


LANGUAGE_SECTIONS = (
    Rule("com", "/", True),
    Rule("example.com", "/en/", False),
    Rule("www.example.com", "/en/", True),
    Rule("net", "/es/", False),
    Rule("net", "/fr/", False),
)

_MATCH = "struct<labels:int,path_chars:int,allow:boolean,rule:string>"


def _segments(path: str) -> list[str]:
    """Segments of a path, each with its slash; the last one has none and may be empty."""
    *closed, rest = path.split("/")
    return [f"{segment}/" for segment in closed] + [rest]


def build_trie(rules: Sequence[Rule]) -> dict:
    """Nested dictionaries by host label, then by path segment.

    ``None`` leads to the entries that end at a node, by the length of what is left of them.
    """
    root: dict = {}
    for rule in rules:
        *closed, rest = _segments(rule.path)
        labels = rule.host.split(".")[::-1] if rule.host else []
        node = root
        for step in (*labels, *closed):
            node = node.setdefault(step, {})
        match = (len(labels), len(rule.path), rule.allow, rule.host + rule.path)
        ends = node.setdefault(None, {}).setdefault(len(rest), {})
        ends[rest] = max(match, ends.get(rest, match))
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple | None:
    """The entry with the most host labels that fits, and of those the one with the longest path."""
    hosts = [trie]
    for label in reversed(host.split(".")):
        if label not in hosts[-1]:
            break
        hosts.append(hosts[-1][label])
    segments = _segments(path)
    for node in reversed(hosts):
        found = None
        for segment in segments:
            fits = [ends[segment[:size]] for size, ends in node.get(None, {}).items() if segment[:size] in ends]
            found = max(fits, default=found)
            if segment not in node:
                break
            node = node[segment]
        if found:
            return found
    return None


def _matcher(spark: SparkSession, rules: Sequence[Rule]) -> Column:
    trie = spark.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf(_MATCH)
    def match(urls: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in urls:
            found = [longest_match(trie.value, *url) or (None,) * 4 for url in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(found, columns=["labels", "path_chars", "allow", "rule"], dtype=object)

    return match("host", "path")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow", entries_at_once: int = ENTRIES_AT_ONCE) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to rows with a ``url``.

    The longest entry wins: most host labels first, then the longest path; of two
    equal ones, the one that allows. URLs without an entry get ``otherwise`` and no
    ``rule``. Null URLs and those without ``://`` have an empty host and path.
    Columns of these four names are replaced, all others and repeated rows stay.
    A list of more than ``entries_at_once`` entries is matched in parts, with the
    rows stored in between, so that a worker never holds more than one part.
    """
    spark, match = pages.sparkSession, f"match_{uuid.uuid4().hex}"
    place = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract("url", place, 1), string.ascii_uppercase, string.ascii_lowercase)
    parts = [rules[i : i + entries_at_once] for i in range(0, len(rules), entries_at_once)]
    judged = pages.withColumns(
        {"host": F.coalesce(host, F.lit("")), "path": F.coalesce(F.regexp_extract("url", place, 2), F.lit("")), match: F.lit(None).cast(_MATCH)}
    )
    for number, part in enumerate(parts):
        if number:
            path = scratch_path(spark, "url_rules")
            judged.write.parquet(path)
            judged = spark.read.parquet(path)
        judged = judged.withColumn(match, F.greatest(match, _matcher(spark, part)))
    found = F.col(match)
    verdict = F.when(found["allow"], "allow").when(~found["allow"], "block").otherwise(otherwise)
    return judged.withColumns({"rule": found["rule"], "verdict": verdict}).drop(match)


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path and verdict under the rules for language sections."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, LANGUAGE_SECTIONS).select("page_id", "host", "path", "rule", "verdict")
