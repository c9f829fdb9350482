"""URL verdicts against a plain search through all entries."""

from __future__ import annotations

import random

import pytest

from fleetlens.llm.url_rules import LANGUAGE_SECTIONS, Rule, build_trie, judge_urls, longest_match

SCHEMA = "page_id long, url string, host int, note string"


def fitting(rules, host, path):
    """The best entry by checking each one."""
    fits = [r for r in rules if (not r.host or host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(((len(r.host.split(".")) if r.host else 0, len(r.path), r.allow, r.host + r.path) for r in fits), default=None)


def test_trie_finds_what_a_search_through_all_entries_finds():
    rng = random.Random(5)
    labels, paths = ["a", "b", "com"], ["", "/", "/x", "/x/", "/xy", "/x/y", "/x/y/", "//", "/b"]
    hosts = [".".join(rng.choices(labels, k=n)) for n in (1, 2, 3) for _ in range(12)]
    for _ in range(40):
        rules = [Rule(rng.choice([*hosts, ""]), rng.choice(paths), rng.random() < 0.5) for _ in range(8)]
        trie = build_trie(rules)
        for host in [*hosts, "", "a..b"]:
            for path in [*paths, "/x/y/z", "/xyz/b"]:
                assert longest_match(trie, host, path) == fitting(rules, host, path), (rules, host, path)


@pytest.mark.parametrize("entries_at_once", [500_000, 2])
def test_parts_of_urls_and_verdicts(spark, entries_at_once):
    cases = [
        ("HTTP://WWW.Example.COM/en/1?x=/es/#y", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        ("https://m.example.com/en", "m.example.com", "/en", "com/", "allow"),
        ("https://example.com?q", "example.com", "", None, "allow"),
        ("x://a.net/fr/b://c", "a.net", "/fr/b://c", "net/fr/", "block"),
        ("a.net/fr/", "", "", None, "allow"),
        ("\n://dotnet/es/ü\n2", "dotnet", "/es/ü\n2", None, "allow"),
        ("http://net/es/" + "x/" * 20_000, "net", "/es/" + "x/" * 20_000, "net/es/", "block"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, case[0], 3, "kept") for i, case in enumerate([*cases, *cases])], SCHEMA)
    judged = judge_urls(pages, LANGUAGE_SECTIONS, entries_at_once=entries_at_once)
    assert sorted(judged.columns) == sorted(["page_id", "url", "host", "note", "path", "rule", "verdict"])
    found = {row.page_id: (row.url, row.host, row.path, row.rule, row.verdict) for row in judged.collect()}
    assert found == dict(enumerate([*cases, *cases]))


def test_no_pages_no_entries_and_another_default(spark):
    pages = spark.createDataFrame([(1, "http://a.com/", 0, None)], SCHEMA)
    assert judge_urls(pages.limit(0), LANGUAGE_SECTIONS).collect() == []
    assert judge_urls(pages, [], otherwise="block").first().verdict == "block"
