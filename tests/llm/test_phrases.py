"""Phrase counts, scores and order against counting in plain Python."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetlens.llm import phrases

SCHEMA = "doc_id long, lang string, text string, phrase int, n string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def counted(rows, longest):
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            split = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(split)
            for k in range(1, longest + 1):
                found[lang or "und"].update(tuple(split[i : i + k]) for i in range(len(split) - k + 1))
    return found, words


def ranked(rows, longest, least, first):
    found, words = counted(rows, longest)
    result = []
    for lang, counts in found.items():
        whole = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {
            q for q, a in whole.items() for p, n in whole.items()
            if len(p) > len(q) and 100 * n >= 50 * a and any(p[i : i + len(q)] == q for i in range(len(p) - len(q) + 1))
        }
        scores = []
        for p, a in whole.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scores.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        best = sorted(scores)[:first]
        result += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(best, 1)]
    return result


@pytest.fixture(scope="module")
def rows():
    """Texts made up of few words, so that many phrases repeat, with odd ones between."""
    rng = random.Random(3)
    words = ["The", "the", "of", "új", "new", "york", "a.b", "x,", "end.\n", "e\tf", "!?", "日本", "\x00", "ß", "d\r\nc"]
    texts = [" ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(0, 80))) for _ in range(60)]
    odd = [None, "", " \t\n", "same same same same same same same same same same same same", "the of " * 4000]
    return [(rng.choice(["en", "de", None, "und"]), text) for text in [*texts, *odd, texts[0], texts[0]]]


@pytest.mark.parametrize(("longest", "least", "first"), [(3, 10, 2000), (4, 3, 25)])
def test_collocations_match_plain_counts(spark, rows, longest, least, first):
    documents = spark.createDataFrame([(i, *row, 1, "x") for i, row in enumerate(rows)], SCHEMA).repartition(5)
    counts = phrases.count_phrases(documents, longest, least)
    found = phrases.top_phrases(phrases.score_phrases(counts), first).join(counts.where("size = 0").select("lang", "n"), "lang")
    result = {tuple(row) for row in found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()}
    assert result == set(ranked(rows, longest, least, first))


def test_scores_are_exact_beyond_64_bits(spark):
    """Counts as large as the words of a very large corpus."""
    a, l, r = 3 * 10**13 + 7, 5 * 10**13 + 1, 4 * 10**13 + 9
    counts = spark.createDataFrame(
        [("en", "", 0, 10**14), ("en", "new", 1, l), ("en", "york", 1, r), ("en", "new york", 2, a)], "lang string, phrase string, size int, n long"
    )
    row = phrases.score_phrases(counts).first()
    assert (row.a, row.l, row.r, row.score) == (a, l, r, 1_000_000 * a * a // (l * r))


def test_an_empty_table_has_no_phrases(spark):
    counts = phrases.count_phrases(spark.createDataFrame([], SCHEMA))
    assert phrases.top_phrases(phrases.score_phrases(counts)).collect() == []


def test_index_lists_every_phrase_once():
    rng = np.random.default_rng(1)
    words = np.append(rng.integers(0, 70_000, 5000) * rng.integers(0, 2, 5000), 0).astype(np.int32)
    for length, places, counts in phrases.phrases(words, 3):
        own = [tuple(words[i : i + length].tolist()) for i in range(len(words) - length + 1)]
        found = {tuple(words[i : i + length].tolist()): n for i, n in zip(places.tolist(), counts.tolist(), strict=True)}
        assert len(found) == len(places)
        assert found == Counter(p for p in own if 0 not in p)
