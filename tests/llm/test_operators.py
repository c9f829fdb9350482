"""Each text operator against a direct computation on small rows with odd cases.

All texts are made up for these tests.
"""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from fleetlens.llm import (
    decontamination,
    html_text,
    language_model,
    line_duplicates,
    near_duplicates,
    passages,
    pieces,
    quality,
    token_files,
    toxicity,
)
from fleetlens.session import scratch_path

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, row string, chunk int, score string"


def made_up_texts() -> list[str | None]:
    """Prose of random words with copies, near copies, shared passages, odd white space and empty texts."""
    pick = random.Random(5)
    words = ["the", "of", "and", "to", *(f"w{i}" for i in range(300)), "Äpfel", "naïve", "漢字"]
    prose = [" ".join(pick.choice(words) for _ in range(pick.randint(30, 160))) for _ in range(20)]
    near = [" ".join(w if pick.random() > 0.03 else "changed" for w in prose[0].split()) for _ in range(8)]
    shared = " ".join(prose[1].split()[:40])
    lines = "\n".join([prose[2][:200], "same short line", "", prose[3][:150], "same short line"])
    odd = [None, "", "   \n\t ", "one", "One", "two words", "a\x0bb\x0cc d e", "x " * 5000, lines, lines + "\nmore of the end"]
    return [*prose, *near, prose[4], prose[4], shared + " tail", "head " + shared, *odd]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(10 * i, text, "kept", 7, None) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(documents):
    return {row.doc_id: row.text or "" for row in documents.collect()}


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_repeated_passages_match_counting_all_windows(documents, texts):
    words = {i: text.encode().split() for i, text in texts.items()}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    found = by_id(passages.remove_repeated_passages(documents))
    assert len(found) == len(texts)
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(35)}
        left = b" ".join(word for k, word in enumerate(w) if k not in gone).decode()
        assert (found[i].n_words, found[i].n_removed, found[i].text) == (len(w), len(gone), left)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups_match_all_pairs(documents, texts, size):
    sets, root = {}, {i: i for i in texts}
    for i, text in texts.items():
        w = text.encode().lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = by_id(near_duplicates.near_duplicate_groups(documents, size))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), root[i]) for i in texts}


def test_edited_copies_join_their_original_however_many_there_are(spark):
    pick = random.Random(7)
    original = [f"w{i}" for i in range(200)]
    copies = []
    for i in range(3000):  # similarity 0.818 to the original, about 0.68 to each other
        changed = set(pick.sample(range(200), 20))
        copies.append(" ".join(f"c{i}x{k}" if k in changed else w for k, w in enumerate(original)))
    # Pages of one form, each with similarity 0.7 to the others, and one further copy of a single page.
    form = [f"f{i}" for i in range(165)]
    pages = [" ".join(form + [f"p{i}x{k}" for k in range(35)]) for i in range(1000)]
    rows = [*enumerate(copies), (5000, " ".join(original)), *enumerate(pages, 10_000), (20_000, pages[500] + " more")]
    found = by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 1))
    expected = {i: 0 if i <= 5000 else 10_500 if i == 20_000 else i for i, _ in rows}
    assert {i: row.component_id for i, row in found.items()} == expected


def test_signatures_lose_no_more_similar_pairs_than_bands():
    n, differ = near_duplicates.HASHES, 0.1  # similarity 0.8 leaves a tenth of the bits unequal
    most = math.floor(n * (1 - near_duplicates._least_agreement(0.8)))
    lost = sum(math.comb(n, k) * differ**k * (1 - differ) ** (n - k) for k in range(most + 1, n + 1))
    assert lost <= (1 - 0.8**near_duplicates.BAND_ROWS) ** (n // near_duplicates.BAND_ROWS)


def test_lines_similar_to_earlier_ones_go(documents, texts):
    earlier, expected = [], {}
    for i in sorted(texts):
        left = []
        for line in texts[i].encode().split(b"\n"):
            w = line.split()
            runs = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}
            if not w or not any(len(runs & s) >= 0.8 * len(runs | s) - 1e-9 for s in earlier):
                left.append(line)
            if w:
                earlier.append(runs)
        expected[i] = b"\n".join(left).decode()
    found = by_id(line_duplicates.remove_repeated_lines(documents))
    assert {i: row.text or "" for i, row in found.items()} == expected


def test_benchmark_hits_match_all_windows(spark, documents, texts):
    items = [(1, " ".join(texts[0].split()[5:30])), (2, "Two, WORDS!"), (3, None), (4, ""), (None, texts[10]), (1, texts[20])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = decontamination._words((text or "").encode())
        for k in range(max(1, len(w) - 9)) if w and item else ():
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
    found = by_id(decontamination.benchmark_hits(documents, benchmark))
    for i, text in texts.items():
        w, hit, ids = decontamination._words(text.encode()), set(), set()
        for k in range(len(w)):
            for size in {len(x) for x in windows}:
                if k + size <= len(w) and (known := windows.get(tuple(w[k : k + size]))):
                    hit.update(range(k, k + size))
                    ids |= known
        assert (found[i].n_words, found[i].n_hit, sorted(found[i].item_ids)) == (len(w), len(hit), sorted(ids))
    kept = decontamination.remove_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if not r.n_hit}


def test_pair_model_is_a_distribution_and_beats_single_words(spark, documents, texts):
    model = language_model.learn_pairs(documents)
    vocabulary = {w for text in texts.values() for w in text.encode().lower().split()} | {b""}
    hashes, _ = language_model.word_hashes([sorted(vocabulary), [b"never seen"]])
    context = language_model.word_hashes([[b"the"]])[0][0]
    pairs = np.column_stack([np.full(len(hashes), context), hashes]).reshape(-1)
    logs, _ = model.log_probabilities(pairs, np.full(len(hashes), 2))
    assert math.isclose((10.0 ** logs[1::2]).sum(), 1, rel_tol=1e-9)
    scores = language_model.score_texts(documents, model).agg({"score": "sum", "base_score": "sum"}).first()
    assert scores["sum(score)"] > scores["sum(base_score)"]


def test_repeated_window_words_and_rules(documents, texts):
    found = by_id(quality.measured(documents))
    for i, text in texts.items():
        w = [x.decode() for x in text.encode().split()]
        seen = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        repeated = {k + j for k in range(len(w) - 7) if seen[tuple(w[k : k + 8])] > 1 for j in range(8)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))


def test_toxicity_learns_terms_and_sees_through_disguise(spark):
    pick = random.Random(1)
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(400)]
    rows = [(i, " ".join(pick.choices(words, k=40) + ["vilething"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    scores = lexicon.scores(["", "wab wac", "a vilething here", "V1LETHING", "vіlеthing", "nonvilethingy"])
    assert (scores >= 0.5).tolist() == [False, False, True, True, True, False]
    nothing = toxicity.learn_lexicon(frame.select("doc_id", "text").limit(0), frame.select("doc_id", "toxic"))
    assert nothing.scores(["vilething"])[0] < 0.5


@needs_tokenizers
def test_token_files_give_back_the_ids_of_every_key(spark, documents, texts):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    path = scratch_path(spark, "test_tokens")
    token_files.write_token_files(documents, path, file, end_id=2, word_by_word=True)
    keys = documents.select("doc_id").union(spark.createDataFrame([(7,), (None,), (10**12,)], "doc_id long"))
    found, start = by_id(token_files.read_token_files(keys, path)), 0
    assert found.keys() == texts.keys()
    for i in sorted(texts):
        ids = [*Tokenizer.from_file(file).encode(texts[i], add_special_tokens=False).ids, 2] if i < 100 else found[i].ids
        assert (found[i].start, found[i].n_tokens, found[i].ids) == (start, len(ids), ids)
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@needs_tokenizers
def test_words_keep_their_ids_beside_special_tokens():
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    values = ["iPhone <|", "a<|b camelCase getHTTPResponse(fooBar) x.Y naïveTé 3D", "if (a <| b) myValue += otherValue2Go;"]
    encoder = token_files._Encoder(file, word_by_word=True)
    expected = [x.ids for x in Tokenizer.from_file(file).encode_batch(values, add_special_tokens=False)]
    assert encoder.encode([v.encode() for v in values]) == [encoder.pack(ids) for ids in expected]


def test_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(3).integers(0, 2**63, 20_000).astype(np.uint64)
    assert sorted(token_files.hash_slots(*token_files.build_hash(keys), keys).tolist()) == list(range(len(keys)))


@needs_tokenizers
def test_pieces_match_the_library_and_decode_to_the_text(documents, texts):
    import sentencepiece

    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    for i, row in by_id(pieces.encode_and_decode(documents, file)).items():
        assert row.piece_ids == library.encode(texts[i])
        assert row.text == texts[i]


def test_main_text_leaves_out_everything_around_the_article(spark):
    long = "this is the text of an article that goes on for a while and says what it has to say &amp; more"
    page = (
        f"<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='ad'>{long}</div><article><h1>Head</h1>"
        f"<p>{long}<br>on</p><p>Short.</p><script>var x='</p>'</script></article><section id=comments><p>{long}</p></section><footer>F</footer>"
    )
    rows = [(1, "u", page), (2, None, None), (3, "v", "")]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    text = f"Head {long} on Short.".replace("&amp;", "&")
    assert [(r.text, r.n_chars) for r in found] == [(text, len(text)), ("", 0), ("", 0)]


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "with-sidebar", "no-sidebar", "site sticky-footer", "nav-wrapper", "no-comments"])
def test_articles_stay_in_wrappers_named_after_their_layout(name):
    long = "this is the text of an article that goes on for a while and says what it has to say and more"
    comments = f"<div class='comments-area'><article><p>a comment: {long}</p></article></div>"
    aside = f"<div class='sidebar'><p>beside: {long}</p></div><nav><article>{long}</article></nav>"
    page = f"<body><div class='{name}'><article><p>{long}</p>{comments}</article>{aside}</div></body>"
    assert html_text.main_text(page) == long


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "has-sidebar", "no-sidebar"])
def test_pages_without_an_article_keep_their_text_in_such_wrappers(name):
    long = "this is the text of a page that goes on for a while and says what it has to say and more"
    assert html_text.main_text(f"<div class={name}><div><p>{long}</p></div><div class='sidebar'><p>{long}</p></div></div>") == long


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        passages.remove_repeated_passages(none),
        near_duplicates.near_duplicate_groups(none),
        line_duplicates.remove_repeated_lines(none),
        decontamination.benchmark_hits(none, benchmark),
        language_model.score_texts(none, language_model.learn_pairs(none)),
        quality.measured(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)
