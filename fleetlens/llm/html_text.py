"""Main text of web pages, by rules on text blocks in two passes.

Markup cuts a page into blocks. The first pass decides the clear ones: blocks in
menus, page headers and footers, sidebars, forms, adverts, notices or reader
comments, and blocks made of links, are no content; long blocks of an article, or with
the usual share of function words, are content. The second pass gives each block left open
(headings, short or unusual paragraphs) the label of its nearest decided
neighbour in the same part of the page. Class names also describe layouts, so an
article inside a form or an element that only its name excludes is content again, except
among reader comments, related articles and adverts.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.quality import STOP_WORDS

LONG_BLOCK_CHARS = 70
LINK_SHARE = 0.5
STOP_WORD_SHARE = 0.08

# Quotes only count after an equals sign. No part is ever tried twice, so broken markup takes no longer.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|))*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-z][\w:-]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NO_CONTENT = frozenset("head nav footer aside menu button dialog".split())
_MAIN = frozenset(("article", "main"))
_PAGE = _MAIN | {"html", "body"}
_TITLES = frozenset(("h1", "h2"))
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
# Names like "no-sidebar" or "content-sidebar-wrap" tell what stands beside the content.
_NAMED_NO_CONTENT = re.compile(
    r"(?:^|[\s\"'_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?!(?<=\bcontent[_-])sidebar)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|comments?|disqus|"
    r"sidebar|side-bar|related|share|sharing|social|breadcrumbs?|nav|navbar|navigation|menu|footer|masthead|complementary|contentinfo)(?=$|[\s\"'_-])",
    re.IGNORECASE,
)
# Blogs name a post's topics this way.
_TOPICS = re.compile(r"(?<![\w-])(?:category|tag|topic)-[\w-]+", re.IGNORECASE)
_NAMED_OTHER_TEXTS = re.compile(r"(?:^|[\s\"'_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|comments?|disqus|related)(?=$|[\s\"'_-])", re.IGNORECASE)
_STOP_WORDS = frozenset(STOP_WORDS)
_LATIN = re.compile(r"[A-Za-z]")
# How an element is excluded: not at all, up to an article inside it, or with all it holds.
_NOT, _AROUND, _WHOLLY = range(3)


@dataclass(slots=True)
class _Block:
    part: int  # the innermost article or excluded element that holds it
    in_main: bool
    excluded: int
    title: bool = False
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        text = "".join(self.pieces)
        return " ".join((html.unescape(text) if "&" in text else text).split())


def _excludes(tag: str, attributes: str, in_main: bool) -> int:
    if tag == "form":
        return _AROUND
    if tag in _NO_CONTENT or tag == "header" and not in_main:
        return _WHOLLY
    names = [n for n in _NAMES.findall(_TOPICS.sub("", attributes)) if _NAMED_NO_CONTENT.search(n)] if attributes and tag not in _PAGE else []
    if not names:
        return _NOT
    return _WHOLLY if any(map(_NAMED_OTHER_TEXTS.search, names)) else _AROUND


def _blocks(page: str) -> Iterator[_Block]:
    """Blocks of a page in order. Elements that are never closed end with the element around them."""
    stack: list[tuple[str, _Block]] = []
    opened: Counter[str] = Counter()
    block, at, parts, links, begun = _Block(0, False, _NOT), 0, 0, 0, False
    for found in _MARKUP.finditer(page):
        if text := page[at : found.start()]:
            block.pieces.append(text)
            block.linked += len(text) if links else 0
        at, tag = found.end(), (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if found["close"] else 1
        if tag in _INLINE or tag == "br":
            block.pieces.append(" " * (tag == "br"))
            continue
        yield block
        links, begun = 0, begun or not block.excluded and any(map(str.strip, block.pieces))
        after = _Block(block.part, block.in_main, block.excluded)
        if found["close"]:
            while opened[tag]:
                ended, around = stack.pop()
                opened[ended] -= 1
                if ended == tag:
                    after = _Block(around.part, around.in_main, around.excluded)
                    break
        elif tag not in _EMPTY:
            main, around = tag in _MAIN, _NOT if tag in _MAIN and block.excluded == _AROUND else block.excluded
            # Some sites put the whole page into one form.
            whole = tag == "form" and not begun and all(name in _PAGE for name, _ in stack)
            excluded = around if around == _WHOLLY or whole else max(around, _excludes(tag, found["attributes"], block.in_main))
            if tag != "p" or excluded > around:
                stack.append((tag, block))
                opened[tag] += 1
            if main or excluded > around:
                parts += 1
                after = _Block(parts, main or block.in_main, excluded)
            after.title = tag in _TITLES
        block = after
    block.pieces.append(page[at:])
    yield block


def _decided(block: _Block, text: str) -> bool | None:
    """First pass: content or not, or None where a block's own text does not tell."""
    if block.excluded:
        return False
    if block.linked > LINK_SHARE * len(text):
        return None if block.title and block.in_main else False
    if len(text) < LONG_BLOCK_CHARS:
        return None
    # Function words can't tell in other alphabets.
    if block.in_main or len(_LATIN.findall(text)) < len(text) / 4:
        return True
    words = text.lower().split()
    return True if sum(map(_STOP_WORDS.__contains__, words)) >= STOP_WORD_SHARE * len(words) else None


def main_text(page: str) -> str:
    """Content blocks of a page in order, joined by one space."""
    blocks = [(block, text) for block in _blocks(page) if (text := block.text())]
    first = [_decided(*pair) for pair in blocks]
    nearest: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            part = blocks[i][0].part
            if first[i] is not None:
                last[part] = (i, first[i])
            elif part in last:
                nearest[i].append((abs(last[part][0] - i), not last[part][1]))
    kept = []
    for (block, text), label, around in zip(blocks, first, nearest, strict=True):
        if label is None:  # second pass; nothing speaks against a part without any decided block
            label = not min(around)[1] if around else True
        if label:
            kept.append(text)
    return " ".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main text and its length in characters, one row per page.

    Null pages count as empty, and pages without content give an empty text.
    Character references are decoded. Other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(page or "") for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def html_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
