"""Pages as common site software writes them, and broken ones."""

from __future__ import annotations

import time

import pytest

from fleetlens.llm.html_text import main_text

LONG = "this is the text of an article that goes on for a while and says what it has to say and more"
RUSSIAN = "Это довольно длинный текст статьи, который рассказывает о событиях и занимает несколько строк подряд"
LINKS = "<ul><li><a href=/1>one more story</a></li><li><a href=/2>another story</a></li></ul>"

PAGES = {
    "a form around the page": (f"<html><body><form id=aspnetForm><div><p>{LONG}</p></div></form></body></html>", LONG),
    "a form around an article": (f"<body><p>{LONG}</p><form><article><p>{LONG}</p></article></form></body>", f"{LONG} {LONG}"),
    "a form beside the text": (f"<body><p>{LONG}</p><form><p>{LONG}</p><label>Name</label></form></body>", LONG),
    "topics of a post": (f'<div class="post category-social tag-newsletter"><p>{LONG}</p></div><div class="social"><p>{LONG}</p></div>', LONG),
    "another alphabet": (f"<article><p>{RUSSIAN}</p>{LINKS}</article>", RUSSIAN),
    "a linked headline": (f"<article><h2><a href=/x>Headline</a></h2><p>{LONG}</p>{LINKS}</article>", f"Headline {LONG}"),
    "a stray quote": (f'<p class="x"">{LONG}</p><p>{LONG}</p>', f"{LONG} {LONG}"),
    "a quoted bracket": (f'<p title="a > b" data-x=1>{LONG}</p>', LONG),
    "short comments": (f"<!--><p>{LONG}</p><!---><!-- x --!><p>{LONG}</p><!-- y -->", f"{LONG} {LONG}"),
}


@pytest.mark.parametrize("name", PAGES)
def test_articles_are_found(name):
    page, text = PAGES[name]
    assert main_text(page) == text


@pytest.mark.parametrize("page", ["<a x" * 250_000 + '"', "<div>" * 100_000 + "</p>" * 125_000, "<script " * 125_000, '<a x="' * 170_000, "<!--" * 250_000, "<p ='" * 200_000])
def test_a_megabyte_of_broken_tags_takes_little_time(page):
    begun = time.monotonic()
    main_text(page)
    assert time.monotonic() - begun < 5
