"""Malformed and unusual pages give their article, whole and in reasonable time.  All pages are made up."""

from __future__ import annotations

import time

import pytest

from tillwise.llm.main_text import main_text

FIRST = "<p>A first paragraph, which is long enough, stands here.</p>"
TEXT = "A first paragraph, which is long enough, stands here."


@pytest.mark.parametrize("odd", ["<![ foo ]>", "<![foo[bar]]>", "<![CDATA[x]]>", "<![endif]-->", "<!doctype>", "<!>", "<?x ?>", "</>"])
def test_odd_declarations_are_comments(odd):
    assert main_text(f"<article>{FIRST}{odd}<p>More, after it.</p></article>").split("\n")[0] == TEXT


def test_an_unclosed_button_ends_with_what_is_around_it():
    assert main_text(f"<nav><button>Menu</nav><article>{FIRST}</article>") == TEXT
    assert main_text(f"<body><div><select><option>One</div><article>{FIRST}</article></body>") == TEXT


def test_an_unclosed_comment_takes_the_rest():
    assert main_text(f"<article>{FIRST}<!-- never closed <b>x</b><p>y</p>") == TEXT
    assert main_text(f"<article><script><!-- x </script>{FIRST}</article>") == TEXT


@pytest.mark.parametrize("block", ["<div id='social-history'>{}</div>", "<section class='related-work'>{}</section>", "<div class='share-price'>{}</div>"])
def test_names_about_the_content_hide_nothing(block):
    inner = "<p>History, of the town, and more.</p>"
    assert main_text(f"<article>{FIRST}{block.format(inner)}</article>") == f"{TEXT}\nHistory, of the town, and more."


@pytest.mark.parametrize("name", ["ad", "ad-slot-3", "related", "related-posts", "share-buttons", "newsletter-signup", "social_links", "comments"])
def test_names_of_surroundings_inside_an_article_still_hide(name):
    assert main_text(f"<article>{FIRST}{FIRST}<div class='{name}'><p>Not, the article.</p></div></article>") == f"{TEXT}\n{TEXT}"


def test_deep_nesting_takes_linear_time():
    begin = time.perf_counter()
    assert main_text("<div>" * 100_000 + "</p>" * 100_000 + FIRST) == TEXT
    assert time.perf_counter() - begin < 20
