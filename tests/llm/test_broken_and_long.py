"""Broken pages, readers' comments and very long runs. All texts are made up for the tests."""

import random
import re
import time

import pytest

from reglink.llm import personal_data
from reglink.llm.page_text import main_text

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_base_spans_equal_a_plain_search():
    rng = random.Random(1)
    pieces = ["a", "b9", "@", "@", ".", ".", "_", "-", "+", " ", "1", "23", "255", "256", "4111 1111 1111 1111", "4111", "(", ")", "é", "\n", "x@y.zz", "10.0.0.1", "+61 2 5550 0000"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(25)))
        want = [(k, m.start(), m.end()) for k, kind in enumerate(personal_data.KINDS) for m in re.finditer(PLAIN[kind], text) if personal_data.valid(kind, m[0])]
        assert personal_data.base_spans(text) == want, text


@pytest.mark.parametrize("run", ["7", "x", "1.", "a@", "+1 ", "x.", "@", "1 "])
def test_long_runs_take_linear_time(run):
    start = time.process_time()
    personal_data.base_spans(run * (1_000_000 // len(run)) + "@")
    assert time.process_time() - start < 3


@pytest.mark.parametrize("page, text", [
    ("<main><article>The text</article><article class=comment>First!</article></main>", "The text"),
    ("<article>The text</article><section id=comments><article>A comment that is longer than the text</article></section>", "The text"),
    ("<div><p>The text</p></div><section class=comments><p>A comment section longer than the article itself</p></section>", "The text"),
    ("<article><p>The text</p><div class=ad-slot>Buy</div></article>", "The text"),
    ("<article><p>The text</p></article><!-- never closed", "The text"),
    ("<!-- never closed ><article><p>The text</p></article>", "The text"),
    ("<!DOCTYPE [<!ELEMENT><article>The text</article>", "The text"),
    ("<![ endif]><article>The text<![foo[ x ]]></article>", "The text"),
    ("<article>The text</article><a title=", "The text"),
    ("<!--><p>The text</p>", "The text"),
    ("<div>Home Login Help</div><div><p>The text, which is long enough to be an article</p><p>It has a second part as well</p></div>", "The text, which is long enough to be an article\nIt has a second part as well"),
])
def test_odd_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("run", ["<a ", "<!--", "<", "</", "<![", "<a title='", "&", "<p>", "</p>"])
def test_broken_pages_take_linear_time(run):
    start = time.process_time()
    main_text("<p>Text</p>" + run * 20_000)
    assert time.process_time() - start < 3
