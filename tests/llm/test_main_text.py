"""Article extraction on pages made up for the tests."""

import time

import pytest

from shelfwise.llm.main_text import main_text, main_texts

ARTICLE = "One sentence is the whole article."
MORE = "<p>Much longer text that belongs to something else on the page, and goes on.</p>" * 9


@pytest.mark.parametrize("aside", [
    f'<div class="sidebar">{MORE}</div>', f'<div class="ad">{MORE}</div>', f'<div id="cookie-notice">{MORE}</div>',
    f"<form>{MORE}</form>", f"<header>{MORE}</header>", f"<footer>{MORE}</footer>"])
def test_long_asides_are_left_out(aside):
    assert main_text(f"<body><article><p>{ARTICLE}</p></article>{aside}</body>") == ARTICLE
    assert main_text(f"<body><div><p>{ARTICLE}</p></div>{aside}</body>") == ARTICLE


def test_wrappers_stay():
    assert main_text(f'<form class="search"><main><p>{ARTICLE}</p></main></form><p>x</p>') == ARTICLE
    assert main_text(f'<body><form><div class="menu">Menu</div><p>{ARTICLE}</p></form></body>') == ARTICLE


def test_broken_pages_take_time_in_proportion():
    start = time.time()
    for page in ("<b>x</i>" * 60_000, "<header>x" * 60_000, "<b>" * 50_000 + "<div>x</div>" * 50_000):
        main_text(page)
    assert time.time() - start < 60


def test_odd_tables(spark):
    schema = "page_id long, url string, html string, text string, n_chars string"
    assert main_texts(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "u", None, "clash", "clash"), (2, None, "", "", ""), (3, "u", "<p>a  b</p>", "", ""), (3, "u", "<p>a  b</p>", "", "")]
    got = sorted(map(tuple, main_texts(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == [(1, "u", "", 0), (2, None, "", 0), (3, "u", "a b", 3), (3, "u", "a b", 3)]
