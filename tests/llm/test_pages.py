"""Main text of pages whose names mislead, and of pages built to be slow.  All pages are made up."""

import time

import pytest

from tidemark.llm import html_text

ARTICLE = ("<h1>Old town</h1><p>The square was empty when the market women came with their baskets.</p>"
           "<p>Soon it was loud, and full of the smell of bread and fish.</p><h2>Noon</h2><p>By noon all was sold.</p>")
TEXT = ("Old town The square was empty when the market women came with their baskets. "
        "Soon it was loud, and full of the smell of bread and fish. Noon By noon all was sold.")


@pytest.fixture(scope="module")
def model():
    return html_text.fit([])


@pytest.mark.parametrize("name", ["", "has-sidebar", "platform", "navy-theme", "information", "hasSidebar wide"])
def test_names_around_everything_leave_the_article(model, name):
    asides = "<div class=header><a href=/>Home</a></div>{}<div class=comments><p>Nice, I was there too and liked it.</p></div><div class=footer>© Us</div>"
    inner = asides.format(f"<div>{ARTICLE}</div>")
    assert model.main_text(f"<html><body class='{name}'>{inner}</body></html>") == TEXT
    assert model.main_text(f"<html><body><div class='{name}'>{inner}</div></body></html>") == TEXT


@pytest.mark.parametrize("page, found", [
    ("<div>" * 100_000 + "x", 1), ('<a ">' * 100_000 + "x", 1), ("".join(f"<x{i} class=n{i}>" for i in range(100_000)) + "x", 1),
    ("<b>" * 100_000 + "</i>" * 100_000 + "x", 1), ("<body>" * 50_000 + "<p>x" * 50_000, 50_000), ("<p>word</p>" * 200_000, 200_000)])
def test_time_grows_with_the_page_only(page, found):
    start = time.process_time()
    assert len(html_text.blocks(page)) == found
    assert time.process_time() - start < 20


def test_no_pages(spark, model):
    pages = spark.createDataFrame([], "page_id long, html string")
    assert html_text.extract_text(pages, model).collect() == []
    assert html_text.train(pages).main_text(f"<body><div>{ARTICLE}</div></body>")
