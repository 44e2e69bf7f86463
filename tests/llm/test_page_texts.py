"""Main text of pages: told by wording as well as by element names. All pages are made up for the tests."""

import time

import pytest

from taskscope.llm import article

PROSE = ["The old mill stands on the river, and its wheel still turns when the water is high.",
         "Mix the flour with butter and bake the cookies in a hot oven.",
         "The court ruled on Tuesday that the sale of the land was legal.",
         "Der Fluss trat im Frühjahr über die Ufer und zerstörte viele Häuser."]
OTHER = ["By using this site you accept that cookies are stored on your device.", "Advertisement: buy cheap watches now",
         "Thanks for the great article, I totally agree!", "Order today and get free shipping on all shoes.",
         "Diese Seite verwendet Cookies. Bitte akzeptieren Sie die Einstellungen."]


@pytest.fixture(scope="module")
def model():
    return article.train(article.examples())


def text_of(model, page):
    return model.main_text([article.blocks(page)], article.Vectors())[0]


@pytest.mark.parametrize("other", OTHER)
def test_notices_adverts_and_comments_go_without_telling_names(model, other):
    story = [f"<p>{p}</p>" for p in PROSE]
    inside = f"<body><article><h1>The town by the sea</h1>{story[0]}<p>{other}</p>{''.join(story[1:])}</article></body>"
    outside = f"<body><article><h1>The town by the sea</h1>{''.join(story)}</article><div>{other}</div></body>"
    want = "\n".join(["The town by the sea", *PROSE])
    assert text_of(model, inside) == text_of(model, outside) == want


def test_deep_and_long_pages_take_seconds(model):
    began = time.monotonic()
    deep = "".join(f"<div class='c{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}'>a" for i in range(10_000)) + "</span></i>" * 10_000
    found = article.blocks(deep)
    assert len(found) == 10_000 and len(article.Vectors().page(found)) == 10_000
    long = "<article>" + f"<p>{PROSE[0]}</p>" * 100_000 + "</article>"
    texts = model.main_text([article.blocks(p) for p in (long, "", f"<article><p>{PROSE[2]}</p></article>")], article.Vectors())
    assert texts[0].count("\n") > 99_000 and texts[1:] == ["", PROSE[2]]
    assert time.monotonic() - began < 90


def test_null_and_empty_pages_and_clashing_columns(spark, model):
    page = f"<article><p>{PROSE[0]}</p><p>{PROSE[2]}</p></article>"
    rows = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, page, "c"), (3, page, "c")], "page_id int, html string, text string")
    got = article.extract(rows, model).select("row.page_id", "row.text", "text").collect()
    assert sorted((r[0], r[1], r[2]) for r in got) == [(1, "a", ""), (2, "b", ""), (3, "c", f"{PROSE[0]}\n{PROSE[2]}")] + [
        (3, "c", f"{PROSE[0]}\n{PROSE[2]}")]
    assert article.extract(rows.limit(0), model).count() == 0
